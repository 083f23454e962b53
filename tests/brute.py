"""Plain-Python statements of job results, used as brute-force checks.

These read Parquet with pyarrow and compute results row by row, following
the written rules of each job, so that the Spark plans can be compared
against an independent implementation.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from profitlake.schemas import PROFITABILITY_REPORT

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
_DATE = re.compile(r"([A-Za-z]{3}) (0?[1-9]|[12][0-9]|3[01]), ([0-9]{4})")
_NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def split_lines(text: str) -> list[str]:
    parts = re.split(r"\r\n|\r|\n", text)
    if parts and parts[-1] == "":
        parts.pop()
    return parts


def decode(content: bytes):
    if len(content) % 2 or content[:2] not in (b"\xff\xfe", b"\xfe\xff"):
        return None
    return content.decode("utf-16")


def parse_date(text: str):
    s = " ".join(text.split())
    m = _DATE.fullmatch(s)
    if not m or m.group(1).lower() not in MONTHS:
        return None
    try:
        return dt.date(int(m.group(3)), MONTHS.index(m.group(1).lower()) + 1, int(m.group(2)))
    except ValueError:
        return None


def parse_number(text: str):
    """(value, ok): blank is (None, True)."""
    if text == "":
        return None, True
    if not _NUM.fullmatch(text):
        return None, False
    try:
        v = Decimal(text).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, False
    if abs(v) >= Decimal(10) ** 14:
        return None, False
    return v, True


def classify(line: str):
    """('skipped'|'accepted'|'rejected', fields or error field)."""
    layout = PROFITABILITY_REPORT
    stripped = line.strip(_WS)
    if not stripped or any(stripped.startswith(p) for p in layout.banners):
        return "skipped", None
    out = {}
    for name, start, length in layout.fields:
        raw = line[start - 1:(start - 1 + length) if length else None].strip(_WS)
        if name in layout.date_fields:
            v = parse_date(raw)
            if v is None:
                return "rejected", name
        elif name in layout.number_fields:
            v, ok = parse_number(raw)
            if not ok:
                return "rejected", name
        else:
            v = raw or None
        out[name] = v
    return "accepted", out


def parse_all(folder: str):
    """Per file: (path, readable, [(line_no, line, status, payload)])."""
    result = []
    for row in read_rows(f"{folder}/report_files.parquet"):
        text = decode(row["content"])
        if text is None:
            result.append((row["path"], False, []))
            continue
        lines = [(i + 1, ln, *classify(ln)) for i, ln in enumerate(split_lines(text))]
        result.append((row["path"], True, lines))
    return result
