"""Report ingest against a plain-Python parse of the same exports."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brute import parse_all, parse_date, parse_number
from profitlake import jobs


@pytest.fixture(scope="module")
def parsed(sf001):
    return parse_all(sf001)


def test_report_lines_match(spark, sf001, parsed):
    got = {(r.source_path, r.line_no): r.line for r in jobs.report_lines(spark, sf001).collect()}
    want = {(p, n): ln for p, ok, lines in parsed for n, ln, _, _ in lines}
    assert got == want


def test_report_ingest_matches(spark, sf001, parsed):
    got = sorted((tuple(r) for r in jobs.report_ingest(spark, sf001).collect()), key=repr)
    fields = ("cust_code", "customer_name", "item_code", "item_description", "invoice_date",
              "invoice_no", "quantity", "price", "amount", "cost", "profit", "margin")
    want = sorted(((p, p.rsplit("/", 1)[-1], n, *[payload[k] for k in fields])
                   for p, ok, lines in parsed for n, _, status, payload in lines
                   if status == "accepted"), key=repr)
    assert got == want


def test_rejects_match(spark, sf001, parsed):
    got = sorted(tuple(r) for r in jobs.report_rejects(spark, sf001).collect())
    want = sorted((p, p.rsplit("/", 1)[-1], n, payload, ln[:120])
                  for p, ok, lines in parsed for n, ln, status, payload in lines
                  if status == "rejected")
    assert got == want and want


def test_summary_accounts_for_every_line(spark, sf001, parsed):
    got = {r.source_path: r for r in jobs.ingest_summary(spark, sf001).collect()}
    assert len(got) == len(parsed)
    for path, ok, lines in parsed:
        r = got[path]
        assert r.readable == ok
        if not ok:
            assert r.lines_read is None and r.accepted is None
            continue
        counts = {s: sum(1 for x in lines if x[2] == s) for s in ("skipped", "accepted", "rejected")}
        assert (r.lines_read, r.skipped, r.accepted, r.rejected) == (
            len(lines), counts["skipped"], counts["accepted"], counts["rejected"])
        assert r.skipped + r.accepted + r.rejected == r.lines_read


# Made-up report lines for the edge cases of the layout.
BASE = ["C001", 'Café "Nord", Ltd', "I-01", "Widget", "Mar  9, 2026", "000123",
        "2", "10.50", "21.00", "15.00", "6.00", "28.57"]
WIDTHS = [11, 42, 17, 32, 14, 9, 15, 15, 15, 15, 15, None]


def render(fields):
    out = []
    for i, (v, w) in enumerate(zip(fields, WIDTHS)):
        if w is None:
            out.append(v.rjust(8))
        elif i >= 6:
            out.append(v.rjust(w))
        else:
            out.append(v.ljust(w))
    return "".join(out)


def variant(**changes):
    names = ["cust_code", "customer_name", "item_code", "item_description", "invoice_date",
             "invoice_no", "quantity", "price", "amount", "cost", "profit", "margin"]
    return render([changes.get(n, v) for n, v in zip(names, BASE)])


EDGE_LINES = [
    "Customer Item Profitability x", "From x", "Cust Code x", "Rpt Total: 5",
    " \t ", "\x0cCust Code",
    variant(),
    variant(invoice_date="MAR 14, 2026", amount="-1.23445"),
    variant()[:116],
    variant(cust_code=""),
    variant(cust_code="From"),
    variant(invoice_date="Feb 30, 2026", price="x"),
    variant(amount="1,234.50"),
    variant(margin="12%"),
    "Page 2 of report",
    variant(cost="NaN"),
    variant(invoice_date="Mar 9, 0000"),
    variant(invoice_date="March 9, 2026"),
    variant(quantity="1e3", price="+5", amount=".5", cost="5.", profit="(5)"),
    variant(quantity="12.5-"),
]


def test_number_and_date_helpers():
    assert parse_number("1e3") == (Decimal("1000.0000"), True)
    assert parse_number("NaN")[1] is False
    assert parse_date("Feb 30, 2026") is None
    assert parse_date("feb  3,   2026") == dt.date(2026, 2, 3)


def test_csv_round_trip(spark, sf001):
    out = jobs.normalized_csv_export(spark, sf001)
    sales = jobs.report_ingest(spark, sf001).drop("source_path", "line_no")
    cols = out.columns
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, sales.select(*cols).collect()), key=repr)


def test_staging_append_ids(spark, sf001):
    out = jobs.staging_append(spark, sf001)
    existing = spark.read.parquet(f"{sf001}/staged_lines.parquet")
    top = existing.agg(F.max("id")).first()[0]
    new = out.where(F.col("id") > top)
    assert new.count() == jobs.report_ingest(spark, sf001).count()
    assert out.count() == existing.count() + new.count()
    assert out.select("id").distinct().count() == out.count()
