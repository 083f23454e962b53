"""Web archives of Zstandard-compressed WARC records, written and read back.

An archive starts with a skippable frame that holds a compression dictionary.
Then each record is a frame of its own, so a reader can start at any record.
Empty skippable frames may stand between records.

Pages with equal content are stored once: the page with the largest id is a
``response`` record with the content, the others are ``revisit`` records that
refer to it and hold only its HTTP headers.

Archives from elsewhere are read too: any record type and id, and a dictionary that
is itself compressed.  The reader checks each record's headers, its lengths and the
SHA-1 digest of its content where one is stated, and raises on the first that is wrong.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlake.functions.joins import broadcast_if_small
from profitlake.llm.blocks import read_files, write_blocks
from profitlake.session import ensure_checkpoint_dir, scratch_path

#: Skippable frames: one with the dictionary, and an empty one between records.
DICTIONARY_MAGIC = 0x184D2A5D
GAP = struct.pack("<II", 0x184D2A50, 0)
FRAME_MAGIC = 0xFD2FB528
RECORD_TYPES = {"warcinfo", "response", "resource", "request", "metadata", "revisit", "conversion", "continuation"}
#: The dictionary is made of the first bytes of the first records of a file.
DICTIONARY_RECORDS, DICTIONARY_BYTES_EACH = 32, 2048
PAGE_ID = "urn:page:"


class WarcError(ValueError):
    """An archive that does not follow the format."""


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 is_revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit leaves the payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if is_revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}",
            f"WARC-Record-ID: <{PAGE_ID}{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if is_revisit:
        head.append(f"WARC-Refers-To: <{PAGE_ID}{'' if refers_to is None else refers_to}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name; a line that starts with white space continues the one before."""
    found, name = {}, None
    for line in lines:
        text = line.decode("utf-8", "replace")
        if name and text[:1] in (" ", "\t"):
            found[name] += f" {text.strip()}"
            continue
        name, colon, value = text.partition(":")
        if not colon:
            raise WarcError(f"header without a colon: {text[:80]!r}")
        name = name.strip().lower()
        found[name] = value.strip()
    return found


def _page_id(uri: str | None) -> int | None:
    """The page that a record id of this library's own archives stands for."""
    match = re.fullmatch(rf"<{PAGE_ID}(-?\d+)>", uri or "")
    return int(match[1]) if match else None


def _check_digest(name: str, stated: str | None, content: bytes) -> None:
    if stated and stated.lower().startswith("sha1:") and stated[5:].upper() != _digest(content):
        raise WarcError(f"content of {name} does not match its digest")


def parse_record(record: bytes) -> dict:
    """Check one record and return its ids, type, reference, digest and payload.

    The payload of an HTTP response or request is its body, that of other records the
    whole block.  ``payload_bytes`` of a revisit is the length its HTTP headers state,
    NULL without one.  Bodies sent in chunks or cut off by the crawler are taken as
    they are, since their stated length and digest may mean the whole content.
    """
    head, blank, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not version.startswith(b"WARC/") or not blank:
        raise WarcError("record does not start with WARC headers")
    fields = _fields(lines)
    try:
        length, kind, record_id = int(fields["content-length"]), fields["warc-type"], fields["warc-record-id"]
    except (KeyError, ValueError) as error:
        raise WarcError(f"missing or malformed header: {error}") from error
    if kind not in RECORD_TYPES:
        raise WarcError(f"record {record_id} has the unknown type {kind[:80]!r}")
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise WarcError(f"record {record_id} does not have the {length} bytes it states")
    block, http = rest[:length], {}
    _check_digest(record_id, fields.get("warc-block-digest"), block)
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        status, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(status.rstrip(b"\r\n").split(b"\r\n")[1:])
    stated, digest = http.get("content-length", ""), fields.get("warc-payload-digest")
    size = int(stated) if stated.isdecimal() else None
    if kind == "revisit":
        if not {"warc-refers-to", "warc-refers-to-target-uri"} & fields.keys():
            raise WarcError(f"revisit {record_id} does not say what it refers to")
    else:
        if "transfer-encoding" not in http and "warc-truncated" not in fields:
            if kind == "response" and size not in (None, len(payload)):
                raise WarcError(f"payload of {record_id} does not have the {size} bytes it states")
            _check_digest(record_id, digest, payload)
        size = len(payload)
    return {"page_id": _page_id(record_id), "payload_bytes": size,
            "payload_digest": digest and digest.removeprefix("sha1:"), "record_type": kind,
            "refers_to": _page_id(fields.get("warc-refers-to")), "url": fields.get("warc-target-uri"),
            "record_id": record_id.strip("<>"),
            "refers_to_id": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload": payload}


def _frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame at ``at`` ends, from its block headers."""
    end = at + zstandard.frame_header_size(data[at:at + 18])
    last = False
    while not last:
        block = int.from_bytes(data[end:end + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        end += 3 + (1 if kind == 1 else size)
        if end > len(data):
            raise WarcError("archive is cut off inside a record")
    return end + 4 * (data[at + 4] >> 2 & 1)


def records(archive: bytes) -> Iterator[dict]:
    """The checked records of an archive, in order."""
    data, at, reader = memoryview(archive), 0, None
    while at < len(data):
        if len(data) - at < 8:
            raise WarcError("archive is cut off between records")
        magic, size = struct.unpack_from("<II", data, at)
        if magic == DICTIONARY_MAGIC and at == 0:
            shared = bytes(data[8:8 + size])
            if shared.startswith(struct.pack("<I", FRAME_MAGIC)):
                shared = zstandard.ZstdDecompressor().decompressobj().decompress(shared)
            reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared))
            at += 8 + size
        elif magic & ~0xF == 0x184D2A50 and at + 8 + size <= len(data):
            at += 8 + size
        elif magic == FRAME_MAGIC and reader:
            end = _frame_end(data, at)
            yield parse_record(reader.decompressobj().decompress(data[at:end]))
            at = end
        else:
            raise WarcError(f"no frame or no dictionary at byte {at}")


def _archive(date: str):
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            made = [record_bytes(p, u, (h or "").encode(), r, bool(v), date)
                    for p, u, h, r, v in zip(*(batch[c].to_pylist() for c in (
                        "page_id", "url", "html", "refers_to", "is_revisit")))]
            out = []
            if writer is None and made:
                sample = b"".join(m[:DICTIONARY_BYTES_EACH] for m in made[:DICTIONARY_RECORDS])
                shared = zstandard.ZstdCompressionDict(
                    sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                writer = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
                out.append(struct.pack("<II", DICTIONARY_MAGIC, len(sample)) + sample)
            out += map(writer.compress, made) if made else []
            yield pa.record_batch([pa.array(out, pa.binary())], names=["frame"])
    return frames


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) under ``path``.

    A NULL html is an empty payload.  Rows that share the largest id of their
    content are all responses.  Only digests and ids travel to find repeats.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    digest = F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary"))
    repeats = (pages.select("page_id", digest.alias("of_digest")).groupBy("of_digest")
               .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").drop("n").checkpoint())
    marked = (pages.select("page_id", "url", "html")
              .join(broadcast_if_small(repeats), digest == F.col("of_digest"), "left")
              .withColumn("is_revisit", F.col("of_digest").isNotNull()
                          & ~F.col("page_id").eqNullSafe(F.col("refers_to")))
              .drop("of_digest"))
    write_blocks(marked.mapInArrow(_archive(date), "frame binary"), "frame", path, GAP)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under ``path``, whatever their file names.

    ``page_id`` and ``refers_to`` are NULL where a record's id names no page;
    ``record_id`` and ``refers_to_id`` hold the ids as written.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("url", pa.string()), ("record_id", pa.string()),
                        ("refers_to_id", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for record in records(content.as_buffer()):
                    rows.append(record)
                    size += len(record["payload"])
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read_files(spark, path, "*").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, url string, record_id string, refers_to_id string, payload binary")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages and return what the archives say of each.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    path = scratch_path(pages.sparkSession, "warc")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path).drop(
        "url", "record_id", "refers_to_id", "payload")
