"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has 64 bits: bit i is 1 if it is set in over half of
the XXH64 hashes of the document's word shingles.  Documents link when their
fingerprints differ in few bits, and groups are the connected components.

Every distinct fingerprint is compared, none by chance.  Fingerprints are dealt
into tiles by the population counts of their two halves.  Two fingerprints
within the radius have halves whose counts differ by no more than the radius in
sum, so other pairs of tiles are skipped.  The remaining pairs are compared by
numpy exclusive-or and bit counts.  Each pair of tiles returns only a spanning
forest of its links, so a group of thousands of similar documents gives
thousands of links, not their square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlake.functions.joins import broadcast_if_small
from profitlake.llm.forest import Groups
from profitlake.operators.graph import connected_components
from profitlake.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
RADIUS = 4
#: Most fingerprints in a tile; one comparison holds BLOCK of them against a tile.
TILE_ROWS = 1 << 15
BLOCK = 64

_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text; 0 if it has no words.

    A-Z are lower-cased, words are separated by ASCII white space, repeated
    shingles count each time, and a text with fewer words is one shingle.
    """
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    ends = np.flatnonzero(np.frombuffer(joined + b" ", np.uint8) == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(ends) > words:
        starts, ends = starts[:len(ends) - words + 1], ends[words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest, spans = xxhash.xxh64_intdigest, zip(starts.tolist(), ends.tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, len(starts))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at:at + _HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64)
                         .view(np.int64))
    return simhash


def _pack(key: tuple, rows: pa.Table) -> pa.Table:
    return pa.table({"tile": pa.array([key[0].as_py()], pa.int32()),
                     "codes": pa.array([rows["code"].to_numpy().tobytes()], pa.binary())})


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links of a spanning forest over all pairs of two tiles within the radius."""
    same = left is right
    groups, shift, found = Groups(len(left) + (0 if same else len(right))), 0 if same else len(left), []
    for at in range(0, len(left), BLOCK):
        near = np.bitwise_count(left[at:at + BLOCK, None] ^ right) <= radius
        if same:
            near[np.arange(len(near)), at + np.arange(len(near))] = False
        for row in np.flatnonzero(near.any(axis=1)):
            for other in groups.join(at + row, np.flatnonzero(near[row]) + shift):
                found.append((int(left[at + row]), int(right[other - shift])))
    return found


def _tile_links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch["left_codes"], batch["right_codes"]):
                left = np.frombuffer(a.as_buffer(), np.uint64)
                right = np.frombuffer(b.as_buffer(), np.uint64)
                pairs = np.array(spanning_links(left, left if a.equals(b) else right, radius),
                                 dtype=np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                      names=["a", "b"])
    return links


def fingerprint_links(codes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect every group of distinct 64-bit codes within the radius."""
    spark = codes.sparkSession
    high = F.bit_count(F.shiftrightunsigned("code", 32)).cast("int")
    low = F.bit_count(F.col("code").bitwiseAND(0xFFFFFFFF)).cast("int")
    placed = codes.select("code", high.alias("high"), low.alias("low"))
    # At most 33 x 33 counts; each cell of codes becomes tiles of bounded size.
    cells = {(r.high, r.low): -(-r["count"] // TILE_ROWS)
             for r in placed.groupBy("high", "low").count().collect()}
    first, tiles = {}, []
    for cell in sorted(cells):
        first[cell] = len(tiles)
        tiles += [cell] * cells[cell]
    numbers = spark.createDataFrame(
        [(h, l, first[h, l], cells[h, l]) for h, l in cells] or [(0, 0, 0, 1)],
        "high int, low int, first int, parts int")
    tile = F.col("first") + F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    packed = (placed.join(F.broadcast(numbers), ["high", "low"]).select(tile.alias("tile"), "code")
              .groupBy("tile").applyInArrow(_pack, "tile int, codes binary").checkpoint())
    where = packed.select("tile").join(F.broadcast(numbers), F.col("tile").between(
        F.col("first"), F.col("first") + F.col("parts") - 1))
    span = F.sequence(F.lit(-radius), F.lit(radius))
    other = (where.withColumn("dh", F.explode(span)).withColumn("dl", F.explode(span))
             .where(F.abs("dh") + F.abs("dl") <= radius)
             .select(F.col("tile").alias("left"), (F.col("high") + F.col("dh")).alias("high"),
                     (F.col("low") + F.col("dl")).alias("low"))
             .join(F.broadcast(numbers), ["high", "low"])
             .withColumn("right", F.explode(F.sequence(
                 F.col("first"), F.col("first") + F.col("parts") - 1)))
             .where("left <= right").select("left", "right"))
    return (other
            .join(packed.select(F.col("tile").alias("left"), F.col("codes").alias("left_codes")),
                  "left")
            .join(packed.select(F.col("tile").alias("right"),
                                F.col("codes").alias("right_codes")), "right")
            .select("left_codes", "right_codes")
            .repartition(spark.sparkContext.defaultParallelism * 4)
            .mapInArrow(_tile_links(radius), "a long, b long"))


def _grouped(docs: DataFrame, words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, code) of every row, and (code, first_id, group) of every distinct code."""
    ensure_checkpoint_dir(docs.sparkSession)
    coded = docs.select("doc_id", _fingerprints(words)("text").alias("code")).checkpoint()
    codes = coded.groupBy("code").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(fingerprint_links(codes.select("code"), radius))
    return coded, (codes.join(groups, F.col("code") == F.col("node"), "left")
                   .select("code", "first_id", F.coalesce("component", "code").alias("group"))
                   .checkpoint())


def near_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: doc_id, fingerprint (hex) and component_id.

    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included.  A NULL or wordless text has fingerprint 0, which
    links like any other.  Rows with a NULL doc_id belong to their group but
    never name it.
    """
    coded, named = _grouped(docs, words, radius)
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "group").select("code", "component_id")
    return coded.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id.

    All columns are kept.  Rows with a NULL doc_id give way to any other in
    their group.  Rows that share an id, or have none, are told apart by their
    fingerprints, so each group keeps exactly one row.  Texts only move for them.
    """
    coded, named = _grouped(docs, SHINGLE_WORDS, RADIUS)
    order = F.struct(F.col("first_id").isNull().alias("missing"), "first_id", "code")
    first = (named.groupBy("group").agg(F.min(order).alias("first"))
             .select(F.col("first.code").alias("first_code"), "first.first_id").checkpoint())

    def is_first(doc_id: str):
        return (F.col("code") == F.col("first_code")) & F.col(doc_id).eqNullSafe(F.col("first_id"))

    ids = (coded.join(first, F.col("code") == F.col("first_code"), "left")
           .groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"),
                                  F.max(F.coalesce(is_first("doc_id"), F.lit(False))).alias("stays"))
           .where("rows > 1 or not stays")
           .select(F.col("doc_id").alias("some_id"), "stays").checkpoint())
    same_id = F.col("doc_id").eqNullSafe(F.col("some_id"))
    alone = docs.join(broadcast_if_small(ids), same_id, "left_anti")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    repeated = (docs.join(broadcast_if_small(ids.where("stays")), same_id, "left_semi")
                .select(_fingerprints(SHINGLE_WORDS)("text").alias("code"), row)
                .join(first, is_first("row.doc_id"), "left_semi").dropDuplicates(["code"]))
    return alone.unionByName(repeated.select("row.*"))
