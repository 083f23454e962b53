"""Item pairs bought together on invoices: support and confidence.

Pair supports are the off-diagonal entries of the co-occurrence matrix
XᵀX, where X is the invoice x item incidence matrix.  Only items that can reach
the support threshold on their own (the a-priori bound) enter the matrix.  They
are numbered and cut into blocks of ``TILE`` items, and the matrix into tiles,
one for each pair of blocks.  The baskets of a tile are spread by invoice over
several tasks, and each task multiplies dense rows of its invoices with numpy
and keeps the counts of one tile at a time.  The counts are summed per pair
across tasks.  No task ever lists the pairs of an invoice as rows, and memory
does not grow with the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlake.functions.joins import broadcast_if_small
from profitlake.operators.keys import numbered
from profitlake.plans.star import dated_lines, to_date

#: Items of a block; a tile of int64 counts is 32 MB.
TILE = 2048
#: Invoices multiplied at once.
INVOICES = 2048


class _Tile:
    """Pair counts of two blocks, fed with (invoice, number) rows sorted by invoice."""

    def __init__(self, low: int, high: int, size: int):
        self.low, self.high, self.size = low, high, size
        self.counts = np.zeros((size, size), dtype=np.int64)

    def add(self, rows: pd.DataFrame) -> None:
        invoice = pd.factorize(rows["invoice_no"])[0]
        number = rows["number"].to_numpy()
        for start in range(0, int(invoice.max()) + 1, INVOICES):
            some = (invoice >= start) & (invoice < start + INVOICES)
            left, right = (self._dense(invoice[some] - start, number[some], block)
                           for block in (self.low, self.high))
            self.counts += np.rint(left.T @ right).astype(np.int64)

    def _dense(self, invoice: np.ndarray, number: np.ndarray, block: int) -> np.ndarray:
        inside = number // self.size == block
        dense = np.zeros((INVOICES, self.size), dtype=np.float32)
        dense[invoice[inside], number[inside] % self.size] = 1.0
        return dense

    def pairs(self) -> pd.DataFrame:
        counts = np.triu(self.counts, k=1) if self.low == self.high else self.counts
        a, b = np.nonzero(counts)
        return pd.DataFrame({"a": a + self.low * self.size, "b": b + self.high * self.size,
                             "invoices": counts[a, b]})


def _pair_counter(size: int):
    """Function counting the tiles of a partition that is sorted by tile and invoice."""
    place = ["low", "high", "invoice_no"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, held = None, None
        for batch in chain(batches, [None]):
            rows = held if batch is None else pd.concat([held, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            if batch is not None:  # the last invoice may go on in the next batch
                going = (rows[place] == rows[place].iloc[-1]).all(axis=1)
                held, rows = rows[going], rows[~going]
            for (low, high), own in rows.groupby(["low", "high"], sort=False):
                if tile is None or (tile.low, tile.high) != (low, high):
                    if tile is not None:
                        yield tile.pairs()
                    tile = _Tile(int(low), int(high), size)
                tile.add(own)
        if tile is not None:
            yield tile.pairs()
    return count


def item_pair_affinity(fact, dim_date, from_date, to_date_, min_invoices: int = 20,
                       tile: int = TILE) -> DataFrame:
    """Item pairs on at least ``min_invoices`` invoices, with support and confidence."""
    spark = fact.sparkSession
    lines = dated_lines(fact, dim_date, ["invoice_no", "item_id"],
                        since=to_date(from_date), until=to_date(to_date_))
    baskets = (lines.where(F.col("invoice_no").isNotNull() & F.col("item_id").isNotNull())
               .select("invoice_no", "item_id").distinct())
    support = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = numbered(support.where(F.col("n") >= min_invoices), "item_id")
    blocks = int(frequent.agg(F.max("number")).first()[0] or 0) // tile + 1
    known = broadcast_if_small(frequent)

    block, other = F.floor(F.col("number") / tile).cast("int"), F.col("other")
    spread = F.pmod(F.xxhash64("invoice_no"), F.lit(spark.sparkContext.defaultParallelism))
    placed = (baskets.join(known.select("item_id", "number"), "item_id")
              .select("invoice_no", "number", block.alias("block"),
                      F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
              .select(F.least("block", other).alias("low"), F.greatest("block", other).alias("high"),
                      "invoice_no", "number", spread.alias("part")))
    pairs = (placed.repartition("low", "high", "part")
             .sortWithinPartitions("low", "high", "invoice_no")
             .select("low", "high", "invoice_no", "number")
             .mapInPandas(_pair_counter(tile), "a long, b long, invoices long")
             .groupBy("a", "b").agg(F.sum("invoices").alias("invoices"))
             .where(F.col("invoices") >= min_invoices))
    first, second = (known.select(F.col("number").alias(x), F.col("item_id").alias(f"item_{x}"),
                                  F.col("n").alias(f"n_{x}")) for x in "ab")
    ordered = F.col("item_a") < F.col("item_b")
    pick = lambda one, two: F.when(ordered, F.col(one)).otherwise(F.col(two))
    return (pairs.join(first, "a").join(second, "b")
            .select(pick("item_a", "item_b").alias("item_a"), pick("item_b", "item_a").alias("item_b"),
                    "invoices", pick("n_a", "n_b").alias("invoices_a"),
                    pick("n_b", "n_a").alias("invoices_b"))
            .withColumns({"confidence_ab": F.col("invoices") / F.col("invoices_a"),
                          "confidence_ba": F.col("invoices") / F.col("invoices_b")}))
