"""Mixing sources to target weights by Pareto order sampling.

Every source has a target number of words.  Where the target exceeds the
source, each of its documents is first taken whole as often as it certainly
must be.  The rest is a sample: documents are ranked by random odds divided by
their inclusion odds, u/(1-u) over p/(1-p), and taken in that order until the
remaining words are reached.  The random number comes from a seeded hash of
the row's id, so a rerun draws the same documents.

Finding the cut needs no sort of a whole source.  Ranks fall into bins, the
words of each bin are summed map-side, and only the documents of the one bin
that holds the cut are ordered.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlake.functions.joins import broadcast_if_small
from profitlake.session import ensure_checkpoint_dir

BINS = 1 << 16

#: Characters that separate words; everything else belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source;
    what is cut off is shared again by weight among the others.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    # Sources reach their cap in the order of cap over weight.  If all before
    # one are full, the others stand at a common level of words per weight.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, overall = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left_words = (F.sum("source_size").over(overall) * F.lit(float(share))
                  - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
    left_weight = F.sum("weight").over(overall) - F.coalesce(F.sum("weight").over(before),
                                                             F.lit(0.0))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumns({"weight": weight, "cap": F.col("source_size") * F.lit(float(most))})
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", left_words / left_weight)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"),
                                              F.col("level"))).over(overall))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap"))
                    .alias("target")))


def _rank(doc_id: Column, odds: Column, favour: Column, seed: int) -> Column:
    """Random odds over inclusion odds; NULL where nothing is left to sample."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(1 << 53)
    return F.try_divide(uniform / (1 - uniform), odds * favour)


def _plan(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float,
          seed: int) -> DataFrame:
    """Per source: its size, target, certain copies, inclusion odds and last rank taken."""
    ratio = F.coalesce(F.try_divide("target", F.col("source_size")), F.lit(0.0))
    sources = (source_targets(sizes, weights, share, most)
               .withColumn("certain", F.floor(ratio))
               .withColumn("odds", (ratio - F.col("certain")) / (1 - ratio + F.col("certain")))
               .withColumn("rest", F.col("target") - F.col("certain") * F.col("source_size"))
               .withColumnRenamed("source", "of_source").checkpoint())
    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    rank = _rank(F.col("doc_id"), F.col("odds"), F.col("favour"), seed)
    # rank/(1+rank) keeps the order and lies between 0 and 1.
    ranked = (sizes.join(broadcast_if_small(sources), same_source)
              .select("source", "size", "rest", rank.alias("rank")).where("rank is not null")
              .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * BINS)))
    upto = Window.partitionBy("source").orderBy("bin")
    cut_bin = (ranked.groupBy("source", "bin")
               .agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
               .withColumn("before", F.sum("words").over(upto) - F.col("words"))
               .where("before < rest and before + words >= rest")
               .select(F.col("source").alias("of_source"), F.col("bin").alias("of_bin"), "before"))
    # In the bin of the cut, a document is taken if that brings the words nearer to the target.
    in_turn = Window.partitionBy("source").orderBy("rank").rowsBetween(
        Window.unboundedPreceding, 0)
    last = (ranked.join(broadcast_if_small(cut_bin),
                        same_source & (F.col("bin") == F.col("of_bin")))
            .withColumn("upto", F.col("before") + F.sum("size").over(in_turn))
            .groupBy("source")
            .agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("rank")))
                 .alias("taken_rank"), F.min("rank").alias("cut_rank")))
    # With no document taken from that bin, everything ranked before it is.
    return (sources.join(last, same_source, "left")
            .select("of_source", "source_size", "target", "certain", "odds",
                    F.col("cut_rank").isNull().alias("take_all"),
                    F.coalesce("taken_rank", F.col("cut_rank") * (1 - 1e-15)).alias("last_rank"))
            .checkpoint())


def with_copies(docs: DataFrame, sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2),
                share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` with ``source_size``, ``target`` and ``copies``.

    ``sizes`` holds doc_id, source, size and favour of the same rows.
    ``favour`` multiplies a document's inclusion odds, for instance by a
    quality score above 0; equal values give all documents of a source equal
    odds.
    """
    plan = _plan(sizes, weights, share, most, seed)
    sampled = F.coalesce(_rank(F.col("doc_id"), F.col("odds"), F.col("favour"), seed)
                         <= F.col("last_rank"),
                         F.col("take_all") & (F.col("odds") > 0))
    return (docs.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", (F.col("certain") + sampled.cast("int")).cast("int")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of every document, all with equal favour."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.lit(1.0).alias("favour")).checkpoint()


def mix_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many words the mix takes of it.

    Columns: doc_id, size, source_size, target, taken.  A NULL text has size
    0, and documents without a source are a source of their own.  The random
    number depends on the id alone, so rows with the same id and source are
    taken equally often.
    """
    sizes = document_sizes(docs)
    return with_copies(sizes, sizes).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select("doc_id", "source", F.lit(1.0).alias("favour"), row)
    return (with_copies(rows, document_sizes(docs))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("row.*"))
