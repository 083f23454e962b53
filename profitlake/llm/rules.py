"""Quality rules whose thresholds adapt to the language and the source of a text.

Each document is measured once.  The measures of every language and source go into
quantile sketches, which merge: tasks merge theirs into one for each group, groups merge
into one for each language, and sketches kept from earlier loads can be merged in.  The
sketches give every group its own limits, and each document is judged by those of its group.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from profitlake.functions.joins import broadcast_if_small
from profitlake.session import scratch_path

#: Rules that hold everywhere: fewest words, and most words in repeated windows, in percent.
MIN_WORDS, MAX_REPEATED = 50, 50
SYMBOLS = b"#*$%&|<>"

#: Measure -> its value from the counts of a text, and the least spread that counts as one.
MEASURES = {
    "word_length": ("word_chars / n_words", 0.25),
    "symbols_per_word": ("n_symbols / n_words", 0.05),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1),
    "repeated_words": ("n_repeat_words / n_words", 0.1),
}
#: Spreads that a document may lie outside the middle half of its group.
REACH = 4.0
#: Documents a group needs for limits of its own, and the size of its sketches.
OWN_LIMITS, SKETCH_SIZE = 200, 800

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SPACE = re.compile(r"[ \t-\r]+")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in ``words``."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True,
                                 return_counts=True)
    again, covered = times[window] > 1, np.zeros(len(words), bool)
    for offset in range(3):
        covered[offset:offset + len(again)] |= again
    return int(covered.sum())


def counts(text: str | None) -> tuple[int, ...]:
    """The ``_COUNTS`` of one text; zeros for NULL.

    Words end at ASCII white space.  Only lines that hold a word count.
    """
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(_SPACE.sub("", text or "")),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in _COUNTS]))
def _counted(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([counts(t) for t in texts], columns=_COUNTS)


def _measure(name: str) -> Column:
    fields = re.sub(r"\w+", lambda field: f"counts.{field[0]}", MEASURES[name][0])
    return F.expr(fields)


def base_failed() -> Column:
    """Too short, or mostly repeated; NULL never."""
    words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED * words)


def sketches(counted: DataFrame) -> DataFrame:
    """Quantile sketches of each measure by lang and source, over documents that pass the base rules."""
    return (counted.where(~base_failed()).groupBy("lang", "source")
            .agg(F.count(F.lit(1)).alias("n"),
                 *(F.kll_sketch_agg_double(_measure(m), SKETCH_SIZE).alias(m) for m in MEASURES)))


def limits(by_group: DataFrame, least: int = OWN_LIMITS) -> DataFrame:
    """(lang, source, limits) from sketches; rows of one group, as of several loads, are merged.

    ``limits`` holds the lowest and highest usual value of each measure.  A group of fewer than
    ``least`` documents takes the limits of its language, and a rare language those of all.
    """
    merged = (by_group.rollup("lang", "source")
              .agg(F.grouping_id().alias("level"), F.sum("n").alias("n"),
                   *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)))

    def fence(name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        reach = REACH * F.greatest(high - low, F.lit(MEASURES[name][1]))
        return F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(name)

    def key(level: Column) -> Column:
        """What a group shares with the others of its level: 0 itself, 1 its language, 3 nothing."""
        return F.to_json(F.struct(level.alias("level"), F.when(level < 3, F.col("lang")).alias("lang"),
                                  F.when(level < 1, F.col("source")).alias("source")))

    fences = merged.select(key(F.col("level").cast("int")).alias("key"), "n",
                           F.struct(*map(fence, MEASURES)).alias("limits"))
    levels = F.explode(F.array(F.lit(0), F.lit(1), F.lit(3))).alias("level")
    wanted = (by_group.select("lang", "source").distinct().select("lang", "source", levels)
              .withColumn("key", key(F.col("level"))))
    enough = (F.col("n") >= least) | (F.col("level") == 3)
    return (wanted.join(fences, "key").where(enough).groupBy("lang", "source")
            .agg(F.min_by("limits", "level").alias("limits")))


def judged(counted: DataFrame, usual: DataFrame) -> DataFrame:
    """``counted`` with ``base_failed`` and ``kept``: whether all measures lie within the limits."""
    usual = broadcast_if_small(usual.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                                            "limits"))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    within = F.lit(True)
    for name in MEASURES:
        within &= _measure(name).between(F.col(f"limits.{name}.low"), F.col(f"limits.{name}.high"))
    # Without a passing document there are no limits, and nothing to keep either.
    return (counted.join(usual, same, "left").withColumn("base_failed", base_failed())
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(within))
            .drop("_lang", "_source", "limits"))


def rule_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, its counts, base_failed and kept.

    NULL and blank texts have no words and fail.  Documents without a language or source form
    groups of their own.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "rules")
    docs.select("doc_id", "lang", "source", _counted("text").alias("counts")).write.parquet(folder)
    counted = spark.read.parquet(folder)
    sketches(counted).write.parquet(f"{folder}-sketches")
    usual = limits(spark.read.parquet(f"{folder}-sketches"))
    return judged(counted, usual).select(
        "doc_id", *(f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                            "n_repeat_words")), "base_failed", "kept")


def keep_usual(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules; all columns unchanged.

    Texts are measured twice, once for the limits and once for the verdict, and never shuffled.
    """
    spark = docs.sparkSession
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    counted = docs.select("lang", "source", row, _counted("text").alias("counts"))
    folder = scratch_path(spark, "rules")
    sketches(counted).write.parquet(folder)
    return judged(counted, limits(spark.read.parquet(folder))).where("kept").select("row.*")
