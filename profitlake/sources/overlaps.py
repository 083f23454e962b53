"""Exports that repeat part of each other.

Every distinct line is reduced to the files that print it and how often.  Lines
printed by the same files equally often are then added up, and only these few
kinds of lines are compared pair by pair, not the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlake.functions.joins import broadcast_if_small
from profitlake.schemas import LINE_FIELDS
from profitlake.session import ensure_checkpoint_dir
from profitlake.sources.reports import accepted_lines, parse_reports


def overlapping_exports(files: DataFrame) -> DataFrame:
    """One row per pair of exports that share accepted lines, of identical exports only the first path.

    Columns: path_a, path_b; lines_a and lines_b, all accepted lines; shared_lines and shared_amount, what
    would count twice if both were loaded; and the first and last line number in each of a shared line.
    """
    ensure_checkpoint_dir(files.sparkSession)
    first = files.groupBy(F.sha2("content", 256).alias("sha")).agg(F.min("path").alias("path")).select("path")
    own = files.join(broadcast_if_small(first), "path", "left_semi")
    digest = F.md5(F.to_json(F.struct(*LINE_FIELDS), {"ignoreNullFields": "false"}).cast("binary"))
    lines = (accepted_lines(parse_reports(own))
             .groupBy(F.col("source_path").alias("path"), digest.alias("digest"), "amount")
             .agg(F.count(F.lit(1)).alias("times"), F.min("line_no").alias("first"), F.max("line_no").alias("last"))
             .checkpoint())
    totals = lines.groupBy("path").agg(F.sum("times").alias("lines"))

    places = F.array_sort(F.collect_list(F.struct("path", "times", "first", "last")))
    shared = lines.groupBy("digest", "amount").agg(places.alias("places")).where(F.size("places") > 1)
    kind = F.md5(F.to_json(F.transform("places", lambda p: F.struct(p.path, p.times))).cast("binary"))
    shared = shared.withColumn("kind", kind).checkpoint()
    sums = shared.groupBy("kind").agg(F.count(F.lit(1)).alias("distinct"), F.sum("amount").alias("amount"))
    printed = (shared.select("kind", F.inline("places")).groupBy("kind", "path", "times")
               .agg(F.min("first").alias("first"), F.max("last").alias("last")))

    def side(name: str) -> DataFrame:
        return printed.select("kind", *(F.col(c).alias(f"{c}_{name}") for c in ("path", "times", "first", "last")))

    both = F.least("times_a", "times_b")
    pairs = (side("a").join(side("b"), "kind").where("path_a < path_b").join(sums, "kind")
             .groupBy("path_a", "path_b")
             .agg(F.sum(both * F.col("distinct")).alias("shared_lines"),
                  F.sum(both * F.col("amount")).cast("decimal(28,4)").alias("shared_amount"),
                  *(found(f"{edge}_{name}").cast("int").alias(f"{edge}_line_{name}")
                    for name in "ab" for edge, found in (("first", F.min), ("last", F.max)))))
    for name in "ab":
        pairs = pairs.join(totals.select(F.col("path").alias(f"path_{name}"), F.col("lines").alias(f"lines_{name}")),
                           f"path_{name}")
    return pairs.select("path_a", "path_b", "lines_a", "lines_b", "shared_lines", "shared_amount",
                        "first_line_a", "last_line_a", "first_line_b", "last_line_b")
