"""Approximate and probabilistic summaries for cheap answers at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary (``percentile_approx``): both keep a small
mergeable state per group in every task, so one pass and a shuffle of
sketches replace a shuffle of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profitlake.functions.joins import broadcast_if_small
from profitlake.plans.star import dated_lines

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(fact, dim_date, rsd: float = DISTINCT_RSD):
    """Estimated distinct buying customers per calendar month (about 1% error)."""
    lines = dated_lines(fact, dim_date, ["customer_id"],
                        calendar_columns=("date_key", "year", "month"))
    return lines.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"))


def approx_margin_quantiles_by_item(fact, accuracy: int = QUANTILE_ACCURACY):
    """Exact line count and approximate median and 90th percentile of margin per item.

    Each quantile is a margin value of the item's own lines whose rank is
    within ``lines / accuracy`` of the exact rank.
    """
    rows = fact.where(F.col("margin_pct").isNotNull())
    q = F.percentile_approx("margin_pct", [0.5, 0.9], accuracy)
    return (rows.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("item_id", "lines",
                    F.col("q")[0].cast("decimal(18,4)").alias("p50"),
                    F.col("q")[1].cast("decimal(18,4)").alias("p90")))


def heavy_hitter_items(fact, min_share: float = 0.01):
    """Items holding at least ``min_share`` of all fact lines, with their share.

    One pass: per-item counts are combined inside each task, so the shuffle
    carries at most one row per item per task; the grand total is a window
    over the per-item counts (one row per item).  The counts are exact, so
    every reported share is exact and no item is missed or wrongly added.
    """
    per = fact.groupBy("item_id").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    shares = per.select("item_id", (F.col("rows") / total).alias("share"))
    return shares.where(F.col("share") >= min_share)


def membership_flags(candidates: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """For each distinct non-NULL ``key`` of ``candidates``: is it in ``known``?

    Exact: no misses and no false alarms.  The candidate set is broadcast
    after a size check and ``known`` is only scanned and semi-joined
    against it, so the (large) known set is never shuffled when the
    candidates are few; otherwise both sides shuffle as distinct keys.
    """
    cands = candidates.where(F.col(key).isNotNull()).select(key).distinct()
    probe = broadcast_if_small(cands)
    found = (known.select(key).join(probe, key, "left_semi").distinct()
             .withColumn("hit", F.lit(True)))
    return (cands.join(found, key, "left")
            .select(key, F.coalesce(F.col("hit"), F.lit(False)).alias("may_be_loaded")))


def sample_per_group(df: DataFrame, group: str, n: int, seed: int, id_col: str = "id",
                     oversample: int = 4, slack: int = 40) -> DataFrame:
    """``min(n, size)`` rows drawn uniformly without replacement from each group.

    Each row gets a pseudo-random key from a hash of its id and the seed, so
    the same seed gives the same sample however the data is partitioned.
    The ``n`` smallest keys of a group are a uniform sample.  To avoid
    ranking whole groups, only rows whose key falls below a per-group
    threshold that keeps about ``oversample * n + slack`` rows are ranked;
    any group left short (vanishingly rare) is ranked in full.  A NULL
    group value forms its own group.
    """
    cols = df.columns
    keyed = (df.withColumn("_g", F.coalesce(F.concat(F.lit("v"), F.col(group).cast("string")),
                                            F.lit("null")))
             .withColumn("_u", (F.xxhash64(F.lit(seed), F.col(id_col)).cast("double")
                                + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)))
    sizes = keyed.groupBy("_g").agg(F.count(F.lit(1)).alias("_size"))
    keep = F.least(F.lit(1.0), F.lit(float(oversample * n + slack)) / F.col("_size"))
    sized = keyed.join(broadcast_if_small(sizes), "_g")
    rank = Window.partitionBy("_g").orderBy("_u", id_col)
    picked = (sized.where(F.col("_u") < keep)
              .withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= n))
    got = picked.groupBy("_g").agg(F.count(F.lit(1)).alias("_got"))
    short = (sizes.join(got, "_g", "left")
             .where(F.coalesce(F.col("_got"), F.lit(0)) < F.least(F.lit(n), F.col("_size")))
             .select("_g"))
    if short.limit(1).count() > 0:
        redo = (sized.join(short, "_g", "left_semi")
                .withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= n))
        picked = picked.join(short, "_g", "left_anti").unionByName(redo)
    return picked.select(*cols)
