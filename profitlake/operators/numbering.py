"""Gaps in invoice numbering.

Invoice numbers form series: the same text in front and the same number of digits.
Nearly all invoices may belong to one series, so its numbers are searched in ranges of
equal width; only the first and last number of each range meet those of the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlake.plans.star import calendar

#: Numbers in one range.
RANGE = 1 << 16
_NUMBERED = r"(?s)\A(|.*[^0-9])([0-9]{1,18})\z"
_SERIES = ["prefix", "digits"]


def _next(columns: list[str], order: str, *keys: str) -> Column:
    return F.lead(F.struct(*columns)).over(Window.partitionBy(*keys).orderBy(order)).alias("next")


def invoice_number_gaps(fact: DataFrame, dim_date: DataFrame, width: int = RANGE) -> DataFrame:
    """One row per run of absent numbers between two present ones of a series.

    Columns: first_missing and last_missing, written like the series; missing, how many; date_before,
    the latest date on the invoice before the gap, and date_after, the earliest on the one after.  Values
    without 1 to 18 digits at their end belong to no series.
    """
    invoices = (fact.select("invoice_no", "date_key").join(calendar(dim_date), "date_key", "left")
                .groupBy("invoice_no").agg(F.min("full_date").alias("first"), F.max("full_date").alias("last"))
                .where(F.col("invoice_no").rlike(_NUMBERED)))
    digits = F.regexp_extract("invoice_no", _NUMBERED, 2)
    numbers = invoices.select(
        F.regexp_extract("invoice_no", _NUMBERED, 1).alias("prefix"), F.length(digits).alias("digits"),
        digits.cast("long").alias("number"), "first", "last").withColumn("range", F.expr(f"number DIV {width}"))
    within = numbers.select(*_SERIES, "number", "last", _next(["number", "first"], "number", *_SERIES, "range"))
    edges = (numbers.groupBy(*_SERIES, "range")
             .agg(F.min(F.struct("number", "first")).alias("head"), F.max(F.struct("number", "last")).alias("tail"))
             .select(*_SERIES, "tail.number", "tail.last",
                     F.lead("head").over(Window.partitionBy(*_SERIES).orderBy("range")).alias("next")))

    def written(number: Column) -> Column:
        return F.concat("prefix", F.lpad(number.cast("string"), F.col("digits"), F.lit("0")))

    return (within.unionByName(edges).where(F.col("next.number") > F.col("number") + 1)
            .select(written(F.col("number") + 1).alias("first_missing"),
                    written(F.col("next.number") - 1).alias("last_missing"),
                    (F.col("next.number") - F.col("number") - 1).alias("missing"),
                    F.col("last").alias("date_before"), F.col("next.first").alias("date_after")))
