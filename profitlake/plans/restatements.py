"""Sales as they were known at each month end.

Every load replaces the invoices it holds.  Instead of adding up all known lines
for each month end, a load's sums are added when it arrives and taken back when a
later load replaces its invoice; running totals over these changes give the
figures of every month end from one pass over staging.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlake.functions.calendar import utc_date
from profitlake.plans.star import to_date


def load_changes(staged: DataFrame) -> DataFrame:
    """(changed_at, sales_month, lines, amounts, amount): what each load adds and takes back.

    ``amounts`` counts the lines with an amount, so that sums over none stay NULL.
    Lines are first summed per invoice, load and month, which reduces an invoice with
    very many lines in every task.
    """
    held = (staged.where(F.col("invoice_no").isNotNull())
            .groupBy("invoice_no", "created_at", F.trunc("invoice_date", "month").alias("sales_month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count("amount").alias("amounts"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,4)").alias("amount")))
    loads = (held.groupBy("invoice_no", "created_at")
             .agg(F.collect_list(F.struct("sales_month", "lines", "amounts", "amount")).alias("sums")))
    next_load = F.lead("created_at").over(Window.partitionBy("invoice_no").orderBy("created_at"))
    return (loads.withColumn("replaced_at", next_load)
            .select("created_at", "replaced_at", F.inline("sums")).where(F.col("sales_month").isNotNull())
            .select("sales_month", "lines", "amounts", "amount", F.explode(F.array(
                F.struct(F.col("created_at").alias("at"), F.lit(1).alias("sign")),
                F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("sign")))).alias("change"))
            .where(F.col("change.at").isNotNull())
            .select(F.col("change.at").alias("changed_at"), "sales_month",
                    *((F.col("change.sign") * F.col(c)).alias(c) for c in ("lines", "amounts", "amount"))))


def sales_restatements(staged: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Sales of every month as known at each month end from ``first`` to ``last``.

    Columns: known_at, sales_month, lines, sales and change, the difference from the same
    month's sales at the month end before (NULL when either is missing).  A month end knows
    the loads made up to the end of that day, UTC.
    """
    first, last = to_date(first), to_date(last)
    known = F.greatest(F.last_day(utc_date(F.col("changed_at"))), F.lit(first))
    steps = (load_changes(staged).groupBy("sales_month", known.alias("known_at"))
             .agg(*(F.sum(c).alias(c) for c in ("lines", "amounts", "amount")))
             .where(F.col("known_at") <= F.lit(last)))
    # One row per pair of months from here on.
    order = Window.partitionBy("sales_month").orderBy("known_at")
    until = F.coalesce(F.last_day(F.add_months(F.lead("known_at").over(order), -1)), F.lit(last))
    running = [F.sum(c).over(order).alias(c) for c in ("lines", "amounts", "amount")]
    months = F.sequence(F.trunc("known_at", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    shown = (steps.select("sales_month", "known_at", until.alias("until"), *running)
             .select("sales_month", "lines", "amounts", "amount", F.explode(months).alias("month"))
             .where("lines > 0")
             .select(F.last_day("month").alias("known_at"), "sales_month", "lines",
                     F.when(F.col("amounts") > 0, F.col("amount")).cast("decimal(28,4)").alias("sales")))
    before = F.lag("sales").over(order)
    follows = F.lag("known_at").over(order) == F.last_day(F.add_months("known_at", -1))
    return shown.withColumn("change", F.when(follows, F.col("sales") - before).cast("decimal(28,4)"))
