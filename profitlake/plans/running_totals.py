"""Report totals kept current load by load, without adding up history again.

A load is all staged lines with one ``created_at``.  It replaces the invoices it
holds, so its sums are added and those of the invoices' earlier load taken back.
Totals also change as days pass: a line leaves the week's sales when the week ends,
and a customer is lost once idle for too long.  Both kinds of change are stored as
steps, each with the moment it happens, and a load's totals are the sum of all steps
up to it.  There is at most one step for each load, calendar day and measure.

Each update writes a new version under its folder and publishes it with one marker:

- ``sums``: the new loads per invoice, customer and day, to take them back later;
- ``changes``: what the loads add and take back per customer and day;
- ``steps``: all steps, the new ones included;
- ``totals``: one row for each new load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitlake.functions.calendar import utc_date
from profitlake.functions.joins import broadcast_if_small
from profitlake.operators import versions
from profitlake.plans.mart import LOST_IDLE_DAYS

SUMS = ("invoice_no string, created_at timestamp, cust_code string, invoice_date date, "
        "lines long, amounts long, amount decimal(28,4)")
CHANGES = "at long, cust_code string, invoice_date date, lines long, amounts long, amount decimal(28,4)"
STEPS = "measure string, at long, customers long, amounts long, amount decimal(28,4)"
TOTALS = ("loaded_at timestamp, as_of date, sales_today decimal(28,4), sales_wtd decimal(28,4), "
          "sales_mtd decimal(28,4), sales_ytd decimal(28,4), lost_customers long, lost_sales decimal(28,4)")
PERIODS = ("sales_today", "sales_wtd", "sales_mtd", "sales_ytd")
LOST = "lost_sales"
_DAY = 86_400_000_000


def _start(date: Column) -> Column:
    """Microseconds from 1970 to the start of a day, UTC."""
    return F.unix_date(date).cast("long") * _DAY


def _summed(*columns: str) -> list[Column]:
    """Sums that keep their columns' types; ``amount`` is a decimal."""
    return [F.sum(c).cast("decimal(28,4)" if c == "amount" else "long").alias(c) for c in columns]


def _stored(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """The rows that all finished updates wrote to ``table``."""
    paths = [f"{root.rstrip('/')}/{run}/{table}" for run in versions.finished_runs(spark, root)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def load_sums(staged: DataFrame) -> DataFrame:
    """Lines and amounts per invoice, load, customer and day; ``amounts`` counts those not NULL."""
    return staged.groupBy("invoice_no", "created_at", "cust_code", "invoice_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count("amount").alias("amounts"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,4)").alias("amount"))


def load_changes(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """What the ``new`` loads add, and what they take back of ``earlier`` ones or each other."""
    new = new.where(F.col("invoice_no").isNotNull())
    touched = new.select("invoice_no").distinct()
    held = (new.withColumn("is_new", F.lit(True)).unionByName(
        earlier.join(broadcast_if_small(touched, bound=new), "invoice_no", "left_semi")
        .withColumn("is_new", F.lit(False))))
    loads = held.select("invoice_no", "created_at", "is_new").distinct()
    following = Window.partitionBy("invoice_no").orderBy("created_at")
    loads = loads.select("invoice_no", "created_at", F.lead("created_at").over(following).alias("replaced_at"),
                         F.lead("is_new").over(following).alias("by_new"))
    moments = F.array(F.when(F.col("is_new"), F.struct(F.unix_micros("created_at").alias("at"), F.lit(1).alias("sign"))),
                      F.when(F.col("by_new"), F.struct(F.unix_micros("replaced_at").alias("at"), F.lit(-1).alias("sign"))))
    return (held.where(F.col("invoice_date").isNotNull()).join(loads, ["invoice_no", "created_at"])
            .select("cust_code", "invoice_date", "lines", "amounts", "amount", F.explode(moments).alias("moment"))
            .where(F.col("moment").isNotNull())
            .select(F.col("moment.at").alias("at"), "cust_code", "invoice_date",
                    *((F.col("moment.sign") * F.col(c)).alias(c) for c in ("lines", "amounts", "amount")))
            .groupBy("at", "cust_code", "invoice_date").agg(*_summed("lines", "amounts", "amount")))


def sales_steps(changes: DataFrame) -> DataFrame:
    """When each change enters and leaves the sales of its day, week, month and year."""
    day, at = F.col("invoice_date"), F.col("at")
    ends = (F.date_add(day, 1), F.date_add(F.trunc(day, "week"), 7),
            F.add_months(F.trunc(day, "month"), 1), F.add_months(F.trunc(day, "year"), 12))
    # Lines dated ahead count at once in every period but today's.
    begins = (F.greatest(at, _start(day)), at, at, at)
    spans = F.array(*(F.struct(F.lit(name).alias("measure"), begin.alias("begin"), _start(end).alias("end"))
                      for name, begin, end in zip(PERIODS, begins, ends)))
    sign = F.when(F.col("at") == F.col("span.begin"), 1).otherwise(-1)
    return (changes.groupBy("at", "invoice_date").agg(*_summed("amounts", "amount"))
            .select(F.explode(spans).alias("span"), "amounts", "amount").where("span.begin < span.end")
            .select("span", "amounts", "amount", F.explode(F.array("span.begin", "span.end")).alias("at"))
            .select("span.measure", "at", F.lit(0).cast("long").alias("customers"),
                    (sign * F.col("amounts")).alias("amounts"), (sign * F.col("amount")).alias("amount")))


def lost_steps(changes: DataFrame, earlier: DataFrame, since: int) -> DataFrame:
    """How lost customers and their sales change, against what ``earlier`` changes alone would give.

    Only customers in ``changes`` are looked at.  A customer is lost while holding lines
    but none from the last ``LOST_IDLE_DAYS`` days.  ``since`` is the moment of the latest
    earlier load.
    """
    changes = changes.where(F.col("cust_code").isNotNull())
    touched = changes.select("cust_code").distinct()
    before = (earlier.join(broadcast_if_small(touched, bound=changes), "cust_code", "left_semi")
              .groupBy("cust_code", "invoice_date").agg(*_summed("lines", "amounts", "amount"))
              .withColumns({"at": F.lit(since).cast("long"), "sign": F.explode(F.array(F.lit(1), F.lit(-1)))}))
    idle = F.greatest("at", _start(F.date_add("invoice_date", LOST_IDLE_DAYS + 1)))
    zero, none = F.lit(0).cast("long"), F.lit(0).cast("decimal(28,4)")
    moments = F.array(
        F.struct("at", "lines", F.col("lines").alias("recent"), "amounts", "amount"),
        F.struct(idle.alias("at"), zero.alias("lines"), (-F.col("lines")).alias("recent"), zero.alias("amounts"),
                 none.alias("amount")))
    so_far = Window.partitionBy("sign", "cust_code").orderBy("at")
    is_lost = (F.col("lines") > 0) & (F.col("recent") == 0)
    measures = ("customers", "amounts", "amount")
    return (before.unionByName(changes.withColumn("sign", F.lit(1)))
            .select("sign", "cust_code", F.inline(moments))
            .groupBy("sign", "cust_code", "at").agg(*_summed("lines", "recent", "amounts", "amount"))
            .select("sign", "cust_code", "at", *(F.sum(c).over(so_far).alias(c)
                                                 for c in ("lines", "recent", "amounts", "amount")))
            .withColumn("customers", F.lit(1))
            .withColumns({c: F.when(is_lost, F.col(c)).otherwise(0) for c in measures})
            .select(F.lit(LOST).alias("measure"), "at", *(
                (F.col("sign") * (F.col(c) - F.coalesce(F.lag(c).over(so_far), F.lit(0)))).alias(c)
                for c in measures)))


def totals_at(steps: DataFrame, loads: DataFrame) -> DataFrame:
    """The report totals right after each of ``loads`` (one column, ``created_at``)."""
    asked = loads.select(F.explode(F.array(*map(F.lit, (*PERIODS, LOST)))).alias("measure"),
                         F.unix_micros("created_at").alias("at"), F.col("created_at").alias("loaded_at"))
    # All steps of the same moment count, as the window's frame ends with the last of them.
    so_far = Window.partitionBy("measure").orderBy("at")
    found = (steps.unionByName(asked, allowMissingColumns=True)
             .select("measure", "loaded_at", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c)
                                               for c in ("customers", "amounts", "amount")))
             .where(F.col("loaded_at").isNotNull()))

    def total(name: str) -> Column:
        return F.max(F.when((F.col("measure") == name) & (F.col("amounts") > 0), F.col("amount"))
                     ).cast("decimal(28,4)").alias(name)

    return (found.groupBy("loaded_at").agg(
        *map(total, PERIODS), F.max(F.when(F.col("measure") == LOST, F.col("customers"))).alias("lost_customers"),
        total(LOST)).withColumn("as_of", utc_date(F.col("loaded_at"))))


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """The report totals after every load taken so far, one row each."""
    return _stored(spark, root, "totals", TOTALS)


def update_totals(staged: DataFrame, root: str) -> DataFrame:
    """Take the loads in ``staged`` that ``root`` doesn't hold yet; return the totals after every load.

    ``staged`` may hold earlier loads too; each counts once.  A load that is new but older
    than the latest one taken raises ``ValueError``, since totals were already reported
    without it.  An update that stops part-way changes nothing.  Run one at a time.
    """
    spark = staged.sparkSession
    taken = read_totals(spark, root)
    latest = taken.agg(F.max("loaded_at").alias("at"), F.max(F.unix_micros("loaded_at")).alias("micros")).first()
    created = F.unix_micros("created_at")
    if latest.at is not None:
        old = staged.where(created <= latest.micros).select(F.col("created_at").alias("loaded_at")).distinct()
        missed = old.join(taken, "loaded_at", "left_anti").first()
        if missed:
            raise ValueError(f"load of {missed.loaded_at} is older than the latest one taken, {latest.at}")
        staged = staged.where(created > latest.micros)

    version = versions.begin(root)
    load_sums(staged.where(F.col("created_at").isNotNull())).write.parquet(f"{version}/sums")
    new = spark.read.schema(SUMS).parquet(f"{version}/sums")
    if new.isEmpty():
        return taken
    load_changes(new, _stored(spark, root, "sums", SUMS)).write.parquet(f"{version}/changes")
    changes = spark.read.schema(CHANGES).parquet(f"{version}/changes")
    runs = versions.finished_runs(spark, root)
    steps = sales_steps(changes).unionByName(
        lost_steps(changes, _stored(spark, root, "changes", CHANGES), latest.micros or 0))
    if runs:
        steps = steps.unionByName(spark.read.schema(STEPS).parquet(f"{root.rstrip('/')}/{runs[-1]}/steps"))
    (steps.groupBy("measure", "at").agg(*_summed("customers", "amounts", "amount"))
     .write.parquet(f"{version}/steps"))
    totals_at(spark.read.schema(STEPS).parquet(f"{version}/steps"), new.select("created_at").distinct()
              ).write.parquet(f"{version}/totals")
    versions.finish(spark, version)
    return read_totals(spark, root)
