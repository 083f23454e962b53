"""Rebuilding the whole warehouse from staging.

Repeated loads and overlapping exports leave the same invoice in staging several
times.  A rebuild counts each invoice once, as its latest load has it, and
replaces all four tables at one moment: they are written beside the old ones and
checked there, and readers take the newest version that was finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlake.functions.joins import broadcast_if_small
from profitlake.operators import dimensions, facts, quality, versions
from profitlake.operators.layout import with_month_key

DIMENSIONS = ("dim_customer", "dim_item", "dim_date")


def latest_loads(staged: DataFrame) -> DataFrame:
    """Rows of the latest load that holds their invoice; rows without an invoice number all stay.

    Identical rows within a load are real.  Invoices are aggregated before the
    join, so one that many loads repeat is reduced in every task.
    """
    latest = (staged.where(F.col("invoice_no").isNotNull())
              .groupBy(F.col("invoice_no").alias("_invoice")).agg(F.max("created_at").alias("_latest")))
    return (staged.join(latest, F.col("invoice_no") == F.col("_invoice"), "left")
            .where(F.col("invoice_no").isNull() | (F.col("created_at") == F.col("_latest")))
            .drop("_invoice", "_latest"))


def with_own_ids(dim: DataFrame, spec: dimensions.DimensionSpec) -> DataFrame:
    """The dimension without ids that a smaller code already has; an upsert gives those codes new ones."""
    owner = dim.groupBy(F.col(spec.id).alias("_id")).agg(F.min(spec.code).alias("_owner"))
    own = F.when(F.col(spec.code) == F.col("_owner"), F.col(spec.id))
    return dim.join(owner, F.col(spec.id) == F.col("_id")).withColumn(spec.id, own).drop("_id", "_owner")


def rebuild_warehouse(staged: DataFrame, dims: dict[str, DataFrame], root: str, loaded_at=None) -> str:
    """Write the star schema anew from all staged rows as a version under ``root``; return its path.

    Dimensions keep the ids of ``dims`` and take names and dates from all staged rows.  Of
    codes that share an id, all but the smallest get a new one.
    Rows that can't load are stored in ``set_aside`` with their reason.  The version is
    published only if no NULL, key or orphan check finds anything; until then, and after
    a stop, readers keep the version before.
    """
    spark = staged.sparkSession
    version = versions.begin(root)

    def stored(name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        df.write.partitionBy(*partition_by).parquet(f"{version}/{name}")
        return spark.read.schema(df.schema).parquet(f"{version}/{name}")

    tables = {
        "dim_customer": stored("dim_customer", dimensions.upsert_customers(
            with_own_ids(dims["dim_customer"], dimensions.CUSTOMER), staged, loaded_at=loaded_at)),
        "dim_item": stored("dim_item", dimensions.upsert_items(
            with_own_ids(dims["dim_item"], dimensions.ITEM), staged, loaded_at=loaded_at)),
        "dim_date": stored("dim_date", dimensions.extend_dates(
            dims["dim_date"].dropDuplicates(["date_key"]), staged))}
    counting = latest_loads(staged)
    stored("set_aside", quality.with_load_reason(
        counting, tables["dim_customer"], tables["dim_item"], need_invoice=True)
        .where(F.col("reason").isNotNull()))
    loading = facts.resolve_lines(counting.where(F.col("invoice_no").isNotNull()),
                                  tables["dim_customer"], tables["dim_item"])
    tables["fact_sales_profitability"] = stored(
        "fact_sales_profitability", with_month_key(facts.fact_rows(loading, 0, loaded_at))
        .hint("rebalance", "month_key"), "month_key")
    quality.require_clean({
        "null_violations": quality.null_violations(tables),
        "key_violations": quality.key_violations(tables),
        "orphan_facts": quality.orphan_facts(tables["fact_sales_profitability"], tables)})
    versions.finish(spark, version)
    return version


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of the newest finished version under ``root``, none of another."""
    version = versions.latest_path(spark, root)
    if version is None:
        raise FileNotFoundError(f"no finished warehouse under {root}")
    return {name: spark.read.parquet(f"{version}/{name}")
            for name in (*DIMENSIONS, "fact_sales_profitability", "set_aside")}


def labelled_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per fact with its date, codes and names instead of ids."""
    fact = tables["fact_sales_profitability"]
    for name, key in zip(DIMENSIONS, ("customer_id", "item_id", "date_key")):
        fact = fact.join(broadcast_if_small(tables[name].drop("created_at")), key)
    return fact.select("full_date", "cust_code", "item_code", "customer_name", "item_description", "invoice_no",
                       "quantity", "unit_price", "sales_amount", "cost_amount", "profit_amount",
                       "margin_pct", "source_file")
