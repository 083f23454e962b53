"""Setting up the warehouse: typed tables, filled from the report exports.

The fact table is written last.  As long as it is empty a run starts over and
replaces what a stopped run left; once it has rows, a run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlake.operators import dimensions, facts, quality, versions
from profitlake.operators.layout import with_month_key
from profitlake.plans import views
from profitlake.sources import csv_export, landing, reports, staging

STAGING_TABLE = "staging.customer_item_profitability"
FACT_TABLE = "warehouse.fact_sales_profitability"


def warehouse_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The typed warehouse tables by their short names."""
    return {name.partition(".")[2]: spark.table(name) for name in views.TYPED_TABLES if name != STAGING_TABLE}


def _fill(df: DataFrame, table: str) -> DataFrame:
    """Make ``df`` the content of a table; return the table."""
    spark = df.sparkSession
    df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    return spark.table(table)


def first_load(files: DataFrame, root: str) -> None:
    """Create the warehouse under ``root`` and load the accepted lines of all exports into it.

    Of byte-identical exports only the earliest counts.  Lines go through the normalized CSV
    into staging, then into the dimensions and the fact.  Rejected lines, and lines that can't
    load, are stored under ``root`` with their reason.  A table or view with other columns
    under one of the names raises ``views.OtherTable`` before anything is written.
    """
    spark, root = files.sparkSession, root.rstrip("/")
    views.create_warehouse(spark, root)
    if spark.table(FACT_TABLE).isEmpty():
        parsed = reports.parse_reports(landing.first_copies(files))
        versions.write_version(reports.rejected_lines(parsed), f"{root}/rejected")
        csv_export.write_normalized_csv(reports.accepted_lines(parsed), f"{root}/normalized")
        staged = _fill(staging.stage_lines(csv_export.read_normalized_csv(spark, f"{root}/normalized"), 0),
                       STAGING_TABLE)
        none = {name: spark.createDataFrame([], df.schema) for name, df in warehouse_tables(spark).items()}
        dims = {"dim_customer": dimensions.upsert_customers(none["dim_customer"], staged),
                "dim_item": dimensions.upsert_items(none["dim_item"], staged),
                "dim_date": dimensions.extend_dates(none["dim_date"], staged)}
        dims = {name: _fill(df, f"warehouse.{name}") for name, df in dims.items()}
        unloadable = quality.with_load_reason(staged, dims["dim_customer"], dims["dim_item"], need_invoice=True)
        versions.write_version(unloadable.where(F.col("reason").isNotNull()), f"{root}/set_aside")
        load = facts.load_facts(staged, dims["dim_customer"], dims["dim_item"], 0, need_invoice=False)
        tables = {**dims, "fact_sales_profitability": load.facts}
        quality.require_clean({
            "null_violations": quality.null_violations(tables), "key_violations": quality.key_violations(tables),
            "orphan_facts": quality.orphan_facts(load.facts, dims)})
        _fill(with_month_key(load.facts).hint("rebalance", "month_key"), FACT_TABLE)
    views.publish_views(spark, STAGING_TABLE)
