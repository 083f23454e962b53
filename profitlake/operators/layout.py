"""Rewriting the fact table for cheap selective reads.

Parquet has no indexes; what replaces them is layout.  The fact is written
partitioned by invoice month (``month_key`` = yyyymm), so a month filter
prunes whole folders; inside a month, rows are range-partitioned and sorted
by customer and item, so row-group min/max statistics skip most files for a
customer or item filter; and ``invoice_no`` gets a Parquet bloom filter, so
point lookups of an invoice number skip row groups that cannot hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlake.operators.versions import read_latest, write_version
from profitlake.schemas import STAGING

LOOKUP_OPTIONS = {
    "parquet.bloom.filter.enabled#invoice_no": "true",
    "parquet.bloom.filter.expected.ndv#invoice_no": "1000000",
}


def with_month_key(fact: DataFrame) -> DataFrame:
    return fact.withColumn("month_key", (F.col("date_key") / 100).cast("int"))


def write_for_lookup(fact: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the fact at ``path`` laid out for month, customer, item and invoice reads.

    Range partitioning on (month, customer, item) spreads a customer that
    holds many rows over several tasks by item, instead of one task per
    month or per customer.
    """
    keyed = with_month_key(fact)
    keys = ["month_key", "customer_id", "item_id"]
    ranged = (keyed.repartitionByRange(partitions, *keys) if partitions
              else keyed.repartitionByRange(*keys))
    (ranged.sortWithinPartitions(*keys)
     .write.mode("errorifexists").options(**LOOKUP_OPTIONS)
     .partitionBy("month_key").parquet(path))


def read_for_lookup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_staging_for_lookup(staged: DataFrame, path: str) -> None:
    """Write staging at ``path`` laid out for reads by date, invoice, customer and item.

    Rows are ranged and sorted by invoice date, so the statistics of files and
    row groups let a date filter skip other dates, and bloom filters let the
    three lookups by text skip row groups that cannot hold the value.  Each
    write is a new version; readers take the latest.
    """
    options = {f"parquet.bloom.filter.enabled#{c}": "true"
               for c in ("invoice_no", "cust_code", "item_code")}
    keys = ["invoice_date", "cust_code", "id"]
    ordered = staged.repartitionByRange(*keys).sortWithinPartitions(*keys)
    write_version(ordered, path, options=options)


def read_staging_for_lookup(spark: SparkSession, path: str) -> DataFrame:
    return read_latest(spark, path, STAGING)
