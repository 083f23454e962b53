"""Reading the landing, staging and warehouse tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitlake.session import share_library

TABLES = (
    "report_files",
    "staged_lines",
    "dim_customer",
    "dim_item",
    "dim_date",
    "fact_sales_profitability",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as ``<folder>/<name>.parquet``."""
    share_library(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Warehouse:
    """Lazy handles on the tables under one folder.

    Each attribute is a fresh DataFrame over the Parquet files, so Catalyst
    prunes columns and pushes filters into every scan independently.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def report_files(self) -> DataFrame:
        return self.table("report_files")

    @property
    def staged_lines(self) -> DataFrame:
        return self.table("staged_lines")

    @property
    def dim_customer(self) -> DataFrame:
        return self.table("dim_customer")

    @property
    def dim_item(self) -> DataFrame:
        return self.table("dim_item")

    @property
    def dim_date(self) -> DataFrame:
        return self.table("dim_date")

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_sales_profitability")
