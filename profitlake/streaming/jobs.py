"""Streaming jobs: report exports and staging loads processed as they land.

Each job is a Structured Streaming query with a checkpoint folder; stopping
and starting it again with the same checkpoint resumes at the first
unfinished micro-batch.  Outputs go through ``sinks`` so a replayed
micro-batch replaces, never duplicates, what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlake.operators import facts, quality
from profitlake.schemas import PROFITABILITY_REPORT, STAGING, ReportLayout
from profitlake.sources import reports
from profitlake.streaming import sinks

# Columns of Spark's binary file source.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def report_file_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 20,
                       strip_prefix: str | None = None) -> DataFrame:
    """Report exports landing under ``landing_dir``, as a stream of landing rows.

    Files are taken oldest first by modification time.  ``maxFileAge`` is
    set far out so that a file arriving late with an old timestamp is still
    picked up.  ``strip_prefix`` turns the file URI into the landing path.
    """
    raw = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
           .option("recursiveFileLookup", "true")
           .option("maxFilesPerTrigger", files_per_trigger)
           .option("latestFirst", "false")
           .option("maxFileAge", "36500d")
           .load(landing_dir))
    path = F.col("path")
    if strip_prefix:
        path = F.regexp_replace(path, "^" + strip_prefix.replace(".", r"\.").rstrip("/"), "")
    return raw.select(path.alias("path"), F.col("modificationTime").alias("modified_at"),
                      "length", "content")


def start_report_ingest(files: DataFrame, out_root: str, checkpoint: str,
                        layout: ReportLayout = PROFITABILITY_REPORT, available_now: bool = True):
    """Parse each micro-batch of exports; write accepted lines, rejects and summaries."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        classified = reports.classify_lines(reports.read_report_lines(batch), layout).cache()
        try:
            sinks.write_epoch(reports.accepted_lines(classified), f"{out_root}/accepted", epoch_id)
            sinks.write_epoch(reports.rejected_lines(classified, layout), f"{out_root}/rejects",
                              epoch_id)
            sinks.write_epoch(reports.ingest_summary(batch, classified), f"{out_root}/summary",
                              epoch_id)
        finally:
            classified.unpersist()

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def staging_stream(spark: SparkSession, staging_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Staging loads landing as Parquet files under ``staging_dir``, oldest first."""
    return (spark.readStream.schema(STAGING)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("maxFileAge", "36500d")
            .option("recursiveFileLookup", "true")
            .parquet(staging_dir))


def _start_update_aggregate(agg: DataFrame, out_root: str, checkpoint: str, available_now: bool):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        sinks.write_epoch(batch, out_root, epoch_id)

    writer = (agg.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_daily_sales(staged: DataFrame, out_root: str, checkpoint: str, available_now=True):
    """Keep lines and amount per invoice date current; late lines update old dates.

    No watermark: every date stays open, since back-dated corrections can
    arrive months late.  State holds one row per calendar day.
    """
    agg = (staged.where(F.col("invoice_date").isNotNull()).groupBy("invoice_date")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")))
    return _start_update_aggregate(agg, out_root, checkpoint, available_now)


def start_customer_last_order(staged: DataFrame, out_root: str, checkpoint: str,
                              available_now=True):
    """Keep each customer code's latest invoice date and running staged totals."""
    agg = (staged.where(F.col("cust_code").isNotNull()).groupBy("cust_code")
           .agg(F.max("invoice_date").alias("last_invoice_date"),
                F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")))
    return _start_update_aggregate(agg, out_root, checkpoint, available_now)


def start_fact_append(staged: DataFrame, store: facts.WarehouseStore, checkpoint: str,
                      since, available_now=True):
    """Load each staging load (one ``created_at``) into the warehouse, in order.

    A micro-batch may hold many loads; they are taken in one pass that leaves the
    warehouse as loading them one after another would, dimensions before facts.
    If one breaks a rule, those before it are loaded and the stream stops.  A load
    may also span several micro-batches.  A replayed micro-batch replaces exactly
    the facts it wrote, so each line lands once.  ``store.loads()`` has the counts
    of every load, by its part in each micro-batch.
    """
    rows = staged.where(F.col("created_at") >= facts._since_literal(since))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.cache()
        try:
            loads = [r[0] for r in batch.select("created_at").distinct()
                     .orderBy("created_at").collect()]
            if not loads:
                return
            name = facts.batch_name(loads[0])

            def load_first(n: int) -> None:
                facts.load_batch(store, batch.where(F.col("created_at") <= F.lit(loads[n - 1])),
                                 f"{name}e{epoch_id}", turn=f"s{epoch_id:012d}{name}", by_load=True)

            try:
                load_first(len(loads))
            except quality.ConstraintViolation:
                good, bad = 0, len(loads)
                while bad - good > 1:
                    middle = (good + bad) // 2
                    try:
                        load_first(middle)
                        good = middle
                    except quality.ConstraintViolation:
                        bad = middle
                raise
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
