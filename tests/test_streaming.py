"""Streaming jobs: restart and late arrivals give the batch answer."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from conftest import data_dir
from duck import canonical
from profitlake.streaming import jobs as streams
from profitlake.streaming import sinks


def _work(spark, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=spark.conf.get("spark.checkpoint.dir"))


def test_daily_sales_survives_restart_and_late_loads(spark):
    staged = spark.read.parquet(f"{data_dir('sf0.001')}/staged_lines.parquet")
    work = _work(spark, "daily")
    landing, out, ckpt = f"{work}/staging", f"{work}/out", f"{work}/ckpt"
    cut = staged.agg(F.percentile_approx("created_at", 0.5)).first()[0]
    waves = [staged.where(F.col("created_at") >= cut), staged.where(F.col("created_at") < cut)]
    for wave in waves:  # the second wave holds older loads: they arrive late
        wave.write.mode("append").parquet(landing)
        q = streams.start_daily_sales(streams.staging_stream(spark, landing, 3), out, ckpt)
        q.awaitTermination()
    got = sinks.read_latest_rows(spark, out, ["invoice_date"]).select(
        "invoice_date", "lines", "amount")
    want = (staged.where(F.col("invoice_date").isNotNull()).groupBy("invoice_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")))
    assert canonical(got.collect()) == canonical(want.collect())


def test_replayed_epoch_replaces_its_output(spark):
    root = _work(spark, "epochs")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    sinks.write_epoch(df, root, 0)
    time.sleep(0.01)
    sinks.write_epoch(spark.createDataFrame([(1, "b")], "k int, v string"), root, 0)
    sinks.write_epoch(spark.createDataFrame([(2, "c")], "k int, v string"), root, 1)
    assert sorted(map(tuple, sinks.read_epochs(spark, root).collect())) == [(1, "b"), (2, "c")]
