"""Report totals after several updates, some of them stopped or repeated."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from duck import canonical, duck_rows
from profitlake.operators import versions
from profitlake.plans import running_totals
from profitlake.sqlfiles import reference_sql


def test_many_updates_equal_a_full_recomputation(spark, tmp_path, monkeypatch):
    folder, root = data_dir("odd"), str(tmp_path)
    staged = spark.read.parquet(f"{folder}/staged_lines.parquet")
    early = staged.where("created_at < '2024-05-01'")
    running_totals.update_totals(early, root)

    with monkeypatch.context() as patch:
        def stop(*_):
            raise OSError("made-up failure before the update is published")

        patch.setattr(versions, "finish", stop)
        with pytest.raises(OSError):
            running_totals.update_totals(staged, root)
    assert running_totals.read_totals(spark, root).count() == early.select("created_at").distinct().count()

    running_totals.update_totals(staged.where("created_at between '2024-05-01' and '2026-12-15'"), root)
    want = canonical(duck_rows(folder, reference_sql("profitlake.plans", "report_totals_update")))
    for _ in range(2):  # the repeated update adds nothing
        assert canonical(running_totals.update_totals(staged, root).collect()) == want

    late = staged.limit(1).withColumn("created_at", F.lit(dt.datetime(2022, 1, 1, 0, 0, 1)))
    with pytest.raises(ValueError, match="older than the latest"):
        running_totals.update_totals(late, root)


def test_no_lines_give_no_totals(spark, tmp_path):
    none = spark.createDataFrame([], running_totals.SUMS)
    assert running_totals.update_totals(none, str(tmp_path)).count() == 0
