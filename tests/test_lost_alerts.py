"""Alerts for lost customers: day by day, and as a stream with a restart."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from duck import canonical, duck_rows
from profitlake.plans.star import dated_lines
from profitlake.sqlfiles import reference_sql
from profitlake.streaming import alerts, sinks
from profitlake.tables import Warehouse


def plain_alerts(days, until):
    """Judge every single day on its own."""
    lost_before = False
    for day in range(until + 1):
        known = [x for x in days if x <= day]
        total = sum((days[x] for x in known if x >= day - 90), Decimal(0))
        lost = bool(known) and max(known) < day - 7 and total >= 3000
        if lost and not lost_before:
            yield day, max(known), total
        lost_before = lost


def test_alerts_equal_judging_every_day():
    rng = random.Random(6)
    for _ in range(300):
        days = {rng.randrange(400): Decimal(rng.choice([-900, 500, 1500, 2999, 3000])) for _ in range(rng.randrange(1, 25))}
        state, found, done = ({}, False, 0), [], -1
        while done < 500:
            # Lines come in parts of any length; the clock may stop within a part.
            end = done + rng.randrange(1, 90)
            new = {d: a for d, a in days.items() if done < d <= end}
            got, *state = alerts.follow(*state, new, rng.choice([end, max(done, end - 1), max(done, 0)]))
            found, done = found + got, end
        assert found + alerts.follow(*state, {}, 600)[0] == list(plain_alerts(days, 600))


def test_stream_keeps_its_state_over_a_restart(spark, tiny, tmp_path):
    w = Warehouse(spark, tiny)
    lines = dated_lines(w.fact, w.dim_date, ["customer_id", "sales_amount"]).select(
        "customer_id", "full_date", "sales_amount").where("full_date <= '2026-11-30'")
    clock = spark.createDataFrame([(None, "2026-12-01", None)], "c long, d string, s decimal(18,4)").select(
        "c", F.to_date("d"), "s")
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for part in (lines.where("full_date < '2024-03-05'"), lines.where("full_date >= '2024-03-05'").union(clock)):
        part.repartition(3).write.mode("append").parquet(landing)
        for _ in range(2):  # the second start finds nothing new
            stream = spark.readStream.schema(lines.schema).parquet(landing)
            alerts.start_lost_customer_alerts(stream, out, checkpoint).awaitTermination()
    wanted = duck_rows(tiny, reference_sql("profitlake.streaming", "lost_customer_alerts"))
    assert canonical(sinks.read_epochs(spark, out).collect()) == canonical(wanted) and wanted


def made_up(spark, *rows):
    return spark.createDataFrame(rows, "customer_id long, day string, amount long").select(
        "customer_id", F.to_date("day").alias("full_date"), F.col("amount").cast("decimal(18,4)").alias("sales_amount"))


def test_customers_are_not_taken_group_by_group(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for month in "1234":
        made_up(spark, (1, f"2026-0{month}-01", 4000), (None, f"2026-0{month}-20", None)).coalesce(1).write.mode(
            "append").parquet(landing)
    stream = spark.readStream.schema("customer_id long, full_date date, sales_amount decimal(18,4)").option(
        "maxFilesPerTrigger", 1).parquet(landing)
    query = alerts.start_lost_customer_alerts(stream, out, checkpoint)
    query.awaitTermination()
    assert query.recentProgress and not any(progress["stateOperators"] for progress in query.recentProgress)
    assert sorted(str(row.alert_date) for row in sinks.read_epochs(spark, out).collect()) == [
        f"2026-0{month}-09" for month in "1234"]
    assert len(list((tmp_path / "checkpoint/customers").glob("epoch=*/run=*"))) == 2


def test_a_micro_batch_may_run_again(spark, tmp_path):
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    alerts.take_lines(made_up(spark, (1, "2026-01-01", 2000), (2, "2026-01-02", 9000)), 0, out, state)
    for _ in range(2):
        alerts.take_lines(made_up(spark, (1, "2026-01-03", 1000), (None, "2026-01-20", None)), 1, out, state)
    found = {(row.customer_id, str(row.alert_date), int(row.sales_90d)) for row in sinks.read_epochs(spark, out).collect()}
    assert found == {(1, "2026-01-11", 3000), (2, "2026-01-10", 9000)}
