"""Alerts on the day an important customer becomes lost.

State per customer holds the sales of each of the last 90 days with a line.  Every
micro-batch joins its lines to the state before it, and judges all customers up to the
last day that is over.  So an alert needs no further line of that customer; only the
stream's clock must move on.  Each micro-batch writes a new version of the state below
the stream's checkpoint, so one that runs again starts from the same state.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlake.operators import versions
from profitlake.session import share_library
from profitlake.streaming import sinks

#: A customer is lost once their last line is more than IDLE_DAYS old while the last WINDOW_DAYS
#: still hold at least LEAST_SALES.
WINDOW_DAYS, IDLE_DAYS, LEAST_SALES = 90, 7, Decimal(3000)

_STATE = ("customer_id long, days array<int>, sales array<decimal(28,4)>, lost boolean, checked int, "
          "alerts array<struct<day: int, last: int, sales: decimal(28,4)>>")
_MONEY = pa.decimal128(28, 4)
_STATE_TYPES = {"customer_id": pa.int64(), "days": pa.list_(pa.int32()), "sales": pa.list_(_MONEY), "lost": pa.bool_(),
                "checked": pa.int32(),
                "alerts": pa.list_(pa.struct([("day", pa.int32()), ("last", pa.int32()), ("sales", _MONEY)]))}

Alert = tuple[int, int, Decimal]


def changes(days: dict[int, Decimal]) -> list[int]:
    """Days after the last order on which the verdict can change: it turns old, or a line leaves the window."""
    idle = max(days) + IDLE_DAYS + 1
    return sorted({idle, *(day for x in days if (day := x + WINDOW_DAYS + 1) > idle)})


def idle_alerts(days: dict[int, Decimal], lost: bool, after: int, until: int) -> tuple[list[Alert], bool]:
    """(day, last order, sales) of each alert after ``after`` up to ``until``, and whether lost then.

    Days are numbers, and ``days`` holds the sales of those with a line; none follows up to ``until``.
    """
    found, last = [], max(days)
    leaving, total = sorted(days, reverse=True), sum(days.values(), Decimal(0))
    for day in changes(days):
        if day > until:
            break
        while leaving and leaving[-1] < day - WINDOW_DAYS:
            total -= days[leaving.pop()]
        if day > after:
            if total >= LEAST_SALES and not lost:
                found.append((day, last, total))
            lost = total >= LEAST_SALES
    return found, lost


def _in_window(days: dict[int, Decimal], last: int) -> dict[int, Decimal]:
    """The days that sums after the last order can still hold."""
    return {day: sales for day, sales in days.items() if day >= last - WINDOW_DAYS}


def follow(days: dict[int, Decimal], lost: bool, checked: int, new: dict[int, Decimal],
           today: int) -> tuple[list[Alert], dict[int, Decimal], bool, int]:
    """Take in new days with lines; return the alerts up to ``today`` and the state after it.

    All lines up to ``today`` are known, and no day up to ``checked`` is judged again.
    """
    alerts: list[Alert] = []
    days, last = dict(days), max(days, default=None)
    for day in sorted(new):
        if last is not None and day > last + IDLE_DAYS + 1:  # else no day between can bring an alert
            days = _in_window(days, last)
            alerts += idle_alerts(days, lost, checked, day - 1)[0]
        if last is None or day >= last:
            lost, checked, last = False, max(checked, day), day
        days[day] = days.get(day, Decimal(0)) + new[day]
    if days:
        days = _in_window(days, last)
        found, lost = idle_alerts(days, lost, checked, today)
        alerts, checked = alerts + found, max(checked, today)
        if max(days) < checked + 1 - WINDOW_DAYS:
            days = {}
    return alerts, days, lost, checked


def _judge(batches: Iterator[pa.RecordBatch], today: int) -> Iterator[pa.RecordBatch]:
    """Bring customers up to date with their new days; those with nothing left to watch or tell drop out."""
    for batch in batches:
        told = []
        for row in batch.to_pylist():
            new = {day["day"]: day["sales"] for day in row["new"] or []}
            found, days, lost, checked = follow(dict(zip(row["days"] or [], row["sales"] or [])), row["lost"] or False,
                                                row["checked"] or 0, new, today)
            if days or found:
                told.append((row["customer_id"], list(days), list(days.values()), lost, checked, found))
        columns = zip(*told) if told else [[]] * len(_STATE_TYPES)
        yield pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, _STATE_TYPES.values())],
                              names=list(_STATE_TYPES))


def _state_before(spark: SparkSession, root: str, epoch_id: int) -> DataFrame:
    """What was known of each customer when the micro-batch began, also if it runs again."""
    for folder in reversed(versions.subfolders(spark, root, "epoch=")):
        if int(folder.removeprefix("epoch=")) < epoch_id and (path := versions.latest_path(spark, f"{root}/{folder}")):
            return spark.read.schema(_STATE).parquet(path)
    return spark.createDataFrame([], _STATE)


def take_lines(lines: DataFrame, epoch_id: int, out_root: str, state_root: str) -> str | None:
    """Write the alerts that a micro-batch of lines brings, and the state after it; return the state's path.

    The row without a customer holds the last day that was over; lines up to it come too late.
    """
    spark = lines.sparkSession
    state, day = _state_before(spark, state_root, epoch_id), F.unix_date("full_date")
    clock = state.where(F.col("customer_id").isNull()).agg(F.max("checked")).first()[0]
    newest = lines.agg(F.max(day)).first()[0]
    known = [x for x in (clock, None if newest is None else newest - 1) if x is not None]
    if not known:
        return None
    today = max(known)
    new = (lines.where(F.col("customer_id").isNotNull() & (day > (F.lit(clock) if clock is not None else day - 1)))
           .groupBy("customer_id", day.alias("day"))
           .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("decimal(28,4)").alias("sales"))
           .groupBy("customer_id").agg(F.collect_list(F.struct("day", "sales")).alias("new")))
    judged = (state.where(F.col("customer_id").isNotNull()).drop("alerts").join(new, "customer_id", "full")
              .mapInArrow(partial(_judge, today=today), _STATE))
    over = spark.range(1).select(F.lit(None).cast("long").alias("customer_id"), F.lit(today).alias("checked"))
    path = versions.write_version(judged.unionByName(over, allowMissingColumns=True),
                                  f"{state_root}/epoch={epoch_id:012d}")
    alerts = spark.read.schema(_STATE).parquet(path).select("customer_id", F.inline("alerts"))
    sinks.write_epoch(alerts.select("customer_id", F.date_from_unix_date("day").alias("alert_date"),
                                    F.date_from_unix_date("last").alias("last_order_date"),
                                    F.col("sales").alias("sales_90d")), out_root, epoch_id)
    return path


def start_lost_customer_alerts(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True):
    """Write an alert for each important customer at the end of the day on which they become lost.

    ``lines`` is a stream of (customer_id, full_date, sales_amount) in the order of dates.  A day is
    over once a line of a later one has come, or a row without a customer, which tells that the next day
    has begun.  ``sinks.read_epochs`` returns the alerts written so far.
    """
    share_library(lines.sparkSession)
    written: list[str] = []

    def handle(batch: DataFrame, epoch_id: int) -> None:
        path = take_lines(batch, epoch_id, out_root, f"{checkpoint.rstrip('/')}/customers")
        written.extend([path] if path else [])
        while len(written) > 2:  # a micro-batch that runs again needs the state before it, but none older
            fs, old = versions.file_system(batch.sparkSession, written.pop(0))
            fs.delete(old, True)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
