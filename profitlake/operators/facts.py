"""Loading staged lines into the sales fact, and whole warehouse loads.

A staged line loads when it has an invoice date and its customer and item
codes each match a dimension code exactly; the others are dropped and
counted.  Measures are copied, never recomputed.  A loading line without an
invoice number stops the load before anything is written.

The warehouse kept by ``WarehouseStore`` is the base tables (as received)
plus versioned writes under one root folder: each dimension as a whole new
version per load, and the fact as one folder per batch holding one version
per run, partitioned by invoice month.  Reading takes the latest finished
version of each, so repeating a batch replaces it and an interrupted run
leaves the previous state in force.

Every load also leaves a record (its newest line, its counts and its highest
fact id) and the lines it dropped, with the reason.  A later load tries those
with unknown codes again, since the codes may have arrived.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlake.functions.calendar import date_key, utc_timestamp
from profitlake.functions.joins import broadcast_if_small
from profitlake.operators import dimensions, keys, quality, versions
from profitlake.schemas import DIM_CUSTOMER, DIM_DATE, DIM_ITEM, FACT, FACT_COLUMNS, STAGING
from profitlake.session import ensure_checkpoint_dir

#: Facts as stored per batch, and the record each load leaves.
LOADED_FACT = T.StructType([*FACT.fields, T.StructField("month_key", T.IntegerType()),
                            T.StructField("batch_id", T.StringType())])
LOAD_RECORD = T.StructType([
    T.StructField("newest_line", T.TimestampType()), T.StructField("staged", T.LongType()),
    T.StructField("loaded", T.LongType()), T.StructField("dropped", T.LongType()),
    T.StructField("top_sales_id", T.LongType()), T.StructField("batch_id", T.StringType())])


#: Lines that did not load, and those reasons that a later load can lift.
DROPPED = T.StructType([*STAGING.fields, T.StructField("reason", T.StringType())])
LIFTED = ("unknown_customer", "unknown_item")


class NullInvoiceNumber(quality.ConstraintViolation):
    """A line that would load has no invoice number."""


def resolve_lines(staged: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Staged lines that load, with their customer and item ids.

    The dimensions are reduced to (code, id) and broadcast when their
    size is checked to be small; a hot customer code then costs nothing
    extra.  Otherwise this is a shuffle join that adaptive execution
    splits when one code holds a large share of the lines.
    """
    cust = broadcast_if_small(customers.select("cust_code", "customer_id"))
    item = broadcast_if_small(items.select("item_code", "item_id"))
    return (staged.where(F.col("invoice_date").isNotNull())
            .join(cust, "cust_code").join(item, "item_code"))


def check_invoice_numbers(facts: DataFrame) -> None:
    """Raise when any fact row lacks an invoice number."""
    bad = facts.where(F.col("invoice_no").isNull()).limit(1).collect()
    if bad:
        raise NullInvoiceNumber(f"a line of {bad[0]['source_file']} dated {bad[0]['date_key']} "
                                "would load without an invoice number")


def fact_rows(resolved: DataFrame, id_base: int, loaded_at=None) -> DataFrame:
    """Fact rows for resolved lines: new ids above ``id_base`` and a load time."""
    return resolved.select(
        keys.new_ids(id_base).alias("sales_id"),
        date_key(F.col("invoice_date")).alias("date_key"),
        "customer_id", "item_id", "invoice_no", "quantity",
        F.col("price").alias("unit_price"), F.col("amount").alias("sales_amount"),
        F.col("cost").alias("cost_amount"), F.col("profit").alias("profit_amount"),
        F.col("margin").alias("margin_pct"), "source_file",
        keys.load_time(loaded_at, local=True).alias("load_timestamp"),
    )


@dataclass
class FactLoad:
    facts: DataFrame
    dropped: int


def load_facts(staged: DataFrame, customers: DataFrame, items: DataFrame,
               id_base: int, loaded_at=None, need_invoice: bool = True) -> FactLoad:
    """Fact rows of the loading lines and the count of lines dropped.

    The lines are joined to the dimensions once; the stored result is
    checked, counted and returned, so its ids are final.  A loading line
    without an invoice number fails the load, or is dropped if
    ``need_invoice`` is false.
    """
    ensure_checkpoint_dir(staged.sparkSession)
    loading = fact_rows(resolve_lines(staged, customers, items), id_base, loaded_at)
    if not need_invoice:
        loading = loading.where(F.col("invoice_no").isNotNull())
    loading = loading.checkpoint()
    check_invoice_numbers(loading)
    return FactLoad(loading, staged.count() - loading.count())


def batch_name(since: dt.datetime | str) -> str:
    """Folder-safe name of a batch given by its start time (UTC)."""
    if isinstance(since, str):
        since = dt.datetime.fromisoformat(since)
    if since.tzinfo is not None:
        since = since.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return "b" + since.strftime("%Y%m%dT%H%M%S%f")


def _since_literal(since: dt.datetime | str):
    if isinstance(since, str):
        since = dt.datetime.fromisoformat(since)
    if since.tzinfo is not None:
        since = since.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return utc_timestamp(since.isoformat(sep=" "))


class WarehouseStore:
    """The warehouse: base tables plus loads written under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def _latest(self, name, schema) -> DataFrame:
        got = versions.read_latest(self.spark, f"{self.root}/{name}", schema)
        return got if got is not None else self.base[name]

    def dim_customer(self) -> DataFrame:
        return self._latest("dim_customer", DIM_CUSTOMER)

    def dim_item(self) -> DataFrame:
        return self._latest("dim_item", DIM_ITEM)

    def dim_date(self) -> DataFrame:
        return self._latest("dim_date", DIM_DATE)

    def loaded_facts(self) -> DataFrame | None:
        return versions.read_latest_per_key(self.spark, f"{self.root}/fact", "batch_id",
                                            LOADED_FACT)

    def fact(self) -> DataFrame:
        """Base fact rows and the latest run of every loaded batch."""
        base = self.base["fact_sales_profitability"].select(*FACT_COLUMNS)
        loaded = self.loaded_facts()
        return base if loaded is None else base.unionByName(loaded.select(*FACT_COLUMNS))

    def loads(self) -> DataFrame:
        """The latest records of every batch, one for each load in it: newest line, counts and highest fact id."""
        found = versions.read_latest_per_key(self.spark, f"{self.root}/loads", "batch_id",
                                             LOAD_RECORD)
        return found if found is not None else self.spark.createDataFrame([], LOAD_RECORD)

    def _top_sales_id(self) -> int:
        """Largest sales id in use: from the load records, or from the base fact before any."""
        top = self.loads().agg(F.max("top_sales_id")).first()[0]
        if top is None:
            top = self.base["fact_sales_profitability"].agg(F.max("sales_id")).first()[0]
        return int(top or 0)

    def current_paths(self, name: str) -> list[str]:
        """Folders that hold a table's loaded rows now; none before the first load."""
        root = f"{self.root}/{name}"
        if name != "fact":
            return [path for path in [versions.latest_path(self.spark, root)] if path]
        return [path for batch in versions.subfolders(self.spark, root, "batch_id=")
                if (path := versions.latest_path(self.spark, f"{root}/{batch}"))]

    def dropped_before(self, turn: str) -> DataFrame | None:
        """Lines with unknown codes that loads before ``turn`` left, as the last of them did."""
        earlier = [t for t in versions.subfolders(self.spark, f"{self.root}/dropped", "turn=")
                   if t < f"turn={turn}"]
        for folder in reversed(earlier):
            found = versions.read_latest(self.spark, f"{self.root}/dropped/{folder}", DROPPED)
            if found is not None:
                return found
        return None

    def set_aside(self) -> DataFrame | None:
        """Lines that no load can take, with the ``reason``; each is kept once, with its batch."""
        return versions.read_latest_per_key(self.spark, f"{self.root}/set_aside", "batch_id",
                                            T.StructType([*DROPPED.fields, T.StructField("batch_id", T.StringType())]))


@dataclass
class LoadReport:
    batch: str
    staged: int
    loaded: int
    dropped: int


def warehouse_load(store: WarehouseStore, staged: DataFrame, since, until=None,
                   loaded_at=None, strict_names: bool = False,
                   need_invoice: bool = True, renew: bool = False) -> LoadReport:
    """Load the staged batch ``since <= created_at [< until]`` into the warehouse.

    Without ``until``, the first run takes every line there is, and repeating
    the batch takes lines up to the newest of that run, or with ``renew`` also
    those staged since.
    """
    batch = batch_name(since)
    rows = staged.where(F.col("created_at") >= _since_literal(since))
    if until is not None:
        rows = rows.where(F.col("created_at") < _since_literal(until))
    elif not renew:
        record = store.loads().where(F.col("batch_id") == batch).select("newest_line")
        newest = record.first()
        if newest is not None and newest[0] is not None:
            rows = rows.where(F.col("created_at") <= F.lit(newest[0]))
    return load_batch(store, rows, batch, loaded_at, strict_names, need_invoice=need_invoice)


def load_batch(store: WarehouseStore, rows: DataFrame, batch: str, loaded_at=None,
               strict_names: bool = False, turn: str | None = None,
               need_invoice: bool = True, by_load: bool = False) -> LoadReport:
    """Load one batch of staged rows, and lines dropped before it, into the warehouse.

    Dimensions are upserted and dates added from the batch, and its facts are
    made.  All of it is stored aside first: NULL, key and orphan checks run on
    exactly what is about to be written and stop the load before any write.
    Dimensions are written before the fact, and the batch's facts replace any
    earlier run of the same batch.

    The counts returned and recorded include the lines taken over from earlier
    loads.  ``turn`` orders loads among those that hand on dropped lines; by default it
    is the batch name.  Repeating a load starts from the same dropped lines.

    With ``by_load`` the batch holds several staging loads, each with its own
    ``created_at``.  The warehouse then is as after loading them in that order, and each
    has a record of its own; lines taken over count for the first of them.
    """
    spark, turn = store.spark, turn or batch
    ensure_checkpoint_dir(spark)
    rows = rows.select(*[f.name for f in STAGING.fields])
    waiting = store.dropped_before(turn)
    first = rows.agg(F.min("created_at").alias("first")) if by_load else None
    rows = (rows if waiting is None else rows.unionByName(waiting.drop("reason"))).checkpoint()
    customers = dimensions.upsert_customers(store.dim_customer(), rows, loaded_at=loaded_at,
                                            strict=strict_names, by_load=by_load).checkpoint()
    items = dimensions.upsert_items(store.dim_item(), rows, loaded_at=loaded_at, by_load=by_load).checkpoint()
    dates = dimensions.extend_dates(store.dim_date(), rows).checkpoint()
    dims = {"dim_customer": customers, "dim_item": items, "dim_date": dates}
    top = store._top_sales_id()
    load = load_facts(rows, customers, items, top, loaded_at, need_invoice)
    tables = {**dims, "fact_sales_profitability": load.facts}
    before = {"dim_customer": store.dim_customer(), "dim_item": store.dim_item(), "dim_date": store.dim_date()}
    keys_checked = {"dim_customer": ["customer_id", "cust_code"], "dim_item": ["item_id", "item_code"],
                    "dim_date": ["date_key"], "fact_sales_profitability": ["sales_id"]}
    quality.require_clean({
        "null_violations": quality.null_violations(tables),
        # Keys that were repeated before don't stop new lines; key_violations reports them.
        "key_violations": quality.key_violations(tables, keys_checked).join(
            quality.key_violations(before, keys_checked), ["table_name", "key_column", "key_value"], "left_anti"),
        "orphan_facts": quality.orphan_facts(load.facts, dims),
    })

    staged_n = rows.count()
    found = load.facts.agg(F.max("sales_id")).first()[0]
    judged = quality.with_load_reason(rows, customers, items, need_invoice=True)
    grouped = (judged.crossJoin(F.broadcast(first)).groupBy(F.greatest("created_at", "first").alias("load"))
               if by_load else judged.groupBy())
    record = grouped.agg(
        F.max("created_at").alias("newest_line"), F.count(F.lit(1)).alias("staged"),
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("dropped"),
        F.lit(found or top).cast("long").alias("top_sales_id")).drop("load")
    dropped = judged.where(F.col("reason").isNotNull())
    can_wait = F.col("reason").isin(*LIFTED)
    run = versions.new_run_id()
    for name, df in dims.items():
        versions.write_version(df, f"{store.root}/{name}", run_id=run)
    versions.write_version(dropped.where(can_wait), f"{store.root}/dropped/turn={turn}", run_id=run)
    versions.write_version(dropped.where(~can_wait), f"{store.root}/set_aside/batch_id={batch}", run_id=run)
    versions.write_version(record, f"{store.root}/loads/batch_id={batch}", run_id=run)
    # A month's rows go to one file, or to several where a month is large.
    out = (load.facts.withColumn("month_key", (F.col("date_key") / 100).cast("int"))
           .hint("rebalance", "month_key"))
    versions.write_version(out, f"{store.root}/fact/batch_id={batch}", ["month_key"], run_id=run)
    return LoadReport(batch, staged_n, staged_n - load.dropped, load.dropped)
