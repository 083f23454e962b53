"""Versioned Parquet folders: a write never disturbs what readers see.

Every write goes to a new folder named by a sortable run id.  Readers take,
per key (a whole table, or each batch of a fact), only the latest run that
finished, which is the latest with Spark's ``_SUCCESS`` marker.  Spark's
file commit makes a run's files visible only when its job succeeds, so a
failed or interrupted write leaves the previous version in force, and
nothing is ever deleted to replace data.  Finding the latest run lists
folders; it never scans data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def new_run_id() -> str:
    """Sortable id of one write: UTC time to the microsecond plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"r{now}{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None,
                  run_id: str | None = None, options: dict[str, str] | None = None) -> str:
    """Write ``df`` as a new version under ``root``; return the version's path."""
    run = run_id or new_run_id()
    path = f"{root.rstrip('/')}/run={run}"
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    _, p, fs = _fs(spark, path)
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return fs.exists(p)


def begin(root: str) -> str:
    """Path of a new version of several tables under ``root``, unseen until ``finish``."""
    return f"{root.rstrip('/')}/run={new_run_id()}"


def finish(spark: SparkSession, version: str) -> None:
    """Publish a version whose tables are all written.

    One marker file makes it the newest finished version, so readers see all
    tables of one version and never a mix of two.
    """
    _, marker, fs = _fs(spark, f"{version}/_SUCCESS")
    fs.create(marker, False).close()


def replace_folder(spark: SparkSession, new: str, folder: str) -> None:
    """Put the folder ``new`` in the place of ``folder``, whose content moves beside it.

    Readers find the earlier content, for a moment no folder, then the new
    content.  Nothing is deleted, and if the new folder can't take the place
    the earlier one returns to it.
    """
    jvm, target, fs = _fs(spark, folder)
    path = jvm.org.apache.hadoop.fs.Path
    aside = path(target.getParent(), f"_{target.getName()}-replaced-{new_run_id()}")
    had = fs.exists(target)
    if had and not fs.rename(target, aside):
        raise OSError(f"cannot move {folder} aside")
    if not fs.rename(path(new), target):
        if had:
            fs.rename(aside, target)
        raise OSError(f"cannot move {new} to {folder}")


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders under ``path`` starting with ``prefix``, sorted."""
    _, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def finished_runs(spark: SparkSession, root: str) -> list[str]:
    """Run folder names under ``root`` whose write finished, oldest first."""
    jvm, p, fs = _fs(spark, root)
    return [name for name in subfolders(spark, root, "run=")
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, f"{name}/_SUCCESS"))]


def latest_path(spark: SparkSession, root: str) -> str | None:
    runs = finished_runs(spark, root)
    return f"{root.rstrip('/')}/{runs[-1]}" if runs else None


def read_latest(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The latest finished version under ``root``, or None when there is none."""
    path = latest_path(spark, root)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_latest_per_key(spark: SparkSession, root: str, key: str,
                        schema: T.StructType | None = None) -> DataFrame | None:
    """Rows of the latest finished run of each ``key=<value>`` folder (e.g. each batch).

    All latest runs are read in one scan; partition discovery below
    ``root`` adds the ``key`` and ``run`` columns (and any deeper partition
    columns) to the data.
    """
    root = root.rstrip("/")
    paths = [p for p in (latest_path(spark, f"{root}/{folder}")
                         for folder in subfolders(spark, root, f"{key}=")) if p]
    if not paths:
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)
