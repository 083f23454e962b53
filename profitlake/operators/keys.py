"""Surrogate keys and load times for new rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def new_ids(id_base: int) -> Column:
    """Unique BIGINT ids above ``id_base``, assigned without a global ordering.

    Each task numbers its own rows from its partition index, so no single
    task numbers the whole table.  Ids are unique and above every id in use,
    not consecutive, and not reproducible if the rows are recomputed: write
    the rows once, then use the written ids.
    """
    return F.lit(id_base + 1) + F.monotonically_increasing_id()


def numbered(rows: DataFrame, key: str, parts: int = 256) -> DataFrame:
    """``rows``, whose ``key`` is unique, with a ``number`` from 0 up that is nearly dense.

    Rows are counted within ``parts`` hash classes of the key, so no task
    numbers the whole table, and equal input gives equal numbers.
    """
    part = F.pmod(F.xxhash64(key), F.lit(parts))
    place = F.row_number().over(Window.partitionBy(part).orderBy(key)) - 1
    return rows.withColumn("number", place.cast("long") * parts + part)


def load_time(at=None, local: bool = False) -> Column:
    """The load time: now (one value per query) or a given instant.

    ``local=True`` gives a wall-clock TIMESTAMP_NTZ, as the fact's
    ``load_timestamp`` is stored; otherwise an instant (TIMESTAMP).
    """
    if at is None:
        return F.localtimestamp() if local else F.current_timestamp()
    return F.lit(at).cast("timestamp_ntz" if local else "timestamp")
