"""Changelogs as tables: the latest value per key, with tombstones deleting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_ORDER = ("log_offset", "partition_id")


def latest_by_key(df: DataFrame, key: str | Sequence[str], *, order: Sequence[str] = LOG_ORDER,
                  deleted: str | None = "deleted", keep_deleted: bool = False) -> DataFrame:
    """The row with the greatest ``order`` per key: the last arrival wins.

    When that row is a tombstone (``deleted`` true) the key is absent, unless
    ``keep_deleted``.  Rows with a null key are skipped.  The reduction is a
    ``max_by`` aggregate, so each map task folds its rows before the shuffle
    and a hot key costs one row per task.  Exact copies of a message tie on
    the order and carry the same values, so they need no separate pass.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in df.columns if c not in keys]
    rank = F.struct(*[F.col(c) for c in order])
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    latest = (df.where(present)
                .groupBy(*keys)
                .agg(F.max_by(F.struct(*[F.col(c) for c in values]), rank).alias("_v")))
    out = latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
    if deleted and not keep_deleted:
        out = out.where(~F.col(deleted))
    return out.select(*df.columns)
