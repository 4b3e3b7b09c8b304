"""Reading the decoded logs, batch or streaming, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


def log_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_log(spark: SparkSession, base_dir: str, table: str, *, distinct: bool = True,
             columns=None) -> DataFrame:
    """Read one log table from ``base_dir`` with its explicit schema.

    ``columns`` limits the columns read (the message position is always
    kept).  With ``distinct`` (the default) copies of one message, which the
    log stores again on redelivery, are kept once.
    """
    df = spark.read.schema(schemas.LOGS[table]).parquet(log_path(base_dir, table))
    if columns is not None:
        position = [c for c in schemas.POSITION[table] if c not in columns]
        df = df.select(*columns, *position)
    return distinct_messages(df, table) if distinct else df


def distinct_messages(df: DataFrame, table: str) -> DataFrame:
    """Keep one row per stored message position.

    Copies of a message are exact, so removing equal rows removes exactly
    the copies, provided the position columns are among the columns kept.
    That is a hash aggregate on the row (map tasks drop copies they see
    before the shuffle), spread evenly however skewed the business keys are.
    """
    missing = [c for c in schemas.POSITION[table] if c not in df.columns]
    if missing:
        raise ValueError(f"position columns {missing} are needed to tell messages apart")
    return df.distinct()

