"""Bounded batches of whole texts between Spark and its Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_ROWS = 250
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(texts: DataFrame) -> DataFrame:
    """Have the session hand rows to Python at most 250 at a time, as texts may be long; smaller settings stay."""
    spark = texts.sparkSession
    rows = int(spark.conf.get(_SETTING, "10000"))
    if rows <= 0 or rows > BATCH_ROWS:
        spark.conf.set(_SETTING, str(BATCH_ROWS))
    return texts
