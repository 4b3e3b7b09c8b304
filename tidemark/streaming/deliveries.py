"""Storing arriving messages once, however late a log delivers a copy of one again.

No entry per message is kept in state. Each micro-batch remembers the greatest
offset of every log partition. Only messages at or below it can have been
stored before, and they alone are compared with the stored ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.streaming.runner import read_output, run


def greatest_so_far(rows: DataFrame, folder: str, batch_id: int, keys: Sequence[str], value: str) -> DataFrame:
    """The greatest ``value`` per ``keys`` of all earlier micro-batches, as ``greatest``.

    Those of this one are added for the next: one row per key and micro-batch,
    of which only the latest are read.
    """
    now = rows.groupBy(*keys).agg(F.max(value).alias("greatest"))
    before = rows.sparkSession.read.parquet(f"{folder}/batch_id={batch_id - 1}") if batch_id else now.limit(0)
    (before.unionByName(now).groupBy(*keys).agg(F.max("greatest").alias("greatest"))
     .write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}"))
    return before


def store_once(stream: DataFrame, table: str, work: str, *, change: Callable[[DataFrame, int], DataFrame] | None = None,
               added: str = "", then: Callable[[DataFrame, int], None] | None = None, in_order: bool = False,
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Store each message of a stream exactly once below ``work/out`` and return all stored rows.

    ``stream`` keeps the position columns of its log. ``change`` turns the new
    messages of a micro-batch into the rows to store, one each, with the columns
    of ``added`` (DDL) besides their own. ``then`` gets the new messages of each
    micro-batch after they are stored. With ``in_order`` the job relies on the
    order of each log partition, and a message that arrives after a later one
    raises an error. A micro-batch that runs again replaces what it wrote.
    """
    position = list(schemas.POSITION[table])
    source = [name for name in position if name != "log_offset"]
    spark = stream.sparkSession
    schema = T.StructType([*stream.schema, *(T.StructType.fromDDL(added) if added else [])])
    placed_schema = T.StructType([*schema, T.StructField("batch_id", T.LongType())])

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct().persist()
        ends = greatest_so_far(rows, f"{work}/ends", batch_id, source, "log_offset")
        placed = rows.join(ends, source, "left")
        again = placed.where("log_offset <= greatest")
        first, last = again.agg(F.min("log_offset"), F.max("log_offset")).first()
        new = placed.where("greatest IS NULL OR log_offset > greatest")
        if first is not None:
            stored = batch.sparkSession.read.schema(placed_schema).parquet(f"{work}/out").where(
                (F.col("batch_id") < batch_id) & F.col("log_offset").between(first, last))
            strays = again.join(stored.select(*position), position, "left_anti")
            if in_order and not strays.isEmpty():
                raise ValueError(f"{table}: a message arrived after a later one of its log partition")
            new = new.unionByName(strays)
        new = new.select(*batch.columns)
        (change(new, batch_id) if change else new).select(*schema.names).write.mode("overwrite").partitionBy(
            *partition_by).parquet(f"{work}/out/batch_id={batch_id}")
        if then:
            then(new, batch_id)
        rows.unpersist()

    run(stream.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(step))
    return read_output(spark, f"{work}/out", placed_schema).select(*schema.names)


def stored_stream(spark: SparkSession, work: str, schema: T.StructType) -> DataFrame:
    """The messages that ``store_once`` has stored, as a stream."""
    return spark.readStream.schema(schema).parquet(f"{work}/out")
