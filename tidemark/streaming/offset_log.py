"""A stored message log with numbered partitions, written by a stream and read from any offset.

Within each topic and partition the messages are numbered from 0 without gaps,
in the order of the log they came from. A micro-batch goes to a folder of its
own and continues the numbers of the one before, so one that runs again after a
failure writes the same messages under the same numbers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.keys import key_partition
from tidemark.operators.scan import prefix_scan
from tidemark.session import fresh_dir
from tidemark.sources.logs import log_path
from tidemark.streaming.deliveries import store_once
from tidemark.streaming.runner import log_source, read_output

BLOCK = 100_000     # offsets of one source partition that one task numbers
_PLACE = "new_partition int, new_offset long"


def _numbered(messages: DataFrame, ends: str, batch_id: int, partitions: int) -> DataFrame:
    """Messages with their new partition and offset; ``ends`` keeps how many each partition holds."""
    spark, target = messages.sparkSession, ["topic", "new_partition"]
    placed = messages.withColumns({
        "new_partition": F.coalesce(key_partition(F.col("message_key"), partitions),
                                    F.pmod("partition_id", F.lit(partitions))).cast("int"),
        # Source partitions follow each other; blocks of offsets keep a busy one out of a single task.
        "_block": F.struct("partition_id", F.floor(F.col("log_offset") / BLOCK).alias("block"))})
    counted = prefix_scan(placed, target, ["partition_id", "log_offset"], "_block", {"_rank": ("count", F.lit(1))})
    now = placed.groupBy(*target).agg(F.count(F.lit(1)).alias("_held"))
    before = spark.read.parquet(f"{ends}/batch_id={batch_id - 1}") if batch_id else now.limit(0)
    (before.unionByName(now).groupBy(*target).agg(F.sum("_held").alias("_held"))
     .write.mode("overwrite").parquet(f"{ends}/batch_id={batch_id}"))
    return (counted.join(before, target, "left")
            .withColumn("new_offset", F.coalesce("_held", F.lit(0)) + F.col("_rank") - 1).drop("_block", "_rank", "_held"))


def append_messages(stream: DataFrame, log: str, partitions: int = 2) -> None:
    """Append all that a stream of messages holds to the log in folder ``log``.

    A message goes to the partition its key hashes to, or without a key to one
    chosen by its source partition. Copies of a message are stored once. A
    later call goes on where the last one stopped; the number of partitions
    must stay the same.
    """
    store_once(stream, "messages", log, added=_PLACE, in_order=True, partition_by=["new_partition"],
               change=lambda new, batch_id: _numbered(new, f"{log}/numbers", batch_id, partitions))


def read_messages(spark: SparkSession, log: str, start: Mapping[int, int] | None = None) -> DataFrame:
    """The messages of a log; with ``start`` only those partitions, each from its given offset on."""
    rows = read_output(spark, f"{log}/out", f"{_stored_columns()}, {_PLACE}")
    if start is not None:
        wanted = F.lit(False)
        for partition, offset in start.items():
            wanted |= (F.col("new_partition") == partition) & (F.col("new_offset") >= offset)
        rows = rows.where(wanted)
    return rows.select("topic", F.col("new_partition").alias("partition_id"), F.col("new_offset").alias("log_offset"),
                       "message_key", "body", "enqueued_time", F.col("partition_id").alias("source_partition"),
                       F.col("log_offset").alias("source_offset"))


def _stored_columns() -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schemas.MESSAGES)


def mirror_event_feed(spark: SparkSession, base_dir: str, *, partitions: int = 2, files_per_trigger=None, work=None) -> DataFrame:
    """The raw event feed copied into a new log with another number of partitions, as read back from it."""
    log = work or fresh_dir(spark, "event-feed-mirror")
    append_messages(log_source(spark, log_path(base_dir, "messages"), "messages", files_per_trigger=files_per_trigger),
                    log, partitions)
    return read_messages(spark, log)
