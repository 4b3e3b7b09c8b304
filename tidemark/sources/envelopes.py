"""The log envelope: what a Kafka-style source yields and a Kafka-style sink takes.

Sources such as ``spark.readStream.format("kafka")`` give rows of
``key, value, topic, partition, offset, timestamp``.  These helpers turn them
into the message table the decoders read, and turn keyed records back into
envelopes for writing.  Connection settings are passed through as options.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp"]


def read_envelopes(spark: SparkSession, fmt: str, options: dict, *, stream: bool = True) -> DataFrame:
    """Open a log source (``kafka`` on a cluster) and keep the envelope columns."""
    reader = spark.readStream if stream else spark.read
    return reader.format(fmt).options(**options).load().select(*ENVELOPE)


def envelopes_to_messages(envelopes: DataFrame) -> DataFrame:
    """Envelope rows as the message table: key, body, topic, position and broker time."""
    return envelopes.select(F.col("key").alias("message_key"), F.col("value").alias("body"), "topic",
                            F.col("partition").cast("int").alias("partition_id"),
                            F.col("offset").cast("long").alias("log_offset"),
                            F.col("timestamp").alias("enqueued_time"))


def keyed_records(df: DataFrame, key: Column, value: Column, topic: str | None = None,
                  partition: Column | None = None) -> DataFrame:
    """Rows shaped for a log sink: binary key and value, optional topic and partition."""
    cols = [key.cast("binary").alias("key"), value.cast("binary").alias("value")]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    if partition is not None:
        cols.append(partition.cast("int").alias("partition"))
    return df.select(*cols)


def write_keyed(records: DataFrame, fmt: str, options: dict, *, checkpoint: str | None = None):
    """Write keyed records to a log sink; streams need a checkpoint folder."""
    if records.isStreaming:
        writer = records.writeStream.format(fmt).options(**options)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    records.write.format(fmt).options(**options).save()
    return None
