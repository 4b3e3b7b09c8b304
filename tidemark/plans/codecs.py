"""Codecs and message-level jobs: decoding raw envelopes, keyed JSON and
Avro encodings, the metadata archive, redelivery audit and validated ingest.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.keys import key_partition
from tidemark.functions.numeric import above
from tidemark.session import fresh_dir
from tidemark.sources.logs import distinct_messages, read_log
from tidemark.sources.messages import STATUS_OK, body_text, decode_records, json_object

DECODED_COLUMNS = ["topic", "partition_id", "log_offset", "enqueued_time", "status", "id", "count", "date",
                   "content", "parent_id", "index", "value"]
METADATA_TYPE = "struct<topic:string,partition:int,offset:bigint,key:string,enqueued_time:timestamp>"
PAYMENT_ROW = ["id", "accountId", "cardNumber", "cardType", "amount", "deleted", "ts", "partition_id", "log_offset"]
PAYMENT_RECORD_FIELDS = ["id", "accountId", "cardNumber", "cardType", "amount"]
PARENT_RECORD_FIELDS = ["id", "count", "date", "content"]

# JSON options: nulls are written as null, times as ISO-8601 with microseconds and an offset.
JSON_WRITE = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
              "timeZone": "UTC"}
JSON_READ = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

# Avro record schema of a stored payment message; every field nullable.
PAYMENT_AVRO_SCHEMA = json.dumps({
    "type": "record", "name": "PaymentMessage", "namespace": "tidemark",
    "fields": [
        {"name": "id", "type": ["null", "string"], "default": None},
        {"name": "accountId", "type": ["null", "string"], "default": None},
        {"name": "cardNumber", "type": ["null", "long"], "default": None},
        {"name": "cardType", "type": ["null", "string"], "default": None},
        {"name": "amount", "type": ["null", "double"], "default": None},
        {"name": "deleted", "type": ["null", "boolean"], "default": None},
        {"name": "ts", "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}], "default": None},
        {"name": "partition_id", "type": ["null", "int"], "default": None},
        {"name": "log_offset", "type": ["null", "long"], "default": None},
    ],
})
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Where messages go that cannot be used.
QUARANTINE = "quarantine"

# Valid payment amounts, inclusive.
AMOUNT_RANGE = (0.0, 1001.0)


# ---------------------------------------------------------------- DataFrame jobs

def decode_demo_messages_of(messages: DataFrame) -> DataFrame:
    """Each distinct message decoded by its topic's schema, with ok / incomplete / corrupt status."""
    return decode_records(distinct_messages(messages, "messages")).select(*DECODED_COLUMNS)


def sorted_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages with their ``outcome``: parents, children, or quarantine, which keeps the raw body."""
    decoded = decode_records(messages)
    outcome = (F.when(F.col("status") != STATUS_OK, QUARANTINE).when(F.col("topic") == "demo", "parents").otherwise("children"))
    return decoded.select(*DECODED_COLUMNS, F.when(F.col("status") != STATUS_OK, F.col("body")).alias("body"),
                          outcome.alias("outcome"))


def write_sorted_messages(messages: DataFrame, folder: str) -> DataFrame:
    """Decode each message once into ``outcome=`` folders below ``folder``, a new one, and return them all."""
    rows = sorted_messages(distinct_messages(messages, "messages"))
    rows.write.partitionBy("outcome").parquet(folder)
    return messages.sparkSession.read.schema(rows.schema).parquet(folder)


def event_feed_report_of(decoded: DataFrame) -> DataFrame:
    """Per accepted parent message, its announced count and the number, mean value and times of its children.

    Children are folded per parent id before the join, so a runaway sender is one row there.
    """
    children = decoded.where("outcome = 'children'").groupBy(F.col("parent_id").alias("id")).agg(
        F.count("*").alias("received"), F.avg("value").alias("average"),
        F.min("enqueued_time").alias("first_child"), F.max("enqueued_time").alias("last_child"))
    parents = decoded.where("outcome = 'parents'").select("partition_id", "log_offset", "id", F.col("count").alias("announced"))
    return parents.join(children, "id", "left").select(
        "partition_id", "log_offset", "id", "announced", F.coalesce("received", F.lit(0)).alias("received"),
        "average", "first_child", "last_child")


def metadata_records(messages: DataFrame, *keep: str) -> DataFrame:
    """Transport metadata of each demo-topic message whose body is one JSON object, after the columns to ``keep``."""
    demo = messages.where((F.col("topic") == F.lit("demo")) & json_object(body_text(F.col("body"))).isNotNull())
    record = F.struct(F.col("topic").alias("topic"), F.col("partition_id").alias("partition"),
                      F.col("log_offset").alias("offset"), F.col("message_key").cast("string").alias("key"),
                      F.col("enqueued_time").alias("enqueued_time"))
    return demo.select(*keep, record.alias("myEHPropertiesRecord"))


def publish_payment_messages_of(payment_log: DataFrame, partitions: int = 2) -> DataFrame:
    """Payment messages as keyed log records: key = id, value = JSON (null for tombstones)."""
    rows = distinct_messages(payment_log, "payments")
    key = F.encode(F.col("id"), "UTF-8")
    body = F.to_json(F.struct(*[F.col(c) for c in PAYMENT_RECORD_FIELDS]), JSON_WRITE)
    return rows.select(key.alias("message_key"),
                       F.when(~F.col("deleted"), F.encode(body, "UTF-8")).alias("body"),
                       key_partition(key, partitions).alias("partition_id"),
                       F.col("partition_id").alias("source_partition"),
                       F.col("log_offset").alias("source_offset"))


def encode_parent_messages_of(parents: DataFrame) -> DataFrame:
    """Parent events as keyed JSON records, the way the producer sends them."""
    rows = distinct_messages(parents, "parents")
    body = F.to_json(F.struct(*[F.col(c) for c in PARENT_RECORD_FIELDS]), JSON_WRITE)
    return rows.select(F.encode(F.col("id"), "UTF-8").alias("message_key"),
                       F.encode(body, "UTF-8").alias("body"),
                       F.col("partition_id").alias("source_partition"),
                       F.col("log_offset").alias("source_offset"))


def decode_parent_bodies(encoded: DataFrame) -> DataFrame:
    """Inverse of ``encode_parent_messages_of`` for the body column."""
    schema = "id string, count int, date timestamp, content string"
    return encoded.withColumn("record", F.from_json(F.col("body").cast("string"), schema, JSON_READ))


def tap(df: DataFrame, name: str = "payment_metrics", limit: float = 500.0) -> tuple[DataFrame, Observation]:
    """Pass rows through unchanged while counting rows and large live payments.

    The counts are named metrics of the plan (``observe``), collected as the
    rows flow, so the input is read once.  Batch: read them from the returned
    ``Observation`` after an action.  Streaming: they appear per micro-batch
    in the query progress under ``name``.
    """
    large = F.count(F.when(~F.col("deleted") & above(F.col("amount"), limit), F.lit(1)))
    metrics = [F.count(F.lit(1)).alias("rows"), large.alias("large_payments")]
    if df.isStreaming:
        return df.observe(name, *metrics), None
    observation = Observation(name)
    return df.observe(observation, *metrics), observation


def redelivered_records_of(logs: dict[str, DataFrame]) -> DataFrame:
    """Messages stored two or more times, per table and position."""
    parts = []
    for table, df in logs.items():
        position = list(schemas.POSITION[table])
        topic = F.col("topic") if table == "messages" else F.lit(table)
        counted = (df.groupBy(*position).agg(F.count(F.lit(1)).alias("copies"))
                     .where(F.col("copies") >= 2))
        parts.append(counted.select(F.lit(table).alias("source"), topic.alias("topic"),
                                    "partition_id", "log_offset", "copies"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payment_problems(df: DataFrame) -> DataFrame:
    """Add ``reason``: null for a valid payment message, else why it is rejected."""
    payload = ["accountId", "cardNumber", "cardType", "amount"]
    any_payload = F.lit(False)
    for c in payload:
        any_payload = any_payload | F.col(c).isNotNull()
    lo, hi = AMOUNT_RANGE
    amount = F.col("amount")
    reason = (F.when(F.col("id").isNull(), F.lit("missing id"))
               .when(F.col("deleted").isNull(), F.lit("missing deleted flag"))
               .when(F.col("deleted") & any_payload, F.lit("tombstone with payload"))
               .when(F.col("deleted"), F.lit(None))
               .when(F.col("accountId").isNull(), F.lit("missing accountId"))
               .when(F.col("cardNumber").isNull(), F.lit("missing cardNumber"))
               .when(F.col("cardType").isNull(), F.lit("missing cardType"))
               .when(amount.isNull(), F.lit("missing amount"))
               .when(F.isnan(amount), F.lit("amount is NaN"))
               .when((amount < F.lit(lo)) | (amount > F.lit(hi)), F.lit("amount out of range")))
    return df.withColumn("reason", reason.cast("string"))


def valid_payments_of(payment_log: DataFrame) -> DataFrame:
    checked = payment_problems(distinct_messages(payment_log, "payments"))
    return checked.where(F.col("reason").isNull()).select(
        "id", "accountId", "cardNumber", "cardType", "amount", "ts", "partition_id", "log_offset", "deleted")


# ---------------------------------------------------------------- jobs on stored logs

def decode_demo_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw event messages decoded into typed parent and child records."""
    return decode_demo_messages_of(read_log(spark, base_dir, "messages", distinct=False))


def publish_payment_messages(spark: SparkSession, base_dir: str, partitions: int = 2) -> DataFrame:
    """The payment log as keyed JSON messages with their target partition."""
    return publish_payment_messages_of(read_log(spark, base_dir, "payments", distinct=False), partitions)


def encode_parent_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent events as keyed JSON messages."""
    return encode_parent_messages_of(read_log(spark, base_dir, "parents", distinct=False))


def event_feed_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """From raw event messages to a report per parent event, with accepted and rejected messages stored apart."""
    return event_feed_report_of(write_sorted_messages(read_log(spark, base_dir, "messages", distinct=False),
                                                      out_dir or fresh_dir(spark, "event-feed")))


def tap_payment_metrics(spark: SparkSession, base_dir: str, report=None) -> DataFrame:
    """The payment log unchanged, with row and large-payment counts observed on the way.

    ``report`` receives the ``Observation`` that holds them once the rows have been read.
    """
    observed, metrics = tap(read_log(spark, base_dir, "payments", distinct=False))
    if report:
        report(metrics)
    return observed


def redelivered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log messages stored more than once, per table and position."""
    logs = {t: read_log(spark, base_dir, t, distinct=False)
            for t in ("payments", "account_log", "parents", "children", "messages")}
    return redelivered_records_of(logs)


def write_avro(df: DataFrame, path: str, avro_schema: str = PAYMENT_AVRO_SCHEMA) -> None:
    df.write.mode("errorifexists").format(AVRO_FORMAT).option("avroSchema", avro_schema).save(path)


def read_avro(spark: SparkSession, path: str, avro_schema: str = PAYMENT_AVRO_SCHEMA) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).option("avroSchema", avro_schema).load(path)


def avro_payment_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each payment message as a typed Avro record and read the files back."""
    path = out_dir or fresh_dir(spark, "avro_payments")
    rows = distinct_messages(read_log(spark, base_dir, "payments", distinct=False), "payments").select(*PAYMENT_ROW)
    write_avro(rows, path)
    return read_avro(spark, path).select(*PAYMENT_ROW)
