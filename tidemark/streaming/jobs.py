"""Streaming jobs over the payment, account, event and message logs.

Each job takes ``(spark, base_dir)``, streams the stored logs below
``base_dir`` into a fresh folder under the shared checkpoint folder, processing
everything available, and returns the resulting table.  Jobs accept
``files_per_trigger`` (micro-batch size) and ``work`` (output folder); the
result does not depend on how the input is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.numeric import EXACT, above, ceil_whole, exact_value, is_number
from tidemark.functions.time import time_bin, utc_date
from tidemark.operators.changelog import latest_by_key
from tidemark.plans.codecs import DECODED_COLUMNS, METADATA_TYPE, QUARANTINE, metadata_records, payment_problems, sorted_messages
from tidemark.plans.events import CHILD_TYPE, PARENT_TYPE
from tidemark.plans.payments import PAYMENT_COLUMNS, live, route_of
from tidemark.session import fresh_dir
from tidemark.sources.logs import log_path
from tidemark.streaming.deliveries import store_once, stored_stream
from tidemark.streaming.runner import append_files, log_source, path_exists, read_output, run
from tidemark.streaming.tables import KeyedTable

VALID = "valid"


# JSON lines: UTF-8, times as ISO-8601 instants with microseconds, nulls kept.
JSON_LINES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
              "ignoreNullFields": "false", "encoding": "UTF-8"}


def _work(spark, name, work):
    return work or fresh_dir(spark, name)


def _source(spark, base_dir, table, files_per_trigger):
    return log_source(spark, log_path(base_dir, table), table, files_per_trigger=files_per_trigger)


# ---------------------------------------------------------------- appends

def stream_large_payments(spark: SparkSession, base_dir: str, *, files_per_trigger=None, work=None,
                          limit: float = 500.0) -> DataFrame:
    """Forward payments above ``limit`` to the filtered-transactions folder, exactly once."""
    w = _work(spark, "filtered-transactions", work)
    large = live(_source(spark, base_dir, "payments", files_per_trigger)).where(above(F.col("amount"), limit))
    return store_once(large.select(*PAYMENT_COLUMNS), "payments", w)


def stream_rounded_payments(spark: SparkSession, base_dir: str, *, files_per_trigger=None, work=None) -> DataFrame:
    """Forward payments with amounts rounded up to the rounded-transactions folder, exactly once."""
    w = _work(spark, "rounded-transactions", work)
    rounded = live(_source(spark, base_dir, "payments", files_per_trigger)).withColumn("amount", ceil_whole(F.col("amount")))
    return store_once(rounded.select(*PAYMENT_COLUMNS), "payments", w)


def stream_routed_payments(spark: SparkSession, base_dir: str, *, files_per_trigger=None, work=None) -> DataFrame:
    """Route payments to debit, credit and undefined folders (one ``route=`` folder each)."""
    w = _work(spark, "routed-transactions", work)
    routed = live(_source(spark, base_dir, "payments", files_per_trigger)).withColumn("route", route_of(F.col("cardType")))
    return store_once(routed.select(*PAYMENT_COLUMNS, "route"), "payments", w, partition_by=["route"])


def metadata_archive(spark: SparkSession, base_dir: str, *, files_per_trigger=None, work=None,
                     by_hour: bool = False) -> DataFrame:
    """Archive each demo event's transport metadata as one JSON line, exactly once.

    With ``by_hour`` the lines go to ``year=/month=/day=/hour=`` folders of
    the enqueue time (UTC); by default they go to one folder.
    """
    w = _work(spark, "metadata-archive", work)
    events = _source(spark, base_dir, "messages", files_per_trigger)
    position = list(schemas.POSITION["messages"])
    records = store_once(metadata_records(events, *position), "messages", f"{w}/records")
    schema = f"myEHPropertiesRecord {METADATA_TYPE}"
    if not path_exists(spark, f"{w}/records/out"):
        return spark.createDataFrame([], schema)
    records = stored_stream(spark, f"{w}/records", records.schema).select("myEHPropertiesRecord")
    parts = []
    if by_hour:
        t = F.col("myEHPropertiesRecord.enqueued_time")
        stamp = F.date_format(F.convert_timezone(None, F.lit("UTC"), t.cast("timestamp_ntz")), "yyyy-MM-dd-HH")
        parts = ["year", "month", "day", "hour"]
        for i, name in enumerate(parts):
            records = records.withColumn(name, F.split(stamp, "-")[i])
    append_files(records, f"{w}/out", f"{w}/checkpoint", fmt="json", options=JSON_LINES, partition_by=parts)
    return read_output(spark, f"{w}/out", schema, "json", JSON_LINES).select("myEHPropertiesRecord")


def ingest_payments(spark: SparkSession, base_dir: str, *, files_per_trigger=None, work=None) -> DataFrame:
    """Validate payment messages: valid ones to a table partitioned by UTC date, the rest to a quarantine.

    Both lie below one output folder, as ``outcome=valid`` and ``outcome=quarantine``.
    """
    w = _work(spark, "ingest-payments", work)
    checked = payment_problems(_source(spark, base_dir, "payments", files_per_trigger)).withColumns({
        "outcome": F.when(F.col("reason").isNull(), VALID).otherwise(QUARANTINE), "date": utc_date(F.col("ts"))})
    stored = store_once(checked, "payments", w, partition_by=["outcome", "date"])
    return stored.where(F.col("outcome") == VALID).select(
        "id", "accountId", "cardNumber", "cardType", "amount", "ts", "partition_id", "log_offset", "deleted")


def stream_decode_demo_messages(spark: SparkSession, base_dir: str, *, files_per_trigger=None,
                                work=None) -> DataFrame:
    """Decode arriving messages: ok parents and children to their tables, bad ones to a quarantine."""
    w = _work(spark, "decode-demo-messages", work)
    messages = sorted_messages(_source(spark, base_dir, "messages", files_per_trigger))
    return store_once(messages, "messages", w, partition_by=["outcome"]).select(*DECODED_COLUMNS)


# ---------------------------------------------------------------- running aggregates

def running_totals(stream: DataFrame, table: str, work: str, keys: list[str], amount: Column, kind: str) -> DataFrame:
    """Keep the sum of ``amount`` per ``keys`` over all messages, and return the sums as ``total``.

    Each micro-batch adds its own sums to the stored ones and emits the totals
    that it changed, below ``work/changes``. ``stream`` has the position columns
    of its log besides the ``keys`` and what ``amount`` needs.
    """
    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("total").cast(kind).alias("total"))

    fields = [f"`{name}` {stream.schema[name].dataType.simpleString()}" for name in keys]
    totals = KeyedTable(f"{work}/totals", ", ".join([*fields, f"total {kind}"]), keys, merged)

    def fold(new: DataFrame, batch_id: int) -> None:
        own = new.groupBy(*keys).agg(F.sum(amount).cast(kind).alias("total")).persist()
        totals.add(own, batch_id)
        changed = totals.find(own, batch_id + 1).join(own.select(*keys), keys, "left_semi")
        changed.write.mode("overwrite").parquet(f"{work}/changes/batch_id={batch_id}")
        own.unpersist()

    store_once(stream, table, work, then=fold)
    return totals.current(stream.sparkSession)


def stream_card_type_counts(spark: SparkSession, base_dir: str, *, files_per_trigger=None, work=None) -> DataFrame:
    """Running payment count per card type; each micro-batch emits the counts it changes."""
    typed = live(_source(spark, base_dir, "payments", files_per_trigger)).where(F.col("cardType").isNotNull())
    counts = running_totals(typed.select("cardType", "partition_id", "log_offset"), "payments",
                            _work(spark, "grouped-transactions", work), ["cardType"], F.lit(1), "bigint")
    return counts.withColumnRenamed("total", "count")


def stream_account_totals(spark: SparkSession, base_dir: str, *, files_per_trigger=None, work=None) -> DataFrame:
    """Running exact payment total per account; each micro-batch emits the totals it changes."""
    counted = live(_source(spark, base_dir, "payments", files_per_trigger)).where(
        F.col("accountId").isNotNull() & is_number(F.col("amount")))
    totals = running_totals(counted.select("accountId", "amount", "partition_id", "log_offset"), "payments",
                            _work(spark, "total-of-transactions", work), ["accountId"], exact_value(F.col("amount")), EXACT)
    return totals.withColumn("total", F.col("total").cast("double"))


def stream_event_rate_histogram(spark: SparkSession, base_dir: str, *, files_per_trigger=None,
                                work=None) -> DataFrame:
    """Running parent and child event counts per 20 s bucket; each micro-batch emits the counts it changes."""
    w = _work(spark, "event-rate", work)

    def counts(table: str, kind: str) -> DataFrame:
        events = _source(spark, base_dir, table, files_per_trigger).select(
            time_bin(F.col("enqueued_time"), "20 seconds").alias("timestamp"), "partition_id", "log_offset")
        return running_totals(events, table, f"{w}/{table}", ["timestamp"], F.lit(1), "bigint").select(
            F.lit(kind).alias("Type"), "timestamp", F.col("total").alias("EventCount"))

    return counts("parents", PARENT_TYPE).unionByName(counts("children", CHILD_TYPE))


# ---------------------------------------------------------------- tables kept up to date

def latest_rows(folder: str, schema: str, key: str) -> KeyedTable:
    """A table of the last message per ``key``; deleted ones stay, so that no older message revives them."""
    return KeyedTable(folder, schema, [key], lambda rows: latest_by_key(rows, key, keep_deleted=True))


def _upsert(spark, base_dir, log, key, name, files_per_trigger, work):
    w = _work(spark, name, work)
    stream = _source(spark, base_dir, log, files_per_trigger)
    table = latest_rows(f"{w}/table", stream.schema.toDDL(), key)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.add(latest_by_key(batch, key, keep_deleted=True), batch_id)

    run(stream.writeStream.option("checkpointLocation", f"{w}/checkpoint").foreachBatch(merge))
    return table.current(spark).where(~F.col("deleted")).drop("deleted")


def upsert_payment_table(spark: SparkSession, base_dir: str, *, files_per_trigger=None, work=None) -> DataFrame:
    """A stored payment table kept current by merging the payment log batch by batch."""
    return _upsert(spark, base_dir, "payments", "id", "payment-table", files_per_trigger, work).select(*PAYMENT_COLUMNS)


def upsert_account_table(spark: SparkSession, base_dir: str, *, files_per_trigger=None, work=None) -> DataFrame:
    """A stored account table kept current by merging the account log batch by batch."""
    return _upsert(spark, base_dir, "account_log", "accountId", "account-table", files_per_trigger, work)
