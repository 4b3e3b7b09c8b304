"""Streams that depend on what came before: late rules per log partition and changing joins.

The late rules carry one greatest time per log partition from micro-batch to
micro-batch.  Current balances keep the current message per payment id and one
running sum per account, as stored tables that each micro-batch folds forward
with joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import EXACT, exact_value, is_number
from tidemark.operators.changelog import latest_by_key
from tidemark.operators.late import adjust_times, flag_late, tolerated_time
from tidemark.plans.changes import account_balances_additive_of
from tidemark.plans.payments import BALANCE_COLUMNS, JOINED_COLUMNS, joined_payments
from tidemark.schemas import ACCOUNT_LOG, PAYMENTS
from tidemark.streaming.deliveries import greatest_so_far, store_once
from tidemark.streaming.jobs import _source, _work, latest_rows
from tidemark.streaming.runner import path_exists, read_output, run
from tidemark.streaming.tables import KeyedTable


def stream_card_type_counts_per_minute(spark: SparkSession, base_dir: str, *, files_per_trigger=None,
                                       work=None, size="1 minute") -> DataFrame:
    """Per-minute card type counts with the no-grace late rule of each log partition.

    A micro-batch emits the counts it changes. Once the times of all log
    partitions have passed a window's end, no message can change its count any
    more, and it is carried no further.
    """
    w, window = _work(spark, "transactions-last-minute", work), ["cardType", "window_start", "window_end"]
    schema = "cardType string, window_start timestamp, window_end timestamp, count bigint, batch_id bigint"

    def count(new: DataFrame, batch_id: int) -> None:
        before = greatest_so_far(new, f"{w}/times", batch_id, ["partition_id"], "ts")
        counts = (flag_late(new, size, before=before).where("NOT late AND NOT deleted AND cardType IS NOT NULL")
                  .groupBy(*window).agg(F.count("*").alias("count")).withColumn("changed", F.lit(True)))
        if batch_id:
            # A log partition heard for the first time may still add to windows that all others have passed.
            joined = not new.join(before, "partition_id", "left_anti").isEmpty()
            earlier = (latest_windows(new.sparkSession, batch_id) if joined else
                       new.sparkSession.read.parquet(f"{w}/open/batch_id={batch_id - 1}"))
            counts = (counts.unionByName(earlier.select(*window, "count", F.lit(False).alias("changed")))
                      .groupBy(*window).agg(F.sum("count").alias("count"), F.max("changed").alias("changed")))
        counts = counts.persist()
        counts.where("changed").drop("changed").write.mode("overwrite").parquet(f"{w}/counts/batch_id={batch_id}")
        passed = new.sparkSession.read.parquet(f"{w}/times/batch_id={batch_id}").agg(F.min("greatest")).first()[0]
        (counts.where(F.lit(passed is None) | (F.col("window_end") > F.lit(passed))).select(*window, "count")
         .write.mode("overwrite").parquet(f"{w}/open/batch_id={batch_id}"))
        counts.unpersist()

    def latest_windows(session: SparkSession, end: int) -> DataFrame:
        rows = read_output(session, f"{w}/counts", schema).where(F.col("batch_id") < end)
        return latest_by_key(rows, ["cardType", "window_start"], order=("batch_id",), deleted=None).select(*window, "count")

    payments = _source(spark, base_dir, "payments", files_per_trigger)
    store_once(payments.select("cardType", "deleted", "ts", "partition_id", "log_offset"), "payments", w,
               then=count, in_order=True)
    return latest_windows(spark, 1 << 62)


def stream_adjusted_parent_times(spark: SparkSession, base_dir: str, *, files_per_trigger=None,
                                 work=None) -> DataFrame:
    """Adjusted parent times computed as the parent log arrives; no message is dropped."""
    w = _work(spark, "adjusted-parent-times", work)
    columns = ["id", "partition_id", "log_offset", "date", "enqueued_time"]

    def adjust(new: DataFrame, batch_id: int) -> DataFrame:
        times = new.select("partition_id", tolerated_time("date", "enqueued_time").alias("time"))
        before = greatest_so_far(times, f"{w}/times", batch_id, ["partition_id"], "time")
        return adjust_times(new, event_time="date", arrival_time="enqueued_time", before=before)

    return store_once(_source(spark, base_dir, "parents", files_per_trigger).select(*columns), "parents", w,
                      change=adjust, added="adjusted_time timestamp", in_order=True)


# ---------------------------------------------------------------- current balances

_ACCT_FIELDS = ("surname", "lastname", "street", "city", "deleted")


def moved_forward(new: DataFrame, stored: DataFrame, key: str, values: list[str]) -> DataFrame:
    """The rows of ``new`` that are later in the log than the ``stored`` ones of their key, which they get as ``old``."""
    place = ["log_offset", "partition_id"]
    old = stored.select(key, F.struct(*place, *values).alias("old"))
    return new.join(old, key, "left").where(
        F.col("old").isNull() | (F.struct(*place) > F.struct(*[F.col("old")[name] for name in place])))


def payment_deltas(moved: DataFrame) -> DataFrame:
    """Signed changes per account: a payment's new amount, and its old one taken back.

    Only payments with an account and a usable amount count.
    """
    def counted(row, sign):
        account, amount, deleted = (F.col(row + name) for name in ("accountId", "amount", "deleted"))
        usable = account.isNotNull() & is_number(amount) & ~deleted
        return moved.where(usable).select(account.alias("accountId"), (exact_value(amount) * sign).cast(EXACT).alias("balance"),
                                          F.lit(sign).cast("long").alias("live"))
    return counted("", 1).unionByName(counted("old.", -1))


def folded_balances(rows: DataFrame) -> DataFrame:
    """One row per account: all changes added up, and the latest account message."""
    return rows.groupBy("accountId").agg(
        F.sum("balance").cast(EXACT).alias("balance"), F.sum("live").alias("live"),
        F.max_by("acct", "pos").alias("acct"), F.max("pos").alias("pos"))


def _both_logs(spark, base_dir, files_per_trigger):
    """Both logs as one stream; ``_log`` names the log of a message."""
    payments = _source(spark, base_dir, "payments", files_per_trigger).withColumn("_log", F.lit("payments"))
    accounts = _source(spark, base_dir, "account_log", files_per_trigger).withColumn("_log", F.lit("account_log"))
    return payments.unionByName(accounts, allowMissingColumns=True)


def stream_account_balances(spark: SparkSession, base_dir: str, *, files_per_trigger=None, work=None) -> DataFrame:
    """Account details and the sum of their current payments, maintained as both logs change.

    Each micro-batch looks up the stored messages of its payment ids. A
    correction, move or delete takes the old amount back. The changes per account
    and new account messages are added to the balance table, without reading it.
    """
    w = _work(spark, "sum-transactions-per-account", work)
    payments = latest_rows(f"{w}/payments", "id string, accountId string, amount double, deleted boolean, "
                           "partition_id int, log_offset bigint", "id")
    balances = KeyedTable(f"{w}/balances", f"accountId string, balance {EXACT}, live bigint, "
                          f"acct struct<{', '.join(f'{c}: string' for c in _ACCT_FIELDS[:-1])}, deleted: boolean>, "
                          "pos struct<log_offset: bigint, partition_id: int>", ["accountId"], folded_balances)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        own = latest_by_key(batch.where("_log = 'payments'").select("id", "accountId", "amount", "deleted", "partition_id", "log_offset"),
                            "id", keep_deleted=True)
        moved = moved_forward(own, payments.find(own, batch_id), "id", ["accountId", "amount", "deleted"]).persist()
        messages = batch.where("_log = 'account_log' AND accountId IS NOT NULL").select(
            "accountId", F.struct(*_ACCT_FIELDS).alias("acct"), F.struct("log_offset", "partition_id").alias("pos"))
        balances.add(folded_balances(payment_deltas(moved).unionByName(messages, allowMissingColumns=True)), batch_id)
        payments.add(moved.drop("old"), batch_id)
        moved.unpersist()
        batch.unpersist()

    run(_both_logs(spark, base_dir, files_per_trigger).writeStream
        .option("checkpointLocation", f"{w}/checkpoint").foreachBatch(step))
    present = balances.current(spark).where("acct IS NOT NULL AND NOT acct.deleted AND live > 0")
    return present.select("accountId", "acct.*", F.col("balance").cast("double").alias("balance")).select(*BALANCE_COLUMNS)


def stream_payments_by_lastname(spark: SparkSession, base_dir: str, *, files_per_trigger=None, work=None,
                                name: str = "Fischer") -> DataFrame:
    """Current payments of accounts named ``name``, maintained as either log changes.

    Each micro-batch joins its changed payments with the stored accounts, and
    changed accounts that have or had the name with their stored payments. It
    emits, below ``changes``, the joined rows that are new or changed (``deleted``
    false) and the transaction ids that left the result (``deleted`` true).
    """
    w = _work(spark, "filtered-join", work)
    place = "deleted boolean, partition_id int, log_offset bigint"
    card = "cardNumber bigint, cardType string, amount double"
    payments = latest_rows(f"{w}/payments", f"id string, accountId string, {card}, {place}", "id")
    accounts = latest_rows(f"{w}/accounts", f"accountId string, surname string, lastname string, street string, city string, {place}",
                           "accountId")
    # The same payments by account. One that moves or is deleted leaves a deleted row with its former account.
    held = KeyedTable(f"{w}/held", f"accountId string, id string, {card}, {place}", ["accountId", "id"],
                      lambda rows: latest_by_key(rows, ["accountId", "id"], keep_deleted=True))
    result = KeyedTable(f"{w}/result", f"transactionId string, accountId string, surname string, lastname string, street string, "
                        f"city string, {card}, deleted boolean, batch_id bigint", ["transactionId"],
                        lambda rows: latest_by_key(rows, "transactionId", order=("batch_id",), keep_deleted=True))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        places = ["deleted", "partition_id", "log_offset"]
        cards = ["cardNumber", "cardType", "amount"]
        own = latest_by_key(batch.where("_log = 'payments'").select("id", "accountId", *cards, *places), "id", keep_deleted=True)
        paid = moved_forward(own, payments.find(own, batch_id), "id", ["accountId"]).persist()
        own = latest_by_key(batch.where("_log = 'account_log'").select("accountId", *_ACCT_FIELDS, "partition_id", "log_offset"),
                            "accountId", keep_deleted=True)
        named = moved_forward(own, accounts.find(own, batch_id), "accountId", ["lastname"]).persist()

        accounts.add(named.drop("old"), batch_id)
        payments.add(paid.drop("old"), batch_id)
        left = paid.where("old.accountId IS NOT NULL AND NOT accountId <=> old.accountId").select(
            F.col("old.accountId").alias("accountId"), "id", *cards, F.lit(True).alias("deleted"), "partition_id", "log_offset")
        held.add(paid.where("accountId IS NOT NULL").drop("old").unionByName(left), batch_id)

        renamed = named.where((F.col("lastname") == name) | (F.col("old.lastname") == name))
        touched = paid.drop("old").unionByName(
            held.find(renamed, batch_id + 1).where("NOT deleted").join(paid.select("id"), "id", "left_anti")).persist()
        holders = accounts.find(touched, batch_id + 1).where((F.col("lastname") == name) & ~F.col("deleted"))
        now = joined_payments(touched.where("NOT deleted"), holders).withColumn("deleted", F.lit(False)).persist()
        ids = touched.select(F.col("id").alias("transactionId"))
        before = result.find(ids, batch_id).drop("batch_id").where("NOT deleted")
        gone = before.join(now.select("transactionId"), "transactionId", "left_anti").select(
            "transactionId", F.lit(True).alias("deleted"))
        changed = now.exceptAll(before.select(*now.columns)).unionByName(gone, allowMissingColumns=True)
        changed.write.mode("overwrite").parquet(f"{w}/changes/batch_id={batch_id}")
        emitted = batch.sparkSession.read.schema(changed.schema).parquet(f"{w}/changes/batch_id={batch_id}")
        result.add(emitted.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)
        for rows in (now, touched, named, paid, batch):
            rows.unpersist()

    run(_both_logs(spark, base_dir, files_per_trigger).writeStream
        .option("checkpointLocation", f"{w}/checkpoint").foreachBatch(step))
    return result.current(spark).where("NOT deleted").select(*JOINED_COLUMNS)


# ---------------------------------------------------------------- replayed joins

def _stored_logs_job(spark, base_dir, name, files_per_trigger, work, compute, result_columns):
    """Store each micro-batch of both logs, then recompute the result from everything stored.

    Used where the rule replays both logs in merged time order, which a
    micro-batch cannot do on its own.  Each batch writes its messages and the
    new result under its batch id (a replay rewrites the same folders); the
    result rows that changed and those that disappeared since the previous
    batch are written as the batch's change rows.
    """
    w = _work(spark, name, work)
    both = _both_logs(spark, base_dir, files_per_trigger)
    p_cols, a_cols = PAYMENTS.names, ACCOUNT_LOG.names

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.persist()
        rows.where(F.col("_log") == "payments").select(*p_cols) \
            .write.mode("overwrite").parquet(f"{w}/payments/batch_id={batch_id}")
        rows.where(F.col("_log") == "account_log").select(*a_cols) \
            .write.mode("overwrite").parquet(f"{w}/account_log/batch_id={batch_id}")
        rows.unpersist()
        stored_p = session.read.parquet(f"{w}/payments").where(F.col("batch_id") <= batch_id).drop("batch_id")
        stored_a = session.read.parquet(f"{w}/account_log").where(F.col("batch_id") <= batch_id).drop("batch_id")
        compute(stored_p, stored_a).write.mode("overwrite").parquet(f"{w}/result/batch_id={batch_id}")

    run(both.writeStream.option("checkpointLocation", f"{w}/checkpoint").foreachBatch(step))
    if not path_exists(spark, f"{w}/result"):
        return compute(*(spark.createDataFrame([], schema) for schema in (PAYMENTS, ACCOUNT_LOG))).select(*result_columns)
    results = spark.read.parquet(f"{w}/result")
    last = results.agg(F.max("batch_id")).first()[0]
    return results.where(F.col("batch_id") == F.lit(last)).select(*result_columns)


def stream_account_balances_additive(spark: SparkSession, base_dir: str, *, files_per_trigger=None,
                                     work=None) -> DataFrame:
    """The live balance job that adds every joined emission, never subtracting."""
    return _stored_logs_job(spark, base_dir, "sum-transactions-per-account-additive", files_per_trigger, work,
                            account_balances_additive_of, BALANCE_COLUMNS)
