"""Histories over the payment and event logs: how corrections move amounts,
how accounts are active over time, how balances evolve, how fast parents
complete.  All ordering work uses the chunked prefix scan, so hot accounts
and long-lived ids never sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import exact_value
from tidemark.functions.time import bin_index, micros, utc_date
from tidemark.operators.groups import linked_groups
from tidemark.operators.scan import prefix_scan
from tidemark.plans.changes import ACCOUNT_SIDE, ACCOUNT_TOPIC, CHUNK, PAYMENT_SIDE, PAYMENT_TOPIC, _account_stream
from tidemark.plans.payments import PAYMENT_COLUMNS
from tidemark.sources.logs import distinct_messages, read_log


def payment_correction_deltas_of(payment_log: DataFrame) -> DataFrame:
    """Each payment message that follows an earlier message of the same id, with what changed.

    Versions are ordered by log position ``(log_offset, partition_id)``.
    ``amount_change`` is the exact difference of usable amounts (null when
    either is missing or NaN); ``moved`` tells whether the account changed.
    """
    rows = distinct_messages(payment_log.select("id", "accountId", "amount", "deleted", "partition_id",
                                                "log_offset"), "payments")
    prev = F.struct(F.col("accountId").alias("accountId"), F.col("amount").alias("amount"),
                    F.col("deleted").alias("deleted"))
    scanned = rows.withColumn("_prev", F.lag(prev).over(Window.partitionBy("id").orderBy("log_offset", "partition_id")))
    change = (exact_value(F.col("amount")) - exact_value(F.col("_prev.amount"))).cast("double")
    return (scanned.where(F.col("_prev").isNotNull())
                   .select("id", "partition_id", "log_offset",
                           F.col("_prev.accountId").alias("previous_accountId"), "accountId",
                           F.col("_prev.amount").alias("previous_amount"), "amount",
                           change.alias("amount_change"),
                           (~F.col("accountId").eqNullSafe(F.col("_prev.accountId"))).alias("moved"),
                           F.col("_prev.deleted").alias("previous_deleted"), "deleted"))


def account_activity_sessions_of(payment_log: DataFrame, gap="30 minutes", chunk="1 minute") -> DataFrame:
    """Per account, bursts of payments separated by more than ``gap`` of silence.

    Payments are ordered by (ts, partition_id, log_offset).  A session starts
    at an account's first payment and after every silence longer than
    ``gap``; it reports its first and last time, its payments and their exact
    total (usable amounts only).
    """
    rows = distinct_messages(payment_log.where(~F.col("deleted") & F.col("accountId").isNotNull())
                             .select("accountId", "amount", "ts", "partition_id", "log_offset"), "payments")
    rows = rows.withColumn("_chunk", bin_index(F.col("ts"), chunk))
    order = ["ts", "partition_id", "log_offset"]
    with_prev = prefix_scan(rows, ["accountId"], order, "_chunk", {"_prev_ts": ("max", F.col("ts"))},
                            inclusive=False)
    starts = F.col("_prev_ts").isNull() | \
        (F.unix_micros("ts") - F.unix_micros("_prev_ts") > F.lit(micros(gap)))
    flagged = with_prev.withColumn("_start", F.when(starts, F.lit(1)))
    numbered = prefix_scan(flagged.drop("_prev_ts"), ["accountId"], order, "_chunk",
                           {"session": ("count", F.col("_start"))}, inclusive=True)
    return (numbered.groupBy("accountId", "session")
                    .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                         F.count(F.lit(1)).alias("payments"),
                         F.coalesce(F.sum(exact_value(F.col("amount"))), F.lit(0)).cast("double").alias("total")))


def account_balance_history_of(payment_log: DataFrame, account_log: DataFrame) -> DataFrame:
    """Per account, its live payment sum right after each payment message that changes it.

    Both logs are replayed in merged order (time, account log first,
    partition, offset).  A payment message adds its amount to its account and
    removes the amount of the id's previous message from that one's account;
    every such change gives one row per affected account.
    """
    payments = distinct_messages(payment_log, "payments")
    accounts = distinct_messages(account_log, "account_log")
    s = _account_stream(payments, accounts, CHUNK)
    signed = F.when(F.col("kind") == "P+", exact_value(F.col("amount"))) \
              .when(F.col("kind") == "P-", -exact_value(F.col("amount")))
    after = F.struct(F.col("o_kind"),
                     (F.coalesce(F.col("live_sum"), F.lit(0)) + F.coalesce(signed, F.lit(0))).alias("sum"),
                     (F.coalesce(F.col("live_n"), F.lit(0)) + F.col("delta_n")).alias("n"))
    # A correction within one account ends and starts a version at the same
    # point; only the state after both counts.
    per_message = (s.where(F.col("kind") != "A")
                    .groupBy("accountId", F.col("o_ts").alias("ts"), F.col("t_part").alias("trigger_partition"),
                             F.col("t_off").alias("trigger_offset"))
                    .agg(F.max(after).alias("_after")))
    return per_message.select("accountId", "ts", "trigger_partition", "trigger_offset",
                              F.col("_after.sum").cast("double").alias("balance"),
                              F.col("_after.n").cast("long").alias("live_payments"))


ACCOUNT_DETAILS = ["surname", "lastname", "street", "city"]


def _held_details():
    """An account message's details, null for a deletion, in a struct that is itself never null."""
    return F.struct(F.when(~F.col("deleted"), F.struct(*ACCOUNT_DETAILS)).alias("held"))


def account_history_of(account_log: DataFrame) -> DataFrame:
    """Each account's details with the span of time in which they held.

    Among messages of one account and time, the one with the greatest log
    position counts. Messages that change nothing start no new span.
    """
    states = (account_log.groupBy("accountId", "ts")
              .agg(F.max_by(_held_details(), F.struct("log_offset", "partition_id")).alias("now"))
              .withColumn("_chunk", bin_index(F.col("ts"), CHUNK)))
    compared = prefix_scan(states, ["accountId"], ["ts"], "_chunk", {"before": ("last", "now")}, inclusive=False)
    changes = compared.where(~F.col("now.held").eqNullSafe(F.col("before.held"))).select(
        "accountId", "now", "ts", (-F.unix_micros("ts")).alias("_back"), (-F.col("_chunk")).alias("_chunk"))
    # Read backwards in time, the least time so far is that of the next change.
    spans = prefix_scan(changes, ["accountId"], ["_back"], "_chunk", {"valid_to": ("min", "ts")}, inclusive=False)
    return spans.where(F.col("now.held").isNotNull()).select(
        "accountId", "now.held.*", F.col("ts").alias("valid_from"), "valid_to")


def payments_with_account_at_time_of(payment_log: DataFrame, account_log: DataFrame) -> DataFrame:
    """Each payment message with its account's details as they were at the payment's time.

    Both logs are laid in one order of time per account, and each payment
    takes the last account message before it. Payments of a busy account are
    thereby read once, in chunks, however many versions the account has.
    """
    paid = distinct_messages(payment_log.where(~F.col("deleted")).select(*PAYMENT_COLUMNS), "payments")
    told = account_log.select("accountId", "ts", "log_offset", "partition_id", _held_details().alias("told"))
    both = (paid.withColumn("_side", F.lit(PAYMENT_SIDE))
            .unionByName(told.withColumn("_side", F.lit(ACCOUNT_SIDE)), allowMissingColumns=True)
            .withColumn("_chunk", bin_index(F.col("ts"), CHUNK)))
    seen = prefix_scan(both, ["accountId"], ["ts", "_side", "log_offset", "partition_id"], "_chunk",
                       {"account": ("last", "told")})
    held = F.col("account.held")
    return seen.where(F.col("_side") == PAYMENT_SIDE).select(
        *PAYMENT_COLUMNS, held.isNotNull().alias("known"), *[held[name].alias(name) for name in ACCOUNT_DETAILS])


def account_balance_history_current_of(payment_log: DataFrame, account_log: DataFrame) -> DataFrame:
    """Per message and account it concerns, the balance of the account's current payments after it.

    Both logs are replayed in merged order. The current message of an id is
    the one with the greatest log position so far, so a message that arrives
    after a later version of its payment changes nothing. The balance is null
    while the account is unknown or deleted, or has no payment with an amount.
    """
    order = ["ts", "_side", "partition_id", "log_offset"]
    place = [F.col("log_offset"), F.col("partition_id")]
    paid = distinct_messages(payment_log.select("id", "accountId", "amount", "deleted", "ts", "partition_id", "log_offset"),
                             "payments")
    amount = F.when(~F.col("deleted"), exact_value(F.col("amount"))).alias("amount")
    version = F.struct(*place, F.when(~F.col("deleted"), F.col("accountId")).alias("accountId"), amount)
    earlier = Window.partitionBy("id").orderBy("ts", "partition_id", "log_offset").rowsBetween(Window.unboundedPreceding, -1)
    paid = paid.select("*", version.alias("new")).withColumn("old", F.max("new").over(earlier))
    replaces = F.col("old").isNull() | (F.struct("new.log_offset", "new.partition_id") > F.struct("old.log_offset", "old.partition_id"))
    concerned = F.explode(F.array_distinct(F.array_compact(F.array("accountId", "old.accountId"))))
    paid = paid.select("ts", "partition_id", "log_offset", "new", "old", replaces.alias("replaces"), concerned.alias("accountId"))

    def part(name):
        return F.when(F.col("replaces") & (F.col(f"{name}.accountId") == F.col("accountId")), F.col(f"{name}.amount"))

    zero = F.lit(0).cast("decimal(38,10)")
    moves = paid.select("accountId", "ts", "partition_id", "log_offset", F.lit(PAYMENT_SIDE).alias("_side"),
                        (F.coalesce(part("new"), zero) - F.coalesce(part("old"), zero)).alias("_sum"),
                        (part("new").isNotNull().cast("long") - part("old").isNotNull().cast("long")).alias("_count"))
    told = distinct_messages(account_log.select("accountId", "deleted", "ts", "partition_id", "log_offset"), "account_log")
    told = told.select("accountId", "ts", "partition_id", "log_offset", F.lit(ACCOUNT_SIDE).alias("_side"),
                       F.struct(*place, "deleted").alias("_account"))
    both = moves.unionByName(told, allowMissingColumns=True).withColumn("_chunk", bin_index(F.col("ts"), CHUNK))
    after = prefix_scan(both, ["accountId"], order, "_chunk", {
        "total": ("sum", "_sum"), "payments": ("sum", "_count"), "account": ("max", "_account")})
    return after.select(
        "accountId", F.when(F.col("_side") == ACCOUNT_SIDE, ACCOUNT_TOPIC).otherwise(PAYMENT_TOPIC).alias("trigger_topic"),
        F.col("partition_id").alias("trigger_partition"), F.col("log_offset").alias("trigger_offset"), "ts",
        F.when(~F.col("account.deleted") & (F.col("payments") > 0), F.col("total").cast("double")).alias("balance"))


def daily_account_ledger_of(payment_log: DataFrame) -> DataFrame:
    """Per account and UTC day with bookings: opening balance, new payments, corrections, closing balance.

    The first message of a payment books its amount as new. Every later one
    books its own amount and takes back the one before it, each on its own
    account, as corrections of the day on which it was sent.
    """
    rows = distinct_messages(payment_log.select("id", "accountId", "amount", "deleted", "ts", "partition_id", "log_offset"),
                             "payments")
    value = F.struct("accountId", F.when(~F.col("deleted"), exact_value(F.col("amount"))).alias("amount"))
    # A payment id has a few messages only, so its window is small.
    rows = rows.select("*", value.alias("new")).withColumn(
        "old", F.lag("new").over(Window.partitionBy("id").orderBy("log_offset", "partition_id")))
    first = F.col("old").isNull()
    booked = rows.select(utc_date(F.col("ts")).alias("day"), F.inline(F.array(
        F.struct(F.col("new.accountId").alias("accountId"), F.col("new.amount").alias("amount"), first.alias("first")),
        F.struct(F.col("old.accountId").alias("accountId"), (-F.col("old.amount")).alias("amount"), F.lit(False).alias("first")))))
    zero = F.lit(0).cast("decimal(38,10)")
    days = booked.dropna(subset=["accountId", "amount"]).groupBy("accountId", "day").agg(
        F.sum(F.when(F.col("first"), F.col("amount")).otherwise(zero)).alias("new_payments"),
        F.sum(F.when(F.col("first"), zero).otherwise(F.col("amount"))).alias("corrections"))
    before = Window.partitionBy("accountId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("new_payments") + F.col("corrections")
    ledger = days.withColumn("opening", F.coalesce(F.sum(change).over(before), zero)).withColumn("closing", F.col("opening") + change)
    return ledger.select("accountId", "day", *[F.col(name).cast("double").alias(name)
                                               for name in ("opening", "new_payments", "corrections", "closing")])


def accounts_linked_by_card_of(payment_log: DataFrame) -> DataFrame:
    """Accounts that share card numbers, directly or through other accounts, with the size of their group."""
    used = payment_log.where(~F.col("deleted")).select("accountId", "cardNumber").dropna().distinct()
    groups = linked_groups(used, "accountId", "cardNumber")
    cards = used.join(groups, "accountId").select("group_id", "cardNumber").distinct().groupBy("group_id").agg(
        F.count("*").alias("cards"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("accounts")).join(cards, "group_id")
    return groups.join(sizes, "group_id").select("accountId", "group_id", "accounts", "cards")


def parent_completion_latency_of(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Per parent message whose announced children all arrived: when the last one first arrived.

    Children are folded to the first arrival per (parent id, index) before
    the join, so a runaway sender adds one row per index, not per message.
    """
    first = children.groupBy("parent_id", "index").agg(F.min("enqueued_time").alias("_first"))
    joined = parents.select("id", "partition_id", "log_offset", "count", "enqueued_time").join(
        first, (F.col("id") == F.col("parent_id")) & (F.col("index") >= 0) & (F.col("index") < F.col("count")),
        "inner")
    done = (joined.groupBy("id", "partition_id", "log_offset", "count", "enqueued_time")
                  .agg(F.count(F.lit(1)).alias("_delivered"), F.max("_first").alias("completed_at"))
                  .where(F.col("_delivered") == F.col("count")))
    latency = (F.unix_micros("completed_at") - F.unix_micros("enqueued_time")) / F.lit(1e6)
    return done.select("id", "partition_id", "log_offset", "count", "enqueued_time", "completed_at",
                       latency.alias("latency_seconds"))


# Message time column of each time-stamped log.
LOG_TIMES = {"payments": "ts", "account_log": "ts", "parents": "enqueued_time", "children": "enqueued_time"}


def late_arrivals_of(logs: dict[str, DataFrame]) -> DataFrame:
    """Per log table and partition: messages, how many are late, and the largest lateness.

    A message is late when its time is earlier than that of some message
    before it in its partition (offset order); its lateness is the
    difference to the greatest earlier time.  Copies count once.
    """
    from tidemark.operators.late import with_high_time

    parts = []
    for table, df in logs.items():
        time_col = LOG_TIMES[table]
        rows = distinct_messages(df.select(time_col, "partition_id", "log_offset"), table)
        marked = with_high_time(rows, ts=time_col)
        lateness = (F.unix_micros("high_ts") - F.unix_micros(time_col)) / F.lit(1e6)
        late = F.col("high_ts").isNotNull() & (F.col(time_col) < F.col("high_ts"))
        parts.append(marked.groupBy("partition_id").agg(
            F.count(F.lit(1)).alias("messages"), F.count(F.when(late, F.lit(1))).alias("late_messages"),
            F.max(F.when(late, lateness)).alias("max_lateness_seconds"))
            .select(F.lit(table).alias("source"), "partition_id", "messages", "late_messages",
                    "max_lateness_seconds"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late messages per log table and partition, with the largest lateness in seconds."""
    return late_arrivals_of({t: read_log(spark, base_dir, t, distinct=False) for t in LOG_TIMES})


def payment_correction_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each correction of a payment changed: amount difference and account move."""
    return payment_correction_deltas_of(read_log(spark, base_dir, "payments", distinct=False))


def account_activity_sessions(spark: SparkSession, base_dir: str, gap="30 minutes") -> DataFrame:
    """Per account, payment sessions separated by more than ``gap`` of silence."""
    return account_activity_sessions_of(read_log(spark, base_dir, "payments", distinct=False), gap)


def account_balance_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, its live payment sum after each change, in merged log order."""
    return account_balance_history_of(read_log(spark, base_dir, "payments", distinct=False),
                                      read_log(spark, base_dir, "account_log", distinct=False))


def parent_completion_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from each complete parent's enqueue to the first arrival of its last child."""
    return parent_completion_latency_of(read_log(spark, base_dir, "parents", columns=["id", "count", "enqueued_time"]),
                                        read_log(spark, base_dir, "children",
                                                 columns=["parent_id", "index", "enqueued_time"]))


def account_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account log as a history table: details with the time span in which they held."""
    return account_history_of(read_log(spark, base_dir, "account_log", distinct=False))


def payments_with_account_at_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment with its account's details as they were when it was made."""
    return payments_with_account_at_time_of(read_log(spark, base_dir, "payments", distinct=False),
                                            read_log(spark, base_dir, "account_log", distinct=False))


def account_balance_history_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balances of the current payments after every message, to audit the current-balance table over time."""
    return account_balance_history_current_of(read_log(spark, base_dir, "payments", distinct=False),
                                              read_log(spark, base_dir, "account_log", distinct=False))


def daily_account_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The books per account and day: opening balance, new payments, corrections, closing balance."""
    return daily_account_ledger_of(read_log(spark, base_dir, "payments", distinct=False))


def accounts_linked_by_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of accounts linked by shared card numbers, though each account has its own card."""
    return accounts_linked_by_card_of(read_log(spark, base_dir, "payments", distinct=False))
