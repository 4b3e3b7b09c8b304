"""Payment analytics over the payment and account changelogs.

The payment log is keyed by payment id and the account log by account id.
Both carry tombstones (``deleted``), corrections sent as later messages, and
copies of redelivered messages.  "Current" means the last arrival per key in
log order (greatest ``(log_offset, partition_id)``), minus tombstones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import above, ceil_whole, exact_sum, exact_value, is_number, round_cents
from tidemark.functions.time import micros, window_start
from tidemark.operators.changelog import latest_by_key
from tidemark.operators.joins import join_foreign_key
from tidemark.operators.late import flag_late
from tidemark.sources.logs import distinct_messages, read_log

PAYMENT_COLUMNS = ["id", "accountId", "cardNumber", "cardType", "amount", "ts", "partition_id", "log_offset"]
ACCOUNT_COLUMNS = ["accountId", "surname", "lastname", "street", "city"]
JOINED_COLUMNS = ACCOUNT_COLUMNS + ["transactionId", "cardNumber", "cardType", "amount"]
BALANCE_COLUMNS = ACCOUNT_COLUMNS + ["balance"]

# Card type texts that have their own route; anything else is undefined.
ROUTES = (("Debit", "debit"), ("Credit", "credit"))
UNDEFINED_ROUTE = "undefined"


# ---------------------------------------------------------------- building blocks

def _keep(df: DataFrame, key: str, columns) -> DataFrame:
    """Only the columns a reduction needs: key, values asked for, tombstone flag, position."""
    if columns is None:
        return df
    keep = [key, *columns, "deleted", "log_offset", "partition_id"]
    return df.select(*dict.fromkeys(keep))


def current_payments(payment_log: DataFrame, columns=None) -> DataFrame:
    """Latest value per payment id; tombstoned ids are absent.

    ``columns`` limits the values carried, so the scan reads only those.
    """
    return latest_by_key(_keep(payment_log, "id", columns), "id")


def current_accounts(account_log: DataFrame, columns=None) -> DataFrame:
    """Latest value per account id; tombstoned accounts are absent."""
    return latest_by_key(_keep(account_log, "accountId", columns), "accountId")


def live(payment_log: DataFrame) -> DataFrame:
    """Messages that carry a payment (not tombstones)."""
    return payment_log.where(~F.col("deleted"))


def route_of(card_type) -> F.Column:
    """Ordered routing on exact card type text; null and anything else is undefined."""
    expr = None
    for text, route in ROUTES:
        cond = card_type == F.lit(text)
        expr = F.when(cond, F.lit(route)) if expr is None else expr.when(cond, F.lit(route))
    return expr.otherwise(F.lit(UNDEFINED_ROUTE))


def joined_payments(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current payments with their current account, account fields first."""
    pairs = join_foreign_key(payments.select("accountId", F.col("id").alias("transactionId"),
                                             "cardNumber", "cardType", "amount"),
                             accounts.select(*ACCOUNT_COLUMNS), "accountId")
    return pairs.select(*JOINED_COLUMNS)


def balances(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account, its details and the exact sum of the given payments.

    Payments are folded per account before the join, so the join sees one
    row per account on both sides whatever the skew of the payments.
    """
    totals = (payments.where(is_number(F.col("amount")) & F.col("accountId").isNotNull())
                      .groupBy("accountId").agg(exact_sum(F.col("amount")).alias("balance")))
    return join_foreign_key(totals, accounts.select(*ACCOUNT_COLUMNS), "accountId").select(*BALANCE_COLUMNS)


# ---------------------------------------------------------------- DataFrame jobs

def latest_payments_of(payment_log: DataFrame) -> DataFrame:
    return current_payments(payment_log).select(*PAYMENT_COLUMNS)


def latest_accounts_of(account_log: DataFrame) -> DataFrame:
    return current_accounts(account_log).select(*ACCOUNT_COLUMNS, "ts", "partition_id", "log_offset")


def account_balances_of(payment_log: DataFrame, account_log: DataFrame) -> DataFrame:
    return balances(current_payments(payment_log, ["accountId", "amount"]),
                    current_accounts(account_log, ACCOUNT_COLUMNS))


def large_payment_balances_of(payment_log: DataFrame, account_log: DataFrame, limit: float = 500.0) -> DataFrame:
    large = current_payments(payment_log, ["accountId", "amount"]).where(above(F.col("amount"), limit))
    return balances(large, current_accounts(account_log, ACCOUNT_COLUMNS))


_JOIN_VALUES = ["accountId", "cardNumber", "cardType", "amount"]


def payments_with_accounts_of(payment_log: DataFrame, account_log: DataFrame) -> DataFrame:
    return joined_payments(current_payments(payment_log, _JOIN_VALUES),
                           current_accounts(account_log, ACCOUNT_COLUMNS))


def payments_by_lastname_of(payment_log: DataFrame, account_log: DataFrame, name: str = "Fischer") -> DataFrame:
    # The name filter applies to the current account only: filtering the log
    # before the reduction would revive older versions of renamed accounts.
    accounts = current_accounts(account_log, ACCOUNT_COLUMNS).where(F.col("lastname") == F.lit(name))
    return joined_payments(current_payments(payment_log, _JOIN_VALUES), accounts)


def city_totals_of(payment_log: DataFrame, account_log: DataFrame) -> DataFrame:
    per_account = (current_payments(payment_log, ["accountId", "amount"])
                   .where(is_number(F.col("amount")) & F.col("accountId").isNotNull())
                   .groupBy("accountId")
                   .agg(F.sum(exact_value(F.col("amount"))).alias("total"), F.count(F.lit(1)).alias("payments")))
    with_city = join_foreign_key(per_account, current_accounts(account_log, ["city"]).select("accountId", "city"),
                                 "accountId")
    return (with_city.groupBy("city")
                     .agg(F.sum("total").cast("double").alias("total"),
                          F.count(F.lit(1)).alias("accounts"),
                          F.sum("payments").cast("long").alias("payments")))


def large_payments_of(payment_log: DataFrame, limit: float = 500.0) -> DataFrame:
    """Payment messages strictly above ``limit``; corrections appear once per message."""
    kept = live(payment_log).where(above(F.col("amount"), limit)).select(*PAYMENT_COLUMNS)
    return distinct_messages(kept, "payments")


def rounded_payments_of(payment_log: DataFrame) -> DataFrame:
    rounded = live(payment_log).withColumn("amount", ceil_whole(F.col("amount"))).select(*PAYMENT_COLUMNS)
    return distinct_messages(rounded, "payments")


def routed_payments_of(payment_log: DataFrame) -> DataFrame:
    routed = live(payment_log).select(*PAYMENT_COLUMNS).withColumn("route", route_of(F.col("cardType")))
    return distinct_messages(routed, "payments")


def card_type_counts_of(payment_log: DataFrame) -> DataFrame:
    typed = distinct_messages(live(payment_log).where(F.col("cardType").isNotNull())
                              .select("cardType", "partition_id", "log_offset"), "payments")
    return typed.groupBy("cardType").agg(F.count(F.lit(1)).alias("count"))


def _counted(payment_log: DataFrame, *columns: str) -> DataFrame:
    """Live messages with an account and a usable amount, each message once."""
    kept = live(payment_log).where(F.col("accountId").isNotNull() & is_number(F.col("amount")))
    return distinct_messages(kept.select("accountId", "amount", *columns, "partition_id", "log_offset"), "payments")


def account_totals_of(payment_log: DataFrame) -> DataFrame:
    return _counted(payment_log).groupBy("accountId").agg(exact_sum(F.col("amount")).alias("total"))


def routed_account_totals_of(payment_log: DataFrame) -> DataFrame:
    return (_counted(payment_log, "cardType").withColumn("route", route_of(F.col("cardType")))
            .groupBy("route", "accountId")
            .agg(exact_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("payments")))


def account_totals_per_minute_of(payment_log: DataFrame, size="1 minute") -> DataFrame:
    return (_counted(payment_log, "ts")
            .withColumn("window_start", window_start(F.col("ts"), size))
            .groupBy("accountId", "window_start")
            .agg(exact_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("payments"))
            .withColumn("window_end", F.timestamp_micros(F.unix_micros("window_start") + F.lit(micros(size))))
            .select("accountId", "window_start", "window_end", "total", "payments"))


def account_card_consistency_of(payment_log: DataFrame) -> DataFrame:
    # Distinct counts are unchanged by copies, so no de-duplication pass.
    per_account = (live(payment_log).where(F.col("accountId").isNotNull())
                   .groupBy("accountId")
                   .agg(F.count_distinct("cardNumber").alias("card_numbers"),
                        F.count_distinct("cardType").alias("card_types")))
    return per_account.where((F.col("card_numbers") > 1) | (F.col("card_types") > 1))


def corrected_payments_of(payment_log: DataFrame) -> DataFrame:
    order = F.struct("log_offset", "partition_id")
    rows = payment_log.select("id", "amount", "deleted", "log_offset", "partition_id")
    per_id = (distinct_messages(rows, "payments").groupBy("id")
              .agg(F.count(F.lit(1)).alias("versions"),
                   F.min_by("amount", order).alias("first_amount"),
                   F.max_by("amount", order).alias("last_amount"),
                   F.max_by("deleted", order).alias("last_deleted")))
    return per_id.where(F.col("versions") >= 2)


def _windowed_on_time(payment_log: DataFrame, size, columns=("cardType", "deleted", "ts", "amount")) -> DataFrame:
    """Each message once, with its window and the no-grace late flag of its partition."""
    rows = payment_log.select(*[c for c in columns if c not in ("partition_id", "log_offset")],
                              "partition_id", "log_offset")
    return flag_late(distinct_messages(rows, "payments"), size)


def late_dropped_payments_of(payment_log: DataFrame, size="1 minute") -> DataFrame:
    flagged = _windowed_on_time(payment_log, size, PAYMENT_COLUMNS + ["deleted"])
    late = flagged.where(~F.col("deleted") & F.col("cardType").isNotNull() & F.col("late"))
    return late.select(*PAYMENT_COLUMNS, "window_start", "high_ts")


def card_type_counts_per_minute_of(payment_log: DataFrame, size="1 minute") -> DataFrame:
    kept = _windowed_on_time(payment_log, size).where(
        ~F.col("deleted") & F.col("cardType").isNotNull() & ~F.col("late"))
    return (kept.groupBy("cardType", "window_start", "window_end")
                .agg(F.count(F.lit(1)).alias("count")))


def card_type_totals_per_minute_of(payment_log: DataFrame, size="1 minute") -> DataFrame:
    kept = _windowed_on_time(payment_log, size).where(
        ~F.col("deleted") & F.col("cardType").isNotNull() & ~F.col("late"))
    return (kept.groupBy("cardType", "window_start", "window_end")
                .agg(F.count(F.lit(1)).alias("count"),
                     F.coalesce(exact_sum(F.col("amount")), F.lit(0.0)).alias("total")))


def windowed_key(key, start) -> F.Column:
    """Binary key of a windowed result: key text as UTF-8, then the window
    start as 8-byte big-endian epoch milliseconds."""
    millis = F.floor(F.unix_micros(start) / F.lit(1000)).cast("long")
    return F.concat(F.encode(key, "UTF-8"), F.unhex(F.lpad(F.hex(millis), 16, "0")))


def windowed_count_keys_of(payment_log: DataFrame, size="1 minute") -> DataFrame:
    counts = card_type_counts_per_minute_of(payment_log, size)
    return counts.withColumn("message_key", windowed_key(F.col("cardType"), F.col("window_start")))


def distinct_accounts_per_minute_approx_of(payment_log: DataFrame, size="1 minute", lg_k: int = 12) -> DataFrame:
    """Distinct paying accounts per card type and minute, by an HLL sketch.

    The sketch merges across tasks (partial aggregation) and counts small
    sets exactly; ``lg_k = 12`` gives about 1.6% relative standard error on
    large ones.  Copies add nothing to a distinct count, so none are removed.
    """
    rows = live(payment_log).where(F.col("cardType").isNotNull() & F.col("accountId").isNotNull())
    return (rows.withColumn("window_start", window_start(F.col("ts"), size))
                .groupBy("cardType", "window_start")
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg("accountId", lg_k)).cast("long").alias("accounts")))


def round_cents_of(payment_log: DataFrame) -> DataFrame:
    rows = distinct_messages(payment_log.where(F.col("amount").isNotNull())
                             .select("partition_id", "log_offset", "amount"), "payments")
    return rows.select("partition_id", "log_offset", "amount", round_cents(F.col("amount")).alias("rounded"))


# ---------------------------------------------------------------- jobs on stored logs

def _payments(spark, base_dir, distinct=False):
    return read_log(spark, base_dir, "payments", distinct=distinct)


def _accounts(spark, base_dir):
    return read_log(spark, base_dir, "account_log", distinct=False)


def latest_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table of the latest value per payment id."""
    return latest_payments_of(_payments(spark, base_dir))


def latest_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table of the latest value per account id."""
    return latest_accounts_of(_accounts(spark, base_dir))


def account_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current account with the sum of its current payments."""
    return account_balances_of(_payments(spark, base_dir), _accounts(spark, base_dir))


def large_payment_balances(spark: SparkSession, base_dir: str, limit: float = 500.0) -> DataFrame:
    """Each current account with the sum of its current payments above ``limit``."""
    return large_payment_balances_of(_payments(spark, base_dir), _accounts(spark, base_dir), limit)


def payments_with_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current payment joined to its current account."""
    return payments_with_accounts_of(_payments(spark, base_dir), _accounts(spark, base_dir))


def payments_by_lastname(spark: SparkSession, base_dir: str, name: str = "Fischer") -> DataFrame:
    """Current payments of current accounts whose last name is exactly ``name``."""
    return payments_by_lastname_of(_payments(spark, base_dir), _accounts(spark, base_dir), name)


def city_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current payments summed by the current city of their account."""
    return city_totals_of(_payments(spark, base_dir), _accounts(spark, base_dir))


def large_payments(spark: SparkSession, base_dir: str, limit: float = 500.0) -> DataFrame:
    """Payment messages strictly above ``limit``."""
    return large_payments_of(_payments(spark, base_dir), limit)


def rounded_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment messages with the amount rounded up to a whole number."""
    return rounded_payments_of(_payments(spark, base_dir))


def routed_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment messages tagged with their debit / credit / undefined route."""
    return routed_payments_of(_payments(spark, base_dir))


def card_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of payment messages per card type."""
    return card_type_counts_of(_payments(spark, base_dir))


def account_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of payment messages per account, unknown accounts included."""
    return account_totals_of(_payments(spark, base_dir))


def routed_account_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and number of payment messages per route and account."""
    return routed_account_totals_of(_payments(spark, base_dir))


def account_totals_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and number of payment messages per account and minute."""
    return account_totals_per_minute_of(_payments(spark, base_dir))


def account_card_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts whose payments show several card numbers or card types."""
    return account_card_consistency_of(_payments(spark, base_dir))


def corrected_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment ids sent more than once, with first and last amount."""
    return corrected_payments_of(_payments(spark, base_dir))


def late_dropped_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment messages a no-grace one-minute window count drops as late."""
    return late_dropped_payments_of(_payments(spark, base_dir))


def card_type_counts_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments per card type and minute, late messages dropped."""
    return card_type_counts_per_minute_of(_payments(spark, base_dir))


def card_type_totals_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and sum of payments per card type and minute, late messages dropped."""
    return card_type_totals_per_minute_of(_payments(spark, base_dir))


def windowed_count_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute card type counts with their binary windowed message key."""
    return windowed_count_keys_of(_payments(spark, base_dir))


def distinct_accounts_per_minute_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct paying accounts per card type and minute."""
    return distinct_accounts_per_minute_approx_of(_payments(spark, base_dir))


def round_cents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment amounts rounded to cents with the producer's double arithmetic."""
    return round_cents_of(_payments(spark, base_dir))
