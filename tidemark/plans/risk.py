"""What an account did just before each of its payments, for fraud rules and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import EXACT, exact_value
from tidemark.functions.time import bin_index
from tidemark.operators.scan import prefix_scan
from tidemark.sources.logs import read_log

CHUNK = "10 minutes"    # span of time whose payments of one account are counted in one task
_RUNNING = ["payments", "total", "usable"]


def payment_risk_features_of(payment_log: DataFrame) -> DataFrame:
    """One row per payment with counts, sums and habits of its account strictly before it.

    A payment is the first message of its id, unless that deletes it. Totals
    since a time are differences of exact running totals: each instant of an
    account asks for the totals now, a minute ago and a day ago. No task thus
    holds a busy account's whole day. Null and NaN amounts count as payments,
    not in sums and means.
    """
    first = F.min_by(F.struct("accountId", "cardNumber", "amount", "ts", "deleted"), F.struct("log_offset", "partition_id"))
    payments = (payment_log.groupBy("id").agg(first.alias("first")).select("id", "first.*")
                .where("NOT deleted AND accountId IS NOT NULL"))
    amount = exact_value(F.col("amount"))
    instants = payments.groupBy("accountId", "ts").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(amount).cast(EXACT).alias("total"), F.count(amount).alias("usable"))
    asked = F.explode(F.array(*[F.struct(F.lit(name).alias("since"), (F.col("ts") - F.expr(f"INTERVAL {span}")).alias("at"))
                                for name, span in (("now", "0 SECONDS"), ("minute", "1 MINUTE"), ("day", "24 HOURS"))]))
    points = instants.select("*", asked.alias("_asked")).select("accountId", "ts", "_asked.*", *[
        F.when(F.col("_asked.since") == "now", F.col(name)).alias(name) for name in _RUNNING])
    points = points.withColumns({"_own": F.col("since") == "now", "_chunk": bin_index(F.col("at"), CHUNK)})
    # Payments of an instant come after the questions about it, so these see strictly earlier ones.
    before = prefix_scan(points, ["accountId"], ["at", "_own", "since", "ts"], "_chunk", {
        **{f"{name}_before": ("sum", name) for name in _RUNNING}, "last": ("max", F.when(F.col("_own"), F.col("at")))},
        inclusive=False)

    def at(since: str, name: str):
        return F.coalesce(F.max(F.when(F.col("since") == since, F.col(f"{name}_before"))), F.lit(0))

    habits = before.groupBy("accountId", "ts").agg(
        *[at(since, name).alias(f"{name}_{since}") for since in ("now", "minute", "day") for name in _RUNNING],
        F.max(F.when(F.col("_own"), F.col("last"))).alias("last"))
    cards = payments.where("cardNumber IS NOT NULL").groupBy("accountId", "cardNumber").agg(F.min("ts").alias("card_since"))
    return (payments.join(habits, ["accountId", "ts"]).join(cards, ["accountId", "cardNumber"], "left").select(
        "id", "accountId", "amount", "ts",
        *[column for since in ("minute", "day") for column in (
            (F.col("payments_now") - F.col(f"payments_{since}")).alias(f"payments_{since}"),
            (F.col("total_now") - F.col(f"total_{since}")).cast("double").alias(f"total_{since}"))],
        F.when(F.col("usable_now") > 0, F.col("total_now").cast("double") / F.col("usable_now")).alias("average_before"),
        ((F.unix_micros("ts") - F.unix_micros("last")) / 1_000_000).alias("seconds_since_last"),
        (F.col("card_since") >= F.col("ts")).alias("new_card")))


def payment_risk_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each payment's account behaved just before it."""
    return payment_risk_features_of(read_log(spark, base_dir, "payments", distinct=False, columns=[
        "id", "accountId", "cardNumber", "amount", "deleted", "ts"]))


PAYMENT_RISK_FEATURES_SQL = """
WITH firsts AS (
    SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset, partition_id) = 1
), p AS (
    SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE CAST(amount AS DECIMAL(28, 10)) END AS exact
    FROM firsts WHERE NOT deleted AND accountId IS NOT NULL
)
SELECT id, accountId, amount, ts,
       count(*) OVER last_minute AS payments_minute,
       CAST(coalesce(sum(exact) OVER last_minute, 0) AS DOUBLE) AS total_minute,
       count(*) OVER last_day AS payments_day,
       CAST(coalesce(sum(exact) OVER last_day, 0) AS DOUBLE) AS total_day,
       CAST(sum(exact) OVER earlier AS DOUBLE) / count(exact) OVER earlier AS average_before,
       (epoch_us(ts) - epoch_us(max(ts) OVER earlier)) / 1000000 AS seconds_since_last,
       CASE WHEN cardNumber IS NOT NULL
            THEN ts = min(ts) OVER (PARTITION BY accountId, cardNumber) END AS new_card
FROM p
WINDOW last_minute AS (PARTITION BY accountId ORDER BY ts
                       RANGE BETWEEN INTERVAL 1 MINUTE PRECEDING AND CURRENT ROW EXCLUDE GROUP),
       last_day AS (PARTITION BY accountId ORDER BY ts
                    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP),
       earlier AS (PARTITION BY accountId ORDER BY ts
                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
"""
