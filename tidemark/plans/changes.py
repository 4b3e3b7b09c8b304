"""The payment-account join as a change stream, and what a live job sums from it.

Both logs are merged into one sequence, ordered by message time, then the
account log before the payment log, then partition and offset.  Replaying
that sequence, the latest account per account id and the latest payment per
payment id form two tables whose join changes whenever either side changes:

* a payment message emits its payment's pair, even an unchanged one, or removes
  it when the payment is deleted or moves to a missing account;
* an account message re-emits every pair of its live payments, or removes
  them all when it deletes the account.

Everything is computed with DataFrame operations.  Per account, one ordered
stream holds the account messages and the start and end of every payment
version (a version ends where the next message of the same payment id
arrives).  Chunked prefix scans over that stream give, at each point, the
current account, the number of earlier account messages and the live sum and
count of payments.  The payments live at an account message are enumerated by
giving each payment version the range of account-message ranks it spans and
exploding that range, so exactly the output rows are produced and no key ever
pairs all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import exact_value
from tidemark.functions.time import bin_index
from tidemark.operators.scan import prefix_scan
from tidemark.plans.payments import ACCOUNT_COLUMNS, BALANCE_COLUMNS
from tidemark.session import cut_lineage
from tidemark.sources.logs import distinct_messages, read_log

# Message sources as they appear in trigger columns.
PAYMENT_TOPIC = "payments"
ACCOUNT_TOPIC = "account_log"
ACCOUNT_SIDE, PAYMENT_SIDE = 0, 1
# Span of time whose messages of one account are scanned in one task; card types are few and need shorter ones.
CHUNK, CARD_TYPE_CHUNK = "1 hour", "1 second"

CHANGE_COLUMNS = ["trigger_topic", "trigger_partition", "trigger_offset", "transactionId", *ACCOUNT_COLUMNS,
                  "cardNumber", "cardType", "amount", "deleted"]
_ACCOUNT_VALUES = ["surname", "lastname", "street", "city"]
_PAYMENT_VALUES = ["cardNumber", "cardType", "amount"]


def _order(side: int, kind: int = 0):
    """The merged order of a message, as sortable columns."""
    return [F.col("ts").alias("o_ts"), F.lit(side).alias("o_side"), F.col("partition_id").alias("o_part"),
            F.col("log_offset").alias("o_off"), F.lit(kind).alias("o_kind")]


ORDER = ["o_ts", "o_side", "o_part", "o_off", "o_kind"]


def _payment_versions(payments: DataFrame) -> DataFrame:
    """Each payment message with the previous message of the same id in merged order."""
    p = payments.select(*PAYMENT_COLUMNS_IN, *_order(PAYMENT_SIDE))
    prev = F.struct(F.col("accountId").alias("accountId"), F.col("deleted").alias("deleted"),
                    F.col("cardNumber").alias("cardNumber"), F.col("cardType").alias("cardType"),
                    F.col("amount").alias("amount"), F.col("partition_id").alias("partition_id"),
                    F.col("log_offset").alias("log_offset"))
    # A payment id has a few messages only, so its window is small. They were dealt out by id when copies were removed.
    return p.withColumn("prev", F.lag(prev).over(Window.partitionBy("id").orderBy(*ORDER)))


PAYMENT_COLUMNS_IN = ["id", "accountId", "cardNumber", "cardType", "amount", "deleted", "partition_id", "log_offset"]


def _version_point(value, o_kind: int, kind: str):
    """Where a payment version starts or ends in the stream of its account; ``value`` gives its columns."""
    return F.struct(value("accountId").alias("accountId"), F.lit(o_kind).alias("o_kind"), F.lit(kind).alias("kind"),
                    value("partition_id").alias("v_part"), value("log_offset").alias("v_off"),
                    value("cardNumber").alias("cardNumber"), value("cardType").alias("cardType"),
                    value("amount").alias("amount"), F.lit(1 if kind == "P+" else -1).alias("delta_n"))


def _account_stream(payments: DataFrame, accounts: DataFrame, chunk) -> DataFrame:
    """The per-account ordered stream of account messages and payment version starts and ends,
    with running account state, account-message rank and live payment sum and count."""
    versions = _payment_versions(payments)
    acct_struct = F.struct(*[F.col(c).alias(c) for c in _ACCOUNT_VALUES], F.col("deleted").alias("deleted"))
    a_rows = accounts.select(
        "accountId", *_order(ACCOUNT_SIDE), F.lit("A").alias("kind"),
        F.col("partition_id").alias("t_part"), F.col("log_offset").alias("t_off"),
        acct_struct.alias("acct"), F.col("deleted").alias("a_deleted"),
        F.lit(None).cast("int").alias("v_part"), F.lit(None).cast("long").alias("v_off"),
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("long").alias("cardNumber"), F.lit(None).cast("string").alias("cardType"),
        F.lit(None).cast("double").alias("amount"), F.lit(0).alias("delta_n"))
    prev = F.col("prev")
    start = F.when(~F.col("deleted") & F.col("accountId").isNotNull(), _version_point(F.col, 1, "P+"))
    end = F.when(prev.isNotNull() & ~prev["deleted"] & prev["accountId"].isNotNull(), _version_point(prev.getField, 0, "P-"))
    # Both points of a message come from one pass over the versions.
    points = versions.select("id", "o_ts", "o_side", "o_part", "o_off", F.col("partition_id").alias("t_part"),
                             F.col("log_offset").alias("t_off"), F.inline(F.array_compact(F.array(end, start))))
    stream = a_rows.unionByName(points.withColumns({"acct": F.lit(None).cast(acct_struct_type()),
                                                    "a_deleted": F.lit(None).cast("boolean")}))
    stream = stream.withColumn("_chunk", bin_index(F.col("o_ts"), chunk))
    signed = F.when(F.col("kind") == "P+", exact_value(F.col("amount"))) \
              .when(F.col("kind") == "P-", -exact_value(F.col("amount")))
    return prefix_scan(stream, ["accountId"], ORDER, "_chunk", {
        "cur_acct": ("last", F.col("acct")),
        "acct_before": ("count", F.col("acct")),
        "acct_all": ("total", F.col("acct")),
        "live_sum": ("sum", signed),
        "live_n": ("sum", F.col("delta_n")),
    }, inclusive=False).drop("_chunk")


def acct_struct_type():
    return "struct<surname:string,lastname:string,street:string,city:string,deleted:boolean>"


def _present(col) -> F.Column:
    return col.isNotNull() & ~col["deleted"]


def account_balances_additive_of(payment_log: DataFrame, account_log: DataFrame, chunk=CHUNK) -> DataFrame:
    """Per account, the sum of every pair the changing join emits, never subtracting.

    A payment message emits its pair when its account is present; an account
    message emits one pair per live payment.  Deletions emit nothing.  The
    account columns are those of the account's last emission.
    """
    payments = distinct_messages(payment_log.repartition("id"), "payments")
    accounts = distinct_messages(account_log, "account_log")
    s = _account_stream(payments, accounts, chunk)
    order = F.struct(*[F.col(c) for c in ORDER])
    by_payment = s.where((F.col("kind") == "P+") & _present(F.col("cur_acct"))).select(
        "accountId", exact_value(F.col("amount")).alias("part"), order.alias("_o"), F.col("cur_acct").alias("_a"))
    by_account = s.where((F.col("kind") == "A") & ~F.col("a_deleted") & (F.col("live_n") > 0)).select(
        "accountId", F.col("live_sum").alias("part"), order.alias("_o"), F.col("acct").alias("_a"))
    emissions = by_payment.unionByName(by_account)
    per_account = (emissions.groupBy("accountId")
                   .agg(F.coalesce(F.sum("part"), F.lit(0)).cast("double").alias("balance"),
                        F.max_by("_a", "_o").alias("_a")))
    return per_account.select("accountId", *[F.col("_a")[c].alias(c) for c in _ACCOUNT_VALUES], "balance") \
                      .select(*BALANCE_COLUMNS)


def account_payment_changes_of(payment_log: DataFrame, account_log: DataFrame, chunk=CHUNK) -> DataFrame:
    """One row per change of a joined (payment, account) pair, naming the message that caused it."""
    payments = distinct_messages(payment_log.repartition("id"), "payments")
    accounts = distinct_messages(account_log, "account_log")
    # The stream feeds six branches; materialise it once in the shared
    # checkpoint folder instead of recomputing its scans per branch.
    s = cut_lineage(_account_stream(payments, accounts, chunk))

    # Payment-triggered: every payment whose account is present gives its pair, changed or not.
    new = s.where((F.col("kind") == "P+") & _present(F.col("cur_acct")))
    upserts = new.select(
        F.lit(PAYMENT_TOPIC).alias("trigger_topic"), F.col("t_part").alias("trigger_partition"),
        F.col("t_off").alias("trigger_offset"), F.col("id").alias("transactionId"), "accountId",
        *[F.col("cur_acct")[c].alias(c) for c in _ACCOUNT_VALUES], "cardNumber", "cardType", "amount",
        F.lit(False).alias("deleted"))
    # A former pair that the message did not replace is gone.
    ended = s.where((F.col("kind") == "P-") & _present(F.col("cur_acct")))
    removals = ended.join(new.select("t_part", "t_off"), ["t_part", "t_off"], "left_anti").select(
        F.lit(PAYMENT_TOPIC).alias("trigger_topic"), F.col("t_part").alias("trigger_partition"),
        F.col("t_off").alias("trigger_offset"), F.col("id").alias("transactionId"),
        *[F.lit(None).cast("string").alias(c) for c in ACCOUNT_COLUMNS],
        F.lit(None).cast("long").alias("cardNumber"), F.lit(None).cast("string").alias("cardType"),
        F.lit(None).cast("double").alias("amount"), F.lit(True).alias("deleted"))

    # Account-triggered: every payment version live at the account message.
    acct_msgs = s.where(F.col("kind") == "A").select(
        "accountId", (F.col("acct_before") + 1).alias("rank"), F.col("t_part").alias("a_part"),
        F.col("t_off").alias("a_off"), F.col("acct").alias("a_acct"), F.col("cur_acct").alias("a_prev"))
    # Most payments come after the last message of their account and are in no such span.
    starts = s.where((F.col("kind") == "P+") & (F.col("acct_before") < F.col("acct_all"))).select(
        "accountId", "v_part", "v_off", "id", "cardNumber", "cardType", "amount",
        (F.col("acct_before") + 1).alias("lo"), "acct_all")
    ends = s.where(F.col("kind") == "P-").select(
        F.col("accountId").alias("e_acc"), F.col("v_part").alias("e_part"), F.col("v_off").alias("e_off"),
        F.col("acct_before").alias("hi_end"))
    spans = (starts.join(ends, (F.col("v_part") == F.col("e_part")) & (F.col("v_off") == F.col("e_off"))
                         & (F.col("accountId") == F.col("e_acc")), "left")
                   .withColumn("hi", F.coalesce(F.col("hi_end"), F.col("acct_all")))
                   .where(F.col("hi") >= F.col("lo")))
    live = spans.withColumn("rank", F.explode(F.sequence(F.col("lo"), F.col("hi"))))
    at_account = live.join(acct_msgs, ["accountId", "rank"], "inner")
    gone = F.col("a_acct.deleted")
    by_account = at_account.where(~gone | _present(F.col("a_prev"))).select(
        F.lit(ACCOUNT_TOPIC).alias("trigger_topic"), F.col("a_part").alias("trigger_partition"),
        F.col("a_off").alias("trigger_offset"), F.col("id").alias("transactionId"),
        F.when(~gone, F.col("accountId")).alias("accountId"),
        *[F.when(~gone, F.col("a_acct")[c]).alias(c) for c in _ACCOUNT_VALUES],
        *[F.when(~gone, F.col(c)).alias(c) for c in _PAYMENT_VALUES], gone.alias("deleted"))
    return upserts.unionByName(removals).unionByName(by_account).select(*CHANGE_COLUMNS)


def account_total_history_of(payment_log: DataFrame, chunk=CHUNK) -> DataFrame:
    """Running total per account after each counted payment message, in time order."""
    from tidemark.functions.numeric import is_number

    counted = distinct_messages(payment_log.where(~F.col("deleted") & F.col("accountId").isNotNull()
                                                  & is_number(F.col("amount"))), "payments")
    counted = counted.withColumn("_chunk", bin_index(F.col("ts"), chunk))
    scanned = prefix_scan(counted, ["accountId"], ["ts", "partition_id", "log_offset"], "_chunk",
                          {"total": ("sum", exact_value(F.col("amount")))}, inclusive=True)
    return scanned.select("accountId", "partition_id", "log_offset", "ts", F.col("total").cast("double").alias("total"))


def card_type_count_history_of(payment_log: DataFrame, chunk=CARD_TYPE_CHUNK) -> DataFrame:
    """Running count per card type after each counted payment message, in time order."""
    counted = distinct_messages(payment_log.where(~F.col("deleted") & F.col("cardType").isNotNull()), "payments")
    counted = counted.withColumn("_chunk", bin_index(F.col("ts"), chunk))
    scanned = prefix_scan(counted, ["cardType"], ["ts", "partition_id", "log_offset"], "_chunk",
                          {"count": ("count", F.lit(1))}, inclusive=True)
    return scanned.select("cardType", "partition_id", "log_offset", "ts", "count")


def _logs(spark, base_dir):
    return (read_log(spark, base_dir, "payments", distinct=False),
            read_log(spark, base_dir, "account_log", distinct=False))


def account_balances_additive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balances as a live job adds every emission of the changing join."""
    return account_balances_additive_of(*_logs(spark, base_dir))


def account_payment_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change stream of the payment-account join."""
    return account_payment_changes_of(*_logs(spark, base_dir))


def account_total_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running account totals as an update stream emits them."""
    return account_total_history_of(read_log(spark, base_dir, "payments", distinct=False))


def card_type_count_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running card type counts as an update stream emits them."""
    return card_type_count_history_of(read_log(spark, base_dir, "payments", distinct=False))
