"""Erasing the personal data of deleted accounts from the stored logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_dir
from tidemark.sources.logs import log_path, read_log

PERSONAL = {"account_log": ["surname", "lastname", "street", "city"], "payments": ["cardNumber"]}


def closed_accounts(account_log: DataFrame) -> DataFrame:
    """Ids of the accounts whose last message deletes them."""
    last = F.max_by("deleted", F.struct("log_offset", "partition_id"))
    return account_log.groupBy("accountId").agg(last.alias("closed")).where("closed").select("accountId", "closed")


def without_personal_data(log: DataFrame, closed: DataFrame, personal: list[str]) -> DataFrame:
    """The same messages, with the ``personal`` columns blank where the account is closed."""
    marked = log.join(closed, "accountId", "left")
    return marked.withColumns({name: F.when(F.col("closed").isNull(), F.col(name)) for name in personal}).select(*log.columns)


def erase_closed_accounts(spark: SparkSession, base_dir: str, *, out: str | None = None) -> DataFrame:
    """Write both logs anew without the personal data of closed accounts, and return their messages.

    The new logs go to ``out``, which other jobs can read in place of
    ``base_dir``. The old logs stay as they are: switch over once this has
    ended. No message is dropped, so totals and balances stay the same.
    """
    out = out or fresh_dir(spark, "erased-accounts")
    closed = closed_accounts(read_log(spark, base_dir, "account_log", columns=["accountId", "deleted"]))
    for table, personal in PERSONAL.items():
        without_personal_data(read_log(spark, base_dir, table), closed, personal).write.parquet(log_path(out, table))
    payments, accounts = (
        read_log(spark, out, table, distinct=False).select(F.lit(table).alias("source"), "partition_id", "log_offset", "accountId",
                                                           *PERSONAL[table]) for table in ("payments", "account_log"))
    return accounts.unionByName(payments, allowMissingColumns=True)


ERASE_CLOSED_ACCOUNTS_SQL = """
WITH closed AS (
    SELECT accountId FROM account_log GROUP BY accountId HAVING arg_max(deleted, (log_offset, partition_id))
)
SELECT DISTINCT 'account_log' AS source, partition_id, log_offset, accountId,
       CASE WHEN c.accountId IS NULL THEN surname END AS surname, CASE WHEN c.accountId IS NULL THEN lastname END AS lastname,
       CASE WHEN c.accountId IS NULL THEN street END AS street, CASE WHEN c.accountId IS NULL THEN city END AS city,
       CAST(NULL AS BIGINT) AS cardNumber
FROM account_log a LEFT JOIN closed c USING (accountId)
UNION ALL
SELECT DISTINCT 'payments', partition_id, log_offset, p.accountId, NULL, NULL, NULL, NULL,
       CASE WHEN c.accountId IS NULL THEN cardNumber END
FROM payments p LEFT JOIN closed c ON p.accountId = c.accountId
"""
