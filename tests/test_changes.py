"""The distributed change stream and additive balances equal a message-by-message replay."""

import pytest

import replay
from sqlcheck import compare, spark_rows
from tidemark.plans import changes


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_change_stream_and_additive_balances_match_replay(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    pay = [r.asDict() for r in spark.read.parquet(f"{base}/payments.parquet").collect()]
    acc = [r.asDict() for r in spark.read.parquet(f"{base}/account_log.parquet").collect()]
    expected_changes, _ = replay.replay(pay, acc)
    got = spark_rows(changes.account_payment_changes(spark, base))
    assert not compare(got, (got[0], expected_changes))
    got = spark_rows(changes.account_balances_additive(spark, base))
    assert not compare(got, (got[0], replay.additive_balances(pay, acc)))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_balance_history_matches_replay(spark, data_root, dataset):
    from tidemark.plans import history

    base = f"{data_root}/{dataset}"
    pay = [r.asDict() for r in spark.read.parquet(f"{base}/payments.parquet").collect()]
    acc = [r.asDict() for r in spark.read.parquet(f"{base}/account_log.parquet").collect()]
    got = spark_rows(history.account_balance_history(spark, base))
    assert not compare(got, (got[0], replay.balance_history(pay, acc)))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_history_of_current_balances_matches_replay(spark, data_root, dataset):
    from tidemark.plans import history

    base = f"{data_root}/{dataset}"
    pay = [r.asDict() for r in spark.read.parquet(f"{base}/payments.parquet").collect()]
    acc = [r.asDict() for r in spark.read.parquet(f"{base}/account_log.parquet").collect()]
    got = spark_rows(history.account_balance_history_current(spark, base))
    assert not compare(got, (got[0], replay.current_balance_history(pay, acc)))


def test_each_log_is_read_once(spark, data_root):
    """Starts and ends of payment versions come from one pass over the payments."""
    payments, accounts = changes._logs(spark, f"{data_root}/sf0.001")
    points = changes._account_stream(payments.distinct(), accounts.distinct(), changes.CHUNK)
    # Two logs, which the plan of the running values names twice.
    assert points._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 4
