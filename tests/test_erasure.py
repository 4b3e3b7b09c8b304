"""Erasing closed accounts changes no total, and erasing again changes nothing."""

from sqlcheck import compare, spark_rows
from tidemark.plans import payments
from tidemark.plans.erasure import erase_closed_accounts


def test_totals_stay_and_a_second_run_changes_nothing(spark, data_root, tmp_path):
    base, once, twice = f"{data_root}/odd", str(tmp_path / "once"), str(tmp_path / "twice")
    first = erase_closed_accounts(spark, base, out=once)
    assert not compare(spark_rows(erase_closed_accounts(spark, once, out=twice)), spark_rows(first))
    for job in (payments.account_totals, payments.account_balances):
        assert not compare(spark_rows(job(spark, once)), spark_rows(job(spark, base)))
