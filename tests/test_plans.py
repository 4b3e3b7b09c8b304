"""Plan shape: filters and column pruning reach the scan, no Cartesian products,
no row-at-a-time Python."""

import pytest

from tidemark.plans import events, payments


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _batch_jobs():
    from tidemark.cli import JOBS as REGISTRY

    return [job for job, _ in REGISTRY.values() if job.__module__.startswith("tidemark.plans")
            and job.__name__ not in ("avro_payment_round_trip",)]


JOBS = _batch_jobs()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_product_or_row_python(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(payments.large_payments(spark, f"{data_root}/sf0.001"))
    pushed = [line for line in plan.split(",") if "PushedFilters" in line or "GreaterThan(amount" in line]
    assert pushed, plan
    for predicate in ("IsNotNull(amount)", "Not(EqualTo(deleted,true))", "GreaterThan(amount,500.0)"):
        assert predicate in plan
    recent = _plan(events.recent_parents(spark, f"{data_root}/sf0.001"))
    assert "GreaterThan(enqueued_time" in recent
    totals = _plan(payments.card_type_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<cardType:string,deleted:boolean,partition_id:int,log_offset:bigint>" in totals
