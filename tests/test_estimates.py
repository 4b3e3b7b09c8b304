"""Estimating jobs stay within their promised error."""

import bisect

import pytest
from pyspark.sql import functions as F

from tidemark.plans import events, payments


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_accounts_are_exact_when_small(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    est = payments.distinct_accounts_per_minute_approx(spark, base)
    raw = spark.read.parquet(f"{base}/payments.parquet").where(
        ~F.col("deleted") & F.col("cardType").isNotNull() & F.col("accountId").isNotNull())
    exact = (raw.withColumn("window_start", F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 60) * 60))
                .groupBy("cardType", "window_start").agg(F.count_distinct("accountId").alias("exact")))
    joined = est.join(exact, ["cardType", "window_start"], "full_outer").collect()
    assert all(r.accounts is not None and r.exact is not None for r in joined)
    small = [r for r in joined if r.exact < 100]
    assert all(r.accounts == r.exact for r in small)
    large = [r for r in joined if r.exact >= 100]
    within = [r for r in large if abs(r.accounts - r.exact) <= 0.05 * r.exact]
    assert len(within) >= 0.95 * len(large)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_lag_percentiles_have_the_right_rank(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    got = {r.partition_id: r for r in events.child_lag_quantiles(spark, base).collect()}
    parents = spark.read.parquet(f"{base}/parents.parquet").dropDuplicates(["partition_id", "log_offset"])
    children = spark.read.parquet(f"{base}/children.parquet").dropDuplicates(["partition_id", "log_offset"])
    pairs = parents.select("id", "partition_id", F.col("enqueued_time").alias("pt")).join(
        children.select("parent_id", F.col("enqueued_time").alias("ct")), F.col("id") == F.col("parent_id"))
    lags = pairs.select("partition_id", ((F.unix_micros("ct") - F.unix_micros("pt")) / 1e6).alias("lag")).collect()
    by_part = {}
    for r in lags:
        by_part.setdefault(r.partition_id, []).append(r.lag)
    assert set(got) == set(by_part)
    for part, values in by_part.items():
        values.sort()
        n = len(values)
        assert got[part].pairs == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[part][name]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (part, name, v, lo, hi, target)
