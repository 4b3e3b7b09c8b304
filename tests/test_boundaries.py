"""Thresholds, window edges, bucket edges, tombstones and late data on hand-made rows."""

import datetime as dt

import pytest

from fixtures import accounts_frame, at, children_frame, parents_frame, payments_frame
from tidemark.plans import changes, events, payments


@pytest.fixture(scope="module")
def pay(spark):
    return payments_frame(spark, [
        ("p1", "1", "Debit", 500.00, 0),
        ("p2", "1", "Debit", 500.01, 59.999),
        ("p3", "2", "Credit", 12.20, 60),
        ("p4", "2", "Credit", 13.00, 61),
        ("p5", "3", "Debit", 1001.00, 119),
        ("p6", "4", "debit", 0.00, 120),
        ("p7", "9", "Prepaid", 7.50, 121),
    ])


@pytest.fixture(scope="module")
def acc(spark):
    return accounts_frame(spark, [
        ("1", "Ada", "Keller", "s1", "c1", 0), ("2", "Ben", "Fischer", "s2", "c2", 0),
        ("3", "Cem", "Fischer", "s3", "c3", 0), ("4", "Dora", "fischer", "s4", "c4", 0),
        ("5", "Eli", "Roth", "s5", "c5", 0),
    ])


def test_threshold_is_strict(pay):
    assert sorted(r.id for r in payments.large_payments_of(pay).collect()) == ["p2", "p5"]


def test_round_up(pay):
    got = {r.id: r.amount for r in payments.rounded_payments_of(pay).collect()}
    assert got == {"p1": 500.0, "p2": 501.0, "p3": 13.0, "p4": 13.0, "p5": 1001.0, "p6": 0.0, "p7": 8.0}


def test_routes_are_exact(pay):
    got = {r.id: r.route for r in payments.routed_payments_of(pay).collect()}
    assert got == {"p1": "debit", "p2": "debit", "p5": "debit", "p3": "credit", "p4": "credit",
                   "p6": "undefined", "p7": "undefined"}


def test_counts_and_totals(pay):
    assert {r.cardType: r["count"] for r in payments.card_type_counts_of(pay).collect()} == \
        {"Debit": 3, "Credit": 2, "debit": 1, "Prepaid": 1}
    totals = {r.accountId: r.total for r in payments.account_totals_of(pay).collect()}
    assert totals == {"1": 1000.01, "2": 25.2, "3": 1001.0, "4": 0.0, "9": 7.5}


def test_minute_windows(pay):
    got = {(r.cardType, r.window_start): r["count"] for r in payments.card_type_counts_per_minute_of(pay).collect()}
    assert got == {("Debit", at(0).replace(tzinfo=None)): 2, ("Credit", at(60).replace(tzinfo=None)): 2,
                   ("Debit", at(60).replace(tzinfo=None)): 1, ("debit", at(120).replace(tzinfo=None)): 1,
                   ("Prepaid", at(120).replace(tzinfo=None)): 1}


def test_lastname_join_and_balances(pay, acc):
    assert sorted(r.transactionId for r in payments.payments_by_lastname_of(pay, acc).collect()) == ["p3", "p4", "p5"]
    got = {r.accountId: r.balance for r in payments.account_balances_of(pay, acc).collect()}
    assert got == {"1": 1000.01, "2": 25.2, "3": 1001.0, "4": 0.0}


def _changelog(spark):
    pay = payments_frame(spark, [
        ("p1", "A", "Debit", 10.0, 1, False, 0, 0),
        ("p2", "A", "Debit", 5.0, 3, False, 0, 1),
        ("p1", "A", "Debit", 12.0, 5, False, 0, 2),
        ("p2", "B", "Debit", 5.0, 7, False, 0, 3),
        ("p1", None, None, None, 8, True, 0, 4),
    ])
    acc = accounts_frame(spark, [
        ("A", "Ann", "Muster", "s", "c1", 2, False, 0, 0),
        ("A", "Ann", "Muster", "s", "c2", 4, False, 0, 1),
        ("B", "Bob", "Muster", "s", "c3", 6, False, 0, 2),
    ])
    return pay, acc


def test_changelog_additive_and_current(spark):
    pay, acc = _changelog(spark)
    additive = {r.accountId: r.balance for r in changes.account_balances_additive_of(pay, acc).collect()}
    assert additive == {"A": 42.0, "B": 5.0}
    current = {r.accountId: r.balance for r in payments.account_balances_of(pay, acc).collect()}
    assert current == {"B": 5.0}


def test_changelog_change_stream(spark):
    pay, acc = _changelog(spark)
    rows = changes.account_payment_changes_of(pay, acc).collect()
    got = sorted((r.trigger_topic, r.trigger_offset, r.transactionId, r.deleted, r.city) for r in rows)
    assert got == sorted([
        ("account_log", 0, "p1", False, "c1"),
        ("payments", 1, "p2", False, "c1"),
        ("account_log", 1, "p1", False, "c2"), ("account_log", 1, "p2", False, "c2"),
        ("payments", 2, "p1", False, "c2"),
        ("payments", 3, "p2", False, "c3"),
        ("payments", 4, "p1", True, None),
    ])


@pytest.fixture(scope="module")
def family(spark):
    parents = parents_frame(spark, [("a", 10.5), ("b", 20), ("c", 0)])
    children = children_frame(spark, [("a", 1, 9.999), ("a", 10, 10.1), ("a", 20, 10.5), ("a", 30, 12.5),
                                      ("a", 60, 12.999), ("a", 99, 13), ("c", 5, 0.5), ("z", 7, 21)])
    return parents, children


def test_left_join_keeps_childless_parents(family):
    parents, children = family
    rows = events.parents_with_children_of(parents, children).collect()
    assert len(rows) == 8
    assert [r.parent_id for r in rows if r.id == "b"] == [None]


def test_bucketed_and_exact_time_join(family):
    parents, children = family
    now = at(60)
    got = events.child_stats_in_window_of(parents, children, now).collect()
    assert [(r.id, r.Average, r.Count, r.FirstEvent, r.LastEvent) for r in got] == \
        [("a", 30.0, 4, at(10.1).replace(tzinfo=None), at(12.999).replace(tzinfo=None))]
    exact = events.child_stats_in_window_of(parents, children, now, exact=True).collect()
    assert [(r.id, r.Average, r.Count) for r in exact] == [("a", 25.0, 2)]


def test_histogram_buckets(family):
    parents, children = family
    got = {(r.Type, r.timestamp): r.EventCount
           for r in events.event_rate_histogram_of(parents, children, at(60)).collect()}
    z = lambda s: at(s).replace(tzinfo=None)
    assert got == {("Object", z(0)): 2, ("Related", z(0)): 7, ("Object", z(20)): 1, ("Related", z(20)): 1}


def test_late_rule_per_record(spark):
    pay = payments_frame(spark, [(f"p{i}", "1", "Debit", 1.0, t) for i, t in enumerate([10, 70, 20, 30, 65])])
    got = {r.window_start: r["count"] for r in payments.card_type_counts_per_minute_of(pay).collect()}
    assert got == {at(0).replace(tzinfo=None): 1, at(60).replace(tzinfo=None): 2}
    late = sorted(r.id for r in payments.late_dropped_payments_of(pay).collect())
    assert late == ["p2", "p3"]


def test_adjusted_times(spark):
    from tidemark import schemas

    rows = [(f"x{i}", 0, at(e), "", at(a), 0, i) for i, (e, a) in enumerate([(10, 10), (4, 20), (21, 21), (19, 22)])]
    parents = spark.createDataFrame(rows, schemas.PARENTS)
    got = [r.adjusted_time for r in events.adjusted_parent_times_of(parents).orderBy("log_offset").collect()]
    assert got == [at(s).replace(tzinfo=None) for s in (10, 15, 21, 21)]


def test_chunked_scan_crosses_chunks(spark):
    """Running values must carry over chunk boundaries exactly, hot key included."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tidemark.operators.scan import prefix_scan

    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("k"),
        F.col("id").alias("o"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 13).alias("v"))
    df = df.withColumn("chunk", (F.col("o") / 97).cast("long"))
    got = prefix_scan(df, ["k"], ["o"], "chunk", {"s": ("sum", F.col("v")), "n": ("count", F.col("v")),
                                                   "m": ("max", F.col("v")), "l": ("last", F.col("v"))},
                      inclusive=False)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("k", "o", F.sum("v").over(w).alias("s"), F.count("v").over(w).alias("n"),
                     F.max("v").over(w).alias("m"), F.last("v", ignorenulls=True).over(w).alias("l"))
    a = sorted(tuple(r) for r in got.select("k", "o", "s", "n", "m", "l").collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b


def test_time_join_shuffles_each_child_once(spark):
    """Copies meet in the join's own shuffle, and no child is multiplied before it."""
    from tidemark.plans.events import time_bucket_pairs_of
    from tidemark.schemas import CHILDREN, PARENTS

    at = dt.datetime(2025, 1, 1, 0, 0, 19, 900_000, tzinfo=dt.timezone.utc)
    parents = spark.createDataFrame([("a", 1, at, "", at, 0, 0)] * 2, PARENTS)
    children = spark.createDataFrame([("a", i, i, at + dt.timedelta(seconds=i), 0, i + 5) for i in (-1, 0, 1, 2, 3)] * 2, CHILDREN)
    pairs = time_bucket_pairs_of(parents, children)
    assert sorted(r.value for r in pairs.collect()) == [0, 1, 2]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1 and plan.count("RepartitionByExpression") == 2
