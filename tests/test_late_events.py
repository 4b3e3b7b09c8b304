"""Streams whose events arrive hours late, in other time zones, or for one log only."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.sources.messages import body_text, json_object
from tidemark.streaming import event_joins, jobs, stateful

NOON = dt.datetime(2025, 6, 3, 12, tzinfo=dt.timezone.utc)


def _write(spark, base, table, batches):
    """One file per micro-batch, modified in order."""
    schema = schemas.LOGS[table]
    for rows in batches:
        full = [tuple(row.get(name) for name in schema.names) for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{base}/{table}.parquet")


@pytest.fixture
def late_events(spark, tmp_path):
    base = str(tmp_path / "logs")
    parent = [{"id": key, "count": 1, "date": NOON, "content": "", "enqueued_time": NOON + dt.timedelta(hours=h),
               "partition_id": 0, "log_offset": i} for i, (key, h) in enumerate([("a", 0), ("later", 9), ("b", 0), ("c", 0)])]
    child = [{"parent_id": key, "index": 0, "value": v, "enqueued_time": NOON + dt.timedelta(hours=h, seconds=1),
              "partition_id": 0, "log_offset": i} for i, (key, v, h) in enumerate([("later", 1, 9), ("b", 2, 0), ("a", 3, 0)])]
    # Parent b and the child of a come hours after events of the evening.
    _write(spark, base, "parents", [parent[:2], parent[2:]])
    _write(spark, base, "children", [child[:1], child[1:]])
    return base


@pytest.mark.parametrize("files", [None, 1])
def test_late_parents_and_children_still_meet(spark, late_events, tmp_path, files):
    joined = event_joins.stream_parents_with_children(spark, late_events, files_per_trigger=files, work=str(tmp_path / "w1"))
    assert sorted((r["id"], r["value"]) for r in joined.collect() if r["id"] != "c") == [("a", 3), ("b", 2), ("later", 1)]
    assert [r["value"] for r in joined.where("id = 'c'").collect()] == [None]
    stats = event_joins.stream_child_stats_in_window(spark, late_events, files_per_trigger=files, work=str(tmp_path / "w2"))
    assert sorted((r["id"], r["Average"], r["Count"]) for r in stats.collect()) == [("a", 3.0, 1), ("b", 2.0, 1), ("later", 1.0, 1)]


def test_windows_do_not_move_with_the_session_time_zone(spark, tmp_path):
    base = str(tmp_path / "logs")
    _write(spark, base, "payments", [[{"id": "p", "accountId": "1", "cardType": "Debit", "amount": 1.0, "deleted": False,
                                       "ts": NOON, "partition_id": 0, "log_offset": 0}]])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
        counted = stateful.stream_card_type_counts_per_minute(spark, base, work=str(tmp_path / "w"))
        assert counted.select(F.unix_seconds("window_start")).first()[0] == int(NOON.timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_only_one_json_object_counts(spark):
    texts = {'{"id":"a"}': True, '\n{"id":"a"}\n': True, "{}": True, '{"id":"a"}{"id":"b"}': False, '{"id":"a"} x}': False,
             '{"id":"a"},{"id":"b"}': False, '["a"]': False, "": False, '{"id":"a"': False}
    rows = spark.createDataFrame([(t, t.encode()) for t in texts], "t string, body binary")
    got = rows.select("t", json_object(body_text(F.col("body"))).isNotNull().alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in got} == texts


def _payment(offset, **values):
    return {"id": f"p{offset}", "accountId": "1", "cardNumber": 1, "cardType": "Debit", "amount": 600.0, "deleted": False,
            "ts": NOON + dt.timedelta(minutes=offset), "partition_id": 0, "log_offset": offset, **values}


def test_a_copy_days_later_and_a_stray_message(spark, tmp_path):
    """Appends take a message that arrives out of order; rules that need the order refuse it."""
    base = str(tmp_path / "logs")
    _write(spark, base, "payments", [[_payment(0), _payment(2)], [_payment(5000)], [_payment(0), _payment(1)]])
    kept = jobs.stream_large_payments(spark, base, files_per_trigger=1, work=str(tmp_path / "w1"))
    assert sorted(r["log_offset"] for r in kept.collect()) == [0, 1, 2, 5000]
    with pytest.raises(Exception, match="after a later one"):
        stateful.stream_card_type_counts_per_minute(spark, base, files_per_trigger=1, work=str(tmp_path / "w2"))
