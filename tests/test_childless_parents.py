"""A parent without a child is held for the lag, then emitted, and withdrawn if a child still comes."""

import datetime as dt

from pyspark.sql import functions as F

from fixtures import children_frame, parents_frame
from tidemark.streaming.event_joins import childless_parents, stream_parents_with_children


def test_held_emitted_and_withdrawn(spark, tmp_path):
    logs, work = str(tmp_path / "logs"), str(tmp_path / "work")
    parents_frame(spark, [("a", 0), ("b", 0), ("c", 0)]).coalesce(1).write.parquet(f"{logs}/parents.parquet")
    steps = [([("b", 1, 1)], set()), ([("other", 1, 90)], {("a", False), ("c", False)}),
             ([("a", 1, 5)], {("a", False), ("c", False), ("a", True)}), ([("a", 1, 6)], {("a", False), ("c", False), ("a", True)})]
    for at, (rows, expected) in enumerate(steps):
        children_frame(spark, rows).withColumn("log_offset", F.lit(at).cast("long")).coalesce(1).write.mode("append").parquet(
            f"{logs}/children.parquet")
        result = stream_parents_with_children(spark, logs, work=work).collect()
        emitted = [(r.id, r.withdrawn) for r in childless_parents(spark, work).collect()]
        assert len(emitted) == len(expected) and set(emitted) == expected
    assert sorted((r.id, r.parent_id) for r in result if r.id != "c") == [("a", "a"), ("a", "a"), ("b", "b")]
    assert [r.parent_id for r in result if r.id == "c"] == [None]


def test_arriving_children_are_joined_once(spark, tmp_path):
    """Copies within a micro-batch and in a later one count once, and a single micro-batch needs no second shuffle of its pairs."""
    from tidemark.schemas import CHILDREN, PARENTS
    from tidemark.streaming.event_joins import join_arriving, pairs_within

    when = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)
    for _ in range(2):
        spark.createDataFrame([("a", 1, when, "", when, 0, 0)] * 2, PARENTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/parents.parquet")
        spark.createDataFrame([("a", 0, 5, when, 0, 7)] * 2, CHILDREN).coalesce(1).write.mode("append").parquet(f"{tmp_path}/children.parquet")
    for files, shuffled in ((None, False), (1, True)):
        pairs, parents = join_arriving(spark, str(tmp_path), f"{tmp_path}/work-{files}", 60_000_000,
                                       lambda p, c: pairs_within(p, c, "1 minute"), files)
        assert pairs.count() == parents.count() == 1
        assert ("Aggregate" in pairs._jdf.queryExecution().optimizedPlan().toString()) == shuffled


def test_events_of_many_hours_are_stored_unsorted_in_few_files(spark, tmp_path):
    """A micro-batch writes its events as they come, not sorted into a file per hour, and finds them again by hour."""
    logs, work = tmp_path / "logs", tmp_path / "work"
    parents_frame(spark, [(str(i), 3600 * i) for i in range(30)]).coalesce(1).write.parquet(f"{logs}/parents.parquet")
    children_frame(spark, [(str(i), i, 3600 * i + 1) for i in range(30)]).coalesce(1).write.parquet(f"{logs}/children.parquet")
    result = stream_parents_with_children(spark, str(logs), work=str(work)).collect()
    assert sorted((int(r.id), r.value) for r in result) == [(i, i) for i in range(30)]
    assert all(len(list((work / table).rglob("*.parquet"))) <= 4 for table in ("parents", "children"))
