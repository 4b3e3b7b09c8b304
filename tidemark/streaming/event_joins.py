"""Joins of the arriving parent and child events that stay exact however late an event is.

Both logs are kept as tables. Each micro-batch adds its events to a folder named
by the hours they span, and joins new parents with all stored children and
earlier parents with new children, reading only the hours that the time bound
allows. Pairs are matched on the id and a span of time, so one busy
parent id is spread over many tasks. Copies of a message are stored as they
arrive and removed by the join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.functions.time import micros
from tidemark.operators.joins import join_near_times
from tidemark.plans.events import CHILD_COLUMNS, PARENT_COLUMNS, child_stats, time_bucket_pairs_of
from tidemark.streaming.deliveries import greatest_so_far
from tidemark.streaming.jobs import _source, _work
from tidemark.streaming.runner import read_output, run

HOUR_US = 3_600_000_000
TASK_BYTES = "16m"      # shuffled bytes that a task of the join gets, so that it sorts them in memory


def _hour(us: Column) -> Column:
    return F.floor(us / F.lit(HOUR_US)).cast("long")


def _stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    places = [T.StructField(name, T.LongType()) for name in ("hour", "first_hour", "last_hour", "batch_id")]
    return read_output(spark, folder, T.StructType([*schemas.LOGS[table].fields, *places]))


def _in_hours(low_us: int, high_us: int) -> Column:
    """Stored events of the hours from one time to another; folders of other hours are not read."""
    low, high = low_us // HOUR_US, high_us // HOUR_US
    return F.col("hour").between(low, high) & (F.col("first_hour") <= high) & (F.col("last_hour") >= low)


def join_arriving(spark: SparkSession, base_dir: str, work: str, reach_us: int,
                  pair: Callable[[DataFrame, DataFrame], DataFrame], files_per_trigger=None,
                  then: Callable[[SparkSession, int, int, int | None, int], None] | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the join and return all pairs found and all parents, copies removed.

    ``pair`` joins parents with children whose times are at most ``reach_us``
    apart. A micro-batch that runs again replaces what it wrote before.
    ``then`` is called after each one with its number, its earliest event time,
    and the latest event time of the logs before it and after it.
    """
    parents, children = (_source(spark, base_dir, table, files_per_trigger).withColumn("_log", F.lit(table))
                         for table in ("parents", "children"))
    columns = {"parents": parents.drop("_log").columns, "children": children.drop("_log").columns}

    def step(batch: DataFrame, batch_id: int) -> None:
        session, us = batch.sparkSession, F.unix_micros("enqueued_time")
        session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)     # the stream's own session
        first, last = batch.agg(F.min(us), F.max(us)).first()
        clock = greatest_so_far(batch.withColumn("_us", us), f"{work}/clock", batch_id, [], "_us").first()
        if first is None:
            return
        # The hour is a column, not a folder: rows need no sorting to be written, and files stay few.
        place = f"first_hour={first // HOUR_US}/last_hour={last // HOUR_US}/batch_id={batch_id}"
        for table, own in columns.items():
            (batch.where(F.col("_log") == table).select(*own).withColumn("hour", _hour(us))
             .write.mode("overwrite").parquet(f"{work}/{table}/{place}"))
        hours = _in_hours(first - reach_us, last + reach_us)
        old_or_new = {table: _stored(session, f"{work}/{table}", table).where(hours & (F.col("batch_id") <= batch_id))
                      for table in columns}
        new = F.col("batch_id") == batch_id
        p, c = old_or_new["parents"], old_or_new["children"]
        found = pair(p.where(new), c)
        if not p.where(~new).isEmpty():
            found = found.unionByName(pair(p.where(~new), c.where(new)))
        found.write.mode("overwrite").parquet(f"{work}/pairs/batch_id={batch_id}")
        if then:
            before = clock and clock["greatest"]
            then(session, batch_id, first, before, last if before is None else max(before, last))

    both = parents.unionByName(children, allowMissingColumns=True)
    run(both.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(step))
    found = pair(*(spark.createDataFrame([], schemas.LOGS[table]) for table in ("parents", "children"))).schema
    stored = read_output(spark, f"{work}/pairs", found)
    pairs = stored.select(*found.names)
    # Pairs of one micro-batch are unique; a message that comes again in a later one gives its pairs again.
    if "batch_id" in stored.columns and stored.select("batch_id").distinct().count() > 1:
        pairs = pairs.distinct()
    return (pairs,
            _stored(spark, f"{work}/parents", "parents").select(*columns["parents"])
            .repartition(*schemas.POSITION["parents"]).distinct())      # joined by position next, without another shuffle


def stream_child_stats_in_window(spark: SparkSession, base_dir: str, *, files_per_trigger=None, work=None) -> DataFrame:
    """Per-parent child statistics of the bucketed time join, kept as both event logs arrive."""
    pairs, _ = join_arriving(spark, base_dir, _work(spark, "child-stats", work), 2 * micros("2 seconds"),
                             time_bucket_pairs_of, files_per_trigger)
    return child_stats(pairs)


def pairs_within(parents: DataFrame, children: DataFrame, max_lag: str) -> DataFrame:
    """Parents and children of one id whose times are at most ``max_lag`` apart."""
    lag = micros(max_lag)
    c = children.select("parent_id", "index", "value", F.col("enqueued_time").alias("enqueued_time1"),
                        F.col("partition_id").alias("partition_id1"), F.col("log_offset").alias("log_offset1"))
    return join_near_times(parents.select(*PARENT_COLUMNS), c, "id", "parent_id", F.unix_micros("enqueued_time"),
                           F.unix_micros("enqueued_time1"), -lag, lag).select(*PARENT_COLUMNS, *CHILD_COLUMNS)


def childless_parents(spark: SparkSession, work: str) -> DataFrame:
    """Parents emitted without children so far, and those withdrawn again, with the micro-batch of each message."""
    fields = [field for field in schemas.PARENTS if field.name in PARENT_COLUMNS]
    return read_output(spark, f"{work}/childless", T.StructType([
        *fields, T.StructField("withdrawn", T.BooleanType()), T.StructField("batch_id", T.LongType())]))


def _emit_childless(work: str, max_lag: str) -> Callable[[SparkSession, int, int, int | None, int], None]:
    """After each micro-batch, emit the parents whose time for a child has run out, and withdraw those that got one late."""
    lag, position = micros(max_lag), ["partition_id", "log_offset"]

    def emit(spark: SparkSession, batch_id: int, first: int, before: int | None, now: int) -> None:
        def between(table: str, low: int, high: int) -> DataFrame:
            return _stored(spark, f"{work}/{table}", table).where(
                _in_hours(low, high) & (F.col("batch_id") <= batch_id))

        # Those that ran out since the last micro-batch, and those that arrived too late to wait.
        low, ends = first if before is None else min(first, before - lag), F.unix_micros("enqueued_time") + lag
        due = between("parents", low, now - lag).repartition(*position).groupBy(*PARENT_COLUMNS).agg(F.min("batch_id").alias("arrived")).where(
            (ends < now) & ((F.col("arrived") == batch_id) | (ends >= F.lit(before))))
        pairs = spark.read.parquet(f"{work}/pairs")
        recent = (F.col("batch_id") <= batch_id) & (F.col("enqueued_time") >= F.timestamp_micros(F.lit(low)))
        matched = pairs.where(recent).select(*position).distinct()
        alone = due.join(matched, position, "left_anti").select(*PARENT_COLUMNS, F.lit(False).alias("withdrawn"))
        earlier = childless_parents(spark, work).where(F.col("batch_id") < batch_id)
        gone = earlier.where("withdrawn").select(*position)
        found = pairs.where(F.col("batch_id") == batch_id).select(*position).distinct()
        late = earlier.where("NOT withdrawn").join(found, position, "left_semi").join(gone, position, "left_anti")
        alone.unionByName(late.select(*PARENT_COLUMNS, F.lit(True).alias("withdrawn"))).write.mode("overwrite").parquet(
            f"{work}/childless/batch_id={batch_id}")

    return emit


def stream_parents_with_children(spark: SparkSession, base_dir: str, *, files_per_trigger=None, work=None,
                                 max_lag="1 minute") -> DataFrame:
    """Left join of arriving parents to arriving children within ``max_lag``.

    While the stream runs, a parent without a child is emitted once the event
    times of the logs have passed its own by ``max_lag``, and withdrawn if a
    child still comes (:func:`childless_parents`). The result is read from all
    pairs and parents stored so far.
    """
    work = _work(spark, "parents-with-children", work)
    pairs, parents = join_arriving(spark, base_dir, work, micros(max_lag), lambda p, c: pairs_within(p, c, max_lag),
                                   files_per_trigger, _emit_childless(work, max_lag))
    position = ["partition_id", "log_offset"]
    alone = parents.join(pairs.select(*position).distinct(), position, "left_anti").select(*PARENT_COLUMNS)
    return pairs.unionByName(alone, allowMissingColumns=True).select(*PARENT_COLUMNS, *CHILD_COLUMNS)
