"""Parent/child event analytics over the two event logs.

Parents announce a number of children; children name their parent by id and
arrive over the seconds after it.  Times are the broker enqueue times.  The
lookback jobs take ``now``; when it is not given they use the latest
enqueue time of the logs they read, i.e. the point the logs have reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import latest_time, local_text, micros, time_bin
from tidemark.operators.joins import left_join_all, time_bucket_join
from tidemark.operators.late import adjust_times
from tidemark.sources.logs import read_log

PARENT_COLUMNS = ["id", "count", "date", "content", "enqueued_time", "partition_id", "log_offset"]
CHILD_COLUMNS = ["parent_id", "index", "value", "enqueued_time1", "partition_id1", "log_offset1"]
STATS_COLUMNS = ["id", "Average", "Count", "FirstEvent", "LastEvent"]
PAIR_COLUMNS = ["id", "value", "Timestamp", "RelatedTimestamp", "TimeKey",
                "p_partition", "p_offset", "c_partition", "c_offset"]

# Event type labels of the tagged event table.
PARENT_TYPE = "Object"
CHILD_TYPE = "Related"


def _after(df: DataFrame, column: str, now, span) -> DataFrame:
    """Rows strictly after ``now - span``; no upper bound."""
    if now is None:
        return df
    cutoff = F.timestamp_micros(F.unix_micros(F.lit(now).cast("timestamp")) - F.lit(micros(span)))
    return df.where(F.col(column) > cutoff)


def parents_with_children_of(parents: DataFrame, children: DataFrame) -> DataFrame:
    kids = children.select("parent_id", "index", "value",
                           F.col("enqueued_time").alias("enqueued_time1"),
                           F.col("partition_id").alias("partition_id1"),
                           F.col("log_offset").alias("log_offset1"))
    joined = left_join_all(parents.select(*PARENT_COLUMNS), kids, "id", "parent_id")
    return joined.select(*PARENT_COLUMNS, *CHILD_COLUMNS)


def time_bucket_pairs_of(parents: DataFrame, children: DataFrame, now=None, lookback="1 minute",
                         window="2 seconds", bucket=None, exact: bool = False) -> DataFrame:
    """Matched (parent, child) pairs of the bucketed time join; copies of a message count once.

    Only parents enqueued after ``now - lookback`` take part (all of them
    when ``now`` is None); all children do.
    """
    p = _after(parents, "enqueued_time", now, lookback).select(
        "id", F.col("enqueued_time").alias("Timestamp"),
        F.col("partition_id").alias("p_partition"), F.col("log_offset").alias("p_offset"))
    c = children.select("parent_id", "value", F.col("enqueued_time").alias("RelatedTimestamp"),
                        F.col("partition_id").alias("c_partition"), F.col("log_offset").alias("c_offset"))
    if now is not None:     # a match is at most one bucket earlier than its parent
        c = _after(c, "RelatedTimestamp", now, (micros(lookback) + micros(bucket or window)) / 1e6)
    pairs = time_bucket_join(p, c, parent_key="id", child_key="parent_id", parent_ts="Timestamp",
                             child_ts="RelatedTimestamp", window=window, bucket=bucket, exact=exact)
    return pairs.select(*PAIR_COLUMNS)


def child_stats(pairs: DataFrame) -> DataFrame:
    """Per parent id: mean child value, number of pairs, first and last child time."""
    return (pairs.groupBy("id")
                 .agg(F.avg("value").cast("double").alias("Average"),
                      F.count(F.lit(1)).alias("Count"),
                      F.min("RelatedTimestamp").alias("FirstEvent"),
                      F.max("RelatedTimestamp").alias("LastEvent")))


def child_stats_in_window_of(parents, children, now, lookback="1 minute", window="2 seconds",
                             exact: bool = False) -> DataFrame:
    return child_stats(time_bucket_pairs_of(parents, children, now, lookback, window, exact=exact))


def tagged_events(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Parents and children stacked into one table of typed events."""
    p = parents.select(F.lit(PARENT_TYPE).alias("Type"), F.lit(None).cast("string").alias("parent_id"),
                       F.col("enqueued_time").alias("timestamp"), "id", "partition_id", "log_offset")
    c = children.select(F.lit(CHILD_TYPE).alias("Type"), "parent_id",
                        F.col("enqueued_time").alias("timestamp"), F.lit(None).cast("string").alias("id"),
                        "partition_id", "log_offset")
    return p.unionByName(c)


def event_rate_histogram_of(parents: DataFrame, children: DataFrame, now=None, lookback="20 minutes",
                            bucket="20 seconds") -> DataFrame:
    """Events per type and epoch-aligned bucket; empty buckets give no row.

    Each side is counted on its own (with map-side partial counts) and the
    small results are stacked, so the event rows are never shuffled as one.
    """
    def counts(df, label):
        recent = _after(df, "enqueued_time", now, lookback)
        return (recent.groupBy(time_bin(F.col("enqueued_time"), bucket).alias("timestamp"))
                      .agg(F.count(F.lit(1)).alias("EventCount"))
                      .select(F.lit(label).alias("Type"), "timestamp", "EventCount"))
    return counts(parents, PARENT_TYPE).unionByName(counts(children, CHILD_TYPE))


def child_count_mismatch_of(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Parent messages whose delivered children differ from the announced count.

    Children are first folded to one row per (parent id, index) with its
    number of messages, so a runaway sender repeating a few indexes
    contributes a handful of rows to the join, not all its messages.
    """
    per_index = children.groupBy("parent_id", "index").agg(F.count(F.lit(1)).alias("_msgs"))
    joined = parents.select("id", "partition_id", "log_offset", "count").join(
        per_index, F.col("id") == F.col("parent_id"), "left")
    in_range = (F.col("index") >= 0) & (F.col("index") < F.col("count"))
    per_parent = (joined.groupBy("id", "partition_id", "log_offset", "count")
                  .agg(F.count(F.when(in_range, F.lit(1))).alias("delivered"),
                       F.coalesce(F.sum(F.when(F.col("index").isNotNull() & ~in_range, F.col("_msgs"))),
                                  F.lit(0)).cast("long").alias("unexpected")))
    return per_parent.where((F.col("delivered") < F.col("count")) | (F.col("unexpected") > 0))


def orphan_children_of(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Child keys with no parent message, folded per key before the absence test."""
    per_key = (children.groupBy("parent_id")
                       .agg(F.count(F.lit(1)).alias("children"),
                            F.min("enqueued_time").alias("first_seen"),
                            F.max("enqueued_time").alias("last_seen")))
    ids = parents.select(F.col("id").alias("_pid")).distinct()
    return per_key.join(ids, F.col("parent_id") == F.col("_pid"), "left_anti")


def hot_parent_keys_of(children: DataFrame, limit: int = 20) -> DataFrame:
    """Parent ids with more than ``limit`` child messages and their share of all."""
    per_key = children.groupBy("parent_id").agg(F.count(F.lit(1)).alias("children"))
    total = children.count()
    return (per_key.where(F.col("children") > F.lit(limit))
                   .withColumn("share", F.col("children") / F.lit(float(max(total, 1)))))


def recent_parents_of(parents: DataFrame, now, span="1 minute") -> DataFrame:
    return _after(parents, "enqueued_time", now, span).select(*PARENT_COLUMNS)


def adjusted_parent_times_of(parents: DataFrame, late="5 seconds", disorder="0 seconds") -> DataFrame:
    adjusted = adjust_times(parents, event_time="date", arrival_time="enqueued_time", late=late, disorder=disorder)
    return adjusted.select("id", "partition_id", "log_offset", "date", "enqueued_time", "adjusted_time")


def parent_content_mismatch_of(parents: DataFrame, zone: str) -> DataFrame:
    """Parents whose content is not their date written as local time in ``zone``."""
    expected = F.when(F.col("date").isNotNull(), local_text(F.col("date"), zone))
    checked = parents.withColumn("expected", expected)
    return (checked.where(~F.col("content").eqNullSafe(F.col("expected")))
                   .select("id", "partition_id", "log_offset", "date", "content", "expected"))


def child_lag_quantiles_of(parents: DataFrame, children: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of child lag per parent partition.

    ``percentile_approx`` keeps a mergeable summary per task, with rank error
    at most ``1 / accuracy`` of the pair count.
    """
    pairs = parents.select("id", "partition_id", F.col("enqueued_time").alias("_pt")).join(
        children.select("parent_id", F.col("enqueued_time").alias("_ct")),
        F.col("id") == F.col("parent_id"), "inner")
    lag = (F.unix_micros("_ct") - F.unix_micros("_pt")) / F.lit(1e6)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (pairs.groupBy("partition_id")
                 .agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
                 .select("partition_id", "pairs", F.col("_q")[0].alias("p50"),
                         F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


# ---------------------------------------------------------------- jobs on stored logs

def _parents(spark, base_dir, *columns, distinct=True):
    return read_log(spark, base_dir, "parents", columns=list(columns) or None, distinct=distinct)


def _children(spark, base_dir, *columns, distinct=True):
    return read_log(spark, base_dir, "children", columns=list(columns) or None, distinct=distinct)


def _joined_logs(spark, base_dir):
    """Both logs for the bucketed time join, which removes copies itself."""
    return (_parents(spark, base_dir, "id", "enqueued_time", distinct=False),
            _children(spark, base_dir, "parent_id", "value", "enqueued_time", distinct=False))


def _now(now, spark, base_dir, *tables):
    """``now`` if given, else the latest enqueue time of the given logs (copies do not matter)."""
    if now is not None:
        return now
    return latest_time(*[(read_log(spark, base_dir, t, distinct=False, columns=["enqueued_time"]), "enqueued_time")
                         for t in tables])


def parents_with_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parent with all its children by id, parents without children kept."""
    return parents_with_children_of(_parents(spark, base_dir), _children(spark, base_dir))


def time_bucket_pairs(spark: SparkSession, base_dir: str, now=None, lookback="1 minute") -> DataFrame:
    """Matched pairs of the bucketed time join for parents of the last ``lookback``."""
    p, c = _joined_logs(spark, base_dir)
    return time_bucket_pairs_of(p, c, _now(now, spark, base_dir, "parents", "children"), lookback)


def child_stats_in_window(spark: SparkSession, base_dir: str, now=None, lookback="1 minute") -> DataFrame:
    """Child statistics of recent parents by the bucketed time join."""
    p, c = _joined_logs(spark, base_dir)
    return child_stats_in_window_of(p, c, _now(now, spark, base_dir, "parents", "children"), lookback)


def child_stats_in_window_exact(spark: SparkSession, base_dir: str, now=None, lookback="1 minute") -> DataFrame:
    """As child_stats_in_window, keeping children 0 to 2 s after their parent."""
    p, c = _joined_logs(spark, base_dir)
    return child_stats_in_window_of(p, c, _now(now, spark, base_dir, "parents", "children"), lookback, exact=True)


def child_stats_all_parents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucketed child statistics over the whole history."""
    return child_stats(time_bucket_pairs_of(*_joined_logs(spark, base_dir), None))


def event_rate_histogram(spark: SparkSession, base_dir: str, now=None, lookback="20 minutes") -> DataFrame:
    """Parent and child events per 20 s bucket over the last ``lookback``."""
    p, c = _parents(spark, base_dir, "enqueued_time"), _children(spark, base_dir, "enqueued_time")
    return event_rate_histogram_of(p, c, _now(now, spark, base_dir, "parents", "children"), lookback)


def event_rate_histogram_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent and child events per 20 s bucket over the whole history."""
    return event_rate_histogram_of(_parents(spark, base_dir, "enqueued_time"),
                                   _children(spark, base_dir, "enqueued_time"), None)


def union_tagged_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parents and children as one tagged event table."""
    return tagged_events(_parents(spark, base_dir, "id", "enqueued_time"),
                         _children(spark, base_dir, "parent_id", "enqueued_time"))


def child_count_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parents whose delivered children do not match their announced count."""
    return child_count_mismatch_of(_parents(spark, base_dir, "id", "count"),
                                   _children(spark, base_dir, "parent_id", "index"))


def orphan_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child keys whose parent never arrived."""
    ids = read_log(spark, base_dir, "parents", distinct=False, columns=["id"])
    return orphan_children_of(ids, _children(spark, base_dir, "parent_id", "enqueued_time"))


def hot_parent_keys(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    """Parent ids with far more children than a parent may announce."""
    return hot_parent_keys_of(_children(spark, base_dir, "parent_id"), limit)


def recent_parents(spark: SparkSession, base_dir: str, now=None, span="1 minute") -> DataFrame:
    """Parents enqueued strictly after ``now - span``."""
    return recent_parents_of(_parents(spark, base_dir), _now(now, spark, base_dir, "parents"), span)


def adjusted_parent_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent processing times tolerant of 5 s lateness, adjusted forward."""
    return adjusted_parent_times_of(_parents(spark, base_dir, "id", "date", "enqueued_time"))


def parent_content_mismatch(spark: SparkSession, base_dir: str, zone: str = "Europe/Zurich") -> DataFrame:
    """Parents whose content text is not their date as local time in ``zone``."""
    return parent_content_mismatch_of(_parents(spark, base_dir, "id", "date", "content"), zone)


def child_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate child lag percentiles per parent log partition."""
    return child_lag_quantiles_of(_parents(spark, base_dir, "id", "enqueued_time"),
                                  _children(spark, base_dir, "parent_id", "enqueued_time"))


def parents_with_children_within_of(parents: DataFrame, children: DataFrame, max_lag) -> DataFrame:
    """Parents with their children enqueued within ``max_lag`` either side; parents without one kept."""
    lag = micros(max_lag)
    kids = children.select("parent_id", "index", "value",
                           F.col("enqueued_time").alias("enqueued_time1"),
                           F.col("partition_id").alias("partition_id1"),
                           F.col("log_offset").alias("log_offset1"))
    cond = ((F.col("id") == F.col("parent_id"))
            & (F.abs(F.unix_micros("enqueued_time1") - F.unix_micros("enqueued_time")) <= F.lit(lag)))
    return parents.select(*PARENT_COLUMNS).join(kids, cond, "left").select(*PARENT_COLUMNS, *CHILD_COLUMNS)
