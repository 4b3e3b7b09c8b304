"""Parent events put together with their children as nested records for export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_dir
from tidemark.sources.logs import read_log
from tidemark.streaming.jobs import JSON_LINES

_CHILD = "struct<index:int,value:int,enqueued_time:timestamp>"
_RUN = "struct<first:int,last:int>"


def assembled_parent_events_of(parent_log: DataFrame, child_log: DataFrame) -> DataFrame:
    """One record per parent id: its last message, the announced children that came and the runs that did not.

    Both logs hold each message once. Of several children with one index the
    last counts. ``surplus`` is the number of other child messages of the id:
    repeats and indexes that were not announced.
    """
    latest = F.struct("log_offset", "partition_id")
    parents = parent_log.groupBy("id").agg(F.max_by(F.struct("count", "date", "content"), latest).alias("last")).select("id", "last.*")
    # One row per id and index: a parent id with very many messages is folded before the join.
    slots = child_log.groupBy("parent_id", "index").agg(
        F.max_by(F.struct("index", "value", "enqueued_time"), latest).alias("child"), F.count(F.lit(1)).alias("messages"))
    announced = (F.col("index") >= 0) & (F.col("index") < F.col("count"))
    arrived = slots.join(parents.select("id", "count"), F.col("parent_id") == F.col("id")).groupBy("id").agg(
        F.sort_array(F.collect_list(F.when(announced, F.col("child")))).alias("children"),
        (F.sum("messages") - F.count(F.when(announced, 1))).alias("surplus"))
    # The gaps between neighbours, with -1 and the count as the outer ones.
    gaps = F.expr(f"""CAST(FILTER(
        ZIP_WITH(CONCAT(ARRAY(-1), children.index), CONCAT(children.index, ARRAY(GREATEST(count, 0))),
                 (before, after) -> STRUCT(before + 1 AS first, after - 1 AS last)),
        run -> run.first <= run.last) AS ARRAY<{_RUN}>)""")
    return (parents.join(arrived, "id", "left")
            .withColumn("children", F.coalesce("children", F.array().cast(f"array<{_CHILD}>")))
            .select("id", "count", "date", "content", "children", gaps.alias("missing"), F.coalesce("surplus", F.lit(0)).alias("surplus")))


def assembled_parent_events(spark: SparkSession, base_dir: str, *, out: str | None = None) -> DataFrame:
    """Write each parent event with its children as one line of JSON, and return the records."""
    out = out or fresh_dir(spark, "assembled-events")
    records = assembled_parent_events_of(read_log(spark, base_dir, "parents"), read_log(spark, base_dir, "children"))
    records.write.options(**JSON_LINES).json(out)
    return spark.read.schema(records.schema).options(**JSON_LINES).json(out)


ASSEMBLED_PARENT_EVENTS_SQL = """
WITH p AS (
    SELECT id, count, date, content FROM parents
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset DESC, partition_id DESC) = 1
), arrived AS (
    SELECT p.id, p.count, c.* FROM (SELECT DISTINCT * FROM children) c JOIN p ON c.parent_id = p.id
), shown AS (
    SELECT * FROM arrived WHERE index BETWEEN 0 AND count - 1
    QUALIFY row_number() OVER (PARTITION BY id, index ORDER BY log_offset DESC, partition_id DESC) = 1
), lists AS (
    SELECT id, list({'index': index, 'value': value, 'enqueued_time': enqueued_time} ORDER BY index) AS children
    FROM shown GROUP BY id
), absent AS (
    SELECT e.id, e.i, e.i - row_number() OVER (PARTITION BY e.id ORDER BY e.i) AS run
    FROM (SELECT id, unnest(range(count)) AS i FROM p) e ANTI JOIN shown s ON s.id = e.id AND s.index = e.i
), runs AS (
    SELECT id, list({'first': first, 'last': last} ORDER BY first) AS missing
    FROM (SELECT id, min(i) AS first, max(i) AS last FROM absent GROUP BY id, run) GROUP BY id
), messages AS (SELECT id, count(*) AS n FROM arrived GROUP BY id)
SELECT p.*, coalesce(children, []) AS children, coalesce(missing, []) AS missing,
       coalesce(n, 0) - coalesce(len(children), 0) AS surplus
FROM p LEFT JOIN lists USING (id) LEFT JOIN runs USING (id) LEFT JOIN messages USING (id)
"""
