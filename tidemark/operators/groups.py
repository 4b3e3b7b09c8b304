"""Groups of members that are linked through values they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def linked_groups(pairs: DataFrame, member: str, via: str) -> DataFrame:
    """Per member that shares a ``via`` value with another one: its group, named by the least member in it.

    Every member starts with its own name as label. A pass hands the least
    label around each shared value to all members there and to the members
    that their former labels name, then replaces each label by that one's own
    label. So labels cross long chains in few passes. A pass only aggregates
    and joins one row per member or pair; members of a value are never paired.
    """
    edges = pairs.select(F.col(member).alias("m"), F.col(via).alias("v")).dropna().distinct()
    shared = edges.groupBy("v").count().where("count > 1")
    edges = cut_lineage(edges.join(shared, "v", "left_semi"))
    labels = edges.select("m", F.col("m").alias("g")).distinct()
    while True:
        around = edges.join(labels, "m").groupBy("v").agg(F.min("g").alias("low"))
        lower = edges.join(around, "v").groupBy("m").agg(F.min("low").alias("low")).join(labels, "m")
        least = (lower.select("m", "low").union(lower.select("g", "low"))
                 .groupBy("m").agg(F.min("low").alias("g")))
        jumped = least.join(least.select(F.col("m").alias("g"), F.col("g").alias("next")), "g").select("m", F.col("next").alias("g"))
        moved = cut_lineage(jumped.join(labels.withColumnRenamed("g", "before"), "m"))
        labels = moved.select("m", "g")
        if moved.where("g != before").isEmpty():
            return labels.select(F.col("m").alias(member), F.col("g").alias("group_id"))
