"""Joins: foreign key, left join with all pairs, and the bucketed time join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import bin_us, micros


def join_foreign_key(facts: DataFrame, dims: DataFrame, key: str) -> DataFrame:
    """Many-to-one inner join of a fact table to a table keyed by ``key``.

    Written as a plain equi-join: adaptive execution turns it into a
    broadcast join when the dimension side measures small at runtime, and
    splits the partitions of hot keys on the fact side otherwise.
    """
    return facts.join(dims, on=key, how="inner")


def left_join_all(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Every (left, right) pair with equal keys, plus unmatched left rows.

    Computed as an inner join (whose hot keys adaptive execution may split
    on either side) unioned with the left rows whose key is absent on the
    right.  The absence test runs against the distinct right keys, which map
    tasks fold before the shuffle, so a key with millions of right rows
    costs one row per task there.  Right columns are null on unmatched rows.
    """
    pairs = left.join(right, F.col(left_key) == F.col(right_key), "inner")
    right_keys = right.select(F.col(right_key).alias("_rk")).where(F.col("_rk").isNotNull()).distinct()
    unmatched = left.join(right_keys, F.col(left_key) == F.col("_rk"), "left_anti")
    for field in right.schema.fields:
        unmatched = unmatched.withColumn(field.name, F.lit(None).cast(field.dataType))
    return pairs.unionByName(unmatched.select(*pairs.columns))


def join_near_times(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str,
                    parent_us: Column, child_us: Column, low: int, high: int) -> DataFrame:
    """Pairs of equal keys with ``low <= child_us - parent_us <= high``; equal rows of a side count once.

    Both sides are dealt out by key and span of time, ten times as long as the
    range.  A child goes to its own span, a parent to each span that its
    children may fall in, mostly one.  So every row is shuffled about once,
    each pair is found exactly once and no key ever compares all its rows.
    Copies share key and time, so they are removed after the same shuffle.
    """
    length = F.lit(10 * max(high - low, 1))
    p = parents.withColumn("_span", F.explode(F.sequence(F.floor((parent_us + low) / length), F.floor((parent_us + high) / length))))
    c = children.withColumn("_child_span", F.floor(child_us / length))
    p, c = p.repartition(parent_key, "_span").distinct(), c.repartition(child_key, "_child_span").distinct()
    return p.join(c, (F.col(parent_key) == F.col(child_key)) & (F.col("_span") == F.col("_child_span"))
                  & (child_us - parent_us).between(low, high)).drop("_span", "_child_span")


def time_bucket_join(parents: DataFrame, children: DataFrame, *, parent_key: str, child_key: str,
                     parent_ts: str, child_ts: str, window="2 seconds", bucket=None,
                     exact: bool = False) -> DataFrame:
    """Pairs whose times fall in nearby buckets; equal rows of a side count once.

    With bucket ``B`` (default ``window / 2``) and ``bin(t)`` the time
    floored to a multiple of ``B``, a pair matches when
    ``0 <= bin(child) - bin(parent) <= window``.  The rows meet by
    :func:`join_near_times`.  ``exact`` further keeps only
    ``0 <= child - parent <= window``.  Adds ``TimeKey``, the parent's bucket.
    """
    w = micros(window)
    b = micros(bucket) if bucket is not None else w // 2
    pairs = join_near_times(parents.withColumn("TimeKey", bin_us(F.col(parent_ts), b)), children, parent_key, child_key,
                            F.unix_micros("TimeKey"), F.unix_micros(bin_us(F.col(child_ts), b)), 0, w // b * b)
    if exact:
        lag = F.unix_micros(F.col(child_ts)) - F.unix_micros(F.col(parent_ts))
        pairs = pairs.where((lag >= 0) & (lag <= F.lit(w)))
    return pairs
