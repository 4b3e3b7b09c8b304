"""Exact running aggregates per key over a total order, in bounded tasks.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key into one
task, so a key holding a third of the data would stall on one core.  The
scan here splits each key's order into chunks (a column that never decreases
along the order, such as a time bucket or an offset block):

1. a window partitioned by (key, chunk) gives the running value inside a chunk;
2. an aggregate per (key, chunk) summarises each chunk (small);
3. a window over those summaries, partitioned by key and ordered by chunk,
   gives the value of all earlier chunks;
4. joining the two on (key, chunk) and combining gives the exact result.

The detail rows are shuffled once, by (key, chunk); the join reuses that
partitioning and only the summaries move again.  Supported measures are the
associative ones: ``sum``, ``count``, ``max``, ``min`` and ``last`` (the last
non-null value in the order). ``total`` is the count over all rows of the key,
later ones included.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("sum", "count", "max", "min", "last", "total")


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: str,
                measures: Mapping[str, tuple[str, str | Column]], *,
                inclusive: bool = True) -> DataFrame:
    """Add one running column per measure to ``df``.

    ``measures`` maps an output name to ``(kind, column)``.  With
    ``inclusive`` the row itself is part of its running value, otherwise only
    rows strictly before it in ``order`` are.  ``order`` must be a total
    order within a key (ties make the running value depend on tie order) and
    ``chunk`` must not decrease along it.  A measure over no rows is null
    (``count`` gives 0).
    """
    keys = list(keys)
    part = keys + [chunk]
    tmp = {name: f"_scan_in_{i}" for i, name in enumerate(measures)}
    frame_end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)

    # Values are materialised once so the window and the summary see the same expression.
    base = df
    for i, (name, (kind, column)) in enumerate(measures.items()):
        if kind not in KINDS:
            raise ValueError(f"unsupported running measure {kind!r}")
        base = base.withColumn(f"_scan_v{i}", _as_col(column))

    within = base
    for i, (name, (kind, _)) in enumerate(measures.items()):
        if kind == "total":
            continue
        v = F.col(f"_scan_v{i}")
        agg = {"sum": F.sum(v), "count": F.count(v), "max": F.max(v), "min": F.min(v),
               "last": F.last(v, ignorenulls=True)}[kind]
        within = within.withColumn(tmp[name], agg.over(w_in))

    ordering = F.struct(*[_as_col(c) for c in order])
    summaries = []
    for i, (name, (kind, _)) in enumerate(measures.items()):
        v = F.col(f"_scan_v{i}")
        summaries.append({"sum": F.sum(v), "count": F.count(v), "total": F.count(v), "max": F.max(v), "min": F.min(v),
                          "last": F.max_by(v, F.when(v.isNotNull(), ordering))}[kind]
                         .alias(f"_scan_c{i}"))
    # Summarised from the windowed rows, which are already partitioned by
    # (key, chunk): no second pass over the input and no extra shuffle.
    per_chunk = within.groupBy(*part).agg(*summaries)
    w_prev = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_chunk
    for i, (name, (kind, _)) in enumerate(measures.items()):
        c = F.col(f"_scan_c{i}")
        agg = {"sum": F.sum(c), "count": F.sum(c), "total": F.sum(c), "max": F.max(c), "min": F.min(c),
               "last": F.last(c, ignorenulls=True)}[kind]
        prior = prior.withColumn(f"_scan_p{i}", agg.over(Window.partitionBy(*keys) if kind == "total" else w_prev))
    prior = prior.select(*part, *[f"_scan_p{i}" for i in range(len(measures))])

    joined = within.join(prior, on=part, how="left")
    out = joined
    for i, (name, (kind, _)) in enumerate(measures.items()):
        cur, prev = F.col(tmp[name]), F.col(f"_scan_p{i}")
        if kind == "sum":
            value = F.when(cur.isNull(), prev).when(prev.isNull(), cur).otherwise(cur + prev)
        elif kind == "count":
            value = (cur + F.coalesce(prev, F.lit(0))).cast("long")
        elif kind == "total":
            value = prev
        elif kind == "max":
            value = F.greatest(cur, prev)
        elif kind == "min":
            value = F.least(cur, prev)
        else:
            value = F.coalesce(cur, prev)
        out = out.withColumn(name, value)
    drop = [tmp[n] for n in measures] + [f"_scan_p{i}" for i in range(len(measures))] \
        + [f"_scan_v{i}" for i in range(len(measures))]
    return out.drop(*drop)
