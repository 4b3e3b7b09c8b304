"""Properties on small random inputs: the bucketed time join equals its inequality,
the no-grace late flags equal a per-record replay, routes partition their input."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import at, children_frame, parents_frame, payments_frame
from tidemark.plans import events, payments

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
times = st.integers(min_value=-3_000, max_value=3_000).map(lambda ms: ms / 1000.0)


@SETTINGS
@given(parents=st.lists(st.tuples(st.sampled_from("abc"), times), min_size=1, max_size=6),
       children=st.lists(st.tuples(st.sampled_from("abcz"), st.integers(0, 99), times), max_size=12))
def test_bucket_join_equals_its_inequality(spark, parents, children):
    p = parents_frame(spark, parents)
    c = children_frame(spark, children)
    got = sorted((r.p_offset, r.c_offset) for r in events.time_bucket_pairs_of(p, c, None).collect())

    def bin_us(t):
        u = round(t * 1_000_000)
        return u - u % 1_000_000

    want = sorted((i, j) for i, (pid, pt) in enumerate(parents) for j, (cid, _, ct) in enumerate(children)
                  if pid == cid and 0 <= bin_us(ct) - bin_us(pt) <= 2_000_000)
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 1), st.integers(0, 400)), min_size=1, max_size=25))
def test_late_flags_equal_a_replay(spark, rows):
    # Made-up payments: (partition, seconds), in arrival order within each partition.
    offsets = {0: 0, 1: 0}
    data = []
    for i, (part, sec) in enumerate(rows):
        data.append((f"p{i}", "1", "Debit", 1.0, sec, False, part, offsets[part]))
        offsets[part] += 1
    df = payments_frame(spark, data)
    late = {r.id for r in payments.late_dropped_payments_of(df).collect()}
    high, want = {}, set()
    for i, (part, sec) in enumerate(rows):
        end = sec - sec % 60 + 60
        if part in high and end <= high[part]:
            want.add(f"p{i}")
        high[part] = max(high.get(part, sec), sec)
    assert late == want


@SETTINGS
@given(types=st.lists(st.sampled_from(["Debit", "Credit", "debit", " Credit", "Prepaid", None]), min_size=1, max_size=20))
def test_routes_partition_the_payments(spark, types):
    df = payments_frame(spark, [(f"p{i}", "1", t, 1.0, i) for i, t in enumerate(types)])
    routed = payments.routed_payments_of(df).collect()
    assert len(routed) == len(types)
    expected = {"Debit": "debit", "Credit": "credit"}
    assert all(r.route == expected.get(r.cardType, "undefined") for r in routed)
