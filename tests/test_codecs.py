"""Keys, JSON and Avro encodings, decoding of dirty messages, observed metrics."""

import json
import math

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.keys import murmur2_many
from tidemark.plans import codecs
from tidemark.sources.messages import decode_records


def test_murmur2_matches_published_vectors():
    # Test vectors of the log client's partitioner hash.
    cases = {b"21": -973932308, b"foobar": -790332482, b"a-little-bit-long-string": -985981536,
             b"a-little-bit-longer-string": -1486304829,
             b"lkjh234lh9fiuh90y23oiuhsafujhadof229phr9h19h89h8": -58897971, b"abc": 479470107}
    got = murmur2_many(list(cases))
    signed = [int(g) - (1 << 32) if int(g) >= (1 << 31) else int(g) for g in got]
    assert signed == list(cases.values())


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_publish_payment_messages_round_trip(spark, data_root):
    base = f"{data_root}/odd"
    out = codecs.publish_payment_messages(spark, base, partitions=2).collect()
    source = {(r.partition_id, r.log_offset): r for r in
              spark.read.parquet(f"{base}/payments.parquet").collect()}
    assert len(out) == len(source)
    hashes = murmur2_many([bytes(r.message_key) for r in out])
    for r, h in zip(out, hashes):
        src = source[(r.source_partition, r.source_offset)]
        assert bytes(r.message_key) == src.id.encode("utf-8")
        assert r.partition_id == (int(h) & 0x7FFFFFFF) % 2
        if src.deleted:
            assert r.body is None
            continue
        record = json.loads(bytes(r.body).decode("utf-8"), parse_constant=float)
        assert list(record) == ["id", "accountId", "cardNumber", "cardType", "amount"]
        for field in record:
            value = record[field]
            if field == "amount" and value == "NaN":
                value = float("nan")
            assert _same(value, src[field]), (field, value, src[field])


def test_encode_parent_messages_round_trip(spark, data_root):
    base = f"{data_root}/odd"
    encoded = codecs.encode_parent_messages(spark, base)
    decoded = codecs.decode_parent_bodies(encoded)
    source = spark.read.parquet(f"{base}/parents.parquet").dropDuplicates(["partition_id", "log_offset"])
    joined = decoded.join(source, (F.col("source_partition") == F.col("partition_id"))
                          & (F.col("source_offset") == F.col("log_offset")))
    bad = joined.where(~(F.col("record.id").eqNullSafe(F.col("id")) & F.col("record.count").eqNullSafe(F.col("count"))
                         & F.col("record.date").eqNullSafe(F.col("date"))
                         & F.col("record.content").eqNullSafe(F.col("content"))))
    assert joined.count() == source.count()
    assert bad.count() == 0
    sample = json.loads(bytes(encoded.first().body).decode("utf-8"))
    assert list(sample) == ["id", "count", "date", "content"]


def _expected_decode(topic, body):
    """Plain-Python statement of the decoding rules."""
    import datetime as dt
    import re

    fields = {"demo": {"id": str, "count": int, "date": "date", "content": str},
              "demo-related": {"parent_id": str, "index": int, "value": int}}[topic]
    required = "id" if topic == "demo" else "parent_id"
    empty = {f: None for f in ("id", "count", "date", "content", "parent_id", "index", "value")}
    if body is None:
        return "corrupt", empty
    raw = bytes(body)
    if raw.startswith(b"\xef\xbb\xbf"):
        raw = raw[3:]
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "corrupt", empty
    if not isinstance(obj, dict):
        return "corrupt", empty
    out = dict(empty)
    for name, kind in fields.items():
        v = obj.get(name)
        if v is None:
            continue
        if kind is str:
            if not isinstance(v, str):
                return "corrupt", empty
        elif kind is int:
            if isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31:
                return "corrupt", empty
        else:
            m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:[.,](\d+))?(Z|[+-]\d{2}:?\d{2})", v) \
                if isinstance(v, str) else None
            if not m:
                return "corrupt", empty
            frac = (m.group(3) or "")[:6].ljust(6, "0")
            zone = "+00:00" if m.group(4) == "Z" else m.group(4)
            try:
                v = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}{zone}")
            except ValueError:
                return "corrupt", empty
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out[name] = v
    return ("incomplete" if out[required] is None else "ok"), out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_decode_matches_plain_rules(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    got = {(r.topic, r.partition_id, r.log_offset): r for r in codecs.decode_demo_messages(spark, base).collect()}
    raw = spark.read.parquet(f"{base}/messages.parquet").collect()
    assert len(got) == len({(r.topic, r.partition_id, r.log_offset) for r in raw})
    for r in raw:
        status, values = _expected_decode(r.topic, r.body)
        row = got[(r.topic, r.partition_id, r.log_offset)]
        assert row.status == status, (r.body, row.status, status)
        for name, value in values.items():
            assert row[name] == value, (name, r.body)


def test_decode_cases(spark):
    # Made-up message bodies covering each decoding rule.
    bodies = [
        ('{"id":"a","count":3,"date":"2023-05-04T10:11:12.1234567+02:00"}', "ok"),
        ("{bad", "corrupt"), ('{"ID":"a"}', "incomplete"), ("", "corrupt"), (None, "corrupt"),
        ('{"id":"a","count":"3"}', "corrupt"), ('[{"id":"a"}]', "corrupt"), ('{"id":"a"} x', "corrupt"),
        ('{"id":"a","date":"yesterday"}', "corrupt"), ('{"id":"a","extra":[1,2]}', "ok"),
    ]
    rows = [(None if b is None else b"\xef\xbb\xbf" + b.encode() if i == 0 else (None if b is None else b.encode()),
             "demo", 0, i) for i, (b, _) in enumerate(bodies)]
    df = spark.createDataFrame(rows, "body binary, topic string, partition_id int, log_offset bigint")
    got = {r.log_offset: r for r in decode_records(df).collect()}
    assert [got[i].status for i in range(len(bodies))] == [s for _, s in bodies]
    import datetime as dt
    assert got[0].date == dt.datetime(2023, 5, 4, 8, 11, 12, 123456)


def test_avro_round_trip_is_exact(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    back = codecs.avro_payment_round_trip(spark, base, out_dir=str(tmp_path / "avro"))
    source = spark.read.schema(schemas.PAYMENTS).parquet(f"{base}/payments.parquet") \
        .dropDuplicates(["partition_id", "log_offset"]).select(*codecs.PAYMENT_ROW)
    from sqlcheck import compare, spark_rows

    assert back.schema == source.schema
    assert not compare(spark_rows(back), spark_rows(source), rel=0.0)


def test_tap_metrics_count_the_whole_input(spark, data_root):
    base = f"{data_root}/odd"
    from tidemark.sources.logs import read_log

    observed, observation = codecs.tap(read_log(spark, base, "payments", distinct=False))
    rows = observed.collect()
    metrics = observation.get
    raw = spark.read.parquet(f"{base}/payments.parquet")
    assert metrics["rows"] == len(rows) == raw.count()
    large = raw.where(~F.col("deleted") & (F.col("amount") > 500) & ~F.isnan("amount")).count()
    assert metrics["large_payments"] == large
