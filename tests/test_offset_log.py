"""The stored log with numbered partitions: order, numbers without gaps, resuming and reading from an offset."""

import datetime as dt

from tidemark import schemas
from tidemark.functions.keys import murmur2_many
from tidemark.streaming.offset_log import append_messages, mirror_event_feed, read_messages
from tidemark.streaming.runner import log_source

TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _expected_partition(key, source, partitions):
    return source % partitions if key is None else (int(murmur2_many([bytes(key)])[0]) & 0x7FFFFFFF) % partitions


def _check(rows, partitions):
    held = {}
    for r in rows:
        assert r.partition_id == _expected_partition(r.message_key, r.source_partition, partitions)
        held.setdefault((r.topic, r.partition_id), []).append(r)
    for messages in held.values():
        messages.sort(key=lambda r: r.log_offset)
        assert [r.log_offset for r in messages] == list(range(len(messages)))
        for source in {r.source_partition for r in messages}:
            offsets = [r.source_offset for r in messages if r.source_partition == source]
            assert offsets == sorted(offsets)


def test_runs_continue_the_numbers(spark, tmp_path):
    feed, log = str(tmp_path / "feed"), str(tmp_path / "log")
    sent = []
    for part in range(3):       # made-up messages: keys repeat, some are null, each file repeats the last one before it
        rows = [(None if o % 7 == 0 else f"k{o % 5}".encode(), b"\xff" * (o % 3), topic, p, o, TIME)
                for topic in ("a", "b") for p in range(3) for o in range(part * 20 - bool(part), part * 20 + 20)]
        sent += rows
        spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(feed)
        append_messages(log_source(spark, feed, "messages"), log, partitions=4)
        _check(read_messages(spark, log).collect(), 4)
    got = {(r.topic, r.source_partition, r.source_offset): (r.message_key, r.body, r.enqueued_time.timestamp())
           for r in read_messages(spark, log).collect()}
    assert got == {(t, p, o): (k, b, TIME.timestamp()) for k, b, t, p, o, _ in sent}
    assert read_messages(spark, log).count() == len(got)


def test_reading_goes_on_in_the_middle(spark, data_root, tmp_path):
    log = str(tmp_path / "log")
    rows = mirror_event_feed(spark, f"{data_root}/sf0.01", work=log).collect()
    _check(rows, 2)
    source = spark.read.schema(schemas.MESSAGES).parquet(f"{data_root}/sf0.01/messages.parquet")
    assert len(rows) == source.select("topic", "partition_id", "log_offset").distinct().count()
    later = read_messages(spark, log, {1: 50}).collect()
    assert sorted((r.topic, r.log_offset) for r in later) == sorted(
        (r.topic, r.log_offset) for r in rows if r.partition_id == 1 and r.log_offset >= 50)
