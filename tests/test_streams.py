"""Streams give the batch result however the input is cut into micro-batches,
and a stopped stream resumes from its checkpoint without loss or double counting."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from sqlcheck import compare, spark_rows
from tidemark.plans import changes, codecs, events, payments
from tidemark.streaming import jobs as streams
from tidemark.streaming import event_joins, stateful

TIME = {"payments": "ts", "account_log": "ts", "parents": "enqueued_time", "children": "enqueued_time",
        "messages": "enqueued_time"}
PIECES = 4


def _split(src_base: str, dst_base: str, pieces: int = PIECES) -> None:
    """Write each log as ``pieces`` files in arrival order: each log partition keeps
    its offset order, and partitions interleave by the time their log has reached."""
    for table, time_col in TIME.items():
        t = pq.read_table(f"{src_base}/{table}.parquet")
        df = t.to_pandas()
        group = ["topic", "partition_id"] if table == "messages" else ["partition_id"]
        df = df.sort_values(group + ["log_offset"], kind="stable")
        df["_arrival"] = df.groupby(group)[time_col].cummax()
        df = df.sort_values(["_arrival"] + group + ["log_offset"], kind="stable").drop(columns="_arrival")
        out = f"{dst_base}/{table}.parquet"
        os.makedirs(out, exist_ok=True)
        size = -(-len(df) // pieces)
        import pyarrow as pa

        for i in range(pieces):
            part = pa.Table.from_pandas(df.iloc[i * size:(i + 1) * size], schema=t.schema, preserve_index=False)
            path = f"{out}/part-{i:05d}.parquet"
            pq.write_table(part, path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def split_base(data_root, tmp_path_factory):
    dst = str(tmp_path_factory.mktemp("split"))
    _split(f"{data_root}/sf0.01", dst)
    return dst


CASES = {
    "stream_large_payments": (streams.stream_large_payments, payments.large_payments),
    "stream_rounded_payments": (streams.stream_rounded_payments, payments.rounded_payments),
    "ingest_payments": (streams.ingest_payments,
                        lambda s, b: codecs.valid_payments_of(codecs.read_log(s, b, "payments", distinct=False))),
    "stream_routed_payments": (streams.stream_routed_payments, payments.routed_payments),
    "stream_card_type_counts": (streams.stream_card_type_counts, payments.card_type_counts),
    "stream_account_totals": (streams.stream_account_totals, payments.account_totals),
    "stream_event_rate_histogram": (streams.stream_event_rate_histogram, events.event_rate_histogram_all),
    "stream_decode_demo_messages": (streams.stream_decode_demo_messages, codecs.decode_demo_messages),
    "metadata_archive": (streams.metadata_archive, None),
    "upsert_payment_table": (streams.upsert_payment_table, payments.latest_payments),
    "upsert_account_table": (streams.upsert_account_table, payments.latest_accounts),
    "stream_card_type_counts_per_minute": (stateful.stream_card_type_counts_per_minute,
                                           payments.card_type_counts_per_minute),
    "stream_account_balances": (stateful.stream_account_balances, payments.account_balances),
    "stream_account_balances_additive": (stateful.stream_account_balances_additive,
                                         changes.account_balances_additive),
    "stream_payments_by_lastname": (stateful.stream_payments_by_lastname, payments.payments_by_lastname),
    "stream_child_stats_in_window": (event_joins.stream_child_stats_in_window, events.child_stats_all_parents),
    "stream_adjusted_parent_times": (stateful.stream_adjusted_parent_times, events.adjusted_parent_times),
    "stream_parents_with_children": (
        event_joins.stream_parents_with_children,
        lambda s, b: events.parents_with_children_within_of(events._parents(s, b), events._children(s, b),
                                                            "1 minute")),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_equals_batch_in_many_micro_batches(spark, split_base, tmp_path, name):
    stream_job, batch_job = CASES[name]
    got = spark_rows(stream_job(spark, split_base, files_per_trigger=1, work=str(tmp_path / "w")))
    if batch_job is None:
        from tidemark.plans.codecs import metadata_records
        from tidemark.sources.logs import read_log

        batch_job = lambda s, b: metadata_records(read_log(s, b, "messages"))
    expected = spark_rows(batch_job(spark, split_base))
    problems = compare(got, expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", ["stream_account_balances", "stream_card_type_counts_per_minute",
                                  "stream_account_totals", "upsert_payment_table", "ingest_payments",
                                  "stream_payments_by_lastname"])
def test_stream_resumes_after_stop(spark, split_base, tmp_path, name):
    stream_job, batch_job = CASES[name]
    partial = str(tmp_path / "in")
    for table in TIME:
        os.makedirs(f"{partial}/{table}.parquet")
    files = {t: sorted(os.listdir(f"{split_base}/{t}.parquet")) for t in TIME}

    def copy(lo, hi):
        for t, names in files.items():
            for n in names[lo:hi]:
                shutil.copy2(f"{split_base}/{t}.parquet/{n}", f"{partial}/{t}.parquet/{n}")

    work = str(tmp_path / "w")
    copy(0, 2)
    stream_job(spark, partial, files_per_trigger=1, work=work)
    copy(2, PIECES)
    got = spark_rows(stream_job(spark, partial, files_per_trigger=1, work=work))
    expected = spark_rows(batch_job(spark, split_base))
    problems = compare(got, expected)
    assert not problems, "\n".join(problems)


def test_lastname_changes_fold_to_the_result(spark, split_base, tmp_path):
    from pyspark.sql import functions as F

    from tidemark.operators.changelog import latest_by_key
    from tidemark.plans.payments import JOINED_COLUMNS

    work = str(tmp_path / "w")
    result = stateful.stream_payments_by_lastname(spark, split_base, files_per_trigger=1, work=work)
    changes = spark.read.parquet(f"{work}/changes")
    assert changes.select("batch_id").distinct().count() > 1
    folded = latest_by_key(changes, "transactionId", order=("batch_id",), deleted="deleted").select(*JOINED_COLUMNS)
    assert not compare(spark_rows(folded), spark_rows(result))
    assert changes.where(F.col("deleted")).count() > 0


@pytest.mark.parametrize("name, batch_job", [("stream_card_type_counts", payments.card_type_counts),
                                             ("stream_account_totals", payments.account_totals)])
def test_every_micro_batch_emits_the_values_it_changes(spark, split_base, tmp_path, name, batch_job):
    from pyspark.sql import functions as F

    CASES[name][0](spark, split_base, files_per_trigger=1, work=str(tmp_path))
    changes = spark.read.parquet(f"{tmp_path}/changes")
    assert changes.select("batch_id").distinct().count() == PIECES
    key = changes.columns[0]
    last = {r[0]: r[1] for r in changes.groupBy(key).agg(F.max_by("total", "batch_id")).collect()}
    assert {k: float(v) for k, v in last.items()} == pytest.approx({r[0]: float(r[1]) for r in batch_job(spark, split_base).collect()})
    repeated = changes.groupBy(key, "batch_id").count().where("count > 1")
    assert repeated.isEmpty()


def test_closed_windows_are_carried_no_further(spark, split_base, tmp_path):
    stateful.stream_card_type_counts_per_minute(spark, split_base, files_per_trigger=1, work=str(tmp_path))
    counted, still_open = (spark.read.parquet(f"{tmp_path}/{name}/batch_id={PIECES - 1}").count() for name in ("counts", "open"))
    assert still_open < counted / 10


@pytest.mark.parametrize("name", sorted(CASES))
def test_empty_logs_give_empty_results(spark, tmp_path, name):
    from tidemark import schemas

    for table, schema in schemas.LOGS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/in/{table}.parquet")
    got = CASES[name][0](spark, str(tmp_path / "in"), work=str(tmp_path / "w"))
    assert got.collect() == [] and got.columns


def test_envelopes_round_trip_to_messages(spark, data_root):
    from tidemark.sources.envelopes import envelopes_to_messages, keyed_records

    messages = spark.read.parquet(f"{data_root}/sf0.001/messages.parquet")
    envelopes = messages.select(F_col("message_key").alias("key"), F_col("body").alias("value"), "topic",
                                F_col("partition_id").alias("partition"), F_col("log_offset").alias("offset"),
                                F_col("enqueued_time").alias("timestamp"))
    back = envelopes_to_messages(envelopes).select(*messages.columns)
    assert not compare(spark_rows(back), spark_rows(messages))
    keyed = keyed_records(messages, F_col("message_key"), F_col("body"), topic="demo")
    assert keyed.columns == ["key", "value", "topic"]


def test_archive_by_hour_keeps_every_record(spark, split_base, tmp_path):
    got = streams.metadata_archive(spark, split_base, files_per_trigger=2, work=str(tmp_path / "w"), by_hour=True)
    flat = streams.metadata_archive(spark, split_base, work=str(tmp_path / "f"))
    assert not compare(spark_rows(got), spark_rows(flat))
    import os
    assert any(d.startswith("year=") for d in os.listdir(tmp_path / "w" / "out"))


def F_col(name):
    from pyspark.sql import functions as F

    return F.col(name)


def test_tap_reports_metrics_per_micro_batch(spark, split_base, tmp_path):
    from tidemark.plans.codecs import tap
    from tidemark.streaming.runner import append_files, log_source

    stream = log_source(spark, f"{split_base}/payments.parquet", "payments", files_per_trigger=1)
    observed, _ = tap(stream, name="payment_metrics")
    query = append_files(observed, str(tmp_path / "out"), str(tmp_path / "ck"))
    metrics = [p["observedMetrics"]["payment_metrics"] for p in query.recentProgress
               if p.get("observedMetrics", {}).get("payment_metrics")]
    assert len(metrics) == PIECES
    raw = spark.read.parquet(f"{split_base}/payments.parquet")
    assert sum(m["rows"] for m in metrics) == raw.count()
    from pyspark.sql import functions as F

    large = raw.where(~F.col("deleted") & (F.col("amount") > 500) & ~F.isnan("amount")).count()
    assert sum(m["large_payments"] for m in metrics) == large


@pytest.mark.parametrize("name", ["stream_account_balances", "upsert_payment_table", "stream_payments_by_lastname"])
def test_replayed_micro_batch_changes_nothing(spark, split_base, tmp_path, name):
    """Forget the commit of the last micro-batch, so the restarted stream runs it again."""
    stream_job, batch_job = CASES[name]
    work = str(tmp_path / "w")
    stream_job(spark, split_base, files_per_trigger=1, work=work)
    commits = tmp_path / "w" / "checkpoint" / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    (commits / str(last)).unlink()
    checksum = commits / f".{last}.crc"
    if checksum.exists():
        checksum.unlink()
    got = spark_rows(stream_job(spark, split_base, files_per_trigger=1, work=work))
    problems = compare(got, spark_rows(batch_job(spark, split_base)))
    assert not problems, "\n".join(problems)
