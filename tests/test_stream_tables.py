"""Keyed stream tables: merged runs, looked-up buckets and writes that a crash cuts off."""

import glob
import shutil

import pytest

import tidemark.streaming.tables as tables
from tidemark.streaming.jobs import latest_rows
from tidemark.streaming.tables import KeyedTable, runs_of

SCHEMA = "id string, value long, deleted boolean, partition_id int, log_offset bigint"


def _rows(spark, batch_id, keys):
    return spark.createDataFrame([(f"k{k}", batch_id, False, 0, batch_id) for k in keys], SCHEMA)


def _stored(table, spark):
    return {r.id: r.value for r in table.current(spark).collect()}


def test_runs_cover_every_micro_batch_once():
    for end in range(1, 700):
        runs, at = runs_of(0, end), 0
        for level, last in runs:
            assert last == at + tables.MERGED_RUNS**level - 1
            at = last + 1
        assert at == end and len(runs) <= 7 * 4


def test_merged_runs_hold_the_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGED_RUNS", 3)
    table, expected = latest_rows(str(tmp_path), SCHEMA, "id"), {}
    for batch_id in range(11):
        keys = {batch_id % 4, batch_id % 3 + 5}
        table.add(_rows(spark, batch_id, keys), batch_id)
        expected |= {f"k{k}": batch_id for k in keys}
        assert _stored(table, spark) == expected
    assert len(glob.glob(f"{tmp_path}/level=*/last=*")) < 11        # merged runs are removed


def test_a_job_stopped_while_it_merges_loses_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGED_RUNS", 2)
    table = latest_rows(str(tmp_path), SCHEMA, "id")
    for batch_id in range(3):
        table.add(_rows(spark, batch_id, [batch_id]), batch_id)
    write = KeyedTable._write

    def cut_off(self, rows, level, last):
        write(self, rows, level, last)
        if level == 2:
            shutil.rmtree(glob.glob(f"{tmp_path}/level=2/last=3/buckets=1")[0])
            raise OSError("stopped")

    monkeypatch.setattr(KeyedTable, "_write", cut_off)
    with pytest.raises(OSError):
        table.add(_rows(spark, 3, [3]), 3)
    monkeypatch.setattr(KeyedTable, "_write", write)
    assert _stored(latest_rows(str(tmp_path), SCHEMA, "id"), spark) == {"k0": 0, "k1": 1, "k2": 2}
    restarted = latest_rows(str(tmp_path), SCHEMA, "id")
    restarted.add(_rows(spark, 3, [3]), 3)
    assert _stored(restarted, spark) == {"k0": 0, "k1": 1, "k2": 2, "k3": 3}


def test_a_lookup_reads_only_the_buckets_of_its_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BUCKET_ROWS", 100)
    table = latest_rows(str(tmp_path), SCHEMA, "id")
    table.add(_rows(spark, 0, range(3000)), 0)
    wanted = spark.createDataFrame([("k7",), ("missing",)], "id string")
    read = table._read(spark, [(0, 0)], wanted)
    assert [r.value for r in table.find(wanted, 1).collect()] == [0]
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "bucket#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert len(glob.glob(f"{tmp_path}/level=0/last=0/buckets=32/bucket=*")) == 32
