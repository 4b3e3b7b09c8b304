"""The secret scan on held-out findings. Every secret is random and made up for the test."""

import os
import re

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tidemark.llm import secrets
from tidemark.llm.secret_findings import labelled, score_held_out
from tidemark.llm.secrets import SecretForest, find_secrets, redact_secrets, train_forest


@pytest.fixture(scope="module")
def dictionary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def findings(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/secret_findings.parquet")


@pytest.fixture(scope="module")
def forest(spark, findings, dictionary_path):
    return train_forest(labelled(findings), dictionary_path, trees=20)


def test_held_out_precision_and_recall(findings, dictionary_path):
    told = []
    scores = score_held_out(findings, dictionary_path, report=told.append)
    precision, recall = map(float, re.findall(r"0\.\d+|1\.0+", told[0]))
    assert precision >= 0.9 and recall >= 0.9
    assert scores.count() == findings.count() and scores.where("score IS NULL OR NOT score BETWEEN 0 AND 1").isEmpty()


def test_own_labels_never_count(spark, dictionary_path):
    rows = [(i, i % 6, "password = " if i % 2 else "commit ", f"a{i}b7c{i}", None, bool(i % 2)) for i in range(60)]
    table = spark.createDataFrame(rows + [(60, 6, None, "", None, None)],
                                  "finding_id long, document_id long, before string, found string, after string, is_secret boolean")
    turned = table.withColumn("is_secret", F.when(F.col("document_id") == 3, ~F.col("is_secret")).otherwise(F.col("is_secret")))
    first, second = ({r.finding_id: r.score for r in score_held_out(t, dictionary_path, trees=3).collect()} for t in (table, turned))
    assert len(first) == 61 and all(first[i] == second[i] for i in range(3, 60, 6))
    unlabelled = score_held_out(table.withColumn("is_secret", F.lit(None).cast("boolean")), dictionary_path)
    assert unlabelled.count() == 61 and score_held_out(table.limit(0), dictionary_path).isEmpty()


def test_scores_in_a_session_that_has_observed_a_query(spark, dictionary_path):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    rows = [(i, i, "password = " if i % 2 else "commit ", f"a{i}b7c{i}", None, bool(i % 2)) for i in range(40)]
    table = spark.createDataFrame(rows, "finding_id long, document_id long, before string, found string, after string, is_secret boolean")
    assert score_held_out(table, dictionary_path, trees=3).count() == 40


def test_findings_are_described_once_for_all_forests(spark, dictionary_path, monkeypatch):
    calls, plain = [], secrets.described_findings
    monkeypatch.setattr(secrets, "described_findings", lambda *given: calls.append(1) or plain(*given))
    rows = [(i, i, "password = " if i % 2 else "commit ", f"a{i}b7c{i}", None, bool(i % 2)) for i in range(40)]
    table = spark.createDataFrame(rows, "finding_id long, document_id long, before string, found string, after string, is_secret boolean")
    assert score_held_out(table, dictionary_path, trees=3).count() == 40 and len(calls) == 1


def test_redaction_keeps_the_rest(spark, forest, dictionary_path, tmp_path):
    forest.save(spark, str(tmp_path / "model"))
    model = SecretForest.load(spark, str(tmp_path / "model"), dictionary_path)
    value = "9b8c45435718dcc700c184a7e303cdc64c6a8f7f"
    texts = [f'the token = "{value}" and more', "card 4952935900253052 stays", f'commit {value}', None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in redact_secrets(table, model).orderBy("doc_id").collect()] == [
        'the token = "[secret]" and more', *texts[1:]]
    assert [(r.doc_id, r.start, r.length) for r in find_secrets(table, model).collect()] == [(0, 13, 40)]
