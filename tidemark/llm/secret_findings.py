"""How well the secret scan tells secrets from look-alikes, measured on documents it did not learn from."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.secrets import described_once, fit_findings, with_features
from tidemark.session import fresh_dir, remove_folder

FOLDS = 4


def labelled(findings: DataFrame) -> DataFrame:
    """The reviewed findings, with ``secret`` as 0 or 1."""
    return findings.where("is_secret IS NOT NULL").withColumn("secret", F.col("is_secret").cast("double"))


def without_summary(model, path: str):
    """A trained forest without its training summary, by way of the new folder ``path``.

    The summary refers to the session. Tasks that get the forest would get the
    session too, and one that has observed a query can't be sent.
    """
    model.save(path)
    try:
        return type(model).load(path)
    finally:
        remove_folder(SparkSession.active(), path)


def score_held_out(findings: DataFrame, dictionary_path: str, least: float = 0.5, trees: int = 40,
                   report: Callable[[str], None] = logging.getLogger(__name__).info) -> DataFrame:
    """Per finding, labelled or not, a score from labels of other documents only.

    ``findings`` hold ``finding_id``, ``document_id``, ``before``, ``found``,
    ``after`` and the label ``is_secret``. Documents are dealt into four folds
    by their id, and each fold is scored by a forest trained on the others.
    Repeated findings are scored each; nulls count as empty texts. If the other
    folds hold no labels of both kinds, the score is 0.5. ``report`` gets the
    precision and recall over all labelled findings.
    """
    with described_once(findings, dictionary_path) as described:
        return _score_folds(described, least, trees, report)


def _score_folds(findings: DataFrame, least: float, trees: int, report: Callable[[str], None]) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    spark, out = findings.sparkSession, fresh_dir(findings.sparkSession, "secret-findings")
    fold = F.pmod(F.xxhash64("document_id"), F.lit(FOLDS))
    for held_out in range(FOLDS):
        telling, model = fit_findings(labelled(findings.where(fold != held_out)), trees)
        own = findings.where(fold == held_out)
        if model is None:
            scored = own.withColumn("score", F.lit(0.5))
        else:
            model = without_summary(model, fresh_dir(spark, "held-out-forest"))
            scored = model.transform(with_features(own, telling)).withColumn(
                "score", vector_to_array("probability")[1])
        scored.select("finding_id", "is_secret", "score", (F.col("score") >= least).alias("predicted")).write.mode(
            "append").parquet(out)
    scores = spark.read.parquet(out)
    right, predicted, secrets = scores.where("is_secret IS NOT NULL").agg(
        F.count_if(F.col("is_secret") & F.col("predicted")), F.count_if("predicted"), F.count_if("is_secret")).first()
    report(f"precision {right / max(1, predicted):.3f}, recall {right / max(1, secrets):.3f} of {secrets} secrets")
    return scores
