"""From raw documents to packed training sequences, stage by stage.

Each stage takes all rows that the stage before it kept and is written as
Parquet before the next one reads it, so a lost executor repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.queries import read_table, secret_forest, tokenizer_file, toxicity_model
from tidemark.llm.secrets import redact_secrets
from tidemark.llm.toxicity import score_toxicity
from tidemark.session import fresh_dir

TOXIC = 0.3     # documents that score as much are dropped


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below the toxicity threshold."""
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).filter(f"toxicity < {TOXIC}").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates; rows are told apart by a key of their own, as ids may repeat."""
    out = fresh_dir(spark, "keyed-documents")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(out)      # stored, so that keys stay
    keyed = spark.read.parquet(out)
    copies = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")).filter("not kept")
    return keyed.join(copies.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with their secrets replaced by a mark."""
    return redact_secrets(docs, secret_forest(spark, sf_dir), path="source").selectExpr(
        *[("COALESCE(CAST(LENGTH(text) AS BIGINT), n_chars)" if name == "n_chars" else f"`{name}`") + f" AS `{name}`" for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("secrets", mask_secrets),
          ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packing."""
    docs, out = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
