"""Corpus jobs over the stored tables of a folder: each reads its whole table and runs one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.collocations import collocations
from tidemark.llm.html_text import extract_main_text
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality_rules import quality_verdicts
from tidemark.llm.secret_findings import labelled, score_held_out
from tidemark.llm.secrets import SecretForest, described_once, find_secrets, train_forest
from tidemark.llm.sentence_pieces import encode_documents
from tidemark.llm.tokens import end_and_width
from tidemark.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tidemark.llm.training_order import token_ids, write_training_order
from tidemark.session import fresh_dir


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def grouped_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, base_dir, "documents"), size=4, percent=80)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def ordered_training_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token ids, each ended by the end-of-text id, written as shards in a keyed random order."""
    path, out = tokenizer_file("byte_bpe_50k.json"), fresh_dir(spark, "training-order")
    end, width = end_and_width(path)
    token_ids(read_table(spark, base_dir, "documents"), path, end, width).write.option(
        "parquet.compression.codec.zstd.level", "6").parquet(f"{out}/ids", compression="zstd")
    return write_training_order(spark.read.parquet(f"{out}/ids"), f"{out}/shards", key="epoch-0", width=width,
                                pad=end.to_bytes(width, "little"))


def in_fold(doc_id: str, fold: int = 2, folds: int = 4):
    """Whether a document is held out of training: by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model learned from the labels outside the held-out fold."""
    labels = labels.filter(~in_fold("doc_id")).filter("toxic is not null")
    prior = labels.agg(F.avg("toxic")).first()[0]
    return train_toxicity(documents.filter(~in_fold("doc_id")), labels.filter("toxic = 1"), prior or 0.05)


def scored_documents(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, held-out ones included."""
    documents = read_table(spark, base_dir, "documents")
    model = toxicity_model(documents, read_table(spark, base_dir, "labels"))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", in_fold("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector id, among all others."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))


def secret_forest(spark: SparkSession, base_dir: str) -> SecretForest:
    """A forest trained on all labelled findings."""
    return train_forest(labelled(read_table(spark, base_dir, "secret_findings")), tokenizer_file("byte_bpe_50k.json"))


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the documents hold secrets."""
    return find_secrets(read_table(spark, base_dir, "documents"), secret_forest(spark, base_dir), path="source")


def scored_findings(spark: SparkSession, base_dir: str, *, out: str | None = None) -> DataFrame:
    """Held-out scores of all findings; the model for the secret scan, trained on all labels, is stored in ``out``."""
    path = tokenizer_file("byte_bpe_50k.json")
    with described_once(read_table(spark, base_dir, "secret_findings"), path) as findings:
        train_forest(labelled(findings), path).save(spark, out or fresh_dir(spark, "secret-forest"))
        return score_held_out(findings, path)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as ids of a SentencePiece model, decoded again as a check."""
    return encode_documents(read_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words that belong together most, per language."""
    return collocations(read_table(spark, base_dir, "documents"))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule statistics of every document and whether it is good enough to keep."""
    return quality_verdicts(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
