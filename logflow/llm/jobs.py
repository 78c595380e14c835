"""The operators applied to the corpus tables of a data folder.

Every job takes ``(spark, data_dir)``, reads whole tables and returns one row
per document or page, or one per finding where it searches. Vocabulary files
come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm import (bpe, decontaminate, html_text, language_model, line_dedup, near_dedup, quality,
                         span_dedup, token_counts, toxicity)
from logflow.llm.texts import labelled_sample, read_corpus

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

# Documents whose id hashes to 0 are held out: no model learns from them.
FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id, folds=FOLDS):
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document encoded and decoded again."""
    return bpe.round_trip_digests(read_corpus(spark, data_dir, "documents"), vocabulary_path(WORD_VOCABULARY))


def toxicity_model(spark: SparkSession, data_dir: str) -> dict | None:
    """The toxicity model learnt from the labelled documents that are not held out."""
    labels = read_corpus(spark, data_dir, "labels").where(_fold(F.col("doc_id")) != 0)
    return toxicity.fit(labelled_sample(read_corpus(spark, data_dir, "documents"), labels))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, with a verdict at one half."""
    scores = toxicity.score_toxicity(read_corpus(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scores.select("doc_id", (_fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "hits")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontaminate.find_benchmark_passages(read_corpus(spark, data_dir, "documents"),
                                                 read_corpus(spark, data_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones hold."""
    return span_dedup.cut_repeated_passages(read_corpus(spark, data_dir, "documents"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of every document after shared lines are gone."""
    return line_dedup.drop_shared_lines(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is worth keeping."""
    docs = read_corpus(spark, data_dir, "documents")
    learnt = _fold(F.col("doc_id")) != 0
    model = quality.learn(docs.where(learnt), read_corpus(spark, data_dir, "labels").where(learnt))
    return quality.judge_quality(docs, model)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.extract_main_text(read_corpus(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context window."""
    return token_counts.count_tokens(read_corpus(spark, data_dir, "documents"), vocabulary_path(BYTE_VOCABULARY)
                                     ).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one to keep."""
    groups = near_dedup.near_duplicates(read_corpus(spark, data_dir, "documents"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability by word frequency alone and by the language model."""
    scores = language_model.score_texts(read_corpus(spark, data_dir, "documents"),
                                        _fold(F.col("doc_id"), LANGUAGE_MODEL_FOLDS) != 0)
    return scores.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
