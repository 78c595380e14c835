"""From raw documents to token ids: filters, deduplication and encoding in order.

Each stage takes the documents that the one before it kept, as a table read
back from Parquet. All but the last return the columns of ``documents``.
``run`` chains the stages over the documents of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm import bpe, decontaminate, line_dedup, near_dedup, toxicity
from logflow.llm.jobs import WORD_VOCABULARY, toxicity_model, vocabulary_path
from logflow.llm.texts import read_corpus
from logflow.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. The labels of ``sf_dir`` train the model."""
    toxic = (toxicity.score_toxicity(docs, toxicity_model(spark, sf_dir)).where("score >= 0.5")
             .select("doc_id").distinct())
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id has as well; documents stay."""
    result = line_dedup.drop_shared_lines(docs, carry=tuple(docs.columns))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return result.select([changed.get(name, F.col("carried")[name]).alias(name) for name in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = (near_dedup.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark in ``sf_dir``."""
    leaks = decontaminate.find_benchmark_passages(docs, read_corpus(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(leaks.distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, tokens): the token ids of every remaining text."""
    return bpe.encode_texts(docs, vocabulary_path(WORD_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the last stage's rows."""
    folder = scratch_dir(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
