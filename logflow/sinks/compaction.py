"""Rewrite shards written in many small batches into a few large files.

Rows per shard are counted first (one small row per shard), giving each
shard a file count that keeps files near ``rows_per_file``. Rows are then
spread over ``(shard, file)`` groups by a hash of the row, so a large shard is
written by many tasks in parallel rather than by one. The new files of every
shard are staged and each shard folder is moved into place whole, so a
reader of the compacted table sees a shard's complete file set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators.joins import broadcast_if_small
from logflow.schema import LOG_COLUMNS
from logflow.sinks.tables import overwrite_shards, read_shards

ROWS_PER_FILE = 2_000_000
# A family holds one shard per day or hour: a few hundred thousand at most.
MAX_SHARDS_BROADCAST = 1_000_000


def compaction_plan(rows: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Per shard: how many files it is rewritten into."""
    return (rows.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))
            .select("shard", F.greatest(F.lit(1), F.ceil(F.col("rows") / F.lit(rows_per_file)))
                    .cast("int").alias("files")))


def compacted_rows(rows: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    plan = compaction_plan(rows, rows_per_file)
    files = plan.agg(F.sum("files")).first()[0] or 1
    spread = rows.join(broadcast_if_small(plan, MAX_SHARDS_BROADCAST), "shard").withColumn(
        "_file", F.pmod(F.xxhash64(*LOG_COLUMNS), F.col("files")))
    return (spread.repartition(files, "shard", "_file")
            .select(*LOG_COLUMNS, "shard"))


def compact_shards(spark: SparkSession, source: str, target: str,
                   rows_per_file: int = ROWS_PER_FILE) -> None:
    """Compact every shard of the family at ``source`` into ``target``."""
    overwrite_shards(compacted_rows(read_shards(spark, source), rows_per_file), target)
