"""Upsert decoded messages into a table keyed by msg_id.

The table is partitioned by msg_id range (``id_range = msg_id div width``).
Topic ids grow over time and redeliveries repeat recent ids, so a batch only
touches the few ranges its ids fall in. For those ranges the merged content
is: existing rows whose msg_id is not in the batch, plus the batch's rows,
one per msg_id. The result is materialised in the checkpoint folder before
the touched ranges are replaced, because the job reads the partitions it
rewrites. Merging the same batch again, or the input in any split, leaves
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logflow.operators.decode import format_log_rows
from logflow.operators.messages import unique_by_msg_id
from logflow.session import checkpoint_root
from logflow.sinks import fs

ID_RANGE_WIDTH = 1 << 24
# A range is written by so many tasks at most, each with ids next to each other.
FILES_PER_RANGE = 8
MOST_NAMED_RANGES = 1000

MERGED_ROW = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("time_stamp", T.TimestampType()),
    T.StructField("time_original", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("ident", T.StringType()),
    T.StructField("environment", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("id_range", T.LongType()),
])


def _with_range(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn("id_range", F.floor(F.col("msg_id") / F.lit(width)).cast("long"))


def merge_by_msg_id(spark: SparkSession, messages: DataFrame, table: str,
                    width: int = ID_RANGE_WIDTH) -> None:
    """Merge one batch of messages into ``table``."""
    # Ids come from the raw messages, so nothing is decoded for them.
    replace_rows(spark, unique_by_msg_id(format_log_rows(messages)), messages.select("msg_id"), table, width)


def replace_rows(spark: SparkSession, rows: DataFrame, ids: DataFrame, table: str,
                 width: int = ID_RANGE_WIDTH) -> None:
    """Put ``rows``, one per msg_id of ``ids``, in place of the table's rows with those ids.

    Only the id ranges that hold one of ``ids`` are read and written.
    """
    checkpoint_root(spark)
    merged = _with_range(rows, width).select(*MERGED_ROW.fieldNames())
    replaces = fs.exists(spark, table)
    if replaces:
        ids = _with_range(ids, width)
        old = touched_rows(spark.read.schema(MERGED_ROW).parquet(table), ids)
        merged = old.join(ids.select("msg_id"), "msg_id", "left_anti").unionByName(merged)
    part = F.floor(F.col("msg_id") / F.lit(width / FILES_PER_RANGE))
    merged = merged.select(*MERGED_ROW.fieldNames()).repartition("id_range", part)
    if replaces:  # the job reads the folders that it rewrites
        merged = merged.checkpoint()
    (merged.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("id_range")
     .parquet(table))


def touched_rows(table: DataFrame, ids: DataFrame) -> DataFrame:
    """The table's rows in the id ranges of ``ids``.

    The ranges are named in the filter, so that no other folder is opened. More
    than ``MOST_NAMED_RANGES`` are most of a table, which is then read whole.
    """
    touched = ids.select("id_range").distinct()
    named = [row.id_range for row in touched.limit(MOST_NAMED_RANGES + 1).collect()]
    if len(named) <= MOST_NAMED_RANGES:
        return table.where(F.col("id_range").isin(named))
    return table.join(touched, "id_range", "left_semi")


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The merged rows, without the partition column."""
    return spark.read.schema(MERGED_ROW).parquet(table).drop("id_range")
