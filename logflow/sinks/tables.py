"""Log tables: creation with a fixed schema, appends, shards, backfills.

A dataset is a folder; a table is a Parquet folder inside it. A table keeps
its declared schema in ``_schema.json`` (Spark readers skip files starting
with ``_``), so a job can check the schema before anything is written, even
while the table is still empty.

Streaming appends go through Spark's file sink: every micro-batch commits
through the query checkpoint and the sink's ``_spark_metadata`` log, so a
restart neither loses nor repeats rows, and readers of the folder see only
committed files. Shards of a table family are partitions ``shard=<name>`` of
one folder; a shard appears when the first row for it is committed.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logflow.schema import LOG_ROW, SHARDED_LOG_ROW
from logflow.sinks import fs

SCHEMA_FILE = "_schema.json"
EXPIRED_FOLDER = "_expired"  # one file per expiry, named by its cut-off date
UNDATED_SUFFIX = "undated"
DEFAULT_PATTERN = "yyyyMMdd"


class SchemaMismatch(RuntimeError):
    """An existing table's schema differs from the one the job writes."""


def table_path(root: str, dataset: str, table: str) -> str:
    return f"{root.rstrip('/')}/{dataset}/{table}"


def _comparable(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def ensure_table(spark: SparkSession, path: str, schema: T.StructType = LOG_ROW,
                 partition_cols: tuple[str, ...] = ()) -> None:
    """Create the table with ``schema`` when absent; refuse one that differs.

    Partition columns are part of the declared schema. An existing table is
    never changed.
    """
    declared = {"fields": _comparable(schema), "partition_cols": list(partition_cols)}
    marker = f"{path.rstrip('/')}/{SCHEMA_FILE}"
    if fs.exists(spark, marker):
        found = json.loads(fs.read_text(spark, marker))
        found = {"fields": [tuple(x) for x in found["fields"]],
                 "partition_cols": found["partition_cols"]}
        if found != declared:
            raise SchemaMismatch(f"table {path} has schema {found}, job writes {declared}")
        return
    if fs.exists(spark, path) and fs.list_dirs(spark, path) + _data_files(spark, path):
        existing = spark.read.parquet(path).schema
        if _comparable(existing) != declared["fields"]:
            raise SchemaMismatch(f"table {path} has schema {existing.simpleString()}")
        return
    fs.write_new_text(spark, marker, json.dumps(declared))


def _data_files(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    filesystem = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in filesystem.listStatus(p)
            if s.isFile() and not s.getPath().getName().startswith(("_", "."))]


def read_table(spark: SparkSession, path: str, schema: T.StructType = LOG_ROW) -> DataFrame:
    """Read a log table (committed files only) with its declared schema."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def validate_suffix_pattern(spark: SparkSession, pattern: str) -> str:
    """Check at start-up that ``pattern`` formats dates into a table-name suffix.

    Spark rejects some legacy patterns (week-based ones, for instance); the
    result must also be usable in a table name.
    """
    probe = datetime(2024, 1, 5, 7, 8, 9, tzinfo=timezone.utc)
    try:
        text = spark.range(1).select(
            F.date_format(F.lit(probe), pattern).alias("s")).first()["s"]
    except Exception as exc:
        raise ValueError(f"unsupported table suffix pattern {pattern!r}: {exc}") from exc
    if not text or not re.fullmatch(r"[A-Za-z0-9_]+", text):
        raise ValueError(f"table suffix pattern {pattern!r} gives {text!r}, not a name suffix")
    return pattern


def shard_name(clock: Column, prefix: str = "daily", pattern: str = DEFAULT_PATTERN) -> Column:
    """``<prefix>_<clock formatted with pattern>``; ``<prefix>_undated`` for NULL."""
    suffix = F.coalesce(F.date_format(clock, pattern), F.lit(UNDATED_SUFFIX))
    return F.concat(F.lit(prefix + "_"), suffix)


def with_shard(df: DataFrame, clock: Column, prefix: str = "daily",
               pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return df.withColumn("shard", shard_name(clock, prefix, pattern))


def with_day_window(df: DataFrame, clock: Column) -> DataFrame:
    """Attach the calendar day (UTC) of ``clock`` as window_start / window_end."""
    start = F.date_trunc("day", clock)
    return df.withColumns({"window_start": start,
                           "window_end": start + F.expr("INTERVAL 1 DAY")})


def append_batch(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ()) -> None:
    """Append a batch frame to a table folder."""
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def overwrite_shards(df: DataFrame, path: str) -> None:
    """Replace every shard present in ``df`` whole; leave other shards alone.

    Dynamic partition overwrite stages the new files and swaps in each
    touched shard folder, so running the same backfill twice gives the same
    table as running it once.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("shard")
     .parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """All shard rows of a family with their shard name, expired shards left out."""
    rows = read_table(spark, path, SHARDED_LOG_ROW)
    cutoffs = fs.list_files(spark, f"{path.rstrip('/')}/{EXPIRED_FOLDER}")
    if cutoffs:
        day = F.regexp_extract("shard", r"_(\d{8})\d*$", 1)
        rows = rows.where((day == "") | (day >= max(cutoffs)))
    return rows


def shard_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_shards(spark, path).groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))
