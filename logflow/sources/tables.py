"""Batch readers for the four landing tables.

Tables are Parquet and read with their fixed schema, never inferred, so a
reader neither scans footers for types nor changes behaviour when a file's
physical types drift. Column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.schema import TABLE_SCHEMAS
from logflow.session import configure_session


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables that grow with the data. A scan of fewer files than the cluster has
# cores is spread over the cores before the CPU-heavy parsing; a scan of many
# files keeps all cores busy and is left alone.
GROWING_TABLES = ("messages", "log_lines")


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Deal the rows of a frame that reads fewer files than there are cores to all cores.

    Files count, not splits: a file is split by its bytes, but all rows of a
    row group go to one of its splits, and a large file may hold a single one.
    Rows are dealt by a hash of the first two columns, which tell them apart in
    every growing table; dealing them in turn would sort them all first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, F.xxhash64(*df.columns[:2])) if len(df.inputFiles()) < cores else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its fixed schema."""
    configure_session(spark)
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return spread_over_cores(df) if name in GROWING_TABLES else df
