"""Shared plumbing for the ready-to-run jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logflow.session import configure_session, scratch_dir
from logflow.sinks import fs
from logflow.sources.streams import read_table_stream
from logflow.sources.tables import read_table, table_path

RUN_TO_END = {"availableNow": True}


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    configure_session(spark)
    return [read_table(spark, data_dir, name) for name in names]


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of ``data_dir``, one file or a folder of files, as an unbounded input."""
    path = table_path(data_dir, name)
    if fs.is_folder(spark, path):
        return read_table_stream(spark, path, name)
    return read_table_stream(spark, data_dir, name, glob=f"{name}.parquet")


def job_root(spark: SparkSession, name: str, root: str | None) -> str:
    """Where a writing job keeps its tables and checkpoints.

    Callers pass a shared ``root``; without one, a fresh folder below the
    session's checkpoint folder is used.
    """
    configure_session(spark)
    return root.rstrip("/") if root else scratch_dir(spark, name)
