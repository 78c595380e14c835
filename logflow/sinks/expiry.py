"""Drop shards older than a retention period.

Dropping records a cut-off date beside the shards. Readers skip every shard
dated before the latest one, so its files are never opened again, kept files
stay as they are, and running loads carry on with their checkpoints. Rows that
arrive later for a dropped day stay dropped with it. The files themselves are
left to the store's own retention rules.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from logflow.sinks import fs
from logflow.sinks.tables import EXPIRED_FOLDER


def expire_shards(spark: SparkSession, table: str, cutoff: date) -> None:
    """Keep shards dated on or after ``cutoff`` (and undated ones); drop the rest."""
    marker = f"{table.rstrip('/')}/{EXPIRED_FOLDER}/{cutoff:%Y%m%d}"
    if not fs.exists(spark, marker):
        fs.write_new_text(spark, marker, "")
