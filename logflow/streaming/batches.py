"""What each micro-batch of a load did: rows, failed messages and time.

``start_recorded_load`` writes a record with every batch, exactly once.
``store_batch_metrics`` keeps the counts that any load reports as observed
metrics, for queries whose sink commits by itself.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from logflow.operators.decode import error_metrics, format_log_rows
from logflow.schema import LOG_COLUMNS, LOG_ROW
from logflow.sinks import fs
from logflow.sinks.tables import ensure_table
from logflow.sources.tables import spread_over_cores
from logflow.streaming.queries import DECODE_METRICS, FLUSH_TRIGGER

BATCH_RECORD = "batch BIGINT, day DATE, rows BIGINT, error_rows BIGINT, wall_s DOUBLE"
BATCH_METRICS = "query STRING, batch BIGINT, messages BIGINT, parse_errors BIGINT, shape_errors BIGINT"


def _record(spark: SparkSession, path: str, values: dict) -> None:
    if not fs.exists(spark, path):
        fs.write_new_text(spark, path, json.dumps(values))


def start_recorded_load(messages: DataFrame, table: str, records: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Stream decoded messages into ``table`` and a record of each batch into ``records``.

    A batch has a folder of its own in the table and a file among the records.
    One that is repeated after a stop replaces its folder and keeps its record,
    if it had got so far. ``day`` is the first day on which the batch's messages were
    published, ``wall_s`` the seconds until its rows were written.
    """
    spark = messages.sparkSession
    ensure_table(spark, table, LOG_ROW)

    def load(batch: DataFrame, number: int) -> None:
        begin, outcomes, times = time.monotonic(), Observation(), Observation()
        # One large file makes up a batch at times, and decoding takes longer than dealing out its rows.
        timed = spread_over_cores(batch).observe(times, F.min("publish_time").cast("string").alias("first"))
        rows = error_metrics(format_log_rows(timed), outcomes)
        rows.select(*LOG_COLUMNS).write.mode("overwrite").parquet(f"{table}/batch={number}")
        counts = outcomes.get
        if counts["messages"]:
            _record(spark, f"{records}/{number}.json", {
                "batch": number, "day": times.get["first"][:10], "rows": counts["messages"],
                "error_rows": counts["parse_errors"] + counts["shape_errors"], "wall_s": time.monotonic() - begin})

    return (messages.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or FLUSH_TRIGGER)).start())


def read_records(spark: SparkSession, records: str, schema: str = BATCH_RECORD) -> DataFrame:
    return spark.read.schema(schema).json(records)


class _MetricsWriter(StreamingQueryListener):
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        counts = progress.observedMetrics.get(DECODE_METRICS)
        if counts and counts["messages"]:
            _record(self.spark, f"{self.folder}/{progress.id}-{progress.batchId}.json",
                    {"query": str(progress.id), "batch": progress.batchId, **counts.asDict()})

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def store_batch_metrics(spark: SparkSession, folder: str) -> StreamingQueryListener:
    """Write the decode outcomes of every load's batches to ``folder``, from now on.

    ``spark.streams.removeListener`` with the returned listener ends it.
    """
    listener = _MetricsWriter(spark, folder)
    spark.streams.addListener(listener)
    return listener
