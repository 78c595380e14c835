"""Long-running queries: load the topic, archive it, ship landed files.

Each query keeps its own checkpoint folder. The file source records consumed
files there and the file sink commits each micro-batch through it, so a
stopped query resumes where it left off and writes every row exactly once.
``trigger`` defaults to a 10-second processing-time trigger (the agent's flush
interval); pass ``{"availableNow": True}`` to drain what is there and stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logflow.operators.decode import error_metrics, format_log_rows
from logflow.schema import LOG_COLUMNS, LOG_ROW, SHARDED_LOG_ROW
from logflow.sinks.tables import ensure_table, validate_suffix_pattern, with_shard

FLUSH_TRIGGER = {"processingTime": "10 seconds"}
DECODE_METRICS = "decode_outcomes"


def _start(df: DataFrame, fmt: str, path: str, checkpoint: str, trigger: dict | None,
           partition_cols: tuple[str, ...] = (), name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format(fmt)
              .option("path", path)
              .option("checkpointLocation", checkpoint)
              .outputMode("append")
              .trigger(**(trigger or FLUSH_TRIGGER)))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def load_rows(messages: DataFrame, split_tables: bool, clock: Column | None = None,
              prefix: str = "daily", pattern: str = "yyyyMMdd") -> DataFrame:
    """Log rows to append, with per-batch decode outcome metrics attached.

    With ``split_tables`` each row also gets ``shard``: ``<prefix>_<suffix>``
    from ``clock`` (default: the message's publish_time, the receipt time).
    """
    decoded = error_metrics(format_log_rows(messages), DECODE_METRICS)
    if not split_tables:
        return decoded.select(*LOG_COLUMNS)
    clock = F.col("publish_time") if clock is None else clock
    return with_shard(decoded, clock, prefix, pattern).select(*LOG_COLUMNS, "shard")


def start_load(spark: SparkSession, messages: DataFrame, table: str, checkpoint: str,
               split_tables: bool = False, clock: Column | None = None, prefix: str = "daily",
               pattern: str = "yyyyMMdd", trigger: dict | None = None) -> StreamingQuery:
    """Stream decoded messages into a log table or a family of shard tables.

    The table is created with the fixed schema when absent and refused when
    its schema differs, before the query starts. The decode outcome counts
    of each batch are reported as observed metrics ``decode_outcomes``.
    """
    if split_tables:
        validate_suffix_pattern(spark, pattern)
        ensure_table(spark, table, SHARDED_LOG_ROW, ("shard",))
        rows = load_rows(messages, True, clock, prefix, pattern)
        return _start(rows, "parquet", table, checkpoint, trigger, ("shard",))
    ensure_table(spark, table, LOG_ROW)
    return _start(load_rows(messages, False), "parquet", table, checkpoint, trigger)


def start_archive(messages: DataFrame, archive: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Stream raw payloads, unparsed, into text files under ``archive``.

    NULL payloads write nothing; everything else is written byte for byte.
    """
    payloads = messages.where(F.col("value").isNotNull()).select("value")
    return _start(payloads, "text", archive, checkpoint, trigger)


def start_parquet(df: DataFrame, path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Stream any frame into a Parquet folder (a message folder, a quarantine)."""
    return _start(df, "parquet", path, checkpoint, trigger)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an availableNow query to drain its input; raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
