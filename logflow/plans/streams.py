"""Continuous versions of the reports, fed by the topic stream.

Each job offers the ``messages`` table of a data folder as a topic stream,
runs its query with an ``availableNow`` trigger (the same query runs forever
with the default 10-second trigger) and returns the final result.

Redeliveries are dropped by msg_id, however late a first copy or its repeat
arrives. The ids seen are kept in the checkpoint by a state store that works
from local disk, not memory. Aggregations keep their state in the checkpoint and have
no watermark of their own, so a message published days after its event still
counts in its event day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.text import host_key
from logflow.operators.decode import STATUS_OK, decode_messages
from logflow.operators.records import join_inventory_as_of
from logflow.plans.common import RUN_TO_END, job_root, table_stream, tables
from logflow.schema import MESSAGES
from logflow.streaming.queries import run_to_end, start_parquet
from logflow.streaming.state import read_results, start_updates


def dedup_stream(messages: DataFrame) -> DataFrame:
    """Emit each msg_id the first time it is seen."""
    return messages.dropDuplicates(["msg_id"])


def decoded_stream(messages: DataFrame) -> DataFrame:
    """Ok decoded rows of a message stream with host_key, redeliveries dropped."""
    decoded = decode_messages(dedup_stream(messages), keep=["msg_id", "publish_time", "sender"])
    return decoded.where(F.col("status") == STATUS_OK).withColumn("host_key", host_key(F.col("host")))


def stream_host_day_volume(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Messages and distinct idents per host and event day, kept up to date."""
    base = job_root(spark, "stream_host_day_volume", root)
    rows = decoded_stream(table_stream(spark, data_dir, "messages")).where(
        F.col("host_key").isNotNull() & F.col("time_stamp").isNotNull())
    counts = (rows.groupBy("host_key", F.to_date("time_stamp").alias("day"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.collect_set("ident").alias("_idents"))
              .select("host_key", "day", "messages", F.size("_idents").cast("long").alias("idents")))
    run_to_end(start_updates(counts, f"{base}/volume", ["host_key", "day"], f"{base}/_checkpoint", RUN_TO_END))
    return read_results(spark, f"{base}/volume", "host_key STRING, day DATE, messages BIGINT, idents BIGINT")


def stream_error_counts_per_minute(spark: SparkSession, data_dir: str,
                                   root: str | None = None) -> DataFrame:
    """Messages per publish minute and decode outcome, repeats included."""
    base = job_root(spark, "stream_error_counts_per_minute", root)
    decoded = decode_messages(table_stream(spark, data_dir, "messages"), keep=["publish_time"])
    counts = (decoded.groupBy(F.window("publish_time", "1 minute").alias("w"), "status")
              .agg(F.count(F.lit(1)).alias("messages"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "status", "messages"))
    run_to_end(start_updates(counts, f"{base}/errors", ["window_start", "window_end", "status"],
                             f"{base}/_checkpoint", RUN_TO_END))
    return read_results(
        spark, f"{base}/errors", "window_start TIMESTAMP, window_end TIMESTAMP, status STRING, messages BIGINT")


def stream_dedup_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each msg_id emitted once, the first time it is seen."""
    base = job_root(spark, "stream_dedup_messages", root)
    out = f"{base}/unique"
    query = start_parquet(dedup_stream(table_stream(spark, data_dir, "messages")), out,
                          f"{base}/_checkpoint", RUN_TO_END)
    run_to_end(query)
    return spark.read.schema(MESSAGES).parquet(out)


def stream_enrich_from_inventory(spark: SparkSession, data_dir: str,
                                 root: str | None = None) -> DataFrame:
    """Decoded stream joined to the static inventory as of each event time."""
    base = job_root(spark, "stream_enrich_from_inventory", root)
    (machines,) = tables(spark, data_dir, "machines")
    rows = decoded_stream(table_stream(spark, data_dir, "messages")).withColumn(
        "_event_time", F.coalesce("time_stamp", "publish_time"))
    enriched = join_inventory_as_of(rows, machines, "host_key", "_event_time").select(
        "msg_id", "host_key", F.col("inv_machine_id").alias("machine_id"),
        F.lower("inv_environment").alias("environment"), F.col("inv_role").alias("role"),
        F.col("inv_zone").alias("zone"))
    out = f"{base}/enriched"
    run_to_end(start_parquet(enriched, out, f"{base}/_checkpoint", RUN_TO_END))
    return spark.read.schema(
        "msg_id BIGINT, host_key STRING, machine_id BIGINT, environment STRING, role STRING, zone STRING"
    ).parquet(out)
