"""Shipping jobs: landed syslog files to the log topic, and on to the table.

Only the files that the agent follows are shipped (auth.log, fail2ban.log,
kern.log, syslog). The jobs run the shipping stream over a data folder until
nothing is left; started with the same ``root`` again, they go on with lines
that landed since.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.text import basename
from logflow.operators.decode import decode_messages
from logflow.operators.syslog import FOLLOWED_FILES, followed_files
from logflow.plans.common import RUN_TO_END, job_root, table_stream, tables
from logflow.schema import (
    LANDED_LINE, LINE_LOG_ROW, LOG_COLUMNS, LOG_ROW, QUARANTINED_LINE, RECOVERED_RECORD, SHIPPED_RECORD,
)
from logflow.sinks.tables import ensure_table, read_table, table_path
from logflow.streaming.manifest import start_listing
from logflow.streaming.queries import run_to_end, start_parquet
from logflow.streaming.shipping import recover_records, ship_records, start_quarantine, start_shipping


def ship_landed(landed: DataFrame, machines: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Ship what has landed so far; returns all published and all quarantined rows below ``base``."""
    spark = landed.sparkSession
    topic, quarantine = f"{base}/topic", table_path(base, "logs", "quarantine")
    for query in start_shipping(followed_files(landed), machines, topic, quarantine, f"{base}/_checkpoints/ship",
                                RUN_TO_END):
        run_to_end(query)
    return read_table(spark, topic, SHIPPED_RECORD), read_table(spark, quarantine, QUARANTINED_LINE)


def ship_listed(spark: SparkSession, data_dir: str, machines: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Ship the new lines of ``data_dir`` whose files are in its manifest; the others wait below ``base``."""
    lines, files = table_stream(spark, data_dir, "log_lines"), table_stream(spark, data_dir, "log_files")
    run_to_end(start_listing(lines, files, *tables(spark, data_dir, "log_files"), f"{base}/landed",
                             f"{base}/_checkpoints/landed", RUN_TO_END))
    return ship_landed(_landed_stream(spark, base), machines, base)


def _landed_stream(spark: SparkSession, base: str) -> DataFrame:
    return spark.readStream.schema(LANDED_LINE).parquet(f"{base}/landed")


def _ship(spark: SparkSession, data_dir: str, name: str, root: str | None) -> tuple[DataFrame, DataFrame, str]:
    base = job_root(spark, name, root)
    (machines,) = tables(spark, data_dir, "machines")
    return *ship_listed(spark, data_dir, machines, base), base


def ship_syslog_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Messages published for every parsable line of a followed file."""
    return _ship(spark, data_dir, "ship_syslog_files", root)[0]


def quarantine_unmatched_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every line of any file that the syslog grammar rejects, from its own table."""
    base = job_root(spark, "quarantine_unmatched_lines", root)
    (files,) = tables(spark, data_dir, "log_files")
    lines = table_stream(spark, data_dir, "log_lines").join(files.select("file_id", "host", "path"), "file_id", "left")
    table = table_path(base, "logs", "quarantine")
    run_to_end(start_quarantine(lines, table, f"{base}/_checkpoints/quarantine", RUN_TO_END))
    return read_table(spark, table, QUARANTINED_LINE)


def ship_quarantine_rates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Lines and quarantined lines of a shipping run per host, followed file and landing day."""
    _, quarantined, _ = _ship(spark, data_dir, "ship_quarantine_rates", root)
    lines, files = tables(spark, data_dir, "log_lines", "log_files")
    # One row per file on either side before the manifest is joined.
    per_file = lines.groupBy("file_id").agg(F.count("*").alias("lines"))
    rejected = quarantined.groupBy("file_id").agg(F.count("*").alias("quarantined"))
    return (followed_files(files).join(per_file, "file_id").join(rejected, "file_id", "left")
            .groupBy("host", basename(F.col("path")).alias("file"), F.to_date("landed_at").alias("day"))
            .agg(F.sum("lines").alias("lines"), F.coalesce(F.sum("quarantined"), F.lit(0)).alias("quarantined"))
            .withColumn("rate", F.col("quarantined") / F.col("lines")))


def recover_quarantined_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish quarantined lines that are in another known format; returns those published.

    Recovery follows the quarantine table as a stream, so each line is tried once.
    """
    *_, base = _ship(spark, data_dir, "recover_quarantined_lines", root)
    files, machines = tables(spark, data_dir, "log_files", "machines")
    lines = spark.readStream.schema(QUARANTINED_LINE).parquet(table_path(base, "logs", "quarantine"))
    landed = lines.join(files.select("file_id", "tag", "landed_at"), "file_id")
    run_to_end(start_parquet(recover_records(landed, machines), f"{base}/topic_recovered",
                             f"{base}/_checkpoints/recover", RUN_TO_END))
    return read_table(spark, f"{base}/topic_recovered", RECOVERED_RECORD)


def quarantined_lines(spark: SparkSession, base: str) -> DataFrame:
    """What is left in the quarantine of the shipping run below ``base``: recovered lines have gone."""
    recovered = read_table(spark, f"{base}/topic_recovered", RECOVERED_RECORD).select("file_id", "line_no")
    return read_table(spark, table_path(base, "logs", "quarantine"), QUARANTINED_LINE).join(
        recovered, ["file_id", "line_no"], "left_anti")


def line_outcomes(lines: DataFrame, base: str) -> DataFrame:
    """What became of each of ``lines`` in the shipping run below ``base``.

    ``held``: its file is not in the manifest; ``ignored``: its file is not one
    of the followed ones; ``quarantined`` and ``shipped``, with the published value.
    """
    spark, keys = lines.sparkSession, ["file_id", "line_no"]
    landed = read_table(spark, f"{base}/landed", LANDED_LINE)
    ignored = landed.where(~basename(F.col("path")).isin(*FOLLOWED_FILES))
    known = [(ignored, "ignored", F.lit(None)),
             (read_table(spark, table_path(base, "logs", "quarantine"), QUARANTINED_LINE), "quarantined", F.lit(None)),
             (read_table(spark, f"{base}/topic", SHIPPED_RECORD), "shipped", F.col("value"))]
    outcomes = reduce(DataFrame.unionByName, [
        rows.select(*keys, F.lit(outcome).alias("outcome"), value.cast("string").alias("value"))
        for rows, outcome, value in known])
    # A line that the tables hold twice has one outcome.
    single = outcomes.groupBy(*keys).agg(F.min(F.struct("outcome", "value")).alias("found"))
    return lines.select(*keys).join(single, keys, "left").select(
        *keys, F.coalesce("found.outcome", F.lit("held")).alias("outcome"), "found.value")


RECORD_KEYS = ["host", "time", "ident", "pid", "message"]


def reconcile(lines: DataFrame, files: DataFrame, machines: DataFrame, published: DataFrame) -> DataFrame:
    """Records that the collected files hold more or less often than the topic's payloads (``value``).

    A record is what shipping makes of a line, without the time it adds and the
    inventory's columns. Lines an agent lost have fewer messages, repeated ones more.
    """
    followed = followed_files(files).select("file_id", "host", "path", "tag", "landed_at")
    expected = ship_records(lines.join(followed, "file_id"), machines).select(*RECORD_KEYS)
    payload = F.from_json("value", ", ".join(f"{key} STRING" for key in RECORD_KEYS))
    found = published.select(payload.alias("record")).select("record.*")
    both = expected.withColumns({"lines": F.lit(1), "messages": F.lit(0)}).unionByName(
        found.withColumns({"lines": F.lit(0), "messages": F.lit(1)}))
    return (both.groupBy(*RECORD_KEYS).agg(F.sum("lines").alias("lines"), F.sum("messages").alias("messages"))
            .where("lines <> messages"))


def load_shipped(shipped: DataFrame) -> DataFrame:
    """Decode shipped values as the load job does, keeping the source line key."""
    decoded = decode_messages(shipped.select("file_id", "line_no", "value"),
                              keep=["file_id", "line_no"])
    return decoded.select("file_id", "line_no", *LOG_COLUMNS)


def ship_and_load_end_to_end(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Landed files to the log table: ship, publish, decode and append.

    The published messages are streamed into logs.daily, so a later run appends
    new ones only. Its files hold the seven columns of a log table and the key
    of the line that a row comes from, which other readers of the table do not see.
    """
    _, _, base = _ship(spark, data_dir, "ship_and_load_end_to_end", root)
    table = table_path(base, "logs", "daily")
    ensure_table(spark, table, LOG_ROW)
    published = spark.readStream.schema(SHIPPED_RECORD).parquet(f"{base}/topic")
    run_to_end(start_parquet(load_shipped(published), table, f"{base}/_checkpoints/load", RUN_TO_END))
    return read_table(spark, table, LINE_LOG_ROW)
