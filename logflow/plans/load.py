"""Jobs that decode the topic and load it into log tables, shards and archives.

Every job reads the ``messages`` table of a data folder. Loads run as
Structured Streaming queries with an ``availableNow`` trigger over the
folder, so the batch run and the long-running run are the same code: a rerun
against the same checkpoint only picks up new message files.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.operators import restore
from logflow.operators.decode import STATUS_OK, decode_messages, error_counts, format_log_rows
from logflow.operators.merge import merge_by_msg_id, read_merged, replace_rows
from logflow.operators.messages import unique_by_msg_id
from logflow.operators.repair import repair_errors
from logflow.operators.republish import payloads_of_rows
from logflow.plans.common import RUN_TO_END, job_root, table_stream, tables
from logflow.schema import LOG_COLUMNS, LOG_ROW
from logflow.sinks import fs
from logflow.sinks.tables import (
    append_batch, ensure_table, overwrite_shards, read_shards, read_table, shard_row_counts, table_path,
    validate_suffix_pattern, with_day_window, with_shard,
)
from logflow.sinks.expiry import expire_shards
from logflow.sinks.compaction import compact_shards
from logflow.streaming.queries import run_to_end, start_archive, start_load, start_parquet

DATASET = "logs"
PREFIX = "daily"


def format_log_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One log row per message: decoded and escaped, or an error row."""
    (messages,) = tables(spark, data_dir, "messages")
    return format_log_rows(messages)


def format_log_rows_unescaped(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``format_log_rows_job`` but ok rows keep the decoded text unescaped."""
    (messages,) = tables(spark, data_dir, "messages")
    return format_log_rows(messages, escape=False)


def message_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per receipt day, decode outcome and reason."""
    (messages,) = tables(spark, data_dir, "messages")
    decoded = format_log_rows(messages).withColumn("day", F.to_date("publish_time"))
    return error_counts(decoded, "day")


def _load(spark: SparkSession, data_dir: str, name: str, root: str | None, split: bool,
          clock: Column | None = None, pattern: str = "yyyyMMdd") -> tuple[str, str]:
    base = job_root(spark, name, root)
    table = table_path(base, DATASET, PREFIX)
    query = start_load(spark, table_stream(spark, data_dir, "messages"), table, f"{base}/_checkpoints/{name}",
                       split_tables=split, clock=clock, prefix=PREFIX, pattern=pattern,
                       trigger=RUN_TO_END)
    run_to_end(query)
    return base, table


def load_log_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every message into the single table logs.daily and read it back."""
    _, table = _load(spark, data_dir, "load_log_table", root, split=False)
    return read_table(spark, table, LOG_ROW)


def load_daily_shards(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every message into the shard of its receipt day (daily_yyyyMMdd)."""
    _, table = _load(spark, data_dir, "load_daily_shards", root, split=True)
    return read_shards(spark, table)


def hourly_shards(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every message into the shard of its receipt hour (daily_yyyyMMddHH)."""
    _, table = _load(spark, data_dir, "hourly_shards", root, split=True, pattern="yyyyMMddHH")
    return read_shards(spark, table)


def event_time_shards(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every message into the shard of its event day; no event time: undated."""
    _, table = _load(spark, data_dir, "event_time_shards", root, split=True,
                     clock=F.col("time_stamp"))
    return read_shards(spark, table)


def backfill_rows(messages: DataFrame, pattern: str = "yyyyMMdd") -> DataFrame:
    decoded = format_log_rows(messages)
    return with_shard(decoded, F.col("publish_time"), PREFIX, pattern).select(*LOG_COLUMNS, "shard")


def backfill_daily_shards(spark: SparkSession, data_dir: str, root: str | None = None,
                          runs: int = 2) -> DataFrame:
    """Rebuild the daily shards from the whole topic history, twice.

    Each run replaces the shards it touches whole, so the second run leaves
    the tables exactly as the first one did.
    """
    base = job_root(spark, "backfill_daily_shards", root)
    table = table_path(base, DATASET, f"{PREFIX}_backfill")
    validate_suffix_pattern(spark, "yyyyMMdd")
    (messages,) = tables(spark, data_dir, "messages")
    for _ in range(runs):
        overwrite_shards(backfill_rows(messages), table)
    return read_shards(spark, table)


def load_replay_safe_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert messages into a table keyed by msg_id, then replay the same input.

    The replay changes nothing: existing msg_ids are replaced, not added.
    """
    base = job_root(spark, "load_replay_safe_merge", root)
    table = table_path(base, DATASET, "log_by_msg_id")
    (messages,) = tables(spark, data_dir, "messages")
    merge_by_msg_id(spark, messages, table)
    merge_by_msg_id(spark, messages, table)
    return read_merged(spark, table)


def repair_error_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Repair the error rows of the table keyed by msg_id; return each error row and what became of it.

    Repaired rows take the place of their error rows. Only id ranges with such
    rows are rewritten, and a second run finds none.
    """
    base = job_root(spark, "repair_error_rows", root)
    table = table_path(base, DATASET, "log_by_msg_id")
    (messages,) = tables(spark, data_dir, "messages")
    if not fs.exists(spark, table):
        merge_by_msg_id(spark, messages, table)
    repair_table(spark, table)
    # Error rows hold the raw payload, so nothing is escaped for them.
    errors = unique_by_msg_id(format_log_rows(messages, escape=False).where(F.col("status") != STATUS_OK))
    return repair_errors(errors).select("msg_id", "publish_time", "repair", *LOG_COLUMNS)


def repair_table(spark: SparkSession, table: str) -> int:
    """Replace the error rows of ``table`` that can be repaired; returns how many there were."""
    errors = read_merged(spark, table).where(F.col("status") != STATUS_OK).checkpoint()
    repaired = repair_errors(errors).where(F.col("repair").isNotNull()).drop("repair").checkpoint()
    count = repaired.count()
    if count:
        replace_rows(spark, repaired, repaired.select("msg_id"), table)
    return count


def read_all_shards(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All daily shard rows of the dataset as one table, with the shard's date."""
    _, table = _load(spark, data_dir, "read_all_shards", root, split=True)
    return shards_with_dates(read_shards(spark, table))


def shards_with_dates(rows: DataFrame) -> DataFrame:
    """Keep shards named daily_<8 digits> and add their date."""
    digits = F.regexp_extract("shard", rf"^{PREFIX}_(\d{{8}})$", 1)
    return (rows.where(F.col("shard").rlike(rf"^{PREFIX}_\d{{8}}$"))
            .withColumn("shard_date", F.try_to_date(digits, "yyyyMMdd")))


def event_day_completeness(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The daily shards that hold each event day, and the share of the day that had arrived by then."""
    _, table = _load(spark, data_dir, "event_day_completeness", root, split=True)
    counts = (shards_with_dates(read_shards(spark, table)).where(F.col("time_stamp").isNotNull())
              .groupBy(F.to_date("time_stamp").alias("event_day"), "shard", "shard_date")
              .agg(F.count("*").alias("rows")))
    day = Window.partitionBy("event_day")
    arrived = F.sum("rows").over(day.orderBy("shard_date")) / F.sum("rows").over(day)
    return with_day_window(counts, F.col("shard_date").cast("timestamp")).select(
        "event_day", "shard", "window_start", "window_end", "rows", arrived.alias("arrived"))


def expire_old_shards(spark: SparkSession, data_dir: str, root: str | None = None,
                      as_of: date = date(2024, 3, 5), retention_days: int = 30) -> DataFrame:
    """Drop daily shards older than the retention period; count the rest."""
    base, table = _load(spark, data_dir, "expire_old_shards", root, split=True)
    cutoff = as_of - timedelta(days=retention_days)
    expire_shards(spark, table, cutoff)
    return shard_row_counts(spark, table)


def compact_daily_shards_of(spark: SparkSession, table: str, target: str) -> DataFrame:
    """Compact the shards of ``table`` into ``target`` and read them back."""
    compact_shards(spark, table, target)
    return read_shards(spark, target)


def archive_raw_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Archive every non-NULL payload as a text line; return the written payloads."""
    base = job_root(spark, "archive_raw_messages", root)
    query = start_archive(table_stream(spark, data_dir, "messages"), f"{base}/archive",
                          f"{base}/_checkpoints/archive", trigger=RUN_TO_END)
    run_to_end(query)
    (messages,) = tables(spark, data_dir, "messages")
    return archived_payloads(messages, f"{base}/archive")


def republish_from_log_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the rows of logs.daily as messages again; returns each payload and the row that it loads as."""
    base, table = _load(spark, data_dir, "republish_from_log_table", root, split=False)
    topic = f"{base}/republished"
    rows = spark.readStream.schema(LOG_ROW).parquet(table)
    run_to_end(start_parquet(payloads_of_rows(rows), topic, f"{base}/_checkpoints/republish", RUN_TO_END))
    published = spark.read.schema("value STRING").parquet(topic)
    return decode_messages(published.withColumn("payload", F.col("value")), "payload", keep=["value"]).select(
        "value", *LOG_COLUMNS)


def restore_from_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Archive the topic as text, then rebuild the log table logs.daily from the archive alone."""
    base = job_root(spark, "restore_from_archive", root)
    archive, table = f"{base}/archive", table_path(base, DATASET, PREFIX)
    run_to_end(start_archive(table_stream(spark, data_dir, "messages"), archive, f"{base}/_checkpoints/archive",
                             trigger=RUN_TO_END))
    restore_table(spark, archive, table)
    return read_table(spark, table, LOG_ROW)


def restore_table(spark: SparkSession, archive: str, table: str) -> None:
    """Load every payload of a text archive into ``table``, which must not hold any rows yet."""
    ensure_table(spark, table, LOG_ROW)
    if not read_table(spark, table, LOG_ROW).isEmpty():
        raise RuntimeError(f"table {table} still holds rows; restore into a new one")
    payloads = restore.archived_payloads(restore.archive_lines(spark, archive))
    append_batch(format_log_rows(payloads).select(*LOG_COLUMNS), table)


def archived_payloads(messages: DataFrame, archive: str) -> DataFrame:
    """The payloads that the archive holds, after checking that it holds them all.

    A payload with a line break is archived as is, so its lines cannot be told
    from other payloads. The lines on both sides are compared by number and
    by the sum of their hashes; an archive with other text is refused.
    """
    payloads = messages.where(F.col("value").isNotNull()).select("value")
    total = [F.count("*"), F.sum(F.xxhash64("value").cast("decimal(38,0)"))]
    written = messages.sparkSession.read.option("lineSep", "\n").text(archive).agg(*total).first()
    expected = payloads.select(F.explode(F.split("value", "\n")).alias("value")).agg(*total).first()
    if written != expected:
        raise RuntimeError(f"the archive {archive} does not hold the payloads of its topic")
    return payloads
