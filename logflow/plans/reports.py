"""Fleet reports over decoded log rows.

"Decoded rows" are the ok rows of the message decode, one per distinct
msg_id. Each report decodes the messages once, keeps only the few columns it
needs, drops redeliveries on msg_id (a shuffle of narrow rows, spread evenly
by id) and aggregates with map-side combining. Host spellings are normalised
to ``host_key``: lower case, trimmed, cut before the first dot.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.functions.text import lower_trim, mask_digits
from logflow.functions.timefmt import syslog_time_text
from logflow.operators.messages import decoded_ok_rows, unique_by_msg_id
from logflow.operators.records import join_inventory_as_of
from logflow.operators.joins import INVENTORY_BROADCAST_ROWS, broadcast_if_small
from logflow.plans.common import tables

TOP_HOSTS = 5
SEARCH_TERM = "denied"
SILENCE_AS_OF = datetime(2024, 3, 5, tzinfo=timezone.utc)
SILENCE_WINDOW = timedelta(days=7)

# Lag buckets of late_message_report, each upper bound exclusive.
LAG_BUCKETS = [("ahead", 0), ("under_1m", 60), ("under_1h", 3600), ("under_1d", 86400)]


def _decoded(spark: SparkSession, data_dir: str, columns: list[str],
             where: Column | None = None) -> DataFrame:
    (messages,) = tables(spark, data_dir, "messages")
    return decoded_ok_rows(messages, columns, where=where)


def host_day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct idents per host and event day."""
    rows = _decoded(spark, data_dir, ["host_key", "time_stamp", "ident"])
    return host_day_counts(rows)


def host_day_counts(rows: DataFrame) -> DataFrame:
    """(host_key, day) -> messages, idents over unique decoded rows.

    Counted in two levels, (host_key, day, ident) then (host_key, day), so
    the distinct count never gathers one host's raw rows in one task.
    """
    keyed = (rows.where(F.col("host_key").isNotNull() & F.col("time_stamp").isNotNull())
             .withColumn("day", F.to_date("time_stamp")))
    per_ident = keyed.groupBy("host_key", "day", "ident").agg(F.count(F.lit(1)).alias("n"))
    return per_ident.groupBy("host_key", "day").agg(
        F.sum("n").alias("messages"), F.count("ident").alias("idents"))


def top_hosts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five hosts with most messages on each receipt day."""
    rows = _decoded(spark, data_dir, ["host_key", "publish_time"])
    counts = (rows.where(F.col("host_key").isNotNull())
              .groupBy(F.to_date("publish_time").alias("day"), "host_key")
              .agg(F.count(F.lit(1)).alias("messages")))
    w = Window.partitionBy("day").orderBy(F.desc("messages"), F.asc("host_key"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= TOP_HOSTS).select("day", "rank", "host_key", "messages")


def ident_volume_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct hosts per reported environment, role and ident."""
    rows = _decoded(spark, data_dir, ["host_key", "environment", "role", "ident"])
    keyed = rows.select(lower_trim(F.col("environment")).alias("environment"),
                        lower_trim(F.col("role")).alias("role"), "ident", "host_key")
    per_host = keyed.groupBy("environment", "role", "ident", "host_key").agg(
        F.count(F.lit(1)).alias("n"))
    return per_host.groupBy("environment", "role", "ident").agg(
        F.sum("n").alias("messages"), F.count("host_key").alias("hosts"))


def silent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-service inventory hosts with no message in the last seven days."""
    machines, messages = tables(spark, data_dir, "machines", "messages")
    as_of = F.lit(SILENCE_AS_OF)
    in_service = machines.where(
        (F.col("valid_from") <= as_of) & (F.col("valid_to").isNull() | (as_of < F.col("valid_to"))))
    seen = (messages.where(F.col("sender").isNotNull() & (F.col("publish_time") < as_of))
            .groupBy("sender").agg(F.max("publish_time").alias("last_seen")))
    hosts = in_service.select("hostname", "machine_id").join(
        seen, in_service["hostname"] == seen["sender"], "left")
    recent = F.lit(SILENCE_AS_OF - SILENCE_WINDOW)
    return (hosts.where(F.col("last_seen").isNull() | (F.col("last_seen") < recent))
            .select("hostname", "machine_id", "last_seen"))


def unknown_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that send logs but have no inventory row at all."""
    machines, messages = tables(spark, data_dir, "machines", "messages")
    rows = decoded_ok_rows(messages, ["host_key", "publish_time"])
    per_host = (rows.where(F.col("host_key").isNotNull()).groupBy("host_key")
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.min("publish_time").alias("first_seen"),
                     F.max("publish_time").alias("last_seen")))
    known = broadcast_if_small(machines.select(F.col("hostname").alias("host_key")).distinct(),
                               INVENTORY_BROADCAST_ROWS)
    return per_host.join(known, "host_key", "left_anti")


def message_search(spark: SparkSession, data_dir: str, term: str = SEARCH_TERM) -> DataFrame:
    """Decoded messages containing ``term``, ignoring case."""
    rows = _decoded(spark, data_dir, ["host", "ident", "time_stamp", "message"],
                    F.contains(F.lower("message"), F.lower(F.lit(term))))
    return rows.select(
        "msg_id", "host", "ident", "time_stamp", "message")


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per (ident, template), the template masking digit runs."""
    rows = _decoded(spark, data_dir, ["host_key", "ident", "message"])
    templ = rows.where(F.col("message").isNotNull()).select(
        "ident", mask_digits(F.col("message")).alias("template"), "host_key")
    per_host = templ.groupBy("ident", "template", "host_key").agg(F.count(F.lit(1)).alias("n"))
    return per_host.groupBy("ident", "template").agg(
        F.sum("n").alias("messages"), F.count("host_key").alias("hosts"))


def new_idents_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and on which host each ident first appeared."""
    rows = _decoded(spark, data_dir, ["host_key", "ident", "time_stamp"])
    rows = rows.where(F.col("ident").isNotNull() & F.col("time_stamp").isNotNull())
    first = F.min(F.struct("time_stamp", "msg_id", "host_key")).alias("_first")
    return (rows.groupBy("ident").agg(first, F.count(F.lit(1)).alias("messages"))
            .select("ident", F.col("_first.time_stamp").alias("first_seen"),
                    F.col("_first.host_key").alias("first_host"), "messages"))


def sender_host_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """(sender, host_key) pairs where the payload names another host."""
    rows = _decoded(spark, data_dir, ["sender", "host_key"])
    return (rows.where(F.col("sender").isNotNull() & F.col("host_key").isNotNull()
                       & (F.col("sender") != F.col("host_key")))
            .groupBy("sender", "host_key").agg(F.count(F.lit(1)).alias("messages")))


def time_text_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rows whose syslog time text disagrees with their timestamp."""
    rows = _decoded(spark, data_dir, ["time_original", "time_stamp"],
                    syslog_time_text(F.col("time_stamp")) != F.col("time_original"))
    return rows.select(
        "msg_id", "time_original", "time_stamp")


def _lag_seconds() -> F.Column:
    return F.col("publish_time").cast("double") - F.col("time_stamp").cast("double")


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages per receipt day and event-to-publish lag bucket."""
    rows = _decoded(spark, data_dir, ["publish_time", "time_stamp"])
    lag = F.col("publish_time") - F.col("time_stamp")
    bucket = F.when(F.col("time_stamp").isNull(), F.lit("unknown"))
    for name, seconds in LAG_BUCKETS:
        bucket = bucket.when(lag < F.make_dt_interval(secs=F.lit(seconds)), F.lit(name))
    bucket = bucket.otherwise(F.lit("1d_or_more"))
    return (rows.groupBy(F.to_date("publish_time").alias("day"), bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("messages")))


def sender_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: lag range and counts of messages ahead or an hour late."""
    rows = _decoded(spark, data_dir, ["sender", "publish_time", "time_stamp"])
    rows = rows.where(F.col("sender").isNotNull() & F.col("time_stamp").isNotNull())
    lag = _lag_seconds()
    return rows.groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"), F.min(lag).alias("min_lag_s"),
        F.max(lag).alias("max_lag_s"), F.count_if(lag < 0).alias("ahead"),
        F.count_if(lag >= 3600).alias("late"))


def inventory_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rows with the inventory row valid at their event time."""
    machines, messages = tables(spark, data_dir, "machines", "messages")
    rows = decoded_ok_rows(messages, ["host_key", "time_stamp", "publish_time", "environment", "role"])
    rows = rows.withColumn("_event_time", F.coalesce("time_stamp", "publish_time"))
    return join_inventory_as_of(rows, machines, "host_key", "_event_time")


def enrich_from_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded message with its machine, environment, role and zone."""
    return inventory_matches(spark, data_dir).select(
        "msg_id", "host_key", F.col("inv_machine_id").alias("machine_id"),
        F.lower("inv_environment").alias("environment"), F.col("inv_role").alias("role"),
        F.col("inv_zone").alias("zone"))


def inventory_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts whose reported environment or role disagrees with the inventory."""
    matched = inventory_matches(spark, data_dir).where(F.col("inv_hostname").isNotNull())
    pairs = matched.select(
        "host_key",
        F.explode(F.array(
            F.struct(F.lit("environment").alias("field"),
                     lower_trim(F.col("environment")).alias("reported"),
                     F.lower("inv_environment").alias("inventory")),
            F.struct(F.lit("role").alias("field"),
                     lower_trim(F.col("role")).alias("reported"),
                     F.lower("inv_role").alias("inventory")),
        )).alias("d")).select("host_key", "d.*")
    return (pairs.where(F.col("reported").isNotNull() & F.col("inventory").isNotNull()
                        & (F.col("reported") != F.col("inventory")))
            .groupBy("host_key", "field", "reported", "inventory")
            .agg(F.count(F.lit(1)).alias("messages")))


def dedup_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message id once."""
    (messages,) = tables(spark, data_dir, "messages")
    return unique_by_msg_id(messages)


def dedup_producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold retries (same sender and payload, new id) into their first copy."""
    (messages,) = tables(spark, data_dir, "messages")
    return fold_retries(unique_by_msg_id(messages))


def fold_retries(unique: DataFrame) -> DataFrame:
    """Group rows by (sender, value), NULL senders equal; keep the earliest.

    Rows with a NULL value are never folded. The group key hashes the full
    payload, so retries of one noisy sender spread over many tasks.
    """
    has_value = unique.where(F.col("value").isNotNull())
    first = F.min(F.struct("publish_time", "msg_id")).alias("_first")
    folded = (has_value.groupBy("sender", "value")
              .agg(first, F.count(F.lit(1)).alias("copies"))
              .select(F.col("_first.msg_id").alias("msg_id"),
                      F.col("_first.publish_time").alias("publish_time"),
                      "sender", "value", "copies"))
    singles = (unique.where(F.col("value").isNull())
               .select("msg_id", "publish_time", "sender", "value", F.lit(1).cast("long").alias("copies")))
    return folded.unionByName(singles)
