"""Traffic reports over the topic: sessions, bursts, sketches, anomalies.

Per-sender analyses never sort one sender's whole history in one task: one
noisy sender may publish a third of all messages. They count per (sender,
minute or hour) first, with map-side combining, and run windows either over
those small counts or over (sender, hour) chunks that are stitched together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.operators.decode import STATUS_OK, decode_messages
from logflow.operators.messages import unique_by_msg_id
from logflow.plans.common import tables
from logflow.plans.security import FAILED_PASSWORD

SESSION_GAP_S = 30 * 60
BURST_MINUTES = 5
QUANTILES = [0.5, 0.9, 0.99]
# Rank accuracy of the quantile sketch: a relative rank error of 1e-5.
QUANTILE_ACCURACY = 100_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
HEAVY_SHARE = 0.05
ANOMALY_MIN_MESSAGES = 10
ANOMALY_MIN_Z = 4.0


def _senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_id, sender, publish_time), one row per msg_id, sender known."""
    (messages,) = tables(spark, data_dir, "messages")
    return unique_by_msg_id(
        messages.where(F.col("sender").isNotNull()).select("msg_id", "sender", "publish_time"))


def activity_sessions(rows: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Sessions per sender separated by silences of ``gap_s`` or more.

    Rows are windowed per (sender, hour) chunk; a small per-sender window
    over chunk summaries decides whether each chunk continues the previous
    session and numbers the sessions, so the heavy sort is spread over
    chunks even for the noisiest sender.
    """
    t = F.col("publish_time").cast("double")
    chunked = rows.withColumn("chunk", F.date_trunc("hour", "publish_time"))
    in_chunk = Window.partitionBy("sender", "chunk").orderBy("publish_time")
    with_prev = chunked.withColumn("_prev", F.lag("publish_time").over(in_chunk))
    inner_start = F.col("_prev").isNotNull() & (t - F.col("_prev").cast("double") >= gap_s)
    with_prev = with_prev.withColumn("_inner_start", inner_start)

    chunks = with_prev.groupBy("sender", "chunk").agg(
        F.min("publish_time").alias("_first"), F.max("publish_time").alias("_last"),
        F.count_if("_inner_start").alias("_inner_starts"))
    by_sender = Window.partitionBy("sender").orderBy("chunk")
    prev_last = F.lag("_last").over(by_sender)
    chunks = chunks.withColumn(
        "_opens", prev_last.isNull()
        | (F.col("_first").cast("double") - prev_last.cast("double") >= gap_s))
    starts = F.col("_inner_starts") + F.col("_opens").cast("long")
    chunks = chunks.withColumn(
        "_offset", F.sum(starts).over(by_sender.rowsBetween(Window.unboundedPreceding, -1)))
    chunks = chunks.select("sender", "chunk", "_opens", F.coalesce("_offset", F.lit(0)).alias("_offset"))

    joined = with_prev.join(chunks, ["sender", "chunk"])
    is_start = F.when(F.col("_prev").isNull(), F.col("_opens")).otherwise(F.col("_inner_start"))
    running = F.sum(is_start.cast("long")).over(
        in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = joined.withColumn("session", F.col("_offset") + running)
    return numbered.groupBy("sender", "session").agg(
        F.min("publish_time").alias("session_start"), F.max("publish_time").alias("session_end"),
        F.count(F.lit(1)).alias("messages")).drop("session")


def host_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender's publishing split at silences of thirty minutes or more."""
    return activity_sessions(_senders(spark, data_dir)).select(
        "sender", "session_start", "session_end", "messages")


def burst_peaks(rows: DataFrame, minutes: int = BURST_MINUTES) -> DataFrame:
    """Per sender: the largest count in a window [m, m + minutes) and its earliest m.

    Every window holding a message starts within ``minutes - 1`` minutes
    before one of its messages' minute, so each per-minute count is added to
    the windows starting at that minute and the ones just before it.
    """
    per_minute = rows.groupBy("sender", F.date_trunc("minute", "publish_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"))
    spread = per_minute.select(
        "sender", "n",
        F.explode(F.sequence(F.lit(0), F.lit(minutes - 1))).alias("_back"), "minute")
    spread = spread.withColumn(
        "start", F.col("minute") - F.make_dt_interval(mins=F.col("_back")))
    windows = spread.groupBy("sender", "start").agg(F.sum("n").alias("count"))
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("start"))).alias("_best")
    return windows.groupBy("sender").agg(best).select(
        "sender", (-F.col("_best.neg")).alias("peak"), F.col("_best.start").alias("peak_start"))


def host_burst_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender's busiest five-minute stretch."""
    return burst_peaks(_senders(spark, data_dir))


def _decoded_all(spark: SparkSession, data_dir: str) -> DataFrame:
    (messages,) = tables(spark, data_dir, "messages")
    return decode_messages(messages, keep=["msg_id", "publish_time", "sender"])


def approx_distinct_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct senders, idents and SSH attack sources per receipt day.

    One decode and one aggregation: repeats do not change a distinct count,
    so no dedup shuffle is needed, and the sketches merge map-side.
    """
    decoded = _decoded_all(spark, data_dir)
    ok = F.col("status") == STATUS_OK
    attack = ok & (F.col("ident") == "sshd") & F.col("message").rlike(FAILED_PASSWORD)
    ip = F.when(attack, F.regexp_extract("message", FAILED_PASSWORD, 3))
    return decoded.groupBy(F.to_date("publish_time").alias("day")).agg(
        F.approx_count_distinct("sender", DISTINCT_RSD).cast("double").alias("senders_est"),
        F.approx_count_distinct(F.when(ok, F.col("ident")), DISTINCT_RSD).cast("double").alias("idents_est"),
        F.approx_count_distinct(ip, DISTINCT_RSD).cast("double").alias("ips_est"))


def publish_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median, 90th and 99th percentile publish lag per receipt day."""
    decoded = _decoded_all(spark, data_dir).where(
        (F.col("status") == STATUS_OK) & F.col("time_stamp").isNotNull())
    rows = unique_by_msg_id(decoded.select("msg_id", "publish_time", "time_stamp"))
    lag = F.col("publish_time").cast("double") - F.col("time_stamp").cast("double")
    q = F.percentile_approx(lag, QUANTILES, QUANTILE_ACCURACY)
    return (rows.groupBy(F.to_date("publish_time").alias("day")).agg(q.alias("_q"))
            .select("day", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])]))


def heavy_hitter_senders(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Senders with at least ``share`` of a day's rows.

    Counts per (day, sender) are combined map-side, so task memory is bounded
    by the distinct (day, sender) pairs of a partition, never by raw rows.
    """
    (messages,) = tables(spark, data_dir, "messages")
    per_sender = (messages.where(F.col("sender").isNotNull())
                  .groupBy(F.to_date("publish_time").alias("day"), "sender")
                  .agg(F.count(F.lit(1)).alias("rows")))
    totals = per_sender.groupBy("day").agg(F.sum("rows").alias("_total"))
    return (per_sender.join(totals, "day")
            .where(F.col("rows") >= F.lit(share) * F.col("_total"))
            .select("day", "sender", F.col("rows").cast("double").alias("est_rows")))


def host_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender hours far above the sender's own hourly baseline.

    The baseline covers every hour from the first to the last active hour,
    empty hours counting zero. Empty hours add nothing to the sums, so the
    mean and variance come from the active hours' sums and the span length.
    """
    hourly = (_senders(spark, data_dir)
              .groupBy("sender", F.date_trunc("hour", "publish_time").alias("hour"))
              .agg(F.count(F.lit(1)).alias("messages")))
    span_hours = ((F.max("hour").cast("long") - F.min("hour").cast("long")) / 3600 + 1)
    stats = hourly.groupBy("sender").agg(
        span_hours.alias("_hours"), F.sum("messages").cast("double").alias("_sum"),
        F.sum(F.col("messages") * F.col("messages")).cast("double").alias("_sumsq"))
    stats = stats.select(
        "sender", (F.col("_sum") / F.col("_hours")).alias("_mean"),
        F.sqrt(F.greatest(F.lit(0.0), F.col("_sumsq") / F.col("_hours")
                          - (F.col("_sum") / F.col("_hours")) ** 2)).alias("_std"))
    scored = hourly.join(stats, "sender").withColumn(
        "z", (F.col("messages") - F.col("_mean")) / F.col("_std"))
    return scored.where((F.col("messages") >= ANOMALY_MIN_MESSAGES) & (F.col("_std") > 0)
                        & (F.col("z") >= ANOMALY_MIN_Z)).select("sender", "hour", "messages", "z")
