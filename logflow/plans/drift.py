"""Changes in what a host logs, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.text import mask_digits
from logflow.operators.messages import decoded_ok_rows
from logflow.plans.common import tables

WEEK_DAYS = 7
LEAST_MESSAGES = 10
# Shares are compared as whole numbers, so a change of exactly a tenth counts.
CHANGE_PARTS = 10


def _with_week_before(counts: DataFrame, *keys: str) -> DataFrame:
    """Messages of each day and of the seven days before it, for all days on which either has any.

    Each count is handed to its own day and to the seven after it, so a key
    that is absent on a day still has a row there.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(WEEK_DAYS))).alias("ahead")
    today = F.col("ahead") == 0
    return (counts.select("*", ahead).groupBy(*keys, F.date_add("day", F.col("ahead")).alias("day"))
            .agg(F.coalesce(F.sum(F.when(today, F.col("messages"))), F.lit(0)).alias("messages"),
                 F.coalesce(F.sum(F.when(~today, F.col("messages"))), F.lit(0)).alias("week_messages")))


def host_template_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Templates whose share of a host's messages changed by a tenth or more against the week before.

    A template masks digit runs and goes with its program. Hosts count on days
    with at least ten messages, and at least ten in the seven days before.
    """
    (messages,) = tables(spark, data_dir, "messages")
    rows = decoded_ok_rows(messages, ["host_key", "ident", "message", "time_stamp", "publish_time"],
                           where=F.col("host").isNotNull() & F.col("message").isNotNull())
    counts = rows.groupBy("host_key", F.to_date(F.coalesce("time_stamp", "publish_time")).alias("day"), "ident",
                          mask_digits(F.col("message")).alias("template")).agg(F.count("*").alias("messages"))
    hosts = _with_week_before(counts.groupBy("host_key", "day").agg(F.sum("messages").alias("messages")), "host_key")
    busy = hosts.where((F.col("messages") >= LEAST_MESSAGES) & (F.col("week_messages") >= LEAST_MESSAGES)).select(
        "host_key", "day", F.col("messages").alias("all"), F.col("week_messages").alias("week_all"))
    change = F.abs(F.col("messages") * F.col("week_all") - F.col("week_messages") * F.col("all"))
    return (_with_week_before(counts, "host_key", "ident", "template").join(busy, ["host_key", "day"])
            .where(CHANGE_PARTS * change >= F.col("all") * F.col("week_all"))
            .select("host_key", "day", "ident", "template", (F.col("messages") / F.col("all")).alias("share"),
                    (F.col("week_messages") / F.col("week_all")).alias("prev_share")))
