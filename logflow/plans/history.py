"""What the log says about how hosts were configured over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.functions.text import lower_trim
from logflow.operators.messages import decoded_ok_rows
from logflow.plans.common import tables


def _merge_neighbours(rows: DataFrame, *keys: str) -> DataFrame:
    """Neighbours in time with equal environment and role as one row, the first, with all their messages."""
    order = Window.partitionBy(*keys).orderBy("time_stamp", "msg_id")
    config = F.struct("environment", "role")
    changed = (~config.eqNullSafe(F.lag(config).over(order))).cast("int")
    return (rows.withColumn("_changed", changed).withColumn("_run", F.sum("_changed").over(order))
            .groupBy(*keys, "environment", "role", "_run")
            .agg(F.min(F.struct("time_stamp", "msg_id")).alias("_first"), F.sum("messages").alias("messages"))
            .select(*keys, "environment", "role", "_first.*", "messages"))


def agent_config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a host's agent reported one environment and role.

    Messages are merged within each host's days first, so a noisy host is
    spread over many tasks and only its changes meet in one.
    """
    (messages,) = tables(spark, data_dir, "messages")
    known = [F.col(c).isNotNull() for c in ("host", "time_stamp", "environment", "role")]
    rows = decoded_ok_rows(messages, ["host_key", "time_stamp", "environment", "role"],
                           where=known[0] & known[1] & known[2] & known[3])
    reports = rows.select("host_key", "time_stamp", "msg_id", F.to_date("time_stamp").alias("day"),
                          lower_trim(F.col("environment")).alias("environment"),
                          lower_trim(F.col("role")).alias("role"), F.lit(1).alias("messages"))
    periods = _merge_neighbours(_merge_neighbours(reports, "host_key", "day"), "host_key")
    order = Window.partitionBy("host_key").orderBy("time_stamp", "msg_id")
    return periods.select(
        "host_key", F.row_number().over(order).cast("long").alias("period"), "environment", "role",
        F.col("time_stamp").alias("valid_from"), F.lead("time_stamp").over(order).alias("valid_to"), "messages")
