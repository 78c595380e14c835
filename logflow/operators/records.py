"""Agent-side record steps: routing by tag, enrichment, JSON encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.timefmt import format_plain_time
from logflow.operators.joins import INVENTORY_BROADCAST_ROWS, broadcast_if_small

# Routing rules, checked in this order, each a step list:
#   tag "ship"                           -> publish
#   tag "enrich" or starting "enrich."   -> enrich, publish
#   any other tag                        -> parse_time, enrich, publish
PUBLISH_TAG = "ship"
ENRICH_PREFIX = "enrich"
STEPS_PUBLISH = "publish"
STEPS_ENRICH = "enrich,publish"
STEPS_ALL = "parse_time,enrich,publish"

# Keys of a shipped message, in the order they are written.
SHIPPED_KEYS = ["time", "parsed_time", "host", "ident", "pid", "message", "environment", "role"]


def routing_steps(tag: Column) -> Column:
    """The comma-separated agent steps a record with this tag goes through."""
    return (F.when(tag == F.lit(PUBLISH_TAG), F.lit(STEPS_PUBLISH))
            .when((tag == F.lit(ENRICH_PREFIX)) | tag.startswith(ENRICH_PREFIX + "."),
                  F.lit(STEPS_ENRICH))
            .otherwise(F.lit(STEPS_ALL)))


def route(df: DataFrame, tag_col: str = "tag") -> DataFrame:
    """Add ``steps``, ``parsed_tag`` (after the time step) and ``out_tag``."""
    tag = F.col(tag_col)
    steps = routing_steps(tag)
    return df.withColumns({
        "steps": steps,
        "parsed_tag": F.when(steps == F.lit(STEPS_ALL),
                             F.concat(F.lit(ENRICH_PREFIX + "."), tag)).otherwise(tag),
        "out_tag": F.lit(PUBLISH_TAG),
    })


def inventory_columns(machines: DataFrame, prefix: str = "inv_") -> DataFrame:
    """Inventory columns renamed for joining, with a broadcast if size allows."""
    inv = machines.select(
        F.col("hostname").alias(f"{prefix}hostname"),
        F.col("machine_id").alias(f"{prefix}machine_id"),
        F.col("environment").alias(f"{prefix}environment"),
        F.col("role").alias(f"{prefix}role"),
        F.col("zone").alias(f"{prefix}zone"),
        F.col("valid_from").alias(f"{prefix}valid_from"),
        F.col("valid_to").alias(f"{prefix}valid_to"),
    )
    return broadcast_if_small(inv, INVENTORY_BROADCAST_ROWS)


def join_inventory_as_of(df: DataFrame, machines: DataFrame, key_col: str, time_col: str,
                         prefix: str = "inv_") -> DataFrame:
    """Left-join the inventory row of ``key_col`` valid at ``time_col``.

    Validity is ``valid_from <= t < valid_to`` with a NULL ``valid_to`` open;
    the periods of one host do not overlap, so each row matches at most once.
    The join is an equi-join on host name with a range condition; the
    inventory is small and fixed, so it is broadcast and hot hosts cannot
    skew the join.
    """
    inv = inventory_columns(machines, prefix)
    t = F.col(time_col)
    cond = (
        (F.col(key_col) == F.col(f"{prefix}hostname"))
        & (F.col(f"{prefix}valid_from") <= t)
        & (F.col(f"{prefix}valid_to").isNull() | (t < F.col(f"{prefix}valid_to")))
    )
    return df.join(inv, cond, "left")


def encode_record(df: DataFrame, out_col: str = "value") -> DataFrame:
    """Serialise each record as one JSON object in the shipped key order.

    NULL keys are omitted; parsed_time is written as ``yyyy-MM-dd HH:mm:ss``.
    """
    fields = []
    for key in SHIPPED_KEYS:
        col = F.col(key)
        if key == "parsed_time":
            col = format_plain_time(col)
        fields.append(col.alias(key))
    return df.withColumn(out_col, F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}))
