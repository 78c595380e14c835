"""The shipping agent as a stream: landed lines to messages and a quarantine.

Landed lines carry their file's host, path, tag and landing time. Lines that
fit the syslog grammar are enriched by the steps of their tag and published to
a message folder; the others go to a quarantine table unchanged:

* any tag other than the two below: parse_time (year inferred from the
  landing time), then enrich, then publish;
* ``enrich`` or ``enrich.*``: enrich, then publish;
* ``ship``: publish as parsed.

Enriching sets host to the file's host and environment and role from the
inventory row valid at the landing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logflow.functions.syslog import infer_syslog_timestamp
from logflow.operators.records import STEPS_ALL, STEPS_PUBLISH, encode_record, join_inventory_as_of, routing_steps
from logflow.operators.syslog import parse_other_formats, parse_syslog, unmatched_lines
from logflow.schema import QUARANTINED_LINE, RECOVERED_RECORD, SHIPPED_RECORD
from logflow.streaming.queries import start_parquet

LINE_COLUMNS = ["file_id", "line_no", "file_host", "tag", "landed_at"]


def ship_records(landed: DataFrame, machines: DataFrame) -> DataFrame:
    """The message of each landed line that parses, on batch and streaming frames."""
    records = parse_syslog(_for_parsing(landed), keep=LINE_COLUMNS).withColumn(
        "own_time", infer_syslog_timestamp(F.col("time"), F.col("landed_at")))
    return encode_record(_routed(records, machines)).select(*SHIPPED_RECORD.fieldNames())


def recover_records(landed: DataFrame, machines: DataFrame) -> DataFrame:
    """The message of each landed line in one of the other known formats, and the ``format``."""
    records = parse_other_formats(_for_parsing(landed), "landed_at", keep=LINE_COLUMNS)
    return encode_record(_routed(records, machines, "format")).select(*RECOVERED_RECORD.fieldNames())


def _for_parsing(landed: DataFrame) -> DataFrame:
    return landed.select("file_id", "line_no", "value", F.col("host").alias("file_host"), "tag", "landed_at")


def _routed(records: DataFrame, machines: DataFrame, *more: str) -> DataFrame:
    """Take parsed lines, each with its ``own_time``, through the steps of their tag."""
    steps = routing_steps(F.col("tag"))
    enriched = F.col("_steps") != F.lit(STEPS_PUBLISH)
    routed = records.withColumns({
        "_steps": steps,
        "parsed_time": F.when(steps == F.lit(STEPS_ALL), F.col("own_time")),
    })
    joined = join_inventory_as_of(routed, machines, "file_host", "landed_at")
    return joined.select(
        "file_id", "line_no", *more, "tag", "time", "parsed_time",
        F.when(enriched, F.col("file_host")).otherwise(F.col("host")).alias("host"),
        "ident", "pid", "message",
        F.when(enriched, F.col("inv_environment")).alias("environment"),
        F.when(enriched, F.col("inv_role")).alias("role"),
    )


def start_quarantine(landed: DataFrame, quarantine: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Stream the lines that the syslog grammar rejects into their own table."""
    rejected = unmatched_lines(landed).select(*QUARANTINED_LINE.fieldNames())
    return start_parquet(rejected, quarantine, checkpoint, trigger)


def start_shipping(landed: DataFrame, machines: DataFrame, topic: str, quarantine: str, checkpoint: str,
                   trigger: dict | None = None) -> list[StreamingQuery]:
    """Start publishing landed lines to ``topic`` and setting the rest aside.

    The two queries keep their own records of consumed files below
    ``checkpoint``, so each resumes where it stopped. Both flush every ten
    seconds unless ``trigger`` says otherwise.
    """
    return [start_parquet(ship_records(landed, machines), topic, f"{checkpoint}/publish", trigger),
            start_quarantine(landed, quarantine, f"{checkpoint}/quarantine", trigger)]
