"""Save what error rows still hold: usable fields of bad messages, and plain syslog lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.syslog import infer_syslog_timestamp, syslog_fields, syslog_matches
from logflow.functions.text import escape_json_text
from logflow.operators.decode import (
    REASON_FIELD_PREFIX, REASON_INVALID, STATUS_OK, decode_messages, parse_payloads,
)
from logflow.schema import LOG_COLUMNS, PAYLOAD_STRING_KEYS

REPAIR_FIELDS = "fields"
REPAIR_SYSLOG = "syslog"


def _with_usable_fields(errors: DataFrame) -> DataFrame:
    """Rows of objects with a wrong type in some key, decoded without the values that are no strings."""
    bad = parse_payloads(errors.where(F.col("reason").startswith(REASON_FIELD_PREFIX)), "message")
    fields = [F.try_variant_get("_w", "$[0].parsed_time", "string").alias("parsed_time")]
    for key in PAYLOAD_STRING_KEYS:
        kind = F.schema_of_variant(F.try_variant_get("_w", f"$[0].{key}", "variant"))
        fields.append(F.when(kind == "STRING", F.try_variant_get("_w", f"$[0].{key}", "string")).alias(key))
    usable = bad.select("msg_id", "publish_time", F.to_json(F.struct(*fields)).alias("value"))
    return decode_messages(usable).select(
        "msg_id", "publish_time", F.lit(REPAIR_FIELDS).alias("repair"), "status", "reason", *LOG_COLUMNS)


def _from_syslog(errors: DataFrame) -> DataFrame:
    """Rows of payloads that are no JSON but a plain syslog line, dated by their publish time."""
    lines = errors.where((F.col("reason") == REASON_INVALID) & syslog_matches(F.col("message")))
    parts = syslog_fields(F.col("message"))
    none = F.lit(None).cast("string")
    columns = {"time_stamp": infer_syslog_timestamp(parts["time"], F.col("publish_time")),
               "time_original": escape_json_text(parts["time"]), "host": escape_json_text(parts["host"]),
               "ident": escape_json_text(parts["ident"]), "environment": none, "role": none,
               "message": escape_json_text(parts["message"])}
    return lines.select("msg_id", "publish_time", F.lit(REPAIR_SYSLOG).alias("repair"),
                        F.lit(STATUS_OK).alias("status"), none.alias("reason"),
                        *[columns[name].alias(name) for name in LOG_COLUMNS])


def repair_errors(errors: DataFrame) -> DataFrame:
    """Decoded error rows with ``repair``: how each was repaired, or NULL for one that stays as it is.

    ``fields``: the payload is an object with other values than strings among
    its string keys; those become NULL and the rest is decoded as usual.
    ``syslog``: the payload is a plain syslog line instead of JSON. Repaired
    rows have the status ``ok``. One row comes back for each row of ``errors``.
    """
    matches = F.coalesce(syslog_matches(F.col("message")), F.lit(False))
    hopeless = errors.where(~F.col("reason").startswith(REASON_FIELD_PREFIX)
                            & ~((F.col("reason") == REASON_INVALID) & matches))
    unchanged = hopeless.select("msg_id", "publish_time", F.lit(None).cast("string").alias("repair"),
                                "status", "reason", *LOG_COLUMNS)
    return _with_usable_fields(errors).unionByName(_from_syslog(errors)).unionByName(unchanged)
