"""Decode topic messages into log rows, keeping malformed ones as error rows.

Every message gives exactly one row. A payload is classified as:

* ``ParseException`` / ``invalid JSON``: NULL, or not exactly one RFC 8259
  JSON text (single quotes, trailing commas and trailing text are rejected);
* ``Exception`` / ``not a JSON object``: valid JSON that is not an object;
* ``Exception`` / ``non-string field: <key>``: an object whose ``time``,
  ``host``, ``ident``, ``environment``, ``role`` or ``message`` holds a value
  that is neither a string nor null (the first such key in that order);
* ``ok`` otherwise. Missing or null keys give NULL; a repeated key keeps its
  last value.

Ok rows carry the six strings (escaped for storage by default) and
``time_stamp`` from ``parsed_time``. Error rows put the class in ``host``,
``Exception`` in ``ident``, the reason in ``environment`` and the raw payload
in ``message``.

How it runs: each payload is parsed once, by Spark's built-in JSON-to-variant
parser, as the text ``[<payload>,"<end marker>"]``. The parser stops at the
end of the first value and ignores anything after it, so wrapping the payload
in an array and requiring the end marker as the second element proves that
the payload is one complete value with nothing behind it. The decoded row is
then produced by a generator, which keeps Catalyst from copying the parse into
filters pushed down from later steps: a query that keeps only ok rows still
parses each message once. No UDF and no shuffle are involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.text import escape_json_text, json_may_need_escapes
from logflow.functions.timefmt import parse_event_time
from logflow.schema import LOG_COLUMNS, PAYLOAD_STRING_KEYS
from logflow.session import configure_session

STATUS_OK = "ok"
STATUS_PARSE_ERROR = "ParseException"
STATUS_SHAPE_ERROR = "Exception"
REASON_INVALID = "invalid JSON"
REASON_NOT_OBJECT = "not a JSON object"
REASON_FIELD_PREFIX = "non-string field: "

# End marker appended after the payload: its JSON text and its decoded value.
# To pass trailing text off as valid, a payload would have to end the wrapping
# array itself, after a string. Payloads with a quote before a closing bracket
# therefore get a marker longer than themselves, which they cannot contain.
END_MARKER_JSON = "\\uFDD0logflow-end\\uFDD1"
END_MARKER_VALUE = "\ufdd0logflow-end\ufdd1"

# Variant types that a string key may hold: a string or JSON null.
STRING_LIKE_TYPES = ("STRING", "VOID")

_DECODED_FIELDS = ["status", "reason"] + LOG_COLUMNS


def _wrapped(value: Column) -> tuple[Column, Column]:
    """The array text to parse and the marker expected as its element 1."""
    collides = value.rlike(r'"[ \t\n\r]*\]')
    long_marker = F.repeat(F.lit("x"), F.length(value) + 1)
    marker_json = F.when(collides, long_marker).otherwise(F.lit(END_MARKER_JSON))
    marker_value = F.when(collides, long_marker).otherwise(F.lit(END_MARKER_VALUE))
    text = F.concat(F.lit("["), value, F.lit(',"'), marker_json, F.lit('"]'))
    return text, marker_value


def _key_path(key: str) -> str:
    return f"$[0].{key}"


def parse_payloads(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_w``, the parsed wrapped payload (a variant), and ``_marker``."""
    configure_session(df.sparkSession)
    text, marker_value = _wrapped(F.col(value_col))
    return df.withColumns({
        "_w": F.try_parse_json(text),
        "_marker": marker_value,
    })


def payload_is_valid() -> Column:
    """After ``parse_payloads``: the payload is exactly one JSON value."""
    return F.coalesce(F.try_variant_get(F.col("_w"), "$[1]", "string") == F.col("_marker"),
                      F.lit(False))


def payload_is_object(value: Column) -> Column:
    """For a valid payload: it is an object (its first non-blank is ``{``)."""
    return value.rlike(r"^[ \t\n\r]*\{")


def _classified(df: DataFrame, value_col: str) -> DataFrame:
    """Columns derived from ``_w``: reason, decoded fields and whether any may need escapes."""
    w = F.col("_w")
    valid = payload_is_valid()
    is_object = payload_is_object(F.col(value_col))
    reason = F.when(~valid, F.lit(REASON_INVALID)).when(
        ~is_object, F.lit(REASON_NOT_OBJECT))
    for key in PAYLOAD_STRING_KEYS:
        kind = F.schema_of_variant(F.try_variant_get(w, _key_path(key), "variant"))
        bad = ~F.coalesce(kind, F.lit("VOID")).isin(*STRING_LIKE_TYPES)
        reason = reason.when(bad, F.lit(REASON_FIELD_PREFIX + key))
    cols = {
        "_reason": reason,
        "_escapes": json_may_need_escapes(F.col(value_col)),
        "_pt": F.try_variant_get(w, _key_path("parsed_time"), "string"),
    }
    for key in PAYLOAD_STRING_KEYS:
        cols[f"_f_{key}"] = F.try_variant_get(w, _key_path(key), "string")
    return df.withColumns(cols).drop("_w", "_marker")


def decode_messages(
    df: DataFrame,
    value_col: str = "value",
    escape: bool = True,
    keep: list[str] | None = None,
) -> DataFrame:
    """Decode ``value_col`` into ``status``, ``reason`` and the seven log columns.

    ``keep`` lists input columns carried through unchanged (default: every
    input column except the payload). One output row per input row; works on
    batch and streaming frames alike.
    """
    if keep is None:
        keep = [c for c in df.columns if c != value_col]
    parsed = parse_payloads(df.select(*keep, value_col), value_col)
    classified = _classified(parsed, value_col)

    ok = F.col("_reason").isNull()
    bad_status = F.when(F.col("_reason") == REASON_INVALID, F.lit(STATUS_PARSE_ERROR)).otherwise(
        F.lit(STATUS_SHAPE_ERROR))

    def text_field(key: str) -> Column:
        col = F.col(f"_f_{key}")
        return F.when(F.col("_escapes"), escape_json_text(col)).otherwise(col) if escape else col

    row = F.struct(
        F.when(ok, F.lit(STATUS_OK)).otherwise(bad_status).alias("status"),
        F.col("_reason").alias("reason"),
        F.when(ok, parse_event_time(F.col("_pt"))).alias("time_stamp"),
        F.when(ok, text_field("time")).alias("time_original"),
        F.when(ok, text_field("host")).otherwise(bad_status).alias("host"),
        F.when(ok, text_field("ident")).otherwise(F.lit(STATUS_SHAPE_ERROR)).alias("ident"),
        F.when(ok, text_field("environment")).otherwise(F.col("_reason")).alias("environment"),
        F.when(ok, text_field("role")).alias("role"),
        F.when(ok, text_field("message")).otherwise(F.col(value_col)).alias("message"),
    )
    # The generator is the plan boundary described in the module docstring.
    return classified.select(*keep, F.inline(F.array(row)))


def format_log_rows(df: DataFrame, escape: bool = True) -> DataFrame:
    """Messages to log rows: msg_id, publish_time, status, reason, seven columns."""
    keep = [c for c in ("msg_id", "publish_time") if c in df.columns]
    return decode_messages(df, keep=keep, escape=escape).select(*keep, *_DECODED_FIELDS)


def to_log_table_rows(decoded: DataFrame) -> DataFrame:
    """The seven stored columns of decoded rows."""
    return decoded.select(*LOG_COLUMNS)


def error_counts(decoded: DataFrame, *keys: str) -> DataFrame:
    """Count decoded rows per ``keys``, status and reason."""
    return decoded.groupBy(*keys, "status", "reason").agg(F.count(F.lit(1)).alias("messages"))


def error_metrics(decoded: DataFrame, name: str = "decode_outcomes") -> DataFrame:
    """Attach per-batch counts of failed messages by class as observed metrics.

    On a stream the counts of each micro-batch appear in the query progress
    under ``observedMetrics[name]``; on a batch frame, in an Observation.
    """
    return decoded.observe(
        name,
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("status") == STATUS_PARSE_ERROR).alias("parse_errors"),
        F.count_if(F.col("status") == STATUS_SHAPE_ERROR).alias("shape_errors"),
    )
