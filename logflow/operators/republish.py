"""Log rows back into the payloads of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.operators.decode import decode_messages
from logflow.schema import LOG_COLUMNS

# The keys of a payload and the columns of a log row that hold their text.
KEY_COLUMNS = {"time": "time_original", "host": "host", "ident": "ident", "environment": "environment",
               "role": "role", "message": "message"}


def payloads_of_rows(rows: DataFrame) -> DataFrame:
    """One row ``value`` per log row: a payload that decodes to that very row.

    An error row holds its payload as it came, so that is used again. For other
    rows an object is written. Stored text is escaped like the text between the
    quotes of a JSON string, so it goes in unchanged. NULL columns are left out.
    """
    stored = rows.select(F.struct(*LOG_COLUMNS).alias("stored"), F.col("message").alias("payload"))
    decoded = decode_messages(stored, "payload", keep=["stored"])
    texts = {"parsed_time": F.col("stored.time_stamp").cast("string"),
             **{key: F.col(f"stored.{column}") for key, column in KEY_COLUMNS.items()}}
    # concat gives NULL for a NULL text, which concat_ws then leaves out.
    pairs = [F.concat(F.lit(f'"{key}":"'), text, F.lit('"')) for key, text in texts.items()]
    written = F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))
    same = F.struct(*LOG_COLUMNS).eqNullSafe(F.col("stored"))
    return decoded.select(F.when(same, F.col("stored.message")).otherwise(written).alias("value"))
