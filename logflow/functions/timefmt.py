"""Timestamp parsing and rendering for message and syslog times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted forms of a message's parsed_time: a date, optionally followed by
# a space or T, a time with optional fraction, and an optional Z or +-HH:MM.
# \z anchors at the very end, so a trailing line break does not pass.
EVENT_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)?\z"
)


def parse_event_time(text: Column) -> Column:
    """Timestamp from a parsed_time text, or NULL when it is not one.

    Text without a zone is UTC. The shape is checked first because a bare
    cast is lenient (it accepts ``2024`` or a time alone); the cast then
    rejects impossible dates and times such as Feb 30 or 24:00:00.
    """
    has_zone = text.rlike(r"(?:Z|[+-]\d{2}:\d{2})\z")
    is_date_only = F.length(text) == 10
    normalised = (
        F.when(is_date_only, F.concat(text, F.lit(" 00:00:00Z")))
        .when(has_zone, text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(text.rlike(EVENT_TIME_PATTERN), normalised.try_cast("timestamp"))


def syslog_time_text(ts: Column) -> Column:
    """Render a timestamp as syslog time text in UTC: ``Jan  5 06:25:01``."""
    return F.concat(
        F.date_format(ts, "MMM"), F.lit(" "),
        F.lpad(F.date_format(ts, "d"), 2, " "), F.lit(" "),
        F.date_format(ts, "HH:mm:ss"),
    )


def format_plain_time(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
