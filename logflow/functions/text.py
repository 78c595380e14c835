"""String column functions: JSON escaping, host keys, number masking.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-character escapes applied to stored text, backslash first so that the
# backslashes added by later steps are not doubled.
SIMPLE_ESCAPES = [
    ("\\", "\\\\"),
    ('"', '\\"'),
    ("/", "\\/"),
]
CONTROL_ESCAPES = [
    ("\b", "\\b"),
    ("\f", "\\f"),
    ("\n", "\\n"),
    ("\r", "\\r"),
    ("\t", "\\t"),
]

# Code points escaped as \uXXXX unless they have a two-character escape: C0 controls,
# DEL and C1 controls, and the general punctuation and currency block.
UNICODE_ESCAPE_CLASS = "[\\x00-\\x1f\\x7f-\\x9f\\u2000-\\u20ff]"


def _replaced(col: Column, escapes: list[tuple[str, str]]) -> Column:
    for raw, escaped in escapes:
        col = F.replace(col, F.lit(raw), F.lit(escaped))
    return col


def escape_json_text(col: Column) -> Column:
    """Escape text the way a JSON string body is escaped for storage.

    Backslash, quote and slash get a backslash; backspace, form feed,
    newline, return and tab become two-character escapes; other C0 and C1
    controls, DEL and U+2000-20FF become ``\\uXXXX`` (upper-case hex). NULL stays NULL.

    Only values holding a control or another rare code point take the long path:
    the text is cut into runs of ordinary characters and single rare ones, and
    each rare one is replaced.
    """
    simple = _replaced(col, SIMPLE_ESCAPES)
    pieces = F.regexp_extract_all(
        _replaced(simple, CONTROL_ESCAPES),
        F.lit(f"{UNICODE_ESCAPE_CLASS}|(?:(?!{UNICODE_ESCAPE_CLASS})[\\s\\S])+"), F.lit(0))
    rare_escaped = F.array_join(
        F.transform(
            pieces,
            lambda piece: F.when(
                piece.rlike(f"^{UNICODE_ESCAPE_CLASS}$"),
                F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(piece)), 4, "0")),
            ).otherwise(piece),
        ),
        "",
    )
    return F.when(col.rlike(UNICODE_ESCAPE_CLASS), rare_escaped).otherwise(simple)


def json_may_need_escapes(payload: Column) -> Column:
    """Whether a JSON text may hold a string that ``escape_json_text`` changes.

    Quotes, backslashes and controls within strings are written with a backslash.
    """
    return payload.rlike(UNICODE_ESCAPE_CLASS.replace("[", "[/\\\\"))


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def lower_trim(col: Column) -> Column:
    return F.lower(trim_space(col))


def host_key(col: Column) -> Column:
    """Normalise a host name: lower case, trimmed, cut before the first dot.

    ``WEB-1.example.com `` and ``web-1`` give the same key.
    """
    return F.substring_index(lower_trim(col), ".", 1)


def mask_digits(col: Column) -> Column:
    """Replace every maximal run of ASCII digits with ``#``."""
    return F.regexp_replace(col, "[0-9]+", "#")


def basename(col: Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(col, "/", -1)
