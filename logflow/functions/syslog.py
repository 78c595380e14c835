"""The classic syslog line grammar and yearless syslog times.

A classic line is ``Mmm dd HH:MM:SS host ident[pid]: message`` with the day
padded by a space and no year or zone. The grammar below is a Java regular
expression applied to the whole line; ``(?s)`` lets ``.`` match line
separators inside a line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 time, 2 host, 3 ident, 4 pid (optional), 5 message.
SYSLOG_LINE = (
    r"(?s)^([A-Z][a-z]{2} +\d{1,2} \d{2}:\d{2}:\d{2}) (\S+) ([^\s\[:]+)(?:\[(\d+)\])?:? *(.*)$"
)
SYSLOG_GROUPS = {"time": 1, "host": 2, "ident": 3, "pid": 4, "message": 5}

# Other formats that agents write, each with the groups it has of those above.
PRIORITY_PREFIX = r"^<\d{1,3}>"
ISO_LINE = (r"(?s)^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})) (\S+) ([^\s\[:]+)"
            r"(?:\[(\d+)\])?:? *(.*)\z")
FAIL2BAN_LINE = r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) ([^\s\[:]+)\s*\[(\d+)\]: *(.*)\z"
FAIL2BAN_GROUPS = {"time": 1, "ident": 2, "pid": 3, "message": 4}

# English month abbreviations in calendar order, as syslog writes them.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Time text: month, runs of spaces, day, one or more spaces, HH:mm:ss. Second 60
# is not a time of day here, although it would make a timestamp.
_TIME_TEXT = r"^([A-Za-z]+) +(\d{1,2}) +(\d{2}):(\d{2}):([0-5]\d)$"


def syslog_matches(line: Column) -> Column:
    """True when the whole line fits the syslog grammar (NULL for NULL)."""
    return line.rlike(SYSLOG_LINE)


def syslog_field(line: Column, name: str) -> Column:
    """One group of the grammar; pid is NULL when its group is absent."""
    value = F.regexp_extract(line, SYSLOG_LINE, SYSLOG_GROUPS[name])
    if name == "pid":
        value = F.nullif(value, F.lit(""))
    return value


def syslog_parts(line: Column) -> Column:
    """All five groups of a matching line from a single regex pass.

    The groups are rewritten as ``host TAB ident TAB pid TAB time TAB message``
    and split at the first four tabs. Host, ident and pid cannot hold a tab
    (they exclude white space) and the time text has none, so only the
    message, which comes last, may contain tabs. Use on matching lines only.
    """
    return F.split(F.regexp_replace(line, SYSLOG_LINE, "$2\t$3\t$4\t$1\t$5"), "\t", 5)


def syslog_fields(line: Column) -> dict[str, Column]:
    """time, host, ident, pid, message columns of a matching line."""
    parts = syslog_parts(line)
    return {
        "time": parts[3],
        "host": parts[0],
        "ident": parts[1],
        "pid": F.nullif(parts[2], F.lit("")),
        "message": parts[4],
    }


def _month_number(abbrev: Column) -> Column:
    mapping = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS, start=1)
                             for x in (F.lit(m), F.lit(i))])
    return F.element_at(mapping, abbrev)


def infer_syslog_timestamp(time_text: Column, anchor: Column) -> Column:
    """Give a yearless syslog time a year, relative to an anchor instant (a file's landing time).

    Candidates are the same month, day and time in the anchor's year minus
    one, the same year and plus one (UTC); impossible dates drop out. The
    result is the latest candidate no later than the anchor plus one day,
    or NULL when there is none.
    """
    limit = anchor + F.expr("INTERVAL 1 DAY")

    def latest(parts: Column) -> Column:
        day, hour, minute, second = [parts[i].cast("int") for i in range(1, 5)]
        candidates = F.array(*[
            F.try_make_timestamp(F.year(anchor) + F.lit(offset), _month_number(parts[0]), day, hour, minute,
                                 second.cast("decimal(8,6)"), F.lit("UTC")) for offset in (-1, 0, 1)])
        return F.array_max(F.filter(candidates, lambda candidate: candidate <= limit))

    # As the element of an array the parts are cut out once, not for every use in every candidate.
    parts = F.split(F.regexp_replace(time_text, _TIME_TEXT, "$1:$2:$3:$4:$5"), ":")
    return F.when(time_text.rlike(_TIME_TEXT), F.transform(F.array(parts), latest)[0])
