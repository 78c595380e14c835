"""Table-wide syslog parsing: matched records, quarantined lines, event times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.syslog import (
    FAIL2BAN_GROUPS, FAIL2BAN_LINE, ISO_LINE, PRIORITY_PREFIX, SYSLOG_GROUPS, infer_syslog_timestamp, syslog_field,
    syslog_matches, syslog_parts,
)
from logflow.functions.text import basename
from logflow.functions.timefmt import parse_event_time

# The files the shipping agent follows, and the tag each one gets.
FOLLOWED_FILES = {
    "auth.log": "system.auth",
    "fail2ban.log": "system.fail2ban",
    "kern.log": "system.kern",
    "syslog": "system.syslog",
}


def with_match_flag(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``matched``: whether the whole line fits the syslog grammar."""
    return lines.withColumn("matched", F.coalesce(syslog_matches(F.col(value_col)), F.lit(False)))


def parse_syslog(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Matching lines split into time, host, ident, pid and message.

    Lines that do not match give no row (see ``unmatched_lines``). The regex
    runs twice per line: once to test, once to cut out all five groups.
    """
    if keep is None:
        keep = [c for c in lines.columns if c != value_col]
    matched = lines.where(syslog_matches(F.col(value_col)))
    parts = matched.select(*keep, syslog_parts(F.col(value_col)).alias("_p"))
    return parts.select(
        *keep,
        F.col("_p")[3].alias("time"),
        F.col("_p")[0].alias("host"),
        F.col("_p")[1].alias("ident"),
        F.nullif(F.col("_p")[2], F.lit("")).alias("pid"),
        F.col("_p")[4].alias("message"),
    )


def parse_other_formats(lines: DataFrame, anchor_col: str, keep: list[str]) -> DataFrame:
    """Lines in another known format, with ``format``, the parts of a syslog record and ``own_time``.

    ``pri``: a classic line behind a ``<priority>``, dated relative to
    ``anchor_col``. ``iso``: the same parts with a full ISO time. ``fail2ban``:
    that program's own format, which names no host. Other lines give no row.
    """
    value = F.col("value")
    classic = F.regexp_replace(value, PRIORITY_PREFIX, "")
    known = lines.withColumn("format", F.when(value.rlike(PRIORITY_PREFIX) & syslog_matches(classic), "pri")
                             .when(value.rlike(ISO_LINE), "iso").when(value.rlike(FAIL2BAN_LINE), "fail2ban"))

    def part(name: str) -> Column:
        iso = F.regexp_extract(value, ISO_LINE, SYSLOG_GROUPS[name])
        group = FAIL2BAN_GROUPS.get(name)
        own = F.regexp_extract(value, FAIL2BAN_LINE, group) if group else F.lit(None)
        found = F.when(F.col("format") == "pri", syslog_field(classic, name)).when(F.col("format") == "iso", iso).otherwise(own)
        return F.nullif(found, F.lit("")) if name == "pid" else found

    parsed = known.where("format is not null").select(*keep, "format", *[part(name).alias(name) for name in SYSLOG_GROUPS])
    full = parse_event_time(F.translate("time", ",", "."))
    return parsed.withColumn("own_time", F.when(
        F.col("format") == "pri", infer_syslog_timestamp(F.col("time"), F.col(anchor_col))).otherwise(full))


def unmatched_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines the grammar rejects, unchanged, so nothing is lost silently."""
    return lines.where(~F.coalesce(syslog_matches(F.col(value_col)), F.lit(False)))


def with_syslog_timestamp(records: DataFrame, anchor_col: str,
                          time_col: str = "time", out_col: str = "parsed_time") -> DataFrame:
    """Add ``out_col``: the syslog time given a year relative to ``anchor_col``."""
    return records.withColumn(out_col, infer_syslog_timestamp(F.col(time_col), F.col(anchor_col)))


def with_file_kind(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``file``: the basename of the landed file's path."""
    return files.withColumn("file", basename(F.col(path_col)))


def landing_copies(files: DataFrame) -> DataFrame:
    """One row per (host, path): the kept landing and how many landings it had.

    The kept landing is the earliest, ties to the smaller file_id. This is a
    plain aggregation (minimum of a struct), so copies are combined before
    the shuffle and a host with many files does not pile up in one task.
    """
    first = F.min(F.struct("landed_at", "file_id", "tag")).alias("_first")
    return (files.groupBy("host", "path")
            .agg(first, F.count(F.lit(1)).alias("copies"))
            .select(F.col("_first.file_id").alias("file_id"), "host", "path",
                    F.col("_first.tag").alias("tag"), F.col("_first.landed_at").alias("landed_at"),
                    "copies"))


def kept_landings(files: DataFrame) -> DataFrame:
    """Landings to count lines from: one per (host, path).

    Re-landed copies of a file hold identical lines, so reports that must not
    count a line twice read only kept landings.
    """
    return landing_copies(files).drop("copies")


def followed_files(files: DataFrame) -> DataFrame:
    """Landings of the four followed files only."""
    return files.where(basename(F.col("path")).isin(*FOLLOWED_FILES))
