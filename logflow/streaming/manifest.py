"""Landed lines meet their file's manifest row, whichever of the two arrives first.

Lines and manifest rows are two streams. A line whose file is not in the
manifest yet is held in the query's state until the row arrives, however long
that takes, and then goes on once. The state keeps the lines that still wait
and one manifest row per file, in a store that works from local disk and is
saved with the query's checkpoint.

Most files are listed before the query starts. Their lines are joined with the
manifest as a plain table, and only the other lines go by way of the state.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from logflow.schema import LANDED_LINE
from logflow.session import share_package
from logflow.streaming.queries import start_parquet

MANIFEST = "host string, path string, tag string, landed_at long"
LINE = "line_no int, value string"
LANDED = Row(*LANDED_LINE.fieldNames())


class HoldUntilListed(StatefulProcessor):
    """Per file: passes lines on with the file's manifest columns, or holds them until there are any."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.manifest = handle.getValueState("manifest", MANIFEST)
        self.held = handle.getListState("held", LINE)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        known, waiting = self.manifest.get(), []
        for row in rows:
            if row.line_no is None:
                if known is None:
                    known = (row.host, row.path, row.tag, row.landed_at)
                    self.manifest.update(known)
            elif known is None:
                waiting.append((row.line_no, row.value))
                if len(waiting) == 1000:
                    self.held.appendList(waiting)
                    waiting = []
            else:
                yield LANDED(key[0], row.line_no, row.value, *known)
        if known is None:
            if waiting:
                self.held.appendList(waiting)
            return
        for line_no, value in waiting:
            yield LANDED(key[0], line_no, value, *known)
        if self.held.exists():
            for line_no, value in self.held.get():
                yield LANDED(key[0], line_no, value, *known)
            self.held.clear()

    def close(self) -> None:
        pass


def lines_with_manifest(lines: DataFrame, files: DataFrame, listed_before: DataFrame) -> DataFrame:
    """Each streamed line once, with its file's host, path, tag and landing time, as soon as both are there.

    ``files`` is the whole manifest as a stream, ``listed_before`` the same
    table as it is now; a row that only the stream has is not missed.
    """
    share_package(lines.sparkSession)
    columns = LANDED_LINE.fieldNames()
    manifest = F.min(F.struct("host", "path", "tag", "landed_at")).alias("manifest")
    known = listed_before.groupBy("file_id").agg(manifest)
    ready = lines.join(known, "file_id").select("file_id", "line_no", "value", "manifest.*").select(*columns)
    others = lines.join(known, "file_id", "left_anti")
    listed = files.select("file_id", "host", "path", "tag", F.unix_micros("landed_at").alias("landed_at"))
    both = others.select("file_id", "line_no", "value").unionByName(listed, allowMissingColumns=True)
    landed = both.groupBy("file_id").transformWithState(
        HoldUntilListed(), f"file_id long, {LINE}, {MANIFEST}", outputMode="Append", timeMode="None")
    return ready.union(landed.withColumn("landed_at", F.timestamp_micros("landed_at")).select(*columns))


def start_listing(lines: DataFrame, files: DataFrame, listed_before: DataFrame, landed: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Stream lines into the folder ``landed`` once their files are in the manifest."""
    return start_parquet(lines_with_manifest(lines, files, listed_before), landed, checkpoint, trigger)
