"""Records and metrics of micro-batches, over made-up messages."""

import time
from datetime import date, datetime

from logflow.plans import streams
from logflow.schema import LOG_ROW, MESSAGES
from logflow.sinks.fs import list_dirs, list_files
from logflow.sinks.tables import read_table
from logflow.sources.streams import read_topic_stream
from logflow.streaming.batches import BATCH_METRICS, read_records, start_recorded_load, store_batch_metrics
from logflow.streaming.queries import run_to_end, start_load
from logflow.streaming.state import read_results, replace_results


def _land(spark, folder, day, payloads):
    rows = [(day * 10 + i, datetime(2024, 1, day, 5), "s", value) for i, value in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def test_a_restart_neither_repeats_nor_loses_a_batch(spark, scratch):
    def run():
        stream = read_topic_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
        run_to_end(start_recorded_load(stream, f"{scratch}/t", f"{scratch}/r", f"{scratch}/c", {"availableNow": True}))
        return {(r.batch, r.day, r.rows, r.error_rows) for r in read_records(spark, f"{scratch}/r").collect()}

    _land(spark, f"{scratch}/topic", 1, ["{}", "junk", None, "[1]"])
    first = {(0, date(2024, 1, 1), 4, 3)}
    assert run() == first == run()
    _land(spark, f"{scratch}/topic", 2, ["{}"])
    assert run() == first | {(1, date(2024, 1, 2), 1, 0)}
    assert all(r.wall_s > 0 for r in read_records(spark, f"{scratch}/r").collect())
    assert read_table(spark, f"{scratch}/t", LOG_ROW).count() == 5


def test_timed_load_stores_its_error_counts(spark, scratch):
    _land(spark, f"{scratch}/topic", 1, ["{}", "junk", None, "[1]"])
    listener = store_batch_metrics(spark, f"{scratch}/metrics")
    query = start_load(spark, read_topic_stream(spark, f"{scratch}/topic"), f"{scratch}/t", f"{scratch}/c")
    try:
        query.processAllAvailable()
        _land(spark, f"{scratch}/topic", 2, ["{}", "junk"])
        begin = time.monotonic()
        query.processAllAvailable()
        assert time.monotonic() - begin > 2  # the next flush comes at its time, not at once
    finally:
        query.stop()
    expected = {(0, 4, 2, 1), (1, 2, 1, 0)}
    for _ in range(50):
        found = {tuple(r)[1:] for r in read_records(spark, f"{scratch}/metrics", BATCH_METRICS).collect()}
        if found == expected:
            break
        time.sleep(0.2)
    spark.streams.removeListener(listener)
    assert found == expected


def test_changed_results_replace_old_ones(spark, scratch):
    path, schema = f"{scratch}/results", "host string, day date, n long, last string"
    latest, files = {}, []
    for turn in range(4):
        rows = [(host, date(2024, 1, 1), turn, None) for host in ("a", "b", None, f"new-{turn % 2}")]
        replace_results(spark, spark.createDataFrame(rows, schema), path, ["host", "day"])
        latest |= {row[0]: row for row in rows}
        found = read_results(spark, path, schema).collect()
        assert {tuple(r) for r in found} == set(latest.values()) and len(found) == len(latest)
        files.append(sum(len(list_files(spark, f"{path}/{part}")) for part in list_dirs(spark, path)))
    assert files[1] == files[3]


def test_a_stream_adds_to_its_results(spark, scratch):
    for day in (1, 2):
        _land(spark, f"{scratch}/in/messages.parquet", day, ["{}", "junk", "junk"])
        found = streams.stream_error_counts_per_minute(spark, f"{scratch}/in", f"{scratch}/out").collect()
        expected = {(datetime(2024, 1, d, 5), s, n) for d in range(1, day + 1) for s, n in (("ok", 1), ("ParseException", 2))}
        assert {(r.window_start, r.status, r.messages) for r in found} == expected
