"""The shipping stream over small made-up landings, and compaction of shards."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from logflow.plans import ship
from logflow.plans.common import RUN_TO_END, table_stream, tables
from logflow.schema import LOG_FILES, LOG_LINES, MACHINES, SHARDED_LOG_ROW
from logflow.sinks.compaction import compact_shards
from logflow.sinks.tables import append_batch, read_shards, read_table
from logflow.streaming.manifest import start_listing
from logflow.streaming.queries import run_to_end

LANDED = datetime(2024, 1, 2)
FILES = [(1, "web-1", "/landing/web-1/a/auth.log", "system.auth", LANDED),
         (2, "web-1", "/landing/web-1/a/syslog", "ship", LANDED),
         (3, "db-1", "/landing/db-1/a/user.log", "system.user", LANDED)]
LINES = [(1, 1, "Dec 31 23:59:58 WEB-1 sshd[7]: hello"), (1, 2, ""), (1, 3, "no syslog"),
         (2, 1, "Jan  1 00:00:01 relay cron: a \"b\""), (3, 1, "junk"), (3, 2, "Jan  1 00:00:02 db-1 su: x")]
MORE = [(2, 2, "Jan  1 00:00:03 relay cron: late"), (2, 3, "<13>junk")]
MACHINE = [(5, "web-1", "live", "web", "z1", datetime(2023, 1, 1), None)]


def _land(spark, folder, lines, mode="error"):
    spark.createDataFrame(lines, LOG_LINES).repartition(2).write.mode(mode).parquet(f"{folder}/log_lines.parquet")


def _data(spark, folder, lines, files=FILES):
    _land(spark, folder, lines)
    spark.createDataFrame(files, LOG_FILES).write.parquet(f"{folder}/log_files.parquet")
    spark.createDataFrame(MACHINE, MACHINES).write.parquet(f"{folder}/machines.parquet")
    return folder


def _values(rows):
    return {(r.file_id, r.line_no): json.loads(r.value) for r in rows.collect()}


def test_published_values_and_restart(spark, scratch):
    data_dir, root = _data(spark, f"{scratch}/in", LINES), f"{scratch}/out"
    first = {
        (1, 1): {"time": "Dec 31 23:59:58", "parsed_time": "2023-12-31 23:59:58", "host": "web-1", "ident": "sshd",
                 "pid": "7", "message": "hello", "environment": "live", "role": "web"},
        (2, 1): {"time": "Jan  1 00:00:01", "host": "relay", "ident": "cron", "message": 'a "b"'},
    }
    assert _values(ship.ship_syslog_files(spark, data_dir, root)) == first
    _land(spark, data_dir, MORE, "append")
    resumed = ship.ship_syslog_files(spark, data_dir, root)
    whole = ship.ship_syslog_files(spark, data_dir, f"{scratch}/whole")
    assert resumed.count() == 3 and resumed.exceptAll(whole).count() == 0 and whole.count() == 3


def test_lines_wait_for_their_manifest_row(spark, scratch):
    data_dir, root = _data(spark, f"{scratch}/in", LINES + MORE, FILES[:1]), f"{scratch}/out"
    lines = spark.createDataFrame(LINES + MORE, LOG_LINES)

    def outcomes():
        ship.ship_syslog_files(spark, data_dir, root)
        return {(r.file_id, r.line_no): r.outcome for r in ship.line_outcomes(lines, root).collect()}

    first = {(1, 1): "shipped", (1, 2): "quarantined", (1, 3): "quarantined"}
    assert outcomes() == {(f, n): first.get((f, n), "held") for f, n, _ in LINES + MORE}
    spark.createDataFrame(FILES[1:], LOG_FILES).write.mode("append").parquet(f"{data_dir}/log_files.parquet")
    then = first | {(2, 1): "shipped", (2, 2): "shipped", (2, 3): "quarantined", (3, 1): "ignored", (3, 2): "ignored"}
    assert outcomes() == then
    late = ship.ship_syslog_files(spark, data_dir, root)
    whole = ship.ship_syslog_files(spark, data_dir, f"{scratch}/whole")
    assert late.count() == whole.count() == 3 and late.exceptAll(whole).count() == 0


def test_lines_of_files_listed_before_need_no_streamed_row(spark, scratch):
    data_dir = _data(spark, f"{scratch}/in", LINES, FILES[:2])
    spark.createDataFrame([], LOG_FILES).write.parquet(f"{scratch}/none/log_files.parquet")
    lines, files = table_stream(spark, data_dir, "log_lines"), table_stream(spark, f"{scratch}/none", "log_files")
    run_to_end(start_listing(lines, files, *tables(spark, data_dir, "log_files"), f"{scratch}/landed",
                             f"{scratch}/checkpoint", RUN_TO_END))
    landed = {(r.file_id, r.line_no, r.value, r.path, r.landed_at) for r in spark.read.parquet(f"{scratch}/landed").collect()}
    assert landed == {(*line, FILES[line[0] - 1][2], LANDED) for line in LINES if line[0] < 3}


def test_loading_shipped_lines_again_adds_nothing(spark, scratch):
    data_dir, root = _data(spark, f"{scratch}/in", LINES), f"{scratch}/out"
    for lines, count in ((), 2), ((), 2), (MORE, 3):
        if lines:
            _land(spark, data_dir, lines, "append")
        rows = ship.ship_and_load_end_to_end(spark, data_dir, root)
        assert rows.count() == count == read_table(spark, f"{root}/logs/daily").count()
    loaded = {(r.file_id, r.line_no): (r.time_original, r.host, r.message) for r in rows.collect()}
    assert loaded == {(1, 1): ("Dec 31 23:59:58", "web-1", "hello"), (2, 1): ("Jan  1 00:00:01", "relay", 'a \\"b\\"'),
                      (2, 2): ("Jan  1 00:00:03", "relay", "late")}


def test_other_formats_leave_the_quarantine(spark, scratch):
    lines = [(1, 1, "<13>Dec 31 23:59:58 relay su: x"), (1, 2, "2024-01-01T01:00:00.1234567+01:00 relay cron[5]: a\tb"),
             (1, 3, "2024-01-01 02:03:04,567 fail2ban.actions [9]: Ban 192.0.2.1"), (1, 4, "junk"), (1, 5, "<13>junk"),
             (2, 1, "2024-02-30T00:00:00Z relay cron: never"), (2, 2, "2024-01-01 02:03:04,567 fail2ban [9]: x"),
             (3, 1, "<13>Dec 31 23:59:58 relay su: x"), (1, 6, "Jan  1 00:00:00 web-1 su: fine")]
    data_dir, root = _data(spark, f"{scratch}/in", lines), f"{scratch}/out"
    live = {"host": "web-1", "environment": "live", "role": "web"}
    expected = {
        (1, 1): ("pri", {"time": "Dec 31 23:59:58", "parsed_time": "2023-12-31 23:59:58", "ident": "su", "message": "x"} | live),
        (1, 2): ("iso", {"time": "2024-01-01T01:00:00.1234567+01:00", "parsed_time": "2024-01-01 00:00:00",
                         "ident": "cron", "pid": "5", "message": "a\tb"} | live),
        (1, 3): ("fail2ban", {"time": "2024-01-01 02:03:04,567", "parsed_time": "2024-01-01 02:03:04",
                              "ident": "fail2ban.actions", "pid": "9", "message": "Ban 192.0.2.1"} | live),
        (2, 1): ("iso", {"time": "2024-02-30T00:00:00Z", "host": "relay", "ident": "cron", "message": "never"}),
        (2, 2): ("fail2ban", {"time": "2024-01-01 02:03:04,567", "ident": "fail2ban", "pid": "9", "message": "x"}),
    }
    for _ in range(2):  # the second run finds nothing new
        found = ship.recover_quarantined_lines(spark, data_dir, root).collect()
        assert len(found) == 5 and {(r.file_id, r.line_no): (r.format, json.loads(r.value)) for r in found} == expected
    assert {r.parsed_time for r in found if r.format == "iso"} == {None, datetime(2024, 1, 1, 0, 0, 0, 123456)}
    assert {(r.file_id, r.line_no) for r in ship.quarantined_lines(spark, root).collect()} == {(1, 4), (1, 5)}


def test_lost_and_repeated_lines_are_found(spark, scratch):
    lines = LINES + MORE[:1] + [(1, 4, LINES[0][2])]  # a line that is there twice
    data_dir = _data(spark, f"{scratch}/in", lines)
    tables = [spark.createDataFrame(*t) for t in ((lines, LOG_LINES), (FILES, LOG_FILES), (MACHINE, MACHINES))]
    published = ship.ship_syslog_files(spark, data_dir, f"{scratch}/out")
    assert ship.reconcile(*tables, published).count() == 0
    faulty = published.where("message <> 'late' and line_no <> 4").union(published.where("ident = 'cron'"))
    found = {(r.host, r.pid, r.message, r.lines, r.messages) for r in ship.reconcile(*tables, faulty).collect()}
    assert found == {("web-1", "7", "hello", 2, 1), ("relay", None, 'a "b"', 1, 2)}


def test_rejected_lines_are_set_aside(spark, scratch):
    data_dir = _data(spark, f"{scratch}/in", LINES)
    rejected = ship.quarantine_unmatched_lines(spark, data_dir, f"{scratch}/out")
    want = {(1, 2, "", "web-1", FILES[0][2]), (1, 3, "no syslog", "web-1", FILES[0][2]),
            (3, 1, "junk", "db-1", FILES[2][2])}
    assert {tuple(r) for r in rejected.collect()} == want
    written = spark.read.parquet(f"{scratch}/out/logs/quarantine")
    assert {tuple(r) for r in written.collect()} == want
    rates = ship.ship_quarantine_rates(spark, data_dir, f"{scratch}/rates")
    assert {tuple(r) for r in rates.collect()} == {("web-1", "auth.log", LANDED.date(), 3, 2, 2 / 3),
                                                   ("web-1", "syslog", LANDED.date(), 1, 0, 0.0)}


def test_compaction_leaves_rows_in_fewer_files(spark, scratch):
    rows = spark.range(60).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in SHARDED_LOG_ROW.fields[:-2]],
        (F.col("id") % 20).cast("string").alias("message"),
        F.concat(F.lit("daily_2024010"), F.col("id") % 3).alias("shard"))
    for _ in range(3):
        append_batch(rows.repartition(4), f"{scratch}/daily", ("shard",))
    compact_shards(spark, f"{scratch}/daily", f"{scratch}/compacted", rows_per_file=40)
    before, after = read_shards(spark, f"{scratch}/daily"), read_shards(spark, f"{scratch}/compacted")
    assert after.count() == 180 and after.exceptAll(before).count() == 0
    files = after.select("shard", F.input_file_name().alias("file")).distinct().groupBy("shard").count().collect()
    assert len(files) == 3 and all(n <= 2 for _, n in files)
