"""Repair of error rows, and upserts that leave other id ranges alone. All payloads are made up."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from logflow.operators.merge import MERGED_ROW, read_merged, replace_rows, touched_rows
from logflow.plans import load
from logflow.sources.tables import read_table
from tests.plain_rules import classify, escape, format_row, infer_year, parse_line

PUBLISHED = datetime(2024, 1, 5, 12)
PAYLOADS = {
    1: '{"host":"a","message":"fine"}',
    2: '{"host":7,"ident":"x","message":"m\\n","parsed_time":"2024-01-04","role":["r"]}',
    3: "Dec 31 23:59:58 web-1 sshd[7]: a \"b\"",
    4: "junk", 5: None, 6: "[1]", 7: '{"host":{"a":1},"host":"last","time":false}',
}


def _data(spark, folder):
    rows = [(i, PUBLISHED, "s", value) for i, value in PAYLOADS.items()]
    rows.append(rows[1])
    schema = "msg_id long, publish_time timestamp, sender string, value string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/messages.parquet")
    return folder


def test_usable_fields_and_syslog_lines_are_saved(spark, scratch):
    data_dir, root = _data(spark, f"{scratch}/in"), f"{scratch}/out"
    rows = {r.msg_id: tuple(r)[2:] for r in load.repair_error_rows(spark, data_dir, root).collect()}
    assert rows == {
        2: ("fields", datetime(2024, 1, 4), None, None, "x", None, None, "m\\n"),
        3: ("syslog", datetime(2023, 12, 31, 23, 59, 58), "Dec 31 23:59:58", "web-1", "sshd", None, None, 'a \\"b\\"'),
        4: (None, None, None, "ParseException", "Exception", "invalid JSON", None, "junk"),
        5: (None, None, None, "ParseException", "Exception", "invalid JSON", None, None),
        6: (None, None, None, "Exception", "Exception", "not a JSON object", None, "[1]"),
        7: ("fields", None, None, "last", None, None, None, None),
    }
    table = f"{root}/logs/log_by_msg_id"
    stored = {r.msg_id: (r.status, r.reason, r.host) for r in read_merged(spark, table).collect()}
    assert stored == {1: ("ok", None, "a"), 2: ("ok", None, None), 3: ("ok", None, "web-1"), 7: ("ok", None, "last"),
                      4: ("ParseException", "invalid JSON", "ParseException"),
                      5: ("ParseException", "invalid JSON", "ParseException"),
                      6: ("Exception", "not a JSON object", "Exception")}
    assert load.repair_table(spark, table) == 0


def test_whole_table_follows_the_plain_rules(spark, sf001, scratch):
    messages = {r.msg_id: r for r in read_table(spark, sf001, "messages").collect()}
    found = {r.msg_id: r for r in load.repair_error_rows(spark, sf001, scratch).collect()}
    errors = {i: m for i, m in messages.items() if classify(m.value)[0] != "ok"}
    assert found.keys() == errors.keys() and len(errors) > 100
    seen = set()
    for i, message in errors.items():
        status, reason = classify(message.value)[:2]
        row, repair = tuple(found[i])[3:], found[i].repair
        line = parse_line(message.value) if status == "ParseException" and message.value else None
        if reason.startswith("non-string"):
            kept = {k: v for k, v in json.loads(message.value).items() if isinstance(v, str) or k == "parsed_time"}
            expected = ("fields", format_row(json.dumps(kept)))
        elif line:
            time, host, ident, _, text = line
            expected = ("syslog", (infer_year(time, message.publish_time), escape(time), escape(host), escape(ident),
                                   None, None, escape(text)))
        else:
            expected = (None, format_row(message.value))
        assert (repair, row) == (expected[0], tuple(expected[1])[-7:])
        seen.add(repair)
    assert seen == {"fields", "syslog", None}


def test_upserts_read_and_write_only_touched_ranges(spark, scratch):
    def rows(ids, host):
        return spark.createDataFrame([(i,) for i in ids], "msg_id long").select(
            "msg_id", *[(F.lit(host) if f.name == "host" else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in MERGED_ROW.fields[1:-1]])

    table = f"{scratch}/t"
    for ids, host in (([1, 5, 11, 25], "old"), ([11, 12], "new")):
        batch = rows(ids, host)
        replace_rows(spark, batch, batch.select("msg_id"), table, width=10)
    stored = {r.msg_id: r.host for r in read_merged(spark, table).collect()}
    assert stored == {1: "old", 5: "old", 11: "new", 12: "new", 25: "old"}
    ids = spark.createDataFrame([(11, 1)], "msg_id long, id_range long")
    plan = touched_rows(spark.read.schema(MERGED_ROW).parquet(table), ids)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(id_range" in plan or "PartitionFilters: [(id_range" in plan
