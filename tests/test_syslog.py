from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logflow.functions.syslog import infer_syslog_timestamp
from logflow.operators.records import route
from logflow.operators.syslog import parse_syslog, unmatched_lines
from logflow.plans import ship
from tests import plain_rules as ref

LINES = [
    ("Jan  5 06:25:01 web1 sshd[812]: Failed password for root",
     ("Jan  5 06:25:01", "web1", "sshd", "812", "Failed password for root")),
    ("Jan 15 23:59:59 db1 kernel: [12.5] eth0: link up",
     ("Jan 15 23:59:59", "db1", "kernel", None, "[12.5] eth0: link up")),
    ("Feb 29 00:00:00 mx1 postfix/smtpd[9]: connect",
     ("Feb 29 00:00:00", "mx1", "postfix/smtpd", "9", "connect")),
    ("Jan  5 06:25:02 web1 last message repeated 3 times",
     ("Jan  5 06:25:02", "web1", "last", None, "message repeated 3 times")),
    ("Jan  5 06:25:02 web1 app[1]: tab\there\tand\ttabs",
     ("Jan  5 06:25:02", "web1", "app", "1", "tab\there\tand\ttabs")),
    ("Jan  5 06:25:02 web1 app: line sep\r",
     ("Jan  5 06:25:02", "web1", "app", None, "line sep\r")),
    ("2024-01-05 06:25:01,123 fail2ban.actions [77]: Ban 192.0.2.7", None),
    ("garbage", None),
    ("", None),
    ("<13>Jan  5 06:25:01 web1 sshd[1]: x", None),
]


def test_syslog_lines(spark):
    df = spark.createDataFrame([(i, 1, v) for i, (v, _) in enumerate(LINES)],
                               "file_id long, line_no int, value string")
    parsed = {r.file_id: (r.time, r.host, r.ident, r.pid, r.message)
              for r in parse_syslog(df, keep=["file_id", "line_no"]).collect()}
    rejected = {r.file_id for r in unmatched_lines(df).collect()}
    for i, (_, expected) in enumerate(LINES):
        if expected is None:
            assert i in rejected and i not in parsed
        else:
            assert parsed[i] == expected and i not in rejected


YEARS = [
    ("Jan  5 06:25:01", datetime(2024, 1, 31), datetime(2024, 1, 5, 6, 25, 1)),
    ("Dec 31 23:59:59", datetime(2024, 1, 1, 0, 0, 5), datetime(2023, 12, 31, 23, 59, 59)),
    ("Jan  1 00:00:02", datetime(2023, 12, 31, 23, 59, 58), datetime(2024, 1, 1, 0, 0, 2)),
    ("Feb 29 12:00:00", datetime(2024, 3, 1), datetime(2024, 2, 29, 12, 0, 0)),
    ("Feb 29 12:00:00", datetime(2023, 3, 1), None),
    ("Feb 30 12:00:00", datetime(2024, 3, 1), None),
    ("Foo  1 12:00:00", datetime(2024, 3, 1), None),
]


def test_year_inference(spark):
    df = spark.createDataFrame([(i, t, r) for i, (t, r, _) in enumerate(YEARS)],
                               "i int, time string, ref timestamp")
    got = {r.i: r.ts for r in df.select(
        "i", infer_syslog_timestamp(F.col("time"), F.col("ref")).alias("ts")).collect()}
    for i, (_, _, expected) in enumerate(YEARS):
        assert got[i] == expected, YEARS[i]


@pytest.mark.parametrize("tag,steps,parsed", [
    ("system.auth", "parse_time,enrich,publish", "enrich.system.auth"),
    ("shipping", "parse_time,enrich,publish", "enrich.shipping"),
    ("enrich.system.auth", "enrich,publish", "enrich.system.auth"),
    ("enrich", "enrich,publish", "enrich"),
    ("enrichment", "parse_time,enrich,publish", "enrich.enrichment"),
    ("ship", "publish", "ship"),
    ("Ship", "parse_time,enrich,publish", "enrich.Ship"),
])
def test_routing(spark, tag, steps, parsed):
    row = route(spark.createDataFrame([(tag,)], "tag string")).first()
    assert (row.steps, row.parsed_tag, row.out_tag) == (steps, parsed, "ship")


def test_a_time_is_cut_into_its_parts_once(spark):
    lines = spark.range(1).selectExpr("cast(id as string) text", "timestamp_seconds(id) landed")
    found = lines.select(infer_syslog_timestamp(F.col("text"), F.col("landed")).alias("found"))
    plan = found._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("regexp_") == 1
