import os
import json

import pandas as pd
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from logflow.functions.text import escape_json_text, json_may_need_escapes
from logflow.operators.decode import decode_messages, format_log_rows
from logflow.schema import MESSAGES
from logflow.sources.tables import read_table
from tests import plain_rules as ref

MESSAGE_CASES = [
    ('{"host":"a"}', "ok", None, "a"),
    ("{}", "ok", None, None),
    ('{"host":null}', "ok", None, None),
    ('{"HOST":"a"}', "ok", None, None),
    ('{"host":"a","pid":7}', "ok", None, "a"),
    ('{"host":"a","host":"b"}', "ok", None, "b"),
    ('{"parsed_time":"soon"}', "ok", None, None),
    ('{"parsed_time":5}', "ok", None, None),
    ('{"host":5}', "Exception", "non-string field: host", "Exception"),
    ('{"role":true}', "Exception", "non-string field: role", "Exception"),
    ('{"host":"a","message":{"x":1}}', "Exception", "non-string field: message", "Exception"),
    ("[1]", "Exception", "not a JSON object", "Exception"),
    ("42", "Exception", "not a JSON object", "Exception"),
    ('"x"', "Exception", "not a JSON object", "Exception"),
    ("null", "Exception", "not a JSON object", "Exception"),
    ("plain", "ParseException", "invalid JSON", "ParseException"),
    ('{"host":"a"', "ParseException", "invalid JSON", "ParseException"),
    ("{'host':'a'}", "ParseException", "invalid JSON", "ParseException"),
    ('{"host":"a"} x', "ParseException", "invalid JSON", "ParseException"),
    ('{"host":"a"}]', "ParseException", "invalid JSON", "ParseException"),
    ('{"host":"a"},{"host":"b"}', "ParseException", "invalid JSON", "ParseException"),
    ('{"host":"a",}', "ParseException", "invalid JSON", "ParseException"),
    ("", "ParseException", "invalid JSON", "ParseException"),
    (None, "ParseException", "invalid JSON", "ParseException"),
    # A payload that contains the decoder's own end-marker text.
    ('{"x":1},"\\uFDD0logflow-end\\uFDD1"]', "ParseException", "invalid JSON", "ParseException"),
    ('{"x":"\\uFDD0logflow-end\\uFDD1","host":"h"}', "ok", None, "h"),
    (' \n{"host":"a"}\t ', "ok", None, "a"),
]


def test_message_cases(spark):
    rows = [(i, v) for i, (v, *_rest) in enumerate(MESSAGE_CASES)]
    df = spark.createDataFrame(rows, "msg_id long, value string")
    out = {r.msg_id: r for r in format_log_rows(df).collect()}
    assert len(out) == len(MESSAGE_CASES)
    for i, (payload, status, reason, host) in enumerate(MESSAGE_CASES):
        got = out[i]
        assert (got.status, got.reason, got.host) == (status, reason, host), payload
        if status != "ok":
            assert got.ident == "Exception"
            assert got.environment == reason
            assert got.message == payload
            assert got.time_stamp is None and got.role is None and got.time_original is None


ESCAPE_CASES = [
    ('a/b"c\\d', 'a\\/b\\"c\\\\d'),
    ("\n\t", "\\n\\t"),
    ("\u0001\u007f", "\\u0001\\u007F"),
    ("—€", "\\u2014\\u20AC"),
    ("é😀", "é😀"),
    ("", ""),
    (None, None),
]


def test_escape_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in ESCAPE_CASES], "s string")
    got = [r.e for r in df.select(escape_json_text(F.col("s")).alias("e")).collect()]
    assert got == [b for _, b in ESCAPE_CASES]


def test_only_payloads_with_text_to_escape_are_searched_for_it(spark):
    payloads = [(json.dumps({"host": text}, ensure_ascii=False), text != escaped)
                for text, escaped in [*ESCAPE_CASES, ("plain [text], 1.5: x", "plain [text], 1.5: x")]]
    df = spark.createDataFrame(payloads, "value string, changed boolean")
    assert df.where(json_may_need_escapes(F.col("value")) != F.col("changed")).count() == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_escaped_text_decodes_back(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.e for r in df.select(escape_json_text(F.col("s")).alias("e")).collect()]
    for original, escaped in zip(texts, got):
        assert escaped == ref.escape(original)
        assert json.loads('"' + escaped + '"') == original


EVENT_TIMES = [
    ("2024-01-05 06:25:01", "2024-01-05 06:25:01"),
    ("2024-01-05T06:25:01+01:00", "2024-01-05 05:25:01"),
    ("2024-01-05T06:25:01Z", "2024-01-05 06:25:01"),
    ("2024-01-05", "2024-01-05 00:00:00"),
    ("2024-01-05 06:25:01.250", "2024-01-05 06:25:01.25"),
    ("2024-02-30 00:00:00", None),
    ("2024-01-05 24:00:00", None),
    ("06:25:01", None),
    ("2024", None),
    ("2024-01-05 06:25:01\n", None),
    (" 2024-01-05 06:25:01", None),
]


def test_event_times(spark):
    payloads = [(i, json.dumps({"parsed_time": t})) for i, (t, _) in enumerate(EVENT_TIMES)]
    df = spark.createDataFrame(payloads, "msg_id long, value string")
    out = {r.msg_id: r.time_stamp for r in format_log_rows(df).collect()}
    for i, (_, expected) in enumerate(EVENT_TIMES):
        want = None if expected is None else pd.Timestamp(expected).to_pydatetime()
        assert out[i] == want, EVENT_TIMES[i]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_format_log_rows_matches_plain_rules(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    messages = read_table(spark, data_dir, "messages")
    got = format_log_rows(messages).toPandas()
    src = messages.toPandas()
    assert len(got) == len(src)
    expected = [ref.format_row(v) for v in src["value"]]
    cols = ["status", "reason", "time_stamp", "time_original", "host", "ident", "environment",
            "role", "message"]
    got_rows = sorted(
        (tuple(None if pd.isna(x) else x for x in row)
         for row in got[cols].astype(object).itertuples(index=False, name=None)), key=repr)
    want_rows = sorted(
        (tuple(None if x is None else (pd.Timestamp(x) if i == 2 else x) for i, x in enumerate(row))
         for row in expected), key=repr)
    mismatches = [(g, w) for g, w in zip(got_rows, want_rows) if g != w]
    assert not mismatches, mismatches[:3]


def test_unescaped_law(spark, sf001):
    messages = read_table(spark, sf001, "messages")
    plain = format_log_rows(messages, escape=False)
    escaped = format_log_rows(messages)
    cols = ["time_original", "host", "ident", "environment", "role", "message"]
    again = plain.select("msg_id", "status", *[
        F.when(F.col("status") == "ok", escape_json_text(F.col(c))).otherwise(F.col(c)).alias(c)
        for c in cols])
    diff = again.exceptAll(escaped.select("msg_id", "status", *cols))
    assert diff.count() == 0


def test_one_parse_no_udf_no_shuffle(spark, sf001):
    # A plain scan: the decode itself must add no shuffle.
    messages = spark.read.schema(MESSAGES).parquet(f"{sf001}/messages.parquet")
    ok_only = format_log_rows(messages).where(F.col("status") == "ok")
    plan = ok_only._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_decode_keeps_columns(spark):
    df = spark.createDataFrame([(1, "s", '{"host":"h"}')], "msg_id long, sender string, value string")
    out = decode_messages(df)
    assert out.columns[:2] == ["msg_id", "sender"]
    assert out.first().host == "h"
