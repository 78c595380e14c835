"""Restoring the log table from its text archive, against a plain reading of the files; and the way back."""

import json
import random

import pytest
from pyspark.sql import functions as F

from logflow.operators.decode import format_log_rows
from logflow.operators.restore import archive_lines, archived_payloads
from logflow.plans import load
from logflow.schema import LOG_COLUMNS, LOG_ROW
from logflow.sources.tables import read_table

# Made-up lines: payloads, pieces of printed objects, and lone brackets.
PIECES = ["{", "}", "{", "}", '"a":1', '"a":1,', '"b":{', "},", "[", "]", "", " ", "{\r", '{"x":1}', "junk", '"c":', "junk,"]


def payloads_by_reading(lines):
    at = 0
    while at < len(lines):
        end = next((j for j in range(at + 1, len(lines)) if lines[j] == "}"), None) if lines[at] == "{" else None
        text = "\n".join(lines[at:end + 1]) if end else None
        try:
            json.loads(text or "")
            yield text
            at = end + 1
        except ValueError:
            yield lines[at]
            at += 1


@pytest.mark.parametrize("split_bytes", [40, 1 << 20])
def test_payloads_equal_a_plain_reading(spark, scratch, split_bytes):
    pick = random.Random(4)
    printed = ['{', '  "a": {', '    "b": [1,', '2]', '', '  }', '}']
    expected = []
    for number in range(6):
        lines = []
        for _ in range(60):
            lines += printed if pick.random() < 0.2 else [pick.choice(PIECES)]
        expected += payloads_by_reading(lines)
        spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{scratch}/a/{number}")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        found = archived_payloads(archive_lines(spark, f"{scratch}/a/*")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(r.value for r in found) == sorted(expected)


def test_restored_table_equals_the_loaded_one(spark, sf001, scratch):
    restored = load.restore_from_archive(spark, sf001, scratch)
    payloads = read_table(spark, sf001, "messages").where("value is not null")
    printed = F.col("value").rlike(r"(?s)^\{\n.*\n\}$") & ~F.col("value").rlike(r"(?s)\n\}\n")
    intact = format_log_rows(payloads.where(~F.contains("value", F.lit("\n")) | printed)).select(*LOG_COLUMNS)
    assert payloads.where(printed).count() > 10
    assert intact.exceptAll(restored).count() == 0
    with pytest.raises(RuntimeError, match="still holds rows"):
        load.restore_table(spark, f"{scratch}/archive", f"{scratch}/logs/daily")


def test_republished_rows_load_as_they_were(spark, sf001, scratch):
    published = load.republish_from_log_table(spark, sf001, scratch)
    table = spark.read.schema(LOG_ROW).parquet(f"{scratch}/logs/daily")
    rows = published.select(*LOG_COLUMNS)
    assert rows.count() == table.count() and rows.exceptAll(table).count() == table.exceptAll(rows).count() == 0
    assert published.where("ident = 'Exception' and value is distinct from message").count() == 0
    assert load.republish_from_log_table(spark, sf001, scratch).count() == table.count()
