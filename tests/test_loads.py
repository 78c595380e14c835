from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logflow.operators.decode import format_log_rows
from logflow.operators.merge import merge_by_msg_id, read_merged
from logflow.plans import load, streams
from logflow.schema import LOG_COLUMNS, LOG_ROW
from logflow.sinks.tables import (
    SchemaMismatch, append_batch, ensure_table, read_table, shard_name, validate_suffix_pattern,
)
from logflow.sources.tables import read_table as read_source


def _messages(spark):
    rows = [
        (1, datetime(2024, 1, 5, 23, 59, 59, 900000), "a", '{"host":"a","parsed_time":"2024-01-04 10:00:00"}'),
        (1, datetime(2024, 1, 5, 23, 59, 59, 900000), "a", '{"host":"a","parsed_time":"2024-01-04 10:00:00"}'),
        (2, datetime(2024, 1, 6, 0, 0, 0), "b", "not json"),
        (3, datetime(2024, 1, 6, 7, 0, 0), None, None),
        (4, datetime(2024, 1, 6, 7, 30, 0), "b", '{"host":"b"}'),
    ]
    return spark.createDataFrame(rows, "msg_id long, publish_time timestamp, sender string, value string")


def test_load_table_equals_decode(spark, sf001, scratch):
    table = load.load_log_table(spark, sf001, root=scratch)
    decoded = format_log_rows(read_source(spark, sf001, "messages")).select(*LOG_COLUMNS)
    assert table.count() == decoded.count()
    assert table.exceptAll(decoded).count() == 0 and decoded.exceptAll(table).count() == 0


def test_table_schema_is_checked(spark, scratch):
    path = f"{scratch}/logs/daily"
    ensure_table(spark, path, LOG_ROW)
    ensure_table(spark, path, LOG_ROW)
    other = StructType([*LOG_ROW.fields]).add("extra", "string")
    with pytest.raises(SchemaMismatch):
        ensure_table(spark, path, other)


def test_second_append_doubles(spark, scratch):
    path = f"{scratch}/logs/daily"
    ensure_table(spark, path, LOG_ROW)
    rows = format_log_rows(_messages(spark)).select(*LOG_COLUMNS)
    append_batch(rows, path)
    append_batch(rows, path)
    assert read_table(spark, path).count() == 2 * rows.count()


@pytest.mark.parametrize("clock,pattern,name", [
    (datetime(2024, 1, 5, 23, 59, 59), "yyyyMMdd", "daily_20240105"),
    (datetime(2024, 1, 6, 0, 0, 0), "yyyyMMdd", "daily_20240106"),
    (datetime(2024, 1, 5, 7, 0, 0), "yyyyMMddHH", "daily_2024010507"),
    (None, "yyyyMMdd", "daily_undated"),
])
def test_shard_names(spark, clock, pattern, name):
    df = spark.createDataFrame([(clock,)], "t timestamp")
    assert df.select(shard_name(F.col("t"), "daily", pattern)).first()[0] == name


def test_bad_suffix_pattern_rejected(spark):
    validate_suffix_pattern(spark, "yyyyMMdd")
    with pytest.raises(ValueError):
        validate_suffix_pattern(spark, "yyyy-MM-dd")


def test_daily_shards_follow_publish_time(spark, sf001, scratch):
    shards = load.load_daily_shards(spark, sf001, root=scratch)
    messages = read_source(spark, sf001, "messages")
    assert shards.count() == messages.count()
    expected = messages.select(F.concat(F.lit("daily_"), F.date_format("publish_time", "yyyyMMdd")).alias("shard"))
    assert shards.groupBy("shard").count().exceptAll(expected.groupBy("shard").count()).count() == 0


def test_backfill_twice_equals_once(spark, sf001, scratch):
    once = load.backfill_daily_shards(spark, sf001, root=f"{scratch}/a", runs=1)
    twice = load.backfill_daily_shards(spark, sf001, root=f"{scratch}/b", runs=2)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_merge_is_replay_safe_in_any_split(spark, scratch):
    msgs = _messages(spark)
    whole = f"{scratch}/whole"
    merge_by_msg_id(spark, msgs, whole)
    split = f"{scratch}/split"
    merge_by_msg_id(spark, msgs.where("msg_id <= 2"), split)
    merge_by_msg_id(spark, msgs.where("msg_id > 2"), split)
    merge_by_msg_id(spark, msgs.where("msg_id > 2"), split)
    a, b = read_merged(spark, whole), read_merged(spark, split)
    assert a.count() == 4 and b.count() == 4
    assert a.exceptAll(b).count() == 0


def test_expiry_keeps_recent_shards(spark, sf001, scratch):
    kept = load.expire_old_shards(spark, sf001, root=scratch)
    shards = [r.shard for r in kept.collect()]
    assert shards and all(s >= "daily_20240204" for s in shards)
    counts = read_source(spark, sf001, "messages").where(
        F.to_date("publish_time") >= F.lit("2024-02-04").cast("date")).count()
    assert kept.agg(F.sum("rows")).first()[0] == counts


def test_archive_writes_each_payload(spark, sf001, scratch):
    returned = load.archive_raw_messages(spark, sf001, root=scratch)
    written = spark.read.option("lineSep", "\n").text(f"{scratch}/archive")
    expected_lines = returned.select(F.sum(F.size(F.split("value", "\n", -1)))).first()[0]
    assert written.count() == expected_lines
    nulls = read_source(spark, sf001, "messages").where("value is null").count()
    assert returned.count() == read_source(spark, sf001, "messages").count() - nulls


def _as_folder(spark, rows, folder):
    """The rows as a messages table of several files."""
    rows.repartition(3).write.parquet(f"{folder}/messages.parquet")
    return folder


def test_streams_read_folder_tables_and_keep_late_first_copies(spark, scratch):
    late = spark.createDataFrame([(9, datetime(2023, 11, 1), "a", '{"host":"a"}')], _messages(spark).schema)
    data_dir = _as_folder(spark, _messages(spark), scratch)
    assert load.load_log_table(spark, data_dir, root=f"{scratch}/load").count() == 5
    root = f"{scratch}/unique"
    assert {r.msg_id for r in streams.stream_dedup_messages(spark, data_dir, root).collect()} == {1, 2, 3, 4}
    # The next batch brings a first copy weeks behind the newest message.
    late.write.mode("append").parquet(f"{data_dir}/messages.parquet")
    unique = [r.msg_id for r in streams.stream_dedup_messages(spark, data_dir, root).collect()]
    assert sorted(unique) == [1, 2, 3, 4, 9]


def test_loading_goes_on_after_expiry(spark, scratch):
    data_dir = _as_folder(spark, _messages(spark), scratch)
    root = f"{scratch}/root"
    kept = load.expire_old_shards(spark, data_dir, root, as_of=date(2024, 1, 6), retention_days=0)
    assert {tuple(r) for r in kept.collect()} == {("daily_20240106", 3)}
    more = _messages(spark).where("msg_id = 4")
    more.write.mode("append").parquet(f"{data_dir}/messages.parquet")
    again = load.expire_old_shards(spark, data_dir, root, as_of=date(2024, 1, 6), retention_days=0)
    assert {tuple(r) for r in again.collect()} == {("daily_20240106", 4)}


def test_archive_with_other_text_is_refused(spark, scratch):
    rows = _messages(spark)
    rows.where("value is not null and msg_id > 1").select("value").write.text(f"{scratch}/other")
    with pytest.raises(RuntimeError, match="does not hold"):
        load.archived_payloads(rows, f"{scratch}/other")


def test_text_after_a_forged_end_is_refused(spark):
    """Payloads made up to end the decoder's wrapping array themselves."""
    forged = ['{"host":"a"},"\\ufdd0logflow-end\\ufdd1"] junk', '{"host":"a"},"﷐logflow-end﷑"] junk']
    rows = spark.createDataFrame([(i, None, None, v) for i, v in enumerate(forged + ['{"host":"a","x":["b"]}'])],
                                 _messages(spark).schema)
    statuses = [r.status for r in format_log_rows(rows).orderBy("msg_id").collect()]
    assert statuses == ["ParseException", "ParseException", "ok"]
