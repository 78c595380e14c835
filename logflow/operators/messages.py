"""Message-level helpers shared by the reports: decoded rows, dedup, host keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.text import host_key
from logflow.operators.decode import STATUS_OK, decode_messages


def unique_by_msg_id(df: DataFrame) -> DataFrame:
    """One row per msg_id. Copies of a msg_id are identical, so any copy does.

    Hash-partitioned on msg_id with map-side combining: redeliveries collapse
    before and after the shuffle, and no sender or host can skew it.
    """
    return df.dropDuplicates(["msg_id"])


def decoded_ok_rows(messages: DataFrame, columns: list[str], escape: bool = True,
                    where: Column | None = None) -> DataFrame:
    """Ok rows of the decoded messages, one per distinct msg_id.

    ``columns`` are the decoded or message columns the caller needs, plus
    ``host_key`` when asked for; only these (and msg_id) are shuffled. Copies
    of a msg_id are identical, so ``where`` filters them before the shuffle.
    """
    decoded = decode_messages(messages, keep=[c for c in messages.columns if c != "value"],
                              escape=escape)
    ok = decoded.where(F.col("status") == STATUS_OK)
    if "host_key" in columns:
        ok = ok.withColumn("host_key", host_key(F.col("host")))
    if where is not None:
        ok = ok.where(where)
    return unique_by_msg_id(ok.select("msg_id", *[c for c in columns if c != "msg_id"]))


def with_host_key(df: DataFrame, col: str = "host", out: str = "host_key") -> DataFrame:
    return df.withColumn(out, host_key(F.col(col)))
