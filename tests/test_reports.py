"""Reports against pandas computations over the decoded rows."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logflow.operators.decode import format_log_rows
from logflow.plans import reports, security, traffic
from logflow.sources.tables import read_table


@pytest.fixture(scope="module")
def decoded(spark, sf001):
    messages = read_table(spark, sf001, "messages")
    rows = format_log_rows(messages).toPandas()
    senders = messages.select("msg_id", "sender").dropDuplicates(["msg_id"]).toPandas()
    ok = rows[rows.status == "ok"].drop_duplicates("msg_id").merge(senders, on="msg_id")
    host = ok.host.where(ok.host.isna(), ok.host.str.strip().str.lower().str.split(".").str[0])
    return ok.assign(host_key=host)


def _key(df, cols):
    return sorted(tuple(None if pd.isna(v) else v for v in r) for r in df[cols].itertuples(index=False))


def test_host_day_volume(spark, sf001, decoded):
    d = decoded[decoded.host_key.notna() & decoded.time_stamp.notna()].copy()
    d["day"] = pd.to_datetime(d.time_stamp).dt.date
    want = d.groupby(["host_key", "day"]).agg(messages=("msg_id", "size"),
                                              idents=("ident", "nunique")).reset_index()
    got = reports.host_day_volume(spark, sf001).toPandas()
    assert _key(got, ["host_key", "day", "messages", "idents"]) == \
        _key(want, ["host_key", "day", "messages", "idents"])


def test_top_hosts_per_day(spark, sf001, decoded):
    d = decoded[decoded.host_key.notna()].copy()
    d["day"] = pd.to_datetime(d.publish_time).dt.date
    c = d.groupby(["day", "host_key"]).size().reset_index(name="messages")
    c = c.sort_values(["day", "messages", "host_key"], ascending=[True, False, True])
    c["rank"] = c.groupby("day").cumcount() + 1
    want = c[c["rank"] <= 5]
    got = reports.top_hosts_per_day(spark, sf001).toPandas()
    assert _key(got, ["day", "rank", "host_key", "messages"]) == \
        _key(want, ["day", "rank", "host_key", "messages"])


FAILED = re.compile(r"^Failed password for (invalid user )?(\S+) from (\S+) port (\d+)")


def test_failed_ssh_logins(spark, sf001, decoded):
    d = decoded[decoded.ident == "sshd"].copy()
    m = d.message.fillna("").map(lambda s: FAILED.match(s))
    d = d[m.notna()].assign(user=m[m.notna()].map(lambda x: x.group(2)),
                            ip=m[m.notna()].map(lambda x: x.group(3)))
    d["day"] = pd.to_datetime(d.time_stamp.fillna(d.publish_time)).dt.date
    want = d.groupby(["ip", "day"]).agg(attempts=("msg_id", "size"), users=("user", "nunique"),
                                        hosts=("host_key", "nunique")).reset_index()
    got = security.failed_ssh_logins(spark, sf001).toPandas()
    assert _key(got, ["ip", "day", "attempts", "users", "hosts"]) == \
        _key(want, ["ip", "day", "attempts", "users", "hosts"])


def test_clusters_are_connected_components(spark, sf001):
    got = security.attacker_ip_clusters(spark, sf001).toPandas()
    assert got.ip.is_unique
    assert (got.groupby("cluster").ip.min() == got.groupby("cluster").ip.min().index).all()
    sizes = got.groupby("cluster").size()
    assert (got.set_index("cluster").cluster_ips.groupby(level=0).first() == sizes).all()


def test_sketches_within_five_percent(spark, sf001, decoded):
    est = traffic.approx_distinct_per_day(spark, sf001).toPandas().set_index("day")
    messages = read_table(spark, sf001, "messages").toPandas()
    messages["day"] = pd.to_datetime(messages.publish_time).dt.date
    exact = messages.groupby("day").sender.nunique()
    for day, n in exact.items():
        assert abs(est.loc[day, "senders_est"] - n) <= 0.05 * n
    d = decoded.copy()
    d["day"] = pd.to_datetime(d.publish_time).dt.date
    d = d[d.time_stamp.notna()]
    lag = (pd.to_datetime(d.publish_time) - pd.to_datetime(d.time_stamp)).dt.total_seconds()
    q = traffic.publish_lag_quantiles(spark, sf001).toPandas().set_index("day")
    for day, lags in lag.groupby(d.day):
        values = np.sort(lags.to_numpy())
        for name, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            exact_q = values[int(np.ceil(p * len(values))) - 1]
            assert abs(q.loc[day, name] - exact_q) <= 0.05 * abs(exact_q) + 1e-9, (day, name)


def test_masking_a_masked_message_changes_nothing(spark):
    from logflow.plans.profile import masked_text
    texts = ["worker 56 left", "a1b  x", "none here", " 7", "<*> 3\nx y"]  # made-up messages
    df = spark.createDataFrame([(t,) for t in texts], "message string").select(masked_text(F.col("message")).alias("m"))
    once = [r.m for r in df.collect()]
    assert once == ["worker <*> left", "<*>  x", "none here", " <*>", "<*> <*> y"]
    assert [r.m for r in df.select(masked_text(F.col("m")).alias("m")).collect()] == once
