"""Login, ban and configuration reports over small made-up messages."""

import json
import re
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction

from logflow.operators.decode import format_log_rows
from logflow.plans import drift, history, load, security
from logflow.schema import MESSAGES
from logflow.sources.tables import read_table

NOON = datetime(2024, 1, 5, 12)


def _topic(spark, folder, events):
    """Each (event time, host, ident, message, more keys) as a message, published a minute later."""
    rows = []
    for i, (at, host, ident, message, *more) in enumerate(events):
        value = {"parsed_time": f"{at:%Y-%m-%d %H:%M:%S}", "host": host, "ident": ident, "message": message}
        rows.append((i, at + timedelta(minutes=1), host, json.dumps(value | (more[0] if more else {}))))
    spark.createDataFrame(rows + rows[:1], MESSAGES).write.parquet(f"{folder}/messages.parquet")
    return folder


def _failed(ip, user="root"):
    return "sshd", f"Failed password for {user} from {ip} port 22 ssh2"


def test_logins_count_failures_of_the_day_before(spark, scratch):
    hours = [0, 0.5, 1, 5, 23.5, 24, 24.001]
    events = [(NOON + timedelta(minutes=20) - timedelta(hours=h), "a", *_failed("192.0.2.1", "root" if h < 5 else "eve"))
              for h in hours]
    events += [(NOON + timedelta(minutes=20), "B.example ", "sshd", "Accepted password for eve from 192.0.2.1 port 9"),
               (NOON, "a", "sshd", "Accepted publickey for eve from 192.0.2.9 port 9")]
    got = security.ssh_logins_after_failures(spark, _topic(spark, scratch, events)).collect()
    # The failure at the login's own second and the one over 24 hours old do not count.
    assert [tuple(r) for r in got] == [(7, NOON + timedelta(minutes=20), "b", "192.0.2.1", "eve", 5, 3)]


def test_attempts_after_a_ban(spark, scratch):
    ban = ("fail2ban.actions", "NOTICE  [sshd] Ban 192.0.2.1")
    unban = ("fail2ban.actions", "NOTICE [sshd] Unban 192.0.2.1")
    steps = [_failed("192.0.2.1"), ban, _failed("192.0.2.1"), _failed("192.0.2.1"), unban, _failed("192.0.2.1")]
    events = [(NOON + timedelta(minutes=i), "a", *step) for i, step in enumerate(steps)]
    events += [(NOON + timedelta(minutes=1), "a", *_failed("192.0.2.1")), (NOON + timedelta(hours=1), "b", *_failed("192.0.2.1"))]
    got = security.attempts_during_bans(spark, _topic(spark, scratch, events)).collect()
    assert [tuple(r) for r in got] == [("a", "192.0.2.1", 5, 2)]


def test_configuration_periods(spark, scratch):
    configs = [("live", "web"), ("LIVE ", "web"), ("test", "web"), ("live", "web"), ("live", "web")]
    events = [(NOON + timedelta(hours=8 * i), "a", "x", "m", {"environment": e, "role": r})
              for i, (e, r) in enumerate(configs)]
    got = history.agent_config_history(spark, _topic(spark, scratch, events[::-1])).orderBy("period").collect()
    times = [NOON + timedelta(hours=8 * i) for i in (0, 2, 3)] + [None]
    assert [tuple(r) for r in got] == [
        ("a", 1, "live", "web", times[0], times[1], 2), ("a", 2, "test", "web", times[1], times[2], 1),
        ("a", 3, "live", "web", times[2], None, 2)]


def test_event_days_fill_up_over_shards(spark, scratch):
    late = datetime(2024, 1, 5, 23, 59, 30)  # published on the next day
    folder = _topic(spark, f"{scratch}/in", [(NOON, "a", "x", "m"), (NOON, "a", "x", "m"), (late, "a", "x", "m")])
    got = load.event_day_completeness(spark, folder, f"{scratch}/out").orderBy("shard").collect()
    assert [tuple(r) for r in got] == [
        (date(2024, 1, 5), "daily_20240105", datetime(2024, 1, 5), datetime(2024, 1, 6), 3, 0.75),
        (date(2024, 1, 5), "daily_20240106", datetime(2024, 1, 6), datetime(2024, 1, 7), 1, 1.0)]


def test_template_drift_follows_the_plain_rule(spark, sf001):
    rows = {}
    for r in format_log_rows(read_table(spark, sf001, "messages")).where("status = 'ok'").collect():
        if r.host is not None and r.message is not None:
            day = (r.time_stamp or r.publish_time).date()
            rows[r.msg_id] = (r.host.strip().lower().split(".")[0], day, r.ident, re.sub("[0-9]+", "#", r.message))
    counts, totals = Counter(rows.values()), Counter(row[:2] for row in rows.values())
    week = [timedelta(days=n) for n in range(1, 8)]
    expected = set()
    for host, day in totals:
        before = sum(totals[host, day - d] for d in week)
        if totals[host, day] < 10 or before < 10:
            continue
        near = {(i, t) for h, d, i, t in by_host(counts, host) if day - week[-1] <= d <= day}
        for ident, template in near:
            share = Fraction(counts[host, day, ident, template], totals[host, day])
            prev = Fraction(sum(counts[host, day - d, ident, template] for d in week), before)
            if abs(share - prev) >= Fraction(1, 10):
                expected.add((host, day, ident, template, float(share), float(prev)))
    found = [tuple(r) for r in drift.host_template_drift(spark, sf001).collect()]
    assert set(found) == expected and len(found) == len(expected) > 5
    assert any(row[4] == 0 for row in found) and any(row[5] == 0 for row in found)


def by_host(counts, host):
    return [key for key in counts if key[0] == host]
