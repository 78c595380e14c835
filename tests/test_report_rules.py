"""Reports over whole tables against their rules in plain Python."""

import json
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from logflow.plans import load, profile, reports, security, streams
from logflow.sources.tables import read_table
from tests.plain_rules import STRING_KEYS, classify, escape, event_time


@pytest.fixture(scope="module")
def topic(spark, sf001):
    return [(m, *classify(m.value)) for m in read_table(spark, sf001, "messages").collect()]


@pytest.fixture(scope="module")
def decoded(topic):
    rows = {}
    for message, status, _, fields in topic:
        if status == "ok":
            values = {key: escape(fields.get(key)) for key in STRING_KEYS}
            host = values["host"] and values["host"].strip().lower().split(".")[0]
            rows[message.msg_id] = SimpleNamespace(
                msg_id=message.msg_id, at=event_time(fields.get("parsed_time")), published=message.publish_time,
                sender=message.sender, host_key=host, **values)
    return list(rows.values())


@pytest.fixture(scope="module")
def landed(spark, sf001):
    """(file, line) for all lines, and the files whose landing counts."""
    files = {f.file_id: f for f in read_table(spark, sf001, "log_files").collect()}
    first = {}
    for f in files.values():
        first[f.host, f.path] = min((f.landed_at, f.file_id), first.get((f.host, f.path), (f.landed_at, f.file_id)))
    kept = {file_id for _, file_id in first.values()}
    return [(files[r.file_id], r.value) for r in read_table(spark, sf001, "log_lines").collect()], kept


def groups(rows, key, *values):
    """(key..., rows, distinct non-null values...) per key."""
    found = defaultdict(list)
    for row in rows:
        found[key(row)].append(row)
    return {(*k, len(v), *(len({value(r) for r in v} - {None}) for value in values)) for k, v in found.items()}


def same(frame, expected, least=1):
    found = [tuple(row) for row in frame.collect()]
    assert len(found) == len(set(found)) and len(expected) >= least
    assert set(found) == expected


def test_outcomes_per_day(spark, sf001, topic):
    counts = Counter((m.publish_time.date(), status, reason) for m, status, reason, _ in topic)
    same(load.message_error_counts(spark, sf001), {(*key, n) for key, n in counts.items()}, 100)
    minutes = Counter((m.publish_time.replace(second=0, microsecond=0), status) for m, status, *_ in topic)
    rows = streams.stream_error_counts_per_minute(spark, sf001).select("window_start", "status", "messages")
    same(rows, {(*key, n) for key, n in minutes.items()}, 100)


def test_streamed_volumes(spark, sf001, decoded):
    rows = [r for r in decoded if r.host_key is not None and r.at]
    same(streams.stream_host_day_volume(spark, sf001),
         groups(rows, lambda r: (r.host_key, r.at.date()), lambda r: r.ident), 100)


def test_volumes_by_role(spark, sf001, decoded):
    def clean(text):
        return text and text.strip().lower()
    same(reports.ident_volume_by_role(spark, sf001),
         groups(decoded, lambda r: (clean(r.environment), clean(r.role), r.ident), lambda r: r.host_key), 50)


def test_templates_and_search(spark, sf001, decoded):
    rows = [r for r in decoded if r.message is not None]
    same(reports.message_templates(spark, sf001),
         groups(rows, lambda r: (r.ident, re.sub("[0-9]+", "#", r.message)), lambda r: r.host_key), 50)
    same(reports.message_search(spark, sf001),
         {(r.msg_id, r.host, r.ident, r.at, r.message) for r in rows if "denied" in r.message.lower()}, 5)


def test_hosts_and_senders(spark, sf001, decoded):
    inventory = {m.hostname for m in read_table(spark, sf001, "machines").collect()}
    unknown = defaultdict(list)
    for r in decoded:
        if r.host_key is not None and r.host_key not in inventory:
            unknown[r.host_key].append(r.published)
    same(reports.unknown_hosts(spark, sf001), {(h, len(t), min(t), max(t)) for h, t in unknown.items()}, 3)
    other = [r for r in decoded if None not in (r.sender, r.host_key) and r.sender != r.host_key]
    same(reports.sender_host_mismatch(spark, sf001), groups(other, lambda r: (r.sender, r.host_key)), 3)


def test_first_appearances_and_lags(spark, sf001, decoded):
    timed = [r for r in decoded if r.at]
    first, count = {}, Counter()
    for r in timed:
        if r.ident is not None:
            count[r.ident] += 1
            first[r.ident] = min(first.get(r.ident, (r.at, r.msg_id, r.host_key)), (r.at, r.msg_id, r.host_key),
                                 key=lambda f: f[:2])
    same(reports.new_idents_per_day(spark, sf001), {(i, f[0], f[2], count[i]) for i, f in first.items()}, 5)

    bounds = [(0, "ahead"), (60, "under_1m"), (3600, "under_1h"), (86400, "under_1d"), (float("inf"), "1d_or_more")]
    buckets = Counter()
    lags = defaultdict(list)
    for r in decoded:
        lag = (r.published - r.at).total_seconds() if r.at else None
        buckets[r.published.date(), "unknown" if lag is None else next(b for top, b in bounds if lag < top)] += 1
        if lag is not None and r.sender is not None:
            lags[r.sender].append(lag)
    same(reports.late_message_report(spark, sf001), {(*key, n) for key, n in buckets.items()}, 50)
    skew = reports.sender_clock_skew(spark, sf001).select(
        "sender", "messages", *[F.round(F.col(c) * 10**6).cast("long") for c in ("min_lag_s", "max_lag_s")], "ahead", "late")
    same(skew, {(s, len(v), round(min(v) * 10**6), round(max(v) * 10**6), sum(x < 0 for x in v), sum(x >= 3600 for x in v))
                for s, v in lags.items()}, 50)


def test_security_reports(spark, sf001, decoded):
    def matching(ident, pattern, find=re.search):
        pairs = [(r, find(pattern, r.message)) for r in decoded if r.ident == ident and r.message is not None]
        return [(r, m) for r, m in pairs if m]

    failed = matching("sshd", r"(?a)Failed password for (?:invalid user )?(\S+) from (\S+) port \d+", re.match)
    attempts = failed + matching("sshd", r"(?a)Invalid user (\S+) from (\S+) port \d+", re.match)
    same(security.attacked_user_names(spark, sf001),
         groups(attempts, lambda p: (p[1][1],), lambda p: p[1][2], lambda p: p[0].host_key), 3)
    # Addresses that tried the same name are in one cluster, named by its smallest address.
    cluster = {m[2]: m[2] for _, m in failed}
    while True:
        smallest = {}
        for _, m in failed:
            smallest[m[1]] = min(smallest.get(m[1], cluster[m[2]]), cluster[m[2]])
        changed = {m[2]: smallest[m[1]] for _, m in failed if smallest[m[1]] < cluster[m[2]]}
        if not changed:
            break
        cluster |= changed
    found = security.attacker_ip_clusters(spark, sf001).select("ip", "cluster").collect()
    assert {tuple(r) for r in found} == set(cluster.items()) and len(found) == len(cluster) > len(set(cluster.values()))
    sudo = matching("sudo", r"(?as)(\S+) : TTY=\S+ ; PWD=.*? ; USER=(\S+) ; COMMAND=(.*)", re.fullmatch)
    same(security.sudo_commands(spark, sf001), groups(sudo, lambda p: (p[0].host_key, *p[1].groups())), 3)
    kills = defaultdict(list)
    for r, m in matching("kernel", r"Out of memory: Killed process \d+ \(([^)]*)\) total-vm:(\d+)kB"):
        kills[r.host_key, m[1]].append(int(m[2]))
    same(security.oom_kills(spark, sf001), {(*key, len(v), max(v)) for key, v in kills.items()})


def test_payload_keys(spark, sf001, topic):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    counts = Counter()
    for message, _, reason, _ in topic:
        if reason not in ("invalid JSON", "not a JSON object"):
            counts.update((k, kinds.get(type(v), "number")) for k, v in json.loads(message.value).items())
    same(profile.payload_key_profile(spark, sf001), {(*key, n) for key, n in counts.items()}, 8)
