"""Plain-Python statements of the decode and syslog rules, for brute-force checks."""

import json
import re
from datetime import datetime, timedelta, timezone

STRING_KEYS = ["time", "host", "ident", "environment", "role", "message"]
SYSLOG = re.compile(
    r"(?s)^([A-Z][a-z]{2} +\d{1,2} \d{2}:\d{2}:\d{2}) (\S+) ([^\s\[:]+)(?:\[(\d+)\])?:? *(.*)$",
    re.ASCII)
EVENT_TIME = re.compile(
    r"\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)?", re.ASCII)
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _reject_constant(name):
    raise ValueError(name)


def classify(payload):
    """(status, reason, parsed object or None)."""
    if payload is None:
        return "ParseException", "invalid JSON", None
    try:
        obj = json.loads(payload, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "ParseException", "invalid JSON", None
    if not isinstance(obj, dict):
        return "Exception", "not a JSON object", None
    for key in STRING_KEYS:
        value = obj.get(key)
        if value is not None and not isinstance(value, str):
            return "Exception", f"non-string field: {key}", None
    return "ok", None, obj


def escape(text):
    if text is None:
        return None
    out = []
    simple = {"\\": "\\\\", '"': '\\"', "/": "\\/", "\b": "\\b", "\f": "\\f",
              "\n": "\\n", "\r": "\\r", "\t": "\\t"}
    for ch in text:
        cp = ord(ch)
        if ch in simple:
            out.append(simple[ch])
        elif cp <= 0x1F or 0x7F <= cp <= 0x9F or 0x2000 <= cp <= 0x20FF:
            out.append("\\u%04X" % cp)
        else:
            out.append(ch)
    return "".join(out)


def event_time(value):
    if not isinstance(value, str) or not EVENT_TIME.fullmatch(value):
        return None
    text = value.replace("T", " ", 1) if len(value) > 10 else value + " 00:00:00"
    zone = timezone.utc
    m = re.search(r"(Z|[+-]\d{2}:\d{2})$", text)
    if m:
        z = m.group(1)
        text = text[: -len(z)]
        if z != "Z":
            sign = 1 if z[0] == "+" else -1
            hours, minutes = int(z[1:3]), int(z[4:6])
            if hours > 18 or minutes > 59:
                return None
            zone = timezone(sign * timedelta(hours=hours, minutes=minutes))
    frac = ""
    if "." in text:
        text, frac = text.split(".", 1)
    try:
        ts = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=zone)
    except ValueError:
        return None
    micros = int((frac + "000000")[:6]) if frac else 0
    return (ts + timedelta(microseconds=micros)).astimezone(timezone.utc).replace(tzinfo=None)


def format_row(payload, escaped=True):
    status, reason, obj = classify(payload)
    if status != "ok":
        return (status, reason, None, None, status, "Exception", reason, None, payload)
    fix = escape if escaped else (lambda v: v)
    return (status, None, event_time(obj.get("parsed_time")),
            *[fix(obj.get(k)) for k in STRING_KEYS])


def parse_line(line):
    m = SYSLOG.match(line)
    if not m:
        return None
    time, host, ident, pid, message = m.groups()
    return time, host, ident, pid, message


def infer_year(time_text, anchor):
    m = re.fullmatch(r"([A-Za-z]+) +(\d{1,2}) +(\d{2}):(\d{2}):(\d{2})", time_text)
    if not m or m.group(1) not in MONTHS:
        return None
    month = MONTHS.index(m.group(1)) + 1
    day, hh, mm, ss = (int(x) for x in m.groups()[1:])
    limit = anchor + timedelta(days=1)
    best = None
    for year in (anchor.year - 1, anchor.year, anchor.year + 1):
        try:
            ts = datetime(year, month, day, hh, mm, ss)
        except ValueError:
            continue
        if ts <= limit and (best is None or ts > best):
            best = ts
    return best
