"""Plain-Python versions of the jobs' rules, used to check the Spark results."""

from __future__ import annotations

import collections
import json
import re

TEXT_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "logType", "vs", "logDate", "logHour", "logHourMinute"]


def decode_startup(value: bytes | None) -> dict | None:
    """The start-up record of a message value, or None when the message is bad."""
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    ts = obj.get("ts")
    if ts is None:
        t = 0
    elif isinstance(ts, bool):
        return None
    elif isinstance(ts, int):
        t = ts
    elif isinstance(ts, float):
        if ts != ts or not ts.is_integer():
            return None
        t = int(ts)
    elif isinstance(ts, str) and re.fullmatch(r"-?[0-9]+", ts):
        t = int(ts)
    else:
        return None
    if not -2**63 <= t < 2**63:
        return None

    def text(name):
        v = obj.get(name)
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    return {**{f: text(f) for f in TEXT_FIELDS}, "ts": t}


def running_counts(keys_in_order):
    seen = collections.Counter()
    out = []
    for k in keys_in_order:
        seen[k] += 1
        out.append(seen[k])
    return out


def sessions(pairs, gap):
    """{(key, start): (last + gap, n)} for (key, time) pairs."""
    by_key = collections.defaultdict(list)
    for k, t in pairs:
        by_key[k].append(t)
    result = {}
    for k, times in by_key.items():
        times.sort()
        start = last = times[0]
        n = 0
        for t in times:
            if t - last > gap:
                result[(k, start)] = (last + gap, n)
                start, n = t, 0
            last = t
            n += 1
        result[(k, start)] = (last + gap, n)
    return result


def replay(rows, size, delay):
    """rows: (order, key, ts) sorted by order.  Returns (kept, late) lists."""
    highest = None
    kept, late = [], []
    for row in rows:
        _, _, ts = row
        watermark = None if highest is None else highest - delay
        start = ts - ts % size
        if watermark is not None and start + size - 1 <= watermark:
            late.append((*row, start))
        else:
            kept.append((*row, start))
        highest = ts if highest is None else max(highest, ts)
    return kept, late


def jvm_split_tokens(line: str) -> list[str]:
    """Tokens of a line split at single spaces, trailing empty tokens dropped."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts
