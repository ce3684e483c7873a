"""Plain-Python statements of the rules, used as brute-force references on small tables."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq

LONG = re.compile(r"[+-]?[0-9]+")
NUMBER = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)")
EDGE = "".join(chr(c) for c in range(0x21))
LOWEST = -1.7976931348623157e308


def parse(line):
    if line is None:
        return None
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 3 or not LONG.fullmatch(fields[1]):
        return None
    ts = int(fields[1])
    if not -(2**63) <= ts < 2**63:
        return None
    temp = fields[2].strip(EDGE)
    if not NUMBER.fullmatch(temp):
        return None
    return fields[0], ts, float(temp.rstrip("fFdD"))


def table(path, name):
    return pq.read_table(f"{path}/{name}.parquet").to_pylist()


def kafka_readings(path):
    """[(partition, offset, time, id, timestamp, temperature)] of the readings topic, in reading order."""
    out = []
    for m in table(path, "kafka_messages"):
        if m["topic"] != "sensor-readings" or m["value"] is None:
            continue
        r = parse(m["value"].decode("utf-8", errors="replace"))
        if r is not None:
            out.append((m["partition"], m["offset"], m["timestamp"], *r))
    out.sort(key=lambda x: (x[2], x[0], x[1]))
    return out


def greater(a, b):
    """a > b with NaN above every number."""
    if math.isnan(a):
        return not math.isnan(b)
    return not math.isnan(b) and a > b


def same(a, b):
    return a == b or (math.isnan(a) and math.isnan(b))


def max_changes(rows):
    """rows: (pos, id, value) in order -> [(pos, step, is_insert, id, max)]."""
    state, out = {}, []
    for pos, key, v in rows:
        old = state.get(key)
        new = v if old is None or greater(v, old) else old
        if old is None or not same(new, old):
            if old is not None:
                out.append((pos, 0, False, key, old))
            out.append((pos, 1, True, key, new))
        state[key] = new
    return out


def avg_changes(rows):
    state, out = {}, []
    for pos, key, v in rows:
        s, n, old = state.get(key, (0.0, 0, None))
        s, n = s + v, n + 1
        new = s / n
        if old is None or not same(new, old):
            if old is not None:
                out.append((pos, 0, False, key, old))
            out.append((pos, 1, True, key, new))
        state[key] = (s, n, new)
    return out


def top2_changes(rows):
    state, out = {}, []
    for pos, key, t in rows:
        first, second = state.get(key, (LOWEST, LOWEST))
        if key in state:
            out += [(pos, 0, False, key, first, 1), (pos, 1, False, key, second, 2)]
        if t > first and not math.isnan(t):
            first, second = t, first
        elif t > second and not math.isnan(t):
            second = t
        out += [(pos, 2, True, key, first, 1), (pos, 3, True, key, second, 2)]
        state[key] = (first, second)
    return out
