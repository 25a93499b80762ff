"""Plain-Python statements of what the jobs compute, for small inputs.

Each function reads rows as Python objects and applies the rules directly,
one record at a time, the slow obvious way.  The tests compare the Spark
jobs with these on the small tables and on hand-made rows.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

WALL = re.compile(r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}", re.ASCII)
DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
USER_PATHS = (
    ("login_username", ("login", "username")),
    ("first_name", ("name", "first")),
    ("last_name", ("name", "last")),
    ("gender", ("gender",)),
    ("dob", ("dob", "date")),
    ("country", ("location", "country")),
    ("postcode", ("location", "postcode")),
    ("email", ("email",)),
)
USER_COLUMNS = [c for c, _ in USER_PATHS]


def read_rows(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


# ---------------------------------------------------------------- trip lines

def wall_clock(text):
    if text is None or not WALL.fullmatch(text):
        return None
    y, m, d, h, mi, s = (int(p) for p in re.split(r"[- :]", text))
    try:
        return dt.datetime(y, m, d, h, mi, s)
    except ValueError:
        return None


def number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def classify_line(line_no: int, line: str) -> dict:
    text = line[:-1] if line.endswith("\r") else line
    out = {"text": text, "kind": None, "reason": None}
    if line_no <= 1:
        out["kind"] = "header"
        return out
    if text == "":
        out.update(kind="blank", reason="blank")
        return out
    fs = text.split(",")
    if len(fs) < 11:
        out.update(kind="invalid", reason="short")
        return out
    pickup, dropoff = wall_clock(fs[1]), wall_clock(fs[2])
    distance, fare = number(fs[4]), number(fs[10])
    for reason, value in (("bad_pickup", pickup), ("bad_dropoff", dropoff),
                          ("bad_distance", distance), ("bad_fare", fare)):
        if value is None:
            out.update(kind="invalid", reason=reason)
            return out
    elapsed = int((dropoff - pickup).total_seconds())
    out.update(
        kind="valid", day=fs[1].split(" ")[0], pickup=pickup, dropoff=dropoff,
        distance=distance, fare=fare, pickup_zone=fs[7].strip(" "), dropoff_zone=fs[8].strip(" "),
        elapsed=elapsed, wrapped=elapsed % 86400,
    )
    return out


def classified_lines(lines: list[dict]) -> list[dict]:
    return [{**r, **classify_line(r["line_no"], r["line"])} for r in lines]


def valid_trips(lines: list[dict]) -> list[dict]:
    return [r for r in classified_lines(lines) if r["kind"] == "valid"]


def january(trips, month="01"):
    return [t for t in trips if len(t["day"].split("-")) > 1 and t["day"].split("-")[1] == month]


def day_totals(trips, time_key="wrapped", with_trips=False):
    out = {}
    for t in trips:
        a = out.setdefault(t["day"], {"day": t["day"], "trips": 0, "miles": 0.0, "fare_amount": 0.0, "total_time": 0.0})
        a["trips"] += 1
        a["miles"] += t["distance"]
        a["fare_amount"] += t["fare"]
        a["total_time"] += t[time_key]
    rows = list(out.values())
    if not with_trips:
        for r in rows:
            del r["trips"]
    return rows


def rank_of(values_sorted, v):
    """1-based ranks range [first, last] of value v in an ascending list."""
    first = values_sorted.index(v) + 1
    last = len(values_sorted) - values_sorted[::-1].index(v)
    return first, last


def quantile_ok(values, q, v, tol=0.01):
    s = sorted(values)
    if v not in s:
        return False
    target = math.ceil(q * len(s))
    first, last = rank_of(s, v)
    slack = tol * len(s)
    return first - slack <= target <= last + slack


# ----------------------------------------------------------- signup messages

def classify_payload(payload: bytes):
    """(reason or None, list of user dicts)."""
    try:
        s = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", []
    if s.startswith("﻿"):
        return "not_json", []
    try:
        doc = json.loads(s, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json", []
    if not isinstance(doc, dict) or "results" not in doc:
        return "no_results", []
    results = doc["results"]
    if results == {}:
        results = []
    if not isinstance(results, list):
        return "results_not_array", []
    for e in results:
        if not isinstance(e, dict):
            return "bad_user", []
        for _, path in USER_PATHS:
            node = e
            for key in path:
                if not isinstance(node, dict) or key not in node:
                    return "bad_user", []
                node = node[key]
    return None, results


def leaf_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float, str)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def elements(messages: list[dict]) -> list[dict]:
    out = []
    for m in messages:
        reason, users = classify_payload(m["payload"])
        if reason:
            continue
        for pos, u in enumerate(users):
            row = {"message_id": m["message_id"], "publish_time": m["publish_time"], "position": pos}
            for col, path in USER_PATHS:
                node = u
                for key in path:
                    node = node[key]
                row[col] = leaf_text(node)
            out.append(row)
    return out


def user_rows(els):
    return [tuple(e[c] for c in USER_COLUMNS) for e in els]


def latest(els):
    best, ids = {}, collections.defaultdict(set)
    for e in els:
        u = e["login_username"]
        if u is None:
            continue
        ids[u].add(e["message_id"])
        k = (e["publish_time"], e["message_id"], e["position"])
        if u not in best or k > best[u][0]:
            best[u] = (k, e)
    rows = []
    for u, (k, e) in best.items():
        rows.append({**{c: e[c] for c in USER_COLUMNS}, "last_seen": k[0], "signups": len(ids[u])})
    return rows


def json_paths(value, prefix=""):
    out = []
    for k, v in value.items():
        p = f"{prefix}.{k}" if prefix else k
        if isinstance(v, dict):
            out.extend(json_paths(v, p))
        else:
            t = ("null" if v is None else "boolean" if isinstance(v, bool) else
                 "number" if isinstance(v, (int, float)) else "string" if isinstance(v, str) else "array")
            out.append((p, t))
    return out


def components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = collections.defaultdict(list)
    for n, v in links:
        by_via[v].append(n)
    for ns in by_via.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            if a != b:
                parent[a] = b
    members = collections.defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    out = {}
    for ms in members.values():
        least = min(ms, key=lambda s: s.encode("utf-8"))
        for n in ms:
            out[n] = (least, len(ms))
    return out
