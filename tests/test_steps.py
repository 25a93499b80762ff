"""Single steps against their DuckDB reference SQL, and the element JSON against the plain rules."""

import collections
import datetime as dt
import json

import duckdb
import pytest

from millrace.plans import steps
from millrace.plans.steps_sql import REFERENCE_SQL
from tests import plain_rules as ref


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    for t in ("trip_lines", "taxi_zones", "signup_messages", "site_users"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_step_matches_reference_sql(spark, folder, name):
    cols, rows = duck(folder, REFERENCE_SQL[name])
    want = collections.Counter(tuple(norm(v) for v in r) for r in rows)
    got = collections.Counter(tuple(norm(r[c]) for c in cols) for r in getattr(steps, name)(spark, folder).collect())
    assert got == want


def test_explode_results_gives_each_element(spark, folder):
    messages = ref.read_rows(folder, "signup_messages")
    want = collections.Counter()
    for m in messages:
        reason, users = ref.classify_payload(m["payload"])
        if not reason:
            for pos, u in enumerate(users):
                want[(m["message_id"], pos, u["login"]["username"] if isinstance(u["login"]["username"], str) else str(u["login"]["username"]))] += 1
    got = collections.Counter()
    for r in steps.explode_results(spark, folder).collect():
        username = json.loads(r.element)["login"]["username"]
        got[(r.message_id, r.position, username if isinstance(username, str) else str(username))] += 1
    assert got == want
