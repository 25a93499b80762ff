"""Signup jobs against their DuckDB reference SQL."""

import datetime as dt

import duckdb
import pytest

from millrace.plans import customers
from millrace.plans import signups as jobs
from millrace.plans.signups_sql import REFERENCE_SQL
from tests.compare import assert_keyed_equal, assert_multiset_equal

KEYS = {
    "users_latest": ["login_username"], "users_latest_stream": ["login_username"],
    "username_repeat_report": ["login_username"], "top_signup_accounts": ["rank"],
    "new_usernames_daily": ["day"], "users_null_profile": ["column"],
    "signup_counts_hourly_stream": ["window_start", "country"], "users_history_scd2": ["login_username", "version"],
    "signup_reject_reasons_daily": ["day", "reason"],
    "customer_golden_records": ["cluster_id"], "signup_bursts": ["login_username", "started"],
    "customer_segments": ["country", "gender", "birth_decade"],
    "payload_schema_profile": ["path", "json_type"], "user_identity_clusters": ["login_username"],
}
# Names that register another job under a second name.
SCENARIO = {"stream_table_append", "table_create_if_needed"}


def naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in ("signup_messages", "site_users"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [{c: naive(v) for c, v in zip(cols, r)} for r in cur.fetchall()]


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - SCENARIO))
def test_job_matches_reference_sql(spark, folder, name):
    expected = duck_rows(folder, REFERENCE_SQL[name])
    actual = [{c: naive(v) for c, v in r.asDict().items()} for r in getattr(jobs if hasattr(jobs, name) else customers, name)(spark, folder).collect()]
    if name in KEYS:
        assert_keyed_equal(actual, expected, KEYS[name])
    else:
        cols = list(expected[0]) if expected else list(actual[0]) if actual else []
        assert_multiset_equal([tuple(r[c] for c in cols) for r in actual], [tuple(r[c] for c in cols) for r in expected])
