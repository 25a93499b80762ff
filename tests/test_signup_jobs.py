"""Signup jobs against the plain-Python statement of their rules."""

import collections
import datetime as dt

import pytest

from millrace.plans import signups as jobs
from tests import plain_rules as ref
from tests.compare import as_dicts, assert_keyed_equal, assert_multiset_equal

U = ref.USER_COLUMNS


@pytest.fixture
def messages(folder):
    return ref.read_rows(folder, "signup_messages")


@pytest.fixture
def site(folder):
    return ref.read_rows(folder, "site_users")


def rows_of(df, cols=U):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def utc_day(ts):
    return ts.date()


@pytest.mark.parametrize("job", ["signup_ingest", "signup_backfill", "users_table_append"])
def test_users_rows(spark, folder, messages, site, job):
    expected = ref.user_rows(ref.elements(messages))
    if job == "users_table_append":
        expected += [tuple(s[c] for c in U) for s in site]
    assert_multiset_equal(rows_of(getattr(jobs, job)(spark, folder)), expected)


def test_dedup_ingest_counts_each_message_once(spark, folder, messages):
    seen, unique = set(), []
    for m in messages:
        if m["message_id"] not in seen:
            seen.add(m["message_id"])
            unique.append(m)
    assert_multiset_equal(rows_of(jobs.signup_dedup_ingest(spark, folder)), ref.user_rows(ref.elements(unique)))


def test_quarantine_lists_exactly_the_invalid(spark, folder, messages):
    expected = []
    for m in messages:
        reason, _ = ref.classify_payload(m["payload"])
        if reason:
            expected.append((m["message_id"], m["publish_time"], bytes(m["payload"]), reason))
    got = [(r.message_id, r.publish_time, bytes(r.payload), r.reason) for r in jobs.signup_quarantine(spark, folder).collect()]
    assert_multiset_equal(got, expected)


def test_message_publish_keeps_bytes(spark, folder, messages):
    got = [bytes(r.value) for r in jobs.message_publish(spark, folder).collect()]
    assert_multiset_equal(got, [bytes(m["payload"]) for m in messages])


def test_users_folder(spark, folder, messages):
    cols = ["message_id", "publish_time", "publish_date"] + U
    expected = [tuple([e["message_id"], e["publish_time"], utc_day(e["publish_time"])] + [e[c] for c in U])
                for e in ref.elements(messages)]
    assert_multiset_equal(rows_of(jobs.signup_users_folder(spark, folder), cols), expected)


def test_archive_once(spark, folder, messages):
    by_id = {m["message_id"]: m for m in messages}
    expected = [(i, m["publish_time"], bytes(m["payload"]), utc_day(m["publish_time"])) for i, m in by_id.items()]
    got = [(r.message_id, r.publish_time, bytes(r.payload), r.publish_date) for r in jobs.message_archive_once(spark, folder).collect()]
    assert_multiset_equal(got, expected)


def test_replay_from_archive(spark, folder, messages):
    start = dt.datetime(2023, 1, 20)
    by_id = {m["message_id"]: m for m in messages if m["publish_time"] >= start}
    assert_multiset_equal(rows_of(jobs.message_replay_from_archive(spark, folder)),
                          ref.user_rows(ref.elements(list(by_id.values()))))


def test_insert_new_rows(spark, folder, messages, site):
    existing = [tuple(s[c] for c in U) for s in site]
    new = set(ref.user_rows(ref.elements(messages))) - set(existing)
    assert_multiset_equal(rows_of(jobs.users_insert_new_rows(spark, folder)), existing + list(new))


def test_site_users_dedup(spark, folder, site):
    assert_multiset_equal(rows_of(jobs.site_users_dedup(spark, folder)), list({tuple(s[c] for c in U) for s in site}))


@pytest.mark.parametrize("job", ["users_latest", "users_latest_stream"])
def test_users_latest(spark, folder, messages, job):
    expected = ref.latest(ref.elements(messages))
    assert_keyed_equal(getattr(jobs, job)(spark, folder), expected, ["login_username"])


def test_users_upsert(spark, folder, messages, site):
    latest = {r["login_username"]: tuple(r[c] for c in U) for r in ref.latest(ref.elements(messages))}
    target = {tuple(s[c] for c in U) for s in site}
    expected = [r for r in target if r[0] is None or r[0] not in latest] + list(latest.values())
    assert_multiset_equal(rows_of(jobs.users_upsert(spark, folder)), expected)


def test_users_history_scd2(spark, folder, messages):
    seen, per_user = set(), collections.defaultdict(list)
    for e in ref.elements(messages):
        if e["login_username"] is None or (e["message_id"], e["position"]) in seen:
            continue
        seen.add((e["message_id"], e["position"]))
        per_user[e["login_username"]].append(e)
    expected = []
    for u, es in per_user.items():
        es.sort(key=lambda e: (e["publish_time"], e["message_id"], e["position"]))
        versions, prev = [], None
        for e in es:
            attrs = tuple(e[c] for c in U[1:])
            if prev is None or attrs != prev:
                versions.append((attrs, e["publish_time"]))
            prev = attrs
        for i, (attrs, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            expected.append({"login_username": u, "version": i + 1, **dict(zip(U[1:], attrs)),
                             "valid_from": start, "valid_to": end, "is_current": end is None})
    assert_keyed_equal(jobs.users_history_scd2(spark, folder), expected, ["login_username", "version"])


def test_hourly_country_counts(spark, folder, messages):
    users, ids = collections.Counter(), collections.defaultdict(set)
    for e in ref.elements(messages):
        k = (e["publish_time"].replace(minute=0, second=0, microsecond=0), e["country"])
        users[k] += 1
        ids[k].add(e["message_id"])
    expected = [{"window_start": k[0], "country": k[1], "users": n, "messages": len(ids[k])} for k, n in users.items()]
    assert_keyed_equal(jobs.signup_counts_hourly_stream(spark, folder), expected, ["window_start", "country"])


def test_cogroup_signups_with_users(spark, folder, messages, site):
    inc, ex = collections.defaultdict(list), collections.defaultdict(list)
    for e in ref.elements(messages):
        if e["login_username"] is not None:
            inc[e["login_username"]].append(e["email"])
    for s in site:
        if s["login_username"] is not None:
            ex[s["login_username"]].append(s["email"])
    def norm(v):
        return sorted(v, key=lambda x: (x is None, x or ""))
    expected = [{"login_username": u, "incoming": norm(inc.get(u, [])), "existing": norm(ex.get(u, []))}
                for u in set(inc) | set(ex)]
    got = [{"login_username": r["login_username"], "incoming": norm(r["incoming"]), "existing": norm(r["existing"])}
           for r in as_dicts(jobs.cogroup_signups_with_users(spark, folder))]
    assert_keyed_equal(got, expected, ["login_username"])


def test_payload_schema_profile(spark, folder, messages):
    counts = collections.Counter()
    for m in messages:
        reason, users = ref.classify_payload(m["payload"])
        if reason:
            continue
        for u in users:
            counts.update(ref.json_paths(u))
    expected = [{"path": p, "json_type": t, "elements": n} for (p, t), n in counts.items()]
    assert_keyed_equal(jobs.payload_schema_profile(spark, folder), expected, ["path", "json_type"])


def test_users_null_profile(spark, folder, messages):
    rows = ref.elements(messages)
    expected = []
    for c in U:
        vals = [r[c] for r in rows]
        expected.append({"column": c, "rows": len(vals), "nulls": sum(v is None for v in vals),
                         "blanks": sum(v is not None and v.strip(" \t\n\r\f\v") == "" for v in vals),
                         "distinct_values": len({v for v in vals if v is not None})})
    assert_keyed_equal(jobs.users_null_profile(spark, folder), expected, ["column"])


def test_user_identity_clusters(spark, folder, messages, site):
    rows = [(e["login_username"], e["email"]) for e in ref.elements(messages)] + [(s["login_username"], s["email"]) for s in site]
    nodes = {u for u, _ in rows if u is not None}
    links = [(u, e.strip().lower()) for u, e in rows if u is not None and e is not None and e.strip() != ""]
    comp = ref.components(nodes, links)
    expected = [{"login_username": u, "cluster_id": c, "cluster_size": n} for u, (c, n) in comp.items()]
    assert_keyed_equal(jobs.user_identity_clusters(spark, folder), expected, ["login_username"])


def test_new_usernames_daily(spark, folder, messages, site):
    els = [e for e in ref.elements(messages) if e["login_username"] is not None]
    known = {s["login_username"] for s in site if s["login_username"] is not None}
    first = {}
    for e in els:
        first[e["login_username"]] = min(first.get(e["login_username"], e["publish_time"]), e["publish_time"])
    per_day = collections.defaultdict(lambda: {"users": set(), "elements": 0})
    for e in els:
        d = per_day[utc_day(e["publish_time"])]
        d["users"].add(e["login_username"])
        d["elements"] += 1
    expected = []
    for day, d in per_day.items():
        new = {u for u in d["users"] if utc_day(first[u]) == day and u not in known}
        expected.append({"day": day, "new_users": len(new), "returning_users": len(d["users"] - new), "elements": d["elements"]})
    assert_keyed_equal(jobs.new_usernames_daily(spark, folder), expected, ["day"])


def test_distinct_signups_daily_approx(spark, folder, messages):
    users, n = collections.defaultdict(set), collections.Counter()
    for e in ref.elements(messages):
        if e["login_username"] is not None:
            users[utc_day(e["publish_time"])].add(e["login_username"])
            n[utc_day(e["publish_time"])] += 1
    got = as_dicts(jobs.distinct_signups_daily_approx(spark, folder))
    assert {r["day"] for r in got} == set(users)
    for r in got:
        assert r["elements"] == n[r["day"]]
        assert abs(r["approx_users"] - len(users[r["day"]])) <= 0.05 * len(users[r["day"]])


def test_username_repeat_report(spark, folder, messages):
    per = collections.defaultdict(list)
    for e in ref.elements(messages):
        if e["login_username"] is not None:
            per[e["login_username"]].append(e)
    expected = []
    for u, es in per.items():
        ids = {e["message_id"] for e in es}
        if len(ids) >= 2:
            expected.append({"login_username": u, "messages": len(ids), "elements": len(es),
                             "first_seen": min(e["publish_time"] for e in es), "last_seen": max(e["publish_time"] for e in es),
                             "emails": len({e["email"] for e in es if e["email"] is not None})})
    assert_keyed_equal(jobs.username_repeat_report(spark, folder), expected, ["login_username"])


def test_top_signup_accounts(spark, folder, messages):
    ids = collections.defaultdict(set)
    for e in ref.elements(messages):
        if e["login_username"] is not None:
            ids[e["login_username"]].add(e["message_id"])
    top = sorted(ids.items(), key=lambda kv: (-len(kv[1]), kv[0].encode()))[:10]
    expected = [{"rank": i + 1, "login_username": u, "messages": len(v)} for i, (u, v) in enumerate(top)]
    assert_keyed_equal(jobs.top_signup_accounts(spark, folder), expected, ["rank"])


def test_fail_fast_stops_on_invalid(spark, folder, messages):
    invalid = any(ref.classify_payload(m["payload"])[0] for m in messages)
    got = jobs.signup_ingest_fail_fast(spark, folder).count()
    if invalid:
        assert got == 0
    else:
        assert got == len(ref.elements(messages))
