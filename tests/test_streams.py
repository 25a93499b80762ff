"""Streaming jobs over a channel that receives messages in several arrivals."""

import collections
import datetime as dt
import json
import os
import tempfile

import pytest

from millrace import sinks, sources
from millrace.functions import messages as M
from millrace.operators import trips as trip_ops
from millrace.session import table_name
from millrace.sinks import batches
from millrace.streaming import signups as streams
from millrace.streaming import trips as trip_streams

T0 = dt.datetime(2023, 1, 5, 10, 0, 0)


def user(name, country="Norway", email=None, first="A"):
    # Made-up signup user for the test.
    return {"login": {"username": name}, "name": {"first": first, "last": "B"}, "gender": "female",
            "dob": {"date": "1990-01-01T00:00:00.000Z"}, "location": {"postcode": 1234, "country": country},
            "email": email or f"{name}@example.com"}


def message(mid, minutes, *users, raw=None):
    payload = raw if raw is not None else json.dumps({"results": list(users)}).encode()
    return (mid, T0 + dt.timedelta(minutes=minutes), payload)


class Channel:
    def __init__(self, spark):
        self.spark = spark
        self.root = tempfile.mkdtemp(prefix="channel-")
        self.path = os.path.join(self.root, "channel")

    def publish(self, rows):
        sinks.publish(self.spark.createDataFrame(rows, sources.MESSAGE_SCHEMA), self.path)

    def stream(self):
        return sources.stream_channel(self.spark, self.path)

    def place(self, name):
        return os.path.join(self.root, name)


def users_of(df):
    return collections.Counter(r.login_username for r in df.collect())


def test_ingest_resumes_after_a_stop_without_repeats(spark):
    ch, name = Channel(spark), table_name("users")

    def run():
        streams.ingest_users(ch.stream(), name, ch.place("t"), ch.place("ck")).awaitTermination()

    ch.publish([message(1, 0, user("a")), message(2, 1, user("b"), user("a"))])
    run()
    ch.publish([message(3, 2, user("c")), message(1, 0, user("a")), message(4, 3, raw=b"{bad")])
    run()
    run()
    assert users_of(spark.table(name)) == {"a": 3, "b": 1, "c": 1}


def test_dedup_ingest_remembers_ids_across_restarts(spark):
    ch, name = Channel(spark), table_name("users")
    ch.publish([message(1, 0, user("a"))])
    streams.ingest_users_deduplicated(ch.stream(), name, ch.place("t"), ch.place("ck")).awaitTermination()
    ch.publish([message(1, 0, user("a")), message(2, 5, user("a"))])
    streams.ingest_users_deduplicated(ch.stream(), name, ch.place("t"), ch.place("ck")).awaitTermination()
    assert users_of(spark.table(name)) == {"a": 2}


def test_latest_users_keeps_the_newer_row_when_an_older_one_arrives_late(spark):
    ch, name = Channel(spark), table_name("latest")
    ch.publish([message(10, 60, user("a", country="New")), message(11, 0, user("b"))])
    streams.latest_users(ch.stream(), name, ch.place("t"), ch.place("ck")).awaitTermination()
    ch.publish([message(9, 0, user("a", country="Old")), message(10, 60, user("a", country="New"))])
    streams.latest_users(ch.stream(), name, ch.place("t"), ch.place("ck")).awaitTermination()
    rows = {r.login_username: r for r in streams.read_latest_users(spark, name).collect()}
    assert rows["a"].country == "New" and rows["a"].signups == 2
    assert rows["a"].last_seen == T0 + dt.timedelta(minutes=60)
    assert rows["b"].signups == 1 and len(rows) == 2


def test_hourly_counts_take_late_messages_and_count_ids_once(spark):
    ch, name = Channel(spark), table_name("hourly")
    ch.publish([message(1, 0, user("a"), user("b")), message(2, 180, user("c"))])
    streams.hourly_country_counts(ch.stream(), name, ch.place("t"), ch.place("ck")).awaitTermination()
    ch.publish([message(3, 5, user("d", country="Chile")), message(1, 0, user("a"), user("b"))])
    streams.hourly_country_counts(ch.stream(), name, ch.place("t"), ch.place("ck")).awaitTermination()
    got = {(r.window_start, r.country): (r.users, r.messages) for r in streams.read_hourly_counts(spark, name).collect()}
    assert got == {
        (T0, "Norway"): (4, 1),
        (T0, "Chile"): (1, 1),
        (T0 + dt.timedelta(hours=3), "Norway"): (1, 1),
    }


def test_append_to_existing_keeps_old_rows_and_skips_replays(spark):
    ch, name = Channel(spark), table_name("users")
    existing = spark.createDataFrame([("old", None, None, None, None, None, None, None)] * 2, M.USERS_SCHEMA)
    batches.create_loads_table(existing, name, M.USERS_SCHEMA, ch.place("t"))
    ch.publish([message(1, 0, user("a"))])
    for _ in range(2):
        streams.append_to_existing(ch.stream(), name, ch.place("ck")).awaitTermination()
    assert users_of(batches.read_loads(spark, name)) == {"old": 2, "a": 1}


def test_fail_fast_stops_at_the_invalid_batch(spark):
    ch, name = Channel(spark), table_name("users")
    ch.publish([message(1, 0, user("a"))])
    streams.ingest_users_fail_fast(ch.stream(), name, ch.place("t"), ch.place("ck")).awaitTermination()
    ch.publish([message(2, 1, user("b")), message(3, 2, raw=b'{"results":null}')])
    with pytest.raises(Exception):
        streams.ingest_users_fail_fast(ch.stream(), name, ch.place("t"), ch.place("ck")).awaitTermination()
    assert users_of(spark.table(name)) == {"a": 1}


def test_running_trip_totals_equal_the_batch_totals(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    landing, name = os.path.join(root, "lines"), table_name("days")
    header = "c0,pickup,dropoff,c3,distance,c5,c6,c7,c8,c9,fare"
    files = {
        "in/2023-01/a.csv": [header, "1,2023-01-01 00:10:00,2023-01-01 00:20:00,,1.5,,,,,,10.0", "bad"],
        "in/2023-01/b.csv": [header, "1,2023-01-01 05:00:00,2023-01-01 04:59:00,,2,,,,,,-1.0",
                             "1,2023-01-02 00:00:00,2023-01-02 00:01:00,,3,,,,,,4.0"],
    }
    all_rows = []
    for f, lines in files.items():
        rows = [(f, i + 1, t) for i, t in enumerate(lines)]
        all_rows += rows
        spark.createDataFrame(rows, sources.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        trip_streams.day_totals_stream(sources.stream_landed_lines(spark, landing), name,
                                       os.path.join(root, "t"), os.path.join(root, "ck")).awaitTermination()
    got = {r.day: (r.trips, r.miles, r.fare_amount, r.total_time) for r in trip_streams.read_day_totals(spark, name).collect()}
    batch = trip_ops.day_totals(trip_ops.valid_trips(spark.createDataFrame(all_rows, sources.LINE_SCHEMA)))
    want = {r.day: (r.miles, r.fare_amount, r.total_time) for r in batch.collect()}
    assert {d: v[1:] for d, v in got.items()} == want
    assert got["2023-01-01"][0] == 2 and got["2023-01-01"][3] == 600.0 + 86340.0


def stop_after(monkeypatch, name):
    """Let ``batches.<name>`` do its work once and then fail, as a crash before the commit would."""
    real = getattr(batches, name)

    def crash(*args):
        real(*args)
        raise RuntimeError("stopped between write and commit")

    monkeypatch.setattr(batches, name, crash)


def test_append_stopped_between_write_and_commit_has_each_row_once(spark, monkeypatch):
    ch, name = Channel(spark), table_name("users")
    batches.create_loads_table(spark.createDataFrame([("old",) + (None,) * 7], M.USERS_SCHEMA), name, M.USERS_SCHEMA, ch.place("t"))
    ch.publish([message(1, 0, user("a")), message(1, 0, user("a")), message(2, 0, user("b"))])
    with monkeypatch.context() as patch:
        stop_after(patch, "append_batch")
        with pytest.raises(Exception, match="stopped between"):
            streams.append_to_existing(ch.stream(), name, ch.place("ck")).awaitTermination()
    streams.append_to_existing(ch.stream(), name, ch.place("ck")).awaitTermination()
    assert users_of(batches.read_loads(spark, name)) == {"old": 1, "a": 2, "b": 1}


def test_keyed_table_stopped_between_write_and_commit_and_merged(spark, monkeypatch):
    ch, name = Channel(spark), table_name("latest")

    def run():
        streams.latest_users(ch.stream(), name, ch.place("t"), ch.place("ck"), merge_every=2).awaitTermination()

    for mid in range(5):
        ch.publish([message(mid, mid, user("often", country=str(mid)), user(f"u{mid}"))])
        if mid in (2, 3):
            with monkeypatch.context() as patch:
                stop_after(patch, "write_changes")
                with pytest.raises(Exception, match="stopped between"):
                    run()
        run()
    rows = {r.login_username: (r.country, r.signups) for r in streams.read_latest_users(spark, name).collect()}
    assert rows == {"often": ("4", 5), **{f"u{i}": ("Norway", 1) for i in range(5)}}
    assert spark.table(name).count() > 0


def test_stream_counts_invalid_messages(spark):
    ch = Channel(spark)
    ch.publish([message(1, 0, user("a")), message(2, 0, raw=b"{bad"), message(3, 0, raw=b"")])
    query = streams.ingest_users(ch.stream(), table_name("users"), ch.place("t"), ch.place("ck"))
    query.awaitTermination()
    seen = [p.observedMetrics["signup_messages"] for p in query.recentProgress if "signup_messages" in p.observedMetrics]
    assert sum(m.messages for m in seen) == 3 and sum(m.invalid_messages for m in seen) == 2
