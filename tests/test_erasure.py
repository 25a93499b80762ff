"""Erasing one person leaves everybody else's rows, messages and JSON values as they were."""

import collections
import datetime
import glob
import json

from millrace import sinks, sources
from millrace.operators.signups import classify_messages, decode_users
from millrace.plans.signups import user_erasure
from millrace.session import table_name
from millrace.sinks import erasure
from millrace.streaming.signups import ARCHIVE_SCHEMA

NAME = "qa_signup_bot"


def test_only_the_user_goes(spark, folder):
    after = {r.message_id: r for r in user_erasure(spark, folder).collect()}
    once = sources.signup_messages(spark, folder).dropDuplicates(["message_id"])
    before = {r.message_id: r for r in classify_messages(once).select("message_id", "publish_time", "payload", "reason").collect()}
    assert {i for i in before if i not in after} == {i for i, r in before.items() if r.reason and NAME.encode() in r.payload}
    assert sum(r.erased for r in after.values()) > 0
    for i, row in after.items():
        old = before[i]
        assert row.publish_time == old.publish_time
        if not row.erased:
            assert row.payload == old.payload
            continue
        want = json.loads(bytes(old.payload))
        others = [user for user in want["results"] if user["login"]["username"] != NAME]
        assert len(want["results"]) - len(others) == row.erased
        assert json.loads(bytes(row.payload)) == want | {"results": others}
    rows = lambda messages: collections.Counter(map(tuple, decode_users(messages).collect()))
    kept = spark.createDataFrame([(i, bytes(r.payload)) for i, r in after.items()], "message_id long, payload binary")
    assert rows(kept) == collections.Counter({row: n for row, n in rows(once).items() if row[0] != NAME})


def archive_of(spark, folder, payloads):
    name = table_name("archive")
    rows = [(i, datetime.datetime(2023, 1, day, 12), bytearray(payload), datetime.date(2023, 1, day)) for i, (day, payload) in enumerate(payloads)]
    sinks.append_creating(spark.createDataFrame(rows, ARCHIVE_SCHEMA), name, ARCHIVE_SCHEMA, str(folder), partition_by=("publish_date",))
    return name


def user(name, postcode="1"):
    """A made-up user element as JSON text."""
    return (f'{{"login":{{"username":{json.dumps(name)}}},"name":{{"first":"A","last":"B"}},"gender":null,"dob":{{"date":"x"}},'
            f'"location":{{"country":"C","postcode":{postcode}}},"email":"é\\u00e9"}}')


def test_no_copy_stays_in_the_archive(spark, tmp_path):
    number = "123456789012345678901234567890123456789012"
    payloads = [
        (1, f'{{"results":[{user("gone")}]}}'.encode()), (1, b"cut off gone"),  # day 1 keeps one message
        (2, b'{"error":"gone"}'),  # day 2 loses its only message
        (3, f'{{"info":{{"n":1}},"results":[{user("a", number)}, {user("gone")},{user("b")}]}}'.encode()),
        (4, f'{{"results":[{user("stays")}]}} '.encode()),
    ]
    name = archive_of(spark, tmp_path / "archive", payloads)
    untouched = glob.glob(str(tmp_path / "archive/publish_date=2023-01-04/*.parquet"))
    erased = {r.message_id: r.erased for r in erasure.erase_from_archive(spark, name, "gone").collect()}
    assert erased == {0: 1, 3: 1}
    after = {r.message_id: bytes(r.payload) for r in spark.table(name).collect()}
    assert set(after) == {0, 3, 4} and after[4] == payloads[4][1]
    assert json.loads(after[0]) == {"results": []}
    assert json.loads(after[3]) == {"info": {"n": 1}, "results": [json.loads(user("a", number)), json.loads(user("b"))]}
    files = spark.read.parquet(str(tmp_path / "archive"))
    assert files.count() == 3 and not any(b"gone" in bytes(r.payload) for r in files.collect())
    assert glob.glob(str(tmp_path / "archive/publish_date=2023-01-04/*.parquet")) == untouched
    assert erasure.erase_from_archive(spark, name, "gone").count() == 0
    assert {r.message_id: bytes(r.payload) for r in spark.table(name).collect()} == after


def test_users_table_keeps_all_others(spark, tmp_path, folder):
    name, rows = table_name("users"), sources.site_users(spark, folder)
    sinks.append_creating(rows, name, rows.schema, str(tmp_path / "users"))
    gone = rows.where("login_username is not null").first()[0]
    erasure.erase_from_users(spark, name, gone)
    want = collections.Counter(tuple(r) for r in rows.collect() if r[0] != gone)
    assert collections.Counter(map(tuple, spark.table(name).collect())) == want
    assert collections.Counter(map(tuple, spark.read.parquet(str(tmp_path / "users")).collect())) == want
