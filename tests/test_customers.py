"""Credentials taken out of messages, welcome offers and golden records on made-up users and on the given tables."""

import collections
import datetime as dt
import json

from millrace import sources
from millrace.functions import messages as M
from millrace.operators.credentials import CREDENTIALS, cleaned_message, without_credentials
from millrace.operators.signups import classify_messages, decode_users, user_elements
from millrace.plans import customers, signups
from millrace.session import table_name
from millrace.streaming import signups as streams
from tests.test_streams import Channel, message, user


def rows_of(df):
    return collections.Counter(map(tuple, df.collect()))


def test_only_credentials_leave_the_text():
    # Made-up secrets, with repeated and escaped keys, odd spacing and numbers that lose digits when parsed.
    text = (' {"password":"stays","results" : [ {"n":12345678901234567890123.10, "login" : { "password":"a,}\\"", "username":1.50,'
            ' "s\\u0061lt":{"x":[1,{}]},"password":null,"Salt":"é" }, "x":{"login":{"md5":"stays"}}},\n{"login":{"sha1":1}, "login":{"u":"\\ud83d"}},'
            '{"login":{"username":"b"}}, {}, 3 ] , "info":1e400}\n')
    want = (' {"password":"stays","results" : [ {"n":12345678901234567890123.10, "login" : {"username":1.50,'
            '"Salt":"é"}, "x":{"login":{"md5":"stays"}}},\n{"login":{}, "login":{"u":"\\ud83d"}},'
            '{"login":{"username":"b"}}, {}, 3 ] , "info":1e400}\n')
    assert cleaned_message(text.encode()) == (want.encode(), 2)
    assert cleaned_message(want.encode()) == (want.encode(), 0)
    for nothing in (b'{"results":{}}', b'{"results":[]}', b'{"results":[{"login":"password"}]}', b"[]", b"1"):
        assert cleaned_message(nothing) == (nothing, 0)


def test_the_shared_archive_replays_like_the_original(spark, folder):
    once = sources.signup_messages(spark, folder).dropDuplicates(["message_id"])
    before = {r.message_id: r for r in classify_messages(once).drop("users").collect()}
    after = signups.archive_without_credentials(spark, folder).collect()
    assert len(after) == len(before) and sum(r.cleaned or 0 for r in after) > 0
    for row in after:
        old = before[row.message_id]
        assert row.publish_time == old.publish_time
        if old.reason:
            assert row.payload is None and row.cleaned is None
            continue
        want, cleaned = json.loads(bytes(old.payload)), 0
        for element in want["results"]:
            had = CREDENTIALS & set(element["login"])
            cleaned += bool(had)
            for key in had:
                del element["login"][key]
        assert row.cleaned == cleaned and json.loads(bytes(row.payload)) == want
        assert cleaned or row.payload == old.payload
    name = signups.copy_without_credentials(once, Channel(spark).place("copy"))
    assert rows_of(signups.replay_archive(spark, name, "1970-01-01 00:00:00")) == rows_of(decode_users(once))
    again = without_credentials(spark.table(name).drop("cleaned")).where("cleaned > 0")
    assert again.count() == 0


def test_offers_name_every_new_address_once(spark, folder):
    offers = customers.welcome_offers(spark, folder)
    assert offers.columns == [c.split()[0] for c in streams.OFFERS_SCHEMA.split(", ")]
    clean = lambda email: (email or "").strip().lower()
    elements = user_elements(sources.signup_messages(spark, folder), keep=("publish_time",)).select("email", *offers.columns[1:]).collect()
    known = {clean(r.email) for r in sources.site_users(spark, folder).collect()}
    rows = [tuple(r) for r in offers.collect()]
    assert sorted(r[0] for r in rows) == sorted({clean(r.email) for r in elements} - known - {""})
    assert set(rows) <= {(clean(r.email), *r[1:]) for r in elements}


def test_offers_are_written_at_once_and_never_again(spark):
    ch, name = Channel(spark), table_name("offers")
    known = spark.createDataFrame([(" OLD@example.com",), (None,)], "email string")

    def arrive(*rows):
        ch.publish(list(rows))
        streams.welcome_offers(ch.stream(), known, name, ch.place("t"), ch.place("ck")).awaitTermination()
        return {r.email: r.login_username for r in spark.table(name).collect()}

    assert arrive(message(1, 9, user("a", email=" A@example.com "), user("o", email="old@example.com"), user("n", email=" "))) == {"a@example.com": "a"}
    both = {"a@example.com": "a", "b@example.com": "c"}
    assert arrive(message(2, 0, user("b", email="a@EXAMPLE.com"), user("c", email="b@example.com"))) == both
    assert arrive(message(1, 9, user("a", email="A@example.com")), message(3, 0, raw=b"{bad")) == both
    assert spark.table(name).count() == 2


def test_a_late_signup_joins_two_bursts(spark):
    ch, name = Channel(spark), table_name("slots")

    def arrive(*rows):
        ch.publish(list(rows))
        streams.signup_slots(ch.stream(), name, ch.place("t"), ch.place("ck"), merge_every=2).awaitTermination()
        start = dt.datetime(2023, 1, 5, 10)
        return sorted((r.login_username, (r.started - start).seconds // 60, (r.ended - start).seconds // 60, r.signups)
                      for r in streams.read_signup_bursts(spark, name).collect())

    assert arrive(message(1, 0, user("bot"), user("bot")), message(1, 0, user("bot"), user("bot")), message(2, 0, user("x"))) == []
    assert arrive(message(3, 10, user("bot")), message(4, 60, user("bot")), message(5, 89, user("bot")), message(6, 30, user("x"))) == [
        ("bot", 0, 10, 2), ("bot", 60, 89, 2)]
    assert arrive(message(7, 35, user("bot")), message(3, 10, user("bot"))) == [("bot", 0, 89, 5)]


def test_golden_record_takes_each_value_by_itself(spark):
    rows = [("b", " Ann", "Z", None, "1", "PERU", " ", "a@x "), ("b", "Ann ", "Y", None, "2", "peru", "", "A@x"),
            ("a", "Bo", "Y", None, "3", "Chile", None, "a@X"), (None, "Bo", "Z", "male", "3", "Chile", "9", "a@x"),
            ("c", None, None, None, None, None, None, None)]
    got = [tuple(r) for r in customers.golden_records(spark.createDataFrame(rows, M.USERS_SCHEMA)).collect()]
    assert sorted(got) == [("a", 2, 3, "Ann", "Y", None, "1", "peru", None, "a@x"), ("c", 1, 1) + (None,) * 7]
    assert customers.golden_records(spark.createDataFrame([], M.USERS_SCHEMA)).count() == 0
