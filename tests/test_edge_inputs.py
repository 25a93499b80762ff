"""Inputs at the edges of the rules: odd line ends, repeated keys, deep nesting, many users.

All lines and messages are made up for these tests.
"""

import datetime
import json
import time

import pytest
from pyspark.sql import functions as F

from millrace import sinks, sources
from millrace.functions.trips import decimal_number, wall_clock_instant
from millrace.operators.graph import linked_components
from millrace.operators.signups import classify_messages, user_elements
from millrace.plans.trips import InvalidTripLine, append_day_table_strict
from millrace.session import accept_repeated_keys, run_folder



def user(name="ann", **more):
    return {
        "gender": None, "name": {"first": "A", "last": "B"}, "location": {"country": "X", "postcode": 1}, "email": f"{name}@x.example",
        "login": {"username": name}, "dob": {"date": "1990-01-01T00:00:00Z"}, **more,
    }


def messages(spark, *bodies):
    rows = [(i, body if isinstance(body, bytes) else json.dumps(body).encode()) for i, body in enumerate(bodies)]
    accept_repeated_keys(spark)
    return spark.createDataFrame(rows, "message_id long, payload binary").withColumn("publish_time", F.to_timestamp(F.lit("2023-01-05 00:00:00")))


@pytest.mark.parametrize("tail", ["\r", "\n", " ", "\u0085", "x"])
def test_numbers_and_times_end_where_the_field_ends(spark, tail):
    row = spark.createDataFrame([("12.5" + tail, "2023-01-05 07:04:03" + tail)], "n string, t string")
    assert tuple(row.select(decimal_number(F.col("n")), wall_clock_instant(F.col("t"))).first()) == (None, None)


def test_a_repeated_key_keeps_its_last_value(spark):
    body = json.dumps({"results": [user()]}).replace('"email":', '"email": "old@x.example", "email":').encode()
    checked = messages(spark, body)
    assert classify_messages(checked).first().reason is None
    assert [r.email for r in user_elements(checked).collect()] == ["ann@x.example"]


def test_last_element_per_username_in_time_that_follows_the_message(spark):
    many = messages(spark, {"results": [user(f"u{i % 1500}", gender=str(i)) for i in range(3000)]})
    begun = time.time()
    rows = user_elements(many, last_per_username=True).collect()
    assert {r.login_username: r.gender for r in rows} == {f"u{i}": str(i + 1500) for i in range(1500)} and len(rows) == 1500
    assert time.time() - begun < 30


def test_components_with_one_attribute_shared_by_half(spark):
    nodes = spark.range(2000).select(F.format_string("%05d", "id").alias("node"))
    shared = nodes.select("node", F.when(F.col("node") < "01000", "hot").otherwise(F.col("node")).alias("via"))
    rows = linked_components(nodes, shared).collect()
    assert sum(r.component == "00000" and r.size == 1000 for r in rows) == 1000
    assert sum(r.component == r.node and r.size == 1 for r in rows) == 1000


def test_a_channel_in_another_format(spark):
    sent = messages(spark, {"results": [user()]}, b"not json")
    channel = run_folder(spark, "orc_channel")
    sinks.publish(sent, channel, file_format="orc")
    assert sorted(map(tuple, sources.read_channel(spark, channel, "orc").collect())) == sorted(map(tuple, sent.select("message_id", "publish_time", "payload").collect()))
    name = "streamed_messages"
    query = sources.stream_channel(spark, channel, file_format="orc").writeStream.format("memory").queryName(name).trigger(availableNow=True)
    query.option("checkpointLocation", run_folder(spark, name)).start().awaitTermination()
    assert spark.table(name).count() == 2


@pytest.mark.parametrize("written, text", [
    ("1.50", "1.5"), ("100.0", "100"), ("0042", None), ("-7", "-7"), ("1e3", "1000.0"),
    ("12345678901234567890123456789012345678", "12345678901234567890123456789012345678"),
    ("123456789012345678901234567890123456789012", "1.2345678901234568E41"),
])
def test_text_of_numbers(spark, written, text):
    body = json.dumps({"results": [user()]}).replace('"postcode": 1', f'"postcode": {written}').encode()
    assert [r.postcode for r in user_elements(messages(spark, body)).collect()] == ([text] if text else [])


def test_strict_run_names_the_failing_line_and_writes_nothing(spark, tmp_path):
    good = "1,2023-01-01 00:10:00,2023-01-01 00:20:00,,1.5,,,,,,10.0"
    lines = spark.createDataFrame([("a.csv", 1, "header"), ("a.csv", 2, good), ("b.csv", 7, "bad")], sources.LINE_SCHEMA)
    with pytest.raises(InvalidTripLine, match="line 7 in b.csv"):
        append_day_table_strict(lines, "strict_days", str(tmp_path / "days"))
    assert spark.table("strict_days").count() == 0
    append_day_table_strict(lines.where("line_no < 7"), "strict_days", str(tmp_path / "days"))
    assert spark.table("strict_days").count() == 1


def test_channel_options_reach_reader_and_writer(spark, tmp_path):
    sent = spark.createDataFrame([(1, datetime.datetime(2023, 1, 1), bytearray(b"x"))], sources.MESSAGE_SCHEMA)
    sinks.publish(sent, None, "json", {"path": str(tmp_path / "channel"), "compression": "gzip"})
    assert list((tmp_path / "channel").glob("*.json.gz"))
    read = lambda pattern: sources.read_channel(spark, None, "json", {"path": str(tmp_path / "channel"), "pathGlobFilter": pattern}).collect()
    assert read("*.gz") == sent.collect() and read("*.txt") == []
    # A source with columns of its own refuses a declared schema.
    assert sources.stream_channel(spark, None, file_format="rate", options={"rowsPerSecond": "1"}, schema=None).columns == ["timestamp", "value"]
