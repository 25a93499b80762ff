"""Rule-level checks on small rows built here, including odd rows."""

import collections
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from millrace import sinks, sources
from millrace.functions import messages as M
from millrace.operators import signups as S
from millrace.operators import trips as ops
from millrace.operators.joins import cogroup_by_key, first_of_each
from millrace.session import table_name
from millrace.sinks import batches
from tests import plain_rules as ref

HEADER = "c0,pickup,dropoff,c3,distance,c5,c6,c7,c8,c9,fare,note"
GOLDEN_LINES = [
    "1,2023-01-01 00:10:00,2023-01-01 00:20:00,,1.5,,,,,,10.0,plain",
    "2,2023-01-01 23:50:00,2023-01-02 00:05:00,,2.25,,,,,,12.5,crosses midnight",
    "3,2023-01-02 08:01:00,2023-01-02 08:00:00,,0,,,,,,-5.0,minus 60 s counts as 86340",
    "4,2023-01-03 08:00:00,2023-01-04 09:00:00,,30,,,,,,80.0,25 h counts as 3600",
    "5,2022-12-31 23:55:00,2023-01-01 00:05:00,,1.0,,,,,,7.0,December pickup",
    "6,2009-01-01 00:00:00,2009-01-01 00:02:00,,.5,,,,,,3.0,January of another year",
    "7,2023-03-12 02:30:00,2023-03-12 03:30:00,,4.0,,,,,,20.0,inside a US daylight-saving gap",
]
ODD_LINES = [
    ("", "blank"),
    ("\r", "blank"),
    ("1,2023-01-05 07:04:03,2023-01-05 07:14:03,,1,,,,,", "short"),
    ("1,2023-01-05T07:04:03,2023-01-05 07:14:03,,1,,,,,,2", "bad_pickup"),
    ("1,2023-01-05 07:04:03.5,2023-01-05 07:14:03,,1,,,,,,2", "bad_pickup"),
    ("1,2023-02-30 07:04:03,2023-03-01 07:14:03,,1,,,,,,2", "bad_pickup"),
    ("1,2023-01-05 24:00:00,2023-01-05 07:14:03,,1,,,,,,2", "bad_pickup"),
    ("1,2023-01-05 07:04:60,2023-01-05 07:14:03,,1,,,,,,2", "bad_pickup"),
    ("1,0000-01-05 07:04:03,2023-01-05 07:14:03,,1,,,,,,2", "bad_pickup"),
    ("1,2023-01-05  07:04:03,2023-01-05 07:14:03,,1,,,,,,2", "bad_pickup"),
    ("1,2023-01-05 07:04:03,,,1,,,,,,2", "bad_dropoff"),
    ("1,2023-01-05 07:04:03,2023-01-05 07:14:03,,abc,,,,,,2", "bad_distance"),
    ("1,2023-01-05 07:04:03,2023-01-05 07:14:03,,,,,,,,2", "bad_distance"),
    ("1,2023-01-05 07:04:03,2023-01-05 07:14:03,,1e999,,,,,,2", "bad_distance"),
    ("1,2023-01-05 07:04:03,2023-01-05 07:14:03,,1,,,,,,nan", "bad_fare"),
    ("1,2023-01-05 07:04:03,2023-01-05 07:14:03,,1,,,,,,12,50", None),
    ("1,2023-1-5 7:04:03,2023-1-5 7:14:03,,1,,,,,, 12.50 ", None),
    ("1,2023-01-05 07:04:03,2023-01-05 07:14:03,,.57,,,,,,12.50e0\r", None),
    ('1,2023-01-05 07:04:03,2023-01-05 07:14:03,,"N, held",1,,,,,,2', "bad_distance"),
    ('1,2023-01-05 07:04:03,2023-01-05 07:14:03,,1,"N, held",186,7,1,12.5,extra', None),
]


def _lines_df(spark, lines):
    rows = [("f/2023-01/a.csv", 1, HEADER)] + [("f/2023-01/a.csv", i + 2, t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, sources.LINE_SCHEMA)


def test_golden_lines_give_expected_days(spark):
    got = {r.day: r for r in ops.daily_trip_totals(_lines_df(spark, GOLDEN_LINES), month=None).collect()}
    expected = {
        "2009-01-01": (0.5, 3.0, 120.0), "2022-12-31": (1.0, 7.0, 600.0), "2023-01-01": (3.75, 22.5, 1500.0),
        "2023-01-02": (0.0, -5.0, 86340.0), "2023-01-03": (30.0, 80.0, 3600.0), "2023-03-12": (4.0, 20.0, 3600.0),
    }
    assert set(got) == set(expected)
    for day, (miles, fare, secs) in expected.items():
        assert (got[day].miles, got[day].fare_amount, got[day].total_time) == (miles, fare, secs)
    january = {r.day for r in ops.daily_trip_totals(_lines_df(spark, GOLDEN_LINES)).collect()}
    assert january == {"2009-01-01", "2023-01-01", "2023-01-02", "2023-01-03"}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_durations_ignore_session_time_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r.day: r.total_time for r in ops.daily_trip_totals(_lines_df(spark, GOLDEN_LINES), month=None).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got["2023-03-12"] == 3600.0


def test_odd_lines_get_the_first_failing_reason(spark):
    df = _lines_df(spark, [t for t, _ in ODD_LINES])
    got = {r.line_no: (r.kind, r.reason) for r in ops.classify_lines(df).collect()}
    assert got[1] == ("header", None)
    for i, (text, reason) in enumerate(ODD_LINES):
        assert got[i + 2][1] == reason, text
        assert got[i + 2][1] == ref.classify_line(i + 2, text)["reason"], text


def test_shifted_comma_line_parses_by_position(spark):
    line = '1,2023-01-05 07:04:03,2023-01-05 07:14:03,,1,"N, held",186,7,1,12.5,extra'
    row = ops.classify_lines(_lines_df(spark, [line])).where("kind = 'valid'").collect()[0]
    assert (row.fare, row.distance, row.pickup_zone, row.dropoff_zone) == (12.5, 1.0, "186", "7")


def test_second_append_doubles_the_day_table(spark, tmp_path):
    lines = _lines_df(spark, GOLDEN_LINES)
    name = table_name("days")
    for _ in range(2):
        sinks.append_creating(ops.daily_trip_totals(lines), name,
                              "day STRING, miles DOUBLE, fare_amount DOUBLE, total_time DOUBLE", str(tmp_path / "t"))
    counts = collections.Counter(r.day for r in spark.table(name).collect())
    assert set(counts.values()) == {2}


def test_three_sums_cogrouped_equal_one_aggregation(spark):
    trips = ops.valid_trips(_lines_df(spark, GOLDEN_LINES))
    sums = {
        "miles": trips.groupBy("day").agg(F.sum("distance").alias("value")),
        "fare_amount": trips.groupBy("day").agg(F.sum("fare").alias("value")),
        "total_time": trips.groupBy("day").agg(F.sum("trip_seconds").cast("double").alias("value")),
    }
    flat = first_of_each(cogroup_by_key("day", **sums), "day", list(sums))
    one = ops.day_totals(trips).withColumnRenamed("miles", "m")
    a = {tuple(r) for r in flat.collect()}
    b = {(r.day, r.m, r.fare_amount, r.total_time) for r in one.collect()}
    assert a == b


def test_cogroup_keeps_uneven_sides_and_nulls(spark):
    x = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None)], "key STRING, value DOUBLE")
    y = spark.createDataFrame([("a", 3.0), ("c", 4.0)], "key STRING, value DOUBLE")
    got = {r.key: (sorted(r.x, key=lambda v: (v is None, v)), sorted(r.y)) for r in cogroup_by_key("key", x=x, y=y).collect()}
    assert got == {"a": ([1.0, 2.0], [3.0]), "b": ([None], []), "c": ([], [4.0])}


def test_first_of_each_raises_on_an_empty_side(spark):
    x = spark.createDataFrame([("a", 1.0)], "key STRING, value DOUBLE")
    y = spark.createDataFrame([("b", 2.0)], "key STRING, value DOUBLE")
    with pytest.raises(Exception):
        first_of_each(cogroup_by_key("key", x=x, y=y), "key", ["x", "y"]).collect()


VALID_MESSAGES = [
    # Made-up signup payloads for the test.
    '{"results":[{"login":{"username":"u1"},"name":{"first":"Zoë","last":"Ål"},"gender":"female","dob":{"date":"1990-02-03T04:05:06.789Z","age":33},"location":{"postcode":4021,"country":"Norway"},"email":"u1@example.com"}],"extra":1}',
    '{"results":[{"login":{"username":"u2"},"name":{"first":"Bo","last":"Li"},"gender":"male","dob":{"date":"1985-12-31T23:59:59.000Z"},"location":{"postcode":"01 AB","country":"Canada"},"email":null},{"login":{"username":"u1"},"name":{"first":"Zoë","last":"Ål"},"gender":"female","dob":{"date":"1990-02-03T04:05:06.789Z"},"location":{"postcode":4021,"country":"Norway"},"email":"u1@example.com"}]}',
    '{"results":[]}',
    '  {"results":{}}  \n',
]
USER = '{"login":{"username":"u"},"name":{"first":"a","last":"b"},"gender":"g","dob":{"date":"d"},"location":{"postcode":1,"country":"c"},"email":"e"}'
INVALID_MESSAGES = [
    (b"\xff", "not_utf8"),
    (b"", "not_json"),
    (b"   ", "not_json"),
    (b'{"results":[', "not_json"),
    (b'\xef\xbb\xbf{"results":[]}', "not_json"),
    (b'{"results":[]} x', "not_json"),
    (b'{"results":[]}]', "not_json"),
    (b'{"results":[]}}', "not_json"),
    (b'{"results":[]},{"a":1}', "not_json"),
    (b'{"error":"x"}', "no_results"),
    (b"[1]", "no_results"),
    (b'{"results":null}', "results_not_array"),
    (b'{"results":{"a":1}}', "results_not_array"),
    (b'{"results":"x"}', "results_not_array"),
    (b'{"results":[null]}', "bad_user"),
    (('{"results":[' + USER.replace('"name":{"first":"a","last":"b"}', '"name":null') + "]}").encode(), "bad_user"),
    (('{"results":[' + USER + "," + USER.replace(',"email":"e"', "") + "]}").encode(), "bad_user"),
    (('{"results":[' + USER.replace('"login":{"username":"u"}', '"login":["u"]') + "]}").encode(), "bad_user"),
]


def _messages_df(spark, payloads):
    t = dt.datetime(2023, 1, 5)
    return spark.createDataFrame([(i, t, p) for i, p in enumerate(payloads)], sources.MESSAGE_SCHEMA)


def test_valid_messages_flatten_by_the_rules(spark):
    df = _messages_df(spark, [m.encode() for m in VALID_MESSAGES])
    got = collections.Counter(tuple(r) for r in S.decode_users(df).collect())
    expected = collections.Counter([
        ("u1", "Zoë", "Ål", "female", "1990-02-03T04:05:06.789Z", "Norway", "4021", "u1@example.com"),
        ("u2", "Bo", "Li", "male", "1985-12-31T23:59:59.000Z", "Canada", "01 AB", None),
        ("u1", "Zoë", "Ål", "female", "1990-02-03T04:05:06.789Z", "Norway", "4021", "u1@example.com"),
    ])
    assert got == expected
    assert list(S.decode_users(df).columns) == list(M.USER_COLUMNS)


def test_invalid_messages_yield_nothing_and_a_reason(spark):
    df = _messages_df(spark, [p for p, _ in INVALID_MESSAGES])
    assert S.decode_users(df).count() == 0
    got = {r.message_id: r.reason for r in S.rejected_messages(df).collect()}
    for i, (payload, reason) in enumerate(INVALID_MESSAGES):
        assert got.get(i) == reason, payload
        assert ref.classify_payload(payload)[0] == reason, payload


def test_row_count_is_the_total_results_length(spark):
    payloads = [m.encode() for m in VALID_MESSAGES] + [p for p, _ in INVALID_MESSAGES]
    expected = sum(len(ref.classify_payload(p)[1]) for p in payloads)
    assert S.decode_users(_messages_df(spark, payloads)).count() == expected


def test_append_lands_columns_by_name(spark, tmp_path):
    name = table_name("users")
    sinks.create_table_if_missing(spark, name, M.USERS_SCHEMA, str(tmp_path / "u"))
    record = spark.createDataFrame([("u", "f", "l", "g", "d", "P0ST", "Country", "e")],
                                   "login_username STRING, first_name STRING, last_name STRING, gender STRING, "
                                   "dob STRING, postcode STRING, country STRING, email STRING")
    sinks.append_to_table(record, name)
    row = spark.table(name).collect()[0]
    assert (row.country, row.postcode) == ("Country", "P0ST")
    with pytest.raises(ValueError):
        sinks.append_to_table(record.drop("email"), name)


def test_landed_files_get_exact_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    texts = {"a.csv": [HEADER] + GOLDEN_LINES, "b.csv": [HEADER, "", "x\r", "y"]}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
    got = collections.Counter((os.path.basename(r.source_file), r.line_no, r.line)
                              for r in sources.read_landed_files(spark.newSession(), folder).collect())
    want = collections.Counter((n, i + 1, t) for n, ls in texts.items() for i, t in enumerate(ls))
    assert got == want


def test_day_totals_plan_one_scan_one_exchange_no_python(spark, tmp_path):
    path = str(tmp_path / "lines")
    _lines_df(spark, GOLDEN_LINES).write.parquet(path)
    lines = spark.read.parquet(path)
    plan = ops.daily_trip_totals(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Scan parquet" in plan and plan.count("Scan parquet") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_signup_decode_plan_has_no_exchange_or_python(spark, tmp_path):
    path = str(tmp_path / "messages")
    _messages_df(spark, [m.encode() for m in VALID_MESSAGES]).write.parquet(path)
    plan = S.decode_users(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def _versions_by_python(rows):
    per = collections.defaultdict(list)
    for r in rows:
        per[r[0]].append(r)
    out = set()
    for k, rs in per.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        starts, prev, first = [], None, True
        for r in rs:
            if first or r[3] != prev:
                starts.append(r)
            prev, first = r[3], False
        for i, s in enumerate(starts):
            end = starts[i + 1][1] if i + 1 < len(starts) else None
            out.add((k, i + 1, s[3], s[1], end, end is None))
    return out


def test_versions_of_a_hot_key_spread_over_partitions(spark):
    from millrace.operators.history import change_versions
    base = dt.datetime(2023, 1, 1)
    rows = []
    # One key holds most rows; its attribute flips every few rows, NULLs included.
    for i in range(600):
        attr = [None, "a", "a", "b"][(i // 7) % 4]
        rows.append(("hot", base + dt.timedelta(minutes=i // 2), i, attr))
    for k in range(40):
        for i in range(k % 5 + 1):
            rows.append((f"k{k:02d}", base + dt.timedelta(hours=i), i, "x" if i < 2 else "y"))
    df = spark.createDataFrame(rows, "key STRING, t TIMESTAMP, seq INT, attr STRING")
    got = {tuple(r) for r in change_versions(df, "key", ["t", "seq"], ["attr"], "t")
           .select("key", "version", "attr", "valid_from", "valid_to", "is_current").collect()}
    assert got == _versions_by_python(rows)


def test_delimited_scan_skips_each_header_and_ignores_quotes(spark):
    folder = tempfile.mkdtemp(prefix="delimited-")
    files = {
        "a.csv": [HEADER, '1,2023-01-01 00:10:00,x,,1.5,"N, held",,,,,10.0,extra,more'],
        "b.csv": [HEADER, "2,2023-01-02 00:10:00", ""],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
    rows = sorted(tuple(r) for r in sources.delimited_scan(spark, folder, n_fields=12).collect()
                  if any(v is not None for v in r))
    assert rows == sorted([
        ("1", "2023-01-01 00:10:00", "x", None, "1.5", '"N', ' held"', None, None, None, None, "10.0"),
        ("2", "2023-01-02 00:10:00", None, None, None, None, None, None, None, None, None, None),
    ])


def test_upsert_replaces_matching_keys_and_is_idempotent(spark, tmp_path):
    schema = "day STRING, miles DOUBLE"
    name = table_name("days")
    sinks.append_creating(spark.createDataFrame([("d1", 0.0), ("d2", 0.0), (None, 5.0)], schema), name, schema,
                          str(tmp_path / "seed"))
    rows = spark.createDataFrame([("d2", 2.0), ("d3", 3.0), (None, 7.0)], schema)
    states = []
    for _ in range(2):
        sinks.upsert_table(rows, name, ["day"], str(tmp_path / "versions"))
        states.append(sorted((r.day or "", r.miles) for r in spark.table(name).collect()))
    assert states[0] == states[1] == [("", 7.0), ("d1", 0.0), ("d2", 2.0), ("d3", 3.0)]


def test_keyed_changes_replace_their_keys_only(spark, tmp_path):
    schema = "k STRING, v BIGINT"
    name = table_name("kv")
    batches.create_keyed_table(spark, name, schema, str(tmp_path / "t"))
    first = spark.createDataFrame([(f"k{i}", i) for i in range(50)], schema)
    batches.write_changes(first, name, 0)
    second = spark.createDataFrame([("k3", 300), ("new", 1), (None, 9)], schema)
    for _ in range(2):
        batches.write_changes(second, name, 1)
        rows = batches.read_keyed(spark, name, ["k"]).collect()
        got = {r.k: r.v for r in rows}
        assert len(rows) == len(got) == 52 and got["k3"] == 300 and got["new"] == 1 and got["k4"] == 4 and got[None] == 9
        batches.merge_changes(spark, name, ["k"], str(tmp_path / "t"), before=1)


def test_components_of_a_long_chain(spark):
    from millrace.operators.graph import linked_components
    # A chain u000 - e0 - u001 - e1 - ... plus a separate pair and a lone node.
    n = 60
    links = [(f"u{i:03d}", f"e{i}") for i in range(n)] + [(f"u{i + 1:03d}", f"e{i}") for i in range(n)]
    links += [("x1", "shared"), ("x2", "shared")]
    nodes = {a for a, _ in links} | {"lonely"}
    got = {r.node: (r.component, r.size) for r in linked_components(
        spark.createDataFrame([(x,) for x in nodes], "node STRING"),
        spark.createDataFrame(links, "node STRING, via STRING")).collect()}
    want = ref.components(nodes, links)
    assert got == want


def test_landed_file_line_numbers_span_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="landed-split-")
    texts = {
        "big.csv": [HEADER] + [f"{i},2023-01-01 00:10:00,2023-01-01 00:20:00,,{i},,,,,,1.0" for i in range(2000)],
        "small.csv": [HEADER, "x"],
    }
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    df = sources.read_landed_files(session, folder)
    got = collections.Counter((os.path.basename(r.source_file), r.line_no, r.line) for r in df.collect())
    want = collections.Counter((n, i + 1, t) for n, ls in texts.items() for i, t in enumerate(ls))
    assert got == want
    assert session.read.option("lineSep", "\n").text(folder).rdd.getNumPartitions() > 10
