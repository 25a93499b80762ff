"""Trip jobs against the plain-Python statement of their rules."""

import ast
import collections

import numpy as np
import pytest

from millrace.plans import trips as jobs
from tests import plain_rules as ref
from tests.compare import as_dicts, assert_keyed_equal, assert_multiset_equal


@pytest.fixture
def lines(folder):
    return ref.read_rows(folder, "trip_lines")


def test_daily_trip_table(spark, folder, lines):
    expected = ref.day_totals(ref.january(ref.valid_trips(lines)))
    assert_keyed_equal(jobs.daily_trip_table(spark, folder), expected, ["day"])


def test_daily_trip_table_for_month(spark, folder, lines):
    expected = ref.day_totals(ref.january(ref.valid_trips(lines), "02"))
    assert_keyed_equal(jobs.daily_trip_table_for_month(spark, folder), expected, ["day"])


def test_daily_trip_table_elapsed(spark, folder, lines):
    expected = ref.day_totals(ref.january(ref.valid_trips(lines)), time_key="elapsed")
    assert_keyed_equal(jobs.daily_trip_table_elapsed(spark, folder), expected, ["day"])


def test_daily_trip_export(spark, folder, lines):
    expected = [
        {"day": r["day"], "miles": [r["miles"]], "fare_amount": [r["fare_amount"]], "total_time": [r["total_time"]]}
        for r in ref.day_totals(ref.valid_trips(lines))
    ]
    assert_keyed_equal(jobs.daily_trip_export(spark, folder), expected, ["day"])


def test_native_text_reads_back_as_the_tuples(spark, folder, lines):
    expected = {r["day"]: r for r in ref.day_totals(ref.valid_trips(lines))}
    got = [ast.literal_eval(r.value) for r in jobs.daily_trip_export_native_text(spark, folder).collect()]
    assert len(got) == len(expected)
    for day, tags in got:
        assert list(tags) == ["miles", "fare_amount", "total_time"]
        for k in tags:
            assert len(tags[k]) == 1
            assert abs(tags[k][0] - expected[day][k]) <= 1e-6 * max(1.0, abs(expected[day][k]))


def test_strict_run_fails_and_writes_nothing(spark, folder, lines):
    assert any(r["kind"] == "invalid" for r in ref.classified_lines(lines))
    assert jobs.daily_trip_table_strict(spark, folder).count() == 0


def test_trip_line_quarantine(spark, folder, lines):
    expected = [(r["source_file"], r["line_no"], r["line"], r["reason"])
                for r in ref.classified_lines(lines) if r["kind"] in ("blank", "invalid")]
    got = [tuple(r) for r in jobs.trip_line_quarantine(spark, folder).collect()]
    assert_multiset_equal(got, expected)


def test_every_data_line_is_valid_or_rejected(spark, folder, lines):
    rejected = jobs.trip_line_quarantine(spark, folder).count()
    table = jobs.trip_lines_to_table(spark, folder).count()
    data_lines = sum(1 for r in lines if r["line_no"] > 1)
    assert rejected + table == data_lines


def test_trip_lines_to_table(spark, folder, lines):
    expected = [(t["source_file"], t["line_no"], t["day"], t["pickup"], t["dropoff"], t["distance"],
                 t["fare"], t["wrapped"], t["elapsed"]) for t in ref.valid_trips(lines)]
    got = [tuple(r) for r in jobs.trip_lines_to_table(spark, folder).collect()]
    assert_multiset_equal(got, expected)


def test_daily_trip_table_dedup(spark, folder, lines):
    seen, unique = set(), []
    for r in lines:
        if (r["source_file"], r["line_no"]) not in seen:
            seen.add((r["source_file"], r["line_no"]))
            unique.append(r)
    expected = ref.day_totals(ref.january(ref.valid_trips(unique)), with_trips=True)
    assert_keyed_equal(jobs.daily_trip_table_dedup(spark, folder), expected, ["day"])


def test_month_trip_totals(spark, folder, lines):
    out = {}
    for t in ref.valid_trips(lines):
        month = "-".join(t["day"].split("-")[:2])
        a = out.setdefault(month, {"month": month, "trips": 0, "days": set(), "miles": 0.0,
                                   "fare_amount": 0.0, "total_time": 0.0})
        a["trips"] += 1
        a["days"].add(t["day"])
        a["miles"] += t["distance"]
        a["fare_amount"] += t["fare"]
        a["total_time"] += t["wrapped"]
    expected = [{**a, "days": len(a["days"])} for a in out.values()]
    assert_keyed_equal(jobs.month_trip_totals(spark, folder), expected, ["month"])


def test_hourly_trip_totals(spark, folder, lines):
    out = {}
    for t in ref.january(ref.valid_trips(lines)):
        k = (t["day"], t["pickup"].hour)
        a = out.setdefault(k, {"day": k[0], "hour": k[1], "trips": 0, "miles": 0.0, "fare_amount": 0.0, "total_time": 0.0})
        a["trips"] += 1
        a["miles"] += t["distance"]
        a["fare_amount"] += t["fare"]
        a["total_time"] += t["wrapped"]
    assert_keyed_equal(jobs.hourly_trip_totals(spark, folder), list(out.values()), ["day", "hour"])


def _zones(folder):
    return {str(z["location_id"]): z for z in ref.read_rows(folder, "taxi_zones")}


def test_zone_daily_trip_totals(spark, folder, lines):
    zones = _zones(folder)
    out = {}
    for t in ref.valid_trips(lines):
        k = (t["day"], t["pickup_zone"])
        z = zones.get(t["pickup_zone"])
        a = out.setdefault(k, {"day": k[0], "pickup_zone": k[1], "borough": z["borough"] if z else None,
                               "trips": 0, "miles": 0.0, "fare_amount": 0.0})
        a["trips"] += 1
        a["miles"] += t["distance"]
        a["fare_amount"] += t["fare"]
    assert_keyed_equal(jobs.zone_daily_trip_totals(spark, folder), list(out.values()), ["day", "pickup_zone"])


def test_borough_trip_rollup(spark, folder, lines):
    zones = _zones(folder)
    out = {}
    for t in ref.january(ref.valid_trips(lines)):
        z = zones.get(t["pickup_zone"])
        borough, zone = (z["borough"], z["zone"]) if z else (None, None)
        for k in (("zone", borough, zone), ("borough", borough, None), ("all", None, None)):
            a = out.setdefault(k, {"level": k[0], "borough": k[1], "zone": k[2], "trips": 0, "miles": 0.0, "fare_amount": 0.0})
            a["trips"] += 1
            a["miles"] += t["distance"]
            a["fare_amount"] += t["fare"]
    assert_keyed_equal(jobs.borough_trip_rollup(spark, folder), list(out.values()), ["level", "borough", "zone"])


def test_landing_file_audit(spark, folder, lines):
    out = {}
    for r in ref.classified_lines(lines):
        a = out.setdefault(r["source_file"], {"source_file": r["source_file"], "rows": 0, "nos": set(), "pairs": set(),
                                              "header_rows": 0, "blank_rows": 0, "valid_rows": 0,
                                              "invalid_rows": 0, "crlf": False})
        a["rows"] += 1
        a["nos"].add(r["line_no"])
        a["pairs"].add((r["line_no"], r["line"]))
        a[f"{r['kind']}_rows"] += 1
        a["crlf"] = a["crlf"] or r["line"].endswith("\r")
    expected = [{**{k: v for k, v in a.items() if k not in ("nos", "pairs")}, "line_numbers": len(a["nos"]),
                 "repeated_rows": a["rows"] - len(a["pairs"])} for a in out.values()]
    assert_keyed_equal(jobs.landing_file_audit(spark, folder), expected, ["source_file"])


def test_out_of_period_trips(spark, folder, lines):
    out = {}
    for t in ref.valid_trips(lines):
        fm = t["source_file"].split("/")[-2]
        a = out.setdefault(t["source_file"], {"source_file": t["source_file"], "file_month": fm, "valid_rows": 0,
                                              "out_of_period": 0, "earliest_pickup": t["pickup"], "latest_pickup": t["pickup"]})
        a["valid_rows"] += 1
        a["out_of_period"] += 0 if t["day"].startswith(fm + "-") else 1
        a["earliest_pickup"] = min(a["earliest_pickup"], t["pickup"])
        a["latest_pickup"] = max(a["latest_pickup"], t["pickup"])
    assert_keyed_equal(jobs.out_of_period_trips(spark, folder), list(out.values()), ["source_file"])


def test_duplicate_trip_records(spark, folder, lines):
    pos, rows = collections.defaultdict(set), collections.Counter()
    for t in ref.valid_trips(lines):
        pos[t["text"]].add((t["source_file"], t["line_no"]))
        rows[t["text"]] += 1
    expected = [{"line": k, "positions": len(v), "rows": rows[k]} for k, v in pos.items() if len(v) >= 2]
    assert_keyed_equal(jobs.duplicate_trip_records(spark, folder), expected, ["line"])


@pytest.mark.parametrize("sent", [500_000, 0])
def test_only_repeated_lines_are_parsed_for_duplicates(spark, tmp_path, monkeypatch, sent):
    """Made-up lines: repeated with and without a carriage return, landed twice at one place, null and invalid."""
    def trip(day):
        return f"1,2023-01-{day:02d} 10:00:00,2023-01-{day:02d} 10:10:00,1,2.5,1,N,1,2,1,9.0,0,0,0,0,0,9.0,0,0"

    landed = [("a", 1, "header"), ("b", 1, "header"), ("a", 2, trip(1)), ("b", 2, trip(1) + "\r"), ("b", 2, trip(1)),
              ("a", 3, trip(2)), ("a", 3, trip(2)), ("a", 4, None), ("b", 4, None), ("a", 5, "bad"), ("b", 5, "bad"),
              *[("a", day, trip(day)) for day in range(6, 20)]]
    spark.createDataFrame(landed, "source_file string, line_no int, line string").write.parquet(str(tmp_path / "trip_lines.parquet"))
    parsed, valid_trips = [], jobs.ops.valid_trips
    monkeypatch.setattr(jobs.ops, "SENT_HASHES", sent)
    monkeypatch.setattr(jobs.ops, "valid_trips", lambda lines: parsed.append(lines) or valid_trips(lines))
    assert [tuple(r) for r in jobs.duplicate_trip_records(spark, str(tmp_path)).collect()] == [(trip(1), 2, 3)]
    assert parsed[0].count() == 11


def test_trip_zone_pair_topk(spark, folder, lines):
    out = {}
    for t in ref.january(ref.valid_trips(lines)):
        k = (t["pickup_zone"], t["dropoff_zone"])
        a = out.setdefault(k, [0, 0.0])
        a[0] += 1
        a[1] += t["fare"]
    top = sorted(out.items(), key=lambda kv: (-kv[1][0], kv[0][0].encode(), kv[0][1].encode()))[:10]
    expected = [{"rank": i + 1, "pickup_zone": k[0], "dropoff_zone": k[1], "trips": v[0], "fare_amount": v[1]}
                for i, (k, v) in enumerate(top)]
    assert_keyed_equal(jobs.trip_zone_pair_topk(spark, folder), expected, ["rank"])


def test_top_fare_days(spark, folder, lines):
    totals = ref.day_totals(ref.valid_trips(lines))
    got = as_dicts(jobs.top_fare_days(spark, folder))
    assert [r["rank"] for r in got] == list(range(1, min(10, len(totals)) + 1)) or sorted(r["rank"] for r in got) == list(range(1, min(10, len(totals)) + 1))
    top = sorted(totals, key=lambda r: (-r["fare_amount"], r["day"]))[:10]
    expected = [{"rank": i + 1, "day": r["day"], "fare_amount": r["fare_amount"]} for i, r in enumerate(top)]
    assert_keyed_equal(got, expected, ["rank"])


def test_trip_time_anomalies_daily(spark, folder, lines):
    out = {}
    for t in ref.valid_trips(lines):
        e = t["elapsed"]
        a = out.setdefault(t["day"], {"day": t["day"], "trips": 0, "negative": 0, "zero": 0, "over_day": 0, "lost_seconds": 0})
        a["trips"] += 1
        a["negative"] += e < 0
        a["zero"] += e == 0
        a["over_day"] += e >= 86400
        a["lost_seconds"] += e - e % 86400
    assert_keyed_equal(jobs.trip_time_anomalies_daily(spark, folder), list(out.values()), ["day"])


def test_fare_distance_regression(spark, folder, lines):
    pts = [(t["distance"], t["fare"]) for t in ref.january(ref.valid_trips(lines))
           if 0 < t["distance"] <= 100 and t["fare"] > 0]
    x, y = np.array([p[0] for p in pts]), np.array([p[1] for p in pts])
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (intercept + slope * x)
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    got = as_dicts(jobs.fare_distance_regression(spark, folder))[0]
    assert got["n"] == len(pts)
    assert got["slope"] == pytest.approx(slope, rel=1e-6)
    assert got["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-6)
    assert got["r2"] == pytest.approx(r2, rel=1e-6)


@pytest.mark.parametrize("job,key,q_cols", [
    ("zone_fare_quantiles_approx", "pickup_zone", (("p50", 0.5), ("p90", 0.9))),
    ("trip_duration_quantiles", "day", (("p50", 0.5), ("p95", 0.95))),
])
def test_quantiles_within_rank_tolerance(spark, folder, lines, job, key, q_cols):
    values = collections.defaultdict(list)
    for t in ref.january(ref.valid_trips(lines)):
        values[t[key]].append(float(t["fare"] if job.startswith("zone") else t["wrapped"]))
    got = as_dicts(getattr(jobs, job)(spark, folder))
    assert {r[key] for r in got} == set(values)
    for r in got:
        assert r["trips"] == len(values[r[key]])
        for col, q in q_cols:
            assert ref.quantile_ok(values[r[key]], q, r[col]), (r, col)


def test_stream_totals_equal_export(spark, folder, lines):
    expected = ref.day_totals(ref.valid_trips(lines), with_trips=True)
    assert_keyed_equal(jobs.trip_stream_daily_totals(spark, folder), expected, ["day"])
