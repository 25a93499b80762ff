"""Property checks: generated inputs, each batch checked in one Spark job."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from millrace import sources
from millrace.operators import trips as ops
from tests import plain_rules as ref

clock = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 12, 31)).map(
    lambda d: d.replace(microsecond=0))


def _fmt(d, pad):
    if pad:
        return d.strftime("%Y-%m-%d %H:%M:%S")
    return f"{d.year:04d}-{d.month}-{d.day} {d.hour}:{d.minute}:{d.second}"


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(clock, clock, st.booleans()), min_size=1, max_size=200))
def test_wrapped_seconds_equal_timedelta_seconds(spark, pairs):
    lines = [("f", 1, "header")] + [
        ("f", i + 2, f"1,{_fmt(a, pad)},{_fmt(b, not pad)},,1,,,,,,1") for i, (a, b, pad) in enumerate(pairs)
    ]
    got = {r.line_no: (r.trip_seconds, r.elapsed_seconds)
           for r in ops.trip_table(spark.createDataFrame(lines, sources.LINE_SCHEMA)).collect()}
    assert len(got) == len(pairs)
    for i, (a, b, _) in enumerate(pairs):
        assert got[i + 2] == ((b - a).seconds, int((b - a).total_seconds()))


number_text = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.from_regex(r"\A ?[+-]?(\d{0,4}\.?\d{0,3})([eE][+-]?\d{1,3})? ?\Z"),
    st.text(alphabet="0123456789.eE+- _x", max_size=8),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=200), st.lists(st.text(alphabet="0123456789-: T.", max_size=21), max_size=50))
def test_line_validity_matches_the_plain_rules(spark, numbers, stamps):
    texts = [f"1,2023-01-05 07:04:03,2023-01-05 07:14:03,,{n},,,,,,1" for n in numbers]
    texts += [f"1,{s},2023-01-05 07:14:03,,1,,,,,,1" for s in stamps]
    rows = [("f", 1, "header")] + [("f", i + 2, t) for i, t in enumerate(texts)]
    got = {r.line_no: (r.reason, r.distance) for r in
           ops.classify_lines(spark.createDataFrame(rows, sources.LINE_SCHEMA)).collect()}
    for i, t in enumerate(texts):
        want = ref.classify_line(i + 2, t)
        assert got[i + 2][0] == want["reason"], t
        if want["reason"] is None:
            assert got[i + 2][1] == want["distance"], t
