"""Column functions against plain Python definitions, on generated values."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripline.functions import duration_seconds, parse_timestamp, to_nullable_int, whole_hours, zone_label

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=50))
def test_whole_hours_is_truncated_division(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s bigint")
    got = [r["h"] for r in df.select(whole_hours("s").alias("h")).collect()]
    assert got == [int(s / 3600) for s in seconds]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=10**6)), min_size=1, max_size=30),
       st.booleans())
def test_whole_number_text_round_trips(spark, values, with_fraction):
    texts = [None if v is None else (f"{v}.0" if with_fraction else str(v)) for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r["i"] for r in df.select(to_nullable_int("t").alias("i")).collect()] == values


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=8)), st.one_of(st.none(), st.text(max_size=8))),
                min_size=1, max_size=20))
def test_zone_label_skips_missing_parts(spark, pairs):
    df = spark.createDataFrame(pairs, "b string, z string")
    got = [r["l"] for r in df.select(zone_label("b", "z").alias("l")).collect()]
    assert got == [(b or "") + "/" + (z or "") for b, z in pairs]


@SETTINGS
@given(st.lists(st.tuples(st.datetimes(min_value=datetime(2000, 1, 1), max_value=datetime(2090, 1, 1)),
                          st.integers(min_value=-10**6, max_value=10**6)), min_size=1, max_size=30))
def test_parsed_text_durations_match_python(spark, rows):
    texts = [(a.strftime("%Y-%m-%d %H:%M:%S"), (a + timedelta(seconds=d)).strftime("%Y-%m-%d %H:%M:%S"))
             for a, d in rows]
    df = spark.createDataFrame(texts, "a string, b string")
    got = [r["d"] for r in df.select(duration_seconds(parse_timestamp("a"), parse_timestamp("b")).alias("d")).collect()]
    want = [int((datetime.strptime(b, "%Y-%m-%d %H:%M:%S") - datetime.strptime(a, "%Y-%m-%d %H:%M:%S")).total_seconds())
            for a, b in texts]
    assert got == want
