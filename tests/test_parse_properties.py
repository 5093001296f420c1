"""Date and number parsing agree with plain-Python versions of the same rules on generated text."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revloom.functions.parse import parse_amount, parse_time

ISO = re.compile(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?"
)


def python_time(s):
    """Microseconds since 1970, which also hold times that Python's datetime can't."""
    if s is None:
        return None
    if re.fullmatch(r"[0-9]+", s):
        return int(s) * 1000 if int(s) <= 9223372036854775 else None
    if not ISO.fullmatch(s):
        return None
    text = s
    frac = re.search(r"[.]([0-9]+)", text)
    if frac and len(frac.group(1)) > 6:
        text = text.replace(frac.group(0), "." + frac.group(1)[:6])
    zone = re.search(r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$", text) if re.search("[T ]", text) else None
    if zone and zone.group(0) != "Z":
        z = zone.group(0)
        if len(z) == 3:
            z += ":00"
        elif ":" not in z:
            z = z[:3] + ":" + z[3:]
        text = text[: zone.start()] + z
    try:
        value = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (value.replace(tzinfo=value.tzinfo or timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def python_amount(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", s):
        return 0.0
    return float(s)


digits = st.text("0123456789", min_size=1, max_size=2)
dates = st.builds(
    lambda y, m, d, sep, hh, mm, ss, frac, zone: f"{y:04d}-{m:02d}-{d:02d}" + (
        "" if sep is None else f"{sep}{hh:02d}:{mm:02d}" + ("" if ss is None else f":{ss:02d}" + frac) + zone),
    st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.sampled_from([None, "T", " "]),
    st.integers(0, 23), st.integers(0, 59), st.one_of(st.none(), st.integers(0, 59)),
    st.sampled_from(["", ".1", ".123", ".123456"]), st.sampled_from(["", "Z", "+02:00", "-0530", "+01"]),
)
texts = st.one_of(
    dates, st.text("0123456789", min_size=1, max_size=22), st.sampled_from(["", "TBD", "not set", "31/12/2024", "0000-00-00"]),
    st.text(max_size=12), st.none(),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_time_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(F.unix_micros(parse_time("v"))).collect()]
    assert got == [python_time(v) for v in values]


numbers = st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, places=4, min_value=-10**9, max_value=10**9).map(str),
    st.sampled_from(["", "n/a", "0", "-3.5", ".5", "5.", "1e5", " 1", "1,200", "+7", "0.12345678", "123456789012345678901234567890.5"]), st.text(max_size=6), st.none(),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=40))
def test_parse_amount_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_amount("v")).collect()]
    assert got == [python_amount(v) for v in values]
