"""Typing of property text: numbers, flags, dates, currency, rounding and money text."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from revloom.functions import parse_amount, parse_flag, parse_time, parse_tristate_flag, round_half_even
from revloom.functions.numeric import floor_days, elapsed_days


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers_junk_is_zero(spark):
    got = one_col(spark, ["100", "200", None, "", "n/a", "0", "-3.5", "1e5", " 12", "1,200", ".5"], parse_amount)
    assert got == [100.0, 200.0, 0.0, 0.0, 0.0, 0.0, -3.5, 0.0, 0.0, 0.0, 0.5]


def test_won_flag_only_true_in_any_case(spark):
    got = one_col(spark, ["True", "FALSE", "true", None, "yes", "1", "no"], parse_flag)
    assert got == [True, False, True, False, False, False, False]


def test_closed_flag_keeps_unknown_as_null(spark):
    got = one_col(spark, ["TRUE", "false", "no", None, ""], parse_tristate_flag)
    assert got == [True, False, None, None, None]


def test_dates_in_every_export_form(spark):
    values = [
        "2025-03-05T14:22:11.123Z", "1741184531123", "2025-03-05", "2025-03-05T14:22:11+02:00",
        "2025-03-05T14:22:11", "0", "TBD", "31/12/2024", "0000-00-00", "", "not set", None, " 2025-03-05", "2025",
    ]
    got = one_col(spark, values, parse_time)
    assert got[:6] == [
        datetime(2025, 3, 5, 14, 22, 11, 123000), datetime(2025, 3, 5, 14, 22, 11, 123000),
        datetime(2025, 3, 5), datetime(2025, 3, 5, 12, 22, 11), datetime(2025, 3, 5, 14, 22, 11),
        datetime(1970, 1, 1),
    ]
    assert got[6:13] == [None] * 7
    # All-digit text is epoch milliseconds, even when it looks like a year.
    assert got[13] == datetime(1970, 1, 1, 0, 0, 2, 25000)


def test_dates_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-05T10:00:00",)], "v string")
        micros = df.select(F.unix_micros(parse_time("v"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(datetime(2025, 3, 5, 10, tzinfo=timezone.utc).timestamp() * 1e6)


def test_rounding_is_half_even_on_the_binary_value(spark):
    assert one_col(spark, [6.25, 0.495, 0.125, 2.675, 1005.05], lambda c: round_half_even(c, 1), "double") == [
        6.2, 0.5, 0.1, 2.7, 1005.0]
    assert one_col(spark, [0.495, 2.675, 0.8000000000001, 0.550000000001], lambda c: round_half_even(c, 2), "double") == [
        0.49, 2.67, 0.8, 0.55]


def test_day_differences(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 1, 1, 0), datetime(2025, 1, 1, 2)), (datetime(2025, 1, 10), datetime(2025, 1, 1))], "a timestamp, b timestamp"
    )
    rows = df.select(floor_days("a", "b").alias("f"), elapsed_days("a", "b").alias("e")).collect()
    assert [r.f for r in rows] == [-1, 9]
    assert rows[1].e == 9.0


def test_name_and_column_forms_agree(spark):
    values = ["2025-03-05T14:22:11.123Z", "1741184531123", "2025-03-05", "2025-03-05T14:22:11+02:00", "0",
              "TBD", "", None, "12.5", "-3", "n/a", "True", "false", "no", "1e5", " 1", "2025-03-05T14:22"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for fn in (parse_time, parse_amount, parse_flag, parse_tristate_flag):
        by_name = [r[0] for r in df.select(fn("v")).collect()]
        by_column = [r[0] for r in df.select(fn(F.col("v"))).collect()]
        assert by_name == by_column, fn.__name__
