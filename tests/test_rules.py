"""Text rules for codes, dates and rates, including malformed input.

The texts are made up for the test to cover each rule.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fxlake.functions import normalize_code, parse_iso_date, rate_value, rate_verdict, rounded, weekdays_between
from fxlake.operators import cleaning

RATES = [
    (None, "missing", None), ("", "missing", None), ("   ", "missing", None),
    ("abc", "non_numeric", None), ("n/a", "non_numeric", None), ("1,0845", "non_numeric", None),
    ("NaN", "non_finite", None), ("-infinity", "non_finite", None), ("Infinity", "non_finite", None),
    ("1e400", "non_finite", None), ("0", "non_positive", None), ("-1.5", "non_positive", None),
    ("-0.0", "non_positive", None), (" 1.5 ", "valid", 1.5), ("1.5e-3", "valid", 0.0015),
    ("5.", "valid", 5.0), ("1305", "valid", 1305.0), ("+2.25", "valid", 2.25), ("1.2.3", "non_numeric", None),
]


def test_rate_classes(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in RATES], "rate string")
    got = df.select("rate", rate_verdict("rate").alias("v"), rate_value("rate").alias("x")).collect()
    for (text, verdict, value), row in zip(RATES, got):
        assert (row.v, row.x) == (verdict, value), text


def test_dates(spark):
    texts = ["2025-01-05", "2025-1-5", "2024-02-30", "05/01/2025", "n/a", " 2025-01-05", "2024-02-29", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.p for r in df.select(parse_iso_date("d").alias("p")).collect()]
    assert [g.isoformat() if g else None for g in got] == ["2025-01-05", None, None, None, None, None, "2024-02-29", None]


def test_strict_parse_fails_on_bad_text(spark):
    feed = spark.createDataFrame([(1, "2025-01-05"), (2, "junk"), (3, None)], "msg_id bigint, date string")
    with pytest.raises(Exception):
        cleaning.parse_dates(feed, strict=True).collect()
    lenient = {r.msg_id: r.parsed_date for r in cleaning.parse_dates(feed, strict=False).collect()}
    assert lenient[2] is None and lenient[3] is None and lenient[1].isoformat() == "2025-01-05"


def test_codes(spark):
    df = spark.createDataFrame([(" eur",), ("Usd ",), (None,)], "c string")
    assert [r[0] for r in df.select(normalize_code("c")).collect()] == ["EUR", "USD", None]


def test_weekday_counts(spark):
    # Friday 2025-01-03 to Monday 2025-01-13: 6 weekdays after the Friday.
    df = spark.createDataFrame([("2025-01-03", "2025-01-13"), ("2025-01-04", "2025-01-05"), ("2025-01-10", "2025-01-10")], "a string, b string")
    got = [r[0] for r in df.select(weekdays_between(F.to_date("a"), F.to_date("b"))).collect()]
    assert got == [6, 0, 0]


def test_white_space_is_trimmed_without_rewriting_clean_texts(spark):
    texts = [("eur\n", "EUR"), ("\tusd \r\n", "USD"), ("\x0bchf\f", "CHF"), ("a b", "A B"), ("gbp", "GBP")]
    df = spark.createDataFrame([(t, "2025-01-05\n") for t, _ in texts], "c string, d string").select(
        normalize_code("c").alias("c"), parse_iso_date("d").alias("d"))
    assert [(r.c, r.d) for r in df.collect()] == [(code, None) for _, code in texts]
    plan = df._jdf.queryExecution().analyzed().toString().lower()
    assert "regexp_replace" not in plan and "to_date" not in plan and "gettimestamp" not in plan


def test_quick_rounding_equals_rounding_of_the_decimal_text(spark):
    values = [None, 0.0, -0.0, 0.00005, -0.00005, 0.00015, 1.00005, 2.67495, -2.67495, 1.23456, -0.00001, 99999.99995,
              123456.78905, 1e15 + 0.3, -7e22, float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double").union(
        spark.range(20_000).select(((F.col("id") - 10_000) / 7919 + F.col("id") * 0.00005).alias("v")))
    same = rounded("v").cast("string").eqNullSafe(F.round("v", 4).cast("string"))
    assert df.where(~same).count() == 0


def test_plain_rates_are_read_like_all_others(spark):
    texts = ["1", "0", "0.0", "00.10", "1.", ".5", "1.5\n", " 1.5 ", "1e3", "-1", "1,5", "1.5d", "0000000000000000000001", "9" * 20, "0." + "0" * 19 + "1", "0." + "0" * 400 + "1", "9" * 400, ""]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(rate_value("t").alias("v"), rate_verdict("t").alias("verdict")).collect()
    expected = [1.0, None, None, 0.1, 1.0, 0.5, 1.5, 1.5, 1000.0, None, None, None, 1.0, 1e20, 1e-20, None, None, None]
    assert [r.v for r in got] == expected
    assert [r.verdict == "valid" for r in got] == [v is not None for v in expected]
