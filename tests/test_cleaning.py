"""Winner selection, duplicate audits and empty inputs on small feeds.

All feed rows and currencies here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fxlake.operators import cleaning, quality, series
from fxlake.sources.inputs import CURRENCIES_SCHEMA, FEED_SCHEMA

T0 = dt.datetime(2025, 1, 6, 15)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def currencies(spark):
    return spark.createDataFrame([(c, 2, "x", dt.date(1990, 1, 1), None) for c in ("EUR", "USD", "JPY")], CURRENCIES_SCHEMA)


def test_highest_seq_then_latest_arrival_then_msg_id_wins(spark):
    rows = [
        (1, 9, "EUR", "USD", "2025-01-06", "1.01", 5, T0),
        (2, 9, "eur ", "usd", "2025-01-06", "1.02", 6, T0),              # higher seq wins
        (3, 9, "EUR", "JPY", "2025-01-06", "160", 5, T0),
        (4, 9, "EUR", "JPY", "2025-01-06", "161", 5, T0 + dt.timedelta(hours=1)),  # later arrival wins
        (5, 9, "EUR", "JPY", "2025-01-07", "162", 5, T0),
        (6, 9, "EUR", "JPY", "2025-01-07", "163", 5, T0),                # same seq and time: higher msg_id
        (6, 9, "EUR", "JPY", "2025-01-07", "163", 5, T0),                # redelivered copy
        (7, 9, "EUR", "JPY", "2025-01-08", "abc", 9, T0),                # invalid rate never wins
        (8, 9, "EUR", "JPY", "2025-01-08", "164", 1, T0),
    ]
    silver = cleaning.silver_rows(feed(spark, rows), currencies(spark), F.lit(T0))
    got = {(r.quote, r.date.isoformat()): r.rate for r in silver.collect()}
    assert got == {("USD", "2025-01-06"): 1.02, ("JPY", "2025-01-06"): 161.0, ("JPY", "2025-01-07"): 163.0,
                   ("JPY", "2025-01-08"): 164.0}


def test_quarantine_reasons_in_order(spark):
    rows = [
        (1, 9, None, "XQZ", "junk", "abc", 1, T0),
        (2, 9, "EUR", "XQZ", "junk", "abc", 1, T0),
        (3, 9, "EUR", "USD", "2024-02-30", "abc", 1, T0),
        (4, 9, "EUR", "USD", "2024-02-28", "-0.0", 1, T0),
        (4, 9, "EUR", "USD", "2024-02-28", "-0.0", 1, T0),
        (5, 9, "EUR", "USD", "2024-02-28", "1.1", 1, T0),
    ]
    q = cleaning.quarantine(cleaning.validate_feed(feed(spark, rows), currencies(spark)))
    assert {r.msg_id: r.reason for r in q.collect()} == {1: "bad_base", 2: "bad_quote", 3: "bad_date", 4: "bad_rate"}


def test_null_key_components_group_together(spark):
    rows = [(1, 9, None, "USD", "2025-01-06", "1", 1, T0), (2, 9, None, "usd", "2025-01-06", "2", 1, T0),
            (3, 9, "EUR", "USD", None, "1", 1, T0)]
    keyed = cleaning.normalized_key(feed(spark, rows))
    audit = quality.duplicate_audit(keyed, ("provider_id", "base", "quote", "date")).first()
    assert tuple(audit) == (3, 2, 1)
    assert cleaning.distinct_keys(feed(spark, rows)).count() == 2
    assert cleaning.dedupe_raw(feed(spark, rows)).count() == 2


def test_empty_inputs(spark):
    empty = feed(spark, [])
    assert tuple(quality.null_profile(empty).first()) == (0,) * 8
    assert tuple(quality.duplicate_audit(empty, ("provider_id", "base", "quote", "date")).first()) == (0, 0, 0)
    silver = cleaning.silver_rows(empty, currencies(spark), F.lit(T0))
    assert tuple(quality.date_coverage(silver).first()) == (None, None)
    assert tuple(quality.count_balance(silver).first()) == (0, None, None, True)
    assert series.summarize(series.with_changes(silver)).count() == 0
    verdicts = {r.verdict: r.row_count for r in quality.rate_validity(spark, empty).collect()}
    assert verdicts == {"missing": 0, "non_numeric": 0, "non_finite": 0, "non_positive": 0, "valid": 0}


def test_zero_previous_rate_gives_null_change(spark):
    rows = [(1, "EUR", dt.date(2025, 1, 6), "USD", 0.0, T0), (1, "EUR", dt.date(2025, 1, 7), "USD", 1.0, T0)]
    df = spark.createDataFrame(rows, "provider_id bigint, base string, date date, quote string, rate double, extracted_at timestamp")
    assert series.with_changes(df).where(F.col("date") == "2025-01-07").first().daily_change_pct is None
