"""A hand-built panel with known results: lags by observation, changes,
summary, latest rows and report order. The rates are made up for the test.

USD has weekend gaps, JPY is short and stale, and CHF is a single row whose
rate sits on a rounding tie.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxlake.operators import series
from fxlake.plans import reports

PANEL = [
    ("CHF", "2025-01-14", 0.80085, None, None, None, None),
    ("JPY", "2025-01-02", 160.0, None, None, None, None),
    ("JPY", "2025-01-03", 164.0, 160.0, 2.5, None, None),
    ("USD", "2025-01-02", 1.0, None, None, None, None),
    ("USD", "2025-01-03", 1.02, 1.0, 2.0, None, None),
    ("USD", "2025-01-06", 1.02, 1.02, 0.0, None, None),
    ("USD", "2025-01-07", 0.969, 1.02, -5.0, None, None),
    ("USD", "2025-01-08", 1.0, 0.969, 3.1992, None, None),
    ("USD", "2025-01-09", 1.05, 1.0, 5.0, None, None),
    ("USD", "2025-01-10", 1.1, 1.05, 4.7619, None, None),
    ("USD", "2025-01-13", 1.21, 1.1, 10.0, 1.0, 21.0),
    ("USD", "2025-01-14", 1.089, 1.21, -10.0, 1.02, 6.7647),
]


@pytest.fixture(scope="module")
def silver(spark):
    rows = [(7, "EUR", dt.date.fromisoformat(d), q, r, dt.datetime(2025, 1, 15, 8)) for q, d, r, *_ in PANEL]
    return spark.createDataFrame(rows, "provider_id bigint, base string, date date, quote string, rate double, extracted_at timestamp")


@pytest.fixture(scope="module")
def analysis(silver):
    return series.with_changes(silver)


def test_lags_and_changes(analysis):
    got = {(r.quote, r.date.isoformat()): (r.previous_rate, r.daily_change_pct, r.rate_7_days_ago, r.change_7d_pct)
           for r in analysis.collect()}
    for q, d, _, prev, chg, r7, chg7 in PANEL:
        assert got[(q, d)] == (prev, chg, r7, chg7), (q, d)


def test_summary(analysis):
    got = {r.quote: tuple(r)[3:] for r in series.summarize(analysis).collect()}
    assert got["CHF"] == (0.8009, 0.8009, 0.8009, None, None)
    assert got["JPY"] == (162.0, 160.0, 164.0, 2.5, None)
    assert got["USD"] == (1.0509, 0.969, 1.21, 1.2451, 13.8824)


def test_latest_and_movers(analysis):
    latest = series.latest(analysis)
    dates = {r.quote: r.date.isoformat() for r in latest.collect()}
    assert dates == {"CHF": "2025-01-14", "JPY": "2025-01-03", "USD": "2025-01-14"}
    assert [r.quote for r in series.movers(latest).collect()] == ["JPY", "USD", "CHF"]


def test_reports(spark, analysis):
    latest = series.latest(analysis)
    reports.register_gold(spark, analysis=analysis, summary=series.summarize(analysis), latest=latest)
    assert [r.quote for r in reports.report(spark, "latest_by_rate").collect()] == ["JPY", "USD", "CHF"]
    assert [r.quote for r in reports.report(spark, "daily_movers").collect()] == ["JPY", "USD"]
    assert [r.quote for r in reports.report(spark, "7d_movers").collect()] == ["USD"]
    assert reports.report(spark, "latest_date").first()[0] == dt.date(2025, 1, 14)
    assert reports.report(spark, "total_records").first()[0] == 12
    assert reports.report(spark, "currency_count").first()[0] == 3


def test_slice_keeps_finished_changes(analysis):
    sliced = series.slice_rows(analysis, start="2025-01-13", quotes=[" usd"])
    rows = sliced.orderBy("date").collect()
    assert [r.date.isoformat() for r in rows] == ["2025-01-13", "2025-01-14"]
    assert rows[0].previous_rate == 1.1 and rows[0].change_7d_pct == 21.0
    assert series.slice_rows(analysis, quotes=[]).count() == 0


def test_two_bases_are_separate_series(spark, silver):
    other = silver.where(F.col("quote") == "USD").withColumn("base", F.lit("GBP"))
    both = series.with_changes(silver.unionByName(other))
    firsts = both.where(F.col("previous_rate").isNull() & (F.col("quote") == "USD")).count()
    assert firsts == 2
