"""Learned models on held-out data, and approximate aggregates against exact ones."""

from __future__ import annotations

import datetime as dt

import math

import pandas as pd
from pyspark.sql import functions as F

from fxlake.operators import feed_audits, sketches
from fxlake.plans import compare, jobs
from fxlake.sources import inputs

from conftest import data


def test_approx_distinct_keys_within_two_percent(spark):
    feed = inputs.feed(spark, data("sf0.01"))
    approx = {r.quote: r.approx_keys for r in sketches.approx_distinct_keys(feed).collect()}
    from fxlake.functions import normalize_code

    exact = {r.quote: r.n for r in feed.select(normalize_code("quote").alias("quote"), "provider_id",
                                                  normalize_code("base").alias("base"), "date")
             .where("quote IS NOT NULL").distinct().groupBy("quote").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for q, n in exact.items():
        assert abs(approx[q] - n) <= 0.02 * n, q


def _rank_ok(values, answer, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9 or (
        bool(ranks) and ranks[0] - 0.01 * n <= target <= ranks[-1] + 0.01 * n)


def test_change_quantiles_within_rank_error(spark):
    analysis = jobs.analysis_rows(spark, data("sf0.01"))
    q = sketches.change_quantiles(analysis).orderBy("provider_id", "base", "quote").limit(5).collect()
    for row in q:
        vals = [r[0] for r in analysis.where((F.col("provider_id") == row.provider_id) & (F.col("base") == row.base)
                                              & (F.col("quote") == row.quote) & F.col("daily_change_pct").isNotNull())
                .select("daily_change_pct").collect()]
        for p, ans in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert _rank_ok(vals, ans, p), (row, p)


def test_delay_quantiles_within_rank_error(spark):
    # Invented messages: provider 1 is 1 to 1000 hours late, after the end of its rates' day.
    rows = [(i, 1, "2025-01-01", dt.datetime(2025, 1, 2) + dt.timedelta(hours=i)) for i in range(1, 1001)]
    got = feed_audits.delay_quantiles(spark.createDataFrame(rows, "msg_id long, provider_id long, date string, received_at timestamp")).first()
    assert abs(got.p50 - 500) <= 1 and abs(got.p95 - 950) <= 1 and abs(got.p99 - 990) <= 1


def test_comparison_notices_a_slope_that_is_one_percent_off():
    slopes = pd.DataFrame({"slope": [0.0000123, 0.00456]})
    assert compare.mismatches(slopes, slopes) == []
    assert compare.mismatches(slopes * 1.01, slopes)
