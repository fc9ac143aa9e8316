"""Per-series Gold operators: lags and changes, summary, latest rows, movers.

A series is ``(provider_id, base, quote)`` ordered by date. Lags count rows,
not calendar days, and gaps are never filled. After de-duplication a series
holds at most one row per date, so a window over one series is bounded by the
length of the calendar, whatever the size of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake import SERIES
from fxlake.functions import pct_change

SILVER_COLUMNS = ("provider_id", "base", "date", "quote", "rate", "extracted_at")
ANALYSIS_COLUMNS = SILVER_COLUMNS + ("previous_rate", "daily_change_pct", "rate_7_days_ago", "change_7d_pct")
SUMMARY_COLUMNS = (
    "provider_id", "base", "quote", "average_rate", "minimum_rate", "maximum_rate",
    "average_daily_change_pct", "average_7d_change_pct",
)
MOVERS_COLUMNS = ("provider_id", "base", "quote", "date", "rate", "daily_change_pct", "change_7d_pct")


def series_window(series: tuple[str, ...] = SERIES) -> Window:
    return Window.partitionBy(*series).orderBy("date")


def with_changes(silver: DataFrame, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Add previous_rate, daily_change_pct, rate_7_days_ago and change_7d_pct.

    Both lags share one window, so the whole step is a single shuffle and sort.
    """
    w = series_window(series)
    lagged = silver.select(
        *silver.columns,
        F.lag("rate", 1).over(w).alias("previous_rate"),
        F.lag("rate", 7).over(w).alias("rate_7_days_ago"),
    )
    return lagged.select(
        *silver.columns,
        "previous_rate",
        pct_change("rate", "previous_rate").alias("daily_change_pct"),
        "rate_7_days_ago",
        pct_change("rate", "rate_7_days_ago").alias("change_7d_pct"),
    )


def summarize(analysis: DataFrame, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Mean, minimum and maximum rate and mean changes per series, each to 4 places."""
    return analysis.groupBy(*series).agg(
        F.round(F.avg("rate"), 4).alias("average_rate"),
        F.round(F.min("rate"), 4).alias("minimum_rate"),
        F.round(F.max("rate"), 4).alias("maximum_rate"),
        F.round(F.avg("daily_change_pct"), 4).alias("average_daily_change_pct"),
        F.round(F.avg("change_7d_pct"), 4).alias("average_7d_change_pct"),
    )


def latest(analysis: DataFrame, series: tuple[str, ...] = SERIES) -> DataFrame:
    """The newest row of every series; a stale series keeps its own older date."""
    w = Window.partitionBy(*series).orderBy(F.col("date").desc())
    return analysis.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def movers(latest_rows: DataFrame) -> DataFrame:
    """Latest rows by signed daily change, largest first, unknown changes last."""
    return latest_rows.select(*MOVERS_COLUMNS).orderBy(
        F.col("daily_change_pct").desc_nulls_last(), "base", "quote", "provider_id"
    )


def slice_rows(
    analysis: DataFrame,
    start=None,
    end=None,
    quotes: list[str] | None = None,
    bases: list[str] | None = None,
) -> DataFrame:
    """Restrict finished rows to a date range and code lists; nothing is recomputed.

    Each bound and list is optional; an empty list selects nothing. Codes are
    compared trimmed and upper-cased. The predicates are plain column
    comparisons, so they reach the Parquet scan of a stored analysis table.
    """
    df = analysis
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end).cast("date"))
    for column, codes in (("quote", quotes), ("base", bases)):
        if codes is not None:
            wanted = sorted({c.strip().upper() for c in codes if c is not None})
            df = df.where(F.col(column).isin(wanted)) if wanted else df.where(F.lit(False))
    return df
