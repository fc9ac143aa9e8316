"""Per-series analytics over clean or analysis rows.

Every operator here partitions by series ``(provider_id, base, quote)``. A
clean series holds at most one row per calendar date, so each window or
group is bounded by the length of the calendar, however large the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake import SERIES


def _w(series: tuple[str, ...] = SERIES) -> Window:
    return Window.partitionBy(*series).orderBy("date")


def monthly_ohlc(silver: DataFrame, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Open, high, low and close of each series per calendar month."""
    return silver.groupBy(*series, F.trunc("date", "month").alias("month")).agg(
        F.min_by("rate", "date").alias("open_rate"),
        F.max("rate").alias("high_rate"),
        F.min("rate").alias("low_rate"),
        F.max_by("rate", "date").alias("close_rate"),
        F.count(F.lit(1)).alias("observations"),
    )


def year_to_date(silver: DataFrame, series: tuple[str, ...] = SERIES) -> DataFrame:
    """First and last rate of each series per calendar year and the change between them."""
    yearly = silver.groupBy(*series, F.year("date").alias("year")).agg(
        F.min("date").alias("first_date"),
        F.min_by("rate", "date").alias("first_rate"),
        F.max("date").alias("last_date"),
        F.max_by("rate", "date").alias("last_rate"),
    )
    change = F.round(F.try_divide(F.col("last_rate") - F.col("first_rate"), F.col("first_rate")) * 100, 4)
    return yearly.select(
        *series, "year", "first_date", "first_rate", "last_date", "last_rate", change.alias("change_pct")
    )


def max_drawdown(silver: DataFrame, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Largest peak-to-trough fall of each series with the dates of that peak and trough.

    The running peak is carried as a struct (rate, earliest date reaching it),
    so the peak date comes out of the same window pass as the drawdown.
    """
    running = Window.partitionBy(*series).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    day = F.unix_date("date")
    peak = F.max(F.struct(F.col("rate").alias("r"), (-day).alias("neg_day"))).over(running)
    rows = silver.select(*series, "date", "rate", peak.alias("_peak"))
    rows = rows.withColumn("_dd", (1 - F.col("rate") / F.col("_peak.r")) * 100)
    worst = rows.groupBy(*series).agg(
        F.max(F.struct(F.col("_dd").alias("dd"), (-day).alias("neg_day"), F.col("_peak.neg_day").alias("peak_neg"))).alias("_m")
    )
    has_fall = F.round(F.col("_m.dd"), 4) > 0
    return worst.select(
        *series,
        F.round(F.col("_m.dd"), 4).alias("max_drawdown_pct"),
        F.when(has_fall, F.date_from_unix_date(-F.col("_m.peak_neg"))).alias("peak_date"),
        F.when(has_fall, F.date_from_unix_date(-F.col("_m.neg_day"))).alias("trough_date"),
    )


def rolling_volatility(silver: DataFrame, n: int = 20, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Sample standard deviation of the last ``n`` daily log returns; NULL until all exist."""
    w = _w(series)
    returns = silver.select(*series, "date", F.ln(F.col("rate") / F.lag("rate").over(w)).alias("_ret"))
    frame = w.rowsBetween(-(n - 1), 0)
    return returns.select(
        *series, "date",
        F.when(F.count("_ret").over(frame) == n, F.stddev_samp("_ret").over(frame)).alias(f"volatility_{n}"),
    )


def moving_averages(silver: DataFrame, spans: tuple[int, ...] = (7, 30), series: tuple[str, ...] = SERIES) -> DataFrame:
    """Row-count moving averages of the rate; NULL until the window is full."""
    w = _w(series)
    cols = []
    for n in spans:
        frame = w.rowsBetween(-(n - 1), 0)
        cols.append(F.when(F.count("rate").over(frame) == n, F.avg("rate").over(frame)).alias(f"ma_{n}"))
    return silver.select(*series, "date", "rate", *cols)


def top_moves(analysis: DataFrame, k: int = 10, series: tuple[str, ...] = SERIES) -> DataFrame:
    """The ``k`` largest absolute daily changes of each series, earlier dates first on ties."""
    w = Window.partitionBy(*series).orderBy(F.abs("daily_change_pct").desc(), "date")
    ranked = analysis.where(F.col("daily_change_pct").isNotNull()).select(
        *series, "date", "daily_change_pct", F.row_number().over(w).alias("move_rank")
    )
    return ranked.where(F.col("move_rank") <= k)


def large_moves(analysis: DataFrame, threshold_pct: float = 3.0, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Rows whose daily change reaches the threshold in either direction."""
    hit = analysis.where(F.abs("daily_change_pct") >= threshold_pct)
    return hit.select(
        *series, "date", "rate", "previous_rate", "daily_change_pct",
        F.when(F.col("daily_change_pct") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def zscore_anomalies(analysis: DataFrame, window: int = 60, limit: float = 4.0, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Daily changes more than ``limit`` sample standard deviations from the previous ``window`` changes."""
    frame = _w(series).rowsBetween(-window, -1)
    rows = analysis.select(
        *series, "date", "daily_change_pct",
        F.count("daily_change_pct").over(frame).alias("_n"),
        F.avg("daily_change_pct").over(frame).alias("_mean"),
        F.stddev_samp("daily_change_pct").over(frame).alias("_sd"),
    )
    z = (F.col("daily_change_pct") - F.col("_mean")) / F.col("_sd")
    scored = rows.where((F.col("_n") == window) & F.col("daily_change_pct").isNotNull() & (F.col("_sd") > 0))
    return scored.select(*series, "date", "daily_change_pct", z.alias("z_score")).where(F.abs("z_score") > limit)


def change_calendar_days(silver: DataFrame, days: int = 7, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Change against the series' rate ``days`` calendar days earlier, or the last one before that.

    An as-of lookup within each series: every row is merged with a probe at
    ``date - days``; a running "last observation" over the merged order
    answers each probe. Observations sort before probes on the same date, so
    an observation exactly ``days`` earlier counts.
    """
    obs = silver.select(*series, "date", F.lit(0).alias("_kind"), F.struct("date", "rate").alias("_obs"),
                        F.lit(None).cast("date").alias("_orig_date"), F.lit(None).cast("double").alias("_orig_rate"))
    probes = silver.select(*series, F.date_sub("date", days).alias("date"), F.lit(1).alias("_kind"),
                           F.lit(None).cast("struct<date:date,rate:double>").alias("_obs"),
                           F.col("date").alias("_orig_date"), F.col("rate").alias("_orig_rate"))
    w = Window.partitionBy(*series).orderBy("date", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    merged = obs.unionByName(probes).withColumn("_ref", F.last("_obs", ignorenulls=True).over(w))
    answered = merged.where(F.col("_kind") == 1)
    return answered.select(
        *series,
        F.col("_orig_date").alias("date"),
        F.col("_orig_rate").alias("rate"),
        F.col("_ref.date").alias("ref_date"),
        F.col("_ref.rate").alias("ref_rate"),
        F.round(F.try_divide(F.col("_orig_rate") - F.col("_ref.rate"), F.col("_ref.rate")) * 100, 4).alias("change_7cd_pct"),
    )


def trend_forecast(silver: DataFrame, window: int = 60, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Log-linear least-squares trend over each series' last ``window`` rates, projected one step.

    The fit uses closed-form sums, so it is one window pass and one grouped
    aggregation, with no per-series Python.
    """
    w = Window.partitionBy(*series).orderBy(F.col("date").desc())
    last = silver.select(*series, "date", "rate", F.row_number().over(w).alias("_back")).where(F.col("_back") <= window)
    t = (F.lit(window) - F.col("_back")).cast("double")
    y = F.ln("rate")
    sums = last.groupBy(*series).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("date").alias("last_date"),
        F.sum(t).alias("_st"), F.sum(y).alias("_sy"), F.sum(t * y).alias("_sty"), F.sum(t * t).alias("_stt"),
    ).where(F.col("_n") == window)
    n = F.col("_n").cast("double")
    slope = (n * F.col("_sty") - F.col("_st") * F.col("_sy")) / (n * F.col("_stt") - F.col("_st") * F.col("_st"))
    fitted = sums.withColumn("slope", slope).withColumn("_icpt", (F.col("_sy") - F.col("slope") * F.col("_st")) / n)
    return fitted.select(
        *series, "last_date", "slope", F.exp(F.col("_icpt") + F.col("slope") * F.lit(float(window))).alias("forecast_rate")
    )
