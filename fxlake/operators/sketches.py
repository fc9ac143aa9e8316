"""Approximate aggregates with fixed-size state per group (HyperLogLog++ and
quantile sketches), so their cost does not grow with the number of distinct
values in a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake import SERIES
from fxlake.functions import normalize_code

# Marks a NULL key component so that it counts as a value of its own.
_NULL_MARK = "\u0000"


def approx_distinct_keys(feed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct (provider_id, base, date) tuples per normalised quote."""
    def part(c):
        return F.coalesce(c.cast("string"), F.lit(_NULL_MARK))

    key = F.concat_ws("\u0001", part(F.col("provider_id")), part(normalize_code("base")), part(F.col("date")))
    rows = feed.select(normalize_code("quote").alias("quote"), key.alias("_k")).where(F.col("quote").isNotNull())
    return rows.groupBy("quote").agg(F.approx_count_distinct("_k", rsd).cast("double").alias("approx_keys"))


def change_quantiles(analysis: DataFrame, accuracy: int = 10_000, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each series' daily changes."""
    q = F.percentile_approx("daily_change_pct", [0.05, 0.5, 0.95], accuracy).alias("_q")
    return analysis.where(F.col("daily_change_pct").isNotNull()).groupBy(*series).agg(q).select(
        *series, F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")
    )
