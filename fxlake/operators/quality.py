"""Data-quality audits. Each returns a DataFrame of figures and never drops input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import SERIES
from fxlake.functions import normalize_code, rate_verdict
from fxlake.functions.rules import VERDICTS
from fxlake.operators.cleaning import spread_by


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column in one row under the input's column names; 0 for an empty input."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def duplicate_audit(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Total rows, distinct key tuples (NULLs equal) and the surplus of duplicate rows.

    Most keys occur once, so rows are dealt out by key before they are grouped:
    no task then holds the keys of a whole file split.
    """
    per_key = spread_by(df.select(*key), *key, rows=df.count()).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("unique_rows"),
    )
    return totals.select("total_rows", "unique_rows", (F.col("total_rows") - F.col("unique_rows")).alias("duplicate_rows"))


def rate_validity(spark: SparkSession, df: DataFrame, col: str = "rate") -> DataFrame:
    """Count of each rate verdict; all five verdicts are always present."""
    counts = df.groupBy(rate_verdict(col).alias("verdict")).agg(F.count(F.lit(1)).alias("row_count"))
    verdicts = spark.createDataFrame([(v,) for v in VERDICTS], "verdict string")
    return (
        verdicts.join(counts, "verdict", "left")
        .select("verdict", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    )


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Row count per value of ``column``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def rows_per_currency(silver: DataFrame) -> DataFrame:
    return count_by(silver, "quote").orderBy("quote")


def rows_per_date(silver: DataFrame) -> DataFrame:
    return count_by(silver, "date")


def recent_date_counts(df: DataFrame, n: int = 5) -> DataFrame:
    """Row counts of the ``n`` newest dates, newest first (a top-k report)."""
    return count_by(df, "date").orderBy(F.col("date").desc()).limit(n)


def date_coverage(df: DataFrame) -> DataFrame:
    return df.agg(F.min("date").alias("first_date"), F.max("date").alias("latest_date"))


def count_balance(silver: DataFrame, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Whether every series holds the same number of rows; an empty input is balanced."""
    per_series = silver.groupBy(*series).agg(F.count(F.lit(1)).alias("_n"))
    figures = per_series.agg(
        F.count(F.lit(1)).cast("bigint").alias("series_count"),
        F.min("_n").cast("bigint").alias("min_rows"),
        F.max("_n").cast("bigint").alias("max_rows"),
    )
    return figures.withColumn("balanced", F.coalesce(F.col("min_rows") == F.col("max_rows"), F.lit(True)))


def panel_check(silver: DataFrame, group: tuple[str, ...] = ("provider_id", "base")) -> DataFrame:
    """Per group, whether distinct dates times distinct quotes equals the row count."""
    figures = silver.groupBy(*group).agg(
        F.count_distinct("date").alias("dates"),
        F.count_distinct("quote").alias("currencies"),
        F.count(F.lit(1)).alias("actual_rows"),
    )
    return figures.select(
        *group,
        "dates",
        "currencies",
        (F.col("dates") * F.col("currencies")).alias("expected_rows"),
        "actual_rows",
        ((F.col("dates") * F.col("currencies")) == F.col("actual_rows")).alias("complete"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its stored row count."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_codes(feed: DataFrame, currencies: DataFrame) -> DataFrame:
    """Normalised codes absent from the currency master, counted per role (base or quote).

    Codes are counted first, so only one row per code and role meets the
    master in the anti join.
    """
    roles = feed.select(
        F.explode(F.array(
            F.struct(normalize_code("base").alias("code"), F.lit("base").alias("role")),
            F.struct(normalize_code("quote").alias("code"), F.lit("quote").alias("role")),
        )).alias("r")
    ).select("r.code", "r.role").where(F.col("code").isNotNull())
    counted = roles.groupBy("code", "role").agg(F.count(F.lit(1)).alias("row_count"))
    listed = currencies.select("code").where(F.col("code").isNotNull()).distinct()
    return counted.join(listed, "code", "left_anti")


def audit_rows(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """NULL counts of every column and the duplicate audit of ``key`` as rows (check, item, value)."""
    nulls = null_profile(df)
    stacked_nulls = nulls.select(F.explode(F.array(*[
        F.struct(F.lit("null_count").alias("check"), F.lit(c).alias("item"), F.col(c).cast("bigint").alias("value"))
        for c in nulls.columns
    ])).alias("r")).select("r.*")
    dups = duplicate_audit(df, key)
    stacked_dups = dups.select(F.explode(F.array(*[
        F.struct(F.lit("duplicates").alias("check"), F.lit(c).alias("item"), F.col(c).cast("bigint").alias("value"))
        for c in dups.columns
    ])).alias("r")).select("r.*")
    return stacked_nulls.unionByName(stacked_dups)
