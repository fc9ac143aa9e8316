"""Readers for the stored input tables, each with a fixed schema.

Inputs are Parquet folders or files named after the table under one source
directory (``<dir>/<name>.parquet``). A fixed schema means a reader never
infers types, so a file with an unexpected column type fails loudly instead of
silently changing downstream results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMA = (
    "msg_id BIGINT, provider_id BIGINT, base STRING, quote STRING, date STRING, "
    "rate STRING, seq BIGINT, received_at TIMESTAMP"
)
RESPONSES_SCHEMA = (
    "response_id BIGINT, provider_id BIGINT, base STRING, quotes STRING, from_date STRING, "
    "requested_at TIMESTAMP, status INT, body STRING"
)
CURRENCIES_SCHEMA = "code STRING, minor_units INT, region STRING, introduced_on DATE, retired_on DATE"
HOLIDAYS_SCHEMA = "currency STRING, holiday_on DATE, label STRING"
PROVIDERS_SCHEMA = (
    "provider_id BIGINT, provider_code STRING, display_name STRING, home_base STRING, "
    "priority INT, onboarded_at TIMESTAMP, status STRING"
)
REQUESTS_SCHEMA = (
    "request_id BIGINT, account_id BIGINT, requested_at TIMESTAMP, value_date DATE, "
    "from_ccy STRING, to_ccy STRING, amount_minor BIGINT"
)

RATE_REQUESTS_SCHEMA = (
    "request_id BIGINT, provider_id BIGINT, endpoint STRING, base STRING, quotes ARRAY<STRING>, from_date DATE, "
    "requested_at TIMESTAMP"
)
API_REPLAY_SCHEMA = "url STRING, attempt INT, status INT, body STRING"

SCHEMAS = {
    "currencies": CURRENCIES_SCHEMA,
    "market_holidays": HOLIDAYS_SCHEMA,
    "providers": PROVIDERS_SCHEMA,
    "fx_observations": FEED_SCHEMA,
    "rate_responses": RESPONSES_SCHEMA,
    "conversion_requests": REQUESTS_SCHEMA,
    "rate_requests": RATE_REQUESTS_SCHEMA,
    "api_replay": API_REPLAY_SCHEMA,
}

# Tables that feeds and users fill; planned requests and recorded calls are not among them.
INPUT_TABLES = tuple(name for name in SCHEMAS if name not in ("rate_requests", "api_replay"))


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


# Tables that grow with the data; their per-row work must spread over all cores.
LARGE_TABLES = ("fx_observations", "conversion_requests")


def read_input(spark: SparkSession, source_dir: str, name: str, where: Column | None = None) -> DataFrame:
    """Read the rows of one input table that meet ``where``, with its fixed schema.

    The condition is applied at the scan, before any rows are moved.

    A large table stored as few big row groups scans as fewer splits than the
    session has cores, which would leave all per-row parsing and validation
    to one task. Such a scan is spread evenly over the default parallelism by
    hashing a row id: the id comes from the split and row position, so a
    retried task reproduces the same placement, and unlike a data column it
    has no hot values (a message redelivered many times still spreads). A
    table stored as many files (the normal case at scale) already has enough
    splits and is left as it is.
    """
    df = read_stored(spark, source_dir, name)
    if where is not None:
        df = df.where(where)
    return spread_evenly(df) if name in LARGE_TABLES else df


def read_stored(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table exactly as its files split, for column-only scans such as a maximum."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def spread_evenly(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the default parallelism when it has fewer partitions (see ``read_input``)."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.withColumn("_row", F.monotonically_increasing_id()).repartition(target, "_row").drop("_row")


def feed(spark: SparkSession, source_dir: str, where: Column | None = None) -> DataFrame:
    return read_input(spark, source_dir, "fx_observations", where)


def responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "rate_responses")


def currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "currencies")


def holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "market_holidays")


def providers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "providers")


def rate_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "rate_requests")


def api_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "api_replay")


def conversion_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "conversion_requests")
