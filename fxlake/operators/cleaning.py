"""Validation, quarantine and de-duplication of the raw provider feed.

A feed row is valid when both normalised codes are listed in the currency
master, its date text is an exact real ``yyyy-MM-dd`` day and its rate text is
a finite decimal above zero. Among valid rows of one business key
``(provider_id, base, quote, date)`` the winner is the highest ``seq``, then
the latest ``received_at``, then the highest ``msg_id``. A redelivered message
is an identical row, so it can never change which row wins.

The winner is chosen with a grouped ``max`` over a struct of the ordering
columns. Used on its own, it folds redelivered copies and superseded revisions
before the shuffle. The clean layer deals rows out by series first instead,
which sorts them once rather than twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake import BUSINESS_KEY, SERIES
from fxlake.functions import normalize_code, parse_iso_date, rate_value

FEED_COLUMNS = ("msg_id", "provider_id", "base", "quote", "date", "rate", "seq", "received_at")
REASONS = ("bad_base", "bad_quote", "bad_date", "bad_rate")

# Dimension tables are broadcast only below this many rows; above it the
# planner's own size-based choice (and adaptive execution) decides.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for ``df`` only after checking that it holds at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


# A task that sorts this many rates by series needs well under 200 MB.
ROWS_PER_PARTITION = 500_000


def spread_by(df: DataFrame, *columns: str, rows: int = 0) -> DataFrame:
    """Deal ``df`` out by ``columns`` over all of the session's shuffle partitions, or more if it holds many ``rows``.

    Groups and windows whose keys include ``columns`` then need no further
    shuffle. Adaptive execution merges small partitions by their compressed
    size, and sorted or repetitive keys compress so well that a merged one can
    hold millions of rows to sort or hash at once; these are never merged.
    With ``rows``, the most that ``df`` can hold, their size stays the same
    however many rows there are. Counting stored rows reads no column.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, -(-rows // ROWS_PER_PARTITION)), *columns)


def code_list(currencies: DataFrame) -> DataFrame:
    """Distinct listed codes, bounded and ready to broadcast."""
    return bounded_broadcast(currencies.select(F.col("code")).where(F.col("code").isNotNull()).distinct())


def _flag_known(df: DataFrame, codes: DataFrame, code_col: str, flag: str) -> DataFrame:
    listed = codes.select(F.col("code").alias(f"_{flag}_code"), F.lit(True).alias(flag))
    return df.join(listed, df[code_col] == listed[f"_{flag}_code"], "left").drop(f"_{flag}_code")


def validate_feed(feed: DataFrame, currencies: DataFrame) -> DataFrame:
    """Feed rows with normalised codes, typed date and rate, and the first failing ``reason``.

    Adds ``norm_base``, ``norm_quote``, ``obs_date`` (DATE), ``rate_value``
    (DOUBLE) and ``reason`` (NULL for a valid row). Raw columns are unchanged.
    """
    codes = code_list(currencies)
    df = feed.withColumn("norm_base", normalize_code("base")).withColumn("norm_quote", normalize_code("quote"))
    df = _flag_known(df, codes, "norm_base", "_base_known")
    df = _flag_known(df, codes, "norm_quote", "_quote_known")
    df = df.withColumn("obs_date", parse_iso_date("date")).withColumn("rate_value", rate_value("rate"))
    reason: Column = (
        F.when(F.col("_base_known").isNull(), F.lit("bad_base"))
        .when(F.col("_quote_known").isNull(), F.lit("bad_quote"))
        .when(F.col("obs_date").isNull(), F.lit("bad_date"))
        .when(F.col("rate_value").isNull(), F.lit("bad_rate"))
    )
    return df.withColumn("reason", reason).drop("_base_known", "_quote_known")


def valid_rows(checked: DataFrame) -> DataFrame:
    """Valid rows of ``validate_feed`` in typed form: key, rate, msg_id, seq, received_at."""
    return checked.where(F.col("reason").isNull()).select(
        "provider_id",
        F.col("norm_base").alias("base"),
        F.col("norm_quote").alias("quote"),
        F.col("obs_date").alias("date"),
        F.col("rate_value").alias("rate"),
        "msg_id",
        "seq",
        "received_at",
    )


def quarantine(checked: DataFrame) -> DataFrame:
    """Invalid raw rows, one per ``msg_id``, with the first failing reason."""
    bad = checked.where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")
    return bad.dropDuplicates(["msg_id"])


def pick_winners(typed: DataFrame, key: tuple[str, ...] = BUSINESS_KEY) -> DataFrame:
    """One row per key: the highest seq, then latest received_at, then highest msg_id.

    ``typed`` needs the key columns plus rate, msg_id, seq and received_at.
    """
    best = F.max(F.struct("seq", "received_at", "msg_id", "rate")).alias("_w")
    return typed.groupBy(*key).agg(best).select(
        *key,
        F.col("_w.rate").alias("rate"),
        F.col("_w.msg_id").alias("msg_id"),
        F.col("_w.seq").alias("seq"),
        F.col("_w.received_at").alias("received_at"),
    )


def silver_rows(feed: DataFrame, currencies: DataFrame, run_at: Column) -> DataFrame:
    """The Silver layer: one clean rate per business key, stamped with ``run_at``.

    Rows are dealt out by series before the winners are picked, so that steps
    over whole series need no shuffle of their own.
    """
    winners = pick_winners(spread_by(valid_rows(validate_feed(feed, currencies)), *SERIES, rows=feed.count()))
    return winners.select(
        "provider_id", "base", "date", "quote", "rate", run_at.cast("timestamp").alias("extracted_at")
    )


def normalized_key(feed: DataFrame) -> DataFrame:
    """Raw feed with codes normalised; date text stays as sent."""
    return feed.withColumn("base", normalize_code("base")).withColumn("quote", normalize_code("quote"))


def distinct_keys(feed: DataFrame) -> DataFrame:
    """Distinct raw business-key tuples; NULL components group together."""
    return normalized_key(feed).select("provider_id", "base", "quote", "date").distinct()


def dedupe_raw(feed: DataFrame) -> DataFrame:
    """One raw row per raw business key, last revision winning, before any validation."""
    key = ("provider_id", "base", "quote", "date")
    best = F.max(F.struct("seq", "received_at", "msg_id", "rate")).alias("_w")
    return (
        normalized_key(feed)
        .groupBy(*key)
        .agg(best)
        .select(
            F.col("_w.msg_id").alias("msg_id"),
            "provider_id",
            "base",
            "quote",
            "date",
            F.col("_w.rate").alias("rate"),
            F.col("_w.seq").alias("seq"),
            F.col("_w.received_at").alias("received_at"),
        )
    )


def parse_dates(feed: DataFrame, strict: bool = True) -> DataFrame:
    """Each message once with its date text and parsed DATE.

    Strict mode raises when any non-NULL text is not an exact real day.
    """
    rows = feed.select("msg_id", F.col("date").alias("date_text")).dropDuplicates(["msg_id"])
    parsed = parse_iso_date("date_text")
    if strict:
        parsed = F.when(
            F.col("date_text").isNull() | parsed.isNotNull(), parsed
        ).otherwise(F.raise_error(F.concat(F.lit("invalid observation date text: "), F.col("date_text"))).cast("date"))
    return rows.select("msg_id", "date_text", parsed.alias("parsed_date"))


def unique_messages(feed: DataFrame) -> DataFrame:
    """Each message once. Redelivered messages are identical rows."""
    return feed.dropDuplicates(["msg_id"])
