"""Audits of the raw feed and its revisions: delays, revisions, version history,
provider scorecards, calendar gaps, stale series and holiday fixings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake import BUSINESS_KEY, SERIES
from fxlake.functions import delay_hours, parse_iso_date, rate_verdict, weekdays_between
from fxlake.operators.cleaning import bounded_broadcast, normalized_key, spread_by

VERSION_ORDER = ("seq", "received_at", "msg_id")


def with_delay(messages: DataFrame) -> DataFrame:
    """Messages whose date text is a valid day, with ``delay_hours`` after that day's end (UTC)."""
    day = parse_iso_date("date")
    return messages.where(day.isNotNull()).withColumn("delay_hours", delay_hours("received_at", day))


def late_arrivals(messages: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per provider: messages, late messages, their share and the longest delay."""
    per = with_delay(messages).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("delay_hours") > late_after_hours).alias("late_messages"),
        F.max("delay_hours").alias("max_delay_hours"),
    )
    return per.select(
        "provider_id", "messages", "late_messages",
        (F.col("late_messages") / F.col("messages")).alias("late_share"), "max_delay_hours",
    )


def delay_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile delay per provider (rank error about 1/accuracy)."""
    q = F.percentile_approx("delay_hours", [0.5, 0.95, 0.99], accuracy).alias("_q")
    return with_delay(messages).groupBy("provider_id").agg(q).select(
        "provider_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def revisions(valid: DataFrame) -> DataFrame:
    """Keys with two or more distinct valid messages: count, first and final rate, revision size.

    ``valid`` holds typed valid rows, one per message (redeliveries removed).
    """
    order = F.struct(*VERSION_ORDER, "rate")
    per_key = valid.groupBy(*BUSINESS_KEY).agg(
        F.count(F.lit(1)).alias("versions"), F.min(order).alias("_first"), F.max(order).alias("_final")
    ).where(F.col("versions") >= 2)
    return per_key.select(
        *BUSINESS_KEY, "versions",
        F.col("_first.rate").alias("first_rate"),
        F.col("_final.rate").alias("final_rate"),
        F.round(F.try_divide(F.col("_final.rate") - F.col("_first.rate"), F.col("_first.rate")) * 100, 4).alias("change_pct"),
    )


HISTORY_COLUMNS = (
    "provider_id", "base", "quote", "date", "version", "rate", "msg_id", "valid_from", "valid_to", "is_current",
)


def version_history(valid: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Type-2 history: every valid message of a key as a version with its validity interval.

    With ``keep_seq`` the message's ``seq`` is kept too, which a stored history
    needs so that later versions can be merged into it.
    """
    w = Window.partitionBy(*BUSINESS_KEY).orderBy(*VERSION_ORDER)
    nxt = F.lead("received_at").over(w)
    return valid.select(
        *BUSINESS_KEY,
        F.row_number().over(w).alias("version"),
        "rate", "msg_id",
        F.col("received_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *(["seq"] if keep_seq else []),
    )


def merge_versions(history: DataFrame, new_valid: DataFrame, rows: int = 0) -> DataFrame:
    """Merge newly received valid messages into a stored history (with ``seq``).

    The stored versions and the new messages of each key are numbered together,
    so the previous current version is closed at the arrival of its successor;
    a message already in the history is not added twice. Keys without new
    messages get the rows that they had. The history is shuffled once, in more
    partitions if both hold up to ``rows`` messages and that is many.
    """
    old = history.select(*BUSINESS_KEY, "rate", "msg_id", "seq", F.col("valid_from").alias("received_at"))
    fresh = new_valid.select(*BUSINESS_KEY, "rate", "msg_id", "seq", "received_at")
    combined = spread_by(old.unionByName(fresh), *BUSINESS_KEY, rows=rows).dropDuplicates([*BUSINESS_KEY, "msg_id"])
    return version_history(combined, keep_seq=True)


def scorecard(messages_checked: DataFrame, silver: DataFrame, revised: DataFrame) -> DataFrame:
    """Per provider: size, valid share, breadth and revised keys of its feed.

    ``messages_checked`` is the validated feed with one row per message.
    """
    feed_side = messages_checked.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("_valid"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    breadth = silver.select("provider_id", "base", "quote").distinct().groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("series")
    )
    revised_keys = revised.groupBy("provider_id").agg(F.count(F.lit(1)).alias("revised_keys"))
    joined = feed_side.join(breadth, "provider_id", "left").join(revised_keys, "provider_id", "left")
    return joined.select(
        "provider_id", "messages",
        (F.col("_valid") / F.col("messages")).alias("valid_share"),
        F.coalesce("series", F.lit(0)).cast("bigint").alias("series"),
        F.coalesce("revised_keys", F.lit(0)).cast("bigint").alias("revised_keys"),
        "first_received", "last_received",
    )


def _holiday_days(holidays: DataFrame) -> DataFrame:
    return bounded_broadcast(holidays.select("currency", "holiday_on").distinct())


def gaps(silver: DataFrame, holidays: DataFrame, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Weekdays strictly inside each series with no row that are holidays of neither currency.

    The days missing inside a series are exactly the days strictly between
    consecutive observations, so one window pass pairs each row with the next
    one and only those gaps are expanded; the work is proportional to the
    missing days, and Silver is computed once.
    """
    nxt = F.lead("date").over(Window.partitionBy(*series).orderBy("date"))
    pairs = silver.select(*series, "date", nxt.alias("_next")).where(F.datediff("_next", "date") > 1)
    missing = pairs.select(
        *series, F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("missing_date")
    ).where(F.dayofweek("missing_date").between(2, 6))
    closed = _holiday_days(holidays)
    for code in ("base", "quote"):
        missing = missing.join(
            closed, (missing[code] == closed["currency"]) & (missing["missing_date"] == closed["holiday_on"]), "left_anti"
        )
    return missing.select(*series, "missing_date")


def stale(silver: DataFrame, max_lag: int = 5, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Series whose last date is more than ``max_lag`` weekdays behind the newest date overall."""
    last = silver.groupBy(*series).agg(F.max("date").alias("last_date"))
    newest = last.select(F.max("last_date")).scalar()
    behind = last.withColumn("weekdays_behind", weekdays_between("last_date", newest))
    return behind.where(F.col("weekdays_behind") > max_lag)


def holiday_fixings(silver: DataFrame, holidays: DataFrame) -> DataFrame:
    """Clean rates dated on a market holiday of their base or quote currency."""
    closed = _holiday_days(holidays)
    b = closed.select(F.col("currency").alias("_bc"), F.col("holiday_on").alias("_bd"), F.lit(True).alias("closed_base"))
    q = closed.select(F.col("currency").alias("_qc"), F.col("holiday_on").alias("_qd"), F.lit(True).alias("closed_quote"))
    rows = silver.join(b, (silver["base"] == b["_bc"]) & (silver["date"] == b["_bd"]), "left")
    rows = rows.join(q, (rows["quote"] == q["_qc"]) & (rows["date"] == q["_qd"]), "left")
    return rows.where(F.col("closed_base") | F.col("closed_quote")).select(
        "provider_id", "base", "quote", "date", "rate",
        F.coalesce("closed_base", F.lit(False)).alias("closed_base"),
        F.coalesce("closed_quote", F.lit(False)).alias("closed_quote"),
    )


def delivery_failures(feed: DataFrame, max_share: float = 0.05) -> DataFrame:
    """Checks that more than ``max_share`` of a UTC day's arrivals fail, one row per day and check.

    The checks are missing_values, duplicates (rows beyond one per business
    key), dates and rates. Most keys occur once a day, so rows are dealt out by
    key before they are grouped, and no task holds the keys of a whole file split.
    """
    fails = {
        "missing_values": F.greatest(*[F.col(c).isNull() for c in ("base", "quote", "date", "rate")]),
        "dates": F.col("date").isNotNull() & parse_iso_date("date").isNull(),
        "rates": F.col("rate").isNotNull() & (rate_verdict("rate") != "valid"),
    }
    keyed = normalized_key(feed.select("*", *[f.alias(f"_{name}") for name, f in fails.items()]))
    day = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())).alias("load_date")
    key = ("load_date", "provider_id", "base", "quote", "date")
    checked = keyed.select(day, *key[1:], *[f"_{name}" for name in fails])
    per_key = spread_by(checked, *key, rows=feed.count()).groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(f"_{name}").alias(name) for name in fails])
    per_day = per_key.groupBy("load_date").agg(
        F.sum("rows").alias("row_count"), (F.sum("rows") - F.count(F.lit(1))).alias("duplicates"), *[F.sum(name).alias(name) for name in fails])
    checks = per_day.unpivot(["load_date", "row_count"], ["missing_values", "duplicates", "dates", "rates"], "check_name", "failed_rows")
    share = F.col("failed_rows") / F.col("row_count")
    return checks.where(share > max_share).select("load_date", "check_name", "row_count", "failed_rows", share.alias("failed_share"))
