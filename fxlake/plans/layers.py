"""Layer builds: each computes one table from its inputs and replaces the stored copy.

Every builder writes through a :class:`~fxlake.sources.store.TableStore`, so a
failed build leaves the previous complete version current, and returns the
table read back from storage, which cuts the lineage for the next layer.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake import SERIES
from fxlake.operators import cleaning, quality, series
from fxlake.sources.store import TableStore

log = logging.getLogger(__name__)

SILVER = "silver"
SILVER_AUDIT = "silver_audit"
QUARANTINE = "quarantine"
ANALYSIS = "gold_analysis"
SUMMARY = "gold_summary"
LATEST = "gold_latest"
MOVERS = "gold_movers"
BRONZE = "bronze"
SNAPSHOT = "snapshot"


# The stored Silver table also keeps the winning message's ordering columns,
# so later increments can be merged without re-reading the raw feed.
WINNER_COLUMNS = ("msg_id", "seq", "received_at")


def run_at_column(run_at: dt.datetime | str | None, feed: DataFrame | None = None) -> Column:
    """One extraction time for the whole run.

    The given value wins. Without one, the run is stamped with the newest
    arrival time in ``feed`` (a scalar subquery evaluated once per query), so
    rebuilding from unchanged inputs gives identical rows; with no feed
    either, the query's current time is used.
    """
    if run_at is not None:
        return F.lit(run_at).cast("timestamp")
    if feed is not None:
        return feed.select(F.max("received_at")).scalar()
    return F.current_timestamp()


def build_silver(
    store: TableStore,
    feed: DataFrame,
    currencies: DataFrame,
    run_at: dt.datetime | str | None = None,
    audit: bool = True,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Quarantine invalid feed rows, then replace the Silver table with the winners.

    The feed is validated once; the quarantine and the Silver table are both
    written from that one checked plan. With ``audit`` the NULL profile and the
    duplicate audit of the stored Silver rows are written to the
    ``silver_audit`` table (check, item, value) and logged. Without ``run_at``
    the run is stamped with the newest arrival in ``arrivals`` (default: the feed).
    """
    checked = cleaning.validate_feed(feed, currencies)
    store.write(cleaning.quarantine(checked), QUARANTINE)
    # Dealt out first, rows are sorted once, in partitions that stay small however large the feed is.
    winners = cleaning.pick_winners(cleaning.spread_by(cleaning.valid_rows(checked), *SERIES, rows=feed.count()))
    rows = winners.select(
        *series.SILVER_COLUMNS[:-1], run_at_column(run_at, arrivals if arrivals is not None else feed).alias("extracted_at"),
        *WINNER_COLUMNS
    )
    silver = store.write(rows, SILVER).select(*series.SILVER_COLUMNS)
    if audit:
        audit_silver(store, silver)
    return silver


def audit_silver(store: TableStore, silver: DataFrame) -> None:
    """Store and log the NULL profile and the duplicate audit of the Silver rows."""
    audits = store.write(quality.audit_rows(silver, ("provider_id", "base", "quote", "date")), SILVER_AUDIT)
    log.info("silver audits: %s", [tuple(r) for r in audits.collect()])


def build_analysis(store: TableStore, silver: DataFrame) -> DataFrame:
    return store.write(series.with_changes(cleaning.spread_by(silver, *SERIES, rows=silver.count())), ANALYSIS)


def build_summary(store: TableStore, analysis: DataFrame) -> DataFrame:
    return store.write(series.summarize(analysis), SUMMARY)


def build_latest(store: TableStore, analysis: DataFrame) -> DataFrame:
    return store.write(series.latest(analysis), LATEST)


def build_movers(store: TableStore, latest_rows: DataFrame) -> DataFrame:
    """Row order does not survive storage, so the sort is applied again on read."""
    stored = store.write(latest_rows.select(*series.MOVERS_COLUMNS), MOVERS)
    return series.movers(stored)


def build_bronze(store: TableStore, responses: DataFrame) -> DataFrame:
    """Replace the Bronze table with every history record as received; log skipped replies."""
    from fxlake.sources import payloads

    history = responses.where(F.col("from_date").isNotNull())
    skipped = history.join(payloads.usable(responses, history=True).select("response_id"), "response_id", "left_anti")
    log.info("bronze: %d history replies skipped as unusable", skipped.count())
    return store.write(payloads.bronze(responses), BRONZE)


class NoUsableReplies(RuntimeError):
    """Raised before any table is replaced when no API reply can be used."""


def build_snapshot(
    store: TableStore, responses: DataFrame, currencies: DataFrame, run_at: dt.datetime | str | None = None
) -> DataFrame:
    """Replace the snapshot table from the latest-rates replies.

    Reply statuses are checked before anything is decoded. When no reply is
    usable the stored table is left untouched and no rows are returned.
    """
    from fxlake.sources import payloads

    stamp = F.lit(run_at).cast("timestamp") if run_at is not None else responses.select(F.max("requested_at")).scalar()
    rows = payloads.snapshot(responses, currencies, stamp)
    if payloads.usable(responses, history=False).limit(1).count() == 0:
        log.warning("snapshot: no usable latest-rates reply; the stored table is left as it was")
        return rows.limit(0)
    return store.write(rows, SNAPSHOT)
