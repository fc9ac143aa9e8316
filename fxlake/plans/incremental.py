"""Incremental Silver maintenance: merge newly received feed rows into the
stored Silver table and refresh only the analysis rows they affect.

The winner rule is associative (a maximum over seq, received_at, msg_id), so
merging the winners of an increment with the stored winners gives the same
table as rebuilding from all rows, and merging the same increment twice
changes nothing. Analysis rows are recomputed only for touched series, from
each series' first touched date onward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake import BUSINESS_KEY, SERIES
from fxlake.operators import cleaning, series
from fxlake.plans import layers
from fxlake.sources.store import TableStore

CHANGE_COLUMNS = ("provider_id", "base", "quote", "date", "action", "old_rate", "new_rate")
_ORDER = ("seq", "received_at", "msg_id")


def merge_winners(existing: DataFrame, increment_winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge increment winners into stored winners.

    Both inputs hold the key, rate, msg_id, seq and received_at (``existing``
    may hold more columns, such as extracted_at). Returns the change report
    (one row per key with an increment row) and the touched keys' new rows.
    """
    old = existing.select(*BUSINESS_KEY, F.struct(*_ORDER, "rate").alias("_old"))
    new = increment_winners.select(*BUSINESS_KEY, F.struct(*_ORDER, "rate").alias("_inc"))
    joined = new.join(old, list(BUSINESS_KEY), "left")
    winner = F.when(F.col("_old").isNull() | (F.col("_inc") > F.col("_old")), F.col("_inc")).otherwise(F.col("_old"))
    action = (
        F.when(F.col("_old").isNull(), F.lit("insert"))
        .when(F.col("_inc") > F.col("_old"), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    merged = joined.select(*BUSINESS_KEY, winner.alias("_w"), action.alias("action"), F.col("_old.rate").alias("old_rate"))
    report = merged.select(
        "provider_id", "base", "quote", "date", "action", "old_rate", F.col("_w.rate").alias("new_rate")
    )
    touched_rows = merged.where(F.col("action") != "unchanged").select(
        *BUSINESS_KEY, F.col("_w.rate").alias("rate"), *[F.col(f"_w.{c}").alias(c) for c in _ORDER]
    )
    return report, touched_rows


def apply_increment(
    store: TableStore, increment: DataFrame, currencies: DataFrame, run_at=None
) -> DataFrame:
    """Upsert an increment of raw feed rows into the stored Silver table; return the change report.

    The analysis table, when stored, is refreshed for touched series from
    their first touched date onward.
    """
    existing = store.read(layers.SILVER)
    inc = store.write(cleaning.pick_winners(cleaning.valid_rows(cleaning.validate_feed(increment, currencies))), "silver_increment")
    report = store.write(merge_winners(existing, inc)[0], "silver_changes")
    # One run time for the whole table, as if it had been built from all rows at once.
    stamp = F.greatest(existing.select(F.max("extracted_at")).scalar(), layers.run_at_column(run_at, increment))
    # A changed key's new row is the increment's own winner, so Silver need not be joined again.
    changed = inc.join(report.where(F.col("action") != "unchanged").select(*BUSINESS_KEY), list(BUSINESS_KEY), "left_semi")
    new_rows = changed.select(
        "provider_id", "base", "date", "quote", "rate", *layers.WINNER_COLUMNS
    )
    kept = existing.join(new_rows.select(*BUSINESS_KEY), list(BUSINESS_KEY), "left_anti")
    stored_order = [*series.SILVER_COLUMNS, *layers.WINNER_COLUMNS]
    merged = kept.drop("extracted_at").unionByName(new_rows).withColumn("extracted_at", stamp)
    silver = store.write(merged.select(*stored_order), layers.SILVER)
    if store.exists(layers.ANALYSIS):
        refresh_analysis(store, silver, report)
    return report


def refresh_analysis(store: TableStore, silver: DataFrame, report: DataFrame) -> DataFrame:
    """Recompute analysis rows of touched series from each series' first touched date onward."""
    starts = report.where(F.col("action") != "unchanged").groupBy(*SERIES).agg(F.min("date").alias("_from"))
    analysis = store.read(layers.ANALYSIS)
    touched_silver = silver.select(*series.SILVER_COLUMNS).join(starts.select(*SERIES), list(SERIES), "left_semi")
    recomputed = series.with_changes(touched_silver).join(starts, list(SERIES)).where(F.col("date") >= F.col("_from"))
    kept = analysis.join(starts, list(SERIES), "left").where(F.col("_from").isNull() | (F.col("date") < F.col("_from")))
    rows = kept.select(*series.ANALYSIS_COLUMNS).unionByName(recomputed.select(*series.ANALYSIS_COLUMNS))
    stamp = silver.select(F.max("extracted_at")).scalar()
    return store.write(rows.withColumn("extracted_at", stamp), layers.ANALYSIS)
