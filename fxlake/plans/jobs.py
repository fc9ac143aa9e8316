"""Runnable jobs: each takes a session and the folder of input tables.

A job reads the stored inputs it needs, runs the operators and returns the
result as a DataFrame without collecting it. Jobs whose purpose is a stored
table (the layers, the quarantine, exports) write it through the session's
:class:`~fxlake.sources.store.TableStore` and return the stored rows.
Read-only jobs build the clean layer lazily, so Catalyst prunes and pushes
filters through the whole plan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import BUSINESS_KEY
from fxlake.operators import (
    accounts, analytics, cleaning, consensus, conversions, feed_audits, graphs, models, quality, series, sketches,
)
from fxlake.plans import incremental, layers, notifications, refresh, reports
from fxlake.sources import api, inputs, jdbc, payloads
from fxlake.sources.store import TableStore
from fxlake.streaming import feed as feed_streams


# ---------------------------------------------------------------- shared inputs

def clean_rates(spark: SparkSession, source_dir: str, run_at=None) -> DataFrame:
    """Silver rows as a lazy plan (nothing written)."""
    feed = inputs.feed(spark, source_dir)
    arrivals = inputs.read_stored(spark, source_dir, "fx_observations")
    return cleaning.silver_rows(feed, inputs.currencies(spark, source_dir), layers.run_at_column(run_at, arrivals))


def analysis_rows(spark: SparkSession, source_dir: str, run_at=None) -> DataFrame:
    """Gold analysis rows as a lazy plan (nothing written)."""
    return series.with_changes(clean_rates(spark, source_dir, run_at))


def latest_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.latest(analysis_rows(spark, source_dir))


# ---------------------------------------------------------------- layer builds

def silver_build(spark: SparkSession, source_dir: str, run_at: dt.datetime | str | None = None) -> DataFrame:
    """Validate, type, stamp and de-duplicate the raw feed; replace the Silver table."""
    store = TableStore.from_session(spark)
    return layers.build_silver(
        store, inputs.feed(spark, source_dir), inputs.currencies(spark, source_dir), run_at,
        arrivals=inputs.read_stored(spark, source_dir, "fx_observations"),
    )


def gold_analysis_build(spark: SparkSession, source_dir: str, run_at=None) -> DataFrame:
    """Build Silver, then replace the Gold analysis table with lags and changes added."""
    store = TableStore.from_session(spark)
    silver = silver_build(spark, source_dir, run_at)
    return layers.build_analysis(store, silver)


def gold_summary_build(spark: SparkSession, source_dir: str, run_at=None) -> DataFrame:
    store = TableStore.from_session(spark)
    return layers.build_summary(store, gold_analysis_build(spark, source_dir, run_at))


def gold_latest_build(spark: SparkSession, source_dir: str, run_at=None) -> DataFrame:
    store = TableStore.from_session(spark)
    return layers.build_latest(store, gold_analysis_build(spark, source_dir, run_at))


def gold_movers_build(spark: SparkSession, source_dir: str, run_at=None) -> DataFrame:
    store = TableStore.from_session(spark)
    return layers.build_movers(store, gold_latest_build(spark, source_dir, run_at))


def feed_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid raw messages with the first failing check; replaces the quarantine table."""
    store = TableStore.from_session(spark)
    checked = cleaning.validate_feed(inputs.feed(spark, source_dir), inputs.currencies(spark, source_dir))
    return store.write(cleaning.quarantine(checked), layers.QUARANTINE)


# ---------------------------------------------------------------- raw feed audits

def dedupe_business_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dedupe_raw(inputs.feed(spark, source_dir))


def distinct_business_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.distinct_keys(inputs.feed(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_profile(inputs.feed(spark, source_dir))


def duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    keyed = cleaning.normalized_key(inputs.feed(spark, source_dir))
    return quality.duplicate_audit(keyed, ("provider_id", "base", "quote", "date"))


def rate_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.rate_validity(spark, inputs.feed(spark, source_dir))


def parse_observation_dates(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Each message's date text and parsed date; strict mode fails on invalid text."""
    return cleaning.parse_dates(inputs.feed(spark, source_dir), strict=strict)


def unknown_currency_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unknown_codes(inputs.feed(spark, source_dir), inputs.currencies(spark, source_dir))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_counts({name: inputs.read_stored(spark, source_dir, name) for name in inputs.INPUT_TABLES})


# ---------------------------------------------------------------- clean-layer audits

def date_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.date_coverage(clean_rates(spark, source_dir))


def rows_per_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.rows_per_currency(clean_rates(spark, source_dir))


def rows_per_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.rows_per_date(clean_rates(spark, source_dir))


def recent_date_counts(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    return quality.recent_date_counts(analysis_rows(spark, source_dir), n)


def currency_count_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.count_balance(clean_rates(spark, source_dir))


def panel_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.panel_check(clean_rates(spark, source_dir))


# ---------------------------------------------------------------- dashboard reports

def _report(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    analysis = analysis_rows(spark, source_dir)
    latest = series.latest(analysis)
    reports.register_gold(spark, analysis=analysis, summary=series.summarize(analysis), latest=latest)
    return reports.report(spark, name)


def report_rate_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "rate_trend")


def report_daily_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "daily_movement")


def report_latest_by_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "latest_by_rate")


def report_daily_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "daily_movers")


def report_7d_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "7d_movers")


def report_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "summary")


def report_latest_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "latest_date")


def report_total_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "total_records")


def report_currency_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "currency_count")


def gold_slice(
    spark: SparkSession,
    source_dir: str,
    start=None,
    end=None,
    quotes: list[str] | None = None,
    bases: list[str] | None = None,
) -> DataFrame:
    """Finished analysis rows restricted by the dashboard slicers."""
    return series.slice_rows(analysis_rows(spark, source_dir), start, end, quotes, bases)


# ---------------------------------------------------------------- consensus family

def consensus_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return consensus.consensus(clean_rates(spark, source_dir))


def provider_consensus_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return consensus_rates(spark, source_dir)


def provider_outliers(spark: SparkSession, source_dir: str, threshold_pct: float = 1.0) -> DataFrame:
    return consensus.outliers(clean_rates(spark, source_dir), threshold_pct)


def provider_agreement(spark: SparkSession, source_dir: str, threshold_pct: float = 1.0) -> DataFrame:
    """Per provider, the share of its clean rates that agree with a consensus of three or more providers."""
    return consensus.provider_agreement(clean_rates(spark, source_dir), threshold_pct)


def provider_priority_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return consensus.priority_rates(clean_rates(spark, source_dir), inputs.providers(spark, source_dir))


def cross_rates(spark: SparkSession, source_dir: str, pivot: str = "EUR") -> DataFrame:
    return consensus.cross_rates(consensus_rates(spark, source_dir), pivot)


def rebase_rates(spark: SparkSession, source_dir: str, new_base: str = "USD", pivot: str = "EUR") -> DataFrame:
    return consensus.rebase(consensus_rates(spark, source_dir), new_base, pivot)


def inverse_rate_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return consensus.inverse_consistency(consensus_rates(spark, source_dir))


def triangular_arbitrage_check(spark: SparkSession, source_dir: str, threshold: float = 0.005) -> DataFrame:
    return consensus.triangular_arbitrage(consensus_rates(spark, source_dir), threshold)


def rate_panel_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return consensus.panel(consensus_rates(spark, source_dir))


def monthly_average_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return consensus.monthly_average(consensus_rates(spark, source_dir))


def pairwise_change_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return consensus.change_correlation(consensus_rates(spark, source_dir))


def _converted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests priced as of their value dates; the daily legs are stored once and reused."""
    requests = inputs.conversion_requests(spark, source_dir)
    legs = conversions.legs_until_last_request(consensus_rates(spark, source_dir), requests)
    legs = TableStore.from_session(spark).write(legs, "daily_euro_legs")
    return conversions.convert(requests, legs, inputs.currencies(spark, source_dir))


def convert_amounts_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    return _converted(spark, source_dir).drop("value_date")


def daily_conversion_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return conversions.daily_totals(_converted(spark, source_dir))


def _valued_positions(spark: SparkSession, source_dir: str, as_of=None) -> tuple[DataFrame, DataFrame, dt.date | None]:
    """Every account's positions valued on ``as_of``, the stored daily euro legs, and that day (default: the newest with a euro rate)."""
    requests, currencies = inputs.conversion_requests(spark, source_dir), inputs.currencies(spark, source_dir)
    until = F.greatest(requests.select(F.max("value_date")).scalar(), F.lit(as_of).cast("date"))
    store = TableStore.from_session(spark)
    legs = store.write(conversions.daily_legs(consensus_rates(spark, source_dir), until), "daily_euro_legs")
    as_of = as_of or legs.agg(F.max("leg_date")).first()[0]
    day = F.lit(as_of).cast("date")
    converted = conversions.convert(requests, legs, currencies, keep=("account_id", "amount_minor")).where(F.col("value_date") <= day)
    return accounts.revalue(accounts.positions(converted), legs, currencies, day), legs, as_of


def account_revaluation(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """What every account's open currency positions are worth on ``as_of``, in euros."""
    return _valued_positions(spark, source_dir, as_of)[0]


def account_value_at_risk(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None, n: int = 250) -> DataFrame:
    """How much each account could lose in a day, from the moves of the last ``n`` days with rates."""
    valued, legs, as_of = _valued_positions(spark, source_dir, as_of)
    store = TableStore.from_session(spark)
    dates = legs.where("day = leg_date").select(F.col("day").alias("date")).distinct()
    days = store.write(accounts.past_days(dates, F.lit(as_of).cast("date"), n), "risk_days")
    return accounts.value_at_risk(valued, accounts.past_moves(days, legs), days.count())


def realised_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each account gained per year on currency that it bought and sold again, first in, first out."""
    requests, currencies = inputs.conversion_requests(spark, source_dir), inputs.currencies(spark, source_dir)
    legs = conversions.legs_until_last_request(consensus_rates(spark, source_dir), requests)
    legs = TableStore.from_session(spark).write(legs, "daily_euro_legs")
    return accounts.matched_gains(conversions.convert(requests, legs, currencies, keep=("account_id", "amount_minor")), legs, currencies)


def conversion_true_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each conversion must be corrected by, now that late and revised rates have arrived since it was booked."""
    requests, currencies = inputs.conversion_requests(spark, source_dir), inputs.currencies(spark, source_dir)
    store = TableStore.from_session(spark)
    valid = cleaning.valid_rows(cleaning.validate_feed(inputs.feed(spark, source_dir), currencies))
    versions = store.write(conversions.rate_versions(valid), "euro_rate_versions")
    # Rates that were never replaced are those of the whole feed.
    newest = versions.where(F.col("until").isNull()).select("provider_id", F.lit(conversions.PIVOT).alias("base"), F.col("ccy").alias("quote"), "date", "rate")
    legs = store.write(conversions.legs_until_last_request(consensus.consensus(newest), requests), "daily_euro_legs")
    final = conversions.convert(requests, legs, currencies, keep=("account_id",)).select(
        "request_id", "account_id", "to_ccy", F.col("rate").alias("final_rate"), F.col("converted_minor").alias("final_minor")
    )
    booked = conversions.convert_as_booked(requests, versions, currencies).select(
        "request_id", F.col("rate").alias("booked_rate"), F.col("converted_minor").alias("booked_minor")
    )
    return final.join(booked, "request_id").select(
        "request_id", "account_id", "to_ccy", "booked_rate", "booked_minor", "final_rate", "final_minor",
        (F.col("final_minor") - F.col("booked_minor")).alias("correction_minor"),
    )


def currency_strength_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strong each currency has been against all others, as one index per currency."""
    legs = conversions.daily_legs(consensus_rates(spark, source_dir), F.lit(None).cast("date"))
    legs = TableStore.from_session(spark).write(legs, "quoted_euro_legs")
    return consensus.strength_index(legs, legs.where("day = leg_date").select(F.col("day").alias("date")).distinct())


def withdraw_suspended_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild Silver and Gold without suspended providers; report the consensus rates that this changes or removes.

    Silver is built from the feed each time, so a provider that is active
    again comes back with all its rates.
    """
    store = TableStore.from_session(spark)
    silver = silver_build(spark, source_dir)
    suspended = inputs.providers(spark, source_dir).where(F.lower(F.trim("status")) == "suspended").select("provider_id").distinct()
    changes = store.write(consensus.without_providers(silver, suspended), "withdrawn_rates")
    remaining = store.write(store.read(layers.SILVER).join(suspended, "provider_id", "left_anti"), layers.SILVER)
    analysis = layers.build_analysis(store, remaining.select(*series.SILVER_COLUMNS))
    layers.build_summary(store, analysis)
    layers.build_movers(store, layers.build_latest(store, analysis))
    return changes


def conversion_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return graphs.conversion_paths(consensus_rates(spark, source_dir))


def currency_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return graphs.components(consensus_rates(spark, source_dir))


def arbitrage_cycle_dates(spark: SparkSession, source_dir: str, fee: float = 0.001) -> DataFrame:
    return graphs.arbitrage_dates(consensus_rates(spark, source_dir), fee)


# ---------------------------------------------------------------- series analytics

def monthly_ohlc(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_ohlc(clean_rates(spark, source_dir))


def year_to_date_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.year_to_date(clean_rates(spark, source_dir))


def max_drawdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.max_drawdown(clean_rates(spark, source_dir))


def rolling_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rolling_volatility(clean_rates(spark, source_dir), 20)


def moving_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.moving_averages(clean_rates(spark, source_dir))


def top_daily_moves(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_moves(analysis_rows(spark, source_dir), k)


def zscore_anomalies(spark: SparkSession, source_dir: str, window: int = 60, limit: float = 4.0) -> DataFrame:
    return analytics.zscore_anomalies(analysis_rows(spark, source_dir), window, limit)


def change_7_calendar_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.change_calendar_days(clean_rates(spark, source_dir), 7)


def rate_forecast_trend(spark: SparkSession, source_dir: str, window: int = 60) -> DataFrame:
    return analytics.trend_forecast(clean_rates(spark, source_dir), window)


def approx_change_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.change_quantiles(analysis_rows(spark, source_dir))


def approx_distinct_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_keys(inputs.feed(spark, source_dir))


# ---------------------------------------------------------------- feed audits

def _valid_messages(spark: SparkSession, source_dir: str, where: Column | None = None) -> DataFrame:
    feed = inputs.feed(spark, source_dir, where)
    valid = cleaning.valid_rows(cleaning.validate_feed(feed, inputs.currencies(spark, source_dir)))
    # Copies of a message share its key, so one shuffle serves this step and all later ones by key.
    return cleaning.spread_by(valid, *BUSINESS_KEY, rows=feed.count()).dropDuplicates([*BUSINESS_KEY, "msg_id"])


def late_arrival_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_audits.late_arrivals(cleaning.unique_messages(inputs.feed(spark, source_dir)))


def approx_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_audits.delay_quantiles(cleaning.unique_messages(inputs.feed(spark, source_dir)))


def revision_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_audits.revisions(_valid_messages(spark, source_dir))


def rate_version_history(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Type-2 history of every accepted rate version.

    Stores the history of messages received before ``cutoff``, then merges the
    later ones into it, which closes the versions they replace. Without a
    cutoff, the last 180 days of arrivals are merged.
    """
    store = TableStore.from_session(spark)
    earlier, later = _around(spark, source_dir, cutoff)
    history = store.write(feed_audits.version_history(_valid_messages(spark, source_dir, earlier), keep_seq=True), "rate_versions")
    messages = inputs.read_stored(spark, source_dir, "fx_observations").count()
    merged = store.write(feed_audits.merge_versions(history, _valid_messages(spark, source_dir, later), messages), "rate_versions")
    return merged.select(*feed_audits.HISTORY_COLUMNS)


def provider_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    checked = cleaning.validate_feed(
        cleaning.unique_messages(inputs.feed(spark, source_dir)), inputs.currencies(spark, source_dir)
    )
    valid = cleaning.valid_rows(checked)
    silver = cleaning.pick_winners(valid)
    return feed_audits.scorecard(checked, silver, feed_audits.revisions(valid))


def series_gap_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_audits.gaps(clean_rates(spark, source_dir), inputs.holidays(spark, source_dir))


def stale_series(spark: SparkSession, source_dir: str, max_lag: int = 5) -> DataFrame:
    return feed_audits.stale(clean_rates(spark, source_dir), max_lag)


def holiday_fixings_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_audits.holiday_fixings(clean_rates(spark, source_dir), inputs.holidays(spark, source_dir))


# ---------------------------------------------------------------- API replies

def decode_rate_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.decode(inputs.responses(spark, source_dir))


def response_status_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.response_audit(inputs.responses(spark, source_dir))


def bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the Bronze table with every history record as received."""
    return layers.build_bronze(TableStore.from_session(spark), inputs.responses(spark, source_dir))


def snapshot_load(spark: SparkSession, source_dir: str, run_at=None) -> DataFrame:
    """Replace the snapshot table from the latest-rates replies (left untouched when none is usable)."""
    return layers.build_snapshot(
        TableStore.from_session(spark), inputs.responses(spark, source_dir), inputs.currencies(spark, source_dir), run_at
    )


def api_feed_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    api = payloads.api_rates(inputs.responses(spark, source_dir), inputs.currencies(spark, source_dir))
    return payloads.reconcile_with_feed(api, clean_rates(spark, source_dir))


def _api_tables(spark: SparkSession) -> TableStore:
    """Tables fed by the API stand beside those fed by the provider feed and never replace them."""
    return TableStore(spark, f"{TableStore.from_session(spark).root}-from-api")


def source_latest_rates(spark: SparkSession, source_dir: str, answers: api.Answers | None = None, max_attempts: int = api.MAX_ATTEMPTS) -> DataFrame:
    """Ask for the latest rates of all planned requests, store the replies and decode the usable ones.

    Calls are answered from the stored ``api_replay`` table unless ``answers``
    names another source, such as :func:`fxlake.sources.api.ask`.
    """
    requests = inputs.rate_requests(spark, source_dir).where(F.col("from_date").isNull())
    responses = api.store_replies(_api_tables(spark), requests, answers or _recorded_answers(spark, source_dir, max_attempts))
    rows = payloads.decode(responses.where(F.col("status") == 200), keep=("provider_id",))
    return rows.select(F.col("response_id").alias("request_id"), "position", "provider_id", "base", "date", "quote", "rate")


def _recorded_answers(spark: SparkSession, source_dir: str, max_attempts: int) -> api.Answers:
    return lambda urls: api.replayed(urls, inputs.api_replay(spark, source_dir), max_attempts)


def refresh_from_api(
    spark: SparkSession, source_dir: str, run_at=None, answers: api.Answers | None = None, max_attempts: int = api.MAX_ATTEMPTS
) -> DataFrame:
    """The daily job: ask the API, store the replies, build all layers from them; returns the analysis rows."""
    return refresh.refresh_from_api(
        _api_tables(spark), inputs.rate_requests(spark, source_dir), answers or _recorded_answers(spark, source_dir, max_attempts),
        inputs.currencies(spark, source_dir), run_at,
    )


def silver_backfill_from_api(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rates, completed with the API's for business keys that the feed lacks; stored as ``silver_completed``."""
    rates = payloads.api_rates(inputs.responses(spark, source_dir), inputs.currencies(spark, source_dir))
    return TableStore.from_session(spark).write(payloads.completed_with_api(clean_rates(spark, source_dir), rates), "silver_completed")


# ---------------------------------------------------------------- refreshes and exports

def full_refresh(spark: SparkSession, source_dir: str, run_at=None, connection=None) -> DataFrame:
    """Rebuild every layer, audit, optionally publish Gold over JDBC, and report written row counts."""
    return refresh.full_refresh(
        TableStore.from_session(spark),
        inputs.responses(spark, source_dir),
        inputs.feed(spark, source_dir),
        inputs.currencies(spark, source_dir),
        run_at,
        connection,
    )


def _around(spark: SparkSession, source_dir: str, cutoff=None) -> tuple[Column, Column]:
    """Conditions for messages received before ``cutoff`` and from then on; by default 180 days before the newest."""
    if cutoff is None:
        arrivals = inputs.read_stored(spark, source_dir, "fx_observations")
        cutoff = arrivals.select(F.max("received_at") - F.expr("INTERVAL 180 DAYS")).first()[0]
    arrival, cut = F.col("received_at"), F.lit(cutoff).cast("timestamp")
    return (arrival < cut) | arrival.isNull(), arrival >= cut


def silver_merge_revisions(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Build Silver from rows received before ``cutoff``, then merge the rest as an increment.

    Without a cutoff, the increment is the last 180 days of arrivals. Returns
    one row per key of the increment: insert, update or unchanged.
    """
    store = TableStore.from_session(spark)
    currencies = inputs.currencies(spark, source_dir)
    earlier, later = _around(spark, source_dir, cutoff)
    before, after = inputs.feed(spark, source_dir, earlier), inputs.feed(spark, source_dir, later)
    silver = layers.build_silver(store, before, currencies, audit=False)
    layers.build_analysis(store, silver)
    return incremental.apply_increment(store, after, currencies)


def export_gold_folders(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the analysis rows to a folder partitioned by base and year; one row per written partition."""
    if target is None:
        target = f"{TableStore.from_session(spark).root}/exports"
    return refresh.export_gold(target, spark, gold_analysis_build(spark, source_dir))


def large_move_alerts(spark: SparkSession, source_dir: str, threshold_pct: float = 3.0) -> DataFrame:
    """Large daily moves; alerts not delivered before are appended once to the notification outbox."""
    store = TableStore.from_session(spark)
    alerts = analytics.large_moves(analysis_rows(spark, source_dir), threshold_pct)
    alerts = store.write(alerts, "large_move_alerts")
    notifications.deliver_new(store, alerts, "alert_outbox")
    return alerts


def quality_failure_alerts(spark: SparkSession, source_dir: str, max_share: float = 0.05) -> DataFrame:
    """Deliveries that fail a data-quality check; each is sent to the notification outbox once."""
    store = TableStore.from_session(spark)
    alerts = store.write(feed_audits.delivery_failures(inputs.feed(spark, source_dir), max_share), "quality_failures")
    notifications.deliver_once(store, alerts, "quality_outbox", ("load_date", "check_name"))
    return alerts


# ---------------------------------------------------------------- database publishing

def publish_gold_tables(spark: SparkSession, source_dir: str, connection) -> DataFrame:
    """Replace the four Gold tables in the database; rows each holds afterwards."""
    store = TableStore.from_session(spark)
    gold_movers_build(spark, source_dir)
    gold_summary = layers.build_summary(store, store.read(layers.ANALYSIS))
    tables = {
        "gold_currency_analysis": store.read(layers.ANALYSIS),
        "gold_currency_summary": gold_summary,
        "gold_latest_exchange_rates": store.read(layers.LATEST),
        "gold_daily_movers": store.read(layers.MOVERS),
    }
    return jdbc.publish_tables(spark, connection, tables)


def publish_gold_tables_embedded(spark: SparkSession, source_dir: str, connection) -> DataFrame:
    """Publish the Gold tables twice to a test database, read them back and compare every row."""
    store = TableStore.from_session(spark)
    for _ in range(2):
        publish_gold_tables(spark, source_dir, connection)
    compared = []
    for layer, name in refresh.PUBLISHED_NAMES.items():
        source = store.read(layer)
        published = jdbc.read_published(spark, connection, name) if jdbc.table_exists(spark, connection, name) else None
        rows = jdbc.compare_rows(source, spark.createDataFrame([], "absent int") if published is None else published)
        compared.append(rows.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, compared)


def published_row_reconcile(spark: SparkSession, source_dir: str, connection) -> DataFrame:
    analysis = analysis_rows(spark, source_dir)
    latest = series.latest(analysis)
    sources = {
        "gold_currency_analysis": analysis,
        "gold_currency_summary": series.summarize(analysis),
        "gold_latest_exchange_rates": latest,
        "gold_daily_movers": latest.select(*series.MOVERS_COLUMNS),
    }
    return jdbc.reconcile(spark, connection, sources)


def published_duplicate_audit(spark: SparkSession, source_dir: str, connection) -> DataFrame:
    return jdbc.duplicate_audit_published(spark, connection, "gold_currency_analysis", BUSINESS_KEY)


# ---------------------------------------------------------------- streaming

def stream_silver_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed into an upserted Silver table and return it once caught up."""
    return feed_streams.silver_upsert(spark, source_dir, inputs.currencies(spark, source_dir), TableStore.from_session(spark))


def stream_latest_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_streams.latest_rates(spark, source_dir, inputs.currencies(spark, source_dir), TableStore.from_session(spark))


def stream_hourly_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_streams.hourly_arrivals(spark, source_dir, inputs.currencies(spark, source_dir), TableStore.from_session(spark))


def stream_large_move_alerts(spark: SparkSession, source_dir: str, threshold_pct: float = 3.0) -> DataFrame:
    return feed_streams.large_move_alerts(
        spark, source_dir, inputs.currencies(spark, source_dir), TableStore.from_session(spark), threshold_pct
    )


# ---------------------------------------------------------------- learned models

def rate_forecast_model(spark: SparkSession, source_dir: str, horizon: int = 5) -> DataFrame:
    """Pooled autoregressive forecast of each series' next ``horizon`` observations."""
    store = TableStore.from_session(spark)
    silver = store.write(clean_rates(spark, source_dir), "model_input_rates")
    return models.forecast(silver, horizon)


def rate_anomaly_model(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore.from_session(spark)
    return models.anomaly_scores(store.write(clean_rates(spark, source_dir), "model_input_rates"))


def currency_clustering(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    store = TableStore.from_session(spark)
    cons = store.write(consensus_rates(spark, source_dir), "model_input_consensus")
    return models.cluster_currencies(cons, k)
