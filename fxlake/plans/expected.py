"""Reference SQL for the jobs, used as an independent check of their results.

Each ``.sql`` file beside this module states in plain DuckDB SQL what one
piece computes, over the input tables registered as views under their own
names. Shared layers are written once and prefixed as common table
expressions: ``clean_rates.sql`` defines ``silver`` and ``analysis.sql``
defines ``analysis`` from it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"

# Layer definitions in dependency order; a query's SQL may use any of them.
_LAYERS = ("checked", "silver", "analysis", "latest", "consensus", "legs", "unique_valid", "converted_requests",
           "answered_requests", "answered_records")

# Query name -> file computing it.
_QUERIES = {
    "silver_build": "silver_rows",
    "gold_analysis_build": "analysis_rows",
    "gold_summary_build": "summary_rows",
    "gold_latest_build": "latest_rows",
    "gold_movers_build": "movers_rows",
    "feed_quarantine": "quarantined_messages",
    "dedupe_business_key": "raw_key_winners",
    "distinct_business_keys": "raw_keys",
    "null_profile": "raw_null_counts",
    "duplicate_audit": "raw_duplicates",
    "rate_validity": "rate_verdicts",
    "parse_observation_dates": "parsed_dates",
    "unknown_currency_audit": "unknown_codes",
    "table_row_counts": "input_counts",
    "date_coverage": "clean_date_range",
    "rows_per_currency": "clean_rows_per_quote",
    "rows_per_date": "clean_rows_per_date",
    "recent_date_counts": "newest_date_counts",
    "currency_count_balance": "series_balance",
    "panel_completeness": "panel_check",
    "report_rate_trend": "trend_report",
    "report_daily_movement": "movement_report",
    "report_latest_by_rate": "latest_by_rate_report",
    "report_daily_movers": "daily_movers_report",
    "report_7d_movers": "weekly_movers_report",
    "report_summary": "summary_report",
    "report_latest_date": "latest_date_card",
    "report_total_records": "total_records_card",
    "report_currency_count": "currency_count_card",
    "gold_slice": "analysis_rows",
    "provider_consensus_rates": "consensus_rows",
    "provider_outliers": "outlier_rows",
    "provider_priority_rates": "priority_picks",
    "provider_agreement": "provider_agreement_shares",
    "cross_rates": "cross_rate_rows",
    "rebase_rates": "usd_rebased",
    "inverse_rate_consistency": "inverse_pairs",
    "triangular_arbitrage_check": "triangles",
    "rate_panel_pivot": "euro_panel",
    "monthly_average_rates": "monthly_consensus",
    "pairwise_change_correlation": "change_correlations",
    "convert_amounts_asof": "converted_rows",
    "daily_conversion_totals": "conversion_day_totals",
    "monthly_ohlc": "monthly_bars",
    "year_to_date_change": "yearly_change",
    "max_drawdown": "drawdowns",
    "rolling_volatility": "volatility_rows",
    "moving_averages": "moving_average_rows",
    "top_daily_moves": "top_moves_rows",
    "zscore_anomalies": "zscore_rows",
    "change_7_calendar_days": "calendar_week_change",
    "rate_forecast_trend": "trend_fits",
    "late_arrival_audit": "provider_delays",
    "revision_audit": "revised_keys",
    "rate_version_history": "rate_versions",
    "provider_scorecard": "provider_cards",
    "series_gap_audit": "missing_weekdays",
    "stale_series": "stale",
    "holiday_fixings_audit": "holiday_rows",
    "decode_rate_payloads": "decoded_records",
    "response_status_audit": "reply_audit",
    "bronze_load": "bronze_rows",
    "snapshot_load": "snapshot_rows",
    "api_feed_reconcile": "api_vs_feed",
    "large_move_alerts": "move_alerts",
    "stream_silver_upsert": "streamed_silver",
    "stream_latest_rates": "streamed_latest",
    "stream_large_move_alerts": "move_alerts",
    "stream_hourly_arrivals": "hourly_arrivals",
    "export_gold_folders": "export_partitions",
    "source_latest_rates": "latest_api_records",
    "refresh_from_api": "api_analysis_rows",
    "silver_backfill_from_api": "completed_silver",
    "account_revaluation": "valued_positions",
    "account_value_at_risk": "risk_of_positions",
    "realised_gains": "gains_of_matched_units",
    "conversion_true_up": "corrected_conversions",
    "currency_strength_index": "strength_rows",
    "withdraw_suspended_providers": "withdrawn_rates",
    "quality_failure_alerts": "failed_deliveries",
}

# Queries whose row order is part of the result.
ORDERED = frozenset({
    "gold_movers_build", "rows_per_currency", "recent_date_counts", "report_rate_trend", "report_daily_movement",
    "report_latest_by_rate", "report_daily_movers", "report_7d_movers", "report_summary",
})


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def layer_prefix() -> str:
    return "WITH " + ",\n".join(f"{layer} AS (\n{_text(layer)}\n)" for layer in _LAYERS)


def expected_sql_for(query: str) -> str:
    text = _text(_QUERIES[query])
    if text[:4].upper() == "WITH":
        return f"{layer_prefix()},\n{text[4:].lstrip()}"
    return f"{layer_prefix()}\n{text}"


def all_expected_sql() -> dict[str, str]:
    return {q: expected_sql_for(q) for q in _QUERIES}
