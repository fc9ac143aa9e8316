"""Dashboard reports as Spark SQL over the Gold tables.

Each report reads temporary views named after the Gold tables
(``gold_currency_analysis``, ``gold_currency_summary``,
``gold_latest_exchange_rates``). Descending sorts break ties by series so the
order is total and repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ANALYSIS_VIEW = "gold_currency_analysis"
SUMMARY_VIEW = "gold_currency_summary"
LATEST_VIEW = "gold_latest_exchange_rates"
MOVERS_VIEW = "gold_daily_movers"

RATE_TREND = """
SELECT date, provider_id, base, quote, rate, daily_change_pct, change_7d_pct
FROM gold_currency_analysis
ORDER BY date, base, quote, provider_id
"""

DAILY_MOVEMENT = """
SELECT date, provider_id, base, quote, daily_change_pct
FROM gold_currency_analysis
WHERE daily_change_pct IS NOT NULL
ORDER BY date, base, quote, provider_id
"""

LATEST_BY_RATE = """
SELECT provider_id, base, quote, rate
FROM gold_latest_exchange_rates
ORDER BY rate DESC, base, quote, provider_id
"""

DAILY_MOVERS = """
SELECT provider_id, base, quote, daily_change_pct
FROM gold_latest_exchange_rates
WHERE daily_change_pct IS NOT NULL
ORDER BY daily_change_pct DESC, base, quote, provider_id
"""

SEVEN_DAY_MOVERS = """
SELECT provider_id, base, quote, change_7d_pct
FROM gold_latest_exchange_rates
WHERE change_7d_pct IS NOT NULL
ORDER BY change_7d_pct DESC, base, quote, provider_id
"""

SUMMARY = """
SELECT provider_id, base, quote, average_rate, minimum_rate, maximum_rate,
       average_daily_change_pct, average_7d_change_pct
FROM gold_currency_summary
ORDER BY base, quote, provider_id
"""

LATEST_DATE = "SELECT max(date) AS latest_data_date FROM gold_currency_analysis"

TOTAL_RECORDS = "SELECT count(*) AS total_records FROM gold_currency_analysis"

CURRENCY_COUNT = "SELECT count(DISTINCT quote) AS number_of_currencies FROM gold_currency_analysis"

REPORTS = {
    "rate_trend": RATE_TREND,
    "daily_movement": DAILY_MOVEMENT,
    "latest_by_rate": LATEST_BY_RATE,
    "daily_movers": DAILY_MOVERS,
    "7d_movers": SEVEN_DAY_MOVERS,
    "summary": SUMMARY,
    "latest_date": LATEST_DATE,
    "total_records": TOTAL_RECORDS,
    "currency_count": CURRENCY_COUNT,
}


def register_gold(spark: SparkSession, analysis=None, summary=None, latest=None, movers=None) -> None:
    """Expose Gold DataFrames under their table names for the report SQL."""
    for view, df in ((ANALYSIS_VIEW, analysis), (SUMMARY_VIEW, summary), (LATEST_VIEW, latest), (MOVERS_VIEW, movers)):
        if df is not None:
            df.createOrReplaceTempView(view)


def report(spark: SparkSession, name: str) -> DataFrame:
    """Run one named dashboard report over the registered Gold views."""
    return spark.sql(REPORTS[name])
