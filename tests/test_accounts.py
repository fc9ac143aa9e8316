"""Account positions, their risk, and notifications of failed deliveries, on small invented tables."""

from __future__ import annotations

import datetime as dt

import pytest

from fxlake.operators import consensus, feed_audits
from fxlake.plans import notifications
from fxlake.sources.inputs import CURRENCIES_SCHEMA, FEED_SCHEMA
from fxlake.sources.store import TableStore

DAYS = [dt.date(2025, 1, d) for d in (1, 2, 3, 6)]
RATES = {"USD": [1.0, 1.25, 1.0, 2.0], "JPY": [None, 100.0, 200.0, 100.0]}
T = dt.datetime(2025, 1, 10, 8)


@pytest.fixture(scope="module")
def rates(spark):
    rows = [("EUR", ccy, day, 1, rate, rate, rate) for ccy, series in RATES.items() for day, rate in zip(DAYS, series) if rate]
    return spark.createDataFrame(rows, "base string, quote string, date date, providers long, consensus_rate double, min_rate double, max_rate double")


@pytest.fixture(scope="module")
def currencies(spark):
    return spark.createDataFrame([("EUR", 2, "x", DAYS[0], None), ("USD", 2, "x", DAYS[0], None), ("JPY", 0, "x", DAYS[0], None)], CURRENCIES_SCHEMA)


def test_failed_deliveries_are_sent_once(spark, fresh_tables):
    feed = [(i, 1, "EUR", "USD", "2025-01-09", "1.5" if i else None, i, T) for i in range(3)] + [(9, 1, "EUR", "USD", "2025-1-9", "x", 9, T)]
    store = TableStore.from_session(spark)
    alerts = store.write(feed_audits.delivery_failures(spark.createDataFrame(feed, FEED_SCHEMA), 0.25), "failures")
    assert {r.check_name: (r.row_count, r.failed_rows) for r in alerts.collect()} == {"duplicates": (4, 2)}
    key = ("load_date", "check_name")
    assert notifications.deliver_once(store, alerts, "outbox", key).count() == 1
    assert notifications.deliver_once(store, alerts, "outbox", key).count() == 0
