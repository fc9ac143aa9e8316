"""Delivery of alerts to a notification outbox, each alert exactly once.

The outbox is an append-only table; an alert is identified by its series,
date and direction, and is appended only when no earlier delivery holds it.
A delivery is keyed by the content of what it adds, so repeating a delivery
after a crash adds nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.sources.store import TableStore

ALERT_KEY = ("provider_id", "base", "quote", "date", "direction")
OUTBOX_SCHEMA = (
    "provider_id BIGINT, base STRING, quote STRING, date DATE, rate DOUBLE, previous_rate DOUBLE, "
    "daily_change_pct DOUBLE, direction STRING, event STRING"
)


def delivered(store: TableStore, outbox: str) -> DataFrame:
    return store.read_appended(outbox, OUTBOX_SCHEMA)


def deliver_new(store: TableStore, alerts: DataFrame, outbox: str, event: str = "raised") -> DataFrame:
    """Append alerts absent from the outbox; return what was appended."""
    sent = delivered(store, outbox).where(F.col("event") == event).select(*ALERT_KEY)
    fresh = alerts.join(sent, list(ALERT_KEY), "left_anti").withColumn("event", F.lit(event))
    fresh = fresh.select(*[c.split()[0] for c in OUTBOX_SCHEMA.split(", ")])
    digest = fresh.select(F.sha2(F.concat_ws("|", *[F.col(c).cast("string") for c in ALERT_KEY]), 256).alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.conv(F.substring("h", 1, 12), 16, 10).cast("decimal(20,0)")).alias("s")
    ).first()
    if digest["n"] == 0:
        return fresh.limit(0)
    key = hashlib.sha256(f"{event}:{digest['n']}:{digest['s']}".encode()).hexdigest()[:24]
    store.append(fresh, outbox, key)
    return fresh


def deliver_once(store: TableStore, alerts: DataFrame, outbox: str, key: tuple[str, ...]) -> DataFrame:
    """Append the stored ``alerts`` whose ``key`` the outbox doesn't hold yet; return the outbox rows added."""
    schema = ", ".join(f"{name} {kind}" for name, kind in alerts.dtypes)
    fresh = alerts.join(store.read_appended(outbox, schema).select(*key), list(key), "left_anti").select(*alerts.columns)
    digest = fresh.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*key)).alias("h")).first()
    if not digest["n"]:
        return fresh.limit(0)
    batch = hashlib.sha256(f"{digest['n']}:{digest['h']}".encode()).hexdigest()[:24]
    store.append(fresh, outbox, batch)
    return store.read_appended(outbox, schema).join(fresh.select(*key), list(key), "left_semi")
