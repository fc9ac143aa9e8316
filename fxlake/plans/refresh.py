"""The scheduled daily refresh and the Gold exports.

``full_refresh`` rebuilds every layer from the raw inputs in dependency
order, raw layer first, and reports the row count of each written table.
Every table is replaced atomically through the table store, so a failure
leaves each table at its last complete version, and a rerun with the same
inputs gives the same rows. Replies are audited before anything is replaced:
when no API reply is usable the refresh stops without touching any table.
"""

from __future__ import annotations

import time
import uuid

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators import quality, series
from fxlake.plans import layers
from fxlake.sources import api, jdbc, payloads
from fxlake.sources.store import TableStore

log = logging.getLogger(__name__)

# Database table name of each Gold table when published.
PUBLISHED_NAMES = {
    layers.ANALYSIS: "gold_currency_analysis",
    layers.SUMMARY: "gold_currency_summary",
    layers.LATEST: "gold_latest_exchange_rates",
    layers.MOVERS: "gold_daily_movers",
}
WRITTEN = (
    layers.SNAPSHOT, layers.BRONZE, layers.SILVER, layers.ANALYSIS, layers.SUMMARY, layers.LATEST, layers.MOVERS,
)


def full_refresh(
    store: TableStore,
    responses: DataFrame,
    feed: DataFrame,
    currencies: DataFrame,
    run_at=None,
    connection: jdbc.Connection | None = None,
) -> DataFrame:
    """Rebuild the seven tables, audit them, optionally publish Gold, and report row counts."""
    spark = feed.sparkSession
    audit = payloads.response_audit(responses).groupBy("ok").count().collect()
    usable = {row["ok"]: row["count"] for row in audit}.get(True, 0)
    if usable == 0:
        raise layers.NoUsableReplies("no usable API reply; no table was replaced")

    if run_at is None:
        run_at = feed.select(F.max("received_at")).first()[0]

    snapshot = layers.build_snapshot(store, responses, currencies, run_at)
    # Without a usable latest-rates reply an earlier snapshot stays stored, and its rows count.
    written = {layers.SNAPSHOT: store.read(layers.SNAPSHOT) if store.exists(layers.SNAPSHOT) else snapshot}
    written[layers.BRONZE] = layers.build_bronze(store, responses)
    silver = written[layers.SILVER] = layers.build_silver(store, feed, currencies, run_at)
    analysis = written[layers.ANALYSIS] = layers.build_analysis(store, silver)
    written[layers.SUMMARY] = layers.build_summary(store, analysis)
    latest = written[layers.LATEST] = layers.build_latest(store, analysis)
    written[layers.MOVERS] = layers.build_movers(store, latest)

    validity = quality.rate_validity(spark, feed).collect()
    balance = quality.count_balance(silver).first()
    log.info("refresh audits: rate validity %s; series balance %s",
             {r["verdict"]: r["row_count"] for r in validity}, balance.asDict())

    if connection is not None:
        gold = {PUBLISHED_NAMES[name]: store.read(name) for name in PUBLISHED_NAMES}
        jdbc.publish_tables(spark, connection, gold)
        mismatched = jdbc.reconcile(spark, connection, gold).where(~F.col("matches")).count()
        if mismatched:
            raise RuntimeError(f"{mismatched} published tables do not match their source row counts")

    counts = [
        written[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name in WRITTEN
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def refresh_from_api(store: TableStore, requests: DataFrame, answers: api.Answers, currencies: DataFrame, run_at=None) -> DataFrame:
    """The daily job from the API to the Gold tables; returns the stored analysis rows.

    All requests are answered and the replies stored first. Without a usable
    one the run stops before any table is replaced. Overlapping requests give
    each business key once, from the latest request. Without ``run_at`` the
    run is stamped with the newest request time.
    """
    responses = api.store_replies(store, requests, answers)
    if payloads.response_audit(responses).where("ok").isEmpty():
        raise layers.NoUsableReplies("no usable API reply; no table was replaced")
    run_at = run_at or requests.agg(F.max("requested_at")).first()[0]
    layers.build_snapshot(store, responses, currencies, run_at)
    layers.build_bronze(store, responses)
    rates = payloads.api_rates(responses, currencies)
    silver = store.write(rates.select("provider_id", "base", "date", "quote", F.col("api_rate").alias("rate"), layers.run_at_column(run_at).alias("extracted_at")), layers.SILVER)
    layers.audit_silver(store, silver)
    analysis = layers.build_analysis(store, silver)
    layers.build_summary(store, analysis)
    layers.build_movers(store, layers.build_latest(store, analysis))
    return analysis


def export_gold(target: str, spark: SparkSession, analysis: DataFrame) -> DataFrame:
    """Write analysis rows to the Parquet folder ``target``, partitioned by base and year; report each partition.

    The rows are written beside the target and take its place once complete,
    so any Parquet reader finds exactly the latest export there. The export
    before it is kept beside the target under a name that ends in its time of
    replacement. If an earlier run stopped between moving that aside and
    putting its own in place, it is moved back first.
    """
    target = target.rstrip("/")
    fresh = f"{target}-new-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark._jsc.hadoopConfiguration())
    aside = sorted(status.getPath().toString() for status in fs.globStatus(path(f"{target}-replaced-*")) or [])
    if aside and not fs.exists(path(target)):
        fs.rename(path(aside[-1]), path(target))
    rows = analysis.withColumn("year", F.year("date"))
    rows.write.partitionBy("base", "year").parquet(fresh)
    if fs.exists(path(target)) and not fs.rename(path(target), path(f"{target}-replaced-{time.time_ns()}")):
        raise OSError(f"the earlier export at {target} can't be moved aside")
    if not fs.rename(path(fresh), path(target)):
        raise OSError(f"{fresh} can't take the place of {target}")
    return rows.groupBy("base", "year").agg(F.count(F.lit(1)).alias("row_count"))
