"""Physical plan shape: shuffles, pushdown, pruning and top-1 limits."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from fxlake.operators import cleaning, feed_audits, quality, series
from fxlake.plans import jobs, layers
from fxlake.sources import inputs
from fxlake.sources.store import TableStore

from conftest import data


def plan(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_analysis_from_stored_silver_shuffles_once(spark, fresh_tables):
    silver = jobs.silver_build(spark, data("sf0.001"))
    text = plan(series.with_changes(silver))
    assert text.count("Arguments: hashpartitioning(") == 1
    assert text.count("\n(") and text.count("Window (") == 1


def test_latest_limits_each_group_before_the_shuffle(spark):
    analysis = spark.range(30).select(
        (F.col("id") % 3).alias("provider_id"), F.concat(F.lit("B"), (F.col("id") % 2).cast("string")).alias("base"),
        F.lit("USD").alias("quote"),
        F.date_add(F.lit("2025-01-01").cast("date"), F.col("id").cast("int")).alias("date"),
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(series.latest(analysis))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


def test_slicers_reach_the_scan(spark, fresh_tables):
    store = TableStore.from_session(spark)
    analysis = store.write(jobs.analysis_rows(spark, data("sf0.001")), "sliced_source")
    sliced = series.slice_rows(analysis, start="2020-01-01", end="2020-12-31", quotes=["USD"])
    text = plan(sliced)
    assert "GreaterThanOrEqual(date,2020-01-01)" in text and "LessThanOrEqual(date,2020-12-31)" in text
    assert "EqualTo(quote,USD)" in text


def test_feed_scan_reads_only_needed_columns(spark):
    feed = inputs.feed(spark, data("sf0.001"))
    text = plan(cleaning.distinct_keys(feed))
    assert "ReadSchema: struct<provider_id:bigint,base:string,quote:string,date:string>" in text


def test_currency_master_is_broadcast_after_a_size_check(spark):
    checked = cleaning.validate_feed(inputs.feed(spark, data("sf0.001")), inputs.currencies(spark, data("sf0.001")))
    assert "BroadcastHashJoin" in plan(checked)


def test_winner_selection_aggregates_before_the_shuffle(spark):
    valid = cleaning.valid_rows(cleaning.validate_feed(inputs.feed(spark, data("sf0.001")), inputs.currencies(spark, data("sf0.001"))))
    text = plan(cleaning.pick_winners(valid))
    assert "partial_max" in text


def key_shuffles(df, *key: str) -> int:
    """How many shuffles of the plan deal rows out by exactly ``key``; reused ones don't count."""
    columns = r",\s*".join(rf"{c}#\d+L?" for c in key)
    return len(re.findall(rf"Arguments: hashpartitioning\({columns}, \d+\)", plan(df)))


def aggregates_before_first_shuffle(df) -> bool:
    """Whether the plan groups rows before it deals them out by key."""
    nodes = re.findall(r"^\(\d+\) (\w+)", plan(df), re.M)
    return any("Aggregate" in n for n in nodes[:nodes.index("Exchange")])


FEED_ROWS = "msg_id BIGINT, provider_id BIGINT, base STRING, quote STRING, date STRING, rate STRING, seq BIGINT, received_at TIMESTAMP"


def test_panel_check_reads_rates_that_are_not_merged_into_few_partitions(spark):
    rates = jobs.clean_rates(spark, data("sf0.001"))
    assert rates.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_anomaly_model_validates_the_feed_once(spark, fresh_tables):
    assert "fx_observations" not in plan(jobs.rate_anomaly_model(spark, data("sf0.001")))


def test_merging_versions_shuffles_the_history_once(spark):
    valid = spark.createDataFrame([], "provider_id BIGINT, base STRING, quote STRING, date DATE, rate DOUBLE, msg_id BIGINT, seq BIGINT, received_at TIMESTAMP")
    merged = feed_audits.merge_versions(feed_audits.version_history(valid, keep_seq=True), valid)
    assert "Join" not in plan(merged)


def test_duplicate_audit_holds_no_keys_before_the_shuffle(spark):
    feed = spark.createDataFrame([], FEED_ROWS)
    assert not aggregates_before_first_shuffle(quality.duplicate_audit(feed, ("provider_id", "base", "quote", "date")))


def test_delivery_checks_hold_no_keys_before_the_shuffle(spark):
    assert not aggregates_before_first_shuffle(feed_audits.delivery_failures(spark.createDataFrame([], FEED_ROWS)))


def test_top_moves_shuffle_once_by_series(spark):
    moves = jobs.top_daily_moves(spark, data("sf0.001"))
    assert key_shuffles(moves, "provider_id", "base", "quote") == 1
    assert key_shuffles(moves, "provider_id", "base", "quote", "date") == 0


def test_partitions_by_series_keep_their_size_as_the_feed_grows(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_PARTITION", 100)
    feed_rows = inputs.feed(spark, data("sf0.001")).count()
    moves = plan(jobs.top_daily_moves(spark, data("sf0.001")))
    partitions = {int(n) for n in re.findall(r"hashpartitioning\(provider_id#\d+L, base#\d+, quote#\d+, (\d+)\)", moves)}
    assert partitions == {-(-feed_rows // 100)}


class PlanRecorder(TableStore):
    """A store that keeps the plan of every table written."""

    def write(self, df, name, *args, **kwargs):
        self.__dict__.setdefault("plans", {})[name] = df
        return super().write(df, name, *args, **kwargs)


def test_stored_clean_rates_are_sorted_only_after_one_shuffle_by_series(spark, fresh_tables):
    store = PlanRecorder.from_session(spark)
    feed, currencies = inputs.feed(spark, data("sf0.001")), inputs.currencies(spark, data("sf0.001"))
    layers.build_silver(store, feed, currencies, audit=False)
    assert key_shuffles(store.plans[layers.SILVER], "provider_id", "base", "quote") == 1
    assert key_shuffles(store.plans[layers.SILVER], "provider_id", "base", "quote", "date") == 0


def test_analysis_partitions_keep_their_size_as_rates_grow(spark, fresh_tables, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_PARTITION", 2)
    store = PlanRecorder.from_session(spark)
    silver = spark.range(40).selectExpr("id % 4 provider_id", "concat('B', id % 2) base", "date_add(DATE'2025-01-01', int(id)) date", "concat('Q', id % 4) quote", "1D + id rate", "current_timestamp() extracted_at")
    layers.build_analysis(store, silver)
    assert re.findall(r"hashpartitioning\(provider_id#\d+L, base#\d+, quote#\d+, (\d+)\)", plan(store.plans[layers.ANALYSIS])) == ["20"]
