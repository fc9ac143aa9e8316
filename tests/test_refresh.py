"""The full refresh, the incremental merge and the partitioned export."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxlake.operators import series
from fxlake.plans import incremental, jobs, layers, refresh
from fxlake.sources import inputs
from fxlake.sources.store import TableStore

from conftest import data


def test_refresh_is_repeatable(spark, fresh_tables):
    first = {r.table_name: r.row_count for r in jobs.full_refresh(spark, data("sf0.01")).collect()}
    store = TableStore.from_session(spark)
    before = store.read(layers.ANALYSIS)
    second = {r.table_name: r.row_count for r in jobs.full_refresh(spark, data("sf0.01")).collect()}
    assert first == second and len(first) == 7
    after = store.read(layers.ANALYSIS)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_refresh_without_usable_replies_replaces_nothing(spark, fresh_tables):
    store = TableStore.from_session(spark)
    jobs.full_refresh(spark, data("sf0.01"))
    versions = {name: store.versions(name) for name in refresh.WRITTEN}
    broken = inputs.responses(spark, data("sf0.01")).withColumn("status", F.lit(503))
    with pytest.raises(layers.NoUsableReplies):
        refresh.full_refresh(store, broken, inputs.feed(spark, data("sf0.01")), inputs.currencies(spark, data("sf0.01")))
    assert versions == {name: store.versions(name) for name in refresh.WRITTEN}


def test_merge_equals_full_build_and_is_idempotent(spark, fresh_tables):
    source = data("odd")
    full = jobs.silver_build(spark, source).checkpoint()
    report = jobs.silver_merge_revisions(spark, source, cutoff=dt.datetime(2024, 6, 1))
    assert set(r.action for r in report.select("action").distinct().collect()) <= {"insert", "update", "unchanged"}
    store = TableStore.from_session(spark)
    merged = store.read(layers.SILVER).select(*series.SILVER_COLUMNS)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    analysis = store.read(layers.ANALYSIS)
    want = jobs.analysis_rows(spark, source)
    assert analysis.exceptAll(want).count() == 0 and want.exceptAll(analysis).count() == 0
    increment = inputs.feed(spark, source).where(F.col("received_at") >= F.lit(dt.datetime(2024, 6, 1)))
    again = incremental.apply_increment(store, increment, inputs.currencies(spark, source))
    assert again.where(F.col("action") != "unchanged").count() == 0


def test_merge_reports_each_change(spark, fresh_tables):
    currencies = inputs.currencies(spark, data("sf0.001"))
    store = TableStore.from_session(spark)
    day = dt.datetime(2025, 1, 3)
    # Invented messages: a first rate for two days, then a revision, an outdated copy and a new day.
    message = lambda id, date, rate, seq: (id, 1, "EUR", "USD", date, rate, seq, day + dt.timedelta(hours=id))
    old = [message(1, "2025-01-02", "1.02", 5), message(2, "2025-01-03", "1.03", 5)]
    new = [message(3, "2025-01-02", "1.5", 6), message(4, "2025-01-03", "9", 4), message(5, "2025-01-06", "1.06", 1)]
    layers.build_silver(store, spark.createDataFrame(old, inputs.FEED_SCHEMA), currencies)
    report = incremental.apply_increment(store, spark.createDataFrame(new, inputs.FEED_SCHEMA), currencies)
    assert {(r.date.day, r.action, r.old_rate, r.new_rate) for r in report.collect()} == {
        (2, "update", 1.02, 1.5), (3, "unchanged", 1.03, 1.03), (6, "insert", None, 1.06),
    }


def test_export_reads_back_exactly(spark, fresh_tables, tmp_path):
    target = str(tmp_path / "exports")
    parts = jobs.export_gold_folders(spark, data("sf0.001"), target)
    again = jobs.export_gold_folders(spark, data("sf0.001"), target)
    back = spark.read.parquet(target).select(*series.ANALYSIS_COLUMNS)
    want = jobs.analysis_rows(spark, data("sf0.001"))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert parts.agg(F.sum("row_count")).first()[0] == want.count() == again.agg(F.sum("row_count")).first()[0]


def test_alerts_are_delivered_once(spark, fresh_tables):
    from fxlake.plans import notifications

    jobs.large_move_alerts(spark, data("sf0.001"))
    jobs.large_move_alerts(spark, data("sf0.001"))
    store = TableStore.from_session(spark)
    sent = notifications.delivered(store, "alert_outbox")
    assert sent.count() == sent.dropDuplicates(list(notifications.ALERT_KEY)).count() > 0


def test_version_merge_equals_full_history(spark):
    from fxlake.operators import cleaning, feed_audits

    source = data("odd")
    checked = cleaning.validate_feed(inputs.feed(spark, source), inputs.currencies(spark, source))
    valid = cleaning.valid_rows(checked).dropDuplicates(["msg_id"])
    cut = F.lit(dt.datetime(2024, 6, 1))
    before = feed_audits.version_history(valid.where(F.col("received_at") < cut), keep_seq=True)
    # Checkpoints cut the shared lineage, so both sides compare as independent tables.
    merged = feed_audits.merge_versions(before, valid.where(F.col("received_at") >= cut)).checkpoint()
    full = feed_audits.version_history(valid, keep_seq=True).checkpoint()
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    again = feed_audits.merge_versions(merged, valid.where(F.col("received_at") >= cut)).checkpoint()
    assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0


def test_silver_build_writes_its_audits(spark, fresh_tables):
    silver = jobs.silver_build(spark, data("odd"))
    audits = {(r.check, r.item): r.value for r in TableStore.from_session(spark).read(layers.SILVER_AUDIT).collect()}
    n = silver.count()
    assert audits[("duplicates", "total_rows")] == audits[("duplicates", "unique_rows")] == n
    assert audits[("duplicates", "duplicate_rows")] == 0
    assert all(audits[("null_count", c)] == 0 for c in silver.columns)


def test_an_interrupted_export_is_put_back(spark, tmp_path):
    target = tmp_path / "exports"
    rows = spark.createDataFrame([("EUR", dt.date(2025, 1, 2), 1.5)], "base string, date date, rate double")
    refresh.export_gold(str(target), spark, rows)
    # The state that a run leaves when it stops between its two renames.
    target.rename(tmp_path / "exports-replaced-1")
    broken = rows.withColumn("rate", F.raise_error(F.lit("stopped")).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        refresh.export_gold(str(target), spark, broken)
    assert [r.rate for r in spark.read.parquet(str(target)).collect()] == [1.5]


def test_an_increment_is_read_once(spark, fresh_tables):
    seen = spark.sparkContext.accumulator(0)

    def count(rate):
        seen.add(1)
        return rate

    at, currencies = dt.datetime(2025, 1, 9), inputs.currencies(spark, data("sf0.001"))
    # Made-up messages: a first rate, then its revision and a rate of another day.
    rows = [(i, 1, "EUR", "USD", day, rate, i, at) for i, day, rate in [(1, "2025-01-06", "1.5"), (2, "2025-01-06", "2.5"), (3, "2025-01-07", "3.5")]]
    store = TableStore.from_session(spark)
    layers.build_analysis(store, layers.build_silver(store, spark.createDataFrame(rows[:1], inputs.FEED_SCHEMA), currencies, audit=False))
    later = spark.createDataFrame(rows[1:], inputs.FEED_SCHEMA).withColumn("rate", F.udf(count, "string").asNondeterministic()("rate"))
    assert {r.action for r in incremental.apply_increment(store, later, currencies).collect()} == {"update", "insert"}
    assert seen.value == 2
    assert sorted(r.rate for r in store.read(layers.SILVER).collect()) == [2.5, 3.5]
