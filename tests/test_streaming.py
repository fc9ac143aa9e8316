"""Streaming jobs over a feed split into several files, read one file per
micro-batch, with a stop and restart in the middle."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from fxlake.operators import analytics, series
from fxlake.plans import jobs
from fxlake.sources import inputs
from fxlake.sources.store import TableStore
from fxlake.streaming import feed as streams

from conftest import data


@pytest.fixture(scope="module")
def split_feed(spark):
    """The odd feed in stored order as a folder of five files, and one with only the first two."""
    import pyarrow.parquet as pq

    root = tempfile.mkdtemp(prefix="fxlake-stream-test-")
    table = pq.read_table(inputs.table_path(data("odd"), "fx_observations"))
    full, first = os.path.join(root, "full"), os.path.join(root, "first")
    for folder in (full, first):
        os.makedirs(inputs.table_path(folder, "fx_observations"))
    step = -(-table.num_rows // 5)
    for p in range(5):
        part = table.slice(p * step, step)
        for folder in (full, first)[: 1 + (p < 2)]:
            pq.write_table(part, os.path.join(inputs.table_path(folder, "fx_observations"), f"part-{p + 1}.parquet"))
    return full, first


def add_missing(full: str, partial: str) -> None:
    source, target = (inputs.table_path(folder, "fx_observations") for folder in (full, partial))
    os.makedirs(target, exist_ok=True)
    for name in sorted(set(os.listdir(source)) - set(os.listdir(target))):
        shutil.copy(os.path.join(source, name), target)


def batch_silver(spark):
    return jobs.clean_rates(spark, data("odd")).select("provider_id", "base", "quote", "date", "rate")


def test_upsert_over_many_batches_equals_batch_silver(spark, fresh_tables, split_feed):
    full, _ = split_feed
    store = TableStore.from_session(spark)
    cur = inputs.currencies(spark, data("odd"))
    streamed = streams.silver_upsert(spark, full, cur, store, max_files=1, table="s", compact_every=2)
    assert streamed.count() > 0
    got = streamed.select("provider_id", "base", "quote", "date", "rate")
    assert got.exceptAll(batch_silver(spark)).count() == 0
    assert batch_silver(spark).exceptAll(got).count() == 0


def test_restart_neither_loses_nor_repeats(spark, fresh_tables, split_feed):
    full, first = split_feed
    store = TableStore.from_session(spark)
    cur = inputs.currencies(spark, data("odd"))
    streams.hourly_arrivals(spark, first, cur, store, table="h", max_files=1)
    # Restart on the same checkpoint with all files present: only new files are read.
    table = streams.scoped("h", first)
    add_missing(full, first)
    restarted = streams.hourly_arrivals(spark, first, cur, store, table="h", max_files=1)
    once = streams.hourly_arrivals(spark, data("odd"), cur, store, table="h_once")
    messages = inputs.read_stored(spark, data("odd"), "fx_observations").select("msg_id").distinct().count()
    assert once.agg(F.sum("messages")).first()[0] == messages
    assert store.exists(table)
    assert restarted.exceptAll(once).count() == 0 and once.exceptAll(restarted).count() == 0


def test_alerts_follow_revisions(spark, fresh_tables, split_feed):
    full, _ = split_feed
    store = TableStore.from_session(spark)
    cur = inputs.currencies(spark, data("odd"))
    standing = streams.large_move_alerts(spark, full, cur, store, table="a", max_files=1)
    expected = analytics.large_moves(series.with_changes(jobs.clean_rates(spark, data("odd")))).select(*streams.ALERT_COLUMNS)
    assert standing.exceptAll(expected).count() == 0 and expected.exceptAll(standing).count() == 0
    events = streams.alert_events(store, full, table="a")
    raised = events.where(F.col("event") == "raised").drop("event", "batch_id")
    withdrawn = events.where(F.col("event") == "withdrawn").drop("event", "batch_id")
    assert raised.exceptAll(withdrawn).exceptAll(standing).count() == 0
    assert raised.groupBy(*streams.ALERT_COLUMNS).count().where("count > 1").count() <= withdrawn.count()


def test_latest_rates_state_matches_batch(spark, fresh_tables, split_feed):
    full, _ = split_feed
    store = TableStore.from_session(spark)
    got = streams.latest_rates(spark, full, inputs.currencies(spark, data("odd")), store, table="l", max_files=2)
    want = series.latest(jobs.analysis_rows(spark, data("odd"))).select("provider_id", "base", "quote", "date", "rate")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_log_and_compaction_survive_a_restart(spark, fresh_tables, split_feed):
    full, first = split_feed
    store = TableStore.from_session(spark)
    cur = inputs.currencies(spark, data("odd"))
    partial = tempfile.mkdtemp(prefix="fxlake-stream-part-")
    for name in ("part-1.parquet", "part-2.parquet"):
        os.makedirs(inputs.table_path(partial, "fx_observations"), exist_ok=True)
        shutil.copy(os.path.join(inputs.table_path(full, "fx_observations"), name), inputs.table_path(partial, "fx_observations"))
    streams.silver_upsert(spark, partial, cur, store, max_files=1, table="r", compact_every=3)
    add_missing(full, partial)
    got = streams.silver_upsert(spark, partial, cur, store, max_files=1, table="r", compact_every=3)
    got = got.select("provider_id", "base", "quote", "date", "rate")
    assert got.exceptAll(batch_silver(spark)).count() == 0 and batch_silver(spark).exceptAll(got).count() == 0


def test_missing_feed_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.feed_stream(spark, str(tmp_path))


def test_alerts_of_a_batch_are_computed_once(spark, split_feed, fresh_tables, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def count(rate):
        seen.add(1)
        return rate

    counted, find = F.udf(count, "double").asNondeterministic(), analytics.large_moves
    monkeypatch.setattr(analytics, "large_moves", lambda rows, limit: find(rows, limit).withColumn("rate", counted("rate")))
    alerts = streams.large_move_alerts(spark, split_feed[0], inputs.currencies(spark, data("odd")), TableStore.from_session(spark))
    assert 0 < alerts.count() == seen.value
