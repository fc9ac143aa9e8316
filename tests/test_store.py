"""Versioned tables: replacement is atomic and append batches are idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fxlake.sources.store import TableStore


def test_second_write_replaces_first(spark, fresh_tables):
    store = TableStore.from_session(spark)
    store.write(spark.range(3), "t")
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5
    assert len(store.versions("t")) == 2


def test_failed_write_leaves_previous_version_current(spark, fresh_tables):
    store = TableStore.from_session(spark)
    store.write(spark.range(3), "t")
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.write(failing, "t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]


def test_table_read_while_being_replaced(spark, fresh_tables):
    store = TableStore.from_session(spark)
    store.write(spark.range(4), "t")
    current = store.read("t")
    store.write(current.select((F.col("id") * 2).alias("id")), "t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 2, 4, 6]


def test_append_batches_once(spark, fresh_tables):
    store = TableStore.from_session(spark)
    assert store.append(spark.range(2), "box", "b1")
    assert not store.append(spark.range(2), "box", "b1")
    assert store.append(spark.range(3), "box", "b2")
    assert store.read_appended("box", "id bigint").count() == 5
