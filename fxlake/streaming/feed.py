"""Structured Streaming jobs over the provider feed.

The feed is read as a file stream with a fixed schema. Every job keeps a
checkpoint under the table store, so a restart neither loses nor repeats
input, and every table it maintains is replaced atomically per micro-batch
and tagged with the batch id: a batch that was already applied before a
crash is recognised and skipped when it is replayed.

- ``silver_upsert``: validates each micro-batch, appends its quarantined rows,
  and appends its winners to a log-structured Silver table (snapshot plus
  newer batches, read under the max-per-key winner rule and compacted every
  few batches); the rule is a maximum, so any batch order gives the batch
  result.
- ``latest_rates``: a stateful aggregation (state store) keeps, per series,
  the greatest (date, seq, received_at, msg_id); each batch's updated series
  replace their rows in a serving table.
- ``hourly_arrivals``: leaves out messages whose id was counted before, then
  adds each batch's hourly counts to a serving table.
- ``large_move_alerts``: maintains its own log-structured Silver, recomputes
  the analysis of the series a batch touches from the first touched date on,
  and emits raised and withdrawn alerts to an outbox, keeping the standing
  alerts in a table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import SERIES
from fxlake.operators import analytics, cleaning, series
from fxlake.sources.inputs import FEED_SCHEMA, spread_evenly, table_path
from fxlake.sources.store import TableStore

WINNER_SCHEMA = (
    "provider_id BIGINT, base STRING, quote STRING, date DATE, rate DOUBLE, "
    "msg_id BIGINT, seq BIGINT, received_at TIMESTAMP"
)
WINNER_COLUMNS = tuple(c.split()[0] for c in WINNER_SCHEMA.split(", "))
ALERT_COLUMNS = ("provider_id", "base", "quote", "date", "rate", "previous_rate", "daily_change_pct", "direction")
EVENT_SCHEMA = (
    "provider_id BIGINT, base STRING, quote STRING, date DATE, rate DOUBLE, previous_rate DOUBLE, "
    "daily_change_pct DOUBLE, direction STRING, event STRING, batch_id BIGINT"
)


def feed_stream(spark: SparkSession, source_dir: str, table: str = "fx_observations", max_files: int | None = None) -> DataFrame:
    """The stored feed as a stream with a fixed schema, whether it is one file or a folder of files.

    A file stream over a path that is missing would wait for it in silence, so
    a missing feed is an error.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, table))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(f"there is no feed at {path}")
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", path.getName()).parquet(source_dir)


def scoped(table: str, source_dir: str) -> str:
    """Name of a streaming job's table for one source folder, so sources never share state."""
    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:12]
    return f"{table}-{digest}"


def generation(store: TableStore, table: str) -> str:
    """Current checkpoint generation of a job.

    A checkpoint only makes sense with the table it fed: when the table is
    missing (never committed, or removed), a new generation starts and the
    stream is processed from the beginning. Batch ids restart with each
    generation, so batch tags carry the generation.
    """
    base = f"{store.root}/_stream_checkpoints/{table}"
    fs = store._fs(base)
    path = store._path(base)
    generations = sorted(st.getPath().getName() for st in fs.listStatus(path)) if fs.exists(path) else []
    if generations and store.exists(table):
        return generations[-1]
    return f"g{len(generations) + 1:04d}"


def checkpoint_dir(store: TableStore, table: str, gen: str) -> str:
    return f"{store.root}/_stream_checkpoints/{table}/{gen}"


def _consume(batch: DataFrame) -> None:
    """Run a batch's plan without output, so its state updates commit even when the batch is skipped."""
    batch.write.format("noop").mode("overwrite").save()


def _tag(gen: str, batch_id: int) -> str:
    return f"{gen}b{batch_id:012d}"


def _applied(store: TableStore, table: str, gen: str, batch_id: int) -> bool:
    tag = store.current_tag(table)
    return tag is not None and tag.startswith(gen) and tag >= _tag(gen, batch_id)


def _read_or_empty(store: TableStore, table: str, schema: str) -> DataFrame:
    return store.read(table) if store.exists(table) else store.spark.createDataFrame([], schema)


def run_available(query_builder) -> None:
    """Run a stream over everything available now and wait for it; errors propagate."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- Silver upsert

def silver_upsert(spark: SparkSession, source_dir: str, currencies: DataFrame, store: TableStore,
                  table: str = "stream_silver", max_files: int | None = None, compact_every: int = 16) -> DataFrame:
    """Stream the feed into an upserted Silver table; return the table after catching up.

    The winner rule is a maximum per key, so the table is kept as a compacted
    snapshot plus a log of later batches' winners: a micro-batch only appends
    its own winners (once per batch id), and reading applies the same maximum
    over the snapshot and the newer log batches. Every ``compact_every``
    batches the log is folded into a new snapshot, so a batch costs what its
    own rows cost and the table is rewritten only at compaction.
    """
    table = scoped(table, source_dir)
    gen = generation(store, table)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = spread_evenly(batch).persist()
        try:
            _upsert_batch(store, table, gen, batch, currencies, batch_id, compact_every)
        finally:
            batch.unpersist()

    run_available(
        feed_stream(spark, source_dir, max_files=max_files).writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir(store, table, gen))
    )
    return upserted_view(store, table)


def _upsert_batch(store: TableStore, table: str, gen: str, batch: DataFrame, currencies: DataFrame,
                  batch_id: int, compact_every: int) -> DataFrame:
    """Quarantine one batch's invalid rows and add its winners to the log-structured table.

    Every step is keyed by the batch id, so replaying a batch changes nothing.
    Returns the batch's valid rows.
    """
    checked = cleaning.validate_feed(batch, currencies)
    store.append(cleaning.quarantine(checked), f"{table}_quarantine", _tag(gen, batch_id))
    valid = cleaning.valid_rows(checked)
    winners = cleaning.pick_winners(valid).select(*WINNER_COLUMNS)
    if not store.exists(table):
        store.write(winners, table, tag=_tag(gen, batch_id))
    elif not _applied(store, table, gen, batch_id):
        log = f"{table}_log"
        store.append(winners, log, _tag(gen, batch_id))
        pending = [k for k in store.batch_keys(log) if k > (store.current_tag(table) or "")]
        if len(pending) >= compact_every:
            store.write(upserted_view(store, table), table, tag=pending[-1])
    return valid


def upserted_view(store: TableStore, table: str) -> DataFrame:
    """Current rows of a log-structured Silver table: the winner per key over snapshot and newer log."""
    if not store.exists(table):
        return store.spark.createDataFrame([], WINNER_SCHEMA)
    snapshot = store.read(table).select(*WINNER_COLUMNS)
    newer = store.read_appended(f"{table}_log", WINNER_SCHEMA, after=store.current_tag(table)).select(*WINNER_COLUMNS)
    return cleaning.pick_winners(snapshot.unionByName(newer)).select(*WINNER_COLUMNS)


# ---------------------------------------------------------------- latest rates

def latest_rates(spark: SparkSession, source_dir: str, currencies: DataFrame, store: TableStore,
                 table: str = "stream_latest", max_files: int | None = None) -> DataFrame:
    """Newest clean rate of every series, kept in streaming state and served from a table."""
    table = scoped(table, source_dir)
    gen = generation(store, table)
    valid = cleaning.valid_rows(cleaning.validate_feed(feed_stream(spark, source_dir, max_files=max_files), currencies))
    best = valid.groupBy(*SERIES).agg(F.max(F.struct("date", "seq", "received_at", "msg_id", "rate")).alias("best"))
    schema = "provider_id BIGINT, base STRING, quote STRING, date DATE, rate DOUBLE"

    def on_batch(updated: DataFrame, batch_id: int) -> None:
        if _applied(store, table, gen, batch_id):
            _consume(updated)
            return
        rows = updated.select(*SERIES, F.col("best.date").alias("date"), F.col("best.rate").alias("rate")).persist()
        try:
            existing = _read_or_empty(store, table, schema)
            kept = existing.join(rows.select(*SERIES), list(SERIES), "left_anti")
            store.write(kept.unionByName(rows), table, tag=_tag(gen, batch_id))
        finally:
            rows.unpersist()

    run_available(
        best.writeStream.outputMode("update").foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir(store, table, gen))
    )
    return _read_or_empty(store, table, schema)


# ---------------------------------------------------------------- hourly arrivals

def hourly_arrivals(spark: SparkSession, source_dir: str, currencies: DataFrame, store: TableStore,
                    table: str = "stream_hourly_arrivals", max_files: int | None = None) -> DataFrame:
    """Messages and valid messages per provider and UTC hour of arrival.

    A redelivered message repeats its original row, arrival time included. So
    a batch is compared with the stored message ids of its own span of arrival
    times only, and a message is counted once however late it or a copy comes.
    """
    table = scoped(table, source_dir)
    gen = generation(store, table)
    stream = feed_stream(spark, source_dir, max_files=max_files)
    ids = f"{table}_ids"
    id_schema = "msg_id BIGINT, received_at TIMESTAMP"
    schema = "provider_id BIGINT, window_start TIMESTAMP, messages BIGINT, valid_messages BIGINT"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        span = batch.agg(F.min("received_at").alias("low"), F.max("received_at").alias("high")).first()
        counted = store.read_appended(ids, id_schema).where(F.col("received_at").between(F.lit(span["low"]), F.lit(span["high"])))
        new = batch.dropDuplicates(["msg_id"]).join(counted.select("msg_id"), "msg_id", "left_anti").persist()
        try:
            # The ids are added last: a batch repeated after a crash still finds its messages new.
            if not _applied(store, table, gen, batch_id):
                add_counts(new, batch_id)
            store.append(new.select("msg_id", "received_at"), ids, _tag(gen, batch_id))
        finally:
            new.unpersist()

    def add_counts(new: DataFrame, batch_id: int) -> None:
        checked = cleaning.validate_feed(new, currencies)
        counts = checked.groupBy("provider_id", F.window("received_at", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNull()).alias("valid_messages")
        )
        existing = _read_or_empty(store, table, schema)
        merged = existing.unionByName(counts).groupBy("provider_id", "window_start").agg(
            F.sum("messages").cast("bigint").alias("messages"), F.sum("valid_messages").cast("bigint").alias("valid_messages")
        )
        store.write(merged, table, tag=_tag(gen, batch_id))

    run_available(
        stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir(store, table, gen))
    )
    return _read_or_empty(store, table, schema)


# ---------------------------------------------------------------- large-move alerts

def large_move_alerts(spark: SparkSession, source_dir: str, currencies: DataFrame, store: TableStore,
                      threshold_pct: float = 3.0, table: str = "stream_alerts", max_files: int | None = None,
                      compact_every: int = 16) -> DataFrame:
    """Standing large-move alerts over the streamed feed, with raised and withdrawn events in an outbox."""
    table = scoped(table, source_dir)
    gen = generation(store, table)
    silver_table = f"{table}_silver"
    alert_schema = (
        "provider_id BIGINT, base STRING, quote STRING, date DATE, rate DOUBLE, previous_rate DOUBLE, "
        "daily_change_pct DOUBLE, direction STRING"
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = spread_evenly(batch).persist()
        kept_rows = [batch]
        try:
            valid = _upsert_batch(store, silver_table, gen, batch, currencies, batch_id, compact_every)
            # The touched series and their alerts are few rows, but each is used several times below.
            starts = valid.groupBy(*SERIES).agg(F.min("date").alias("_from")).persist()
            kept_rows.append(starts)
            silver = upserted_view(store, silver_table).select("provider_id", "base", "date", "quote", "rate")
            touched = silver.join(starts.select(*SERIES), list(SERIES), "left_semi")
            recomputed = series.with_changes(touched.withColumn("extracted_at", F.lit(None).cast("timestamp")))
            in_range = recomputed.join(starts, list(SERIES)).where(F.col("date") >= F.col("_from"))
            fresh = analytics.large_moves(in_range, threshold_pct).select(*ALERT_COLUMNS).persist()
            kept_rows.append(fresh)
            standing = _read_or_empty(store, table, alert_schema)
            old = standing.join(starts, list(SERIES)).where(F.col("date") >= F.col("_from")).select(*ALERT_COLUMNS)
            raised = fresh.join(old, list(ALERT_COLUMNS), "left_anti").withColumn("event", F.lit("raised"))
            withdrawn = old.join(fresh, list(ALERT_COLUMNS), "left_anti").withColumn("event", F.lit("withdrawn"))
            events = raised.unionByName(withdrawn).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            store.append(events, f"{table}_outbox", _tag(gen, batch_id))
            if not _applied(store, table, gen, batch_id):
                kept = standing.join(starts, list(SERIES), "left").where(
                    F.col("_from").isNull() | (F.col("date") < F.col("_from"))
                ).select(*ALERT_COLUMNS)
                store.write(kept.unionByName(fresh), table, tag=_tag(gen, batch_id))
        finally:
            for rows in kept_rows:
                rows.unpersist()

    run_available(
        feed_stream(spark, source_dir, max_files=max_files).writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir(store, table, gen))
    )
    return _read_or_empty(store, table, alert_schema)


def alert_events(store: TableStore, source_dir: str, table: str = "stream_alerts") -> DataFrame:
    """Every raised and withdrawn alert event delivered so far for one source folder."""
    return store.read_appended(f"{scoped(table, source_dir)}_outbox", EVENT_SCHEMA)
