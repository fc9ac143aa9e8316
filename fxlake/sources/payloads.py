"""Decoding of stored rate API replies.

A usable body is a complete JSON array of flat records
``{"date", "base", "quote", "rate"}``. ``json_array_length`` decides whether a
body is a complete array before ``from_json`` decodes it: on its own,
``from_json`` turns an error object into one all-NULL record and silently
accepts other shapes. Decoding is JVM-side and splits across replies, so a
large history reply is one task's work, not the driver's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlake.functions import normalize_code, parse_iso_date

RECORD = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("base", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])
RECORDS = T.ArrayType(RECORD)


def record_count(body_col: str = "body"):
    """Number of elements of a complete JSON array body, else NULL."""
    return F.json_array_length(F.col(body_col))


def response_audit(responses: DataFrame) -> DataFrame:
    """Each reply's status, record count and whether it is usable (status 200 and records present)."""
    n = record_count().cast("int")
    return responses.select(
        "response_id", "provider_id", "status", n.alias("record_count"),
        F.coalesce((F.col("status") == 200) & (n > 0), F.lit(False)).alias("ok"),
    )


def decode(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of every complete JSON array body: response_id, position (1-based) and the record.

    ``keep`` names further reply columns to carry onto each record.
    """
    arrays = responses.where(record_count().isNotNull()).select(
        "response_id", *keep, F.from_json(F.col("body"), RECORDS).alias("_records")
    ).where(F.col("_records").isNotNull() & ~F.exists("_records", F.isnull))
    return arrays.select("response_id", *keep, F.posexplode("_records").alias("_pos", "_rec")).select(
        "response_id", (F.col("_pos") + 1).cast("int").alias("position"), *keep,
        F.col("_rec.base").alias("base"), F.col("_rec.date").alias("date"),
        F.col("_rec.quote").alias("quote"), F.col("_rec.rate").alias("rate"),
    )


def usable(responses: DataFrame, history: bool) -> DataFrame:
    """Replies with status 200 of one kind: history (with a start date) or latest (without)."""
    kind = F.col("from_date").isNotNull() if history else F.col("from_date").isNull()
    return responses.where(kind & (F.col("status") == 200) & (record_count() > 0))


def bronze(responses: DataFrame) -> DataFrame:
    """History records exactly as received: nothing trimmed, validated or de-duplicated."""
    rows = decode(usable(responses, history=True), keep=("provider_id",))
    return rows.select("response_id", "position", "provider_id", "base", "date", "quote", "rate")


def validate_records(records: DataFrame, currencies: DataFrame) -> DataFrame:
    """Decoded records that pass the clean-layer rules, with normalised codes and a DATE."""
    from fxlake.operators.cleaning import code_list

    codes = code_list(currencies)
    df = records.withColumn("base", normalize_code("base")).withColumn("quote", normalize_code("quote"))
    df = df.join(codes.select(F.col("code").alias("base")), "base", "left_semi")
    df = df.join(codes.select(F.col("code").alias("quote")), "quote", "left_semi")
    df = df.withColumn("date", parse_iso_date("date"))
    finite = ~F.isnan("rate") & (F.abs("rate") != F.lit(float("inf")))
    return df.where(F.col("date").isNotNull() & F.col("rate").isNotNull() & finite & (F.col("rate") > 0))


def snapshot(responses: DataFrame, currencies: DataFrame, run_at) -> DataFrame:
    """Per series, the newest valid record of the latest-rates replies, stamped with ``run_at``.

    Ties on the date go to the latest request, then the highest reply id,
    then the later position in the array.
    """
    records = decode(usable(responses, history=False), keep=("provider_id", "requested_at"))
    valid = validate_records(records, currencies)
    best = F.max(F.struct("date", "requested_at", "response_id", "position", "rate")).alias("_b")
    return valid.groupBy("provider_id", "base", "quote").agg(best).select(
        "provider_id", "base", F.col("_b.date").alias("date"), "quote", F.col("_b.rate").alias("rate"),
        run_at.cast("timestamp").alias("extracted_at"),
    )


def api_rates(responses: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per business key, the valid history record of the latest request (then reply id, then position)."""
    records = decode(usable(responses, history=True), keep=("provider_id", "requested_at"))
    valid = validate_records(records, currencies)
    best = F.max(F.struct("requested_at", "response_id", "position", "rate")).alias("_b")
    return valid.groupBy("provider_id", "base", "quote", "date").agg(best).select(
        "provider_id", "base", "quote", "date", F.col("_b.rate").alias("api_rate")
    )


def completed_with_api(silver: DataFrame, api: DataFrame) -> DataFrame:
    """Every business key of either side once: the feed's rate where it has one, else the API's."""
    key = ["provider_id", "base", "quote", "date"]
    both = silver.select(*key, "rate").join(api.select(*key, "api_rate"), key, "full")
    source = F.when(F.col("rate").isNotNull(), "feed").otherwise("api")
    return both.select(*key, F.coalesce("rate", "api_rate").alias("rate"), source.alias("source"))


def reconcile_with_feed(api: DataFrame, silver: DataFrame) -> DataFrame:
    """Keys present both in the API history and the clean feed, with the relative difference."""
    feed = silver.select("provider_id", "base", "quote", "date", F.col("rate").alias("feed_rate"))
    joined = api.join(feed, ["provider_id", "base", "quote", "date"])
    diff = F.round(F.try_divide(F.col("api_rate") - F.col("feed_rate"), F.col("feed_rate")) * 100, 4)
    return joined.select("provider_id", "base", "quote", "date", "api_rate", "feed_rate", diff.alias("diff_pct"))
