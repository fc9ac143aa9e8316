"""Reply decoding, reply audit and the executor-side fetch with retries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxlake.plans import layers, refresh
from fxlake.sources import api, payloads
from fxlake.sources.inputs import CURRENCIES_SCHEMA, RESPONSES_SCHEMA
from fxlake.sources.store import TableStore

T = dt.datetime(2025, 1, 10, 8)

# Made-up replies for the test: a good array, an error object, HTML, a
# truncated array, an empty array, a missing body and a failed call.
REPLIES = [
    (1, 7, "EUR", "USD,JPY", "2025-01-01", T, 200,
     '[{"date":"2025-01-02","base":"EUR","quote":"USD","rate":1.02},'
     '{"date":"2025-01-02","base":"eur ","quote":"JPY","rate":160},{"date":"2025-01-03","base":"EUR","quote":"USD","rate":null}]'),
    (2, 7, "EUR", "USD", "2025-01-01", T, 429, '{"message":"too many requests"}'),
    (3, 7, "EUR", "USD", "2025-01-01", T, 503, "<html><body>busy</body></html>"),
    (4, 7, "EUR", "USD", "2025-01-01", T, 200, '[{"date":"2025-01-02","base":"EUR","quo'),
    (5, 7, "EUR", "USD", "2025-01-01", T, 200, "[]"),
    (6, 7, "EUR", "USD", None, T, 200, '[{"date":"2025-01-09","base":"EUR","quote":"USD","rate":1.05},'
     '{"date":"2025-01-08","base":"EUR","quote":"USD","rate":1.04}]'),
    (7, 7, "EUR", "USD", None, T, None, None),
]


def replies(spark):
    return spark.createDataFrame(REPLIES, RESPONSES_SCHEMA)


def test_decode_only_complete_arrays(spark):
    rows = payloads.decode(replies(spark)).orderBy("response_id", "position").collect()
    assert [(r.response_id, r.position) for r in rows] == [(1, 1), (1, 2), (1, 3), (6, 1), (6, 2)]
    assert rows[1].rate == 160.0 and rows[1].base == "eur " and rows[2].rate is None


def test_reply_audit(spark):
    got = {r.response_id: (r.record_count, r.ok) for r in payloads.response_audit(replies(spark)).collect()}
    assert got == {1: (3, True), 2: (None, False), 3: (None, False), 4: (None, False), 5: (0, False),
                   6: (2, True), 7: (None, False)}


def test_snapshot_takes_newest_valid_record(spark):
    cur = spark.createDataFrame([(c, 2, "x", dt.date(1990, 1, 1), None) for c in ("EUR", "USD", "JPY")], CURRENCIES_SCHEMA)
    snap = payloads.snapshot(replies(spark), cur, F.lit(T)).collect()
    assert [(r.quote, r.date.isoformat(), r.rate) for r in snap] == [("USD", "2025-01-09", 1.05)]


def test_calls_are_repeated_until_a_final_answer(spark, tmp_path):
    def transport(url):
        # Made-up service: answers each address by the number of earlier calls noted in its file.
        log = tmp_path / url
        n = len(log.read_text()) if log.exists() else 0
        log.write_text("." * (n + 1))
        return {"busy": [(429, "{}"), (503, None), (200, "[]")], "gone": [(404, "no")], "down": [(None, None)] * 9}[url][n]

    urls = spark.createDataFrame([("busy",), ("gone",), ("down",)], "url string")
    got = {r.url: (r.attempt, r.status, r.body) for r in api.ask(urls, transport, max_attempts=4, backoff=0.0, concurrency=2).collect()}
    assert got == {"busy": (3, 200, "[]"), "gone": (1, 404, "no"), "down": (4, None, None)}
    assert {name: len((tmp_path / name).read_text()) for name in got} == {"busy": 3, "gone": 1, "down": 4}


def test_recorded_calls_give_the_reply_that_calling_would(spark):
    # Made-up calls: one succeeds late, one never, one is final at once though better rows follow, one was not recorded.
    calls = [("late", 1, 503, None), ("late", 2, None, None), ("late", 3, 200, "[1]"), ("late", 3, 200, "[1]"), ("late", 4, 200, "[2]"),
             ("never", 4, 500, "x"), ("never", 5, 200, "[]"), ("final", 1, 404, "no"), ("final", 2, 200, "[]")]
    recorded = spark.createDataFrame(calls, api.REPLY_SCHEMA)
    urls = spark.createDataFrame([(u,) for u in ("late", "never", "final", "unknown")], "url string")
    got = {r.url: (r.attempt, r.status, r.body) for r in api.replayed(urls, recorded).collect()}
    assert got == {"late": (3, 200, "[1]"), "never": (4, 500, "x"), "final": (1, 404, "no"), "unknown": (4, None, None)}


def test_requests_with_one_address_share_its_reply(spark, fresh_tables):
    requests = api.plan_requests(spark, 7, "https://rates.invalid/v2", " eur", ["usd ", None, "JPY"], dt.date(2025, 1, 1), requested_at=T)
    requests = requests.union(requests.selectExpr("request_id + 5", "8", "endpoint", "'EUR'", "array('USD', 'jpy')", "from_date", "requested_at"))
    asked = []

    def answers(urls):
        asked.extend(r.url for r in urls.collect())
        return urls.selectExpr("url", "1 AS attempt", "200 AS status", """'[{"date":"2025-01-09","base":"EUR","quote":"USD","rate":1.05}]' AS body""")

    responses = api.store_replies(TableStore.from_session(spark), requests, answers)
    assert asked == ["https://rates.invalid/v2?from=2025-01-01&base=EUR&quotes=USD,JPY"]
    assert sorted((r.response_id, r.provider_id, r.rate) for r in payloads.decode(responses, keep=("provider_id",)).collect()) == [(0, 7, 1.05), (5, 8, 1.05)]


def test_a_run_without_usable_replies_replaces_nothing(spark, fresh_tables):
    store = TableStore.from_session(spark)
    currencies = spark.createDataFrame([(c, 2, "x", dt.date(1990, 1, 1), None) for c in ("EUR", "USD")], CURRENCIES_SCHEMA)
    requests = api.plan_requests(spark, 7, "https://rates.invalid/v2", "EUR", ["USD"], dt.date(2025, 1, 1), requested_at=T)
    # Made-up replies: first two rates, then a truncated array.
    answer = lambda body: lambda urls: urls.select("url", F.lit(1).alias("attempt"), F.lit(200).alias("status"), F.lit(body).alias("body"))
    good = answer('[{"date":"2025-01-08","base":"EUR","quote":"USD","rate":1},{"date":"2025-01-09","base":"EUR","quote":"USD","rate":1.5}]')
    for _ in range(2):
        rows = refresh.refresh_from_api(store, requests, good, currencies, T).orderBy("date").collect()
        assert [(r.rate, r.daily_change_pct) for r in rows] == [(1.0, None), (1.5, 50.0)]
    before = {name: store.versions(name) for name in (layers.BRONZE, layers.SILVER, layers.ANALYSIS, layers.MOVERS)}
    with pytest.raises(layers.NoUsableReplies):
        refresh.refresh_from_api(store, requests, answer('[{"date":"2025-01-08","ba'), currencies, T)
    assert before == {name: store.versions(name) for name in before}
    assert store.read(layers.MOVERS).count() == 1


def test_connection_hides_secrets():
    from fxlake.sources.jdbc import Connection

    conn = Connection("jdbc:postgresql://db.invalid/x", user="u", password="not-a-real-password")
    assert "not-a-real-password" not in repr(conn) and "not-a-real-password" not in str(conn)
