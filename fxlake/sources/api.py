"""The rate API: which calls a set of requests needs, their replies, and how those are stored.

Requests are rows of a DataFrame. Requests with the same address share its
calls. A call that fails, or is answered with status 429 or 5xx, is repeated up
to a limit; any other answer is final, and no further call is made. Replies
are stored once, with address, attempt and status, before anything is decoded,
so no later step calls the API again.

Where replies come from is a parameter: :func:`ask` calls the API on executors,
:func:`replayed` looks calls up in a table that recorded them.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions import normalize_code
from fxlake.session import ship_package
from fxlake.sources.inputs import API_REPLAY_SCHEMA as REPLY_SCHEMA
from fxlake.sources.inputs import RATE_REQUESTS_SCHEMA as REQUEST_SCHEMA
from fxlake.sources.store import TableStore

Transport = Callable[[str], "tuple[int | None, str | None]"]
Answers = Callable[[DataFrame], DataFrame]  # from distinct ``url`` to REPLY_SCHEMA

MAX_ATTEMPTS = 4
REPLIES = "api_replies"


def http_transport(timeout: float = 30.0) -> Transport:
    """Plain HTTP GET with a timeout; returns (status, body) or (None, None) on a network error."""

    def get(url: str):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None

    return get


def with_url(requests: DataFrame) -> DataFrame:
    """Requests with their full address; codes are trimmed and upper-cased, NULL quotes left out."""
    quotes = F.array_join(F.transform(F.filter("quotes", lambda q: q.isNotNull()), normalize_code), ",")
    start = F.coalesce(F.concat(F.lit("from="), F.date_format("from_date", "yyyy-MM-dd"), F.lit("&")), F.lit(""))
    url = F.concat("endpoint", F.lit("?"), start, F.lit("base="), normalize_code("base"), F.lit("&quotes="), F.coalesce(quotes, F.lit("")))
    return requests.withColumn("url", url)


def is_final(status: int | None) -> bool:
    return status is not None and status != 429 and not 500 <= status <= 599


def _call(batches: Iterator[pd.DataFrame], transport: Transport, max_attempts: int, backoff: float) -> Iterator[pd.DataFrame]:
    for urls in batches:
        replies = []
        for url in urls["url"]:
            for attempt in range(1, max_attempts + 1):
                status, body = transport(url)
                if is_final(status):
                    break
                if backoff and attempt < max_attempts:
                    time.sleep(backoff * 2 ** (attempt - 1))
            replies.append((url, attempt, status, body))
        yield pd.DataFrame(replies, columns=["url", "attempt", "status", "body"]).astype({"attempt": "int32", "status": "Int32"})


def ask(
    urls: DataFrame, transport: Transport | None = None, max_attempts: int = MAX_ATTEMPTS, backoff: float = 0.5, concurrency: int = 8
) -> DataFrame:
    """Call each address on executors until it gives a final answer; ``concurrency`` tasks call at once."""
    ship_package(urls.sparkSession)
    call = partial(_call, transport=transport or http_transport(), max_attempts=max_attempts, backoff=backoff)
    return urls.select("url").repartition(concurrency, "url").mapInPandas(call, REPLY_SCHEMA)


def replayed(urls: DataFrame, recorded: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The replies that :func:`ask` would get if call n of an address were answered by its recorded attempt n.

    A call that was not recorded fails. The reply is the first final answer,
    else whatever the last permitted call gave.
    """
    status = F.col("status")
    final = F.coalesce((status != 429) & ~status.between(500, 599), F.lit(False))
    last_made = recorded.where(F.col("attempt").between(1, max_attempts) & (final | (F.col("attempt") == max_attempts)))
    replies = last_made.groupBy("url").agg(F.min(F.struct("attempt", "status", "body")).alias("r"))
    return urls.join(replies, "url", "left").select(
        "url", F.coalesce("r.attempt", F.lit(max_attempts)).alias("attempt"), "r.status", "r.body")


def store_replies(store: TableStore, requests: DataFrame, answers: Answers) -> DataFrame:
    """Get and store one reply per distinct address, and return each request with the stored reply to it.

    The rows have the form of stored API responses: ``response_id`` is the
    request's id. Requests without an endpoint or base have no address and get no reply.
    """
    requests = with_url(requests).where(F.col("url").isNotNull())
    replies = store.write(answers(requests.select("url").distinct()), REPLIES)
    return requests.join(replies, "url").select(
        F.col("request_id").alias("response_id"), "provider_id", "base", F.array_join("quotes", ",").alias("quotes"),
        F.col("from_date").cast("string").alias("from_date"), "requested_at", "status", "body",
    )


def plan_requests(
    spark: SparkSession, provider_id: int, endpoint: str, base: str, quotes: list[str], start: dt.date | None = None,
    group_size: int = 10, requested_at: dt.datetime | None = None,
) -> DataFrame:
    """Requests for the rates of ``base``: the latest ones, or all from ``start`` on; one per group of quotes."""
    at = requested_at or dt.datetime.now(dt.timezone.utc)
    groups = [quotes[i : i + group_size] for i in range(0, len(quotes), group_size)]
    return spark.createDataFrame([(i, provider_id, endpoint, base, group, start, at) for i, group in enumerate(groups)], REQUEST_SCHEMA)
