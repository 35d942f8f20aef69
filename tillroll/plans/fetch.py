"""Calling a partner API once per key, from the executors.

Each partition of the request table is one stream of calls, made in Arrow
batches through ``mapInPandas``. The client is injected as ``fetch(request,
attempt) -> (http_status, body, error)``; ``http_status`` is None on a
timeout. 429, 5xx and timeouts are retried up to ``max_attempts`` with
exponential backoff; other statuses fail at once. A failure becomes a
dead-letter row and never stops the job.

Task retries repeat calls, so only idempotent reads belong here; persist
the result before splitting it, so that the calls are made once.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Fetch = Callable[[dict, int], tuple]

RESULT_FIELDS = [
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("error_type", T.StringType()),
]


def fetch_by_key(
    requests: DataFrame,
    fetch: Fetch,
    key_cols: list[str],
    max_attempts: int = 4,
    base_delay: float = 0.5,
    calls_per_second: float | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """One call per request row; returns ``key_cols`` with the final status,
    body, error, attempts used, ``outcome`` (``ok`` / ``dead_letter``) and
    ``error_type``. ``calls_per_second`` is the limit for the whole job; each
    partition keeps to its share."""
    partitions = max(1, requests.rdd.getNumPartitions())
    min_gap = partitions / calls_per_second if calls_per_second else 0.0
    schema = T.StructType([requests.schema[c] for c in key_cols] + RESULT_FIELDS)

    # Defined here so that the workers receive them with the call loop.
    def retryable(status) -> bool:
        return status is None or status == 429 or 500 <= status <= 599

    def error_type(status) -> str | None:
        if status == 200:
            return None
        if status is None:
            return "timeout"
        if status == 429:
            return "rate_limited"
        if 500 <= status <= 599:
            return "server_error"
        return "client_error"

    def call_all(batches):
        last_call = 0.0
        for pdf in batches:
            out = []
            for request in pdf.to_dict("records"):
                status, body, error, attempt = None, None, None, 0
                while attempt < max_attempts:
                    attempt += 1
                    wait = last_call + min_gap - time.monotonic()
                    if wait > 0:
                        sleep(wait)
                    last_call = time.monotonic()
                    try:
                        status, body, error = fetch(request, attempt)
                    except Exception as exc:  # a client failure is a dead letter, not a job failure
                        status, body, error = -1, None, f"{type(exc).__name__}: {exc}"
                        break
                    if status == 200 or not retryable(status):
                        break
                    if attempt < max_attempts:
                        sleep(base_delay * (2 ** (attempt - 1)))
                out.append(
                    {**{c: request[c] for c in key_cols}, "http_status": status, "body": body, "error": error,
                     "attempts": attempt, "outcome": "ok" if status == 200 else "dead_letter",
                     "error_type": error_type(status) if status != -1 else "client_error"}
                )
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return requests.mapInPandas(call_all, schema)
