"""Fetching planned URLs as a Spark job, with a pluggable transport.

Each planned URL is fetched once per run by the task that holds it; a failed
fetch becomes a row (status code and error) instead of failing the job. The
partition count bounds the number of concurrent connections. Results must be
written out before they are used twice, since a recomputed partition would
fetch again.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sporeline.sources.tables import FETCH_RESPONSES_SCHEMA

# A transport takes a URL and returns (status_code or None, content_type, body, error).
Transport = Callable[[str], tuple]


def http_transport(timeout: float = 30.0) -> Transport:
    def get(url: str):
        import requests
        try:
            resp = requests.get(url, timeout=timeout)
            return resp.status_code, resp.headers.get("Content-Type"), resp.content, None
        except requests.Timeout:
            return None, None, None, "timeout"
        except requests.RequestException as exc:
            return None, None, None, type(exc).__name__
    return get


def fetch_urls(urls: DataFrame, transport: Transport | None = None, partitions: int = 16,
               attempt: int = 1, url_col: str = "identifier", pause: float = 0.0,
               batch_bytes: int = 32 << 20) -> DataFrame:
    """One fetch_responses row per distinct URL of ``urls``.

    Each of the ``partitions`` workers waits ``pause`` seconds between requests and passes its
    rows on once their bodies reach ``batch_bytes``. Whatever a transport raises becomes a failure row.
    """
    get = transport or http_transport()

    def frame(rows):
        return pd.DataFrame(rows, columns=FETCH_RESPONSES_SCHEMA.fieldNames()).astype(
            {"attempt": "int32", "status_code": "Int32"})

    def run(frames):
        for pdf in frames:
            out, held = [], 0
            for url in pdf["url"]:
                try:
                    status, ctype, body, error = get(url)
                except Exception as exc:
                    status, ctype, body, error = None, None, None, type(exc).__name__
                out.append((url, attempt, status, ctype, body, dt.datetime.now(dt.timezone.utc), error))
                held += len(body or b"")
                if held >= batch_bytes:
                    yield frame(out)
                    out, held = [], 0
                if pause:
                    time.sleep(pause)
            yield frame(out)

    distinct = urls.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    return distinct.repartition(partitions, "url").mapInPandas(run, FETCH_RESPONSES_SCHEMA)


def fetch_taxon_pages(urls: DataFrame, transport: Transport | None = None, partitions: int = 16) -> DataFrame:
    """Crawl each catalog species' taxon page once: ``urls`` has inatSpeciesID and url
    (as from ``taxon_page_urls``); the result has the columns that
    ``parse_common_names`` reads (taxon_id, url, status_code, html, fetched_at)."""
    keyed = urls.where(F.col("url").isNotNull()).select(F.col("inatSpeciesID").alias("taxon_id"), "url")
    pages = fetch_urls(keyed, transport, partitions, url_col="url")
    html = F.when(F.col("body").isNotNull(), F.decode(F.col("body"), "UTF-8")).otherwise(F.lit(""))
    return keyed.join(pages, "url", "left").select(
        "taxon_id", "url", "status_code", html.alias("html"), "fetched_at").dropDuplicates(["taxon_id"])
