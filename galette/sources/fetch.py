"""Fetch image URLs over the network, one request per distinct URL.

The fetch runs in ``mapInPandas`` tasks: URLs are deduplicated and spread
over ``partitions`` tasks, which bounds how many requests run at once; each
task reuses one opener for its URLs.  Redirects are followed; a timeout, a
connection error or an HTTP error becomes a row (status, or null with the
error text), never a failed job.  The result has the layout of recorded
responses (url, status, content_encoding, body), so the same outcome logic
applies to live and recorded fetches.  Write the result as a table before
using it twice: recomputing it would fetch again.
"""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_USER_AGENT = "galette-image-fetcher/0.1"

RESPONSES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_encoding", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("fetch_error", T.StringType()),
])


# Downloads are handed on once they reach this size.
CHUNK_BYTES = 32 << 20


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[f.name for f in RESPONSES.fields])
    return frame.astype({"status": "Int32"})


def _get(opener, url: str, timeout: float):
    try:
        request = urllib.request.Request(url, headers={"User-Agent": DEFAULT_USER_AGENT, "Accept-Encoding": "gzip"})
        with opener.open(request, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            encoding = response.headers.get("Content-Encoding") if response.headers else None
            return status, encoding, response.read(), None
    except urllib.error.HTTPError as err:
        return err.code, None, None, None
    except (http.client.HTTPException, OSError, ValueError) as err:
        return None, None, None, f"{type(err).__name__}: {err}"


def http_fetch(urls: DataFrame, partitions: int = 64, timeout: float = 30.0) -> DataFrame:
    """One response per distinct ``image_url`` of ``urls``."""
    distinct = urls.select(F.col("image_url").alias("url")).filter(F.col("url").isNotNull()).distinct()

    def run(batches):
        opener = urllib.request.build_opener()
        for pdf in batches:
            rows, size = [], 0
            for url in pdf["url"]:
                rows.append((url, *_get(opener, url, timeout)))
                size += len(rows[-1][3] or b"")
                if size >= CHUNK_BYTES:
                    yield _frame(rows)
                    rows, size = [], 0
            yield _frame(rows)

    return distinct.repartition(partitions, "url").mapInPandas(run, RESPONSES)
