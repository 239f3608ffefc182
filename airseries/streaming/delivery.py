"""Delivery of reports: one HTTP POST per report, at least once, with an idempotency key.

``acknowledged_requests`` posts on the executors: each task opens one transport and posts its rows one
by one.  A request counts as delivered only on a 2xx response; I/O errors and other responses are
retried a bounded number of times with back-off, after which the task fails, so Spark retries it and
finally fails the batch: no report is dropped silently.  Retries repeat the same body and
``Idempotency-Key`` header, letting the receiver discard repeats.  ``deliver`` does the same where the
acknowledged requests aren't needed.

Transports are small objects with ``send(url, body: bytes, headers: dict) -> int`` (the status):
``HttpTransport`` keeps one connection per task, with a timeout; ``DryRunTransport`` accepts every
request without sending it; ``FolderTransport`` appends each request as one JSON line to a file on a
local path (tests, single machines).

``record_requests`` is the cluster-safe way to keep requests instead of sending them (audits,
environments without a receiver): Spark writes them as JSON lines with its file commit protocol, to
any file system it can write, all or nothing per call.
"""

from __future__ import annotations

import http.client
import json
import os
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTENT_TYPE = "application/json; charset=utf-8"


def submit_url(host: str, port: int | str) -> str:
    return f"http://{host}:{port}/submit"


@dataclass
class HttpTransport:
    """Posts to one receiver over a connection that stays open until a request fails."""

    timeout: float = 10.0
    _connection: http.client.HTTPConnection | None = None

    def open(self) -> "HttpTransport":
        return HttpTransport(self.timeout)

    def send(self, url: str, body: bytes, headers: dict) -> int:
        target = urlsplit(url)
        if self._connection is None:
            kind = http.client.HTTPSConnection if target.scheme == "https" else http.client.HTTPConnection
            self._connection = kind(target.hostname, target.port, timeout=self.timeout)
        try:
            self._connection.request("POST", target.path or "/", body, headers)
            with self._connection.getresponse() as resp:
                resp.read()
                return resp.status
        except (OSError, http.client.HTTPException) as err:
            self.close()
            raise OSError(f"no response from {url}") from err

    def close(self) -> None:
        if self._connection is not None:
            self._connection.close()
            self._connection = None


class DryRunTransport:
    """Accepts every request without sending it, to rehearse a delivery where no receiver is reachable."""

    def open(self) -> "DryRunTransport":
        return self

    def send(self, url: str, body: bytes, headers: dict) -> int:
        return 200

    def close(self) -> None:
        pass


@dataclass
class FolderTransport:
    """Records requests as JSON lines under ``folder`` (one file per open transport)."""

    folder: str
    _fh: object = None

    def open(self) -> "FolderTransport":
        path = self.folder[len("file:") :] if self.folder.startswith("file:") else self.folder
        os.makedirs(path, exist_ok=True)
        self._fh = open(os.path.join(path, f"requests-{uuid.uuid4().hex}.jsonl"), "a", encoding="utf-8")
        return self

    def send(self, url: str, body: bytes, headers: dict) -> int:
        record = {"url": url, "method": "POST", "headers": headers, "body": body.decode("utf-8")}
        self._fh.write(json.dumps(record, ensure_ascii=False) + "\n")
        self._fh.flush()
        return 200

    def close(self) -> None:
        if self._fh is not None:
            self._fh.close()


def post_with_retries(transport, url: str, body: bytes, headers: dict, retries: int, backoff: float) -> None:
    last = None
    for attempt in range(retries + 1):
        try:
            status = transport.send(url, body, headers)
            if 200 <= status < 300:
                return
            last = RuntimeError(f"receiver answered {status}")
        except OSError as err:
            last = err
        if attempt < retries:
            time.sleep(backoff * (2**attempt))
    raise RuntimeError(f"delivery to {url} failed after {retries + 1} attempts") from last


def acknowledged_requests(
    reports: DataFrame,
    url: str,
    transport=None,
    key_col: str = "idempotency_key",
    body_col: str = "report",
    id_col: str = "line_id",
    retries: int = 3,
    backoff: float = 0.5,
) -> DataFrame:
    """POST every row's ``body_col`` to ``url`` and return the requests that the receiver acknowledged.

    ``key_col`` becomes the ``Idempotency-Key`` header.  Returns ``line_id, idempotency_key, url,
    content_type, body``.  Requests are sent whenever the result is computed, so write it once and read
    what was written.
    """
    from airseries.session import ensure_on_executors

    ensure_on_executors(reports.sparkSession)
    transport = transport or HttpTransport()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = transport.open()
        try:
            for batch in batches:
                for line_id, key, body in zip(*(column.to_pylist() for column in batch.columns)):
                    headers = {"Content-Type": CONTENT_TYPE, "Idempotency-Key": key, "X-Reading-Id": str(line_id)}
                    post_with_retries(t, url, body.encode("utf-8"), headers, retries, backoff)
                yield batch
        finally:
            t.close()

    rows = reports.select(F.col(id_col).cast("long"), F.col(key_col).cast("string"), F.col(body_col).cast("string"))
    sent = rows.toDF("line_id", "idempotency_key", "body").mapInArrow(send, "line_id long, idempotency_key string, body string")
    return sent.select("line_id", "idempotency_key", F.lit(url).alias("url"), F.lit(CONTENT_TYPE).alias("content_type"), "body")


def deliver(reports: DataFrame, url: str, transport=None, **options) -> None:
    """POST every report to ``url``; ``options`` are those of ``acknowledged_requests``."""
    acknowledged_requests(reports, url, transport, **options).write.format("noop").mode("overwrite").save()


def record_requests(
    reports: DataFrame,
    url: str,
    folder: str,
    key_col: str = "idempotency_key",
    body_col: str = "report",
    id_col: str | None = "line_id",
) -> None:
    """Write the requests ``deliver`` would send as JSON lines to ``folder`` (replacing its content).

    Each line holds ``url``, ``method``, ``headers`` and ``body``, as ``FolderTransport`` records them.
    """
    headers = [F.lit(CONTENT_TYPE).alias("Content-Type"), F.col(key_col).alias("Idempotency-Key")]
    if id_col:
        headers.append(F.col(id_col).cast("string").alias("X-Reading-Id"))
    requests = reports.select(
        F.lit(url).alias("url"),
        F.lit("POST").alias("method"),
        F.struct(*headers).alias("headers"),
        F.col(body_col).alias("body"),
    )
    requests.write.mode("overwrite").option("ignoreNullFields", "false").json(folder)


def read_requests(spark, folder: str) -> DataFrame:
    """Recorded requests: ``line_id, idempotency_key, url, content_type, body``."""
    schema = (
        "url STRING, method STRING, body STRING, "
        "headers STRUCT<`Content-Type`: STRING, `Idempotency-Key`: STRING, `X-Reading-Id`: STRING>"
    )
    raw = spark.read.schema(schema).json(folder)
    return raw.select(
        F.col("headers.`X-Reading-Id`").cast("long").alias("line_id"),
        F.col("headers.`Idempotency-Key`").alias("idempotency_key"),
        "url",
        F.col("headers.`Content-Type`").alias("content_type"),
        "body",
    )
