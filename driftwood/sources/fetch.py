"""Fetch pages and download files on the executors.

URLs arrive as DataFrame rows and are spread over tasks, so a large catalogue
downloads in parallel and no body passes through the Spark driver.  TLS
certificates are verified (the platform's default context), the HTTP status
is kept, and only 2xx bodies are saved.  A download lands under a temporary
name and is moved over the target last, so a retried or lost task never
leaves a partial file.  ``file://`` URLs work the same way, which is how the
jobs are exercised without a network.
"""

from __future__ import annotations

import datetime as dt
import ssl
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.session import materialize
from driftwood.sources.sinks import file_system

PAGE_SCHEMA = "url string, http_status long, html string, fetched_at timestamp, error string"
MANIFEST_SCHEMA = ("file_name string, url string, http_status long, size_bytes long, "
                   "path string, error string")
CHUNK = 8 << 20
DEFAULT_TIMEOUT = 60.0


def _open(url: str, timeout: float):
    """Open ``url``; returns (response, status).  HTTP errors come back as a
    response with their status, so the caller can record it."""
    ctx = ssl.create_default_context()
    req = urllib.request.Request(url, headers={"User-Agent": "driftwood-fetch/1"})
    try:
        resp = urllib.request.urlopen(req, timeout=timeout, context=ctx)
    except urllib.error.HTTPError as err:
        return err, int(err.code)
    status = getattr(resp, "status", None)
    return resp, int(status) if status is not None else 200


def _fetch_pages(timeout: float):
    def run(batches):
        for pdf in batches:
            out = []
            for url in pdf["url"]:
                now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    resp, status = _open(url, timeout)
                    with resp:
                        body = resp.read()
                    out.append((url, status, body.decode("utf-8", errors="replace"), now, None))
                except (OSError, ValueError) as exc:
                    out.append((url, None, None, now, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["url", "http_status", "html", "fetched_at",
                                             "error"])
    return run


def fetch_pages(urls: DataFrame, tasks: int | None = None,
                timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Fetch every ``url`` row: ``url, http_status, html, fetched_at, error``.

    Bodies are decoded as UTF-8 (undecodable bytes replaced).  A failed
    connection gives a NULL status and the error text instead of failing the
    job.
    """
    n = tasks or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (urls.select("url").distinct().repartition(n, "url")
            .mapInPandas(_fetch_pages(timeout), PAGE_SCHEMA))


def _download(landing: str, timeout: float, skip_existing: bool):
    def run(batches):
        dfs, root = file_system(landing)
        for pdf in batches:
            out = []
            for name, url in zip(pdf["file_name"], pdf["url"]):
                target = f"{root.rstrip('/')}/{name}"
                tmp = f"{root.rstrip('/')}/.{name}.{uuid.uuid4().hex}.part"
                if skip_existing:
                    info = dfs.get_file_info(target)
                    if info.type != pafs.FileType.NotFound:
                        out.append((name, url, None, info.size, target, "already landed"))
                        continue
                try:
                    resp, status = _open(url, timeout)
                    with resp:
                        if not 200 <= status <= 299:
                            out.append((name, url, status, None, None, "not saved: status"))
                            continue
                        dfs.create_dir(root, recursive=True)
                        size = 0
                        with dfs.open_output_stream(tmp) as fout:
                            while True:
                                chunk = resp.read(CHUNK)
                                if not chunk:
                                    break
                                fout.write(chunk)
                                size += len(chunk)
                    dfs.move(tmp, target)
                    out.append((name, url, status, size, target, None))
                except (OSError, ValueError) as exc:
                    out.append((name, url, None, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["file_name", "url", "http_status", "size_bytes",
                                             "path", "error"])
    return run


def download_files(links: DataFrame, landing: str, tasks: int | None = None,
                   timeout: float = DEFAULT_TIMEOUT, skip_existing: bool = True) -> DataFrame:
    """Download each ``file_name, url`` row into ``landing/<file_name>``.

    Returns the manifest ``file_name, url, http_status, size_bytes, path,
    error``; ``path`` is set for saved (2xx) bodies and for files already in
    the landing folder, which ``skip_existing`` leaves alone (so a rerun
    downloads nothing already landed).  Links should be one per name (as the
    harvest produces), so two tasks never race on a target.
    """
    n = tasks or int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (links.select("file_name", "url").repartition(n, "file_name")
            .mapInPandas(_download(landing, timeout, skip_existing), MANIFEST_SCHEMA))


def save_bodies(files: DataFrame, landing: str) -> DataFrame:
    """Save each ``body`` as ``landing/<file_name>``, whole or not at all, and
    return the file names."""
    def run(batches):
        dfs, root = file_system(landing)
        dfs.create_dir(root, recursive=True)
        for pdf in batches:
            for name, body in zip(pdf["file_name"], pdf["body"]):
                tmp = f"{root}/.{name}.{uuid.uuid4().hex}.part"
                with dfs.open_output_stream(tmp) as out:
                    out.write(body.encode("utf-8"))
                dfs.move(tmp, f"{root}/{name}")
            yield pdf[["file_name"]]

    return files.select("file_name", "body").mapInPandas(run, "file_name string")


def saved(manifest: DataFrame) -> DataFrame:
    """Manifest rows of files that were saved."""
    return manifest.where(F.col("path").isNotNull())


def in_rounds(rows: DataFrame, key: str, fetch: Callable[[DataFrame], DataFrame], attempts: int = 10,
              wait: float = 300.0, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """``fetch`` of ``rows``, with failed ones tried again; a result row for each.

    Rows whose connection failed, or whose server was busy or broken (429, 5xx),
    are fetched again in a later round, ``attempts`` rounds in all. ``wait`` grows
    by itself after each round. No task waits, so a host that fails holds up
    nothing but its own files. ``key`` tells rows apart.
    """
    status = F.col("http_status")
    done, pending = None, rows
    for attempt in range(1, attempts + 1):
        got = materialize(fetch(pending), "fetched")
        failed = status.isNull() | (status == 429) | (status >= 500)
        if "path" in got.columns:  # files that are in place already have no status
            failed &= F.col("path").isNull()
        again = got.where(failed).select(key)
        last = attempt == attempts or again.isEmpty()
        settled = got if last else got.where(~failed)
        done = settled if done is None else done.unionByName(settled)
        if last:
            break
        pending = rows.join(again, key, "left_semi")
        sleep(wait * attempt)
    return done
