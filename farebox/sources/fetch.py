"""Downloading manifest files to shared storage, in parallel on the executors.

Each task takes a slice of the manifest and streams each URL to a
temporary file beside its target, renaming it into place only when the
whole body arrived; a failed download leaves nothing behind.  HTTP errors
count as failures and are retried.  The result is one row per URL:
``(url, path, bytes, attempts, status)``, ready to append to a fetch ledger.

Targets are written with Python file I/O, so the landing folder must be a
path every executor mounts (a shared file system); object stores need a
mounted gateway.
"""

from __future__ import annotations

import os
import shutil
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import cut_lineage

# Ship this module's task code with each task, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_SCHEMA = "url string, path string, bytes long, attempts long, status string, fetched_at timestamp_ntz"


def _download(url: str, target: str, timeout: float) -> int:
    folder = os.path.dirname(target)
    os.makedirs(folder, exist_ok=True)
    partial = f"{target}.partial-{os.getpid()}"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response, open(partial, "wb") as out:
            status = getattr(response, "status", 200)
            if status is not None and status >= 400:
                raise urllib.error.HTTPError(url, status, "HTTP error", response.headers, None)
            shutil.copyfileobj(response, out, 1 << 20)
        size = os.path.getsize(partial)
        os.replace(partial, target)
        return size
    finally:
        if os.path.exists(partial):
            os.remove(partial)


def fetch_partition(batches: Iterator[pd.DataFrame], landing: str, retries: int, backoff: float, timeout: float,
                    mirrors: dict[str, str]) -> Iterator[pd.DataFrame]:
    """Download every URL of a manifest slice; one result row per URL."""
    for batch in batches:
        rows = []
        for url, name in zip(batch["url"], batch["file_name"]):
            source = url
            for prefix, replacement in mirrors.items():
                if source.startswith(prefix):
                    source = replacement + source[len(prefix):]
            target = f"{landing.rstrip('/')}/{name}"
            attempts, size, status = 0, None, "failed"
            while attempts <= retries:
                attempts += 1
                try:
                    size = _download(source, target, timeout)
                    status = "ok"
                    break
                except (OSError, urllib.error.URLError, ValueError) as error:
                    status = f"failed: {type(error).__name__}: {error}"
                    if attempts <= retries:
                        time.sleep(backoff * attempts)
            rows.append((url, target if status == "ok" else None, size, attempts, status, pd.Timestamp.now()))
        yield pd.DataFrame(rows, columns=["url", "path", "bytes", "attempts", "status", "fetched_at"])


def fetch_manifest(manifest: DataFrame, landing: str, retries: int = 3, backoff: float = 1.0, timeout: float = 60.0,
                   mirrors: dict[str, str] | None = None, tasks: int | None = None) -> DataFrame:
    """Download ``manifest``'s (url, file_name) rows into ``landing`` in parallel.

    ``retries`` extra attempts follow a failed one.  ``mirrors`` maps URL
    prefixes to replacement prefixes (for example a ``file://`` mirror of
    the source site).  The manifest is spread over ``tasks`` tasks so that
    downloads run side by side.  They run once, in this call: the results are
    stored, and reading them again downloads nothing.
    """
    if "://" in landing or landing.startswith("file:"):
        raise ValueError(f"the landing folder must be a plain path that every executor mounts, not {landing}")
    spark = manifest.sparkSession
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    options = dict(mirrors or {})
    spread = manifest.select("url", "file_name").repartition(n, F.col("url"))
    return cut_lineage(spread.mapInPandas(
        lambda it: fetch_partition(it, landing, retries, backoff, timeout, options), RESULT_SCHEMA))
