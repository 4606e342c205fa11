"""Fetching bytes behind URLs and reading key frames out of videos.

Both steps call the outside world, so they run as Arrow-batched Python
over rows that Spark has spread evenly across tasks. Failures become rows
(ok = false with the error) instead of failed tasks, and each task uses a
small thread pool, so a slow host delays only its own requests.
"""

from __future__ import annotations

import concurrent.futures
import time
import urllib.request
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxset.operators.grouping import scan_groups

FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("ok", T.BooleanType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("content_type", T.StringType()),
    T.StructField("content", T.BinaryType()), T.StructField("error", T.StringType())])

Fetcher = Callable[[str, float], tuple]


def url_fetcher(url: str, timeout: float) -> tuple:
    """(ok, status, content type, bytes, error) of one GET request.

    Other schemes than http and https fail: an address from a search response
    must not read files of the worker."""
    if not url.lower().startswith(("http://", "https://")):
        return False, None, None, None, "unsupported address"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            data = resp.read()
            status = getattr(resp, "status", None)
            ctype = resp.headers.get("Content-Type") if resp.headers else None
            ok = status in (None, 200)
            return ok, status, ctype, data, None if ok else f"status {status}"
    except Exception as exc:
        status = getattr(exc, "code", None)
        return False, status if isinstance(status, int) else None, None, None, \
            f"{type(exc).__name__}: {exc}"


def fetch_objects(urls: DataFrame, keys: Sequence[str], fetcher: Fetcher = url_fetcher,
                  threads: int = 10, timeout: float = 10.0, pause: float = 0.0,
                  partitions: int | None = None, tasks_per_host: int | None = None) -> DataFrame:
    """Fetch the bytes behind ``url`` for every row, keeping ``keys``.

    Rows are spread round-robin over ``partitions`` tasks; each task runs
    ``threads`` requests at a time, optionally pausing ``pause`` seconds
    between submissions to be polite to one host. ``tasks_per_host`` deals the
    addresses of a host to so many tasks at most, which bounds how often all tasks
    together ask it: tasks_per_host / pause requests a second."""
    keys = [k for k in keys if k != "url"]
    key_fields = [f for f in urls.select(*keys).schema.fields]
    schema = T.StructType(key_fields + list(FETCH_SCHEMA.fields))
    n = partitions or urls.sparkSession.sparkContext.defaultParallelism
    spread = urls.select(*keys, "url")
    if tasks_per_host:
        host = F.lower(F.regexp_extract("url", r"^[A-Za-z]+://(?:[^/@]*@)?([^/:?#]*)", 1))
        spread = spread.repartition(n, host, F.pmod(F.xxhash64("url"), F.lit(tasks_per_host)))
    else:
        spread = spread.repartition(n)

    def run(batches):
        with concurrent.futures.ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                futures = []
                for u in pdf["url"].tolist():
                    futures.append(pool.submit(fetcher, u, timeout))
                    if pause:
                        time.sleep(pause)
                results = [f.result() for f in futures]
                out = pdf[keys + ["url"]].copy()
                out["ok"] = [r[0] for r in results]
                out["http_status"] = pd.array([r[1] for r in results], dtype="Int32")
                out["content_type"] = [r[2] for r in results]
                out["content"] = [r[3] for r in results]
                out["error"] = [r[4] for r in results]
                yield out[[f.name for f in schema.fields]]

    return spread.mapInPandas(run, schema)


class NoVideoDecoder:
    """Frame reader used when no video decoder is installed: every planned
    frame is reported as unreadable, so the plan's numbering shows gaps."""

    def __call__(self, video: dict, frame_indices: list[int]) -> list[tuple]:
        return [(i, None, "no video decoder available") for i in frame_indices]


FrameReader = Callable[[dict, list[int]], list[tuple]]

FRAME_SCHEMA = T.StructType([
    T.StructField("video_id", T.LongType()), T.StructField("i", T.IntegerType()),
    T.StructField("frame_index", T.LongType()), T.StructField("frame_name", T.StringType()),
    T.StructField("ok", T.BooleanType()), T.StructField("frame", T.BinaryType()),
    T.StructField("error", T.StringType())])


def extract_frames(plan: DataFrame, reader_factory: Callable[[], FrameReader] = NoVideoDecoder
                   ) -> DataFrame:
    """Read the planned frames of each video with one reader call per video.

    ``plan`` holds video_id, video_name, source_url, i, frame_index and
    frame_name (see ``crawl.frame_plan``). A video's plan has a fixed,
    small number of rows, so grouping by video is bounded."""
    reader = None

    def step(key, rows):
        nonlocal reader
        if reader is None:
            reader = reader_factory()
        video = {"video_id": key[0], "video_name": rows[0][0], "source_url": rows[0][1]}
        frames = {idx: (data, err) for idx, data, err in reader(video, [r[3] for r in rows])}
        for name, url, i, idx, frame_name in rows:
            data, err = frames.get(idx, (None, "frame not returned"))
            yield key[0], i, idx, frame_name, data is not None, data, err

    return scan_groups(plan.withColumn("i", F.col("i").cast("int")), ["video_id"], ["i"],
                       ["video_name", "source_url", "i", "frame_index", "frame_name"], step,
                       FRAME_SCHEMA)
