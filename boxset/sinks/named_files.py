"""Write one named file per row (dataset images, label files).

Spark's own writers choose part-file names, but a training dataset needs
exact names such as ``labels/train/<image_id>.txt``. Each task writes its
rows through ``pyarrow.fs`` (local, HDFS or object-store paths) to a
temporary name and then moves it into place, so a retried or speculative
task never leaves a partial file and rewriting a file is idempotent.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LISTING_SCHEMA = "path string, bytes bigint"


def filesystem_of(root: str):
    """The storage that a path or web address lies in, and the path within it."""
    from pyarrow import fs
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
        return fs.LocalFileSystem(), root
    if "://" in root:
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), root


def write_named_files(files: DataFrame, root: str, path_col: str = "path",
                      data_col: str = "data") -> DataFrame:
    """Write ``data_col`` (binary) of each row to ``root/<path_col>``.

    Returns a lazy listing (path, bytes); the files are written when it is
    evaluated, so callers persist the listing with a single action."""

    def write(batches):
        filesystem, base = filesystem_of(root)
        made = set()
        for pdf in batches:
            sizes = []
            for rel, data in zip(pdf[path_col], pdf[data_col]):
                if str(rel).startswith("/") or ".." in str(rel).split("/"):
                    raise ValueError(f"file name {rel!r} leads out of the folder")
                data = bytes(data) if data is not None else b""
                final = f"{base.rstrip('/')}/{rel}"
                folder = final.rsplit("/", 1)[0]
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                tmp = f"{folder}/.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(data)
                filesystem.move(tmp, final)
                sizes.append(len(data))
            yield pd.DataFrame({"path": pdf[path_col].astype(str), "bytes": sizes})

    return files.select(F.col(path_col), F.col(data_col)).mapInPandas(write, LISTING_SCHEMA)
