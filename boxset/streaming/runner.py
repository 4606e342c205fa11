"""Helpers shared by the streaming jobs.

Sinks are folders of Parquet keyed by micro-batch id: every micro-batch
overwrites ``<sink>/batch=<id>``, so a batch replayed after a failure or a
restart rewrites the same folder and is applied exactly once. Offsets and
operator state live in the query's checkpoint folder, so a stopped query
resumes where it ended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file as a glob that matches only that file."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in path or os.path.isdir(local) or any(c in path for c in "*?["):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Stream the Parquet files at ``path`` with the schema of the files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def batch_sink(path: str):
    """foreachBatch function writing each micro-batch to its own folder."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def run_until_done(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a later call with the
    same checkpoint continues from the recorded offsets."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The row of the highest micro-batch id per key in a batch-keyed sink."""
    rows = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch")
