"""Writers for the plain-file outputs that training and download tools read.

Each writer produces a Spark output folder (part files plus a _SUCCESS
marker) written through the output committer, so a failed or retried task
never leaves a partial file visible.
"""

from __future__ import annotations

import io
import shutil
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.sinks.named_files import filesystem_of

LABEL_CSV_COLUMNS = (("image_id", "ImageID"), ("x_min", "XMin"), ("x_max", "XMax"),
                     ("y_min", "YMin"), ("y_max", "YMax"), ("label_text", "LabelName_Text"))


def _one_file(df: DataFrame, single_file: bool) -> DataFrame:
    """For deliverables that tools read as one file: shuffle the finished
    rows into a single writer task (the rows above are computed in
    parallel, unlike with ``coalesce(1)``)."""
    return df.repartition(1) if single_file else df


def write_lines(lines: DataFrame, path: str, column: str = "line", single_file: bool = False
                ) -> str:
    """Write one text line per row."""
    _one_file(lines.select(F.col(column).alias("value")), single_file) \
        .write.mode("errorifexists").text(path)
    return path


def write_manifest(ids: DataFrame, path: str, split: str = "train", key: str = "image_id",
                   single_file: bool = True) -> str:
    """Write '<split>/<id>' lines, one per distinct id."""
    lines = ids.select(key).distinct().select(
        F.concat_ws("/", F.lit(split), F.col(key)).alias("line"))
    return write_lines(lines, path, single_file=single_file)


def write_labels_csv(labels: DataFrame, path: str, columns=LABEL_CSV_COLUMNS,
                     single_file: bool = True) -> str:
    """Write labels under the external column names with a header row, as
    one CSV file by default (part files in parallel otherwise)."""
    out = labels.select(*[F.col(src).alias(dst) for src, dst in columns])
    _one_file(out, single_file).write.mode("errorifexists").option("header", True).csv(path)
    return path


def join_csv(spark: SparkSession, folder: str, path: str) -> int:
    """Join the CSV files that Spark wrote to a folder into one file with one header row.

    One task copies the bytes piece by piece; the file appears when it is whole.
    Returns its size."""
    parts = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*.csv").load(folder)
             .select("path").repartition(1).sortWithinPartitions("path"))

    def copy(batches):
        storage, target = filesystem_of(path)
        draft = f"{target}.{uuid.uuid4().hex}.draft"
        first = True
        with storage.open_output_stream(draft) as out:
            for part in (x for batch in batches for x in batch.column(0).to_pylist()):
                source, name = filesystem_of(part)
                with io.BufferedReader(source.open_input_stream(name)) as rows:
                    header = rows.readline()
                    if first:
                        out.write(header)
                    first = False
                    shutil.copyfileobj(rows, out, 1 << 20)
            size = out.tell()
        storage.move(draft, target)
        yield pa.record_batch({"bytes": [size]})

    return parts.mapInArrow(copy, "bytes long").first()["bytes"]


def write_json_array(record: DataFrame, path: str) -> str:
    """Write a small result as one JSON array of objects in a single file."""
    (record.agg(F.to_json(F.collect_list(F.struct(*record.columns))).alias("value"))
     .coalesce(1).write.mode("errorifexists").text(path))
    return path


# Row-group size for tables holding pixels, so that writers and readers
# buffer a few megabytes per task instead of the 128 MB default.
PIXEL_ROW_GROUP_BYTES = 16 * 1024 * 1024


def write_parquet(df: DataFrame, path: str, row_group_bytes: int | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    writer.parquet(path)
    return path
