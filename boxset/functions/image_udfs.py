"""Arrow-batched Spark wrappers around the picture helpers.

``picture_info`` is a scalar pandas UDF (small struct output per row).
Pixel outputs can be large (224 x 224 x 3 bytes per row), so ``with_pixels``
runs through ``mapInArrow`` and emits small record batches instead of one
batch per input batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxset.functions import imaging
from boxset.session import stage

INFO_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

PIXEL_BATCH_ROWS = 64
PIXEL_BATCH_BYTES = 4 << 20


@F.pandas_udf(INFO_TYPE)
def _picture_info(content: pd.Series) -> pd.DataFrame:
    rows = [imaging.inspect(b) for b in content]
    out = pd.DataFrame(rows, columns=["ok", "width", "height", "channels", "reason"])
    for c in ("width", "height", "channels"):
        out[c] = out[c].astype("Int32")
    return out


def picture_info(content) -> Column:
    """Struct (ok, width, height, channels, reason) describing file bytes."""
    return _picture_info(F.col(content) if isinstance(content, str) else content)


def spread(df: DataFrame) -> DataFrame:
    """Give per-picture Python work at least one task per core: inputs read
    from fewer splits than the cluster's parallelism (a small table in one
    file) are spread round-robin; large inputs are left as they are."""
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        return df
    return df.repartition(parallelism) if partitions < parallelism else df


def decoded_slices(batches: Iterable[pa.RecordBatch], content: str = "content", width: int | None = None,
                   height: int | None = None, rows: int = PIXEL_BATCH_ROWS
                   ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray | None]]]:
    """Pieces of the batches with their pictures as height x width x 3 arrays, stretched to
    width x height when both are given; None where the bytes cannot be decoded here.

    A piece has ``rows`` rows at most and ends sooner once its pictures hold
    ``PIXEL_BATCH_BYTES``: a task needs the same memory for few and for many pictures."""
    for batch in batches:
        first, pictures, held = 0, [], 0
        for raw in batch.column(content):
            rgb = imaging.decode_rgb(raw.as_py())
            if rgb is not None and width and height:
                rgb = imaging.resize_bilinear(rgb, width, height)
            pictures.append(rgb)
            held += 0 if rgb is None else rgb.nbytes
            if len(pictures) == rows or held >= PIXEL_BATCH_BYTES:
                yield batch.slice(first, len(pictures)), pictures
                first, pictures, held = first + len(pictures), [], 0
        if pictures:
            yield batch.slice(first, len(pictures)), pictures


def with_pixels(df: DataFrame, keep: Sequence[str], content: str = "content",
                width: int | None = None, height: int | None = None,
                pixels: str = "pixels") -> DataFrame:
    """Decode ``content`` to row-major 8-bit RGB, stretched to width x height
    when both are given. Output columns: ``keep``, width, height, channels
    (always 3) and ``pixels`` (null when the bytes cannot be decoded here)."""
    keep = list(keep)
    in_schema = df.select(*keep).schema
    fields = [f for f in in_schema.fields if f.name not in ("width", "height", "channels", pixels)]
    out_schema = T.StructType(fields + [
        T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()),
        T.StructField("channels", T.IntegerType()), T.StructField(pixels, T.BinaryType())])
    names = [f.name for f in fields]

    def convert(batches):
        for rows, pictures in decoded_slices(batches, content, width, height):
            sizes = [(None, None, None) if x is None else (x.shape[1], x.shape[0], 3) for x in pictures]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(n) for n in names), *(pa.array(x, pa.int32()) for x in zip(*sizes)),
                 pa.array([None if x is None else x.tobytes() for x in pictures], pa.binary())],
                names=out_schema.names)

    return spread(df.select(*names, content)).mapInArrow(convert, out_schema)


JPEG_START = bytearray(b"\xff\xd8\xff")
#: JPEG files that one folder holds and one read lists.
FOLDER_FILES = 10_000


def is_jpeg(content: str = "content") -> Column:
    return F.substring(F.col(content), 1, 3) == F.lit(JPEG_START)


def jpeg_as_png(df: DataFrame, staging_dir: str, content: str = "content", width: int | None = None,
                height: int | None = None, folder_files: int = FOLDER_FILES) -> DataFrame:
    """The same rows with JPEG content replaced by PNG files of the decoded pictures,
    stretched to width x height when both are given; null for broken JPEGs.

    JPEG files need a codec, which Spark's ``image`` source has. It reads files, so
    each distinct content is written once as ``<sha256>.jpg`` under
    ``staging_dir`` (a new folder on shared storage). The source lists the files
    it reads on the driver; it therefore reads folders of about ``folder_files`` files
    one after another. All this happens at once, not when the result is used."""
    from boxset.sinks.named_files import write_named_files
    from boxset.sources.files import read_pictures

    spark = df.sparkSession
    others, jpeg = df.filter(~is_jpeg(content)), df.filter(is_jpeg(content))
    jpeg = jpeg.withColumn("_digest", F.sha2(F.col(content), 256))
    files = stage(jpeg.select("_digest", F.col(content).alias("data")).dropDuplicates(["_digest"]), "jpeg-files")
    folders = -(-files.count() // folder_files)
    if not folders:
        return others
    folder = F.pmod(F.xxhash64("_digest"), F.lit(folders)).cast("string")
    written = write_named_files(files.select(F.concat(folder, F.lit("/"), "_digest", F.lit(".jpg")).alias("path"), "data"),
                                staging_dir).groupBy(F.substring_index("path", "/", 1).alias("folder")).count().collect()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for row in written:
        (read_pictures(spark, f"{staging_dir}/{row['folder']}", width, height, recursive=False, as_png=True, tasks=tasks)
         .select(F.regexp_extract("path", r"([0-9a-f]{64})[.]jpg$", 1).alias("_digest"), F.col("pixels").alias("_png"))
         .write.mode("append").parquet(f"{staging_dir}/png"))
    # small on disk, pictures can still be too large to send to every executor
    pictures = spark.read.parquet(f"{staging_dir}/png").hint("merge")
    decoded = jpeg.drop(content).join(pictures, "_digest", "left").withColumnRenamed("_png", content)
    return others.unionByName(decoded.select(*df.columns))


def with_pixels_any(df: DataFrame, keep: Sequence[str], staging_dir: str,
                    content: str = "content", width: int | None = None,
                    height: int | None = None) -> DataFrame:
    """``with_pixels`` for PNG and JPEG content; ``jpeg_as_png`` tells how JPEG files are read."""
    names = dict.fromkeys([*keep, content])
    return with_pixels(jpeg_as_png(df.select(*names), staging_dir, content, width, height),
                       keep, content, width, height)
