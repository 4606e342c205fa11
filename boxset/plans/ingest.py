"""Ingest jobs: received image files, the image store and the label table.

Readability means the bytes form a complete JPEG or PNG picture, whatever
the file name says; it is decided once per row by an Arrow-batched UDF.
Stores are written as new Parquet folders; a job never writes over its
input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.functions.columns import sha256_hex
from boxset.functions.image_udfs import with_pixels, with_pixels_any
from boxset.operators import store
from boxset.operators.labels import CORNERS, target_boxes, to_pixels
from boxset.session import new_output_dir, read_table
from boxset.sinks import files
from boxset.sources import manifest

IMAGE_UPSERT_SQL = """
WITH v AS (
  SELECT image_id, batch_id, arg_max(content, (received_at, content)) AS content,
         max(received_at) AS received_at
  FROM image_blobs WHERE source = 'bulk' GROUP BY image_id, batch_id),
b AS (SELECT batch_id, min(received_at) AS batch_start FROM image_blobs WHERE source = 'bulk'
      GROUP BY batch_id),
r AS (SELECT v.*, row_number() OVER (PARTITION BY image_id ORDER BY b.batch_start DESC, v.batch_id DESC) AS rn
      FROM v JOIN b USING (batch_id))
SELECT image_id, batch_id, received_at, sha256(content) AS content_sha256 FROM r WHERE rn = 1
"""

CONTENT_DUPLICATES_SQL = """
WITH d AS (SELECT sha256(content) AS content_sha256, image_id FROM image_blobs WHERE octet_length(content) > 0)
SELECT content_sha256, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT image_id) AS BIGINT) AS n_ids,
       list_sort(list(DISTINCT image_id)) AS image_ids
FROM d GROUP BY content_sha256 HAVING count(DISTINCT image_id) >= 2
"""

MEDIA_LISTING_SQL = """
SELECT file_name, regexp_replace(file_name, '^([.]*[^.].*)[.][^.]*$', '\\1') AS stem, source, batch_id
FROM image_blobs WHERE suffix(file_name, '.jpg')
"""


def _blobs(spark, tables_dir):
    return read_table(spark, tables_dir, "image_blobs")


def _boxes(spark, tables_dir):
    return read_table(spark, tables_dir, "box_annotations")


def _classes(spark, tables_dir):
    return read_table(spark, tables_dir, "class_names")


def image_decode_check_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Decodability, size and channels of every received file, with a reject
    reason; decodable pictures are also written converted to three channels
    and rejects to their own table."""
    out_dir = out_dir or new_output_dir(spark, "image_decode_check")
    checked = store.inspect_blobs(_blobs(spark, tables_dir)).select(
        "image_id", "file_name", "batch_id", "ok", "width", "height", "channels", "reason",
        "content")
    path = files.write_parquet(checked, f"{out_dir}/checked.parquet")
    done = spark.read.parquet(path)
    files.write_parquet(done.filter(~F.col("ok")).drop("content"), f"{out_dir}/rejects.parquet")
    pictures = with_pixels_any(done.filter(F.col("ok")), ["image_id", "file_name", "batch_id"],
                               f"{out_dir}/jpeg")
    files.write_parquet(pictures, f"{out_dir}/pictures.parquet", files.PIXEL_ROW_GROUP_BYTES)
    return done.drop("content")


def images_without_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored images that carry no target-class box."""
    ids = store.stored_image_ids(_blobs(spark, tables_dir))
    tb = target_boxes(_boxes(spark, tables_dir), _classes(spark, tables_dir))
    return ids.join(tb.select("image_id"), "image_id", "left_anti")


def orphan_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images with target boxes but no stored readable image, with their
    box counts."""
    ids = store.stored_image_ids(_blobs(spark, tables_dir))
    tb = target_boxes(_boxes(spark, tables_dir), _classes(spark, tables_dir))
    return (tb.join(ids, "image_id", "left_anti").groupBy("image_id")
            .agg(F.count(F.lit(1)).alias("box_count")))


def pixel_boxes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer pixel corners of every box of a stored image, scaled by the
    decoded size of the image's winning bulk file."""
    sizes = store.latest_per_image(store.readable(_blobs(spark, tables_dir), "bulk")) \
        .select("image_id", "width", "height")
    boxes = _boxes(spark, tables_dir).join(sizes, "image_id")
    return to_pixels(boxes).select("image_id", "label_id", "width", "height",
                                   "x1", "y1", "x2", "y2")


def uploads(blobs: DataFrame) -> DataFrame:
    """Distinct readable upload rows with their decoded size."""
    return store.readable(blobs.filter(F.col("source") == "upload").distinct(), None)


def stored_pixel_boxes(upload_rows: DataFrame, boxes: DataFrame, classes: DataFrame) -> DataFrame:
    """Stored target boxes of each upload, by file stem, in its pixels."""
    tb = target_boxes(boxes, classes).select("image_id", "label_text", *CORNERS)
    joined = upload_rows.select("image_id", "received_at", "width", "height").join(tb, "image_id")
    return to_pixels(joined).select("image_id", "received_at", "label_text", "x1", "y1", "x2", "y2",
                                    F.lit(1.0).alias("confidence"))


def stored_pixel_boxes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored target boxes found for each upload, scaled to its size."""
    return stored_pixel_boxes(uploads(_blobs(spark, tables_dir)), _boxes(spark, tables_dir),
                              _classes(spark, tables_dir))


def labels_csv_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Target labels of stored images under the external CSV column names,
    also written as one CSV with a header row. The rows are written in parallel and
    their files then joined."""
    out_dir = out_dir or new_output_dir(spark, "labels_csv_export")
    ids = store.stored_image_ids(_blobs(spark, tables_dir))
    labels = (target_boxes(_boxes(spark, tables_dir), _classes(spark, tables_dir))
              .join(ids, "image_id", "left_semi").select("image_id", *CORNERS, "label_text"))
    labels = spark.read.parquet(files.write_parquet(labels, f"{out_dir}/labels.parquet"))
    files.write_labels_csv(labels, f"{out_dir}/labels_csv", single_file=False)
    files.join_csv(spark, f"{out_dir}/labels_csv", f"{out_dir}/labels.csv")
    return labels.select(*[F.col(s).alias(d) for s, d in files.LABEL_CSV_COLUMNS])


def label_append_job(spark: SparkSession, tables_dir: str, replace: bool = False,
                     table_dir: str | None = None) -> DataFrame:
    """Append the target boxes of stored images to a label table with new
    serial ids. Starts from an empty table unless ``table_dir`` holds one.
    Returns the appended rows."""
    ids = store.stored_image_ids(_blobs(spark, tables_dir))
    batch = store.stored_label_batch(_boxes(spark, tables_dir), _classes(spark, tables_dir), ids)
    table = spark.read.parquet(table_dir) if table_dir else None
    nxt = store.append_labels(table, batch, replace)
    if table is None:
        return nxt
    return nxt.join(table.select("id"), "id", "left_anti")


def image_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store state after applying every bulk batch in arrival order."""
    bulk = _blobs(spark, tables_dir).filter(F.col("source") == "bulk")
    return store.upsert_batches(bulk).select(
        "image_id", "batch_id", "received_at", sha256_hex("content").alias("content_sha256"))


def image_insert_new_job(spark: SparkSession, tables_dir: str, key_by: str = "content"
                         ) -> DataFrame:
    """Crawl store after inserting readable crawled images whose key is new."""
    crawl = store.readable(_blobs(spark, tables_dir), "crawl")
    key = sha256_hex("content") if key_by == "content" else F.col("file_name")
    return store.earliest_per_key(crawl, key)


def content_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical contents received under different image ids."""
    return store.content_duplicates(_blobs(spark, tables_dir))


def media_listing_job(spark: SparkSession, tables_dir: str, mode: str = "bulk") -> DataFrame:
    """Received files an ingest would pick up, with their stems."""
    return store.media_listing(_blobs(spark, tables_dir), mode)


def image_resize_job(spark: SparkSession, tables_dir: str, width: int = 224, height: int = 224,
                     out_dir: str | None = None) -> DataFrame:
    """Every readable picture stretched to width x height RGB; the stored
    copy keeps the original bytes next to the pixels."""
    out_dir = out_dir or new_output_dir(spark, "image_resize")
    rows = store.readable(_blobs(spark, tables_dir), None).select(
        "image_id", "batch_id", "content", F.col("content").alias("image_data"))
    resized = with_pixels_any(rows, ["image_id", "batch_id", "image_data"], f"{out_dir}/jpeg",
                              width=width, height=height)
    files.write_parquet(resized, f"{out_dir}/resized.parquet", files.PIXEL_ROW_GROUP_BYTES)
    # the result is the Arrow-batched stream itself: reading the pixel column
    # back through the vectorized Parquet reader would buffer thousands of
    # pictures per batch
    return resized.select("image_id", "batch_id", "width", "height", "channels", "pixels")


def ingest_images_labels(blobs: DataFrame, boxes: DataFrame, classes: DataFrame,
                         previous_images: DataFrame | None = None,
                         previous_labels: DataFrame | None = None,
                         size: tuple[int, int] = (224, 224), staging_dir: str | None = None):
    """Next versions of the image store and the label table, plus rejects.

    Images: per image_id the readable bulk row with the latest received_at,
    then larger batch_id, then larger content; a stored row is replaced only
    by a newer winner. Labels: target boxes of the images of this delivery, replacing
    their earlier labels, with new serial ids; labels of other images stay.
    """
    checked = store.inspect_blobs(blobs.filter(F.col("source") == "bulk"))
    rejects = checked.filter(~F.col("ok")).select("image_id", "file_name", "batch_id",
                                                  "received_at", "reason")
    parts = int(blobs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    winners = store.latest_per_image(checked.filter(F.col("ok")), extra=(), partitions=parts)
    delivered = winners.select("image_id")
    if previous_images is not None:
        both = previous_images.select("image_id", "received_at", "batch_id",
                                      F.col("image_data").alias("content")).unionByName(
            winners.select("image_id", "received_at", "batch_id", "content"))
        winners = store.latest_per_image(both, extra=(), partitions=parts)
    keep = ["image_id", "received_at", "batch_id", "image_data"]
    source = winners.withColumn("image_data", F.col("content"))
    if staging_dir:
        images = with_pixels_any(source, keep, staging_dir, width=size[0], height=size[1])
    else:
        images = with_pixels(source, keep, width=size[0], height=size[1])
    images = images.withColumn("content_sha256", sha256_hex("image_data"))
    batch = store.stored_label_batch(boxes, classes, delivered)
    labels = store.append_labels(previous_labels, batch, replace=True, images=delivered)
    return images, labels, rejects


def ingest_images_labels_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             previous_dir: str | None = None) -> DataFrame:
    """Ingest readable bulk images and their target labels; re-running on
    the same or already seen batches gives the same store."""
    out_dir = out_dir or new_output_dir(spark, "ingest_images_labels")
    prev_images = spark.read.parquet(f"{previous_dir}/images") if previous_dir else None
    prev_labels = spark.read.parquet(f"{previous_dir}/labels") if previous_dir else None
    images, labels, rejects = ingest_images_labels(
        _blobs(spark, tables_dir), _boxes(spark, tables_dir), _classes(spark, tables_dir),
        prev_images, prev_labels, staging_dir=f"{out_dir}/jpeg")
    files.write_parquet(images, f"{out_dir}/images", files.PIXEL_ROW_GROUP_BYTES)
    files.write_parquet(labels, f"{out_dir}/labels")
    files.write_parquet(rejects, f"{out_dir}/rejects")
    stored = spark.read.parquet(f"{out_dir}/images")
    counts = spark.read.parquet(f"{out_dir}/labels").groupBy("image_id").agg(
        F.count(F.lit(1)).alias("label_count"))
    return (stored.join(counts, "image_id", "left")
            .select("image_id", "received_at", "batch_id", "content_sha256",
                    F.coalesce("label_count", F.lit(0)).cast("bigint").alias("label_count")))


def cascade_delete(images: DataFrame, labels: DataFrame, delete_ids: DataFrame):
    """Remove listed images and every label of them."""
    gone = delete_ids.select("image_id").distinct()
    return (images.join(gone, "image_id", "left_anti"),
            labels.join(gone, "image_id", "left_anti"))


def cascade_delete_job(spark: SparkSession, tables_dir: str, list_name: str = "holdout_images.txt",
                       out_dir: str | None = None) -> DataFrame:
    """Delete the images of a hold-out list from the store with all their
    labels. Images and labels of the new version are written under one
    version folder, which becomes visible through its commit marker only
    after both are complete."""
    out_dir = out_dir or new_output_dir(spark, "cascade_delete")
    blobs, boxes, classes = _blobs(spark, tables_dir), _boxes(spark, tables_dir), \
        _classes(spark, tables_dir)
    images = store.stored_image_ids(blobs)
    labels = store.stored_label_batch(boxes, classes, images)
    parsed = manifest.parse_manifest(read_table(spark, tables_dir, "image_manifest"))
    listed = parsed.filter((F.col("list_name") == list_name) & F.col("valid")).select("image_id")
    kept_images, kept_labels = cascade_delete(images, labels, listed)
    version = f"{out_dir}/v1"
    files.write_parquet(kept_images, f"{version}/images")
    files.write_parquet(kept_labels, f"{version}/labels")
    spark.createDataFrame([("v1",)], "value string").coalesce(1).write.text(f"{out_dir}/_committed")
    counts = spark.read.parquet(f"{version}/labels").groupBy("image_id").agg(
        F.count(F.lit(1)).alias("label_count"))
    return (spark.read.parquet(f"{version}/images").join(counts, "image_id", "left")
            .select("image_id", F.coalesce("label_count", F.lit(0)).cast("bigint").alias("label_count")))
