"""Image and label store semantics as pure DataFrame functions.

The stores are versioned folders of Parquet rather than a database: an
operator computes the next version of a table from the current one and a
batch, and a job writes that version to a new folder. Keys are decided by
aggregations (``max`` of a struct whose leading fields are the tie-breaks),
which combine partially on the map side, so a key received many times costs
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxset.functions.columns import file_stem, sha256_hex
from boxset.functions.image_udfs import picture_info
from boxset.operators.labels import CORNERS, target_boxes
from boxset.operators.ranking import hash_bucket, with_global_rank


def inspect_blobs(blobs: DataFrame, content: str = "content") -> DataFrame:
    """Add ok, width, height, channels and reason of each received file."""
    return (blobs.withColumn("_info", picture_info(content))
            .select("*", "_info.ok", "_info.width", "_info.height", "_info.channels",
                    "_info.reason").drop("_info"))


def readable(blobs: DataFrame, source: str | None = "bulk") -> DataFrame:
    """Rows of one source whose content is a complete JPEG or PNG picture,
    with its decoded size."""
    rows = blobs if source is None else blobs.filter(F.col("source") == source)
    return inspect_blobs(rows).filter(F.col("ok"))


def stored_image_ids(blobs: DataFrame) -> DataFrame:
    """Distinct ids of readable bulk images: the ids the image store holds."""
    return readable(blobs, "bulk").select("image_id").distinct()


def latest_per_image(rows: DataFrame, extra=("width", "height"), partitions: int | None = None
                     ) -> DataFrame:
    """The winning row per image_id: latest received_at, then larger
    batch_id, then larger content bytes.

    ``partitions`` fixes the number of output partitions (the grouping then
    reuses that hash partitioning). Callers that decode or resize the
    winners in Python pass it, because adaptive execution would otherwise
    merge the small aggregated rows into very few tasks just before the
    expensive per-picture step."""
    if partitions:
        rows = rows.repartition(partitions, "image_id")
    order = ["received_at", "batch_id", "content"]
    keep = [c for c in ("source", "file_name", *extra) if c in rows.columns]
    best = F.max(F.struct(*order, *keep)).alias("w")
    return rows.groupBy("image_id").agg(best).select("image_id", "w.*")


def upsert_batches(blobs: DataFrame) -> DataFrame:
    """Apply batches to a store in arrival order: batches by earliest
    received_at, then batch_id; within a batch a key's version is its row
    with the latest received_at, then larger content; a later batch's
    version replaces an earlier one. One row per image_id."""
    versions = (blobs.groupBy("image_id", "batch_id")
                .agg(F.max(F.struct("received_at", "content")).alias("v")))
    batch_order = blobs.groupBy("batch_id").agg(F.min("received_at").alias("batch_start"))
    ordered = versions.join(batch_order, "batch_id")
    final = (ordered.groupBy("image_id")
             .agg(F.max(F.struct("batch_start", "batch_id", "v")).alias("f")))
    return final.select("image_id", F.col("f.batch_id").alias("batch_id"),
                        F.col("f.v.received_at").alias("received_at"),
                        F.col("f.v.content").alias("content"))


def upsert(table: DataFrame, batch: DataFrame, key: str = "image_id") -> DataFrame:
    """Insert-or-replace: keys of ``batch`` replace the stored rows."""
    return table.join(batch.select(key), key, "left_anti").unionByName(batch)


def insert_new(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Insert only the keys that are absent; stored rows always win."""
    return table.unionByName(batch.join(table.select(key), key, "left_anti"))


def earliest_per_key(rows: DataFrame, key_col) -> DataFrame:
    """First row per key by received_at, then batch_id, then file_name."""
    keyed = rows.withColumn("store_key", key_col)
    first = F.min(F.struct("received_at", "batch_id", "file_name", "image_id")).alias("f")
    return keyed.groupBy("store_key").agg(first).select(
        "store_key", "f.image_id", "f.file_name", "f.received_at")


def append_labels(table: DataFrame | None, batch: DataFrame, replace: bool = False,
                  images: DataFrame | None = None) -> DataFrame:
    """New label rows with serial ids above every id already stored.

    ``batch`` holds image_id, the four corners and label_name. With
    ``replace`` the stored labels of the batch's images are dropped first
    (and ids continue above the old maximum, so ids are never reused);
    ``images`` lists the image ids to replace instead, so that images whose
    boxes are all gone lose their old labels too.
    Returns the next version of the table.
    """
    start = F.lit(0).cast("bigint")
    base = table
    if table is not None:
        # a single scalar reaches the driver: the current largest id
        start = F.lit(int(table.agg(F.max("id")).first()[0] or 0)).cast("bigint")
        if replace:
            base = table.join((batch if images is None else images).select("image_id").distinct(),
                              "image_id", "left_anti")
    order = [F.col("image_id"), F.col("label_name"), *[F.col(c) for c in CORNERS]]
    # ids only need to be unique: buckets by a hash of the whole row spread
    # an image with very many labels over all buckets
    row_hash = F.md5(F.concat_ws("|", "image_id", "label_name",
                                 *[F.col(c).cast("string") for c in CORNERS]))
    ranked = with_global_rank(batch.select("image_id", *CORNERS, "label_name"), order,
                              hash_bucket(row_hash, 3), rank_col="_rank")
    new = ranked.select((start + F.col("_rank")).alias("id"), "image_id", *CORNERS, "label_name")
    return new if base is None else base.select(new.columns).unionByName(new)


def stored_label_batch(boxes: DataFrame, classes: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Target boxes of stored images in the label table's column names."""
    return (target_boxes(boxes, classes).join(stored_ids, "image_id", "left_semi")
            .select("image_id", *CORNERS, F.col("label_text").alias("label_name")))


def content_duplicates(blobs: DataFrame) -> DataFrame:
    """Digests of non-empty contents held by at least two image ids."""
    digests = (blobs.filter(F.length("content") > 0)
               .select(sha256_hex("content").alias("content_sha256"), "image_id"))
    per_id = digests.groupBy("content_sha256", "image_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_id.groupBy("content_sha256")
            .agg(F.sum("n").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("n_ids"),
                 F.sort_array(F.collect_list("image_id")).alias("image_ids"))
            .filter(F.col("n_ids") >= 2))


def media_listing(blobs: DataFrame, mode: str = "bulk") -> DataFrame:
    """Received files an ingest picks up by extension, with their stem.

    'bulk' keeps names ending in '.jpg' exactly; 'crawl' keeps names whose
    lower-case form ends in '.png', '.jpg' or '.jpeg'."""
    name = F.col("file_name")
    if mode == "bulk":
        keep = name.endswith(".jpg")
    elif mode == "crawl":
        low = F.lower(name)
        keep = low.endswith(".png") | low.endswith(".jpg") | low.endswith(".jpeg")
    else:
        raise ValueError(f"unknown listing mode {mode!r}")
    return blobs.filter(keep).select("file_name", file_stem("file_name").alias("stem"),
                                     "source", "batch_id")
