"""Downloading a curated selection of images, with labels for what arrived.

Every run logs what it fetched. The next run asks only for what is still
missing, so a stopped download goes on where it was and failures are tried
again without fetching anything twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.operators import media
from boxset.operators.labels import target_boxes
from boxset.plans.curation import MANIFEST_PARSE_SQL, TARGET_BOXES_SQL
from boxset.session import new_output_dir, read_table, stage
from boxset.sinks import files
from boxset.sinks.named_files import write_named_files
from boxset.sinks.versions import Versions
from boxset.sources import manifest

DOWNLOAD_SELECTION_SQL = f"""
WITH s AS (SELECT DISTINCT split, image_id FROM ({MANIFEST_PARSE_SQL})
           WHERE list_name = 'picked_images.txt' AND valid AND image_id <> ''),
n AS (SELECT image_id, count(*) AS n FROM ({TARGET_BOXES_SQL}) GROUP BY image_id)
SELECT split, image_id, location IS NOT NULL AS fetched, CAST(octet_length(content) AS BIGINT) AS bytes,
       CASE WHEN location IS NOT NULL THEN CAST(coalesce(n, 0) AS BIGINT) END AS label_count
FROM s LEFT JOIN remote_files ON location = split || '/' || image_id || '.jpg' LEFT JOIN n USING (image_id)
"""

#: Takes rows with ``location``; gives location, ok, content and error for each.
Fetch = Callable[[DataFrame], DataFrame]


def from_table(contents: DataFrame) -> Fetch:
    """Fetch from a table of ``location`` and ``content``, such as a mirrored bucket."""
    def fetch(wanted: DataFrame) -> DataFrame:
        found = contents.select("location", "content", F.lit(True).alias("ok"))
        return wanted.join(found, "location", "left").select(
            "location", F.coalesce("ok", F.lit(False)).alias("ok"), "content",
            F.when(F.col("ok").isNull(), F.lit("not found")).alias("error"))
    return fetch


def from_web(address: str, **options) -> Fetch:
    """Fetch ``<address>/<location>``; options are those of ``media.fetch_objects``."""
    def fetch(wanted: DataFrame) -> DataFrame:
        urls = wanted.withColumn("url", F.concat(F.lit(address.rstrip("/") + "/"), F.col("location")))
        return media.fetch_objects(urls, ["location"], **options).select("location", "ok", "content", "error")
    return fetch


def fetch_missing(wanted: DataFrame, fetch: Fetch, log: Versions, images_dir: str) -> DataFrame:
    """Fetch the wanted locations that no earlier run brought, and log every outcome.

    Each image is stored as ``<images_dir>/<location>`` before it counts as
    fetched. Returns the log's outcome per wanted location: ok, bytes and error (the
    last one that sorts highest, null once it arrived)."""
    done = log.read("fetched")
    wanted = wanted.select("location").distinct()
    missing = wanted if done is None else wanted.join(done.where("ok").select("location"), "location", "left_anti")
    results = stage(fetch(missing), "fetched")
    stage(write_named_files(results.where("ok").select(F.col("location").alias("path"), F.col("content").alias("data")),
                            images_dir), "image-files")
    log.commit({"fetched": results.select("location", "ok", F.length("content").cast("long").alias("bytes"), "error")})
    done = log.read("fetched")
    if done is None:
        done = results.select("location", "ok", F.lit(0).cast("long").alias("bytes"), "error")
    last = done.groupBy("location").agg(F.max(F.struct("ok", "bytes", "error")).alias("last"))
    return wanted.join(last, "location").select("location", "last.*")


def selected_images(lines: DataFrame, list_name: str = "picked_images.txt") -> DataFrame:
    """Distinct split and image_id of the valid lines of one image list."""
    return (manifest.parse_manifest(lines.where(F.col("list_name") == list_name))
            .where("valid AND image_id != ''").select("split", "image_id").distinct())


def download_selection_job(spark: SparkSession, tables_dir: str, fetch: Fetch | None = None,
                           list_name: str = "picked_images.txt", out_dir: str | None = None) -> DataFrame:
    """Download the images of a curated list and extract the labels of those that arrived.

    Writes under ``out_dir``: the images, the list of fetched ones, their labels as
    one CSV and the failures. With the ``out_dir`` of an earlier run only missing
    images are fetched; lists and labels are written anew in a folder per run.
    ``fetch`` reads the table ``remote_files`` by default."""
    out_dir = out_dir or new_output_dir(spark, "download_selection")
    fetch = fetch or from_table(read_table(spark, tables_dir, "remote_files"))
    location = F.concat("split", F.lit("/"), "image_id", F.lit(".jpg"))
    selection = stage(selected_images(read_table(spark, tables_dir, "image_manifest"), list_name)
                      .withColumn("location", location), "selection")
    log = Versions(spark, f"{out_dir}/log")
    outcomes = fetch_missing(selection, fetch, log, f"{out_dir}/images")
    images = stage(selection.join(outcomes, "location"), "selected-images")
    arrived = images.where("ok")
    labels = stage(target_boxes(read_table(spark, tables_dir, "box_annotations"),
                                read_table(spark, tables_dir, "class_names"))
                   .join(arrived.select("image_id"), "image_id", "left_semi"), "selected-labels")
    report = f"{out_dir}/runs/{uuid.uuid4().hex}"
    files.write_lines(arrived.select(F.concat_ws("/", "split", "image_id").alias("line")),
                      f"{report}/fetched_images", single_file=True)
    files.write_labels_csv(labels, f"{report}/labels_csv")
    files.write_parquet(images.where("NOT ok").select("split", "image_id", "error"), f"{report}/failures.parquet")
    counts = labels.groupBy("image_id").agg(F.count("*").alias("n"))
    return images.join(counts, "image_id", "left").select(
        "split", "image_id", F.col("ok").alias("fetched"), F.when(F.col("ok"), F.col("bytes")).alias("bytes"),
        F.when(F.col("ok"), F.coalesce("n", F.lit(0))).alias("label_count"))
