"""Streaming jobs: running class counts, daily download success counts,
continuous image ingest and exactly-once feedback appends.

Each job runs its query to the end of the available input
(``availableNow``) and returns the published result as a batch DataFrame.
Run again with the same ``out_dir`` and it resumes from its checkpoint:
rows already processed are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.functions.columns import sha256_hex
from boxset.functions.vocab import SERVING_RUN, TARGETS
from boxset.operators import annotate as A
from boxset.operators import store
from boxset.operators.labels import resolve_classes, to_pixels
from boxset.operators.ranking import with_global_rank
from boxset.plans.ingest import uploads
from boxset.session import new_output_dir, read_table, table_path
from boxset.sinks import files
from boxset.streaming.runner import batch_sink, latest_per_key, read_stream, run_until_done

DAY_MICROS = 86_400_000_000

STREAM_CLASS_COUNTS_SQL = """
SELECT t.target, CAST(count(*) AS BIGINT) AS boxes, CAST(count(DISTINCT b.image_id) AS BIGINT) AS images
FROM box_annotations b JOIN (SELECT label_id, lower(label_text) AS target FROM class_names
  WHERE lower(label_text) IN ('car', 'truck', 'bus', 'taxi')) t ON b.label_id = t.label_id
GROUP BY t.target
"""

STREAM_FETCH_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM fetch_log)
SELECT search_query, CAST(timezone('UTC', attempted_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE http_status = 200 AND starts_with(lower(content_type), 'image/')) AS BIGINT)
    AS successes
FROM d GROUP BY 1, 2
"""


def stream_class_counts(spark: SparkSession, boxes_path: str, classes: DataFrame, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running boxes and distinct images per target class.

    Two queries share the source: one counts boxes per target, the other
    drops repeated (target, image) pairs and counts the rest. Both publish
    their updated rows after every micro-batch."""
    targets = resolve_classes(classes, TARGETS).select("label_id", "target")
    for kind in ("boxes", "images"):
        rows = read_stream(spark, boxes_path, max_files_per_trigger).select(
            "image_id", "label_id").join(targets, "label_id")
        if kind == "boxes":
            counts = rows.groupBy("target").agg(F.count(F.lit(1)).alias("boxes"))
        else:
            counts = (rows.dropDuplicates(["target", "image_id"])
                      .groupBy("target").agg(F.count(F.lit(1)).alias("images")))
        run_until_done(counts.writeStream.outputMode("update")
                       .foreachBatch(batch_sink(f"{out_dir}/{kind}")), f"{out_dir}/_checkpoints/{kind}")
    boxes = latest_per_key(spark, f"{out_dir}/boxes", ["target"])
    images = latest_per_key(spark, f"{out_dir}/images", ["target"])
    return boxes.join(images, "target", "left").select(
        "target", F.col("boxes").cast("bigint"), F.coalesce("images", F.lit(0)).cast("bigint").alias("images"))


def _fetch_success():
    return F.coalesce((F.col("http_status") == 200)
                      & F.lower(F.col("content_type")).startswith("image/"), F.lit(False))


def stream_fetch_summary(spark: SparkSession, log_path: str, out_dir: str,
                         lateness: str = "7 days 1 second", max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """Per query and UTC day: distinct attempts and successes.

    Event time is attempted_at with a watermark of ``lateness``; exact
    repeats are dropped within it, and the state of days older than the
    watermark is discarded."""
    log = read_stream(spark, log_path, max_files_per_trigger).withWatermark("attempted_at", lateness)
    distinct = log.dropDuplicates(log.columns)
    daily = (distinct.groupBy("search_query", F.window("attempted_at", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(_fetch_success()).alias("successes"))
             .select("search_query",
                     F.date_from_unix_date(F.floor(F.unix_micros("w.start") / DAY_MICROS).cast("int"))
                     .alias("day"), "attempts", "successes"))
    run_until_done(daily.writeStream.outputMode("update")
                   .foreachBatch(batch_sink(f"{out_dir}/daily")), f"{out_dir}/_checkpoints/daily")
    return latest_per_key(spark, f"{out_dir}/daily", ["search_query", "day"]).select(
        "search_query", "day", F.col("attempts").cast("bigint"), F.col("successes").cast("bigint"))


def _ingest_batch(out_dir: str):
    def apply(df: DataFrame, batch_id: int) -> None:
        checked = store.inspect_blobs(df.filter(F.col("source") == "bulk"))
        checked.filter(~F.col("ok")).select("image_id", "file_name", "batch_id", "received_at",
                                            "reason") \
            .write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}")
        winners = store.latest_per_image(checked.filter(F.col("ok")), extra=())
        (winners.withColumn("content_sha256", sha256_hex("content"))
         .write.mode("overwrite").parquet(f"{out_dir}/versions/batch={batch_id}"))
    return apply


def image_store_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current image store: per image the newest version over all applied
    micro-batches (latest received_at, then batch_id, then content)."""
    versions = spark.read.parquet(f"{out_dir}/versions")
    best = F.max(F.struct("received_at", "batch_id", "content", "content_sha256")).alias("w")
    return versions.groupBy("image_id").agg(best).select(
        "image_id", "w.received_at", "w.batch_id", "w.content_sha256", "w.content")


def stream_image_ingest(spark: SparkSession, blobs_path: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously ingest bulk files into a merge-on-read image store:
    each micro-batch writes its readable winners and its rejects under its
    batch id; the store view picks the newest version per image."""
    source = read_stream(spark, blobs_path, max_files_per_trigger)
    run_until_done(source.writeStream.foreachBatch(_ingest_batch(out_dir)),
                   f"{out_dir}/_checkpoints/ingest")
    return image_store_view(spark, out_dir).drop("content")


def _feedback_batch(out_dir: str):
    def apply(df: DataFrame, batch_id: int) -> None:
        rows = A.feedback_rows(to_pixels(df))
        order = [F.col(c) for c in ("image_id", "label_name", "confidence", "x_min", "x_max",
                                    "y_min", "y_max")]
        ranked = with_global_rank(rows, order, F.substring("image_id", 1, 2), rank_col="_r",
                                  sub_bucket=F.struct("image_id", "label_name", "confidence"))
        # ids: the micro-batch id in the high bits, the rank within the batch below;
        # room for two billion rows in each of four billion batches
        base = F.lit((batch_id + 1) << 31).cast("bigint")
        (ranked.withColumn("id", base + F.col("_r")).select(*A.FEEDBACK_COLUMNS)
         .write.mode("overwrite").parquet(f"{out_dir}/feedback/batch={batch_id}"))
    return apply


def stream_feedback_append(spark: SparkSession, detections_path: str, blobs: DataFrame,
                           out_dir: str, run_id: str = SERVING_RUN, min_conf: float = 0.5,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the serving run's qualifying detections to the feedback table
    as they arrive, exactly once per micro-batch.

    Upload sizes (latest readable upload per image) are computed once and
    written, so each micro-batch joins a small stored table instead of
    decoding the uploads again."""
    sizes_path = f"{out_dir}/upload_sizes"
    if not _exists(spark, sizes_path):
        files.write_parquet(store.latest_per_image(uploads(blobs))
                            .select("image_id", "width", "height"), sizes_path)
    sizes = spark.read.parquet(sizes_path)
    dets = (read_stream(spark, detections_path, max_files_per_trigger)
            .filter((F.col("run_id") == run_id) & A.passes_confidence(min_conf))
            .join(sizes, "image_id"))
    run_until_done(dets.writeStream.foreachBatch(_feedback_batch(out_dir)),
                   f"{out_dir}/_checkpoints/feedback")
    return spark.read.parquet(f"{out_dir}/feedback").drop("batch")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder was already written (by an earlier run)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


# --- jobs over a folder of tables ---------------------------------------------

def stream_class_counts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Running box and image counts per target class from the box stream."""
    out_dir = out_dir or new_output_dir(spark, "stream_class_counts")
    return stream_class_counts(spark, table_path(tables_dir, "box_annotations"),
                               read_table(spark, tables_dir, "class_names"), out_dir)


def stream_fetch_summary_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Per-query, per-day download counts from the streamed download log."""
    out_dir = out_dir or new_output_dir(spark, "stream_fetch_summary")
    return stream_fetch_summary(spark, table_path(tables_dir, "fetch_log"), out_dir)


def stream_image_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Image store built from the streamed bulk files."""
    out_dir = out_dir or new_output_dir(spark, "stream_image_ingest")
    return stream_image_ingest(spark, table_path(tables_dir, "image_blobs"), out_dir)


def stream_feedback_append_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                               ) -> DataFrame:
    """Feedback rows appended from the streamed detections."""
    out_dir = out_dir or new_output_dir(spark, "stream_feedback_append")
    return stream_feedback_append(spark, table_path(tables_dir, "model_detections"),
                                  read_table(spark, tables_dir, "image_blobs"), out_dir)
