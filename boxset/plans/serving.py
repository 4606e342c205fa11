"""Serving jobs: detections shown for uploads, feedback logging, drawing
and batch detection."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.functions.columns import file_stem
from boxset.functions.vocab import SERVING_RUN
from boxset.operators import annotate as A
from boxset.operators import detection, store
from boxset.operators.labels import CORNERS, target_boxes, to_pixels
from boxset.operators.ranking import with_global_rank
from boxset.plans.ingest import uploads
from boxset.session import new_output_dir, read_table, stage
from boxset.sinks import files

_COLOURS = """CASE label WHEN 'Car' THEN [0, 128, 255] WHEN 'car' THEN [0, 128, 255]
  WHEN 'Vehicle registration plate' THEN [0, 204, 102] WHEN 'vehicle registration plate' THEN [0, 204, 102]
  WHEN 'Truck' THEN [255, 102, 178] WHEN 'truck' THEN [255, 102, 178]
  WHEN 'Taxi' THEN [0, 0, 255] WHEN 'taxi' THEN [0, 0, 255]
  WHEN 'Bus' THEN [255, 0, 255] WHEN 'bus' THEN [255, 0, 255]
  WHEN 'Cart' THEN [255, 255, 0] WHEN 'cart' THEN [255, 255, 0]
  WHEN 'Golf cart' THEN [255, 128, 0] WHEN 'golf cart' THEN [255, 128, 0]
  ELSE [192, 192, 192] END"""

DETECTION_FILTER_SQL = """
SELECT image_id, run_id, label, confidence,
  CASE label WHEN 'Car' THEN 0 WHEN 'Taxi' THEN 1 WHEN 'Truck' THEN 2 WHEN 'Bus' THEN 3 END AS class_id,
  x_min, x_max, y_min, y_max
FROM model_detections WHERE lower(CAST(confidence AS VARCHAR)) <> 'nan' AND confidence >= 0.5
"""

OVERLAY_CAPTIONS_SQL = f"""
SELECT image_id, run_id, label, confidence, c[1] AS red, c[2] AS green, c[3] AS blue,
  label || ' ' || CASE WHEN lower(CAST(confidence AS VARCHAR)) = 'nan' THEN 'nan'
                       ELSE printf('%.2f', confidence) END AS caption
FROM (SELECT *, {_COLOURS} AS c FROM model_detections)
"""


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def detection_filter_job(spark: SparkSession, tables_dir: str, min_conf: float = 0.5,
                         labels: Sequence[str] = ()) -> DataFrame:
    """Detections at or above a confidence threshold, of chosen labels."""
    dets = _t(spark, tables_dir, "model_detections")
    return A.filter_detections(dets, min_conf, labels).select(
        "image_id", "run_id", "label", "confidence", "class_id", *CORNERS)


def overlay_captions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drawing colour and caption of every detection."""
    return A.with_overlay(_t(spark, tables_dir, "model_detections")).select(
        "image_id", "run_id", "label", "confidence", "red", "green", "blue", "caption")


def _annotated(spark, tables_dir, run_id, min_conf, labels, load_detector=None):
    blobs = _t(spark, tables_dir, "image_blobs")
    stored = target_boxes(_t(spark, tables_dir, "box_annotations"),
                          _t(spark, tables_dir, "class_names")).select(
        "image_id", F.col("label_text").alias("label"), *CORNERS)
    ups = uploads(blobs)
    logged = _t(spark, tables_dir, "model_detections")
    if load_detector is None:
        return ups, A.annotate_uploads(ups, stored, logged, run_id, min_conf, labels)
    shown = A.annotate_uploads(ups, stored, logged.limit(0), run_id, min_conf, labels)
    found = detection.detect_boxes(ups.join(stored.select("image_id").distinct(), "image_id", "left_anti"),
                                   ["image_id", "received_at"], load_detector)
    found = A.filter_detections(found, min_conf, labels).select(
        "*", F.lit("detected").alias("origin"), A.caption().alias("caption"),
        *[(F.col(x) / F.col(size)).alias(c) for x, size, c in (
            ("x1", "width", "x_min"), ("x2", "width", "x_max"), ("y1", "height", "y_min"), ("y2", "height", "y_max"))])
    return ups, shown.unionByName(found.select(*shown.columns))


def annotate_uploads_job(spark: SparkSession, tables_dir: str, run_id: str = SERVING_RUN,
                         min_conf: float = 0.5, labels: Sequence[str] = (),
                         out_dir: str | None = None, load_detector: Callable | None = None) -> DataFrame:
    """Stored or detected boxes of every upload in pixel corners. Uploads without
    stored boxes show the logged detections of the serving run, or those of a
    detector when one is given (see ``operators.detection``). Detected
    boxes are also appended to a copy of the feedback log, with continuing
    ids, and every upload is drawn with its boxes."""
    out_dir = out_dir or new_output_dir(spark, "annotate_uploads")
    ups, shown = _annotated(spark, tables_dir, run_id, min_conf, labels, load_detector)
    shown = spark.read.parquet(files.write_parquet(shown, f"{out_dir}/shown.parquet"))
    detected = shown.filter(F.col("origin") == "detected")
    log = _t(spark, tables_dir, "feedback_log").select(*A.FEEDBACK_COLUMNS)
    files.write_parquet(log.unionByName(append_feedback(log, A.feedback_rows(detected))),
                        f"{out_dir}/feedback_log.parquet")
    drawn = A.draw_boxes(ups.select("image_id", "received_at", "content"),
                         A.with_overlay(shown), keys=("image_id", "received_at"))
    files.write_parquet(drawn, f"{out_dir}/drawn.parquet", files.PIXEL_ROW_GROUP_BYTES)
    return shown.select("image_id", "received_at", "origin", "label", "confidence",
                        "x1", "y1", "x2", "y2", "caption")


def qualifying_feedback(detections: DataFrame, blobs: DataFrame, run_id: str = SERVING_RUN,
                        min_conf: float = 0.5, now=None) -> DataFrame:
    """Feedback rows (without ids) of the serving run's detections on images
    with a readable upload, sized by that image's latest readable upload."""
    sizes = store.latest_per_image(uploads(blobs)).select("image_id", "width", "height")
    dets = (detections.filter((F.col("run_id") == run_id) & A.passes_confidence(min_conf))
            .join(sizes, "image_id"))
    return A.feedback_rows(to_pixels(dets), now)


def append_feedback(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Give new feedback rows ids max(log.id) + 1, 2, ... in the order of
    image_id, label_name, confidence and corners."""
    top = int(log.agg(F.max("id")).first()[0] or 0)
    order = [F.col(c) for c in ("image_id", "label_name", "confidence", *CORNERS)]
    ranked = with_global_rank(new_rows, order, F.substring("image_id", 1, 2), rank_col="_k",
                              sub_bucket=F.struct("image_id", "label_name", "confidence"))
    return ranked.withColumn("id", F.lit(top).cast("bigint") + F.col("_k")).select(
        *A.FEEDBACK_COLUMNS)


def feedback_append_job(spark: SparkSession, tables_dir: str, run_id: str = SERVING_RUN,
                        min_conf: float = 0.5, now=None, out_dir: str | None = None
                        ) -> DataFrame:
    """New feedback rows for the serving run's qualifying detections with
    continuing ids and one insert time; they are appended to a copy of the
    feedback table, never over the input."""
    out_dir = out_dir or new_output_dir(spark, "feedback_append")
    log = _t(spark, tables_dir, "feedback_log")
    when = F.lit(now).cast("timestamp_ntz") if now is not None else None
    new = qualifying_feedback(_t(spark, tables_dir, "model_detections"),
                              _t(spark, tables_dir, "image_blobs"), run_id, min_conf, when)
    new = spark.read.parquet(files.write_parquet(append_feedback(log, new),
                                                 f"{out_dir}/new_rows.parquet"))
    files.write_parquet(log.select(*A.FEEDBACK_COLUMNS).unionByName(new),
                        f"{out_dir}/feedback_log.parquet")
    return new


def detect_uploads(uploaded: DataFrame, stored_ids: DataFrame, load_detector: Callable,
                   min_conf: float = 0.5, input_size: tuple[int, int] = (224, 224)
                   ) -> tuple[DataFrame, DataFrame]:
    """Boxes that the detector finds on uploads without stored boxes, and the unreadable uploads.

    ``uploaded`` holds upload_id, image_id and content; uploads whose image_id is
    in ``stored_ids`` are left out before any picture is looked at. Boxes below
    ``min_conf`` are dropped. Boxes keep the picture's width and height."""
    new = uploaded.join(stored_ids.select("image_id").distinct(), "image_id", "left_anti")
    # looked at once: what follows reads the result
    checked = stage(store.inspect_blobs(new), "upload-check")
    pictures = checked.where("ok")
    boxes = detection.detect_boxes(pictures, ["upload_id", "image_id"], load_detector, input_size)
    return (boxes.where(A.passes_confidence(min_conf)),
            checked.where("NOT ok").select("upload_id", "image_id", "reason"))


def detect_uploads_job(spark: SparkSession, tables_dir: str,
                       load_detector: Callable = detection.fixed_boxes, min_conf: float = 0.5,
                       now=None, out_dir: str | None = None) -> DataFrame:
    """Run the detector on new uploads that have no stored boxes.

    Every box found is appended to a copy of the feedback log with continuing ids;
    unreadable uploads are reported in a table of their own."""
    out_dir = out_dir or new_output_dir(spark, "detect_uploads")
    uploaded = _t(spark, tables_dir, "upload_files").select(
        "upload_id", file_stem("file_name").alias("image_id"), "content")
    stored = target_boxes(_t(spark, tables_dir, "box_annotations"), _t(spark, tables_dir, "class_names"))
    boxes, unreadable = detect_uploads(uploaded, stored, load_detector, min_conf)
    boxes = spark.read.parquet(files.write_parquet(boxes, f"{out_dir}/boxes.parquet"))
    files.write_parquet(unreadable, f"{out_dir}/unreadable.parquet")
    log = _t(spark, tables_dir, "feedback_log").select(*A.FEEDBACK_COLUMNS)
    when = F.lit(now).cast("timestamp_ntz") if now is not None else None
    files.write_parquet(log.unionByName(append_feedback(log, A.feedback_rows(boxes, when))),
                        f"{out_dir}/feedback_log.parquet")
    return boxes.select("upload_id", "image_id", "label", "confidence", "x1", "y1", "x2", "y2")


def draw_boxes_job(spark: SparkSession, tables_dir: str, run_id: str = SERVING_RUN
                   ) -> DataFrame:
    """Every readable upload drawn with its stored or detected boxes."""
    ups, shown = _annotated(spark, tables_dir, run_id, 0.5, ())
    return A.draw_boxes(ups.select("image_id", "received_at", "content"),
                        A.with_overlay(shown), keys=("image_id", "received_at"))


def detect_images_job(spark: SparkSession, tables_dir: str, detector_factory=A.ForegroundDetector,
                      partitions: int | None = None) -> DataFrame:
    """Batch detection over the distinct readable stored and uploaded
    pictures; the rows are spread evenly over tasks before inference."""
    blobs = _t(spark, tables_dir, "image_blobs").filter(F.col("source").isin("bulk", "upload"))
    pictures = blobs.select("image_id", "content").dropDuplicates(["image_id", "content"])
    pictures = pictures.repartition(partitions or spark.sparkContext.defaultParallelism)
    return A.detect(pictures, detector_factory)
