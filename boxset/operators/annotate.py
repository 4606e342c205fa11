"""Serving-side operators: filtering detections, overlay colours and
captions, stored-or-detected boxes per upload, feedback rows, drawing and
batch detection with a pluggable detector."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxset.functions.image_udfs import decoded_slices, jpeg_as_png, spread, with_pixels_any
from boxset.functions.vocab import DEFAULT_COLOUR, OVERLAY_COLOURS
from boxset.operators.labels import CORNERS, class_id_of, to_pixels
from boxset.session import new_output_dir

FEEDBACK_COLUMNS = (
    "id", "image_id", "source", "label_name", "confidence", "x_min", "x_max", "y_min", "y_max",
    "is_occluded", "is_truncated", "is_group_of", "is_depiction", "is_inside",
    "xclick1x", "xclick2x", "xclick3x", "xclick4x", "xclick1y", "xclick2y", "xclick3y", "xclick4y",
    "labelname_text", "timestamp")


def passes_confidence(min_conf: float) -> Column:
    """confidence >= min_conf; NaN never passes (Spark orders NaN above all
    numbers, so it is excluded explicitly)."""
    return ~F.isnan("confidence") & (F.col("confidence") >= min_conf)


def label_filter(labels: Sequence[str]) -> Column:
    """Labels chosen ignoring case; an empty list keeps every label."""
    if not labels:
        return F.lit(True)
    return F.lower("label").isin([x.lower() for x in labels])


def filter_detections(dets: DataFrame, min_conf: float = 0.5, labels: Sequence[str] = ()
                      ) -> DataFrame:
    """Detections at or above the threshold and of the chosen labels, with
    their class id (case-sensitive; null for other names)."""
    return (dets.filter(passes_confidence(min_conf) & label_filter(labels))
            .withColumn("class_id", class_id_of("label")))


def caption(label: str = "label", confidence: str = "confidence") -> Column:
    """'<label> <confidence with two decimals>', 'nan' for NaN."""
    conf = F.when(F.isnan(confidence), F.lit("nan")).otherwise(
        F.format_string("%.2f", F.col(confidence)))
    return F.concat_ws(" ", F.col(label), conf)


def overlay_colour(label: str = "label") -> Column:
    """(red, green, blue) of a label by exact lookup, grey by default."""
    keys, values = [], []
    for name, rgb in OVERLAY_COLOURS.items():
        keys.append(F.lit(name))
        values.append(F.array(*[F.lit(c) for c in rgb]))
    table = F.map_from_arrays(F.array(*keys), F.array(*values))
    default = F.array(*[F.lit(c) for c in DEFAULT_COLOUR])
    return F.coalesce(F.try_element_at(table, F.col(label)), default)


def with_overlay(dets: DataFrame) -> DataFrame:
    rgb = overlay_colour("label")
    return (dets.withColumn("_rgb", rgb)
            .withColumn("red", F.col("_rgb")[0].cast("int"))
            .withColumn("green", F.col("_rgb")[1].cast("int"))
            .withColumn("blue", F.col("_rgb")[2].cast("int"))
            .withColumn("caption", caption()).drop("_rgb"))


def annotate_uploads(uploads: DataFrame, stored: DataFrame, detections: DataFrame,
                     run_id: str, min_conf: float = 0.5, labels: Sequence[str] = ()
                     ) -> DataFrame:
    """Boxes shown for each upload: its stored target boxes (label, corners;
    confidence 1.0, no filter) when it has any, otherwise the serving run's
    filtered detections. Pixel corners use the upload's decoded size.

    ``uploads``: image_id, received_at, width, height (one row per upload).
    ``stored``: image_id, label, corners. The anti-join runs before the
    detections are used, so only uploads without stored boxes need them."""
    up = uploads.select("image_id", "received_at", "width", "height")
    with_stored = up.join(stored.select("image_id").distinct(), "image_id", "left_semi")
    without = up.join(stored.select("image_id").distinct(), "image_id", "left_anti")
    shown_stored = with_stored.join(stored, "image_id").select(
        "image_id", "received_at", "width", "height", F.lit("stored").alias("origin"), "label",
        F.lit(1.0).alias("confidence"), *CORNERS)
    dets = filter_detections(detections.filter(F.col("run_id") == run_id), min_conf, labels)
    shown_detected = without.join(dets.select("image_id", "label", "confidence", *CORNERS),
                                  "image_id").select(
        "image_id", "received_at", "width", "height", F.lit("detected").alias("origin"), "label",
        "confidence", *CORNERS)
    return to_pixels(shown_stored.unionByName(shown_detected)).withColumn("caption", caption())


def feedback_rows(boxes: DataFrame, now: Column | None = None) -> DataFrame:
    """Feedback-log rows of detected boxes: pixel corners divided by the
    image size, the four extreme clicks at the box corners (top-left,
    top-right, bottom-left, bottom-right), false flags and source
    'user_upload'. Needs image_id, label, confidence, width, height and the
    truncated pixel corners x1..y2. ``id`` is left null for the writer."""
    w, h = F.col("width").cast("double"), F.col("height").cast("double")
    x0, x1 = F.col("x1") / w, F.col("x2") / w
    y0, y1 = F.col("y1") / h, F.col("y2") / h
    flag = F.lit(False)
    return boxes.select(
        F.lit(None).cast("bigint").alias("id"), "image_id", F.lit("user_upload").alias("source"),
        F.col("label").alias("label_name"), "confidence",
        x0.alias("x_min"), x1.alias("x_max"), y0.alias("y_min"), y1.alias("y_max"),
        flag.alias("is_occluded"), flag.alias("is_truncated"), flag.alias("is_group_of"),
        flag.alias("is_depiction"), flag.alias("is_inside"),
        x0.alias("xclick1x"), x1.alias("xclick2x"), x0.alias("xclick3x"), x1.alias("xclick4x"),
        y0.alias("xclick1y"), y0.alias("xclick2y"), y1.alias("xclick3y"), y1.alias("xclick4y"),
        F.col("label").alias("labelname_text"),
        (now if now is not None else F.localtimestamp()).cast("timestamp_ntz").alias("timestamp"))


# --------------------------------------------------------------------------
# drawing

def _draw(rgb: np.ndarray, boxes) -> np.ndarray:
    """2-pixel outlines and a filled caption bar above each box."""
    out = rgb.copy()
    h, w = out.shape[:2]
    for b in boxes or []:
        if any(b[k] is None for k in ("x1", "y1", "x2", "y2")):
            continue
        colour = np.array([b["red"], b["green"], b["blue"]], dtype=np.uint8)
        x1, y1 = max(0, min(w - 1, b["x1"])), max(0, min(h - 1, b["y1"]))
        x2, y2 = max(0, min(w - 1, b["x2"])), max(0, min(h - 1, b["y2"]))
        if x2 < x1 or y2 < y1:
            continue
        out[y1:min(h, y1 + 2), x1:x2 + 1] = colour
        out[max(0, y2 - 1):y2 + 1, x1:x2 + 1] = colour
        out[y1:y2 + 1, x1:min(w, x1 + 2)] = colour
        out[y1:y2 + 1, max(0, x2 - 1):x2 + 1] = colour
        bar_w = min(w - x1, 6 * len(b["caption"] or "") + 4)
        top = max(0, y1 - 12)
        out[top:y1, x1:x1 + bar_w] = colour
    return out


def _decoded(images: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys, size and RGB pixels of PNG and JPEG pictures."""
    folder = new_output_dir(images.sparkSession, "decoded-pictures")
    return with_pixels_any(images.select(*keys, "content"), keys, folder).select(
        *keys, "width", "height", "pixels")


def _arrays(rows: dict[str, list]) -> list[np.ndarray | None]:
    """The pictures of one batch as height x width x 3 arrays; None if unreadable."""
    return [None if p is None else np.frombuffer(p, np.uint8).reshape(h, w, 3)
            for w, h, p in zip(rows["width"], rows["height"], rows["pixels"])]


#: Pictures that a task draws on before it passes them on.
DRAWN_ROWS = 16


def draw_boxes(images: DataFrame, boxes: DataFrame, keys: Sequence[str] = ("image_id",)
               ) -> DataFrame:
    """Draw each image's boxes onto its decoded pixels.

    ``images``: keys and content (file bytes). ``boxes``: keys, x1..y2,
    red, green, blue and caption. Boxes are gathered per image (bounded by
    what one picture shows) and drawn in Arrow batches. Output: keys, width,
    height, boxes (count) and pixels (RGB)."""
    keys = list(keys)
    per_image = boxes.groupBy(*keys).agg(F.collect_list(F.struct(
        "x1", "y1", "x2", "y2", "red", "green", "blue", "caption")).alias("boxes"))
    rows = _decoded(images, keys).join(per_image, keys, "left")
    key_fields = [f for f in rows.schema.fields if f.name in keys]
    out_schema = T.StructType(key_fields + [
        T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()),
        T.StructField("boxes", T.IntegerType()), T.StructField("pixels", T.BinaryType())])

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema
        schema = to_arrow_schema(out_schema)
        for d in (b.slice(i, DRAWN_ROWS).to_pydict() for b in batches for i in range(0, b.num_rows, DRAWN_ROWS)):
            cols = {k: d[k] for k in keys}
            ws, hs, ns, px = [], [], [], []
            for rgb, bx in zip(_arrays(d), d["boxes"]):
                if rgb is None:
                    ws.append(None), hs.append(None), ns.append(len(bx or [])), px.append(None)
                    continue
                drawn = _draw(rgb, bx)
                ws.append(drawn.shape[1]), hs.append(drawn.shape[0])
                ns.append(len(bx or [])), px.append(drawn.tobytes())
            cols.update(width=ws, height=hs, boxes=ns, pixels=px)
            yield pa.RecordBatch.from_pydict(cols, schema=schema)

    return rows.mapInArrow(run, out_schema)


# --------------------------------------------------------------------------
# batch detection

Detector = Callable[[list[np.ndarray]], list[list[tuple]]]

DETECTION_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("confidence", T.DoubleType()), T.StructField("x_min", T.DoubleType()),
    T.StructField("x_max", T.DoubleType()), T.StructField("y_min", T.DoubleType()),
    T.StructField("y_max", T.DoubleType())])


class ForegroundDetector:
    """A model-free stand-in detector: the box around pixels that differ
    from the picture's border colour, labelled ``label``, with the share of
    such pixels as confidence. Real deployments pass a model instead."""

    def __init__(self, label: str = "Car", tolerance: int = 24):
        self.label, self.tolerance = label, tolerance

    def __call__(self, pictures: list[np.ndarray]) -> list[list[tuple]]:
        out = []
        for rgb in pictures:
            h, w = rgb.shape[:2]
            border = np.concatenate([rgb[0], rgb[-1], rgb[:, 0], rgb[:, -1]]).astype(np.int32)
            background = np.median(border, axis=0)
            diff = np.abs(rgb.astype(np.int32) - background).max(axis=2) > self.tolerance
            if not diff.any():
                out.append([])
                continue
            ys, xs = np.nonzero(diff)
            out.append([(self.label, float(diff.mean()), xs.min() / w, (xs.max() + 1) / w,
                         ys.min() / h, (ys.max() + 1) / h)])
        return out


def detect(images: DataFrame, detector_factory: Callable[[], Detector] = ForegroundDetector,
           batch_size: int = 32) -> DataFrame:
    """Run a detector over decoded pictures in batches of ``batch_size`` at most;
    each image gives zero or more (label, confidence, normalised corners).
    Pictures are decoded where they are looked at, a batch at a time.

    The factory runs once per task, so a model is loaded once per worker
    task rather than per row. Undecodable images give no rows."""

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema
        schema = to_arrow_schema(DETECTION_SCHEMA)
        model = detector_factory()
        for batch, pictures in decoded_slices(batches, rows=batch_size):
            known = [(i, x) for i, x in zip(batch.column("image_id").to_pylist(), pictures) if x is not None]
            found = model([x for _, x in known]) if known else []
            rows = {f.name: [] for f in DETECTION_SCHEMA.fields}
            for (image_id, _), boxes in zip(known, found):
                for label, conf, x0, x1, y0, y1 in boxes:
                    for k, v in zip(rows, (image_id, label, conf, x0, x1, y0, y1)):
                        rows[k].append(v)
            yield pa.RecordBatch.from_pydict(rows, schema=schema)

    images = jpeg_as_png(images.select("image_id", "content"), new_output_dir(images.sparkSession, "detect-jpeg"))
    return spread(images).mapInArrow(run, DETECTION_SCHEMA)
