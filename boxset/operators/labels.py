"""Class resolution, target-box selection, class encoding and box geometry.

The class dictionary is a small dimension table (hundreds of rows), so joins
against it broadcast it after a size check; the box table is only scanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxset.functions.columns import literal_map
from boxset.functions.vocab import CANONICAL, CLASS_IDS, TARGETS

CORNERS = ("x_min", "x_max", "y_min", "y_max")


def resolve_classes(classes: DataFrame, targets: Sequence[str] = TARGETS,
                    require_match: bool = False) -> DataFrame:
    """Classes whose display name, lower-cased but not trimmed, equals a
    target. Columns: label_id, label_text, target.

    With ``require_match`` the call fails when no class matches, so that a
    misspelt target list stops a job instead of yielding an empty dataset.
    """
    wanted = [t.lower() for t in targets]
    out = (classes.withColumn("target", F.lower("label_text"))
           .filter(F.col("target").isin(wanted))
           .select("label_id", "label_text", "target"))
    if require_match and out.limit(1).count() == 0:
        raise ValueError(f"no class name matches any of the targets {list(targets)}")
    return out


def resolve_classes_contains(classes: DataFrame, terms: Sequence[str] = ("car", "truck", "taxi", "bus")
                             ) -> DataFrame:
    """Lenient resolution: one row per class and term whose lower-cased name
    contains the term, so 'Cart' and 'Carrot' match 'car'."""
    term_array = F.array(*[F.lit(t.lower()) for t in terms])
    return (classes.select("label_id", "label_text",
                           F.explode(term_array).alias("term"))
            .filter(F.lower("label_text").contains(F.col("term"))))


def target_boxes(boxes: DataFrame, classes: DataFrame,
                 targets: Sequence[str] = TARGETS) -> DataFrame:
    """Boxes of the target classes with their label_text and lower-case
    target; boxes of other or unknown classes are dropped, repeats kept."""
    resolved = resolve_classes(classes, targets)
    return boxes.join(resolved, "label_id")


def named_boxes(boxes: DataFrame, classes: DataFrame) -> DataFrame:
    """Boxes whose label id is in the dictionary, with its label_text."""
    return boxes.join(classes.select("label_id", "label_text"), "label_id")


def class_id_of(label_col, mapping: dict = CLASS_IDS):
    """Detector class id of a display name, matched case-sensitively; null
    for names without an id."""
    return F.try_element_at(literal_map(mapping), F.col(label_col) if isinstance(label_col, str)
                            else label_col).cast("int")


def canonical_class(label_col):
    """Canonical class name (Car, Taxi, Truck, Bus) of a label, ignoring case."""
    c = F.col(label_col) if isinstance(label_col, str) else label_col
    return F.try_element_at(literal_map(CANONICAL), F.lower(c))


def encode_classes(labels: DataFrame, label_col: str = "label_text",
                   keep_unmapped: bool = False, mapping: dict = CLASS_IDS) -> DataFrame:
    """Add class_id; rows without an id are dropped unless ``keep_unmapped``."""
    out = labels.withColumn("class_id", class_id_of(label_col, mapping))
    return out if keep_unmapped else out.filter(F.col("class_id").isNotNull())


def dedup_labels(labels: DataFrame, cols: Sequence[str] = ("image_id", "label_text", *CORNERS)
                 ) -> DataFrame:
    """Exact duplicates removed on the given columns (nulls equal nulls)."""
    return labels.select(*cols).dropDuplicates(list(cols))


def to_yolo(boxes: DataFrame) -> DataFrame:
    """Centre-and-size columns from corners, unclipped: inverted boxes give
    negative sizes and a null corner gives null outputs."""
    return (boxes
            .withColumn("x_center", (F.col("x_min") + F.col("x_max")) / 2)
            .withColumn("y_center", (F.col("y_min") + F.col("y_max")) / 2)
            .withColumn("width", F.col("x_max") - F.col("x_min"))
            .withColumn("height", F.col("y_max") - F.col("y_min")))


def to_pixels(boxes: DataFrame, width: str = "width", height: str = "height") -> DataFrame:
    """Integer pixel corners x1, y1, x2, y2, truncating towards zero in
    double arithmetic."""
    w, h = F.col(width).cast("double"), F.col(height).cast("double")
    return (boxes
            .withColumn("x1", (F.col("x_min") * w).try_cast("int"))
            .withColumn("y1", (F.col("y_min") * h).try_cast("int"))
            .withColumn("x2", (F.col("x_max") * w).try_cast("int"))
            .withColumn("y2", (F.col("y_max") * h).try_cast("int")))
