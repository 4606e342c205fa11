"""Detector label files: one text per image, one 'class cx cy w h' line per
box, and the audits that read such files back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxset.functions.columns import EDGE_SPACE, WHITE_SPACE
from boxset.functions.vocab import CLASS_NAMES
from boxset.operators.labels import to_yolo
from boxset.sources.named_texts import read_named_texts

LINE_FIELDS = ("class_id", "x_center", "y_center", "width", "height")


def label_files(labels: DataFrame) -> DataFrame:
    """Per image: label_file text and line_count from named labels with a
    (possibly null) class_id.

    Lines are sorted by class id, then centre and size; each ends in a
    newline. Labels without a class id write no line, so an image whose
    labels all lack one keeps an empty file.
    """
    yolo = to_yolo(labels)
    line = F.when(F.col("class_id").isNotNull(), F.struct(*[F.col(c) for c in LINE_FIELDS]))
    per_image = yolo.groupBy("image_id").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    text = F.transform("lines", lambda s: F.concat(
        F.concat_ws(" ", s["class_id"].cast("string"), s["x_center"].cast("string"),
                    s["y_center"].cast("string"), s["width"].cast("string"),
                    s["height"].cast("string")), F.lit("\n")))
    return per_image.select("image_id", F.size("lines").cast("int").alias("line_count"),
                            F.array_join(text, "").alias("label_file"))


def parse_label_text(files: DataFrame, text_col: str = "value") -> DataFrame:
    """Explode label-file texts into numbered non-blank lines with typed
    tokens; tokens that do not parse become null."""
    lines = files.select("*", F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("_pos", "_line"))
    lines = lines.withColumn("_line", F.regexp_replace("_line", "\r$", ""))
    body = F.regexp_replace("_line", EDGE_SPACE, "")
    tokens = F.split(body, f"{WHITE_SPACE}+", -1)
    out = (lines.filter(body != "")
           .withColumn("line_no", (F.col("_pos") + 1).cast("int"))
           .withColumn("_tok", tokens))
    out = out.withColumn("class_id", F.try_element_at("_tok", F.lit(1)).try_cast("int"))
    for i, name in enumerate(LINE_FIELDS[1:], start=2):
        out = out.withColumn(name, F.try_element_at("_tok", F.lit(i)).try_cast("double"))
    return out.drop("_pos", "_line", "_tok", text_col)


def read_dataset_labels(spark, root: str) -> DataFrame:
    """Typed rows of an exported dataset's labels/<split>/<image_id>.txt."""
    parts = F.split("name", "/")
    files = read_named_texts(spark, f"{root.rstrip('/')}/labels").where(F.size(parts) == 2).select(
        "value", F.get(parts, 0).alias("split"), F.regexp_replace(F.get(parts, 1), r"[.]txt$", "").alias("image_id"))
    return parse_label_text(files).select("split", "image_id", "line_no", *LINE_FIELDS)


def invalid_class_lines(parsed: DataFrame, n_classes: int = 4) -> DataFrame:
    """Lines whose class id lies outside 0..n_classes-1."""
    return parsed.filter(F.col("class_id").isNotNull()
                         & ~F.col("class_id").between(0, n_classes - 1))


def class_counts(lines: DataFrame, names: Sequence[str] = CLASS_NAMES, by_split: bool = False
                 ) -> DataFrame:
    """Instances per class id, listing ids without lines as zero."""
    spark = lines.sparkSession
    keys = ["split"] if by_split else []
    counts = lines.groupBy(*keys, "class_id").agg(F.count(F.lit(1)).alias("instances"))
    grid = [((s,) if by_split else ()) + (i, n)
            for s in (("train", "val") if by_split else (None,)) for i, n in enumerate(names)]
    fields = [*keys, "class_id", "class_name"]
    rows = F.array(*[F.struct(*[F.lit(v).alias(f) for f, v in zip(fields, g)]) for g in grid])
    classes = spark.range(1).select(F.explode(rows).alias("g")).select("g.*")
    classes = classes.withColumn("class_id", F.col("class_id").cast("int"))
    return (classes.join(counts, [*keys, "class_id"], "left")
            .select(*keys, "class_id", "class_name",
                    F.coalesce("instances", F.lit(0)).cast("bigint").alias("instances")))
