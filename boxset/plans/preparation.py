"""Dataset preparation: stored images and labels become a deduplicated
detection dataset with class-id label files, an exact 90/10 split and an
exported folder tree.

The prepared rows are written to Parquet once; the export, the audits and
the read-back all start from that copy, so the picture check and the split
run a single time per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.functions.vocab import AUGMENTATION, CLASS_NAMES
from boxset.operators import store, yolo
from boxset.operators.labels import dedup_labels, encode_classes, named_boxes, target_boxes
from boxset.operators.sampling import grow_split, train_val_split
from boxset.session import new_output_dir, read_table, stage
from boxset.sinks import files
from boxset.sinks.named_files import write_named_files
from boxset.sinks.versions import Versions
from boxset.sources.named_texts import read_named_texts

YOLO_LINES_SQL = """
SELECT DISTINCT b.image_id, n.label_text, b.x_min, b.x_max, b.y_min, b.y_max
FROM box_annotations b JOIN class_names n ON b.label_id = n.label_id
"""

def prepare(blobs: DataFrame, boxes: DataFrame, classes: DataFrame, fraction: float = 0.9,
            seed: int = 42, checked: DataFrame | None = None) -> DataFrame:
    """One row per stored image with at least one target label: split,
    box_count, label_file and the stored original bytes (``image_data``).
    ``checked`` passes the readable bulk rows of ``blobs`` if they are known already."""
    winners = store.latest_per_image(store.readable(blobs, "bulk") if checked is None else checked, extra=())
    labels = dedup_labels(target_boxes(boxes, classes).join(
        winners.select("image_id"), "image_id", "left_semi"))
    label_files = yolo.label_files(encode_classes(labels, keep_unmapped=True))
    split = train_val_split(label_files.select("image_id"), fraction, seed)
    return (label_files.join(split, "image_id")
            .join(winners.select("image_id", F.col("content").alias("image_data")), "image_id")
            .select("image_id", "split", F.col("line_count").alias("box_count"), "label_file",
                    "image_data"))


def data_yaml(root: str, names=CLASS_NAMES) -> str:
    """Dataset description: split folders, class count and names, and the
    augmentation settings."""
    root = root.rstrip("/")
    lines = [f"train: {root}/images/train", f"val: {root}/images/val", f"nc: {len(names)}",
             "names: [" + ", ".join(f"'{n}'" for n in names) + "]"]
    lines += [f"{k}: {v!r}" for k, v in AUGMENTATION]
    return "\n".join(lines) + "\n"


def export_dataset(spark: SparkSession, dataset: DataFrame, root: str) -> DataFrame:
    """Write images/<split>/<id>.jpg, labels/<split>/<id>.txt and data.yaml
    under ``root``; return the listing (path, kind, split, image_id, bytes)."""
    images = dataset.select(
        F.concat_ws("/", F.lit("images"), "split", F.concat("image_id", F.lit(".jpg"))).alias("path"),
        F.col("image_data").alias("data"), F.lit("image").alias("kind"), "split", "image_id")
    labels = dataset.select(
        F.concat_ws("/", F.lit("labels"), "split", F.concat("image_id", F.lit(".txt"))).alias("path"),
        F.encode("label_file", "UTF-8").alias("data"), F.lit("label").alias("kind"), "split",
        "image_id")
    yaml = spark.createDataFrame(
        [("data.yaml", bytearray(data_yaml(root).encode()), "yaml", None, None)],
        "path string, data binary, kind string, split string, image_id string")
    everything = images.unionByName(labels).unionByName(yaml)
    written = write_named_files(everything, root)
    meta = everything.select("path", "kind", "split", "image_id")
    listing = written.join(meta, "path")
    return listing.select("path", "kind", "split", "image_id", "bytes")


def _tables(spark, tables_dir):
    return (read_table(spark, tables_dir, "image_blobs"),
            read_table(spark, tables_dir, "box_annotations"),
            read_table(spark, tables_dir, "class_names"))


def _prepared(spark, tables_dir, out_dir, fraction=0.9, seed=42) -> DataFrame:
    path = files.write_parquet(prepare(*_tables(spark, tables_dir), fraction, seed),
                               f"{out_dir}/dataset.parquet")
    return spark.read.parquet(path)


def prepare_dataset_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        fraction: float = 0.9, seed: int = 42) -> DataFrame:
    """Prepare, export and audit the detection dataset. The export goes to a
    new folder (never over an input); audits report instances per class id,
    images per split and label lines with class ids outside the range."""
    out_dir = out_dir or new_output_dir(spark, "prepare_dataset")
    dataset = _prepared(spark, tables_dir, out_dir, fraction, seed)
    root = f"{out_dir}/export"
    files.write_parquet(export_dataset(spark, dataset, root), f"{out_dir}/export_listing.parquet")
    readback = yolo.read_dataset_labels(spark, root)
    files.write_parquet(yolo.class_counts(readback), f"{out_dir}/audit_class_counts.parquet")
    files.write_parquet(dataset.groupBy("split").agg(F.count(F.lit(1)).alias("images")),
                        f"{out_dir}/audit_split_sizes.parquet")
    files.write_parquet(yolo.invalid_class_lines(readback, len(CLASS_NAMES)),
                        f"{out_dir}/audit_invalid_lines.parquet")
    return dataset.select("image_id", "split", "box_count", "label_file")


def dataset_refresh_job(spark: SparkSession, tables_dir: str, cut: str = "2025-01-01T00:00:00Z",
                        dataset_dir: str | None = None, fraction: float = 0.9, seed: int = 42) -> DataFrame:
    """Extend a training dataset by the images received since, none of which moves a known one.

    ``dataset_dir`` keeps the dataset: its split in versions and its files under
    ``export``. Where it is new, the images received before ``cut`` form the earlier
    dataset first. The refresh adds the files of the other images and then commits
    the split, so a run that dies half-way is repeated by the next one. A second
    refresh of the same images writes and changes nothing."""
    dataset_dir = dataset_dir or new_output_dir(spark, "dataset_refresh")
    versions, root = Versions(spark, f"{dataset_dir}/split"), f"{dataset_dir}/export"
    blobs, boxes, classes = _tables(spark, tables_dir)
    checked = stage(store.readable(blobs, "bulk"), "readable-images")
    dataset = stage(prepare(blobs, boxes, classes, fraction, seed, checked).drop("split"), "dataset")

    def add(rows: DataFrame) -> None:
        listing = export_dataset(spark, dataset.join(rows.select("image_id", "split"), "image_id"), root)
        stage(listing, "export-listing")
        versions.commit({"split": rows.select("image_id", "split")})

    if not versions.number:
        before = checked.where(F.col("received_at") < F.lit(cut).cast("timestamp")).select("image_id")
        add(stage(train_val_split(dataset.join(before, "image_id", "left_semi"), fraction, seed), "split"))
    earlier = versions.read("split")
    if earlier is None:
        earlier = dataset.select("image_id", F.lit("").alias("split")).limit(0)
    grown = stage(grow_split(dataset, earlier, fraction, seed), "split")
    added = grown.where("earlier_split IS NULL")
    if not added.isEmpty():
        add(added)
    return grown.select("image_id", "earlier_split", "split")


def dataset_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Export the prepared dataset and list every file written."""
    out_dir = out_dir or new_output_dir(spark, "dataset_export")
    dataset = _prepared(spark, tables_dir, out_dir)
    listing = export_dataset(spark, dataset, f"{out_dir}/export")
    return spark.read.parquet(files.write_parquet(listing, f"{out_dir}/listing.parquet"))


def yolo_label_readback_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Typed rows read back from the exported label files."""
    out_dir = out_dir or new_output_dir(spark, "yolo_label_readback")
    dataset = _prepared(spark, tables_dir, out_dir)
    files.write_parquet(export_dataset(spark, dataset, f"{out_dir}/export"),
                        f"{out_dir}/listing.parquet")
    return yolo.read_dataset_labels(spark, f"{out_dir}/export")


def yolo_class_counts_job(spark: SparkSession, tables_dir: str, by_split: bool = False
                          ) -> DataFrame:
    """Label instances per detector class id in the prepared dataset."""
    blobs, boxes, classes = _tables(spark, tables_dir)
    ids = store.stored_image_ids(blobs)
    labels = dedup_labels(target_boxes(boxes, classes).join(ids, "image_id", "left_semi"))
    lines = encode_classes(labels)
    if by_split:
        split = train_val_split(labels.select("image_id"))
        lines = lines.join(split, "image_id")
    return yolo.class_counts(lines, by_split=by_split)


def split_class_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label instances per class id and split of the prepared dataset, to
    check that the unstratified split keeps every class in validation."""
    return yolo_class_counts_job(spark, tables_dir, by_split=True)


def split_sizes_job(spark: SparkSession, tables_dir: str, fraction: float = 0.9, seed: int = 42
                    ) -> DataFrame:
    """Images in the train and validation splits of the prepared dataset."""
    blobs, boxes, classes = _tables(spark, tables_dir)
    ids = store.stored_image_ids(blobs)
    images = target_boxes(boxes, classes).join(ids, "image_id", "left_semi").select("image_id")
    split = train_val_split(images, fraction, seed)
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("images"))
    grid = spark.range(1).select(F.explode(F.array(F.lit("train"), F.lit("val"))).alias("split"))
    return grid.join(counts, "split", "left").select(
        "split", F.coalesce("images", F.lit(0)).cast("bigint").alias("images"))


def yolo_label_text(boxes: DataFrame, classes: DataFrame) -> DataFrame:
    """Label-file text per image over all named boxes."""
    labels = dedup_labels(named_boxes(boxes, classes))
    return yolo.label_files(encode_classes(labels, keep_unmapped=True))


def yolo_label_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-id label file text of every image with a named box."""
    _, boxes, classes = _tables(spark, tables_dir)
    return yolo_label_text(boxes, classes).select("image_id", "line_count", "label_file")


def labelled_images_job(spark: SparkSession, tables_dir: str, keep_empty: bool = True
                        ) -> DataFrame:
    """Stored images that have a label file; empty files optional."""
    blobs, boxes, classes = _tables(spark, tables_dir)
    texts = yolo_label_text(boxes, classes)
    if not keep_empty:
        texts = texts.filter(F.col("line_count") > 0)
    return (texts.join(store.stored_image_ids(blobs), "image_id", "left_semi")
            .select("image_id", "line_count"))


def invalid_class_lines_job(spark: SparkSession, tables_dir: str, n_classes: int = 4,
                            out_dir: str | None = None) -> DataFrame:
    """Audit label files written as <image_id>.txt for class ids outside
    0..n_classes-1."""
    out_dir = out_dir or new_output_dir(spark, "invalid_class_lines")
    _, boxes, classes = _tables(spark, tables_dir)
    texts = yolo_label_text(boxes, classes).select(
        F.concat("image_id", F.lit(".txt")).alias("path"),
        F.encode("label_file", "UTF-8").alias("data"))
    files.write_parquet(write_named_files(texts, f"{out_dir}/labels"), f"{out_dir}/listing.parquet")
    return audit_label_folder(spark, f"{out_dir}/labels", n_classes)


def audit_label_folder(spark: SparkSession, folder: str, n_classes: int = 4) -> DataFrame:
    """Invalid class-id lines of every *.txt file in a folder."""
    texts = read_named_texts(spark, folder).where(~F.contains("name", F.lit("/"))).select(
        "value", F.col("name").alias("file"))
    return yolo.invalid_class_lines(yolo.parse_label_text(texts), n_classes).select(
        "file", "line_no", "class_id")
