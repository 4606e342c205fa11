"""Jobs that extend what earlier runs left: versioned tables, the crawl store,
downloads, dataset splits, image ingest and detection on uploads."""

from __future__ import annotations

import hashlib
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxset.functions import imaging
from boxset.operators import detection, yolo
from boxset.operators.sampling import grow_split
from boxset.plans import download, ingest, preparation, serving
from boxset.sinks.named_files import write_named_files

from compare import assert_same


def png(width: int, height: int, shade: int = 0) -> bytes:
    """A small grey picture."""
    chunk = lambda kind, body: (struct.pack(">I", len(body)) + kind + body
                                + struct.pack(">I", zlib.crc32(kind + body)))
    rows = b"".join(b"\0" + bytes([shade]) * width for _ in range(height))
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b""))


def test_selection_equals_sql(spark, sf_dir, odd_dir, duck, duck_odd):
    assert_same(download.download_selection_job(spark, sf_dir), duck, download.DOWNLOAD_SELECTION_SQL)
    assert_same(download.download_selection_job(spark, odd_dir), duck_odd, download.DOWNLOAD_SELECTION_SQL)


@pytest.mark.parametrize("early,late", [(10, 0), (10, 1), (0, 7), (33, 60), (95, 5)])
def test_split_grows_without_moving(spark, early, late):
    ids = spark.range(early + late).select(F.format_string("i%03d", "id").alias("image_id"))
    known = grow_split(ids.where(f"image_id < 'i{early:03d}'"), ids.select("image_id", F.lit("").alias("split")).limit(0))
    known = known.select("image_id", "split")
    assert known.where("split = 'train'").count() == early * 9 // 10
    grown = grow_split(ids, known)
    assert grown.where("split = 'train'").count() == (early + late) * 9 // 10
    assert grown.where("earlier_split != split").count() == 0
    assert grown.where("earlier_split IS NULL").count() == late and grown.count() == early + late
    again = grow_split(ids.repartition(5), grown.select("image_id", "split"))
    assert sorted(map(tuple, again.select("image_id", "split").collect())) == sorted(
        map(tuple, grown.select("image_id", "split").collect()))


def test_dataset_refresh_adds_files_once(spark, sf_dir, tmp_path):
    blobs = spark.read.parquet(f"{sf_dir}/image_blobs.parquet").where("source = 'bulk'")
    middle = blobs.selectExpr("percentile_approx(unix_micros(received_at), 0.5) AS m").first()["m"]
    cut = spark.range(1).select(F.timestamp_micros(F.lit(middle)).cast("string")).first()[0]
    run = lambda: preparation.dataset_refresh_job(spark, sf_dir, cut, f"{tmp_path}/dataset")
    first = {r["image_id"]: r for r in run().collect()}
    known = [r for r in first.values() if r["earlier_split"]]
    assert 0 < len(known) < len(first)
    assert sum(r["earlier_split"] == "train" for r in known) == len(known) * 9 // 10
    assert sum(r["split"] == "train" for r in first.values()) == len(first) * 9 // 10
    assert all(r["split"] == r["earlier_split"] for r in known)
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "dataset" / "export").rglob("*/*.*") if p.suffix != ".crc"}
    assert {(p.parent.name, p.stem) for p in files if p.suffix == ".jpg"} == {
        (r["split"], i) for i, r in first.items()}
    assert {r["image_id"]: r["split"] for r in run().collect()} == {i: r["split"] for i, r in first.items()}
    assert {p: p.stat().st_mtime_ns for p in files} == files


def test_new_delivery_keeps_other_labels(spark):
    time = "TIMESTAMP '2024-01-0%d'"
    blob = lambda name, day: (f"SELECT '{name}' AS image_id, '{name}.jpg' AS file_name, 'bulk' AS source, "
                              f"{day}L AS batch_id, {time % day} AS received_at, unhex('{png(4, 4, day).hex()}') AS content")
    box = lambda name: f"SELECT '{name}' AS image_id, 'c' AS label_id, 0.1D AS x_min, 0.5D AS x_max, 0.1D AS y_min, 0.5D AS y_max"
    classes = spark.sql("SELECT 'c' AS label_id, 'Car' AS label_text")
    union = lambda *rows: spark.sql(" UNION ALL ".join(rows))
    images, labels, _ = ingest.ingest_images_labels(union(blob("a", 1), blob("b", 1)), union(box("a"), box("b")), classes)
    images2, labels2, _ = ingest.ingest_images_labels(
        union(blob("b", 2), blob("c", 2)), union(box("b"), box("b"), box("c")), classes, images, labels)
    assert images2.count() == 3
    old = {r["image_id"]: r["id"] for r in labels.collect()}
    new = [(r["image_id"], r["id"]) for r in labels2.collect()]
    assert sorted(i for i, _ in new) == ["a", "b", "b", "c"] and ("a", old["a"]) in new


def shade_detector():
    """Reports the mean shade of each picture as its confidence."""
    def detect(pictures, sizes):
        assert pictures.shape[1:] == (8, 16, 3) and pictures.dtype == np.uint8 and len(pictures) <= 2
        return [[] if p.mean() == 0 else [("Car", float(p.mean()) / 255, 0, 0, int(w), int(h))]
                for p, (w, h) in zip(pictures, sizes)]
    return detect


def test_detector_gets_batches_of_one_shape(spark):
    rows = [(i, png(5 + i, 9, shade), 5 + i, 9) for i, shade in enumerate([0, 51, 102, 255, 255])]
    pictures = spark.createDataFrame([*rows, (9, b"no picture", 1, 1)], "k long, content binary, width int, height int")
    found = detection.detect_boxes(pictures.coalesce(1), ["k"], shade_detector, (16, 8), batch_size=2)
    assert sorted((r["k"], r["width"], round(r["confidence"], 2), r["x2"], r["y2"]) for r in found.collect()) == [
        (1, 6, 0.2, 6, 9), (2, 7, 0.4, 7, 9), (3, 8, 1.0, 8, 9), (4, 9, 1.0, 9, 9)]


def test_uploads_are_detected_and_logged(spark, sf_dir, tmp_path):
    boxes = serving.detect_uploads_job(spark, sf_dir, out_dir=f"{tmp_path}/out")
    rows = boxes.collect()
    assert rows and {r["label"] for r in rows} == {"Car", "Bus"}
    per_upload = boxes.groupBy("upload_id").count()
    assert per_upload.where("count != 2").count() == 0
    old = spark.read.parquet(f"{sf_dir}/feedback_log.parquet")
    log = spark.read.parquet(f"{tmp_path}/out/feedback_log.parquet")
    top = old.agg(F.max("id")).first()[0]
    assert sorted(r["id"] for r in log.where(F.col("id") > top).collect()) == list(range(top + 1, top + 1 + len(rows)))
    # JPEG and PNG uploads are treated alike
    kinds = (spark.read.parquet(f"{sf_dir}/upload_files.parquet").join(per_upload, "upload_id")
             .select(F.hex(F.substring("content", 1, 2)).alias("kind")).distinct().collect())
    assert {r["kind"] for r in kinds} == {"FFD8", "8950"}


def test_annotated_uploads_can_use_a_detector(spark, sf_dir, tmp_path):
    shown = serving.annotate_uploads_job(spark, sf_dir, out_dir=f"{tmp_path}/out", load_detector=detection.fixed_boxes)
    logged = serving.annotate_uploads_job(spark, sf_dir)
    stored = lambda df: sorted(map(str, df.where("origin = 'stored'").collect()))
    assert stored(shown) == stored(logged)
    assert {r["caption"] for r in shown.where("origin = 'detected'").collect()} == {"Car 0.90", "Bus 0.50"}


def test_label_files_of_any_name_are_read(spark, tmp_path):
    names = ["_a", ".b", "c+d %20", "é", "...", "plain"]
    rows = spark.createDataFrame([(f"labels/train/{n}.txt", bytearray(f"{i} 0.5 0.5 1 1\n".encode()))
                                  for i, n in enumerate(names)], "path string, data binary")
    assert write_named_files(rows, str(tmp_path)).count() == len(names)
    found = yolo.read_dataset_labels(spark, str(tmp_path)).collect()
    assert {(r["split"], r["image_id"], r["class_id"]) for r in found} == {
        ("train", n, i) for i, n in enumerate(names)}


def test_palette_indexes_are_checked():
    chunk = lambda kind, body: (struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body)))
    picture = lambda index: (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", 1, 1, 8, 3, 0, 0, 0))
                             + chunk(b"PLTE", bytes(6)) + chunk(b"IDAT", zlib.compress(bytes([0, index])))
                             + chunk(b"IEND", b""))
    assert imaging.inspect(picture(1))[:3] == (True, 1, 1)
    assert imaging.inspect(picture(2)) == (False, None, None, None, "corrupt")


def test_labels_are_one_csv(spark, sf_dir, tmp_path):
    rows = ingest.labels_csv_export_job(spark, sf_dir, f"{tmp_path}/out")
    lines = (tmp_path / "out" / "labels.csv").read_text().splitlines()
    assert lines[0] == ",".join(rows.columns) and lines.count(lines[0]) == 1
    assert len(lines) == rows.count() + 1
