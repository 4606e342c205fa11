"""Rules of the stores and file sinks that ordinary tables rarely touch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boxset.functions.image_udfs import jpeg_as_png, with_pixels
from boxset.operators import evaluate, store, yolo
from boxset.sinks.named_files import write_named_files

BOX = "image_id string, x_min double, x_max double, y_min double, y_max double, label_name string"


def test_images_without_boxes_lose_their_old_labels(spark):
    old = store.append_labels(None, spark.createDataFrame(
        [("a", 0.0, 1.0, 0.0, 1.0, "Car"), ("b", 0.0, 1.0, 0.0, 1.0, "Bus"), ("c", 0.0, 1.0, 0.0, 1.0, "Car")], BOX))
    new = spark.createDataFrame([("a", 0.0, 0.5, 0.0, 1.0, "Car")], BOX)
    images = spark.createDataFrame([("a",), ("b",)], "image_id string")
    rows = store.append_labels(old, new, replace=True, images=images).collect()
    assert sorted((r["image_id"], r["x_max"]) for r in rows) == [("a", 0.5), ("c", 1.0)]


def test_file_names_stay_in_the_folder(spark, tmp_path):
    files = spark.createDataFrame([("../out.txt", b"x")], "path string, data binary")
    with pytest.raises(Exception, match="leads out of the folder"):
        write_named_files(files, str(tmp_path / "in")).collect()


def test_label_files_keep_their_names(spark, tmp_path):
    names = ["my car (1)", "a+b", "Straße 12"]
    files = spark.createDataFrame([(f"labels/train/{x}.txt", b"0 0.5 0.5 1 1\n") for x in names],
                                  "path string, data binary")
    write_named_files(files, str(tmp_path)).collect()
    rows = yolo.read_dataset_labels(spark, str(tmp_path)).collect()
    assert sorted(r["image_id"] for r in rows) == sorted(names)


def jpeg_of(spark, folder):
    """A JPEG written by the JVM: a dark square on white."""
    jvm = spark.sparkContext._jvm
    image = jvm.java.awt.image.BufferedImage(40, 30, 1)
    pen = image.createGraphics()
    pen.setColor(jvm.java.awt.Color.WHITE)
    pen.fillRect(0, 0, 40, 30)
    pen.setColor(jvm.java.awt.Color.BLACK)
    pen.fillRect(8, 8, 16, 16)
    out = {}
    for kind in ("jpg", "png"):
        path = folder / f"a.{kind}"
        jvm.javax.imageio.ImageIO.write(image, kind, jvm.java.io.File(str(path)))
        out[kind] = path.read_bytes()
    return out


def test_jpegs_of_several_folders_find_back_to_their_rows(spark, tmp_path):
    jvm = spark.sparkContext._jvm
    rows = [("png", jpeg_of(spark, tmp_path)["png"]), ("broken", b"\xff\xd8\xff no picture, made up for the test")]
    for grey in range(0, 250, 50):
        image = jvm.java.awt.image.BufferedImage(16, 16, 1)
        pen = image.createGraphics()
        pen.setColor(jvm.java.awt.Color(grey, grey, grey))
        pen.fillRect(0, 0, 16, 16)
        jvm.javax.imageio.ImageIO.write(image, "jpg", jvm.java.io.File(str(tmp_path / "grey.jpg")))
        rows += [(f"{x}{grey}", (tmp_path / "grey.jpg").read_bytes()) for x in ("a", "b")]
    images = spark.createDataFrame(rows, "image_id string, content binary")
    found = jpeg_as_png(images, str(tmp_path / "files"), width=8, height=8, folder_files=2)
    # pictures grow when they are read, so none may be sent to every executor
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert len(list((tmp_path / "files").glob("[0-9]*"))) > 1
    pixels = {r["image_id"]: r["pixels"] for r in with_pixels(found, ["image_id"], width=8, height=8).collect()}
    assert set(pixels) == {x for x, _ in rows} and pixels["broken"] is None
    for grey in range(0, 250, 50):
        assert pixels[f"a{grey}"] == pixels[f"b{grey}"] == bytes([grey]) * 192


def test_confusion_shares_add_up(spark):
    counts = spark.createDataFrame([("r", "Car", "Car", 3), ("r", "Car", "background", 1), ("r", "Bus", "Bus", 2)],
                                   "run_id string, true_class string, predicted_class string, pairs long")
    rows = evaluate.normalized_confusion(counts).groupBy("true_class").agg(F.sum("share").alias("s")).collect()
    assert {r["s"] for r in rows} == {1.0}
