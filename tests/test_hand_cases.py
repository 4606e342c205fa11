"""Small hand-built cases for the operators' edge rules, and properties that
must hold for any input (exact sizes, partition independence,
idempotence)."""

from __future__ import annotations

import datetime
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boxset.operators import annotate as A
from boxset.operators import evaluate as E
from boxset.operators import labels as L
from boxset.operators import sampling, stats, store
from boxset.sources import manifest

CLASSES = [("/c/car", "Car"), ("/c/bus", "Bus"), ("/c/person", "Person"), ("/c/taxi", "Taxi"),
           ("/c/truck", "Truck"), ("/c/sp", " Car"), ("/c/cart", "Cart")]


def classes_df(spark):
    return spark.createDataFrame(CLASSES, "label_id string, label_text string")


def boxes_df(spark, rows):
    return spark.createDataFrame(
        [(i, l, 0.1, 0.5, 0.2, 0.6) for i, l in rows],
        "image_id string, label_id string, x_min double, x_max double, y_min double, y_max double")


def test_resolution_ignores_case_but_not_spaces(spark):
    got = {r["label_id"] for r in L.resolve_classes(classes_df(spark)).collect()}
    assert got == {"/c/car", "/c/bus", "/c/taxi", "/c/truck"}
    lenient = {(r["label_id"], r["term"]) for r in L.resolve_classes_contains(classes_df(spark)).collect()}
    assert ("/c/cart", "car") in lenient and ("/c/sp", "car") in lenient
    empty = spark.createDataFrame([("/c/x", "Person")], "label_id string, label_text string")
    with pytest.raises(ValueError):
        L.resolve_classes(empty, require_match=True)


def test_balanced_sample_takes_exclusive_first(spark):
    boxes = boxes_df(spark, [("a", "/c/car"), ("b", "/c/car"), ("b", "/c/bus"),
                             ("c", "/c/bus"), ("c", "/c/person")])
    sets = stats.image_class_sets(L.target_boxes(boxes, classes_df(spark)))
    picks = sampling.balanced_sample(sets, per_class=2, seed=1610).collect()
    got = {(r["target"], r["image_id"]) for r in picks}
    assert got == {("car", "a"), ("car", "b"), ("bus", "c"), ("bus", "b")}
    assert len({r["image_id"] for r in picks}) == 3


def test_class_weights_hand_case(spark):
    boxes = boxes_df(spark, [(f"i{k}", "/c/car") for k in range(6)] + [("j", "/c/bus")] * 2)
    w = {r["label_text"]: r["weight"] for r in
         stats.class_weights(L.target_boxes(boxes, classes_df(spark))).collect()}
    assert w["Car"] == pytest.approx(2 / 3) and w["Bus"] == pytest.approx(2.0)


@pytest.mark.parametrize("n,train", [(0, 0), (1, 0), (10, 9), (19, 17)])
def test_split_sizes_hand_cases(spark, n, train):
    ids = spark.createDataFrame([(f"img{k}",) for k in range(n)], "image_id string")
    got = sampling.train_val_split(ids).collect()
    assert len(got) == n and sum(r["split"] == "train" for r in got) == train


@settings(max_examples=8, deadline=None)
@given(n=st.integers(0, 300), parts=st.integers(1, 7), fraction=st.sampled_from([0.9, 0.5, 0.75]))
def test_split_is_exact_and_partition_independent(spark, n, parts, fraction):
    ids = spark.createDataFrame([(f"id{k:05x}",) for k in range(n)], "image_id string")
    one = {r["image_id"]: r["split"] for r in sampling.train_val_split(ids, fraction).collect()}
    many = {r["image_id"]: r["split"] for r in
            sampling.train_val_split(ids.repartition(parts), fraction).collect()}
    assert one == many and len(one) == n
    assert sum(v == "train" for v in one.values()) == math.floor(fraction * n + 1e-9)


@settings(max_examples=6, deadline=None)
@given(n=st.integers(0, 120), k=st.integers(0, 60))
def test_subset_has_exact_size(spark, n, k):
    ids = spark.createDataFrame([(f"x{j}",) for j in range(n)], "image_id string")
    got = sampling.sample_n(ids.union(ids), k, seed=7).collect()
    assert len(got) == min(n, k) and len({r["image_id"] for r in got}) == len(got)


def test_yolo_and_pixels_hand_cases(spark):
    df = spark.createDataFrame([(0.25, 0.75, 0.125, 0.5, 100, 100), (0.29, 0.5, 0.0, 1.0, 100, 10)],
                               "x_min double, x_max double, y_min double, y_max double, width int, height int")
    y = L.to_yolo(df).first()
    assert (y["x_center"], y["y_center"], y["width"], y["height"]) == (0.5, 0.3125, 0.5, 0.375)
    p = L.to_pixels(df).collect()[1]
    assert p["x1"] == 28 and p["y2"] == 10


def test_confidence_filter_rejects_nan(spark):
    dets = spark.createDataFrame([("i", "r", "Car", c, 0.0, 1.0, 0.0, 1.0) for c in (0.49, 0.5, float("nan"))],
                                 "image_id string, run_id string, label string, confidence double, "
                                 "x_min double, x_max double, y_min double, y_max double")
    kept = A.filter_detections(dets, 0.5).collect()
    assert [r["confidence"] for r in kept] == [0.5] and kept[0]["class_id"] == 0
    captions = {r["confidence"] if not math.isnan(r["confidence"]) else "nan": r["caption"]
                for r in A.with_overlay(dets).collect()}
    assert captions[0.49] == "Car 0.49" and captions["nan"] == "Car nan"


def test_lower_case_labels_get_empty_file_and_keep_empty(spark):
    from boxset.operators import yolo
    labels = spark.createDataFrame([("img", "car", 0.1, 0.2, 0.1, 0.2), ("other", "Car", 0.1, 0.2, 0.1, 0.2)],
                                   "image_id string, label_text string, x_min double, x_max double, "
                                   "y_min double, y_max double")
    files = {r["image_id"]: r for r in yolo.label_files(L.encode_classes(labels, keep_unmapped=True)).collect()}
    assert files["img"]["label_file"] == "" and files["img"]["line_count"] == 0
    assert files["other"]["label_file"] == "0 0.15000000000000002 0.15000000000000002 0.1 0.1\n"


def test_manifest_hand_cases(spark):
    # made-up image-list lines, including malformed ones
    lines = spark.createDataFrame(
        [("l", 1, "train/00a1.jpg"), ("l", 2, "train/xyz"), ("l", 3, "other/00a1"), ("l", 4, ""),
         ("l", 5, " \ttest/ABc9/extra\r"), ("l", 6, "train/00a1.JPG")],
        "list_name string, line_no long, line string")
    parsed = {r["line_no"]: (r["valid"], r["split"], r["image_id"])
              for r in manifest.parse_manifest(lines).collect()}
    assert parsed[1] == (True, "train", "00a1") and parsed[2] == (True, "train", "")
    assert parsed[3] == (False, None, None) and parsed[4] == (False, None, None)
    assert parsed[5] == (True, "test", "ABc9") and parsed[6] == (True, "train", "00a1")
    with pytest.raises(ValueError, match="l:3"):
        manifest.require_valid(manifest.parse_manifest(lines))
    lenient = {r["image_id"] for r in manifest.manifest_ids(lines).collect()}
    assert lenient == {"00a1.jpg", "xyz", "00a1", "00a1.JPG"}


def test_upsert_and_insert_new_are_idempotent(spark):
    schema = "image_id string, batch_id long, received_at timestamp, content binary, source string"
    t0 = datetime.datetime(2025, 1, 1)
    rows = [("a", 1, t0, b"1", "bulk"), ("b", 1, t0, b"2", "bulk"),
            ("a", 2, t0 + datetime.timedelta(days=1), b"3", "bulk")]
    blobs = spark.createDataFrame(rows, schema)
    once = {r["image_id"]: bytes(r["content"]) for r in store.upsert_batches(blobs).collect()}
    twice = {r["image_id"]: bytes(r["content"]) for r in store.upsert_batches(blobs.union(blobs)).collect()}
    assert once == twice == {"a": b"3", "b": b"2"}
    table = spark.createDataFrame([("a", b"old")], "image_id string, content binary")
    batch = spark.createDataFrame([("a", b"new"), ("c", b"c")], "image_id string, content binary")
    inserted = store.insert_new(table, batch, "image_id")
    again = store.insert_new(inserted, batch, "image_id")
    assert sorted((r[0], bytes(r[1])) for r in again.collect()) == [("a", b"old"), ("c", b"c")]
    replaced = store.upsert(store.upsert(table, batch), batch)
    assert sorted((r[0], bytes(r[1])) for r in replaced.collect()) == [("a", b"new"), ("c", b"c")]


def test_weights_law(spark, sf_dir):
    from boxset.plans import curation as C
    rows = C.class_weights_job(spark, sf_dir).collect()
    total = sum(r["box_count"] for r in rows)
    assert sum(r["weight"] * r["box_count"] for r in rows) == pytest.approx(total)


def test_perfect_detections_score_one(spark):
    truth = spark.createDataFrame(
        [("i1", "Car", 0.1, 0.4, 0.1, 0.4), ("i1", "Car", 0.5, 0.9, 0.5, 0.9), ("i2", "Bus", 0.0, 1.0, 0.0, 1.0)],
        "image_id string, class string, x_min double, x_max double, y_min double, y_max double")
    dets = truth.select(F.lit("r").alias("run_id"), "image_id", F.col("class").alias("label"),
                        F.lit(0.9).alias("confidence"), "x_min", "x_max", "y_min", "y_max", "class")
    runs = spark.createDataFrame([("r",)], "run_id string")
    ap = {r["class_name"]: (r["ap50"], r["ap50_95"]) for r in E.average_precision(dets, truth, runs).collect()}
    assert ap["Car"] == (1.0, 1.0) and ap["Bus"] == (1.0, 1.0) and ap["Taxi"] == (None, None)
    coco = {r["class_name"]: r["ap50_95"] for r in E.coco_average_precision(dets, truth, runs).collect()}
    assert coco["Car"] == pytest.approx(1.0) and coco["Bus"] == pytest.approx(1.0)


def test_grid_pairs_equal_brute_force(spark):
    import random
    rnd = random.Random(5)
    boxes = []
    for k in range(60):
        x0, y0 = rnd.random(), rnd.random()
        boxes.append(("img", "Car", x0, min(1.2, x0 + rnd.random() * 0.5), y0, min(1.0, y0 + rnd.random() * 0.5)))
    boxes.append(("img", "Car", 0.5, 0.5, 0.1, 0.9))      # zero width
    boxes.append(("img", "Car", 0.7, 0.2, 0.1, 0.9))      # inverted
    left = spark.createDataFrame(boxes, "image_id string, class string, x_min double, x_max double, "
                                        "y_min double, y_max double")
    right = left.select("image_id", "class", *[F.col(c).alias(f"t_{c}") for c in L.CORNERS])
    got = {(r["x_min"], r["x_max"], r["y_min"], r["y_max"], r["t_x_min"], r["t_x_max"], r["t_y_min"],
            r["t_y_max"]) for r in E.overlap_pairs(left, right, ["image_id", "class"], grid=5).collect()}
    want = set()
    for a in boxes:
        for b in boxes:
            iw = min(a[3], b[3]) - max(a[2], b[2])
            ih = min(a[5], b[5]) - max(a[4], b[4])
            if iw > 0 and ih > 0:
                want.add((*a[2:], *b[2:]))
    assert got == want
