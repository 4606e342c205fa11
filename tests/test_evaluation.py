"""Evaluation: VOC results against SQL; COCO AP, confusion counts and NMS
against plain-Python models written from their definitions."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from boxset.plans import evaluation as V

from compare import assert_same, normalise, spark_rows

SQL_CASES = [
    (V.detection_matches_job, V.DETECTION_MATCHES_SQL),
    (V.average_precision_job, V.AVERAGE_PRECISION_SQL),
    (V.run_evaluation_job, V.RUN_EVALUATION_SQL),
    (V.confidence_curves_job, V.CONFIDENCE_CURVES_SQL),
]
CANON = {"car": "Car", "taxi": "Taxi", "truck": "Truck", "bus": "Bus"}
THRESHOLDS = [k / 100 for k in range(50, 100, 5)]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_voc_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_voc_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def iou(a, b):
    ax0, ax1, ay0, ay1 = a
    bx0, bx1, by0, by1 = b
    iw = max(0.0, min(ax1, bx1) - max(ax0, bx0))
    ih = max(0.0, min(ay1, by1) - max(ay0, by0))
    inter = iw * ih
    union = max(0.0, ax1 - ax0) * max(0.0, ay1 - ay0) + max(0.0, bx1 - bx0) * max(0.0, by1 - by0) - inter
    return inter / union if union > 0 else 0.0


def load(tables_dir):
    t = {n: pq.read_table(os.path.join(tables_dir, f"{n}.parquet")).to_pylist()
         for n in ("model_detections", "box_annotations", "class_names")}
    names = {c["label_id"]: c["label_text"] for c in t["class_names"]}
    ev = {d["image_id"] for d in t["model_detections"]} & {b["image_id"] for b in t["box_annotations"]}
    truth = set()
    for b in t["box_annotations"]:
        name = names.get(b["label_id"])
        if b["image_id"] in ev and name is not None and name.lower() in CANON:
            truth.add((b["image_id"], CANON[name.lower()], b["x_min"], b["x_max"], b["y_min"], b["y_max"]))
    dets = set()
    for d in t["model_detections"]:
        if d["image_id"] in ev and not math.isnan(d["confidence"]):
            dets.add((d["run_id"], d["image_id"], d["label"], d["confidence"],
                      d["x_min"], d["x_max"], d["y_min"], d["y_max"]))
    runs = {d["run_id"] for d in t["model_detections"]}
    return sorted(dets), sorted(truth), runs


def rank(d):
    return (-d[3], d[4], d[6], d[5], d[7], d[2])


def greedy(dets, truths, thr, same_class=True, fallback=True):
    """Matches of dets (sorted) to truths in one image: with fallback the
    best free truth, without it the best truth only when it is free."""
    taken, hits = set(), {}
    for d in sorted(dets, key=rank):
        best = None
        for t in truths:
            if (fallback and t in taken) or (same_class and t[1] != CANON.get(d[2].lower())):
                continue
            v = iou(d[4:8], t[2:6])
            if v >= thr:
                key = (-v, t[2], t[4], t[3], t[5], t[1])
                if best is None or key < best[0]:
                    best = (key, t)
        if best is not None and best[1] not in taken:
            taken.add(best[1])
            hits[d] = best[1]
    return hits


def coco_model(tables_dir):
    dets, truth, runs = load(tables_dir)
    by_img_truth = {}
    for t in truth:
        by_img_truth.setdefault((t[0], t[1]), []).append(t)
    n_truth = {c: sum(1 for t in truth if t[1] == c) for c in CANON.values()}
    out = {}
    for run in runs:
        for cls in CANON.values():
            mine = [d for d in dets if d[0] == run and CANON.get(d[2].lower()) == cls]
            aps = []
            for thr in THRESHOLDS:
                tp = set()
                for img in {d[1] for d in mine}:
                    tp |= set(greedy([d for d in mine if d[1] == img], by_img_truth.get((img, cls), []),
                                     thr))
                order = sorted(mine, key=lambda d: (-d[3], d[1], d[4], d[6], d[5], d[7], d[2]))
                prec, rec, c = [], [], 0
                for k, d in enumerate(order, 1):
                    c += d in tp
                    prec.append(c / k)
                    rec.append(c / n_truth[cls] if n_truth[cls] else 0)
                for k in range(len(prec) - 2, -1, -1):
                    prec[k] = max(prec[k], prec[k + 1])
                pts = []
                for j in range(101):
                    r = j / 100
                    first = next((k for k, x in enumerate(rec) if x >= r), None)
                    pts.append(prec[first] if first is not None else 0.0)
                aps.append(sum(pts) / 101)
            out[(run, cls)] = (None, None) if n_truth[cls] == 0 else (aps[0], sum(aps) / len(aps))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coco_average_precision(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = coco_model(tables_dir)
    got = {(r["run_id"], r["class_name"]): (r["ap50"], r["ap50_95"])
           for r in V.coco_average_precision_job(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for k, (a, b) in want.items():
        if a is None:
            assert got[k] == (None, None)
        else:
            assert got[k][0] == pytest.approx(a, abs=1e-9) and got[k][1] == pytest.approx(b, abs=1e-9)


def confusion_model(tables_dir, thr=0.5, min_conf=0.25):
    dets, truth, runs = load(tables_dir)
    counts = {}

    def add(run, t, p):
        counts[(run, t, p)] = counts.get((run, t, p), 0) + 1

    for run in runs:
        mine = [d for d in dets if d[0] == run and d[3] >= min_conf]
        for img in {t[0] for t in truth} | {d[1] for d in mine}:
            truths = [t for t in truth if t[0] == img]
            ds = [d for d in mine if d[1] == img]
            hits = greedy(ds, truths, thr, same_class=False, fallback=False)
            for d in ds:
                pred = CANON.get(d[2].lower(), d[2])
                add(run, hits[d][1] if d in hits else "background", pred)
            matched = set(hits.values())
            for t in truths:
                if t not in matched:
                    add(run, t[1], "background")
    return counts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_confusion_matrix(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r["run_id"], r["true_class"], r["predicted_class"]): r["pairs"]
           for r in V.confusion_matrix_job(spark, tables_dir).collect()}
    assert got == confusion_model(tables_dir)


def nms_model(tables_dir, thr=0.7):
    rows = pq.read_table(os.path.join(tables_dir, "model_detections.parquet")).to_pylist()
    dets = {(d["run_id"], d["image_id"], d["label"], d["confidence"], d["x_min"], d["x_max"],
             d["y_min"], d["y_max"]) for d in rows if not math.isnan(d["confidence"])}
    groups = {}
    for d in dets:
        groups.setdefault((d[0], d[1], d[2].lower()), []).append(d)
    kept = []
    for g in groups.values():
        mine = []
        for d in sorted(g, key=rank):
            if all(iou(d[4:8], k[4:8]) <= thr for k in mine):
                mine.append(d)
        kept += mine
    return kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nms(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = normalise(spark_rows(V.nms_detections_job(spark, tables_dir)))
    assert got == normalise(nms_model(tables_dir))
