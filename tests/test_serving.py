"""Serving jobs: filtering, captions, upload annotation, feedback rows,
drawing and batch detection."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest

from boxset.operators.annotate import ForegroundDetector, _draw
from boxset.plans import curation as C
from boxset.plans import serving as S

from compare import assert_same

R = "0f5e7c2a9b1d4e8f6a3c0d7b2e9f1a4c"

UPLOADS = "(SELECT DISTINCT * FROM image_blobs WHERE source = 'upload' AND picture_ok(content))"

ANNOTATE_SQL = f"""
WITH u AS {UPLOADS},
s AS (SELECT image_id, label_text AS label, x_min, x_max, y_min, y_max FROM ({C.TARGET_BOXES_SQL})),
shown AS (
  SELECT u.image_id, u.received_at, picture_width(u.content) AS w, picture_height(u.content) AS h,
         'stored' AS origin, s.label, 1.0::DOUBLE AS confidence, s.x_min, s.x_max, s.y_min, s.y_max
  FROM u JOIN s ON u.image_id = s.image_id
  UNION ALL
  SELECT u.image_id, u.received_at, picture_width(u.content), picture_height(u.content), 'detected', d.label,
         d.confidence, d.x_min, d.x_max, d.y_min, d.y_max
  FROM u JOIN model_detections d ON u.image_id = d.image_id
  WHERE u.image_id NOT IN (SELECT image_id FROM s) AND d.run_id = '{R}'
    AND lower(CAST(d.confidence AS VARCHAR)) <> 'nan' AND d.confidence >= 0.5)
SELECT image_id, received_at, origin, label, confidence,
  CAST(trunc(x_min * w) AS INT), CAST(trunc(y_min * h) AS INT), CAST(trunc(x_max * w) AS INT),
  CAST(trunc(y_max * h) AS INT), label || ' ' || printf('%.2f', confidence)
FROM shown
"""

FEEDBACK_SQL = f"""
WITH u AS (SELECT image_id, picture_width(content) AS w, picture_height(content) AS h,
             row_number() OVER (PARTITION BY image_id ORDER BY received_at DESC, batch_id DESC, content DESC) AS rn
           FROM image_blobs WHERE source = 'upload' AND picture_ok(content)),
d AS (SELECT d.image_id, d.label, d.confidence,
        trunc(d.x_min * w) / w AS x0, trunc(d.x_max * w) / w AS x1,
        trunc(d.y_min * h) / h AS y0, trunc(d.y_max * h) / h AS y1
      FROM model_detections d JOIN u ON d.image_id = u.image_id AND u.rn = 1
      WHERE d.run_id = '{R}' AND lower(CAST(d.confidence AS VARCHAR)) <> 'nan' AND d.confidence >= 0.5)
SELECT (SELECT max(id) FROM feedback_log) + row_number() OVER (ORDER BY image_id, label, confidence, x0, x1, y0, y1),
  image_id, 'user_upload', label, confidence, x0, x1, y0, y1, false, false, false, false, false,
  x0, x1, x0, x1, y0, y0, y1, y1, label, TIMESTAMP '2026-01-02 03:04:05'
FROM d
"""


def test_detection_filter_and_captions(spark, sf_dir, odd_dir, duck, duck_odd):
    assert_same(S.detection_filter_job(spark, sf_dir), duck, S.DETECTION_FILTER_SQL)
    assert_same(S.detection_filter_job(spark, odd_dir), duck_odd, S.DETECTION_FILTER_SQL)
    assert_same(S.overlay_captions_job(spark, sf_dir), duck, S.OVERLAY_CAPTIONS_SQL)
    assert_same(S.overlay_captions_job(spark, odd_dir), duck_odd, S.OVERLAY_CAPTIONS_SQL)


def test_label_choice_ignores_case(spark, sf_dir):
    rows = S.detection_filter_job(spark, sf_dir, labels=["TRUCK"]).collect()
    assert rows and {r["label"].lower() for r in rows} == {"truck"}


def test_annotate_uploads(spark, sf_dir, odd_dir, duck_pics, duck_pics_odd):
    assert_same(S.annotate_uploads_job(spark, sf_dir), duck_pics, ANNOTATE_SQL)
    assert_same(S.annotate_uploads_job(spark, odd_dir), duck_pics_odd, ANNOTATE_SQL)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_feedback_append(spark, sf_dir, odd_dir, duck_pics, duck_pics_odd, folder):
    tables, con = (sf_dir, duck_pics) if folder == "sf" else (odd_dir, duck_pics_odd)
    now = datetime.datetime(2026, 1, 2, 3, 4, 5)
    got = S.feedback_append_job(spark, tables, now=now)
    assert_same(got, con, FEEDBACK_SQL)


def test_draw_keeps_size_and_marks_boxes():
    rgb = np.zeros((40, 50, 3), dtype=np.uint8)
    box = {"x1": 10, "y1": 20, "x2": 30, "y2": 35, "red": 255, "green": 0, "blue": 0, "caption": "Car 0.90"}
    out = _draw(rgb, [box])
    assert out.shape == rgb.shape
    assert (out[20, 10:31] == [255, 0, 0]).all() and (out[27, 10] == [255, 0, 0]).all()
    assert (out[27, 20] == 0).all()


def test_draw_boxes_job(spark, sf_dir):
    rows = S.draw_boxes_job(spark, sf_dir).collect()
    assert rows and all(r["pixels"] is None or len(r["pixels"]) == r["width"] * r["height"] * 3
                        for r in rows)


def test_foreground_detector():
    pic = np.full((20, 30, 3), 200, dtype=np.uint8)
    pic[5:10, 6:18] = 0
    (label, conf, x0, x1, y0, y1), = ForegroundDetector()([pic])[0]
    assert (x0, x1, y0, y1) == (6 / 30, 18 / 30, 5 / 20, 10 / 20)
    assert conf == pytest.approx(60 / 600)
    assert ForegroundDetector()([np.full((5, 5, 3), 7, dtype=np.uint8)]) == [[]]


def test_detect_images(spark, sf_dir):
    rows = S.detect_images_job(spark, sf_dir).collect()
    assert rows
    assert all(0 <= r["x_min"] <= r["x_max"] <= 1 and 0 <= r["y_min"] <= r["y_max"] <= 1 for r in rows)


def test_annotate_uploads_extends_the_feedback_log(spark, tmp_path):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    shown = S.annotate_uploads_job(spark, tables, out_dir=str(tmp_path))
    detected = shown.where("origin = 'detected'").count()
    old = {r["id"] for r in spark.read.parquet(f"{tables}/feedback_log.parquet").select("id").collect()}
    ids = [r["id"] for r in spark.read.parquet(f"{tmp_path}/feedback_log.parquet").select("id").collect()]
    assert len(ids) == len(set(ids)) == len(old) + detected
    assert detected > 0 and set(ids) - old == set(range(max(old) + 1, max(old) + 1 + detected))
