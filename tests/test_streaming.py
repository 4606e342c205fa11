"""Streaming jobs: results equal their batch definitions and do not depend
on micro-batch boundaries or on a stop and restart."""

from __future__ import annotations

import os
import shutil

import pytest

from boxset.streaming import jobs as J

from compare import assert_same, normalise, spark_rows

CLASS_COUNTS_SQL = J.STREAM_CLASS_COUNTS_SQL
FETCH_DAILY_SQL = J.STREAM_FETCH_SUMMARY_SQL

STORE_SQL = """
WITH r AS (SELECT image_id, received_at, batch_id, sha256(content) sha,
             row_number() OVER (PARTITION BY image_id ORDER BY received_at DESC, batch_id DESC, content DESC) rn
           FROM image_blobs WHERE source = 'bulk' AND picture_ok(content))
SELECT image_id, received_at, batch_id, sha FROM r WHERE rn = 1
"""

R = "0f5e7c2a9b1d4e8f6a3c0d7b2e9f1a4c"
FEEDBACK_SQL = f"""
WITH u AS (SELECT image_id, picture_width(content) AS w, picture_height(content) AS h,
             row_number() OVER (PARTITION BY image_id ORDER BY received_at DESC, batch_id DESC, content DESC) AS rn
           FROM image_blobs WHERE source = 'upload' AND picture_ok(content))
SELECT d.image_id, d.label, d.confidence, trunc(d.x_min * w) / w, trunc(d.x_max * w) / w,
       trunc(d.y_min * h) / h, trunc(d.y_max * h) / h
FROM model_detections d JOIN u ON d.image_id = u.image_id AND u.rn = 1
WHERE d.run_id = '{R}' AND lower(CAST(d.confidence AS VARCHAR)) <> 'nan' AND d.confidence >= 0.5
"""


def split_table(spark, tables_dir, name, folder, parts=4):
    """Write a table as several files, in its own row order, so that a
    stream sees several batches arriving in table order."""
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    per_file = -(-df.count() // parts)
    df.coalesce(1).write.option("maxRecordsPerFile", per_file).parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def staged(tmp_path, spark, tables_dir, name):
    """A full copy split in parts, and an input folder that starts with half."""
    full = str(tmp_path / f"{name}_parts")
    names = split_table(spark, tables_dir, name, full)
    src = tmp_path / f"{name}_in"
    src.mkdir()
    return full, names, str(src)


def feed(full, names, src):
    """Copy files into the stream's input in order, with increasing times."""
    start = 1_700_000_000 + len(os.listdir(src)) * 10
    for i, n in enumerate(names):
        target = os.path.join(src, n)
        shutil.copy(os.path.join(full, n), target)
        os.utime(target, (start + 10 * i, start + 10 * i))


def test_class_counts(spark, sf_dir, duck, tmp_path):
    got = J.stream_class_counts_job(spark, sf_dir, out_dir=str(tmp_path / "one"))
    assert_same(got, duck, CLASS_COUNTS_SQL)


def test_class_counts_survive_restart(spark, sf_dir, duck, tmp_path):
    full, names, src = staged(tmp_path, spark, sf_dir, "box_annotations")
    classes = spark.read.parquet(os.path.join(sf_dir, "class_names.parquet"))
    out = str(tmp_path / "out")
    feed(full, names[:2], src)
    J.stream_class_counts(spark, src, classes, out, max_files_per_trigger=1)
    feed(full, names[2:], src)
    again = J.stream_class_counts(spark, src, classes, out, max_files_per_trigger=1)
    assert_same(again, duck, CLASS_COUNTS_SQL)


def test_fetch_summary(spark, sf_dir, odd_dir, duck, duck_odd, tmp_path):
    assert_same(J.stream_fetch_summary_job(spark, sf_dir, out_dir=str(tmp_path / "a")), duck,
                FETCH_DAILY_SQL)
    assert_same(J.stream_fetch_summary_job(spark, odd_dir, out_dir=str(tmp_path / "b")), duck_odd,
                FETCH_DAILY_SQL)


def test_fetch_summary_in_batches(spark, sf_dir, duck, tmp_path):
    full, names, src = staged(tmp_path, spark, sf_dir, "fetch_log")
    feed(full, names, src)
    got = J.stream_fetch_summary(spark, src, str(tmp_path / "out"), max_files_per_trigger=1)
    assert_same(got, duck, FETCH_DAILY_SQL)


def test_image_ingest_with_restart(spark, sf_dir, duck_pics, tmp_path):
    full, names, src = staged(tmp_path, spark, sf_dir, "image_blobs")
    out = str(tmp_path / "store")
    feed(full, names[:1], src)
    J.stream_image_ingest(spark, src, out, max_files_per_trigger=1)
    feed(full, names[1:], src)
    got = J.stream_image_ingest(spark, src, out, max_files_per_trigger=1)
    assert_same(got, duck_pics, STORE_SQL)


@pytest.mark.parametrize("split", [False, True])
def test_feedback_append_exactly_once(spark, sf_dir, duck_pics, tmp_path, split):
    blobs = spark.read.parquet(os.path.join(sf_dir, "image_blobs.parquet"))
    out = str(tmp_path / "fb")
    if split:
        full, names, src = staged(tmp_path, spark, sf_dir, "model_detections")
        feed(full, names[:2], src)
        J.stream_feedback_append(spark, src, blobs, out, max_files_per_trigger=1)
        feed(full, names[2:], src)
        got = J.stream_feedback_append(spark, src, blobs, out, max_files_per_trigger=1)
    else:
        got = J.stream_feedback_append_job(spark, sf_dir, out_dir=out)
    rows = got.collect()
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) > 0
    assert all(r["xclick1x"] == r["x_min"] and r["xclick4y"] == r["y_max"] and not r["is_inside"]
               for r in rows)
    cols = ["image_id", "label_name", "confidence", "x_min", "x_max", "y_min", "y_max"]
    assert normalise(spark_rows(got.select(cols))) == normalise(duck_pics.execute(FEEDBACK_SQL).fetchall())
