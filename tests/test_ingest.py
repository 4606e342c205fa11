"""Ingest jobs: relational logic stated in SQL, with the picture check
registered in DuckDB as plain functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boxset.plans import curation as C
from boxset.plans import ingest as I

from compare import assert_same, normalise, spark_rows

STORED = """(SELECT DISTINCT image_id FROM image_blobs WHERE source = 'bulk' AND picture_ok(content))"""

DECODE_CHECK_SQL = """
SELECT image_id, file_name, batch_id, picture_ok(content), picture_width(content),
       picture_height(content), picture_channels(content), picture_reason(content)
FROM image_blobs
"""

WITHOUT_LABELS_SQL = f"""
SELECT image_id FROM {STORED} s
WHERE image_id NOT IN (SELECT image_id FROM ({C.TARGET_BOXES_SQL}))
"""

ORPHANS_SQL = f"""
SELECT image_id, count(*) FROM ({C.TARGET_BOXES_SQL})
WHERE image_id NOT IN (SELECT image_id FROM {STORED}) GROUP BY image_id
"""

PIXEL_BOXES_SQL = """
WITH r AS (SELECT image_id, picture_width(content) w, picture_height(content) h,
             row_number() OVER (PARTITION BY image_id ORDER BY received_at DESC, batch_id DESC, content DESC) rn
           FROM image_blobs WHERE source = 'bulk' AND picture_ok(content))
SELECT b.image_id, b.label_id, w, h, CAST(trunc(x_min * w) AS INT), CAST(trunc(y_min * h) AS INT),
       CAST(trunc(x_max * w) AS INT), CAST(trunc(y_max * h) AS INT)
FROM box_annotations b JOIN r ON b.image_id = r.image_id AND rn = 1
"""

STORED_PIXEL_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM image_blobs WHERE source = 'upload' AND picture_ok(content))
SELECT u.image_id, u.received_at, t.label_text,
  CAST(trunc(t.x_min * picture_width(u.content)) AS INT), CAST(trunc(t.y_min * picture_height(u.content)) AS INT),
  CAST(trunc(t.x_max * picture_width(u.content)) AS INT), CAST(trunc(t.y_max * picture_height(u.content)) AS INT),
  1.0::DOUBLE
FROM u JOIN ({C.TARGET_BOXES_SQL}) t ON u.image_id = t.image_id
"""

LABELS_CSV_SQL = f"""
SELECT image_id, x_min, x_max, y_min, y_max, label_text FROM ({C.TARGET_BOXES_SQL})
WHERE image_id IN {STORED}
"""

INSERT_NEW_SQL = """
WITH c AS (SELECT sha256(content) k, * FROM image_blobs WHERE source = 'crawl' AND picture_ok(content)),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY received_at, batch_id, file_name, image_id) rn FROM c)
SELECT k, image_id, file_name, received_at FROM r WHERE rn = 1
"""

INGEST_SQL = f"""
WITH r AS (SELECT image_id, received_at, batch_id, sha256(content) sha,
             row_number() OVER (PARTITION BY image_id ORDER BY received_at DESC, batch_id DESC, content DESC) rn
           FROM image_blobs WHERE source = 'bulk' AND picture_ok(content)),
l AS (SELECT image_id, count(*) n FROM ({C.TARGET_BOXES_SQL}) GROUP BY image_id)
SELECT r.image_id, received_at, batch_id, sha, CAST(coalesce(n, 0) AS BIGINT)
FROM r LEFT JOIN l ON r.image_id = l.image_id WHERE rn = 1
"""

CASCADE_SQL = f"""
WITH gone AS (SELECT image_id FROM ({C.MANIFEST_PARSE_SQL}) WHERE list_name = 'holdout_images.txt' AND valid),
l AS (SELECT image_id, count(*) n FROM ({C.TARGET_BOXES_SQL}) GROUP BY image_id)
SELECT s.image_id, CAST(coalesce(n, 0) AS BIGINT) FROM {STORED} s LEFT JOIN l ON s.image_id = l.image_id
WHERE s.image_id NOT IN (SELECT image_id FROM gone)
"""

CASES = [
    (I.image_decode_check_job, DECODE_CHECK_SQL),
    (I.images_without_labels_job, WITHOUT_LABELS_SQL),
    (I.orphan_labels_job, ORPHANS_SQL),
    (I.pixel_boxes_job, PIXEL_BOXES_SQL),
    (I.stored_pixel_boxes_job, STORED_PIXEL_SQL),
    (I.labels_csv_export_job, LABELS_CSV_SQL),
    (I.image_insert_new_job, INSERT_NEW_SQL),
    (I.ingest_images_labels_job, INGEST_SQL),
    (I.cascade_delete_job, CASCADE_SQL),
]

PLAIN = [
    (I.image_upsert_job, I.IMAGE_UPSERT_SQL),
    (I.content_duplicates_job, I.CONTENT_DUPLICATES_SQL),
    (I.media_listing_job, I.MEDIA_LISTING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingest_matches_sql(spark, sf_dir, duck_pics, job, sql):
    assert_same(job(spark, sf_dir), duck_pics, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingest_on_odd_rows(spark, odd_dir, duck_pics_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_pics_odd, sql)


@pytest.mark.parametrize("job,sql", PLAIN, ids=[c[0].__name__ for c in PLAIN])
def test_store_matches_sql(spark, sf_dir, odd_dir, duck, duck_odd, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_label_append_ids_and_replace(spark, sf_dir, duck_pics, tmp_path):
    first = I.label_append_job(spark, sf_dir)
    rows = first.collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids)) and min(ids) >= 1
    assert_same(first.drop("id"), duck_pics, LABELS_CSV_SQL)
    path = str(tmp_path / "labels")
    first.write.parquet(path)
    again = I.label_append_job(spark, sf_dir, replace=False, table_dir=path)
    assert min(r["id"] for r in again.collect()) > max(ids)
    assert normalise(spark_rows(again.drop("id"))) == normalise(spark_rows(first.drop("id")))


def test_ingest_rerun_changes_nothing(spark, sf_dir, tmp_path):
    first_dir, second_dir = str(tmp_path / "one"), str(tmp_path / "two")
    first = I.ingest_images_labels_job(spark, sf_dir, out_dir=first_dir)
    second = I.ingest_images_labels_job(spark, sf_dir, out_dir=second_dir, previous_dir=first_dir)
    assert normalise(spark_rows(first)) == normalise(spark_rows(second))
    cols = ["image_id", "x_min", "x_max", "y_min", "y_max", "label_name"]
    one = spark.read.parquet(f"{first_dir}/labels").select(cols)
    two = spark.read.parquet(f"{second_dir}/labels").select(cols)
    assert normalise(spark_rows(one)) == normalise(spark_rows(two))
    images = spark.read.parquet(f"{second_dir}/images")
    assert images.filter(F.length("pixels") != 224 * 224 * 3).count() == 0


def test_resize_decodes_jpeg_content_through_the_image_source(spark, tmp_path):
    import datetime
    import os

    # a small JPEG written with the JVM's own image writer
    jvm = spark.sparkContext._jvm
    img = jvm.java.awt.image.BufferedImage(8, 6, 5)
    for x in range(8):
        for y in range(6):
            img.setRGB(x, y, 0x1E64C8)
    jvm.javax.imageio.ImageIO.write(img, "jpg", jvm.java.io.File(str(tmp_path / "pic.jpg")))
    jpeg = (tmp_path / "pic.jpg").read_bytes()
    tables = tmp_path / "tables"
    rows = [("j1", "j1.jpg", "bulk", 1, datetime.datetime(2025, 1, 1), jpeg),
            ("j2", "j2.jpg", "upload", 2, datetime.datetime(2025, 1, 2), jpeg),
            ("e", "e.jpg", "bulk", 1, datetime.datetime(2025, 1, 1), b"")]
    spark.createDataFrame(rows, "image_id string, file_name string, source string, batch_id long, "
                                "received_at timestamp, content binary") \
        .write.parquet(str(tables / "image_blobs.parquet"))
    got = {r["image_id"]: r for r in I.image_resize_job(spark, str(tables), 16, 12).collect()}
    assert set(got) == {"j1", "j2"}
    for r in got.values():
        px = bytes(r["pixels"])
        assert (r["width"], r["height"], r["channels"], len(px)) == (16, 12, 3, 16 * 12 * 3)
        assert abs(px[0] - 0x1E) < 12 and abs(px[1] - 0x64) < 12 and abs(px[2] - 0xC8) < 12
    assert os.path.isdir(tables)


def test_labels_csv_is_written_in_parts(spark, sf_dir, tmp_path):
    """Rows that lie in several partitions are written by as many tasks."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = I.labels_csv_export_job(spark, sf_dir, str(tmp_path / "out"))
        written = spark.read.option("header", True).csv(str(tmp_path / "out" / "labels_csv"))
        assert written.count() == rows.count()
        assert len(list((tmp_path / "out" / "labels_csv").glob("part-*.csv"))) > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
