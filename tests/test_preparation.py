"""Dataset preparation: label files, exact split, export and read-back."""

from __future__ import annotations

import os

from boxset.plans import curation as C
from boxset.plans import preparation as P

from compare import assert_same, normalise

STORED = "(SELECT DISTINCT image_id FROM image_blobs WHERE source = 'bulk' AND picture_ok(content))"

PREPARED_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT image_id, label_text, x_min, x_max, y_min, y_max FROM ({C.TARGET_BOXES_SQL})
           WHERE image_id IN {STORED})
SELECT image_id,
  CASE label_text WHEN 'Car' THEN 0 WHEN 'Taxi' THEN 1 WHEN 'Truck' THEN 2 WHEN 'Bus' THEN 3 END AS class_id,
  (x_min + x_max) / 2, (y_min + y_max) / 2, x_max - x_min, y_max - y_min
FROM l
"""


def parse_file(text):
    rows = []
    for line in text.split("\n"):
        if line.strip():
            t = line.split()
            rows.append((int(t[0]),) + tuple(float(x) for x in t[1:]))
    return rows


def expected_files(duck, sql):
    files = {}
    for image_id, cls, *nums in duck.execute(sql).fetchall():
        files.setdefault(image_id, [])
        if cls is not None:
            files[image_id].append((cls, *nums))
    return {k: sorted(v) for k, v in files.items()}


def test_prepare_dataset(spark, sf_dir, duck_pics, tmp_path):
    out = str(tmp_path / "prep")
    rows = P.prepare_dataset_job(spark, sf_dir, out_dir=out).collect()
    want = expected_files(duck_pics, PREPARED_LINES_SQL)
    got = {r["image_id"]: parse_file(r["label_file"]) for r in rows}
    assert got == want
    assert all(r["box_count"] == len(got[r["image_id"]]) for r in rows)
    assert all(r["label_file"] == "" or r["label_file"].endswith("\n") for r in rows)
    n = len(rows)
    assert sum(r["split"] == "train" for r in rows) == (9 * n) // 10
    # the export holds every image once, under its split
    for r in rows:
        assert os.path.exists(f"{out}/export/images/{r['split']}/{r['image_id']}.jpg")
        other = "val" if r["split"] == "train" else "train"
        assert not os.path.exists(f"{out}/export/images/{other}/{r['image_id']}.jpg")
    yaml = open(f"{out}/export/data.yaml").read()
    assert "nc: 4" in yaml and "names: ['Car', 'Taxi', 'Truck', 'Bus']" in yaml
    assert "mosaic: 1.0" in yaml and "hsv_h: 0.015" in yaml
    invalid = spark.read.parquet(f"{out}/audit_invalid_lines.parquet")
    assert invalid.count() == 0
    counts = {r["class_id"]: r["instances"]
              for r in spark.read.parquet(f"{out}/audit_class_counts.parquet").collect()}
    assert counts == {i: sum(1 for v in want.values() for x in v if x[0] == i) for i in range(4)}


def test_same_split_on_rerun(spark, sf_dir, tmp_path):
    a = P.prepare_dataset_job(spark, sf_dir, out_dir=str(tmp_path / "a")).select("image_id", "split")
    b = P.prepare_dataset_job(spark, sf_dir, out_dir=str(tmp_path / "b")).select("image_id", "split")
    assert normalise(a.collect()) == normalise(b.collect())


def test_yolo_label_text(spark, odd_dir, duck_odd):
    sql = f"""SELECT image_id,
      CASE label_text WHEN 'Car' THEN 0 WHEN 'Taxi' THEN 1 WHEN 'Truck' THEN 2 WHEN 'Bus' THEN 3 END,
      (x_min + x_max) / 2, (y_min + y_max) / 2, x_max - x_min, y_max - y_min FROM ({P.YOLO_LINES_SQL})"""
    rows = P.yolo_label_text_job(spark, odd_dir).collect()
    got = {r["image_id"]: parse_file(r["label_file"]) for r in rows}
    assert got == expected_files(duck_odd, sql)
    assert all(r["line_count"] == len(got[r["image_id"]]) for r in rows)
    assert any(r["line_count"] == 0 for r in rows)


def test_labelled_images(spark, sf_dir, duck_pics):
    sql = f"""SELECT image_id, CAST(count(*) FILTER (WHERE label_text IN ('Car','Taxi','Truck','Bus')) AS INT)
              FROM ({P.YOLO_LINES_SQL}) WHERE image_id IN {STORED} GROUP BY image_id"""
    assert_same(P.labelled_images_job(spark, sf_dir), duck_pics, sql)
    assert_same(P.labelled_images_job(spark, sf_dir, keep_empty=False), duck_pics,
                f"SELECT * FROM ({sql}) WHERE 2 > 1 AND image_id IN (SELECT image_id FROM ({sql}) x "
                f"WHERE x.image_id IS NOT NULL) AND image_id NOT IN (SELECT image_id FROM ({sql}) y "
                f"WHERE y.image_id IS NOT NULL AND 0 = (SELECT count(*) FROM ({P.YOLO_LINES_SQL}) z "
                f"WHERE z.image_id = y.image_id AND z.label_text IN ('Car','Taxi','Truck','Bus')))")


def test_class_counts_and_split_sizes(spark, sf_dir, duck_pics):
    sql = f"""WITH l AS ({PREPARED_LINES_SQL})
      SELECT c.i, c.n, CAST(count(l.class_id) AS BIGINT) FROM
      (VALUES (0, 'Car'), (1, 'Taxi'), (2, 'Truck'), (3, 'Bus')) c(i, n) LEFT JOIN l ON l.class_id = c.i
      GROUP BY c.i, c.n"""
    assert_same(P.yolo_class_counts_job(spark, sf_dir), duck_pics, sql)
    n = duck_pics.execute(f"SELECT count(DISTINCT image_id) FROM ({PREPARED_LINES_SQL})").fetchall()[0][0]
    got = {r["split"]: r["images"] for r in P.split_sizes_job(spark, sf_dir).collect()}
    assert got == {"train": (9 * n) // 10, "val": n - (9 * n) // 10}


def test_readback_equals_prepared_lines(spark, sf_dir, duck_pics):
    rows = P.yolo_label_readback_job(spark, sf_dir).collect()
    got = {}
    for r in rows:
        got.setdefault(r["image_id"], []).append(
            (r["class_id"], r["x_center"], r["y_center"], r["width"], r["height"]))
    want = {k: v for k, v in expected_files(duck_pics, PREPARED_LINES_SQL).items() if v}
    assert {k: sorted(v) for k, v in got.items()} == want
    numbers = {}
    for r in rows:
        numbers.setdefault(r["image_id"], []).append(r["line_no"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in numbers.values())
    assert any(len(v) > 1 for v in numbers.values())


def test_invalid_class_lines(spark, odd_dir, tmp_path):
    out = str(tmp_path / "audit")
    assert P.invalid_class_lines_job(spark, odd_dir, out_dir=out).count() == 0
    folder = f"{out}/labels"
    name = max(sorted(f for f in os.listdir(folder) if not f.startswith(".")),
               key=lambda f: open(f"{folder}/{f}").read().count("\n"))
    lines = open(f"{folder}/{name}").read().splitlines()
    # a label file edited by hand to carry an unknown class id
    with open(f"{folder}/{name}", "w") as fh:
        fh.write("".join("7 " + line.split(" ", 1)[1] + "\n" for line in lines))
    bad = P.audit_label_folder(spark, folder).collect()
    assert sorted((r["file"], r["line_no"], r["class_id"]) for r in bad) == \
        [(name, i + 1, 7) for i in range(len(lines))]


def test_dataset_export_listing(spark, sf_dir, tmp_path):
    out = str(tmp_path / "exp")
    listing = P.dataset_export_job(spark, sf_dir, out_dir=out).collect()
    kinds = {}
    for r in listing:
        kinds[r["kind"]] = kinds.get(r["kind"], 0) + 1
        assert os.path.getsize(f"{out}/export/{r['path']}") == r["bytes"]
    assert kinds["yaml"] == 1 and kinds["image"] == kinds["label"]


def test_split_class_balance(spark, sf_dir):
    rows = P.split_class_balance_job(spark, sf_dir).collect()
    assert sorted((r["split"], r["class_id"]) for r in rows) == \
        [(s, i) for s in ("train", "val") for i in range(4)]
    totals = {r["class_id"]: r["instances"] for r in P.yolo_class_counts_job(spark, sf_dir).collect()}
    for i in range(4):
        assert sum(r["instances"] for r in rows if r["class_id"] == i) == totals[i]
