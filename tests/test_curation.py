"""Curation jobs against their SQL statements over the sf0.01 tables."""

from __future__ import annotations

import pytest

from boxset.plans import curation as C

from compare import assert_same

CASES = [
    (C.image_class_sets_job, C.IMAGE_CLASS_SETS_SQL),
    (C.images_per_class_job, C.IMAGES_PER_CLASS_SQL),
    (C.crowded_images_job, C.CROWDED_IMAGES_SQL),
    (C.class_distribution_job, C.CLASS_DISTRIBUTION_SQL),
    (C.class_weights_job, C.CLASS_WEIGHTS_SQL),
    (C.label_dedup_job, C.LABEL_DEDUP_SQL),
    (C.class_resolve_job, C.TARGET_CLASSES_SQL),
    (C.class_resolve_contains_job, C.CLASS_RESOLVE_CONTAINS_SQL),
    (C.target_boxes_job, C.TARGET_BOXES_SQL),
    (C.class_encode_job, C.CLASS_ENCODE_SQL),
    (C.yolo_boxes_job, C.YOLO_BOXES_SQL),
    (C.box_histograms_job, C.BOX_HISTOGRAMS_SQL),
    (C.box_correlation_job, C.BOX_CORRELATION_SQL),
    (C.annotation_quality_gate_job, C.ANNOTATION_QUALITY_GATE_SQL),
    (C.dataset_stats_job, C.DATASET_STATS_SQL),
    (C.class_cooccurrence_job, C.CLASS_COOCCURRENCE_SQL),
    (C.quarantine_summary_job, C.QUARANTINE_SUMMARY_SQL),
    (C.label_area_outliers_job, C.LABEL_AREA_OUTLIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


MORE = [
    (C.manifest_parse_job, C.MANIFEST_PARSE_SQL),
    (C.manifest_ids_lenient_job, C.MANIFEST_IDS_LENIENT_SQL),
    (C.manifest_write_job, C.MANIFEST_WRITE_SQL),
    (C.labels_for_selection_job, C.LABELS_FOR_SELECTION_SQL),
    (C.balanced_sample_job, C.BALANCED_SAMPLE_SQL),
    (C.curate_balanced_sample_job, C.CURATE_BALANCED_SAMPLE_SQL),
    (C.image_subset_job, C.IMAGE_SUBSET_SQL),
    (C.train_val_split_job, C.TRAIN_VAL_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_lists_and_samples_match_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_lists_and_samples_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_approx_images_per_class_within_tolerance(spark, sf_dir, odd_dir, duck, duck_odd):
    for tables, con in ((sf_dir, duck), (odd_dir, duck_odd)):
        exact = {r[0]: (r[1], r[2]) for r in con.execute(C.IMAGES_PER_CLASS_SQL).fetchall()}
        for r in C.approx_images_per_class_job(spark, tables).collect():
            for est, true in ((r["images_est"], exact[r["target"]][0]),
                              (r["exclusive_est"], exact[r["target"]][1])):
                assert abs(est - true) <= (10 if true < 500 else 0.02 * true)


def test_approx_box_size_quantiles_ranks(spark, odd_dir, duck_odd):
    import math
    values = {}
    for name, w, h in duck_odd.execute(
            "SELECT n.label_text, b.x_max - b.x_min, b.y_max - b.y_min FROM box_annotations b "
            "JOIN class_names n ON b.label_id = n.label_id").fetchall():
        values.setdefault((name, "width"), []).append(w)
        values.setdefault((name, "height"), []).append(h)
    for r in C.approx_box_size_quantiles_job(spark, odd_dir).collect():
        vals = sorted(values[(r["class_name"], r["measure"])])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - want) for k in ranks) <= max(1, 0.01 * n)


def test_curation_writes_single_files(spark, sf_dir, tmp_path):
    import os
    out = str(tmp_path / "cur")
    labels = C.curate_balanced_sample_job(spark, sf_dir, per_class=100, out_dir=out)
    csvs = [f for f in os.listdir(f"{out}/labels_csv") if f.endswith(".csv")]
    assert len(csvs) == 1
    text = open(f"{out}/labels_csv/{csvs[0]}").read().splitlines()
    assert text[0] == "ImageID,XMin,XMax,YMin,YMax,LabelName_Text" and len(text) == labels.count() + 1
    lists = [f for f in os.listdir(f"{out}/manifest") if f.startswith("part-")]
    lines = open(f"{out}/manifest/{lists[0]}").read().splitlines()
    assert len(lists) == 1 and all(x.startswith("train/") for x in lines)
    assert len(lines) == labels.select("image_id").distinct().count()
    stats = [f for f in os.listdir(f"{out}/stats_json") if f.startswith("part-")]
    record = open(f"{out}/stats_json/{stats[0]}").read()
    assert record.startswith('[{"total_images":') and "class_distribution" in record
