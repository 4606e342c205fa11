"""Curation jobs over the raw box export and the class dictionary.

Each ``*_job`` takes a session and the folder holding the Parquet tables and
returns its result as a DataFrame. Jobs that must also deliver files write
them under a fresh folder of the shared checkpoint root (or ``out_dir``).
The ``*_SQL`` constants state the same results in plain SQL over the tables
and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.functions.columns import WHITE_SPACE
from boxset.functions.vocab import TARGETS
from boxset.operators import labels as L
from boxset.operators import sampling, stats
from boxset.session import new_output_dir, read_table
from boxset.sinks import files
from boxset.sources import manifest
from boxset.sources.manifest import MANIFEST_PATTERN

TARGET_CLASSES_SQL = """
SELECT label_id, label_text, lower(label_text) AS target
FROM class_names WHERE lower(label_text) IN ('car', 'truck', 'bus', 'taxi')
"""

TARGET_BOXES_SQL = f"""
SELECT b.image_id, b.label_id, t.label_text, t.target, b.x_min, b.x_max, b.y_min, b.y_max
FROM box_annotations b JOIN ({TARGET_CLASSES_SQL}) t ON b.label_id = t.label_id
"""

IMAGE_CLASS_SETS_SQL = f"""
SELECT image_id, list_sort(list(DISTINCT target)) AS classes,
       CAST(count(DISTINCT target) AS INT) AS n_classes, count(DISTINCT target) = 1 AS exclusive
FROM ({TARGET_BOXES_SQL}) GROUP BY image_id
"""

IMAGES_PER_CLASS_SQL = f"""
WITH s AS ({IMAGE_CLASS_SETS_SQL}),
e AS (SELECT unnest(classes) AS target, exclusive FROM s)
SELECT t.target, CAST(count(e.target) AS BIGINT) AS images,
       CAST(count(e.target) FILTER (WHERE e.exclusive) AS BIGINT) AS exclusive_images
FROM (VALUES ('car'), ('truck'), ('bus'), ('taxi')) t(target) LEFT JOIN e ON e.target = t.target
GROUP BY t.target
"""

CROWDED_IMAGES_SQL = """
SELECT image_id, CAST(count(*) AS BIGINT) AS box_count FROM box_annotations
WHERE label_id IN (SELECT label_id FROM class_names WHERE lower(label_text) = 'car')
GROUP BY image_id HAVING count(*) >= 2
"""

CLASS_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT coalesce(n.label_text, 'Unknown') AS label_text, CAST(count(*) AS BIGINT) AS box_count
  FROM box_annotations b LEFT JOIN class_names n ON b.label_id = n.label_id GROUP BY 1)
SELECT label_text, box_count,
       CAST(row_number() OVER (ORDER BY box_count DESC, label_text COLLATE "binary") AS INT) AS position
FROM c
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT label_text, CAST(count(*) AS BIGINT) AS box_count
           FROM ({TARGET_BOXES_SQL}) GROUP BY label_text)
SELECT label_text, box_count,
       CAST(sum(box_count) OVER () AS DOUBLE) / (count(*) OVER () * box_count) AS weight
FROM c
"""

LABEL_DEDUP_SQL = f"""
SELECT DISTINCT image_id, label_text, x_min, x_max, y_min, y_max FROM ({TARGET_BOXES_SQL})
"""

CLASS_RESOLVE_CONTAINS_SQL = """
SELECT label_id, label_text, term FROM class_names,
  (VALUES ('car'), ('truck'), ('taxi'), ('bus')) t(term)
WHERE contains(lower(label_text), term)
"""

CLASS_ENCODE_SQL = """
SELECT b.image_id, n.label_text,
  CASE n.label_text WHEN 'Car' THEN 0 WHEN 'Taxi' THEN 1 WHEN 'Truck' THEN 2 WHEN 'Bus' THEN 3 END AS class_id,
  b.x_min, b.x_max, b.y_min, b.y_max
FROM box_annotations b JOIN class_names n ON b.label_id = n.label_id
WHERE n.label_text IN ('Car', 'Taxi', 'Truck', 'Bus')
"""

YOLO_BOXES_SQL = """
SELECT image_id, label_id, (x_min + x_max) / 2 AS x_center, (y_min + y_max) / 2 AS y_center,
       x_max - x_min AS width, y_max - y_min AS height
FROM box_annotations
"""

DATASET_STATS_SQL = f"""
WITH b AS ({TARGET_BOXES_SQL}),
d AS (SELECT label_text, CAST(count(*) AS BIGINT) AS n FROM b GROUP BY label_text)
SELECT (SELECT CAST(count(DISTINCT image_id) AS BIGINT) FROM b) AS total_images,
       (SELECT CAST(count(*) AS BIGINT) FROM b) AS total_annotations,
       (SELECT map_from_entries(list(struct_pack(k := label_text, v := n))) FROM d) AS class_distribution
"""

BOX_HISTOGRAMS_SQL = f"""
WITH d AS ({LABEL_DEDUP_SQL}),
m AS (
  SELECT 'x_center' AS measure, (x_min + x_max) / 2 AS v FROM d UNION ALL
  SELECT 'y_center', (y_min + y_max) / 2 FROM d UNION ALL
  SELECT 'width', x_max - x_min FROM d UNION ALL
  SELECT 'height', y_max - y_min FROM d),
c AS (SELECT measure, CAST(least(9, greatest(0, floor(v * 10))) AS INT) AS bin, count(*) AS n
      FROM m WHERE v IS NOT NULL AND lower(CAST(v AS VARCHAR)) <> 'nan' GROUP BY 1, 2),
g AS (SELECT measure, CAST(bin AS INT) AS bin FROM
      (VALUES ('x_center'), ('y_center'), ('width'), ('height')) ms(measure), range(10) r(bin))
SELECT g.measure, g.bin, CAST(coalesce(c.n, 0) AS BIGINT) AS boxes
FROM g LEFT JOIN c ON g.measure = c.measure AND g.bin = c.bin
"""

BOX_CORRELATION_SQL = f"""
WITH d AS (SELECT (x_min + x_max) / 2 AS x_center, (y_min + y_max) / 2 AS y_center,
                  x_max - x_min AS width, y_max - y_min AS height FROM ({LABEL_DEDUP_SQL}))
SELECT 'x_center' AS measure_a, 'y_center' AS measure_b, corr(x_center, y_center) AS corr FROM d UNION ALL
SELECT 'x_center', 'width', corr(x_center, width) FROM d UNION ALL
SELECT 'x_center', 'height', corr(x_center, height) FROM d UNION ALL
SELECT 'y_center', 'width', corr(y_center, width) FROM d UNION ALL
SELECT 'y_center', 'height', corr(y_center, height) FROM d UNION ALL
SELECT 'width', 'height', corr(width, height) FROM d
"""

_GATE_REASON_SQL = """CASE
    WHEN b.x_min IS NULL OR b.x_max IS NULL OR b.y_min IS NULL OR b.y_max IS NULL THEN 'null_corner'
    WHEN c.label_id IS NULL THEN 'unknown_label'
    WHEN (lower(CAST(b.x_min AS VARCHAR)) <> 'nan' AND lower(CAST(b.x_max AS VARCHAR)) <> 'nan' AND b.x_min > b.x_max)
      OR (lower(CAST(b.y_min AS VARCHAR)) <> 'nan' AND lower(CAST(b.y_max AS VARCHAR)) <> 'nan' AND b.y_min > b.y_max)
      THEN 'inverted'
    WHEN lower(CAST(b.x_min AS VARCHAR)) = 'nan' OR lower(CAST(b.x_max AS VARCHAR)) = 'nan'
      OR lower(CAST(b.y_min AS VARCHAR)) = 'nan' OR lower(CAST(b.y_max AS VARCHAR)) = 'nan'
      OR least(b.x_min, b.x_max, b.y_min, b.y_max) < 0
      OR greatest(b.x_min, b.x_max, b.y_min, b.y_max) > 1 THEN 'out_of_range'
    WHEN b.x_min = b.x_max OR b.y_min = b.y_max THEN 'empty' END"""

_GATED_SQL = f"""
SELECT b.*, {_GATE_REASON_SQL} AS reason
FROM box_annotations b LEFT JOIN (SELECT DISTINCT label_id FROM class_names) c ON b.label_id = c.label_id
"""

ANNOTATION_QUALITY_GATE_SQL = f"""
SELECT image_id, label_id, x_min, x_max, y_min, y_max,
       CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason
FROM ({_GATED_SQL})
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT source, reason, CAST(count(*) AS BIGINT) AS boxes FROM ({_GATED_SQL})
WHERE reason IS NOT NULL GROUP BY source, reason
"""


def _boxes(spark, tables_dir):
    return read_table(spark, tables_dir, "box_annotations")


def _classes(spark, tables_dir):
    return read_table(spark, tables_dir, "class_names")


def _targets(spark, tables_dir, targets=TARGETS):
    return L.target_boxes(_boxes(spark, tables_dir), _classes(spark, tables_dir), targets)


def class_resolve_job(spark: SparkSession, tables_dir: str, targets=TARGETS) -> DataFrame:
    """Target class names resolved to dictionary ids; fails when none match."""
    return L.resolve_classes(_classes(spark, tables_dir), targets, require_match=True)


def class_resolve_contains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient resolution by substring, one row per class and matching term."""
    return L.resolve_classes_contains(_classes(spark, tables_dir))


def target_boxes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes of the target classes with class name and target."""
    return _targets(spark, tables_dir).select(
        "image_id", "label_id", "label_text", "target", *L.CORNERS)


def image_class_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per image: sorted target set, its size and exclusivity."""
    return stats.image_class_sets(_targets(spark, tables_dir))


def images_per_class_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and exclusive images per target class."""
    return stats.images_per_class(stats.image_class_sets(_targets(spark, tables_dir)))


def crowded_images_job(spark: SparkSession, tables_dir: str, name: str = "car", k: int = 2
                       ) -> DataFrame:
    """Images with at least k boxes of one class."""
    return stats.images_with_min_boxes(_boxes(spark, tables_dir), _classes(spark, tables_dir),
                                       name, k)


def class_distribution_job(spark: SparkSession, tables_dir: str, top: int | None = None
                           ) -> DataFrame:
    """Boxes per class name over the whole export, most frequent first."""
    return stats.class_distribution(_boxes(spark, tables_dir), _classes(spark, tables_dir), top)


def class_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss weights of the target classes from their box counts."""
    return stats.class_weights(_targets(spark, tables_dir))


def dataset_stats_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Image count, box count and boxes per class of the target label set,
    also written as a JSON array holding one object."""
    out_dir = out_dir or new_output_dir(spark, "dataset_stats")
    path = files.write_parquet(stats.dataset_stats(_targets(spark, tables_dir)),
                               f"{out_dir}/stats.parquet")
    result = spark.read.parquet(path)
    files.write_json_array(result, f"{out_dir}/stats.json")
    return result


def label_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct target labels on image, name and corners."""
    return L.dedup_labels(_targets(spark, tables_dir))


def class_encode_job(spark: SparkSession, tables_dir: str, keep_unmapped: bool = False
                     ) -> DataFrame:
    """Detector class ids of named boxes, matched case-sensitively."""
    named = L.named_boxes(_boxes(spark, tables_dir), _classes(spark, tables_dir))
    return L.encode_classes(named, keep_unmapped=keep_unmapped).select(
        "image_id", "label_text", "class_id", *L.CORNERS)


def yolo_boxes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre-and-size form of every box."""
    return L.to_yolo(_boxes(spark, tables_dir)).select(
        "image_id", "label_id", "x_center", "y_center", "width", "height")


def box_histograms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histograms of box centre and size over the deduplicated labels."""
    return stats.box_histograms(L.dedup_labels(_targets(spark, tables_dir)))


def box_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of box centre and size."""
    return stats.box_correlation(L.dedup_labels(_targets(spark, tables_dir)))


def approx_images_per_class_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of images and exclusive images per target."""
    return stats.approx_images_per_class(_boxes(spark, tables_dir), _classes(spark, tables_dir))


def approx_box_size_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate width and height quantiles per class."""
    return stats.approx_box_size_quantiles(_boxes(spark, tables_dir), _classes(spark, tables_dir))


def balanced_sample_job(spark: SparkSession, tables_dir: str, per_class: int = 1000,
                        seed: int = 1610) -> DataFrame:
    """Up to per_class images per target, exclusive images first."""
    sets = stats.image_class_sets(_targets(spark, tables_dir))
    return sampling.balanced_sample(sets, per_class, seed)


def image_subset_job(spark: SparkSession, tables_dir: str, n: int = 50, seed: int = 42
                     ) -> DataFrame:
    """Exact-size seeded subset of images with target boxes."""
    return sampling.sample_n(_targets(spark, tables_dir).select("image_id"), n, seed)


def train_val_split_job(spark: SparkSession, tables_dir: str, fraction: float = 0.9,
                        seed: int = 42) -> DataFrame:
    """Exact 90/10 split of all annotated images."""
    return sampling.train_val_split(_boxes(spark, tables_dir).select("image_id"), fraction, seed)


def _finite(a, b):
    """Both values are numbers (NaN compares as the largest value in Spark)."""
    return ~F.isnan(a) & ~F.isnan(b)


def _gate_reason():
    """First failing validation rule of a box row, or null (needs _known)."""
    corners = [F.col(c) for c in L.CORNERS]
    x0, x1, y0, y1 = corners
    return (F.when(x0.isNull() | x1.isNull() | y0.isNull() | y1.isNull(), F.lit("null_corner"))
            .when(F.col("_known").isNull(), F.lit("unknown_label"))
            .when((_finite(x0, x1) & (x0 > x1)) | (_finite(y0, y1) & (y0 > y1)), F.lit("inverted"))
            .when(F.isnan(x0) | F.isnan(x1) | F.isnan(y0) | F.isnan(y1)
                  | (F.least(*corners) < 0) | (F.greatest(*corners) > 1), F.lit("out_of_range"))
            .when((x0 == x1) | (y0 == y1), F.lit("empty")))


def _with_reason(boxes: DataFrame, classes: DataFrame) -> DataFrame:
    ids = classes.select("label_id").distinct().withColumn("_known", F.lit(True))
    return boxes.join(ids, "label_id", "left").withColumn("reason", _gate_reason())


def annotation_quality_gate(boxes: DataFrame, classes: DataFrame) -> DataFrame:
    """Status and first failing rule of every box row."""
    return (_with_reason(boxes, classes)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit("valid"))
                        .otherwise(F.lit("quarantined")))
            .select("image_id", "label_id", *L.CORNERS, "status", "reason"))


def quarantine_summary(boxes: DataFrame, classes: DataFrame) -> DataFrame:
    """Quarantined boxes per annotation source and failed rule."""
    return (_with_reason(boxes, classes).filter(F.col("reason").isNotNull())
            .groupBy("source", "reason").agg(F.count(F.lit(1)).alias("boxes")))


def quarantine_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined boxes per annotation source and failed rule, to follow
    annotation quality per labelling source."""
    return quarantine_summary(_boxes(spark, tables_dir), _classes(spark, tables_dir))


def annotation_quality_gate_job(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Validate raw boxes; valid and quarantined rows go to separate tables
    (one folder per status), written in a single pass."""
    out_dir = out_dir or new_output_dir(spark, "annotation_quality_gate")
    gated = annotation_quality_gate(_boxes(spark, tables_dir), _classes(spark, tables_dir))
    gated.write.partitionBy("status").parquet(f"{out_dir}/boxes")
    return spark.read.parquet(f"{out_dir}/boxes").select(
        "image_id", "label_id", *L.CORNERS, "status", "reason")


# --- image lists -----------------------------------------------------------

_WS = WHITE_SPACE
_CLEAN_LINE = f"regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g')"

MANIFEST_PARSE_SQL = f"""
WITH p AS (SELECT list_name, line_no, replace({_CLEAN_LINE}, '.jpg', '') AS clean FROM image_manifest)
SELECT list_name, line_no, regexp_matches(clean, '{MANIFEST_PATTERN}') AS valid,
  CASE WHEN regexp_matches(clean, '{MANIFEST_PATTERN}') THEN regexp_extract(clean, '{MANIFEST_PATTERN}', 1) END AS split,
  CASE WHEN regexp_matches(clean, '{MANIFEST_PATTERN}') THEN regexp_extract(clean, '{MANIFEST_PATTERN}', 2) END AS image_id
FROM p
"""

MANIFEST_IDS_LENIENT_SQL = f"""
SELECT DISTINCT string_split(s, '/')[2] AS image_id
FROM (SELECT {_CLEAN_LINE} AS s FROM image_manifest) WHERE len(string_split(s, '/')) = 2
"""

MANIFEST_WRITE_SQL = f"""
SELECT DISTINCT list_name, split || '/' || image_id AS line
FROM ({MANIFEST_PARSE_SQL}) WHERE valid AND image_id <> ''
"""

LABELS_FOR_SELECTION_SQL = f"""
WITH ids AS (
  SELECT DISTINCT string_split(s, '/')[2] AS image_id
  FROM (SELECT {_CLEAN_LINE} AS s FROM image_manifest WHERE list_name = 'picked_images_fetched.txt')
  WHERE len(string_split(s, '/')) = 2)
SELECT b.image_id, b.label_id, b.x_min, b.x_max, b.y_min, b.y_max, b.label_text
FROM ({TARGET_BOXES_SQL}) b WHERE b.image_id IN (SELECT image_id FROM ids)
"""

BALANCED_SAMPLE_SQL = f"""
WITH s AS ({IMAGE_CLASS_SETS_SQL}),
e AS (SELECT image_id, exclusive, unnest(classes) AS target FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY exclusive DESC,
        md5(concat_ws(':', '1610', target, image_id)), image_id) AS rn FROM e)
SELECT target, image_id, exclusive FROM r WHERE rn <= 1000
"""

CURATE_BALANCED_SAMPLE_SQL = f"""
WITH picked AS (SELECT DISTINCT image_id FROM ({BALANCED_SAMPLE_SQL}))
SELECT image_id, x_min, x_max, y_min, y_max, label_text
FROM ({TARGET_BOXES_SQL}) WHERE image_id IN (SELECT image_id FROM picked)
"""

IMAGE_SUBSET_SQL = f"""
SELECT image_id FROM (SELECT DISTINCT image_id FROM ({TARGET_BOXES_SQL}))
ORDER BY md5(concat_ws(':', '42', image_id)), image_id LIMIT 50
"""

TRAIN_VAL_SPLIT_SQL = """
WITH i AS (SELECT DISTINCT image_id FROM box_annotations),
r AS (SELECT image_id, row_number() OVER (ORDER BY md5(concat_ws(':', '42', image_id)), image_id) AS rn,
             count(*) OVER () AS n FROM i)
SELECT image_id, CASE WHEN rn <= floor(0.9 * n) THEN 'train' ELSE 'val' END AS split FROM r
"""


def _manifest(spark, tables_dir):
    return read_table(spark, tables_dir, "image_manifest")


def manifest_parse_job(spark: SparkSession, tables_dir: str, on_error: str = "flag"
                       ) -> DataFrame:
    """Split and image id of every image-list line, with a validity flag;
    with on_error='fail' the run stops at the first invalid line."""
    parsed = manifest.parse_manifest(_manifest(spark, tables_dir))
    if on_error == "fail":
        manifest.require_valid(parsed)
    return parsed.select("list_name", "line_no", "valid", "split", "image_id")


def manifest_ids_lenient_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids of image-list lines read the lenient way."""
    return manifest.manifest_ids(_manifest(spark, tables_dir))


def manifest_write_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Clean 'split/id' lines per list, written as one text file per list."""
    out_dir = out_dir or new_output_dir(spark, "manifest_write")
    entries = manifest.manifest_entries(manifest.parse_manifest(_manifest(spark, tables_dir)))
    path = files.write_parquet(entries, f"{out_dir}/entries.parquet")
    result = spark.read.parquet(path)
    (result.repartition("list_name").write.partitionBy("list_name")
     .text(f"{out_dir}/lists"))
    return result


def labels_for_selection(boxes: DataFrame, classes: DataFrame, lines: DataFrame,
                         list_name: str = "picked_images_fetched.txt") -> DataFrame:
    """Target boxes of the images named in one image list (lenient ids)."""
    ids = manifest.manifest_ids(lines.filter(F.col("list_name") == list_name))
    return (L.target_boxes(boxes, classes).join(ids, "image_id", "left_semi")
            .select("image_id", "label_id", *L.CORNERS, "label_text"))


def labels_for_selection_job(spark: SparkSession, tables_dir: str,
                             list_name: str = "picked_images_fetched.txt") -> DataFrame:
    """Target boxes of the images in the downloaded-images list."""
    return labels_for_selection(_boxes(spark, tables_dir), _classes(spark, tables_dir),
                                _manifest(spark, tables_dir), list_name)


def curate(boxes: DataFrame, classes: DataFrame, per_class: int = 1000, seed: int = 1610,
           targets=TARGETS) -> tuple[DataFrame, DataFrame]:
    """Class-balanced curation: returns (picks, labels).

    picks has one row per (target, image) pick; labels has every target box
    of a picked image (image_id, corners, label_text), repeats kept.
    """
    L.resolve_classes(classes, targets, require_match=True)
    tb = L.target_boxes(boxes, classes, targets)
    picks = sampling.balanced_sample(stats.image_class_sets(tb), per_class, seed)
    picked_ids = picks.select("image_id").distinct()
    labels = (L.target_boxes(boxes, classes, targets).join(picked_ids, "image_id", "left_semi")
              .select("image_id", *L.CORNERS, "label_text"))
    return picks, labels


def curate_balanced_sample_job(spark: SparkSession, tables_dir: str, per_class: int = 1000,
                               seed: int = 1610, out_dir: str | None = None) -> DataFrame:
    """Balanced curation delivering labels, manifest, class counts and
    weights, and statistics. The labels are written once to Parquet and all
    other outputs are derived from that copy."""
    out_dir = out_dir or new_output_dir(spark, "curate_balanced_sample")
    _, labels = curate(_boxes(spark, tables_dir), _classes(spark, tables_dir), per_class, seed)
    labels = spark.read.parquet(files.write_parquet(labels, f"{out_dir}/labels.parquet"))
    files.write_manifest(labels, f"{out_dir}/manifest", split="train")
    files.write_labels_csv(labels, f"{out_dir}/labels_csv")
    weights = stats.class_weights(labels)
    files.write_parquet(weights, f"{out_dir}/class_weights.parquet")
    files.write_json_array(stats.dataset_stats(labels), f"{out_dir}/stats_json")
    return labels


# --- further curation reports -------------------------------------------------

CLASS_COOCCURRENCE_SQL = f"""
WITH s AS (SELECT DISTINCT image_id, target FROM ({TARGET_BOXES_SQL}))
SELECT a.target AS target_a, b.target AS target_b, CAST(count(*) AS BIGINT) AS images
FROM s a JOIN s b ON a.image_id = b.image_id AND a.target < b.target
GROUP BY 1, 2
"""


def class_cooccurrence(class_sets: DataFrame) -> DataFrame:
    """Images per unordered pair of target classes occurring together.

    Each image contributes its own class pairs (at most six for four
    targets), generated from its sorted class set; no join between images
    is needed."""
    pairs = F.flatten(F.transform(
        "classes", lambda a, i: F.transform(
            F.slice("classes", i + 2, F.size("classes")), lambda b: F.struct(a.alias("target_a"),
                                                                    b.alias("target_b")))))
    return (class_sets.filter(F.col("n_classes") >= 2)
            .select(F.explode(pairs).alias("p")).select("p.*")
            .groupBy("target_a", "target_b").agg(F.count(F.lit(1)).alias("images")))


def class_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images per pair of target classes seen together, the pool that
    balanced sampling falls back on after exclusive images."""
    return class_cooccurrence(stats.image_class_sets(_targets(spark, tables_dir)))




LABEL_AREA_OUTLIERS_SQL = """
WITH b AS (SELECT DISTINCT image_id, label_id, x_min, x_max, y_min, y_max FROM box_annotations),
a AS (SELECT *, (x_max - x_min) * (y_max - y_min) AS area,
             x_max > x_min AND y_max > y_min AND (x_max - x_min) * (y_max - y_min) > 0
             AND isfinite((x_max - x_min) * (y_max - y_min)) AS sound FROM b),
q AS (SELECT label_id, quantile_disc(area, 0.25) AS q25, quantile_disc(area, 0.75) AS q75
      FROM a WHERE sound GROUP BY label_id),
r AS (SELECT label_id, q25 / pow(q75 / q25, 3) AS low, q75 * pow(q75 / q25, 3) AS high FROM q)
SELECT a.image_id, a.label_id, x_min, x_max, y_min, y_max, label_text, area, low, high,
       CASE WHEN NOT sound THEN 'degenerate' WHEN area < low THEN 'small' ELSE 'large' END AS reason
FROM a LEFT JOIN r USING (label_id) LEFT JOIN class_names USING (label_id)
WHERE NOT sound OR area < low OR area > high
"""


def label_area_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review queue of boxes with an unusual area for their class."""
    names = read_table(spark, tables_dir, "class_names").select("label_id", "label_text")
    found = stats.area_outliers(read_table(spark, tables_dir, "box_annotations"))
    return found.join(names, "label_id", "left").select(
        "image_id", "label_id", "x_min", "x_max", "y_min", "y_max", "label_text", "area", "low", "high",
        "reason")
