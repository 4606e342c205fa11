"""Evaluation jobs: model detections scored against the box export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.operators import evaluate as E

from boxset.session import read_table

_CANON = "CASE lower({c}) WHEN 'car' THEN 'Car' WHEN 'taxi' THEN 'Taxi' " \
         "WHEN 'truck' THEN 'Truck' WHEN 'bus' THEN 'Bus' END"

_IOU = """CASE WHEN greatest(0, x_max - x_min) * greatest(0, y_max - y_min)
     + greatest(0, tx1 - tx0) * greatest(0, ty1 - ty0)
     - greatest(0, least(x_max, tx1) - greatest(x_min, tx0)) * greatest(0, least(y_max, ty1) - greatest(y_min, ty0)) > 0
  THEN greatest(0, least(x_max, tx1) - greatest(x_min, tx0)) * greatest(0, least(y_max, ty1) - greatest(y_min, ty0))
     / (greatest(0, x_max - x_min) * greatest(0, y_max - y_min) + greatest(0, tx1 - tx0) * greatest(0, ty1 - ty0)
        - greatest(0, least(x_max, tx1) - greatest(x_min, tx0)) * greatest(0, least(y_max, ty1) - greatest(y_min, ty0)))
  ELSE 0.0 END"""

_DET = "run_id, image_id, label, confidence, x_min, x_max, y_min, y_max"

# Evaluation images, truth, detections and each detection's claimed box.
EVAL_BASE_SQL = f"""
ev AS (SELECT DISTINCT image_id FROM model_detections
       WHERE image_id IN (SELECT image_id FROM box_annotations)),
truth AS (SELECT DISTINCT b.image_id, {_CANON.format(c='n.label_text')} AS class,
            b.x_min AS tx0, b.x_max AS tx1, b.y_min AS ty0, b.y_max AS ty1
          FROM box_annotations b JOIN class_names n ON b.label_id = n.label_id
          WHERE lower(n.label_text) IN ('car', 'truck', 'bus', 'taxi')
            AND b.image_id IN (SELECT image_id FROM ev)),
d AS (SELECT *, {_CANON.format(c='label')} AS class FROM (
        SELECT DISTINCT {_DET} FROM model_detections
        WHERE lower(CAST(confidence AS VARCHAR)) <> 'nan' AND image_id IN (SELECT image_id FROM ev))),
p AS (SELECT d.*, t.tx0, t.tx1, t.ty0, t.ty1 FROM d JOIN truth t
      ON d.image_id = t.image_id AND d.class = t.class),
pi AS (SELECT *, {_IOU} AS iou FROM p),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_DET}
        ORDER BY iou DESC, tx0, ty0, tx1, ty1) AS rn FROM pi WHERE iou > 0) WHERE rn = 1),
lv AS (SELECT i, (50 + 5 * i) / 100 AS t FROM range(10) r(i)),
w AS (SELECT * FROM (SELECT c.*, lv.i, row_number() OVER (PARTITION BY lv.i, run_id, image_id, class, tx0, tx1, ty0, ty1
        ORDER BY confidence DESC, x_min, y_min, x_max, y_max, label) AS wr
      FROM c JOIN lv ON c.iou >= lv.t) WHERE wr = 1),
m AS (SELECT d.*, lv.i, coalesce(c.iou, 0.0) AS iou, w.wr IS NOT NULL AS tp
      FROM d CROSS JOIN lv
      LEFT JOIN c USING ({_DET})
      LEFT JOIN w ON w.i = lv.i AND w.run_id = d.run_id AND w.image_id = d.image_id AND w.label = d.label
        AND w.confidence = d.confidence AND w.x_min = d.x_min AND w.x_max = d.x_max
        AND w.y_min = d.y_min AND w.y_max = d.y_max),
nt AS (SELECT k.class, count(t.class) AS n_truth
       FROM (VALUES ('Car'), ('Taxi'), ('Truck'), ('Bus')) k(class) LEFT JOIN truth t ON t.class = k.class
       GROUP BY k.class),
grid AS (SELECT r.run_id, nt.class, nt.n_truth FROM (SELECT DISTINCT run_id FROM model_detections) r CROSS JOIN nt)
"""

DETECTION_MATCHES_SQL = f"""
WITH {EVAL_BASE_SQL}
SELECT {_DET}, iou, tp FROM m WHERE i = 0
"""

AVERAGE_PRECISION_SQL = f"""
WITH {EVAL_BASE_SQL},
o AS (SELECT m.*, sum(CAST(tp AS INT)) OVER (PARTITION BY run_id, class, i
        ORDER BY confidence DESC, image_id, x_min, y_min, x_max, y_max, label ROWS UNBOUNDED PRECEDING)
        / row_number() OVER (PARTITION BY run_id, class, i
        ORDER BY confidence DESC, image_id, x_min, y_min, x_max, y_max, label) AS prec
      FROM m WHERE class IS NOT NULL),
e AS (SELECT o.*, max(prec) OVER (PARTITION BY run_id, class, i
        ORDER BY confidence DESC, image_id, x_min, y_min, x_max, y_max, label
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS env FROM o),
s AS (SELECT run_id, class, i, count(*) AS n, sum(CASE WHEN tp THEN env ELSE 0 END) AS a FROM e
      GROUP BY run_id, class, i),
ap AS (SELECT g.run_id, g.class, g.n_truth, lv.i, coalesce(s.n, 0) AS n,
         CASE WHEN g.n_truth = 0 THEN NULL ELSE coalesce(s.a, 0) / g.n_truth END AS ap
       FROM grid g CROSS JOIN lv LEFT JOIN s ON s.run_id = g.run_id AND s.class = g.class AND s.i = lv.i)
SELECT run_id, class AS class_name, CAST(max(n_truth) AS BIGINT) AS n_truth, CAST(max(n) AS BIGINT) AS n_detections,
       max(ap) FILTER (WHERE i = 0) AS ap50, avg(ap) AS ap50_95
FROM ap GROUP BY run_id, class
"""

RUN_EVALUATION_SQL = f"""
WITH a AS ({AVERAGE_PRECISION_SQL})
SELECT run_id, CAST(count(*) FILTER (WHERE n_truth > 0) AS INT) AS classes,
       avg(ap50) FILTER (WHERE n_truth > 0) AS map50, avg(ap50_95) FILTER (WHERE n_truth > 0) AS map50_95,
       coalesce(avg(ap50) FILTER (WHERE n_truth > 0) >= 0.7, false) AS passes
FROM a GROUP BY run_id
"""

CONFIDENCE_CURVES_SQL = f"""
WITH {EVAL_BASE_SQL},
k AS (SELECT k, k / 100 AS t FROM range(100) r(k)),
c2 AS (SELECT g.run_id, g.class, g.n_truth, k.t,
         (SELECT count(*) FROM m WHERE m.i = 0 AND m.run_id = g.run_id AND m.class = g.class AND m.confidence >= k.t) AS cnt,
         (SELECT count(*) FILTER (WHERE tp) FROM m WHERE m.i = 0 AND m.run_id = g.run_id AND m.class = g.class
            AND m.confidence >= k.t) AS tps
       FROM grid g CROSS JOIN k),
pr AS (SELECT *, CASE WHEN cnt > 0 THEN tps / cnt END AS precision,
         CASE WHEN n_truth > 0 THEN tps / n_truth END AS recall FROM c2)
SELECT run_id, class AS class_name, t AS threshold, precision, recall,
  CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
       WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""


def _inputs(spark, tables_dir):
    detections = read_table(spark, tables_dir, "model_detections")
    boxes = read_table(spark, tables_dir, "box_annotations")
    classes = read_table(spark, tables_dir, "class_names")
    dets, truth = E.evaluation_inputs(detections, boxes, classes)
    return dets, truth, E.run_ids(detections)


def detection_matches_job(spark: SparkSession, tables_dir: str, iou_min: float = 0.5
                          ) -> DataFrame:
    """True and false positives of every detection at one IoU threshold."""
    dets, truth, _ = _inputs(spark, tables_dir)
    return E.voc_matches(dets, truth, (iou_min,)).select(
        *E.DET_KEY, "iou", F.col("tp_0").alias("tp"))


def average_precision_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AP per run and class at IoU 0.5 and averaged over 0.50-0.95."""
    dets, truth, runs = _inputs(spark, tables_dir)
    return E.average_precision(dets, truth, runs)


def run_evaluation_job(spark: SparkSession, tables_dir: str, gate: float = 0.7) -> DataFrame:
    """mAP per run and whether it passes the promotion gate."""
    dets, truth, runs = _inputs(spark, tables_dir)
    return E.run_evaluation(E.average_precision(dets, truth, runs), gate)


def confidence_curves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 per run, class and confidence threshold."""
    dets, truth, runs = _inputs(spark, tables_dir)
    return E.confidence_curves(dets, truth, runs)


def confusion_matrix_job(spark: SparkSession, tables_dir: str, iou_min: float = 0.5,
                         min_conf: float = 0.25) -> DataFrame:
    """Class-blind confusion counts per run, with background."""
    dets, truth, runs = _inputs(spark, tables_dir)
    return E.confusion_matrix(dets, truth, runs, iou_min, min_conf)


def confusion_matrix_normalized_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts with their share of each true class."""
    return E.normalized_confusion(confusion_matrix_job(spark, tables_dir))


def coco_average_precision_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COCO-style 101-point AP per run and class."""
    dets, truth, runs = _inputs(spark, tables_dir)
    return E.coco_average_precision(dets, truth, runs)


def nms_detections_job(spark: SparkSession, tables_dir: str, iou_max: float = 0.7) -> DataFrame:
    """Detections left after greedy non-maximum suppression."""
    return E.nms(read_table(spark, tables_dir, "model_detections"), iou_max)



