"""Detection evaluation: overlap candidates, VOC and COCO matching, average
precision, confidence curves, confusion counts and non-maximum suppression.

Scale notes
-----------
* Overlap candidates come from a grid join. Each box is replicated over the
  cells of a ``grid`` x ``grid`` raster that it covers; boxes meet on
  (group keys, cell). A pair is kept only in the cell that holds the
  top-left corner of its intersection, so it appears once, and only pairs
  with a positive intersection are produced: there is no cross join and no
  all-pairs expansion of an image.
* Running totals over the whole confidence order of a (run, class) are a
  prefix scan: rows are sorted over range partitions, every partition is
  summed up in a few short rows, and their running sums and maxima give each
  its offsets.
* Greedy steps that are sequential by definition (COCO matching, the
  class-blind confusion matching, NMS) run in ``applyInPandas`` per image
  group and only see that image's candidate pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from boxset.functions.columns import iou
from boxset.functions.vocab import CLASS_NAMES
from boxset.operators.grouping import scan_groups
from boxset.operators.labels import CORNERS, canonical_class, target_boxes
from boxset.session import stage

DET_KEY = ("run_id", "image_id", "label", "confidence", *CORNERS)
TRUTH_BOX = ("t_x_min", "t_x_max", "t_y_min", "t_y_max")
THRESHOLDS = tuple(k / 100 for k in range(50, 100, 5))
#: Rows of a piece of a sorted partition, four bytes each.
PIECE_ROWS = 1 << 20


# --------------------------------------------------------------------------
# inputs

def evaluation_inputs(detections: DataFrame, boxes: DataFrame, classes: DataFrame
                      ) -> tuple[DataFrame, DataFrame]:
    """(dets, truth) restricted to evaluation images: ids present in both the
    detections and the box export.

    dets: distinct detection rows with a number as confidence, plus the
    canonical class of their label. truth: distinct (image_id, class,
    corners) of target boxes, class being the canonical name."""
    eval_ids = (detections.select("image_id").distinct()
                .join(boxes.select("image_id").distinct(), "image_id"))
    dets = (detections.filter(~F.isnan("confidence")).select(*DET_KEY).distinct()
            .join(eval_ids, "image_id", "left_semi")
            .withColumn("class", canonical_class("label")))
    truth = (target_boxes(boxes, classes).join(eval_ids, "image_id", "left_semi")
             .select("image_id", canonical_class("label_text").alias("class"), *CORNERS)
             .distinct())
    return dets, truth


def run_ids(detections: DataFrame) -> DataFrame:
    return detections.select("run_id").distinct()


# --------------------------------------------------------------------------
# overlap candidates

def _cells(df: DataFrame, grid: int, prefix: str) -> DataFrame:
    x0, x1, y0, y1 = (F.col(f"{prefix}{c}") for c in CORNERS)

    def lo(v):
        return F.least(F.lit(grid - 1), F.greatest(F.lit(0), F.floor(v * grid))).cast("int")

    def hi(v):
        return F.least(F.lit(grid - 1), F.greatest(F.lit(0), F.ceil(v * grid) - 1)).cast("int")

    solid = (x1 > x0) & (y1 > y0) & ~F.isnan(x0) & ~F.isnan(x1) & ~F.isnan(y0) & ~F.isnan(y1)
    return (df.filter(solid)
            .withColumn("_cx", F.explode(F.sequence(lo(x0), hi(x1))))
            .withColumn("_cy", F.explode(F.sequence(lo(y0), hi(y1)))))


def _clamp(v: Column, grid: int) -> Column:
    return F.least(F.lit(grid - 1), F.greatest(F.lit(0), v)).cast("int")


def overlap_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str], grid: int = 4,
                  right_prefix: str = "t_") -> DataFrame:
    """Pairs of boxes with positive intersection that agree on ``keys``.

    ``left`` carries the plain corner names; ``right`` carries them with
    ``right_prefix``. Output: all left and right columns plus ``iou``."""
    a = _cells(left, grid, "")
    b = _cells(right, grid, right_prefix)
    pairs = a.join(b, [*keys, "_cx", "_cy"])
    ref_x = F.floor(F.greatest(F.col("x_min"), F.col(f"{right_prefix}x_min")) * grid)
    ref_y = F.floor(F.greatest(F.col("y_min"), F.col(f"{right_prefix}y_min")) * grid)
    pairs = pairs.filter((F.col("_cx") == _clamp(ref_x, grid)) & (F.col("_cy") == _clamp(ref_y, grid)))
    score = iou(*CORNERS, *[f"{right_prefix}{c}" for c in CORNERS])
    return pairs.drop("_cx", "_cy").withColumn("iou", score).filter(F.col("iou") > 0)


def _truth_prefixed(truth: DataFrame) -> DataFrame:
    return truth.select("image_id", "class", *[F.col(c).alias(f"t_{c}") for c in CORNERS])


def det_rank_key() -> Column:
    """Sort key of detections within an image: confidence descending, then
    corners ascending, then label."""
    return F.struct((-F.col("confidence")).alias("neg_conf"), F.col("x_min"), F.col("y_min"),
                    F.col("x_max"), F.col("y_max"), F.col("label"))


# --------------------------------------------------------------------------
# VOC matching

def voc_matches(dets: DataFrame, truth: DataFrame, thresholds: Sequence[float] = THRESHOLDS,
                grid: int = 4) -> DataFrame:
    """Each detection claims its highest-IoU truth box of the same image and
    class (ties: lowest corners). At threshold t it is a true positive when
    its IoU is at least t and no higher-ranked detection claimed the same
    box at t or more. Output: detection columns, iou (0 without truth) and
    one boolean tp_<i> per threshold."""
    pairs = overlap_pairs(dets, _truth_prefixed(truth), ["image_id", "class"], grid)
    best = F.min(F.struct((-F.col("iou")).alias("neg"), F.col("t_x_min"), F.col("t_y_min"),
                          F.col("t_x_max"), F.col("t_y_max"))).alias("c")
    claims = stage(pairs.groupBy(*DET_KEY, "class").agg(best).select(
        *DET_KEY, "class", (-F.col("c.neg")).alias("iou"),
        *[F.col(f"c.{c}").alias(c) for c in TRUTH_BOX]), "voc_claims")
    out = dets.join(claims.drop("class"), list(DET_KEY), "left").withColumn(
        "iou", F.coalesce("iou", F.lit(0.0)))
    box_key = ["run_id", "image_id", "class", *TRUTH_BOX]
    levels = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(t).alias("t"))
                       for i, t in enumerate(thresholds)])
    at_level = (claims.withColumn("_lv", F.explode(levels))
                .filter(F.col("iou") >= F.col("_lv.t")).withColumn("_i", F.col("_lv.i")))
    winners = (at_level.groupBy(*box_key, "_i").agg(F.min(det_rank_key()).alias("w"))
               .select("run_id", "image_id", F.col("w.label").alias("label"),
                       (-F.col("w.neg_conf")).alias("confidence"),
                       *[F.col(f"w.{c}").alias(c) for c in CORNERS], "_i"))
    flags = winners.groupBy(*DET_KEY).agg(
        *[F.max(F.col("_i") == i).alias(f"tp_{i}") for i in range(len(thresholds))])
    out = out.join(flags, list(DET_KEY), "left")
    return out.withColumns({f"tp_{i}": F.coalesce(f"tp_{i}", F.lit(False)) for i in range(len(thresholds))})


# --------------------------------------------------------------------------
# area under the precision envelope

def _cut_pieces(batches, groups: int, levels: int, schema: pa.Schema):
    """Sorted rows of one partition as pieces: one row per group and stretch of ``PIECE_ROWS``."""
    number = TaskContext.get().partitionId() << 32
    key, held = None, []

    def piece():
        nonlocal number
        hits = np.concatenate(held)
        found = [int(n) for n in (hits[:, None] >> np.arange(levels) & 1).sum(axis=0)]
        number += 1
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, (*key, number, len(hits), found, hits.tobytes())))],
                                          schema)

    for batch in batches:
        keys = list(zip(*(c.to_pylist() for c in batch.columns[:groups])))
        hits = batch.column(groups).to_numpy().astype(np.uint32)
        starts = [i for i, k in enumerate(keys) if i == 0 or k != keys[i - 1]]
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            if held and (keys[start] != key or sum(map(len, held)) >= PIECE_ROWS):
                yield piece()
                held = []
            key = keys[start]
            held.append(hits[start:stop])
    if held:
        yield piece()


def _precision(hits: bytes, seen: int, found: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row and level of a piece: whether it hits, the hits so far and the precision so far."""
    hit = np.frombuffer(hits, np.uint32)[:, None] >> np.arange(len(found), dtype=np.uint32) & 1
    total = np.asarray(found) + np.cumsum(hit, axis=0, dtype=np.int64)
    return hit, total, total / (seen + np.arange(1, len(hit) + 1))[:, None]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _best_precision(hits: pd.Series, seen: pd.Series, found: pd.Series) -> pd.Series:
    return pd.Series([_precision(*x)[2].max(axis=0) for x in zip(hits, seen, found)])


def _envelope_area(steps: int | None):
    """Sum of the envelope over a piece's hits, or over evenly spaced steps of recall."""
    def area(hits: pd.Series, seen: pd.Series, found: pd.Series, later: pd.Series, truth: pd.Series) -> pd.Series:
        out = []
        for h, n, before, best, n_truth in zip(hits, seen, found, later, truth):
            hit, total, precision = _precision(h, n, before)
            envelope = np.maximum(np.maximum.accumulate(precision[::-1])[::-1], np.asarray(best))
            weight = hit.astype(np.float64)
            if steps:
                reached = lambda count: np.minimum(steps, np.floor(count * steps / n_truth))
                weight *= reached(total) - reached(total - 1)
                weight[0] += n == 0  # recall 0 is reached by the first row
            out.append((envelope * weight).sum(axis=0))
        return pd.Series(out)
    return F.pandas_udf(area, T.ArrayType(T.DoubleType()))


def envelope_areas(rows: DataFrame, group_cols: Sequence[str], tp_cols: Sequence[str],
                   order: Sequence[Column], truth_counts: DataFrame | None = None,
                   recall_steps: int | None = None) -> DataFrame:
    """Per group and true-positive column the sum of the precision envelope along ``order``.

    The envelope at a row is the highest precision there or at any later row. It is
    summed over the true positives (``a_<tp>``), or with ``recall_steps`` over that
    many equal steps of recall from 0 on, for which ``truth_counts`` gives ``n_truth``
    per group. ``n_detections`` counts the rows.

    Rows are sorted once over range partitions, each of which becomes a few pieces of
    one bit per row and column. What comes before and after a piece is a running sum
    and a maximum over the short list of pieces, however many rows there are and
    however many share one confidence."""
    g, levels = list(group_cols), range(len(tp_cols))
    spark = rows.sparkSession
    hits = sum((F.when(F.col(t), F.lit(1 << i)).otherwise(F.lit(0)) for i, t in enumerate(tp_cols)), F.lit(0))
    keys = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    # written first: finding the ranges would otherwise run the matching a second time
    flat = stage(rows.select(*g, hits.cast("int").alias("hits"), *keys), "ranked-detections")
    by = [*g, *[f"_o{i}" for i in range(len(keys))]]
    schema = T.StructType([*[f for f in flat.schema.fields if f.name in g], T.StructField("piece", T.LongType()),
                           T.StructField("n", T.LongType()), T.StructField("found", T.ArrayType(T.LongType())),
                           T.StructField("hits", T.BinaryType())])
    arrow = to_arrow_schema(schema)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = (flat.repartitionByRange(parts, *by).sortWithinPartitions(*by).select(*g, "hits")
              .mapInArrow(lambda b: _cut_pieces(b, len(g), len(levels), arrow), schema))
    pieces = stage(pieces, "precision-pieces")
    if truth_counts is None:
        pieces = pieces.withColumn("n_truth", F.lit(1))
    else:
        pieces = pieces.join(truth_counts.where("n_truth > 0"), g)
    before = Window.partitionBy(*g).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*g).orderBy("piece").rowsBetween(1, Window.unboundedFollowing)
    pieces = pieces.select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("seen"), F.array(*[
        F.coalesce(F.sum(F.col("found")[i]).over(before), F.lit(0)) for i in levels]).alias("hits_before"))
    pieces = pieces.withColumn("best", _best_precision("hits", "seen", "hits_before"))
    pieces = pieces.withColumn("later", F.array(*[
        F.coalesce(F.max(F.col("best")[i]).over(after), F.lit(0.0)) for i in levels]))
    area = _envelope_area(recall_steps)("hits", "seen", "hits_before", "later", "n_truth")
    return pieces.withColumn("area", area).groupBy(*g).agg(
        F.sum("n").alias("n_detections"), *[F.sum(F.col("area")[i]).alias(f"a_{t}") for i, t in enumerate(tp_cols)])


def ap_order() -> list[Column]:
    return [-F.col("confidence"), F.col("image_id"), F.col("x_min"), F.col("y_min"),
            F.col("x_max"), F.col("y_max"), F.col("label")]


def _run_class_grid(runs: DataFrame, truth: DataFrame, names=CLASS_NAMES) -> DataFrame:
    """(run_id, class_name, n_truth) for every run and class."""
    spark = runs.sparkSession
    n_truth = truth.groupBy("class").agg(F.count(F.lit(1)).alias("n_truth"))
    classes = spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("class"))
    per_class = classes.join(n_truth, "class", "left").select(
        F.col("class").alias("class_name"), F.coalesce("n_truth", F.lit(0)).alias("n_truth"))
    # runs x four classes: both sides are small aggregates
    return runs.withColumn("_k", F.lit(1)).join(per_class.withColumn("_k", F.lit(1)), "_k").drop("_k")


def average_precision(dets: DataFrame, truth: DataFrame, runs: DataFrame,
                      thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """All-point (VOC) AP per run and class at every threshold; ap50 is AP
    at the first threshold and ap50_95 the mean over all of them."""
    matched = voc_matches(dets, truth, thresholds)
    tps = [f"tp_{i}" for i in range(len(thresholds))]
    sums = envelope_areas(matched.filter(F.col("class").isNotNull()), ["run_id", "class"], tps,
                          ap_order()).withColumnRenamed("class", "class_name")
    grid = _run_class_grid(runs, truth)
    out = grid.join(sums, ["run_id", "class_name"], "left")
    aps = [F.when(F.col("n_truth") == 0, F.lit(None).cast("double"))
           .otherwise(F.coalesce(F.col(f"a_{t}"), F.lit(0.0)) / F.col("n_truth")) for t in tps]
    mean = aps[0]
    for a in aps[1:]:
        mean = mean + a
    return out.select("run_id", "class_name", F.col("n_truth").cast("bigint"),
                      F.coalesce("n_detections", F.lit(0)).cast("bigint").alias("n_detections"),
                      aps[0].alias("ap50"), (mean / len(tps)).alias("ap50_95"))


def run_evaluation(per_class: DataFrame, gate: float = 0.7) -> DataFrame:
    """Mean AP per run over classes with truth boxes, and the promotion gate."""
    has = F.col("n_truth") > 0
    out = per_class.groupBy("run_id").agg(
        F.count_if(has).cast("int").alias("classes"),
        F.avg(F.when(has, F.col("ap50"))).alias("map50"),
        F.avg(F.when(has, F.col("ap50_95"))).alias("map50_95"))
    return out.withColumn("passes", F.coalesce(F.col("map50") >= gate, F.lit(False)))


# --------------------------------------------------------------------------
# confidence curves

def confidence_curves(dets: DataFrame, truth: DataFrame, runs: DataFrame, steps: int = 100
                      ) -> DataFrame:
    """Precision, recall and F1 per run, class and threshold k / steps."""
    matched = voc_matches(dets, truth, (0.5,)).filter(F.col("class").isNotNull())
    c = F.col("confidence")
    k = F.least(F.lit(steps - 1), F.floor(c * steps)).cast("int")
    k = F.when(k.cast("double") / steps > c, k - 1).otherwise(k)
    k = F.when((k + 1 <= steps - 1) & ((k + 1).cast("double") / steps <= c), k + 1).otherwise(k)
    binned = (matched.withColumn("k", k).filter(F.col("k") >= 0)
              .groupBy("run_id", F.col("class").alias("class_name"), "k")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("tp_0").alias("tp")))
    grid = (_run_class_grid(runs, truth)
            .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(steps - 1)))))
    w = (Window.partitionBy("run_id", "class_name").orderBy(F.col("k").desc())
         .rowsBetween(Window.unboundedPreceding, 0))
    curve = (grid.join(binned, ["run_id", "class_name", "k"], "left")
             .withColumn("count", F.sum(F.coalesce("n", F.lit(0))).over(w))
             .withColumn("tps", F.sum(F.coalesce("tp", F.lit(0))).over(w)))
    p = F.when(F.col("count") > 0, F.col("tps") / F.col("count"))
    r = F.when(F.col("n_truth") > 0, F.col("tps") / F.col("n_truth"))
    curve = curve.withColumn("precision", p).withColumn("recall", r)
    f1 = (F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None))
          .when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0))
          .otherwise(2 * F.col("precision") * F.col("recall")
                     / (F.col("precision") + F.col("recall"))))
    return curve.select("run_id", "class_name", (F.col("k") / steps).alias("threshold"),
                        "precision", "recall", f1.alias("f1"))


# --------------------------------------------------------------------------
# greedy matching (COCO, confusion)

def _greedy_step(thresholds: Sequence[float], n_det: int, n_truth: int, fallback: bool):
    """Per threshold, visit detections in rank order. With ``fallback`` a
    detection takes the free truth box of highest IoU at or above the
    threshold; without it, it takes its own highest-IoU truth box only when
    that box is still free and at or above the threshold. Rows arrive
    sorted by detection rank, then IoU descending, then truth corners."""
    def step(key, rows):
        for ti, t in enumerate(thresholds):
            taken, decided = set(), set()
            for row in rows:
                det, box, score = row[:n_det], row[n_det:n_det + n_truth], row[-1]
                if det in decided:
                    continue
                if score < t:
                    if not fallback:
                        decided.add(det)
                    continue
                if box in taken:
                    if not fallback:
                        decided.add(det)
                    continue
                taken.add(box)
                decided.add(det)
                yield (*key, *det, *box, ti)
    return step


def greedy_matches(pairs: DataFrame, group_cols: Sequence[str],
                   thresholds: Sequence[float], truth_cols: Sequence[str] = TRUTH_BOX,
                   fallback: bool = True) -> DataFrame:
    """Matched (detection, truth box, threshold index) per group."""
    g, truth_cols = list(group_cols), list(truth_cols)
    det_cols = ["label", "confidence", *CORNERS]
    schema = (pairs.select(*g, *det_cols, *truth_cols).schema.add("thr", T.IntegerType()))
    order = [F.col("confidence").desc(), "x_min", "y_min", "x_max", "y_max", "label",
             F.col("iou").desc(), "t_x_min", "t_y_min", "t_x_max", "t_y_max",
             *[c for c in truth_cols if c not in TRUTH_BOX]]
    step = _greedy_step(thresholds, len(det_cols), len(truth_cols), fallback)
    return scan_groups(pairs, g, order, [*det_cols, *truth_cols, "iou"], step, schema)


def coco_average_precision(dets: DataFrame, truth: DataFrame, runs: DataFrame,
                           thresholds: Sequence[float] = THRESHOLDS, points: int = 101
                           ) -> DataFrame:
    """101-point interpolated AP per run and class with greedy matching to
    free truth boxes, at each threshold; ap50_95 averages the thresholds."""
    pairs = overlap_pairs(dets.filter(F.col("class").isNotNull()), _truth_prefixed(truth),
                          ["image_id", "class"])
    pairs = pairs.filter(F.col("iou") >= min(thresholds))
    matched = greedy_matches(pairs, ["run_id", "image_id", "class"], thresholds)
    flags = (matched.groupBy("run_id", "image_id", "class", "label", "confidence", *CORNERS)
             .agg(*[F.max(F.col("thr") == i).alias(f"tp_{i}") for i in range(len(thresholds))]))
    rows = dets.filter(F.col("class").isNotNull()).join(
        stage(flags, "coco_flags"), ["run_id", "image_id", "class", "label", "confidence", *CORNERS],
        "left")
    tps = [f"tp_{i}" for i in range(len(thresholds))]
    rows = rows.withColumns({t: F.coalesce(t, F.lit(False)) for t in tps})
    grid = _run_class_grid(runs, truth)
    sums = envelope_areas(rows, ["run_id", "class"], tps, ap_order(),
                          grid.withColumnRenamed("class_name", "class"), points - 1
                          ).withColumnRenamed("class", "class_name")
    out = grid.join(sums, ["run_id", "class_name"], "left")
    aps = [F.when(F.col("n_truth") == 0, F.lit(None).cast("double"))
           .otherwise(F.coalesce(F.col(f"a_{t}"), F.lit(0.0)) / points) for t in tps]
    mean = aps[0]
    for a in aps[1:]:
        mean = mean + a
    return out.select("run_id", "class_name", aps[0].alias("ap50"),
                      (mean / len(tps)).alias("ap50_95"))


def confusion_matrix(dets: DataFrame, truth: DataFrame, runs: DataFrame, iou_min: float = 0.5,
                     min_conf: float = 0.25) -> DataFrame:
    """Counts of (true class, predicted class) per run with class-blind
    greedy matching; 'background' stands for a missing partner.

    In confidence order each detection takes its own highest-IoU truth box
    when that box is still free and overlaps by at least ``iou_min``;
    otherwise it stays unmatched (no fallback to its next-best box)."""
    kept = dets.filter(F.col("confidence") >= min_conf).withColumn(
        "pred", F.coalesce("class", F.col("label")))
    t = truth.select("image_id", F.col("class").alias("t_class"),
                     *[F.col(c).alias(f"t_{c}") for c in CORNERS])
    pairs = overlap_pairs(kept, t, ["image_id"]).filter(F.col("iou") >= iou_min)
    matched = stage(greedy_matches(pairs, ["run_id", "image_id"], (iou_min,),
                                   [*TRUTH_BOX, "t_class"], fallback=False), "confusion_matches")
    m = matched.join(kept, ["run_id", "image_id", "label", "confidence", *CORNERS])
    hits = m.groupBy("run_id", F.col("t_class").alias("true_class"),
                     F.col("pred").alias("predicted_class")).agg(F.count(F.lit(1)).alias("pairs"))
    spurious = (kept.join(matched.select("run_id", "image_id", "label", "confidence", *CORNERS),
                          ["run_id", "image_id", "label", "confidence", *CORNERS], "left_anti")
                .groupBy("run_id", F.lit("background").alias("true_class"),
                         F.col("pred").alias("predicted_class"))
                .agg(F.count(F.lit(1)).alias("pairs")))
    found = m.groupBy("run_id", F.col("t_class").alias("true_class")).agg(
        F.count(F.lit(1)).alias("found"))
    totals = truth.groupBy(F.col("class").alias("true_class")).agg(F.count(F.lit(1)).alias("total"))
    # every run against every true class: two small aggregates
    missed = (runs.withColumn("_k", F.lit(1)).join(totals.withColumn("_k", F.lit(1)), "_k")
              .join(found, ["run_id", "true_class"], "left")
              .select("run_id", "true_class", F.lit("background").alias("predicted_class"),
                      (F.col("total") - F.coalesce("found", F.lit(0))).alias("pairs")))
    return (hits.unionByName(spurious).unionByName(missed)
            .filter(F.col("pairs") > 0)
            .select("run_id", "true_class", "predicted_class", F.col("pairs").cast("bigint")))


def normalized_confusion(counts: DataFrame) -> DataFrame:
    """Add each count's share of all pairs of its run and true class."""
    of_class = Window.partitionBy("run_id", "true_class")
    return counts.withColumn("share", F.col("pairs") / F.sum("pairs").over(of_class))


# --------------------------------------------------------------------------
# non-maximum suppression

def nms(detections: DataFrame, iou_max: float = 0.7, grid: int = 4) -> DataFrame:
    """Greedy suppression per run, image and class (label ignoring case):
    boxes in rank order are kept unless they overlap an already kept box by
    more than ``iou_max``."""
    dets = (detections.filter(~F.isnan("confidence")).select(*DET_KEY).distinct()
            .withColumn("class", F.lower("label")))
    other = dets.select("run_id", "image_id", "class",
                        *[F.col(c).alias(f"t_{c}") for c in ("label", "confidence", *CORNERS)])
    pairs = overlap_pairs(dets, other, ["run_id", "image_id", "class"], grid)
    first = F.struct(-F.col("confidence"), *[F.col(c) for c in ("x_min", "y_min", "x_max", "y_max")],
                     F.col("label"))
    second = F.struct(-F.col("t_confidence"), *[F.col(f"t_{c}") for c in
                                                ("x_min", "y_min", "x_max", "y_max")],
                      F.col("t_label"))
    edges = pairs.filter((F.col("iou") > iou_max) & (first < second))
    keys = ["label", "confidence", *CORNERS]
    schema = dets.select("run_id", "image_id", "class", *keys).schema

    def suppress(key, rows):
        dropped = set()
        for row in rows:
            a, b = row[:len(keys)], row[len(keys):]
            if a not in dropped and b not in dropped:
                dropped.add(b)
                yield (*key, *b)

    order = [F.col("confidence").desc(), "x_min", "y_min", "x_max", "y_max", "label"]
    suppressed = scan_groups(edges, ["run_id", "image_id", "class"], order,
                             [*keys, *[f"t_{c}" for c in keys]], suppress, schema)
    return (dets.join(suppressed, ["run_id", "image_id", "class", *keys], "left_anti")
            .select(*DET_KEY))
