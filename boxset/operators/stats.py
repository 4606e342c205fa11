"""Dataset statistics: class sets per image, images and boxes per class,
class weights, box-shape profiles and sketch-based estimates.

Every statistic is a partial-plus-final aggregate: map tasks combine rows
locally before the shuffle, so a hot class (one label holding a large share
of the boxes) costs one small partial row per task, not a skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxset.functions.vocab import TARGETS
from boxset.operators.labels import named_boxes, target_boxes, to_yolo

MEASURES = ("x_center", "y_center", "width", "height")


def _literal_rows(spark, name: str, values: Sequence, dtype: str = "string") -> DataFrame:
    arr = F.array(*[F.lit(v).cast(dtype) for v in values])
    return spark.range(1).select(F.explode(arr).alias(name))


def image_class_sets(target: DataFrame) -> DataFrame:
    """One row per image with target boxes: sorted distinct targets, their
    number and whether exactly one target occurs (exclusive)."""
    return (target.groupBy("image_id")
            .agg(F.sort_array(F.collect_set("target")).alias("classes"))
            .withColumn("n_classes", F.size("classes").cast("int"))
            .withColumn("exclusive", F.col("n_classes") == 1))


def images_per_class(class_sets: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Distinct images per target and how many of them are exclusive to it;
    targets without images appear with zeros."""
    spark = class_sets.sparkSession
    counts = (class_sets.select(F.explode("classes").alias("target"), "exclusive")
              .groupBy("target")
              .agg(F.count(F.lit(1)).alias("images"),
                   F.count_if(F.col("exclusive")).alias("exclusive_images")))
    return (_literal_rows(spark, "target", [t.lower() for t in targets])
            .join(counts, "target", "left")
            .select("target",
                    F.coalesce("images", F.lit(0)).cast("bigint").alias("images"),
                    F.coalesce("exclusive_images", F.lit(0)).cast("bigint").alias("exclusive_images")))


def images_with_min_boxes(boxes: DataFrame, classes: DataFrame, name: str = "car",
                          k: int = 2) -> DataFrame:
    """Images holding at least ``k`` boxes of the classes named ``name``
    (ignoring case); repeated rows count each time."""
    ids = classes.filter(F.lower("label_text") == name.lower()).select("label_id")
    return (boxes.join(ids, "label_id", "left_semi")
            .groupBy("image_id").agg(F.count(F.lit(1)).alias("box_count"))
            .filter(F.col("box_count") >= k))


def class_distribution(boxes: DataFrame, classes: DataFrame, top: int | None = None) -> DataFrame:
    """Boxes per class name, 'Unknown' for ids missing from the dictionary,
    with a 1-based position by count descending, then name."""
    names = classes.select("label_id", "label_text")
    counts = (boxes.select("label_id").join(names, "label_id", "left")
              .groupBy(F.coalesce("label_text", F.lit("Unknown")).alias("label_text"))
              .agg(F.count(F.lit(1)).alias("box_count")))
    # One row per class name: the window runs over the aggregated result only.
    w = Window.orderBy(F.col("box_count").desc(), F.col("label_text"))
    out = counts.withColumn("position", F.row_number().over(w).cast("int"))
    return out.filter(F.col("position") <= top) if top is not None else out


def class_weights(target: DataFrame) -> DataFrame:
    """Balancing weights total / (classes * count) per label_text."""
    counts = target.groupBy("label_text").agg(F.count(F.lit(1)).alias("box_count"))
    w = Window.partitionBy()  # a handful of rows after aggregation
    return counts.withColumn(
        "weight",
        F.sum("box_count").over(w).cast("double")
        / (F.count(F.lit(1)).over(w) * F.col("box_count")))


def dataset_stats(target: DataFrame) -> DataFrame:
    """One row: distinct images, boxes and a map of boxes per label_text."""
    per_image_class = target.groupBy("image_id", "label_text").agg(F.count(F.lit(1)).alias("n"))
    per_class = per_image_class.groupBy("label_text").agg(F.sum("n").alias("n"))
    dist = per_class.agg(
        F.map_from_entries(F.collect_list(F.struct("label_text", "n"))).alias("class_distribution"),
        F.sum("n").alias("total_annotations")).withColumn("_one", F.lit(1))
    images = per_image_class.agg(F.count_distinct("image_id").alias("total_images")) \
        .withColumn("_one", F.lit(1))
    return (images.join(dist, "_one")
            .select(F.col("total_images").cast("bigint"),
                    F.coalesce("total_annotations", F.lit(0)).cast("bigint").alias("total_annotations"),
                    F.coalesce("class_distribution",
                               F.create_map().cast("map<string,bigint>")).alias("class_distribution")))


def _measures_long(boxes: DataFrame) -> DataFrame:
    yolo = to_yolo(boxes)
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])
    return yolo.select(F.explode(pairs).alias("m")).select("m.measure", "m.value")


def box_histograms(boxes: DataFrame, bins: int = 10) -> DataFrame:
    """Histogram of centre and size measures in ``bins`` bins of [0, 1];
    values outside land in the end bins, nulls are skipped and empty bins
    are listed with zero."""
    spark = boxes.sparkSession
    long = _measures_long(boxes).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    binned = long.withColumn(
        "bin", F.least(F.lit(bins - 1),
                       F.greatest(F.lit(0), F.floor(F.col("value") * bins))).cast("int"))
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("boxes"))
    grid = (_literal_rows(spark, "measure", MEASURES)
            .select("measure", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")))
    return (grid.join(counts, ["measure", "bin"], "left")
            .select("measure", "bin", F.coalesce("boxes", F.lit(0)).cast("bigint").alias("boxes")))


def box_correlation(boxes: DataFrame) -> DataFrame:
    """Pearson correlation of each pair of measures in one aggregation."""
    yolo = to_yolo(boxes)
    pairs = [(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:]]
    row = yolo.agg(*[F.corr(a, b).alias(f"{a}__{b}") for a, b in pairs])
    stacked = F.array(*[F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"),
                                 F.col(f"{a}__{b}").alias("corr")) for a, b in pairs])
    return (row.select(F.explode(stacked).alias("p"))
            .select("p.measure_a", "p.measure_b",
                    F.when(F.isnan("p.corr"), None).otherwise(F.col("p.corr")).alias("corr")))


def approx_images_per_class(boxes: DataFrame, classes: DataFrame,
                            targets: Sequence[str] = TARGETS) -> DataFrame:
    """Estimated distinct images per target and exclusive ones in one scan
    and one compact shuffle.

    Each box contributes (64-bit hash of image_id, bit of its target). The
    shuffle carries only those 9 bytes per image and map task, after
    map-side OR-combining, instead of id strings and class sets. An image's
    OR-ed mask gives both counts; the only error comes from hash
    collisions, about n^2 / 2^65 merged images for n images.
    """
    tb = target_boxes(boxes, classes, targets)
    wanted = [t.lower() for t in targets]
    bit = F.lit(0)
    for i, t in enumerate(wanted):
        bit = F.when(F.col("target") == t, F.lit(1 << i)).otherwise(bit)
    masks = (tb.select(F.xxhash64("image_id").alias("h"), bit.alias("bit"))
             .groupBy("h").agg(F.bit_or("bit").alias("mask")))
    aggs = []
    for i, t in enumerate(wanted):
        b = 1 << i
        aggs.append(F.count_if((F.col("mask").bitwiseAND(b)) != 0).cast("double").alias(f"in_{t}"))
        aggs.append(F.count_if(F.col("mask") == b).cast("double").alias(f"ex_{t}"))
    row = masks.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"in_{t}").alias("images_est"),
                              F.col(f"ex_{t}").alias("exclusive_est")) for t in wanted])
    return row.select(F.explode(rows).alias("r")).select("r.*")


def approx_box_size_quantiles(boxes: DataFrame, classes: DataFrame,
                              quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Width and height quantiles per class name from mergeable quantile
    sketches (rank error about n / accuracy), with exact counts."""
    named = named_boxes(boxes, classes)
    long = named.select(
        F.col("label_text").alias("class_name"),
        F.explode(F.array(
            F.struct(F.lit("width").alias("measure"), (F.col("x_max") - F.col("x_min")).alias("value")),
            F.struct(F.lit("height").alias("measure"), (F.col("y_max") - F.col("y_min")).alias("value")),
        )).alias("m")).select("class_name", "m.measure", "m.value").filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", list(quantiles), accuracy)
    out = long.groupBy("class_name", "measure").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    names = [f"q{int(round(x * 100))}" for x in quantiles]
    return out.select("class_name", "measure", "n",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(names)])




def area_outliers(boxes: DataFrame, k: float = 3.0) -> DataFrame:
    """Boxes whose area lies far outside the usual range of their class.

    The range spans from the first to the third quartile, widened on either
    side by the ratio of the two to the power ``k``. Boxes without a positive,
    finite width, height and area are degenerate and do not count for the
    quartiles. These are exact: counts per fine bin of areas find the bin that
    holds each quartile, and only that bin's boxes are ranked."""
    def sound(x):
        return (x > 0) & (x < float("inf"))

    width, height = F.col("x_max") - F.col("x_min"), F.col("y_max") - F.col("y_min")
    rows = boxes.select("image_id", "label_id", "x_min", "x_max", "y_min", "y_max").distinct()
    rows = rows.withColumn("area", width * height)
    rows = rows.withColumn("sound", F.coalesce(sound(width) & sound(height) & sound(F.col("area")),
                                               F.lit(False)))
    binned = rows.where("sound").select("label_id", "area", F.floor(F.log2("area") * 256).alias("bin"))
    by_class = Window.partitionBy("label_id")
    bins = (binned.groupBy("label_id", "bin").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("upto", F.sum("n").over(by_class.orderBy("bin")))
            .withColumn("total", F.sum("n").over(by_class)))
    wanted = bins.select("label_id", "bin", "n", "upto", F.explode(F.array(*[
        F.struct(F.lit(q).alias("quartile"), F.ceil(F.col("total") * q / 4).alias("rank"))
        for q in (1, 3)])).alias("w")).select("label_id", "bin", "w.quartile", (
            F.col("w.rank") - F.col("upto") + F.col("n")).alias("rank"), "n").where("rank BETWEEN 1 AND n")
    ranked = binned.join(wanted, ["label_id", "bin"]).withColumn("at", F.row_number().over(
        Window.partitionBy("label_id", "bin", "quartile").orderBy("area")))
    quartiles = ranked.where("at = rank").groupBy("label_id").agg(
        F.max(F.when(F.col("quartile") == 1, F.col("area"))).alias("q25"),
        F.max(F.when(F.col("quartile") == 3, F.col("area"))).alias("q75"))
    spread = F.pow(F.col("q75") / F.col("q25"), F.lit(k))
    limits = quartiles.select("label_id", (F.col("q25") / spread).alias("low"),
                              (F.col("q75") * spread).alias("high"))
    reason = (F.when(~F.col("sound"), "degenerate").when(F.col("area") < F.col("low"), "small")
              .when(F.col("area") > F.col("high"), "large"))
    return (rows.join(limits, "label_id", "left").withColumn("reason", reason)
            .where("reason IS NOT NULL").drop("sound"))
