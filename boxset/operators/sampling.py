"""Seeded, exact-size sampling and splitting.

Randomness comes from md5 of the seed and the row's key, so a sample depends
only on the input values and the seed: the same on any number of partitions
and in any row order. Sizes are exact because selection is a rank cut
(``flag_first_k``), never a Bernoulli draw such as ``sample`` or
``randomSplit``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxset.functions.columns import seeded_hash
from boxset.operators.ranking import flag_first_k, hash_bucket


def balanced_sample(class_sets: DataFrame, per_class: int = 1000, seed: int = 1610,
                    bucket_digits: int = 3) -> DataFrame:
    """Pick min(per_class, images of the class) images per target class,
    every exclusive image before any multi-class one.

    Classes are sampled independently, so one image may fill several quotas.
    Columns: target, image_id, exclusive.
    """
    rows = (class_sets.select("image_id", "exclusive", F.explode("classes").alias("target"))
            .withColumn("_h", seeded_hash(seed, "target", "image_id")))
    bucket = F.concat(F.when(F.col("exclusive"), F.lit("0")).otherwise(F.lit("1")),
                      hash_bucket("_h", bucket_digits))
    order = [F.col("exclusive").desc(), F.col("_h"), F.col("image_id")]
    flagged = flag_first_k(rows, order, bucket, per_class, group_cols=["target"])
    return flagged.filter("selected").select("target", "image_id", "exclusive")


def sample_n(ids: DataFrame, n: int = 50, seed: int = 42, key: str = "image_id",
             bucket_digits: int = 3) -> DataFrame:
    """Exactly min(n, rows) distinct keys, chosen by seeded hash."""
    rows = ids.select(key).distinct().withColumn("_h", seeded_hash(seed, key))
    flagged = flag_first_k(rows, [F.col("_h"), F.col(key)], hash_bucket("_h", bucket_digits), n)
    return flagged.filter("selected").select(key)


def train_val_split(ids: DataFrame, fraction: float = 0.9, seed: int = 42,
                    key: str = "image_id", bucket_digits: int = 3) -> DataFrame:
    """Assign 'train' to exactly floor(fraction * n) of the n distinct keys
    and 'val' to the rest. Not stratified. Columns: key, split."""
    rows = ids.select(key).distinct().withColumn("_h", seeded_hash(seed, key))
    flagged = flag_first_k(rows, [F.col("_h"), F.col(key)], hash_bucket("_h", bucket_digits),
                           fraction=fraction)
    return flagged.select(key, F.when(F.col("selected"), F.lit("train"))
                          .otherwise(F.lit("val")).alias("split"))


def grow_split(ids: DataFrame, earlier: DataFrame, fraction: float = 0.9, seed: int = 42,
               key: str = "image_id", bucket_digits: int = 3) -> DataFrame:
    """Extend an earlier train/val split to more keys without moving any.

    ``earlier`` holds key and split. Of the keys it lacks, chosen by seeded hash, as
    many become 'train' as bring that side to floor(fraction * n) of all n keys (all
    or none, if the earlier split lies too far off). Columns: key, earlier_split
    (null for added keys), split. Without new keys nothing changes."""
    known = earlier.select(key, F.col("split").alias("earlier_split"))
    rows = ids.select(key).distinct().join(known, key, "full_outer")
    n, train = rows.agg(F.count("*"), F.count_if(F.col("earlier_split") == "train")).first()
    added = rows.where("earlier_split IS NULL").withColumn("_h", seeded_hash(seed, key))
    flagged = flag_first_k(added, [F.col("_h"), F.col(key)], hash_bucket("_h", bucket_digits),
                           k=max(0, int(Decimal(str(fraction)) * n) - train))
    side = F.when(F.col("selected"), F.lit("train")).otherwise(F.lit("val"))
    return rows.where("earlier_split IS NOT NULL").withColumn("split", F.col("earlier_split")).unionByName(
        flagged.select(key, "earlier_split", side.alias("split")))
