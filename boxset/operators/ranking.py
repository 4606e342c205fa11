"""Exact ranks and top-k without funnelling rows into one partition.

A window ordered over a whole table (or over a handful of large groups) runs
in a single task. The helpers below split the order into coarse *buckets*
whose key sorts the same way as the full order (a prefix of a hash, a binned
score). Per bucket they count rows - a small table - and take running totals
of those counts. A row's global rank is then the rows of earlier buckets plus
its ``row_number`` inside its own bucket, which every bucket computes in
parallel.

The bucket table comes out of an aggregation, so adaptive execution measures
its real size before the join and broadcasts it only when it is small; no
extra counting job is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_offsets(df: DataFrame, group_cols: Sequence[str], bucket: str) -> DataFrame:
    counts = df.groupBy(*group_cols, bucket).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    w = (Window.partitionBy(*group_cols).orderBy(bucket)
         .rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("_before", F.coalesce(F.sum("_bucket_rows").over(w), F.lit(0)))


def with_global_rank(df: DataFrame, order: Sequence[Column], bucket: Column,
                     group_cols: Sequence[str] = (), rank_col: str = "rank",
                     sub_bucket: Column | None = None) -> DataFrame:
    """Add the 1-based rank of each row within ``group_cols`` under ``order``.

    ``bucket`` must be non-decreasing along ``order`` (for example a prefix
    of the leading sort key). ``sub_bucket`` optionally splits each bucket
    further (it must be non-decreasing along ``order`` within a bucket, for
    example the leading sort keys themselves), so that one hot bucket value
    is not ranked by a single task: offsets within a bucket come from a
    window over the small per-sub-bucket count table, partitioned by bucket.
    Ties in ``order`` are broken arbitrarily, so callers pass a total order.
    """
    g = list(group_cols)
    keyed = df.withColumn("_bucket", bucket)
    if sub_bucket is None:
        offsets = _bucket_offsets(keyed.select(*g, "_bucket"), g, "_bucket")
        offsets = offsets.select(*g, "_bucket", "_before")
        w = Window.partitionBy(*g, "_bucket").orderBy(*order)
        return (keyed.join(offsets, [*g, "_bucket"])
                .withColumn(rank_col, F.col("_before") + F.row_number().over(w))
                .drop("_bucket", "_before"))
    keyed = keyed.withColumn("_sub", sub_bucket)
    counts = keyed.groupBy(*g, "_bucket", "_sub").agg(F.count(F.lit(1)).alias("_n"))
    in_bucket = (Window.partitionBy(*g, "_bucket").orderBy("_sub")
                 .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumn("_before_sub", F.coalesce(F.sum("_n").over(in_bucket), F.lit(0)))
    totals = counts.groupBy(*g, "_bucket").agg(F.sum("_n").alias("_bucket_rows"))
    earlier = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*g, "_bucket",
                           F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)).alias("_before"))
    offsets = counts.join(totals, [*g, "_bucket"]).select(
        *g, "_bucket", "_sub", (F.col("_before") + F.col("_before_sub")).alias("_before"))
    w = Window.partitionBy(*g, "_bucket", "_sub").orderBy(*order)
    return (keyed.join(offsets, [*g, "_bucket", "_sub"])
            .withColumn(rank_col, F.col("_before") + F.row_number().over(w))
            .drop("_bucket", "_sub", "_before"))


def flag_first_k(df: DataFrame, order: Sequence[Column], bucket: Column, k=None,
                 group_cols: Sequence[str] = (), flag_col: str = "selected",
                 fraction: float | None = None) -> DataFrame:
    """Flag the rows whose rank within ``group_cols`` under ``order`` is at
    most ``k`` (an int, or a column name carried by ``df`` that is constant
    within a group), or at most floor(``fraction`` * group size) computed in
    exact decimal arithmetic.

    Buckets that end before the cut are taken whole and buckets that start
    after it are dropped whole, so only the one bucket that straddles the cut
    of each group is sorted.
    """
    keyed = df.withColumn("_bucket", bucket)
    offsets = _bucket_offsets(keyed.select(*group_cols, "_bucket"), group_cols, "_bucket")
    if fraction is not None:
        total = F.sum("_bucket_rows").over(Window.partitionBy(*group_cols))
        exact = F.lit(Decimal(str(fraction))).cast("decimal(38,18)")
        offsets = offsets.withColumn("_k", F.floor(total * exact).cast("bigint"))
    else:
        k_col = F.col(k) if isinstance(k, str) else F.lit(int(k))
        keyed = keyed.withColumn("_k", k_col)
    offsets = offsets.select(*group_cols, "_bucket", "_before", "_bucket_rows",
                             *(["_k"] if fraction is not None else []))
    joined = keyed.join(offsets, [*group_cols, "_bucket"])
    straddles = ((F.col("_before") < F.col("_k"))
                 & (F.col("_before") + F.col("_bucket_rows") > F.col("_k")))
    whole = joined.filter(~straddles).withColumn(
        flag_col, F.col("_before") + F.col("_bucket_rows") <= F.col("_k"))
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    cut = joined.filter(straddles).withColumn(
        flag_col, F.col("_before") + F.row_number().over(w) <= F.col("_k"))
    drop = ["_bucket", "_k", "_before", "_bucket_rows"]
    return whole.drop(*drop).unionByName(cut.drop(*drop))


def hash_bucket(hash_col, digits: int = 3) -> Column:
    """Bucket key from the leading hex digits of a hash column."""
    c = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    return F.substring(c, 1, digits)
