"""Rank-weighted sums without sorting a whole group in one task.

The Gini coefficient needs each value's rank within its group.  Values are
first folded to (group, value, multiplicity); the rank offset of each
log-spaced bucket comes from a small per-bucket prefix sum, and ranks
inside a bucket come from a window partitioned by (group, bucket), so the
sort is spread over many tasks even when one group holds most rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.operators.sketches import bucket_of


def gini(df: DataFrame, group: str, value: str, accuracy: float = 0.01) -> DataFrame:
    """Per group: ``holders, supply, gini`` over positive ``value``s.

    gini = sum over ordered pairs |x_i - x_j| / (2 n^2 mean)
         = (2 S - (n + 1) T) / (n T), with T the total and
           S the sum of rank x value over the ascending order.
    """
    distinct = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("t")).withColumn(
        "bucket", bucket_of(F.col(value), accuracy))
    per_bucket = distinct.groupBy(group, "bucket").agg(F.sum("t").alias("bt"))
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(group, "bucket", F.coalesce(F.sum("bt").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(group, "bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        distinct.join(F.broadcast(offsets), [group, "bucket"])
        .withColumn("less", F.col("offset") + F.coalesce(F.sum("t").over(inside), F.lit(0)))
    )
    t, less, x = F.col("t").cast("double"), F.col("less").cast("double"), F.col(value)
    rank_weight = x * (t * less + t * (t + F.lit(1.0)) / F.lit(2.0))
    sums = ranked.groupBy(group).agg(
        F.sum("t").alias("holders"), F.sum(x * t).alias("supply"), F.sum(rank_weight).alias("s"))
    n = F.col("holders").cast("double")
    g = (F.lit(2.0) * F.col("s") - (n + F.lit(1.0)) * F.col("supply")) / (n * F.col("supply"))
    return sums.select(group, "holders", "supply", g.alias("gini"))
