"""Quantiles of positive sizes with log-spaced buckets.

A value ``x > 0`` falls in bucket ``ceil(log(x) / log(gamma))``, with
``gamma = (1 + a) / (1 - a)``; every value in a bucket is within relative
error ``a`` of the bucket's representative.  Bucket counts are a mergeable
histogram: a grouped count with partial aggregation before the shuffle, so
a day of any size is folded to a few thousand rows per task.  Zero and
negative sizes share one bucket below all others.

Nearest-rank quantile: the smallest value ``v`` with at least ``ceil(q n)``
values ``<= v``.  The bucket holding that rank is found from cumulative
bucket counts.  ``approximate_quantiles`` returns the bucket's
representative (clamped to the bucket's observed range); ``exact_quantiles``
ranks only the values inside the chosen buckets, so the exact step touches a
small slice of the data.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, functions as F

ZERO_BUCKET = -(2 ** 31)


def bucket_of(x: Column, accuracy: float) -> Column:
    gamma = (1 + accuracy) / (1 - accuracy)
    return F.when(x > 0, F.ceil(F.log(x) / F.lit(math.log(gamma)))).otherwise(F.lit(ZERO_BUCKET)).cast("long")


def _rank_target(n: Column, q: float) -> Column:
    """ceil(q * n) computed exactly on integers."""
    frac = Fraction(q).limit_denominator(10 ** 6)
    return ((n * F.lit(frac.numerator) + F.lit(frac.denominator - 1)) / F.lit(frac.denominator)).cast("long")


def quantile_buckets(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float],
                     accuracy: float) -> DataFrame:
    """Per key and quantile name: the bucket holding the target rank.

    Columns: keys, ``quantile``, ``bucket``, ``rank_in_bucket``, ``lo``, ``hi``
    (observed range of the bucket), ``n``.
    """
    hist = (
        df.withColumn("bucket", bucket_of(F.col(value), accuracy))
        .groupBy(*keys, "bucket")
        .agg(F.count(F.lit(1)).alias("c"), F.min(value).alias("lo"), F.max(value).alias("hi"))
    )
    w = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = (
        hist.withColumn("cum", F.sum("c").over(w))
        .withColumn("n", F.sum("c").over(Window.partitionBy(*keys)))
    )
    targets = F.array(*[F.struct(F.lit(name).alias("quantile"), _rank_target(F.col("n"), q).alias("k"))
                        for name, q in quantiles.items()])
    return (
        cum.select("*", F.inline(targets))
        .where((F.col("cum") - F.col("c") < F.col("k")) & (F.col("k") <= F.col("cum")))
        .select(*keys, "quantile", "bucket", (F.col("k") - (F.col("cum") - F.col("c"))).alias("rank_in_bucket"),
                "lo", "hi", "n")
    )


def approximate_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float],
                          accuracy: float) -> DataFrame:
    """Per key: ``n`` and one column per quantile, each within ``accuracy`` relative error."""
    gamma = (1 + accuracy) / (1 - accuracy)
    found = quantile_buckets(df, keys, value, quantiles, accuracy)
    rep = F.when(F.col("bucket") == ZERO_BUCKET, F.col("hi")).otherwise(
        F.lit(2.0) * F.pow(F.lit(gamma), F.col("bucket")) / F.lit(gamma + 1.0))
    clamped = F.least(F.greatest(rep, F.col("lo")), F.col("hi"))
    return found.groupBy(*keys).pivot("quantile", list(quantiles)).agg(
        F.first(clamped)).join(found.select(*keys, "n").distinct(), keys)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float],
                    accuracy: float = 0.01) -> DataFrame:
    """Per key: ``n`` and one column per exact nearest-rank quantile."""
    found = quantile_buckets(df, keys, value, quantiles, accuracy)
    # One target row per key and quantile: bounded by keys x quantiles.
    picked = (
        df.withColumn("bucket", bucket_of(F.col(value), accuracy))
        .join(F.broadcast(found.select(*keys, "quantile", "bucket", "rank_in_bucket")), [*keys, "bucket"])
        .groupBy(*keys, "quantile", "rank_in_bucket", value)
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy(*keys, "quantile").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    chosen = (
        picked.withColumn("cum", F.sum("c").over(w))
        .where((F.col("cum") - F.col("c") < F.col("rank_in_bucket")) & (F.col("rank_in_bucket") <= F.col("cum")))
    )
    return chosen.groupBy(*keys).pivot("quantile", list(quantiles)).agg(F.first(value)).join(
        found.select(*keys, "n").distinct(), keys)
