"""Small helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.session import output_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then read the same rows however often they run, and a lost
    executor costs only the step it was working on.
    """
    path = output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_start(df: DataFrame, value: str, block: str, order: list[str], name: str, group: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows, in order of ``block`` and then of ``order``.

    Blocks are summed apart and then joined to the few block totals before
    them, so no task sees more than one block.  ``group`` restarts the sum for
    each of its values.
    """
    keys = [group] if group else []
    past = (Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys, block).agg(F.sum(value).alias("_total"))
    bases = totals.select(*keys, block, F.coalesce(
        F.sum("_total").over(Window.partitionBy(*keys).orderBy(block).rowsBetween(*past)), F.lit(0)).alias("_base"))
    inner = F.sum(value).over(Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(*past))
    return (df.withColumn("_inner", F.coalesce(inner, F.lit(0))).join(bases, [*keys, block])
            .withColumn(name, F.col("_base") + F.col("_inner")).drop("_base", "_inner"))

