"""Daily-series operators: calendars, carried-forward holder counts, alignment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, functions as F


def observed_calendar(snapshots: DataFrame, start: date, end: date) -> DataFrame:
    """Days on which any mint has a snapshot, ``start <= day <= end``.

    At most one row per calendar day, so the result is bounded by the length
    of the date range, not by the data volume, and is safe to broadcast.
    """
    return (
        snapshots.where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end)))
        .select("day")
        .distinct()
    )


def date_range(spark, start: date, end: date) -> DataFrame:
    """One row per date from ``start`` through ``end``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def holders_from_observations(observations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily holder counts from sparse balance observations, without a dense grid.

    ``observations`` has ``chain, address, day, held`` (``held`` is 1 when the
    observed balance is positive, else 0) and no NULL balances.  On a calendar
    day an address counts when its latest observation on a calendar day up to
    then is positive.  Only changes of ``held`` between an address's
    consecutive observations are summed per day and accumulated over the
    calendar, so the work is proportional to observations, not days x addresses.

    Returns ``day, holders`` for every calendar day.
    """
    cal = F.broadcast(calendar)
    kept = observations.join(cal, "day", "left_semi")
    w = Window.partitionBy("chain", "address").orderBy("day")
    deltas = (
        kept.withColumn("delta", F.col("held") - F.lag("held", 1, 0).over(w))
        .where(F.col("delta") != 0)
        .groupBy("day")
        .agg(F.sum("delta").alias("delta"))
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(F.broadcast(deltas), "day", "left")
        .select("day", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("holders"))
    )


def change_from_previous(df: DataFrame, column: str, alias: str) -> DataFrame:
    """``column`` minus its value on the previous row by day; NULL on the first."""
    w = Window.orderBy("day")
    return df.withColumn(alias, F.col(column) - F.lag(column).over(w))
