"""Trading positions of the pool, put together from their events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.functions.columns import utc_day
from ledgerlens.sources import Tables

ENDINGS = ("close", "liquidate")


def lifecycles(positions: DataFrame) -> DataFrame:
    """One row per life of a position: its outcome, times, size entered and fees.

    A life ends with the first close or liquidation at or after its events;
    what follows the last one is still open.  The ending is looked up within
    the event's day first and then among the first endings of later days, so
    that no task has to hold all events of a busy position.
    """
    events = positions.distinct().withColumn("day", utc_day("block_time"))
    ending = F.when(F.col("event_kind").isin(*ENDINGS), F.col("block_time"))
    onwards = Window.partitionBy("position_key", "day").orderBy("block_time").rangeBetween(
        Window.currentRow, Window.unboundedFollowing)
    later_days = Window.partitionBy("position_key").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    next_days = events.groupBy("position_key", "day").agg(F.min(ending).alias("first_ending")).select(
        "position_key", "day", F.min("first_ending").over(later_days).alias("later_ending"))
    placed = events.withColumn("ending", F.min(ending).over(onwards)).join(next_days, ["position_key", "day"]).withColumn(
        "ended_at", F.coalesce("ending", "later_ending"))
    liquidated = F.max((F.col("event_kind") == "liquidate") & (F.col("block_time") == F.col("ended_at")))
    entered = F.when(F.col("event_kind").isin("open", "increase"), F.col("size_usd"))
    fees = F.coalesce("fee_usd", F.lit(0.0)) + F.coalesce("liq_fee_usd", F.lit(0.0))
    lives = placed.groupBy("position_key", "ended_at").agg(
        liquidated.alias("liquidated"), F.min("block_time").alias("started_at"), F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(entered), F.lit(0.0)).alias("entered_usd"), F.sum(fees).alias("fees_usd"))
    number = F.row_number().over(Window.partitionBy("position_key").orderBy("started_at"))
    outcome = F.when(F.col("ended_at").isNull(), "open").when(F.col("liquidated"), "liquidated").otherwise("closed")
    return lives.select("position_key", number.cast("long").alias("life"), outcome.alias("outcome"), "started_at",
                        "ended_at", "events", "entered_usd", "fees_usd")


def position_lifecycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every life of every trading position, from its first event to its close or liquidation."""
    return lifecycles(Tables(spark, tables_dir).positions)


POSITION_LIFECYCLES_SQL = """
WITH ev AS (SELECT DISTINCT * FROM position_events),
ends AS (
  SELECT position_key, block_time AS ended_at, bool_or(event_kind = 'liquidate') AS liquidated
  FROM ev WHERE event_kind IN ('close', 'liquidate') GROUP BY 1, 2
)
SELECT ev.position_key, row_number() OVER (PARTITION BY ev.position_key ORDER BY min(block_time)) AS life,
       CASE WHEN ended_at IS NULL THEN 'open' WHEN liquidated THEN 'liquidated' ELSE 'closed' END AS outcome,
       min(block_time) AS started_at, ended_at, count(*) AS events,
       coalesce(sum(size_usd) FILTER (WHERE event_kind IN ('open', 'increase')), 0) AS entered_usd,
       sum(coalesce(fee_usd, 0) + coalesce(liq_fee_usd, 0)) AS fees_usd
FROM ev ASOF LEFT JOIN ends ON ev.position_key = ends.position_key AND ev.block_time <= ends.ended_at
GROUP BY ev.position_key, ended_at, liquidated
"""
