"""Staking rewards split among the holders of the staked token."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.functions.columns import hex_address
from ledgerlens.operators.ledger import (
    ZERO_ADDRESS,
    contract_transfers,
    daily_net_change,
    earliest_events,
    latest_snapshots,
    mint_snapshots,
    running_balance,
    transfer_legs,
)
from ledgerlens.plans import sql
from ledgerlens.plans.rewards import WEEKLY_REWARD_HISTORY_SQL, weekly_rewards
from ledgerlens.sources import Tables
from ledgerlens.sources.registry import Token, staked_token

SNAPSHOT_START = date(2025, 6, 1)  # older snapshots of the staked token are not to be trusted


def staked_balances(snapshots: DataFrame, transfers: DataFrame, tok: Token) -> DataFrame:
    """``source, address, day, balance``: staked balance of an address from each day on at which it is known anew."""
    known = mint_snapshots(snapshots, tok.mint, SNAPSHOT_START).where("token_balance is not null")
    solana = latest_snapshots(known, ("day", "address")).select(
        F.lit("solana").alias("source"), "address", "day", F.col("token_balance").cast("double").alias("balance"))
    legs = transfer_legs(earliest_events(contract_transfers(transfers, tok.contract))).where(F.col("address") != F.lit(ZERO_ADDRESS))
    bsc = running_balance(daily_net_change(legs)).select(
        F.lit("bsc").alias("source"), hex_address("address").alias("address"), "day", F.col("balance").cast("double").alias("balance"))
    return solana.unionByName(bsc)


def weekly_weights(balances: DataFrame, weeks: DataFrame) -> DataFrame:
    """``week_start, source, address, weight``: each balance times the days it was held in each of ``weeks``.

    A balance holds until the next one.  That span is cut at the weeks' ends, so
    a quiet address costs a row a week and not a row a day.
    """
    until = F.lead("day").over(Window.partitionBy("source", "address").orderBy("day"))
    spans = balances.withColumn("until", until).where("balance > 0")
    calendar = weeks.groupBy("source").agg(F.collect_set("week_start").alias("weeks"))  # a date a week
    inside = F.filter("weeks", lambda w: (F.date_add(w, 7) > F.col("day")) & (F.col("until").isNull() | (w < F.col("until"))))
    cut = spans.join(F.broadcast(calendar), "source").withColumn("week_start", F.explode(inside))
    end = F.date_add("week_start", 7)
    days = F.datediff(F.least("until", end), F.greatest("day", "week_start"))  # least() skips a missing end
    return cut.groupBy("week_start", "source", "address").agg(F.sum(F.col("balance") * days).alias("weight"))


def allocate(weights: DataFrame, rewards: DataFrame) -> DataFrame:
    """Each address's share of its week's reward."""
    totals = weights.groupBy("week_start", "source").agg(F.sum("weight").alias("total")).join(rewards, ["week_start", "source"])
    share = F.col("weight") / F.col("total")
    return weights.join(F.broadcast(totals), ["week_start", "source"]).select(
        "week_start", "source", "address", share.alias("share"), (share * F.col("reward")).alias("reward"))


def staker_reward_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's reported reward on each chain, split by how much of the staked token addresses held and how long."""
    t = Tables(spark, tables_dir)
    rewards = weekly_rewards(t.responses).where("reward is not null").select("week_start", "source", "reward")
    return allocate(weekly_weights(staked_balances(t.snapshots, t.transfers, staked_token(t.registry)), rewards), rewards)


STAKER_REWARD_ALLOCATION_SQL = f"""
WITH rewards AS (SELECT * FROM ({WEEKLY_REWARD_HISTORY_SQL}) WHERE reward IS NOT NULL),
days AS (SELECT week_start, source, reward, week_start + CAST(n AS INTEGER) AS date
         FROM rewards, (SELECT unnest(range(7)) AS n)),
ev AS (SELECT DISTINCT ON (evt_tx_hash, evt_index) * FROM token_transfers WHERE contract_address = {sql.STAKED_CONTRACT}
       ORDER BY evt_tx_hash, evt_index, evt_block_time, ingested_at),
legs AS ({sql.legs('ev')}),
net AS (SELECT address, {sql.utc_date('evt_block_time')} AS day, sum(amount) AS change FROM legs GROUP BY 1, 2),
balances AS (
  SELECT 'bsc' AS source, '0x' || hex(address) AS address, day,
         CAST(sum(change) OVER (PARTITION BY address ORDER BY day) AS DOUBLE) AS balance
  FROM net WHERE address <> unhex(repeat('00', 20))
  UNION ALL
  SELECT 'solana', address, day, CAST(arg_max(token_balance, (block_time, token_balance)) AS DOUBLE)
  FROM balance_snapshots
  WHERE token_mint_address = {sql.STAKED_MINT} AND day >= DATE '2025-06-01' AND token_balance IS NOT NULL GROUP BY 2, 3
),
held AS (
  SELECT week_start, d.source, address, reward, arg_max(balance, day) AS balance
  FROM days d JOIN balances b ON b.source = d.source AND b.day <= d.date GROUP BY week_start, d.source, address, reward, date
),
w AS (SELECT week_start, source, address, reward, sum(balance) AS weight FROM held WHERE balance > 0 GROUP BY 1, 2, 3, 4)
SELECT week_start, source, address, weight / sum(weight) OVER (PARTITION BY week_start, source) AS share,
       reward * weight / sum(weight) OVER (PARTITION BY week_start, source) AS reward
FROM w
"""
