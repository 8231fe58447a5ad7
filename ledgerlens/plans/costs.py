"""What moving the stable token costs its users on BSC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.functions.columns import utc_day
from ledgerlens.operators.ledger import contract_transfers
from ledgerlens.operators.trades import priced, stable_trades
from ledgerlens.plans import sql
from ledgerlens.sources import Tables
from ledgerlens.sources.registry import stable_token

COIN = "WBNB"  # the chain's coin, as it is traded
COIN_UNIT = 1e18


def daily_fees(transfers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per day: transactions with one of ``transfers``, those whose fee is unknown, and the other fees in the chain's coin.

    Both sides are folded to one row a transaction before they meet, on the hash
    that spreads them evenly, so neither is sent to every task.
    """
    moved = transfers.groupBy(F.col("evt_tx_hash").alias("tx_hash")).agg(F.min("evt_block_time").alias("at"))
    fee = F.col("gas_used").cast("double") * F.col("gas_price") / COIN_UNIT
    paid = transactions.groupBy("tx_hash").agg(F.max(fee).alias("fee"))  # repeated rows are identical
    return moved.join(paid, "tx_hash", "left").groupBy(utc_day("at").alias("day")).agg(
        F.count("*").alias("transactions"), F.count_if(F.col("fee").isNull()).alias("unpriced"), F.sum("fee").alias("cost_coin"))


def daily_coin_prices(trades: DataFrame, coin: str = COIN) -> DataFrame:
    """Average traded price of ``coin`` on each day that has one."""
    return priced(stable_trades(trades, coin)).groupBy(utc_day("block_time").alias("day")).agg(
        (F.sum("amount_usd") / F.sum("stbl_amount")).alias("price"))


def priced_fees(fees: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily fees in USD, at the last price known on each day."""
    past = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # a row a day
    usd = F.col("cost_coin") * F.col("price")
    return fees.join(prices, "day", "full").withColumn("price", F.last("price", True).over(past)).where(
        "transactions is not null").select("day", "transactions", "unpriced", "cost_coin", usd.alias("cost_usd"),
                                           F.try_divide(usd, F.col("transactions") - F.col("unpriced")).alias("mean_cost_usd"))


def stable_transfer_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transaction fees of stable-token transfers on BSC, in the chain's coin and in USD."""
    t = Tables(spark, tables_dir)
    moved = contract_transfers(t.transfers, stable_token(t.registry).contract)
    return priced_fees(daily_fees(moved, t.transactions), daily_coin_prices(t.trades.where("chain = 'bsc'")))


STABLE_TRANSFER_COSTS_SQL = f"""
WITH m AS (SELECT evt_tx_hash AS tx_hash, min(evt_block_time) AS moved_at FROM token_transfers
           WHERE contract_address = {sql.STABLE_CONTRACT} GROUP BY 1),
f AS (SELECT DISTINCT tx_hash, CAST(gas_used AS DOUBLE) * gas_price / 1e18 AS fee FROM bsc_transactions),
d AS (SELECT {sql.utc_date("moved_at")} AS day, count(*) AS transactions, count(*) FILTER (WHERE fee IS NULL) AS unpriced,
             sum(fee) AS cost_coin FROM m LEFT JOIN f USING (tx_hash) GROUP BY 1),
w AS (SELECT *, upper(trim(token_bought_symbol)) = 'WBNB' AS bought, upper(trim(token_sold_symbol)) = 'WBNB' AS sold
      FROM dex_trades WHERE chain = 'bsc' AND amount_usd IS NOT NULL),
p AS (SELECT {sql.utc_date('block_time')} AS day,
             sum(amount_usd) / sum(CASE WHEN bought THEN token_bought_amount ELSE token_sold_amount END) AS price
      FROM w WHERE bought <> sold AND CASE WHEN bought THEN token_bought_amount ELSE token_sold_amount END > 0 GROUP BY 1)
SELECT d.day, transactions, unpriced, cost_coin, cost_coin * price AS cost_usd,
       cost_coin * price / nullif(transactions - unpriced, 0) AS mean_cost_usd
FROM d ASOF LEFT JOIN p ON d.day >= p.day
"""
