"""Solana wallets behind the token accounts that hold the stable token.

A wallet can own many token accounts, and accounts change hands, so counting
accounts overstates how many people hold the token.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.functions.clock import as_utc, latest_date
from ledgerlens.functions.columns import utc_day
from ledgerlens.operators.ledger import latest_snapshots, mint_snapshots
from ledgerlens.operators.series import date_range
from ledgerlens.plans.holders import CALENDAR_START
from ledgerlens.sources import Tables
from ledgerlens.sources.registry import stable_token


def ownership_changes(snapshots: DataFrame, owners: DataFrame) -> DataFrame:
    """``account, day, wallet``: the wallet that holds tokens in an account from a day on; NULL while the account is empty.

    ``snapshots`` are those of one mint.  Balances and owners of an account lie
    on one time line of days, and each day takes the last of either, so every
    holding period is cut where the owner changes.  An account without a known
    owner is a wallet of its own.
    """
    held = latest_snapshots(snapshots.where("token_balance is not null"), ("day", "address")).select(
        "address", "day", (F.col("token_balance") > 0).alias("held"))
    owned = owners.groupBy("address", utc_day("changed_at").alias("day")).agg(F.max_by("owner", "changed_at").alias("owner"))
    past = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    line = held.groupBy("address", "day").agg(F.max("held").alias("held"), F.lit(None).cast("string").alias("owner")).unionByName(
        owned, allowMissingColumns=True).groupBy("address", "day").agg(F.max("held").alias("held"), F.max("owner").alias("owner"))
    return line.select(F.col("address").alias("account"), "day", F.when(
        F.last("held", True).over(past), F.coalesce(F.last("owner", True).over(past), "address")).alias("wallet"))


def wallet_counts(changes: DataFrame, start: date, end: date) -> DataFrame:
    """Per day: accounts with a balance, their wallets, and the wallets with two or more of them.

    Only days on which an account changes hands or empties are counted, and
    summed over the calendar, so the work follows the changes.
    """
    account = Window.partitionBy("account").orderBy("day")
    moved = changes.withColumn("before", F.lag("wallet").over(account)).where(~F.col("wallet").eqNullSafe(F.col("before")))
    steps = moved.select(F.greatest("day", F.lit(start)).alias("day"), F.inline(F.array(
        F.struct(F.col("wallet").alias("wallet"), F.lit(1).alias("step")),
        F.struct(F.col("before").alias("wallet"), F.lit(-1).alias("step"))))).where("wallet is not null")
    daily = steps.groupBy("wallet", "day").agg(F.sum("step").alias("step"))
    held = F.sum("step").over(Window.partitionBy("wallet").orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    sized = daily.select("day", "step", held.alias("now"), (held - F.col("step")).alias("then"))
    totals = sized.groupBy("day").agg(F.sum("step").alias("accounts"), *[
        F.sum((F.col("now") >= n).cast("int") - (F.col("then") >= n).cast("int")).alias(name)
        for n, name in ((1, "wallets"), (2, "multi_account_wallets"))])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return date_range(changes.sparkSession, start, end).join(F.broadcast(totals), "day", "left").select("day", *[
        F.coalesce(F.sum(c).over(running), F.lit(0)).alias(c) for c in ("accounts", "wallets", "multi_account_wallets")])


def solana_wallet_holders(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily count of Solana wallets that hold the stable token, beside that of their token accounts."""
    t = Tables(spark, tables_dir)
    snapshots = mint_snapshots(t.snapshots, stable_token(t.registry).mint, CALENDAR_START)
    end = as_utc(as_of).date() if as_of else latest_date(snapshots, "day")
    if end is None:
        raise ValueError("no snapshots of the stable token; pass as_of explicitly")
    return wallet_counts(ownership_changes(snapshots, t.token_accounts), CALENDAR_START, end)


SOLANA_WALLET_HOLDERS_SQL = """
WITH s AS (
  SELECT address, day, arg_max(token_balance, (block_time, token_balance)) AS balance
  FROM balance_snapshots
  WHERE token_mint_address = (SELECT address FROM token_registry WHERE symbol = 'STBL' AND role = 'stable' AND chain = 'solana')
    AND day >= DATE '2024-02-01' AND token_balance IS NOT NULL
  GROUP BY 1, 2
),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-02-01', (SELECT max(day) FROM s) + 1, INTERVAL 1 DAY) t(d)),
spans AS (SELECT *, lead(day) OVER (PARTITION BY address ORDER BY day) AS until FROM s),
held AS (SELECT days.day, address FROM days JOIN spans ON days.day >= spans.day AND (until IS NULL OR days.day < until) WHERE balance > 0),
owned AS (
  SELECT held.day, held.address, coalesce(arg_max(owner, changed_at), held.address) AS wallet
  FROM held LEFT JOIN token_accounts a ON a.address = held.address AND CAST(timezone('UTC', changed_at) AS DATE) <= held.day
  GROUP BY 1, held.address
),
w AS (SELECT day, wallet, count(*) AS n FROM owned GROUP BY 1, 2)
SELECT day, coalesce(CAST(sum(n) AS BIGINT), 0) AS accounts, count(wallet) AS wallets,
       count(*) FILTER (WHERE n > 1) AS multi_account_wallets
FROM days LEFT JOIN w USING (day) GROUP BY day
"""
