"""Stable tokens held by the staking pool's accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.operators.ledger import contract_transfers, transfer_legs, unique_events
from ledgerlens.functions.columns import utc_day
from ledgerlens.plans import sql
from ledgerlens.sources import Tables
from ledgerlens.sources.registry import StakingAccounts, Token, stable_token, staking_accounts

STAKE_COLUMNS = ["day", "solana_stable_balance", "bsc_stable_balance", "total_stable_balance"]


def account_daily_flow(transfers: DataFrame, tok: Token, account: bytes) -> DataFrame:
    """Net raw flow of one BSC account per day (``flow``); a self-transfer nets to 0.

    Transfers are narrowed to those touching the account before events are
    deduplicated, so the shuffle only carries the account's own events.
    """
    acct = F.lit(account)
    touching = contract_transfers(transfers, tok.contract).where((F.col("from") == acct) | (F.col("to") == acct))
    legs = transfer_legs(unique_events(touching)).where(F.col("address") == acct)
    return legs.groupBy(utc_day("evt_block_time").alias("day")).agg(F.sum("amount").alias("flow"))


def stake_pool_report(snapshots: DataFrame, transfers: DataFrame, tok: Token, accounts: StakingAccounts) -> DataFrame:
    """The staking account's stable balance per day on each chain, not carried over.

    Solana: every snapshot row of the account (repeats give repeated rows).
    BSC: running sum of the daily net flow, scaled to tokens.  The running sum
    is a single-partition window over at most one row per day.
    """
    decimals = tok.decimals or 0
    sol = snapshots.where(
        (F.col("address") == F.lit(accounts.solana)) & (F.col("token_mint_address") == F.lit(tok.mint))
    ).select("day", F.col("token_balance").cast("double").alias("solana_stable_balance"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    bsc = account_daily_flow(transfers, tok, accounts.bsc).select(
        "day", (F.sum("flow").over(w).cast("double") / F.lit(float(10 ** decimals))).alias("bsc_stable_balance")
    )
    total = F.coalesce("solana_stable_balance", F.lit(0.0)) + F.coalesce("bsc_stable_balance", F.lit(0.0))
    return (
        sol.join(F.broadcast(bsc), "day", "full")
        .select("day", "solana_stable_balance", "bsc_stable_balance", total.alias("total_stable_balance"))
        .orderBy(F.desc("day"))
    )


def stake_pool_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable balance of the staking account per day on Solana and BSC."""
    t = Tables(spark, tables_dir)
    return stake_pool_report(t.snapshots, t.transfers, stable_token(t.registry), staking_accounts(t.registry))


def pool_turnover(transfers: DataFrame, tok: Token, account: bytes) -> DataFrame:
    """Per day: stable tokens deposited into and withdrawn from one BSC staking account.

    Each event counts once (its earliest delivered copy); a transfer from the
    account to itself moves nothing and is left out.  Amounts are summed as
    exact raw integers and scaled to tokens at the end.  Only the account's
    own events are shuffled, so the work follows the account's activity.
    """
    acct = F.lit(account)
    touching = contract_transfers(transfers, tok.contract).where((F.col("from") == acct) | (F.col("to") == acct))
    moves = unique_events(touching).where(F.col("from") != F.col("to"))
    inflow = F.col("to") == acct
    scale = F.lit(float(10 ** (tok.decimals or 0)))

    def tokens(raw: str) -> F.Column:
        return F.coalesce(F.col(raw), F.lit(0)).cast("double") / scale

    daily = moves.groupBy(utc_day("evt_block_time").alias("day")).agg(
        F.sum(F.when(inflow, F.col("value"))).alias("raw_in"),
        F.sum(F.when(~inflow, F.col("value"))).alias("raw_out"),
        F.sum(inflow.cast("long")).alias("deposit_count"),
        F.sum((~inflow).cast("long")).alias("withdrawal_count"),
    )
    return daily.select(
        "day", tokens("raw_in").alias("deposits"), tokens("raw_out").alias("withdrawals"), "deposit_count",
        "withdrawal_count",
        ((F.coalesce("raw_in", F.lit(0)) - F.coalesce("raw_out", F.lit(0))).cast("double") / scale).alias("net_flow"),
    ).orderBy(F.desc("day"))


def stake_pool_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deposits to and withdrawals from the BSC staking account, in stable tokens."""
    t = Tables(spark, tables_dir)
    return pool_turnover(t.transfers, stable_token(t.registry), staking_accounts(t.registry).bsc)


SOL_STAKING_ACCOUNT = (
    "(SELECT address FROM token_registry WHERE role = 'staking_account' AND symbol = 'STBL' AND chain = 'solana')"
)
BSC_STAKING_ACCOUNT = (
    "(SELECT unhex(substr(address, 3)) FROM token_registry "
    "WHERE role = 'staking_account' AND symbol = 'STBL' AND chain = 'bsc')"
)

STAKE_POOL_BALANCE_SQL = f"""
WITH sol AS (
  SELECT day, CAST(token_balance AS DOUBLE) AS solana_stable_balance FROM balance_snapshots
  WHERE address = {SOL_STAKING_ACCOUNT} AND token_mint_address = {sql.STABLE_MINT}
),
ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY evt_tx_hash, evt_index
                                 ORDER BY ingested_at, evt_block_time, contract_address, "from", "to", value) AS copy_no
    FROM token_transfers
    WHERE contract_address = {sql.STABLE_CONTRACT}
      AND ("from" = {BSC_STAKING_ACCOUNT} OR "to" = {BSC_STAKING_ACCOUNT})
  ) WHERE copy_no = 1
),
flows AS (
  SELECT {sql.utc_date('evt_block_time')} AS day,
         sum(CASE WHEN "to" = {BSC_STAKING_ACCOUNT} THEN value ELSE 0 END)
       - sum(CASE WHEN "from" = {BSC_STAKING_ACCOUNT} THEN value ELSE 0 END) AS flow
  FROM ev GROUP BY 1
),
bsc AS (SELECT day, CAST(sum(flow) OVER (ORDER BY day) AS DOUBLE) / 1e18 AS bsc_stable_balance FROM flows)
SELECT coalesce(sol.day, bsc.day) AS day, solana_stable_balance, bsc_stable_balance,
       coalesce(solana_stable_balance, 0) + coalesce(bsc_stable_balance, 0) AS total_stable_balance
FROM sol FULL OUTER JOIN bsc ON sol.day = bsc.day
ORDER BY day DESC
"""


def carried_stake_pool(snapshots: DataFrame, transfers: DataFrame, tok: Token, accounts: StakingAccounts,
                       end) -> DataFrame:
    """Per date from the account's first snapshot or flow through ``end``: balances carried over quiet days.

    Both sides are at most one row per day; the dense date series and the
    forward fill are windows over one row per date.
    """
    from ledgerlens.operators.ledger import latest_snapshots
    from ledgerlens.operators.series import date_range

    decimals = tok.decimals or 0
    account_rows = snapshots.where(
        (F.col("address") == F.lit(accounts.solana)) & (F.col("token_mint_address") == F.lit(tok.mint))
        & (F.col("day") <= F.lit(end)))
    sol = latest_snapshots(account_rows.where(F.col("token_balance").isNotNull()), keys=("day",)).select(
        "day", F.col("token_balance").cast("double").alias("sol"))
    flows = account_daily_flow(transfers, tok, accounts.bsc).where(F.col("day") <= F.lit(end))
    firsts = account_rows.select(F.min("day").alias("d")).unionByName(flows.select(F.min("day").alias("d")))
    first = firsts.agg(F.min("d")).first()[0]
    if first is None:
        return snapshots.sparkSession.createDataFrame(
            [], "day date, solana_stable_balance double, bsc_stable_balance double, total_stable_balance double")
    days = date_range(snapshots.sparkSession, first, end)
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = days.join(F.broadcast(sol), "day", "left").join(F.broadcast(flows), "day", "left").select(
        "day",
        F.last("sol", ignorenulls=True).over(upto).alias("solana_stable_balance"),
        F.when(F.count("flow").over(upto) > 0, F.sum(F.coalesce("flow", F.lit(0))).over(upto)).alias("raw"),
    )
    bsc = (F.col("raw").cast("double") / F.lit(float(10 ** decimals))).alias("bsc_stable_balance")
    out = filled.select("day", "solana_stable_balance", bsc)
    total = F.coalesce("solana_stable_balance", F.lit(0.0)) + F.coalesce("bsc_stable_balance", F.lit(0.0))
    return out.withColumn("total_stable_balance", total)


def carried_forward_stake_pool_balance(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily staking-pool stable balance per chain, carried over quiet days."""
    from ledgerlens.functions.clock import as_utc
    from ledgerlens.plans.holders import ledger_clock

    t = Tables(spark, tables_dir)
    tok = stable_token(t.registry)
    end = as_utc(as_of or ledger_clock(t.transfers, tok)).date()
    return carried_stake_pool(t.snapshots, t.transfers, tok, staking_accounts(t.registry), end)


def staking_ratio(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Share of circulating stable supply held by the staking pool, per day."""
    from ledgerlens.functions.clock import as_utc
    from ledgerlens.plans.holders import ledger_clock
    from ledgerlens.plans.supply import STABLE_START, carried_supply

    t = Tables(spark, tables_dir)
    tok = stable_token(t.registry)
    end = as_utc(as_of or ledger_clock(t.transfers, tok)).date()
    supply = carried_supply(t.snapshots, t.transfers, tok, STABLE_START, end).select(
        "day", F.col("total_supply").alias("supply"))
    pool = carried_stake_pool(t.snapshots, t.transfers, tok, staking_accounts(t.registry), end).select(
        "day", F.col("total_stable_balance").alias("pool"))
    staked = F.coalesce("pool", F.lit(0.0))
    return supply.join(F.broadcast(pool), "day", "left").select(
        "day", staked.alias("staked"), "supply",
        F.when(F.col("supply") != 0, staked / F.col("supply")).alias("staking_ratio"))


_CLOCK_DAY = f"(SELECT {sql.utc_date('max(evt_block_time)')} FROM token_transfers WHERE contract_address = {sql.STABLE_CONTRACT})"

CARRIED_FORWARD_STAKE_POOL_BALANCE_SQL = f"""
WITH rows AS (
  SELECT day, block_time, token_balance FROM balance_snapshots
  WHERE address = {SOL_STAKING_ACCOUNT} AND token_mint_address = {sql.STABLE_MINT} AND day <= {_CLOCK_DAY}
),
ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY evt_tx_hash, evt_index
                                 ORDER BY ingested_at, evt_block_time, contract_address, "from", "to", value) AS copy_no
    FROM token_transfers
    WHERE contract_address = {sql.STABLE_CONTRACT}
      AND ("from" = {BSC_STAKING_ACCOUNT} OR "to" = {BSC_STAKING_ACCOUNT})
  ) WHERE copy_no = 1
),
flows AS (
  SELECT {sql.utc_date('evt_block_time')} AS day,
         sum(CASE WHEN "to" = {BSC_STAKING_ACCOUNT} THEN value ELSE 0 END)
       - sum(CASE WHEN "from" = {BSC_STAKING_ACCOUNT} THEN value ELSE 0 END) AS flow
  FROM ev GROUP BY 1 HAVING {sql.utc_date('min(evt_block_time)')} <= {_CLOCK_DAY}
),
days AS (
  SELECT CAST(t AS DATE) AS day FROM range(
    (SELECT min(d) FROM (SELECT min(day) AS d FROM rows UNION ALL SELECT min(day) FROM flows)),
    {_CLOCK_DAY} + 1, INTERVAL 1 DAY) r(t)
),
sol AS (
  SELECT d.day, (SELECT CAST(token_balance AS DOUBLE) FROM rows r WHERE r.day <= d.day AND token_balance IS NOT NULL
                 ORDER BY r.day DESC, r.block_time DESC, r.token_balance DESC LIMIT 1) AS s
  FROM days d
),
bsc AS (
  SELECT d.day, (SELECT CAST(sum(flow) AS DOUBLE) / 1e18 FROM flows f WHERE f.day <= d.day) AS b FROM days d
)
SELECT sol.day, sol.s AS solana_stable_balance, bsc.b AS bsc_stable_balance,
       coalesce(sol.s, 0) + coalesce(bsc.b, 0) AS total_stable_balance
FROM sol JOIN bsc USING (day)
"""


def _staking_ratio_sql() -> str:
    from ledgerlens.plans.supply import CARRIED_FORWARD_SUPPLY_SQL

    return f"""
WITH s AS ({CARRIED_FORWARD_SUPPLY_SQL}),
p AS ({CARRIED_FORWARD_STAKE_POOL_BALANCE_SQL})
SELECT s.day, coalesce(p.total_stable_balance, 0) AS staked, s.total_supply AS supply,
       CASE WHEN s.total_supply <> 0 THEN coalesce(p.total_stable_balance, 0) / s.total_supply END AS staking_ratio
FROM s LEFT JOIN p USING (day)
"""


STAKING_RATIO_SQL = _staking_ratio_sql()

STAKE_POOL_TURNOVER_SQL = f"""
WITH ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY evt_tx_hash, evt_index
                                 ORDER BY ingested_at, evt_block_time, contract_address, "from", "to", value) AS copy_no
    FROM token_transfers
    WHERE contract_address = {sql.STABLE_CONTRACT}
      AND ("from" = {BSC_STAKING_ACCOUNT} OR "to" = {BSC_STAKING_ACCOUNT})
  ) WHERE copy_no = 1 AND "from" <> "to"
),
daily AS (
  SELECT {sql.utc_date('evt_block_time')} AS day,
         coalesce(sum(value) FILTER (WHERE "to" = {BSC_STAKING_ACCOUNT}), 0) AS raw_in,
         coalesce(sum(value) FILTER (WHERE "from" = {BSC_STAKING_ACCOUNT}), 0) AS raw_out,
         count(*) FILTER (WHERE "to" = {BSC_STAKING_ACCOUNT}) AS deposit_count,
         count(*) FILTER (WHERE "from" = {BSC_STAKING_ACCOUNT}) AS withdrawal_count
  FROM ev GROUP BY 1
)
SELECT day, CAST(raw_in AS DOUBLE) / 1e18 AS deposits, CAST(raw_out AS DOUBLE) / 1e18 AS withdrawals,
       deposit_count, withdrawal_count, CAST(raw_in - raw_out AS DOUBLE) / 1e18 AS net_flow
FROM daily ORDER BY day DESC
"""
