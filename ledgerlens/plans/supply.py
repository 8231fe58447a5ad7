"""Daily supply of the stable and the staked token on Solana and BSC.

Solana supply is the day's sum of each address's last snapshot.  BSC supply
is the day's sum of the positive running balances of the addresses that
moved tokens that day; idle addresses are not counted (a property of the
dashboard these reports reproduce; ``carried_forward_supply`` counts them).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerlens.operators.ledger import (
    ZERO_ADDRESS,
    bsc_daily_balances,
    latest_snapshots,
    mint_snapshots,
    positive_part,
)
from ledgerlens.plans import sql
from ledgerlens.sinks import read_if_stored
from ledgerlens.sources import Tables
from ledgerlens.sources.registry import Token, stable_token, staked_token

# Snapshot start dates of the two tokens in the dashboard.
STABLE_START = date(2024, 2, 1)
STAKED_START = date(2025, 6, 1)

SUPPLY_COLUMNS = ["day", "solana_supply", "bsc_supply", "total_supply"]


def solana_daily_supply(snapshots: DataFrame, mint: str, start: date) -> DataFrame:
    """Per day: sum of each address's last snapshot of the mint (NULLs skipped)."""
    latest = latest_snapshots(mint_snapshots(snapshots, mint, start), keys=("day", "address"))
    return latest.groupBy("day").agg(F.sum("token_balance").alias("solana_raw"))


def bsc_active_supply(transfers: DataFrame, contract: bytes) -> DataFrame:
    """Per day: sum of positive running balances of the addresses active that day (raw)."""
    balances = bsc_daily_balances(transfers, contract)
    return balances.groupBy("day").agg(F.sum(positive_part(F.col("balance"))).alias("bsc_raw"))


def daily_supply(snapshots: DataFrame, transfers: DataFrame, tok: Token, start: date,
                 bsc_decimals: int | None) -> DataFrame:
    """Daily supply per chain and in total, newest day first.

    ``bsc_decimals`` scales the BSC side; 0 or None leaves raw units.  Both
    daily series are keyed by day, so the full outer join that aligns them
    is between two tables of at most one row per calendar day.
    """
    sol = solana_daily_supply(snapshots, tok.mint, start)
    bsc = bsc_active_supply(transfers, tok.contract)
    scale = float(10 ** bsc_decimals) if bsc_decimals else 1.0
    solana_supply = F.coalesce(F.col("solana_raw").cast("double"), F.lit(0.0))
    bsc_supply = F.coalesce(F.col("bsc_raw").cast("double") / F.lit(scale), F.lit(0.0))
    return (
        sol.join(bsc, "day", "full")
        .select("day", solana_supply.alias("solana_supply"), bsc_supply.alias("bsc_supply"))
        .withColumn("total_supply", F.col("solana_supply") + F.col("bsc_supply"))
        .orderBy(F.desc("day"))
    )


def stable_daily_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily circulating supply of the stable token, BSC amounts in tokens."""
    t = Tables(spark, tables_dir)
    tok = stable_token(t.registry)
    return daily_supply(t.snapshots, t.transfers, tok, STABLE_START, tok.decimals)


def staked_daily_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily supply of the staked token; BSC amounts stay in raw units as the dashboard shows them."""
    t = Tables(spark, tables_dir)
    tok = staked_token(t.registry)
    return daily_supply(t.snapshots, t.transfers, tok, STAKED_START, None)


def _daily_supply_sql(mint_sql: str, contract_sql: str, start: str, divisor: str) -> str:
    return f"""
WITH sol AS (
  SELECT day, sum(token_balance) AS s FROM ({sql.latest_snapshot_rows(mint_sql, start)}) GROUP BY day
),
ev AS ({sql.contract_events(contract_sql)}),
legs AS ({sql.legs('ev')}),
chg AS (
  SELECT {sql.utc_date('evt_block_time')} AS day, address, sum(amount) AS c FROM legs GROUP BY 1, 2
),
bal AS (
  SELECT day, address, sum(c) OVER (PARTITION BY address ORDER BY day) AS b FROM chg
),
bsc AS (
  SELECT day, sum(CASE WHEN b > 0 THEN b END) AS s FROM bal GROUP BY day
)
SELECT coalesce(sol.day, bsc.day) AS day,
       coalesce(CAST(sol.s AS DOUBLE), 0) AS solana_supply,
       coalesce(CAST(bsc.s AS DOUBLE) / {divisor}, 0) AS bsc_supply,
       coalesce(CAST(sol.s AS DOUBLE), 0) + coalesce(CAST(bsc.s AS DOUBLE) / {divisor}, 0) AS total_supply
FROM sol FULL OUTER JOIN bsc ON sol.day = bsc.day
ORDER BY day DESC
"""


STABLE_DAILY_SUPPLY_SQL = _daily_supply_sql(sql.STABLE_MINT, sql.STABLE_CONTRACT, "2024-02-01", "1e18")
STAKED_DAILY_SUPPLY_SQL = _daily_supply_sql(sql.STAKED_MINT, sql.STAKED_CONTRACT, "2025-06-01", "1")


def carried_supply(snapshots: DataFrame, transfers: DataFrame, tok: Token, start: date, end: date) -> DataFrame:
    """Per date from ``start`` through ``end``: supply counting idle holders at their last balance.

    Each address contributes the change of its (positive, on BSC) balance on
    the days it changes; those changes are summed per day and accumulated over
    a dense date series (one row per date, bounded by the range).  BSC changes
    before ``start`` are moved to ``start`` so earlier history is included.
    """
    from ledgerlens.operators.series import date_range

    sol_rows = mint_snapshots(snapshots, tok.mint, start, end).where(F.col("token_balance").isNotNull())
    sol_daily = latest_snapshots(sol_rows, keys=("day", "address"))
    w = Window.partitionBy("address").orderBy("day")
    sol_delta = sol_daily.select("day", (F.col("token_balance") - F.coalesce(
        F.lag("token_balance").over(w), F.lit(0))).alias("d")).groupBy("day").agg(F.sum("d").alias("sol_d"))
    bsc = bsc_daily_balances(transfers, tok.contract).where(F.col("day") <= F.lit(end))
    pos = F.greatest(F.col("balance"), F.lit(0))
    bsc_delta = bsc.select(F.greatest(F.col("day"), F.lit(start)).alias("day"),
                           (pos - F.coalesce(F.lag(pos).over(
                               Window.partitionBy("contract_address", "address").orderBy("day")), F.lit(0))).alias("d")
                           ).groupBy("day").agg(F.sum("d").alias("bsc_d"))
    days = date_range(snapshots.sparkSession, start, end)
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    scale = float(10 ** (tok.decimals or 0))
    solana_supply = F.sum(F.coalesce("sol_d", F.lit(0))).over(running).cast("double")
    bsc_supply = F.sum(F.coalesce("bsc_d", F.lit(0))).over(running).cast("double") / F.lit(scale)
    return (
        days.join(F.broadcast(sol_delta), "day", "left").join(F.broadcast(bsc_delta), "day", "left")
        .select("day", solana_supply.alias("solana_supply"), bsc_supply.alias("bsc_supply"))
        .withColumn("total_supply", F.col("solana_supply") + F.col("bsc_supply"))
    )


def carried_forward_supply(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily stable supply counting every holder's last known balance, also on idle days."""
    from ledgerlens.functions.clock import as_utc
    from ledgerlens.plans.holders import ledger_clock

    t = Tables(spark, tables_dir)
    tok = stable_token(t.registry)
    end = as_utc(as_of or ledger_clock(t.transfers, tok)).date()
    return carried_supply(t.snapshots, t.transfers, tok, STABLE_START, end)


def history_path(spark: SparkSession, tables_dir: str, name: str = "daily_supply_history") -> str:
    """Default location of a stored history of one input folder."""
    import hashlib

    from ledgerlens.session import checkpoint_dir

    base = spark.conf.get("ledgerlens.output.dir", None) or checkpoint_dir(spark).rstrip("/") + "/ledgerlens-output"
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{name}-{digest}"


def merge_by_day(spark: SparkSession, report: DataFrame, path: str, day: str = "day", complete: bool = True) -> DataFrame:
    """Merge a day-keyed report into the Parquet table at ``path``.

    The report's days are inserted or replaced.  Stored days that it lacks go
    if the report is ``complete``, and stay otherwise.  A re-run with the same
    values writes nothing.  The table has one row per calendar day, so a
    change rewrites it whole.
    """
    existing = read_if_stored(spark, path)
    merged = report
    if existing is not None:
        before = existing.select(*report.columns)
        if not complete:
            merged = report.unionByName(before.join(report.select(day), day, "left_anti"))
        merged = merged.checkpoint()  # read the stored table before it is replaced
        if merged.exceptAll(before).isEmpty() and before.exceptAll(merged).isEmpty():
            return before
    merged.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return spark.read.parquet(path).select(*report.columns)


def upsert_daily_supply_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merge this run's daily stable supply into the stored history keyed by day."""
    from ledgerlens.session import checkpoint_dir

    checkpoint_dir(spark)
    report = stable_daily_supply(spark, tables_dir)
    return merge_by_day(spark, report, path or history_path(spark, tables_dir))


CARRIED_FORWARD_SUPPLY_SQL = f"""
WITH clock AS (SELECT {sql.utc_date('max(evt_block_time)')} AS d FROM token_transfers WHERE contract_address = {sql.STABLE_CONTRACT}),
days AS (SELECT CAST(t AS DATE) AS day FROM range(DATE '2024-02-01', (SELECT d FROM clock) + 1, INTERVAL 1 DAY) r(t)),
sol AS (
  SELECT day, address, token_balance FROM (
    SELECT *, row_number() OVER (PARTITION BY day, address ORDER BY block_time DESC, token_balance DESC) AS rn
    FROM balance_snapshots WHERE token_mint_address = {sql.STABLE_MINT} AND token_balance IS NOT NULL
      AND day >= DATE '2024-02-01'
  ) WHERE rn = 1
),
sol_supply AS (
  SELECT days.day, sum(s.token_balance) AS s FROM days JOIN (
    SELECT d.day AS at, x.address, x.token_balance,
           row_number() OVER (PARTITION BY d.day, x.address ORDER BY x.day DESC) AS rn
    FROM days d JOIN sol x ON x.day <= d.day
  ) s ON s.at = days.day AND s.rn = 1 GROUP BY days.day
),
ev AS ({sql.contract_events(sql.STABLE_CONTRACT)}),
legs AS ({sql.legs('ev')}),
net AS (
  SELECT d.day, l.address, sum(l.amount) AS n FROM days d JOIN legs l ON {sql.utc_date('l.evt_block_time')} <= d.day
  GROUP BY 1, 2
),
bsc_supply AS (SELECT day, sum(CASE WHEN n > 0 THEN n ELSE 0 END) AS s FROM net GROUP BY day)
SELECT days.day, coalesce(CAST(sol_supply.s AS DOUBLE), 0) AS solana_supply,
       coalesce(CAST(bsc_supply.s AS DOUBLE) / 1e18, 0) AS bsc_supply,
       coalesce(CAST(sol_supply.s AS DOUBLE), 0) + coalesce(CAST(bsc_supply.s AS DOUBLE) / 1e18, 0) AS total_supply
FROM days LEFT JOIN sol_supply USING (day) LEFT JOIN bsc_supply USING (day)
"""

UPSERT_DAILY_SUPPLY_HISTORY_SQL = STABLE_DAILY_SUPPLY_SQL


def supply_reconciliation(transfers: DataFrame, contract: bytes, start: date, end: date) -> DataFrame:
    """Per date from ``start`` through ``end``: tokens issued on BSC against tokens held, in raw units.

    Each address adds the changes of its holding and of its overdraft on the
    days it is active; they are summed per day and accumulated over the dates.
    """
    from ledgerlens.operators.series import date_range

    active = bsc_daily_balances(transfers, contract).where(F.col("day") <= F.lit(end))
    earlier = F.coalesce(F.lag("balance").over(Window.partitionBy("address").orderBy("day")), F.lit(0))
    zero = F.col("address") == F.lit(ZERO_ADDRESS)
    amount = "decimal(38,0)"

    def change(part) -> Column:
        return part(F.col("balance")) - part(earlier)

    daily = active.select(
        F.greatest("day", F.lit(start)).alias("day"),
        change(lambda b: F.greatest(b, F.lit(0))).alias("held"),
        F.when(~zero, change(lambda b: F.greatest(-b, F.lit(0)))).otherwise(0).alias("over"),
        F.when(zero, change(lambda b: -b)).otherwise(0).alias("made"),
    ).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("held", "over", "made")])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per date
    held, over, made = (F.sum(F.coalesce(c, F.lit(0))).over(running).cast(amount) for c in ("held", "over", "made"))
    totals = date_range(transfers.sparkSession, start, end).join(daily, "day", "left").select(
        "day", made.alias("issued"), held.alias("holder_sum"), over.alias("overdrawn"))
    diff = (F.col("holder_sum") - F.col("issued")).cast(amount)
    return totals.withColumn("diff", diff).withColumn("disagrees", F.col("diff") != 0)


def cross_chain_supply_reconciliation(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Check the daily stable supply held on BSC against what mints and burns say was issued.

    Solana has no mint or burn records, so its side can't be checked.
    """
    from ledgerlens.functions.clock import as_utc
    from ledgerlens.plans.holders import ledger_clock

    t = Tables(spark, tables_dir)
    tok = stable_token(t.registry)
    end = as_utc(as_of or ledger_clock(t.transfers, tok)).date()
    return supply_reconciliation(t.transfers, tok.contract, STABLE_START, end)


CROSS_CHAIN_SUPPLY_RECONCILIATION_SQL = f"""
WITH ev AS ({sql.contract_events(sql.STABLE_CONTRACT)}),
moves AS (SELECT address, amount, {sql.utc_date('evt_block_time')} AS moved FROM ({sql.legs('ev')})),
days AS (
  SELECT CAST(t AS DATE) AS day FROM range(DATE '2024-02-01', (
    SELECT {sql.utc_date('max(evt_block_time)')} FROM token_transfers WHERE contract_address = {sql.STABLE_CONTRACT}
  ) + 1, INTERVAL 1 DAY) r(t)
),
net AS (SELECT day, address, sum(amount) AS n FROM days JOIN moves ON moved <= day GROUP BY 1, 2),
sums AS (
  SELECT day, -sum(n) FILTER (address = unhex(repeat('00', 20))) AS issued, sum(n) FILTER (n > 0) AS holder_sum,
         -sum(n) FILTER (n < 0 AND address <> unhex(repeat('00', 20))) AS overdrawn
  FROM net GROUP BY day
)
SELECT day, CAST(coalesce(issued, 0) AS DECIMAL(38,0)) AS issued, CAST(coalesce(holder_sum, 0) AS DECIMAL(38,0)) AS holder_sum,
       CAST(coalesce(overdrawn, 0) AS DECIMAL(38,0)) AS overdrawn,
       CAST(coalesce(holder_sum, 0) - coalesce(issued, 0) AS DECIMAL(38,0)) AS diff,
       coalesce(holder_sum, 0) <> coalesce(issued, 0) AS disagrees
FROM days LEFT JOIN sums USING (day)
"""
