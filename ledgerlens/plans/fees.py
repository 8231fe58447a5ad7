"""Liquidity-pool fee reports.

The daily breakdown joins four daily series keyed by day - deposit and
withdrawal fees, swap fees, position fees and the stored APR table.  Each
series holds at most one row per calendar day, so broadcasting them is
bounded by the date range, not by the event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.functions.base58 import with_base58
from ledgerlens.functions.columns import utc_day, utc_month
from ledgerlens.operators.pool import (
    CALL_KEY,
    DEPOSIT_LENGTH,
    DEPOSIT_TAG,
    WITHDRAW_LENGTH,
    WITHDRAW_TAG,
    pool_liquidity_events,
    program_calls,
)
from ledgerlens.plans import sql
from ledgerlens.session import output_dir
from ledgerlens.sinks import stored
from ledgerlens.sources import Tables, pool_program


def daily_pool_fees(events: DataFrame) -> DataFrame:
    """Daily sum of deposit and withdrawal fees: ``pool_fees``."""
    return events.groupBy(utc_day("block_time").alias("day")).agg(F.sum("pool_fee_usd").alias("pool_fees"))


def swap_fee(price="price") -> F.Column:
    """USD fee of one swap: price x (amount out - amount out after fee) / 10^decimals."""
    return (F.col(price) * (F.col("amount_out") - F.col("amount_out_post_fee"))
            / F.pow(F.lit(10.0), F.col("decimals")))


def daily_swap_fees(swaps: DataFrame) -> DataFrame:
    """Daily sum of swap fees over every swap row: ``swap_fees``."""
    return swaps.groupBy(utc_day("block_time").alias("day")).agg(F.sum(swap_fee()).alias("swap_fees"))


def daily_position_fees(positions: DataFrame) -> DataFrame:
    """Daily sums of open/close and liquidation fees: ``oc_fees, liq_fees``."""
    return positions.groupBy(utc_day("block_time").alias("day")).agg(
        F.sum("fee_usd").alias("oc_fees"), F.sum("liq_fee_usd").alias("liq_fees")
    )


def stored_apr(apr: DataFrame) -> DataFrame:
    """The stored APR table with one row per date (repeated dates are copies)."""
    return apr.dropDuplicates(["date"])


def fee_breakdown(calls: DataFrame, swaps: DataFrame, positions: DataFrame, apr: DataFrame, program: str) -> DataFrame:
    """Per day with a position event: the four fee components, their total and the stored total.

    Position fees are aggregated before the joins, so each join is between
    day-keyed tables; components stay NULL where absent and only the total
    treats NULL as 0.
    """
    pool = daily_pool_fees(pool_liquidity_events(calls, program))
    swap = daily_swap_fees(swaps)
    stored = stored_apr(apr).select(F.col("date").alias("day"), F.col("total_fees").alias("apr_total_fees"))
    total = sum(F.coalesce(c, F.lit(0.0)) for c in ("pool_fees", "swap_fees", "oc_fees", "liq_fees"))
    return (
        daily_position_fees(positions)
        .join(F.broadcast(pool), "day", "left")
        .join(F.broadcast(swap), "day", "left")
        .join(F.broadcast(stored), "day", "left")
        .select("day", "pool_fees", "swap_fees", "oc_fees", "liq_fees", total.alias("total_fees"), "apr_total_fees")
        .orderBy(F.desc("day"))
    )


def daily_fee_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pool, swap, open/close and liquidation fees beside the stored APR table's total."""
    t = Tables(spark, tables_dir)
    return fee_breakdown(t.calls, t.swaps, t.positions, t.apr, pool_program(t.registry))


DAILY_FEE_BREAKDOWN_SQL = f"""
WITH ev AS ({sql.pool_events()}),
pools AS (
  SELECT {sql.utc_date('block_time')} AS day,
         sum(CASE WHEN position_change = 'deposit'
                  THEN CAST(CAST(pre_usd_raw AS HUGEINT) - post_usd_raw AS DOUBLE) / 1e6
                  ELSE pre_usd_raw / 1e6 - (pre_usd_raw / 1e6) / NULLIF(CAST(amount_pre AS DOUBLE), 0) * amount_post
             END) AS pool_fees
  FROM ev GROUP BY 1
),
swaps AS (
  SELECT {sql.utc_date('block_time')} AS day,
         sum(price * (amount_out - amount_out_post_fee) / power(10, decimals)) AS swap_fees
  FROM swap_events GROUP BY 1
),
pos AS (
  SELECT {sql.utc_date('block_time')} AS day, sum(fee_usd) AS oc_fees, sum(liq_fee_usd) AS liq_fees
  FROM position_events GROUP BY 1
),
apr AS (SELECT DISTINCT date, total_fees FROM pool_apr_daily)
SELECT pos.day, pools.pool_fees, swaps.swap_fees, pos.oc_fees, pos.liq_fees,
       coalesce(pools.pool_fees, 0) + coalesce(swaps.swap_fees, 0) + coalesce(pos.oc_fees, 0)
         + coalesce(pos.liq_fees, 0) AS total_fees,
       apr.total_fees AS apr_total_fees
FROM pos LEFT JOIN pools ON pos.day = pools.day LEFT JOIN swaps ON pos.day = swaps.day
LEFT JOIN apr ON pos.day = apr.date
ORDER BY day DESC
"""


# ---- decoded liquidity events and the reports built on them ----

EVENT_COLUMNS = ["position_change", "custody_key", "amount_pre", "amount_post", "pre_usd", "post_usd", "fee_usd",
                 "block_slot", "block_time", "tx_id", "outer_instruction_index", "inner_instruction_index"]


def decoded_events(calls: DataFrame, program: str) -> DataFrame:
    """Decoded liquidity events with the custody key as base58 text."""
    events = pool_liquidity_events(calls, program)
    return with_base58(events, "custody_bytes", "custody_key").select(*EVENT_COLUMNS)


def short_payloads(calls: DataFrame, program: str, successful_only: bool = True) -> DataFrame:
    """Pool calls whose payload is shorter than its layout needs, with the reason."""
    tag = F.when(F.length("data") >= 16, F.lower(F.hex(F.substring("data", 9, 8))))
    kind = F.when(tag == DEPOSIT_TAG, F.lit("deposit")).when(tag == WITHDRAW_TAG, F.lit("withdraw"))
    length = F.length("data")
    reason = (
        F.when(length < 16, F.lit("no_discriminator"))
        .when((kind == "deposit") & (length < DEPOSIT_LENGTH), F.lit("truncated"))
        .when((kind == "withdraw") & (length < WITHDRAW_LENGTH), F.lit("truncated"))
    )
    short = program_calls(calls, program, successful_only).where(reason.isNotNull())
    return short.select(*CALL_KEY, "block_time", kind.alias("kind"), length.cast("int").alias("payload_length"),
                        reason.alias("reason")).distinct()


def decode_pool_events(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Decode successful pool deposits and withdrawals into a stored events table.

    Calls whose payload is shorter than its layout are also stored, in a
    quarantine table beside it (``<output>/quarantine``).
    """
    t = Tables(spark, tables_dir)
    program = pool_program(t.registry)
    target = output_path or output_dir(spark, "pool_events")
    stored(spark, short_payloads(t.calls, program), "pool_events_quarantine", f"{target}/quarantine")
    return stored(spark, decoded_events(t.calls, program), "pool_events", f"{target}/events")


def malformed_pool_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pool-program calls, successful or not, whose payload cannot be fully decoded."""
    t = Tables(spark, tables_dir)
    return short_payloads(t.calls, pool_program(t.registry), successful_only=False)


def fees_by_custody(events: DataFrame) -> DataFrame:
    """Daily totals per custody account; only the few result rows get the account's base58 text."""
    totals = events.groupBy(utc_day("block_time").alias("day"), "custody_bytes", "position_change").agg(
        F.count(F.lit(1)).alias("events"), F.sum("pre_usd").alias("usd_volume"), F.sum("fee_usd").alias("fee_usd"))
    return with_base58(totals, "custody_bytes", "custody_key").select(
        "day", "custody_key", "position_change", "events", "usd_volume", "fee_usd")


def pool_fees_by_custody(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deposit and withdrawal counts, USD volume and fees per custody account."""
    t = Tables(spark, tables_dir)
    return fees_by_custody(pool_liquidity_events(t.calls, pool_program(t.registry)))


def liquidity_flows(events: DataFrame) -> DataFrame:
    dep = F.col("position_change") == "deposit"
    daily = events.groupBy(utc_day("block_time").alias("day")).agg(
        F.count(F.when(dep, 1)).alias("deposits"),
        F.count(F.when(~dep, 1)).alias("withdrawals"),
        F.coalesce(F.sum(F.when(dep, F.col("pre_usd"))), F.lit(0.0)).alias("deposit_usd"),
        F.coalesce(F.sum(F.when(~dep, F.col("pre_usd"))), F.lit(0.0)).alias("withdraw_usd"),
    ).withColumn("net_usd", F.col("deposit_usd") - F.col("withdraw_usd"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_net_usd", F.sum("net_usd").over(running))


def daily_liquidity_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily USD added to and removed from the pool, net flow and its running total."""
    t = Tables(spark, tables_dir)
    return liquidity_flows(pool_liquidity_events(t.calls, pool_program(t.registry)))


def swap_fees_by_pair(swaps: DataFrame) -> DataFrame:
    volume = F.col("price") * F.col("amount_out") / F.pow(F.lit(10.0), F.col("decimals"))
    return swaps.groupBy(utc_day("block_time").alias("day"), "custody_in", "custody_out").agg(
        F.count(F.lit(1)).alias("swaps"), F.sum(volume).alias("volume_usd"), F.sum(swap_fee()).alias("fee_usd"))


def daily_swap_fees_by_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily swap count, USD volume and fees per pair of custody accounts."""
    return swap_fees_by_pair(Tables(spark, tables_dir).swaps)


def position_summary(positions: DataFrame) -> DataFrame:
    return positions.groupBy(utc_day("block_time").alias("day"), "event_kind", "side").agg(
        F.count(F.lit(1)).alias("events"), F.sum("size_usd").alias("size_usd"), F.sum("fee_usd").alias("fee_usd"),
        F.sum("liq_fee_usd").alias("liq_fee_usd"))


def position_fee_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trading-position activity and fees by event kind and side."""
    return position_summary(Tables(spark, tables_dir).positions)


def liquidations(positions: DataFrame) -> DataFrame:
    return positions.where(F.col("event_kind") == "liquidate").groupBy(utc_day("block_time").alias("day")).agg(
        F.count(F.lit(1)).alias("liquidations"), F.sum("size_usd").alias("size_usd"),
        F.sum("liq_fee_usd").alias("liq_fee_usd"), F.countDistinct("owner").alias("owners"))


def daily_liquidations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count, size and fees of liquidations and the number of owners liquidated."""
    return liquidations(Tables(spark, tables_dir).positions)


def top_fee_payers(positions: DataFrame, n: int = 20) -> DataFrame:
    fees = F.coalesce("fee_usd", F.lit(0.0)) + F.coalesce("liq_fee_usd", F.lit(0.0))
    per = positions.groupBy(utc_month("block_time").alias("month"), "owner").agg(
        F.count(F.lit(1)).alias("events"), F.sum(fees).alias("fees_usd"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("fees_usd"), "owner"))
    return per.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "month", F.col("rank").cast("int").alias("rank"), "owner", "events", "fees_usd")


def top_fee_paying_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty owners paying the most position fees in each month."""
    return top_fee_payers(Tables(spark, tables_dir).positions)


def reconcile(breakdown: DataFrame, tolerance: float = 0.01) -> DataFrame:
    rows = breakdown.where(F.col("apr_total_fees").isNotNull())
    diff = F.col("total_fees") - F.col("apr_total_fees")
    rel = F.when(F.col("apr_total_fees") != 0, diff / F.col("apr_total_fees"))
    mismatch = F.when(rel.isNotNull(), F.abs(rel) > F.lit(tolerance)).otherwise(diff != 0)
    return rows.select("day", "total_fees", "apr_total_fees", diff.alias("diff"), rel.alias("rel_diff"),
                       mismatch.alias("mismatch"))


def fee_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computed daily fee totals against the stored APR table's, flagging >1% disagreements."""
    return reconcile(daily_fee_breakdown(spark, tables_dir))


MALFORMED_POOL_CALLS_SQL = f"""
WITH c AS (
  SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, block_time, data
  FROM instruction_calls WHERE executing_account = {sql.POOL_PROGRAM}
),
k AS (SELECT *, CASE {sql.tag()} WHEN '1bb299ba2fc48c2d' THEN 'deposit' WHEN '8dc7b67b9f5ed766' THEN 'withdraw' END AS kind,
             CAST(octet_length(data) AS INTEGER) AS payload_length FROM c)
SELECT tx_id, outer_instruction_index, inner_instruction_index, block_time, kind, payload_length,
       CASE WHEN payload_length < 16 THEN 'no_discriminator' ELSE 'truncated' END AS reason
FROM k WHERE payload_length < 16 OR (kind = 'deposit' AND payload_length < 136)
   OR (kind = 'withdraw' AND payload_length < 120)
"""

DAILY_LIQUIDITY_FLOWS_SQL = f"""
WITH ev AS ({sql.pool_events()}),
d AS (
  SELECT {sql.utc_date('block_time')} AS day, count(*) FILTER (WHERE position_change = 'deposit') AS deposits,
         count(*) FILTER (WHERE position_change = 'withdraw') AS withdrawals,
         coalesce(sum(pre_usd_raw / 1e6) FILTER (WHERE position_change = 'deposit'), 0) AS deposit_usd,
         coalesce(sum(pre_usd_raw / 1e6) FILTER (WHERE position_change = 'withdraw'), 0) AS withdraw_usd
  FROM ev GROUP BY 1
)
SELECT *, deposit_usd - withdraw_usd AS net_usd, sum(deposit_usd - withdraw_usd) OVER (ORDER BY day) AS cumulative_net_usd
FROM d
"""

DAILY_SWAP_FEES_BY_PAIR_SQL = """
SELECT CAST(timezone('UTC', block_time) AS DATE) AS day, custody_in, custody_out, count(*) AS swaps,
       sum(price * amount_out / power(10, decimals)) AS volume_usd,
       sum(price * (amount_out - amount_out_post_fee) / power(10, decimals)) AS fee_usd
FROM swap_events GROUP BY 1, 2, 3
"""

POSITION_FEE_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', block_time) AS DATE) AS day, event_kind, side, count(*) AS events, sum(size_usd) AS size_usd,
       sum(fee_usd) AS fee_usd, sum(liq_fee_usd) AS liq_fee_usd
FROM position_events GROUP BY 1, 2, 3
"""

DAILY_LIQUIDATIONS_SQL = """
SELECT CAST(timezone('UTC', block_time) AS DATE) AS day, count(*) AS liquidations, sum(size_usd) AS size_usd,
       sum(liq_fee_usd) AS liq_fee_usd, count(DISTINCT owner) AS owners
FROM position_events WHERE event_kind = 'liquidate' GROUP BY 1
"""

TOP_FEE_PAYING_OWNERS_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', block_time) AS DATE)) AS DATE) AS month, owner, count(*) AS events,
         sum(coalesce(fee_usd, 0) + coalesce(liq_fee_usd, 0)) AS fees_usd
  FROM position_events GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY fees_usd DESC, owner COLLATE "binary") AS rank FROM p)
SELECT month, CAST(rank AS INTEGER) AS rank, owner, events, fees_usd FROM r WHERE rank <= 20
"""

FEE_RECONCILIATION_SQL = f"""
WITH b AS ({DAILY_FEE_BREAKDOWN_SQL.replace('ORDER BY day DESC', '')})
SELECT day, total_fees, apr_total_fees, total_fees - apr_total_fees AS diff,
       CASE WHEN apr_total_fees <> 0 THEN (total_fees - apr_total_fees) / apr_total_fees END AS rel_diff,
       CASE WHEN apr_total_fees <> 0 THEN abs((total_fees - apr_total_fees) / apr_total_fees) > 0.01
            ELSE total_fees - apr_total_fees <> 0 END AS mismatch
FROM b WHERE apr_total_fees IS NOT NULL
"""
