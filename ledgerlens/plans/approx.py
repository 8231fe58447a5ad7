"""Daily active addresses, estimated with mergeable sketches, and addresses in a large share of transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.functions.columns import utc_day, utc_month
from ledgerlens.operators.ledger import ZERO_ADDRESS, contract_transfers, mint_snapshots, unique_events
from ledgerlens.sources import Tables
from ledgerlens.sources.registry import stable_token

# Share of a month's events an address must be involved in to be reported.
HEAVY_SHARE = 0.01
# Base-2 logarithm of a sketch's registers: a standard error of 0.4% in 32 KB at most.
SKETCH_BITS = 16


def _estimated_addresses(rows: DataFrame, name: str) -> DataFrame:
    sketch = F.hll_sketch_agg("address", SKETCH_BITS)
    return rows.groupBy("day").agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def active_addresses(events: DataFrame, snapshots: DataFrame, mint: str) -> DataFrame:
    """Per day: estimated distinct active addresses on BSC and Solana, and their sum.

    Each task folds its addresses into one HyperLogLog sketch per day, so only
    sketches are shuffled, however many addresses a day has.  A sketch keeps
    the hashes themselves while they are few, which makes quiet days exact.
    """
    bsc = events.select(utc_day("evt_block_time").alias("day"), F.explode(F.array("from", "to")).alias("address")).where(
        F.col("address") != F.lit(ZERO_ADDRESS))
    both = _estimated_addresses(bsc, "bsc_active").join(
        _estimated_addresses(mint_snapshots(snapshots, mint), "solana_active"), "day", "full").select(
        "day", F.coalesce("bsc_active", F.lit(0.0)).alias("bsc_active"),
        F.coalesce("solana_active", F.lit(0.0)).alias("solana_active"))
    return both.withColumn("total_active", F.col("bsc_active") + F.col("solana_active")).where(
        F.col("total_active") > 0)


def approx_daily_active_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stable-token addresses active per day across both chains."""
    t = Tables(spark, tables_dir)
    tok = stable_token(t.registry)
    events = unique_events(contract_transfers(t.transfers, tok.contract))
    return active_addresses(events, t.snapshots, tok.mint)


def heavy_counterparties(events: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Per month: addresses involved in at least ``share`` of the month's events.

    Counts are exact grouped counts (partial aggregation folds a hub address
    map-side); a self-transfer counts once for its address.
    """
    ends = events.select(utc_month("evt_block_time").alias("month"),
                         F.explode(F.array_distinct(F.array("from", "to"))).alias("address"))
    per = ends.groupBy("month", "address").agg(F.count(F.lit(1)).alias("events"))
    totals = events.groupBy(utc_month("evt_block_time").alias("month")).agg(F.count(F.lit(1)).alias("events_in_month"))
    return per.join(F.broadcast(totals), "month").where(
        F.col("events") >= F.lit(share) * F.col("events_in_month")).select(
        "month", F.concat(F.lit("0x"), F.hex("address")).alias("address"),
        F.col("events").cast("double").alias("est_events"), "events_in_month")


def approx_heavy_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses involved in at least one percent of a month's stable-token transfers."""
    t = Tables(spark, tables_dir)
    tok = stable_token(t.registry)
    return heavy_counterparties(unique_events(contract_transfers(t.transfers, tok.contract)))


# Exact targets of the approximate reports, for checking their error bounds.
EXACT_DAILY_ACTIVE_ADDRESSES_SQL = """
WITH ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY evt_tx_hash, evt_index
                                 ORDER BY ingested_at, evt_block_time, contract_address, "from", "to", value) AS rn
    FROM token_transfers
    WHERE contract_address = (SELECT unhex(substr(address, 3)) FROM token_registry
                              WHERE symbol = 'STBL' AND role = 'stable' AND chain = 'bsc')
  ) WHERE rn = 1
),
ends AS (
  SELECT CAST(timezone('UTC', evt_block_time) AS DATE) AS day, "from" AS a FROM ev
  UNION ALL SELECT CAST(timezone('UTC', evt_block_time) AS DATE), "to" FROM ev
),
bsc AS (SELECT day, count(DISTINCT a) AS n FROM ends WHERE a <> unhex('0000000000000000000000000000000000000000') GROUP BY day),
sol AS (
  SELECT day, count(DISTINCT address) AS n FROM balance_snapshots
  WHERE token_mint_address = (SELECT address FROM token_registry WHERE symbol = 'STBL' AND role = 'stable' AND chain = 'solana')
  GROUP BY day
)
SELECT coalesce(bsc.day, sol.day) AS day, CAST(coalesce(bsc.n, 0) AS DOUBLE) AS bsc_active,
       CAST(coalesce(sol.n, 0) AS DOUBLE) AS solana_active,
       CAST(coalesce(bsc.n, 0) + coalesce(sol.n, 0) AS DOUBLE) AS total_active
FROM bsc FULL OUTER JOIN sol ON bsc.day = sol.day
"""

APPROX_HEAVY_COUNTERPARTIES_SQL = """
WITH ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY evt_tx_hash, evt_index
                                 ORDER BY ingested_at, evt_block_time, contract_address, "from", "to", value) AS rn
    FROM token_transfers
    WHERE contract_address = (SELECT unhex(substr(address, 3)) FROM token_registry
                              WHERE symbol = 'STBL' AND role = 'stable' AND chain = 'bsc')
  ) WHERE rn = 1
),
m AS (SELECT *, CAST(date_trunc('month', CAST(timezone('UTC', evt_block_time) AS DATE)) AS DATE) AS month FROM ev),
ends AS (
  SELECT month, "from" AS a, evt_tx_hash, evt_index FROM m
  UNION SELECT month, "to" AS a, evt_tx_hash, evt_index FROM m
),
per AS (SELECT month, a, count(*) AS n FROM ends GROUP BY 1, 2),
tot AS (SELECT month, count(*) AS total FROM m GROUP BY 1)
SELECT per.month, '0x' || hex(a) AS address, CAST(n AS DOUBLE) AS est_events, total AS events_in_month
FROM per JOIN tot USING (month) WHERE n >= 0.01 * total
"""
