"""A per-contract, per-address BSC balance table kept current from arriving transfers.

Each micro-batch of newly delivered transfers is deduplicated against every
event seen before, folded to one delta row per (contract, address) and stored
as that batch's delta; reading the table adds the deltas up.  Deduplication
is a streaming aggregation on the event key (checkpointed state): it keeps
the earliest copy by ``ingested_at`` (ties broken by block time and the other
columns, as in the batch reports) and the timestamps of the first and the
latest batch that delivered the key, so an event is counted in the batch that
first delivered it and never again.  A batch replayed after a restart
overwrites its own rows; the result equals a recomputation over the whole input whatever the batch sizes, stops and
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.functions.columns import hex_address
from ledgerlens.operators.ledger import EVENT_KEY
from ledgerlens.sources.loaders import MAX_RAW_VALUE
from ledgerlens.streaming.state import drain, read_batches, state_dir, stream_table, write_batch

KEYS = ["contract_address", "address"]
# order in which copies of one event compete: the earliest delivery wins
COPY_ORDER = ["ingested_at", "evt_block_time", "contract_address", "from", "to", "value"]
SCHEMA = "contract_address string, address string, balance decimal(38,0), events long, last_block_time timestamp"


def batch_deltas(events: DataFrame) -> DataFrame:
    """Per (contract, address) of a batch of unique events: net raw amount, event count, latest time."""
    ends = F.array_distinct(F.array("from", "to"))
    legs = events.select(
        "contract_address", "evt_block_time", F.explode(ends).alias("address"), "from", "to", "value")
    signed = (F.when(F.col("address") == F.col("to"), F.col("value")).otherwise(F.lit(0))
              - F.when(F.col("address") == F.col("from"), F.col("value")).otherwise(F.lit(0)))
    return legs.groupBy("contract_address", "address").agg(
        F.sum(signed).cast("decimal(38,0)").alias("balance"), F.count(F.lit(1)).alias("events"),
        F.max("evt_block_time").alias("last_block_time")).select(
        hex_address("contract_address").alias("contract_address"), hex_address("address").alias("address"),
        "balance", "events", "last_block_time")


def sum_deltas(rows: DataFrame) -> DataFrame:
    """Stored rows and batch deltas added up per (contract, address)."""
    return rows.groupBy(*KEYS).agg(
        F.sum("balance").cast("decimal(38,0)").alias("balance"), F.sum("events").alias("events"),
        F.max("last_block_time").alias("last_block_time"))


def maintain_balances(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Run the incremental merge of a transfer stream into the table under ``root``."""
    valid = source.where(F.col("value").isNotNull() & (F.col("value") < F.lit(MAX_RAW_VALUE)))
    # current_timestamp() is the micro-batch's timestamp, kept in the offset log so a replay sees the same value
    seen = valid.withColumn("batch_time", F.current_timestamp()).groupBy(*EVENT_KEY).agg(
        F.min(F.struct(*COPY_ORDER)).alias("copy"),
        F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("this_batch"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("first_batch") == F.col("this_batch")).select("copy.*")
        write_batch(batch_deltas(fresh), batch_id, f"{root}/table")

    drain(seen, apply, f"{root}/checkpoint")
    return sum_deltas(read_batches(spark, f"{root}/table", SCHEMA))


def incremental_bsc_balances(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep the per-contract, per-address balance table current from newly ingested transfers."""
    source = stream_table(spark, tables_dir, "token_transfers")
    return maintain_balances(spark, source, root or state_dir(spark, "incremental_bsc_balances", tables_dir))


INCREMENTAL_BSC_BALANCES_SQL = """
WITH ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY evt_tx_hash, evt_index
                              ORDER BY ingested_at, evt_block_time, contract_address, "from", "to", value) AS rn
    FROM token_transfers WHERE value IS NOT NULL AND value < 10000000000000000000000000000000000::DECIMAL(38,0)
  ) WHERE rn = 1
),
ends AS (
  SELECT contract_address, "to" AS address, value AS amount, evt_block_time FROM ev WHERE "to" <> "from"
  UNION ALL SELECT contract_address, "from", -value, evt_block_time FROM ev WHERE "to" <> "from"
  UNION ALL SELECT contract_address, "to", 0, evt_block_time FROM ev WHERE "to" = "from"
)
SELECT '0x' || hex(contract_address) AS contract_address, '0x' || hex(address) AS address,
       CAST(sum(amount) AS DECIMAL(38,0)) AS balance, count(*) AS events, max(evt_block_time) AS last_block_time
FROM ends GROUP BY 1, 2
"""
