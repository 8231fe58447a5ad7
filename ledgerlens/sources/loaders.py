"""Ingest jobs: raw files into clean tables partitioned by day.

Each loader reads with the declared schema, splits off invalid rows into a
quarantine table with a reason, keeps one row per record, and writes the
result partitioned by day.  Copies are chosen deterministically and the
write replaces whole day partitions (dynamic partition overwrite), so a
re-run, or a run after a stop part-way through, yields the same table.

Rows are range-partitioned on (day, record key) before the write: each task
then writes a contiguous run of days, partitions are balanced by sampling,
and a busy day is spread over several tasks instead of one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.functions.columns import utc_day
from ledgerlens.session import output_dir
from ledgerlens.sources.tables import read_table

# Raw amounts must stay below this to fit the decimal arithmetic downstream.
MAX_RAW_VALUE = Decimal(10) ** 34

TRANSFER_COLUMNS = ["day", "evt_block_time", "evt_block_number", "evt_tx_hash", "evt_index", "contract_address",
                    "from", "to", "value", "ingested_at"]
SNAPSHOT_COLUMNS = ["day", "block_time", "address", "token_mint_address", "token_balance"]
CALL_COLUMNS = ["day", "block_slot", "block_time", "tx_id", "outer_instruction_index", "inner_instruction_index",
                "executing_account", "tx_success", "data", "ingested_at"]


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    reason = F.lit(None).cast("string")
    for failed, name in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def _write(df: DataFrame, path: str, key: list[str]) -> None:
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (df.repartitionByRange(int(parts), "day", *key)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def _earliest_copy(df: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the earliest ``ingested_at``, ties broken by the other columns."""
    rest = [c for c in columns if c not in key and c != "ingested_at"]
    pick = F.min(F.struct("ingested_at", *rest)).alias("pick")
    return df.groupBy(*key).agg(pick).select(*key, "pick.*")


def clean_transfers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid events, one row per event; invalid rows with ``reason``)."""
    checks = [
        (F.coalesce(F.length("contract_address") != 20, F.lit(True)), "bad_contract_address"),
        (F.coalesce(F.length("from") != 20, F.lit(True)), "bad_from_address"),
        (F.coalesce(F.length("to") != 20, F.lit(True)), "bad_to_address"),
        (F.col("value").isNull(), "null_value"),
        (F.col("value") < 0, "negative_value"),
        (F.col("value") >= F.lit(MAX_RAW_VALUE), "value_too_large"),
    ]
    tagged = raw.withColumn("reason", _first_reason(checks))
    invalid = tagged.where(F.col("reason").isNotNull())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    events = _earliest_copy(valid, ["evt_tx_hash", "evt_index"], valid.columns)
    return events.withColumn("day", utc_day("evt_block_time")).select(*TRANSFER_COLUMNS), invalid


def load_token_transfers(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Ingest raw BSC transfers into a deduplicated table partitioned by day, quarantining invalid rows."""
    events, invalid = clean_transfers(read_table(spark, tables_dir, "token_transfers"))
    target = output_path or output_dir(spark, "token_transfers")
    invalid.write.mode("overwrite").parquet(f"{target}/quarantine")
    _write(events, f"{target}/table", ["evt_tx_hash", "evt_index"])
    return spark.read.parquet(f"{target}/table").select(*TRANSFER_COLUMNS)


def clean_snapshots(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct valid rows; invalid rows with ``reason``)."""
    day_end = F.timestamp_micros((F.unix_date("day").cast("long") + F.lit(1)) * F.lit(86_400_000_000))
    checks = [
        (F.col("block_time") > day_end, "block_time_after_day"),
        (F.coalesce(F.col("token_balance") < 0, F.lit(False)), "negative_balance"),
    ]
    rows = raw.select(*SNAPSHOT_COLUMNS).distinct().withColumn("reason", _first_reason(checks))
    return rows.where(F.col("reason").isNull()).drop("reason"), rows.where(F.col("reason").isNotNull())


def load_balance_snapshots(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Ingest raw Solana snapshots into a table partitioned by day, dropping exact repeats."""
    valid, invalid = clean_snapshots(read_table(spark, tables_dir, "balance_snapshots"))
    target = output_path or output_dir(spark, "balance_snapshots")
    invalid.write.mode("overwrite").parquet(f"{target}/quarantine")
    _write(valid, f"{target}/table", ["address", "token_mint_address"])
    return spark.read.parquet(f"{target}/table").select(*SNAPSHOT_COLUMNS)


def clean_calls(raw: DataFrame) -> DataFrame:
    key = ["tx_id", "outer_instruction_index", "inner_instruction_index"]
    calls = _earliest_copy(raw, key, raw.columns)
    return calls.withColumn("day", utc_day("block_time")).select(*CALL_COLUMNS)


def load_instruction_calls(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Ingest raw Solana instruction calls into a deduplicated table partitioned by day."""
    calls = clean_calls(read_table(spark, tables_dir, "instruction_calls"))
    target = output_path or output_dir(spark, "instruction_calls")
    _write(calls, f"{target}/table", ["tx_id"])
    return spark.read.parquet(f"{target}/table").select(*CALL_COLUMNS)


LOAD_TOKEN_TRANSFERS_SQL = """
SELECT CAST(timezone('UTC', evt_block_time) AS DATE) AS day, evt_block_time, evt_block_number, evt_tx_hash, evt_index,
       contract_address, "from", "to", value, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY evt_tx_hash, evt_index
                               ORDER BY ingested_at, evt_block_time, evt_block_number, contract_address, "from", "to", value) AS rn
  FROM token_transfers
  WHERE octet_length(contract_address) = 20 AND octet_length("from") = 20 AND octet_length("to") = 20
    AND value IS NOT NULL AND value >= 0 AND value < 10000000000000000000000000000000000::DECIMAL(38,0)
) WHERE rn = 1
"""

LOAD_BALANCE_SNAPSHOTS_SQL = """
SELECT DISTINCT day, block_time, address, token_mint_address, token_balance FROM balance_snapshots
WHERE block_time <= timezone('UTC', CAST(day + 1 AS TIMESTAMP)) AND coalesce(token_balance >= 0, true)
"""

LOAD_INSTRUCTION_CALLS_SQL = """
SELECT CAST(timezone('UTC', block_time) AS DATE) AS day, block_slot, block_time, tx_id, outer_instruction_index,
       inner_instruction_index, executing_account, tx_success, data, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY tx_id, outer_instruction_index, inner_instruction_index
                               ORDER BY ingested_at, block_slot, block_time, executing_account, tx_success, data) AS rn
  FROM instruction_calls
) WHERE rn = 1
"""
