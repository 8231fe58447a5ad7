"""Readers for the raw tables of one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``: ``<dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the raw tables of one folder, one attribute per table."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def transfers(self) -> DataFrame:
        return self.read("token_transfers")

    @property
    def snapshots(self) -> DataFrame:
        return self.read("balance_snapshots")

    @property
    def calls(self) -> DataFrame:
        return self.read("instruction_calls")

    @property
    def swaps(self) -> DataFrame:
        return self.read("swap_events")

    @property
    def positions(self) -> DataFrame:
        return self.read("position_events")

    @property
    def apr(self) -> DataFrame:
        return self.read("pool_apr_daily")

    @property
    def responses(self) -> DataFrame:
        return self.read("reward_responses")

    @property
    def trades(self) -> DataFrame:
        return self.read("dex_trades")

    @property
    def labels(self) -> DataFrame:
        return self.read("account_labels")

    @property
    def transactions(self) -> DataFrame:
        return self.read("bsc_transactions")

    @property
    def token_accounts(self) -> DataFrame:
        return self.read("token_accounts")

    @property
    def liquidity(self) -> DataFrame:
        return self.read("dex_liquidity")

    @cached_property
    def registry(self) -> DataFrame:
        return self.read("token_registry")
