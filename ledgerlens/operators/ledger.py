"""Ledger operators: events, signed legs, daily changes and running balances.

Plan shape for the BSC side of every ledger report:

1. scan transfers of one contract (the contract filter is pushed to Parquet);
2. keep each event ``(evt_tx_hash, evt_index)`` once - a shuffle on the event
   key, whose values are hashes and so spread evenly;
3. turn each event into two signed legs with one ``inline`` (a single scan);
4. sum legs per (contract, address, day) - partial aggregation before the
   shuffle folds even the busiest address to one row per day per task;
5. a running sum per address over its active days.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.functions.columns import hex_address, utc_day

EVENT_KEY = ["evt_tx_hash", "evt_index"]
ZERO_ADDRESS = bytes(20)


def contract_transfers(transfers: DataFrame, contracts: bytes | Iterable[bytes]) -> DataFrame:
    """Transfers of one or more contracts, matched as raw bytes."""
    if isinstance(contracts, (bytes, bytearray)):
        return transfers.where(F.col("contract_address") == F.lit(bytes(contracts)))
    wanted = [bytes(c) for c in contracts]
    condition = None
    for c in wanted:
        term = F.col("contract_address") == F.lit(c)
        condition = term if condition is None else condition | term
    return transfers.where(condition if condition is not None else F.lit(False))


MOVEMENT = ["evt_block_time", "contract_address", "from", "to", "value"]


def unique_events(transfers: DataFrame, columns: Iterable[str] = MOVEMENT,
                  first: Iterable[str] = ("ingested_at", "evt_block_time")) -> DataFrame:
    """Each transfer event ``(evt_tx_hash, evt_index)`` once.

    Of several deliveries the lowest by the columns ``first`` wins, by default
    the earliest ingested copy; ties go to the remaining columns, so the choice
    is deterministic even when copies disagree.  The aggregate shuffles on the
    event key, whose values are hashes and so spread evenly over tasks.
    """
    order = [*first, *(c for c in columns if c not in (*EVENT_KEY, *first))]
    best = F.min(F.struct(*order)).alias("copy")
    return transfers.groupBy(*EVENT_KEY).agg(best).select(*EVENT_KEY, *[F.col(f"copy.{c}").alias(c) for c in order])


def earliest_events(transfers: DataFrame) -> DataFrame:
    """Each transfer event once, as its copy of the earliest block time says."""
    return unique_events(transfers, first=("evt_block_time", "ingested_at"))


def transfer_legs(events: DataFrame, keep: Iterable[str] = ("contract_address", "evt_block_time")) -> DataFrame:
    """Two signed legs per event: ``+value`` to ``to`` and ``-value`` from ``from``.

    Output: the ``keep`` columns, ``address`` (binary) and ``amount`` (raw).
    """
    keep = list(keep)
    legs = F.array(
        F.struct(F.col("to").alias("address"), F.col("value").alias("amount")),
        F.struct(F.col("from").alias("address"), F.negative(F.col("value")).alias("amount")),
    )
    return events.select(*keep, F.inline(legs))


def daily_net_change(legs: DataFrame, by: Iterable[str] = ("contract_address",)) -> DataFrame:
    """Net signed raw amount per (``by``, address, UTC day): ``daily_change``."""
    keys = [*by, "address", "day"]
    return (
        legs.withColumn("day", utc_day("evt_block_time"))
        .groupBy(*keys)
        .agg(F.sum("amount").alias("daily_change"))
    )


def running_balance(changes: DataFrame, by: Iterable[str] = ("contract_address",)) -> DataFrame:
    """Cumulative ``daily_change`` per address over its active days: ``balance``."""
    w = Window.partitionBy(*by, "address").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return changes.withColumn("balance", F.sum("daily_change").over(w))


def bsc_daily_balances(transfers: DataFrame, contracts: bytes | Iterable[bytes]) -> DataFrame:
    """Per (contract, address, active day): ``daily_change`` and running ``balance``."""
    legs = transfer_legs(unique_events(contract_transfers(transfers, contracts)))
    return running_balance(daily_net_change(legs))


def net_balances(transfers: DataFrame, contracts: bytes | Iterable[bytes], until: datetime | None = None,
                 inclusive: bool = True) -> DataFrame:
    """Net raw ``balance`` per (contract, address) over events up to ``until``."""
    events = contract_transfers(transfers, contracts)
    if until is not None:
        bound = F.lit(until)
        events = events.where(F.col("evt_block_time") <= bound if inclusive else F.col("evt_block_time") < bound)
    legs = transfer_legs(unique_events(events))
    return legs.groupBy("contract_address", "address").agg(F.sum("amount").alias("balance"))


def latest_snapshots(snapshots: DataFrame, keys: Iterable[str] = ("day", "address", "token_mint_address")) -> DataFrame:
    """One snapshot per key: the greatest ``block_time``, ties to the larger balance.

    A NULL balance ranks below any number.  Implemented as an aggregate of a
    struct, which pre-aggregates before the shuffle, instead of a sort-based
    ``row_number`` window.
    """
    keys = list(keys)
    best = F.max(F.struct("block_time", "token_balance")).alias("best")
    return snapshots.groupBy(*keys).agg(best).select(*keys, "best.block_time", "best.token_balance")


def mint_snapshots(snapshots: DataFrame, mint: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Snapshots of one mint with ``start <= day <= end`` (bounds optional)."""
    out = snapshots.where(F.col("token_mint_address") == F.lit(mint))
    if start is not None:
        out = out.where(F.col("day") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("day") <= F.lit(end))
    return out


def label_bsc(df: DataFrame, column: str = "address", alias: str | None = None) -> DataFrame:
    """Replace a binary address column by its ``0x`` upper-case hex text."""
    return df.withColumn(alias or column, hex_address(column))


def positive_part(c: Column) -> Column:
    return F.when(c > 0, c)
