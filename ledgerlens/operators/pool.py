"""Liquidity-pool operators: program calls and decoding of their payloads.

Payload layouts (byte offsets are zero-based; integers are signed 64-bit
little-endian; USD amounts are in millionths):

================  =======  ==========
field             deposit  withdrawal
================  =======  ==========
event tag (8 B)   8        8
custody key (32)  16       16
tokens before     80       104
tokens after      120      112
USD before        104      88
USD after         128      (derived)
bytes needed      136      120
================  =======  ==========
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.functions.columns import le_int64_at, payload_tag

# Event tags in payload bytes 8-15: pool deposit and pool withdrawal.
DEPOSIT_TAG = "1bb299ba2fc48c2d"
WITHDRAW_TAG = "8dc7b67b9f5ed766"
DEPOSIT_LENGTH = 136
WITHDRAW_LENGTH = 120
CALL_KEY = ["tx_id", "outer_instruction_index", "inner_instruction_index"]
CALL_COLUMNS = ["block_slot", "block_time", *CALL_KEY]


def program_calls(calls: DataFrame, program: str, successful_only: bool = True) -> DataFrame:
    """Calls executed by one program (optionally successful ones only)."""
    out = calls.where(F.col("executing_account") == F.lit(program))
    return out.where(F.col("tx_success")) if successful_only else out


def _is(kind: str) -> Column:
    return F.col("position_change") == kind


def liquidity_events(calls: DataFrame, unique: bool = False) -> DataFrame:
    """Decode deposit and withdrawal calls; other tags are dropped.

    Both layouts are decoded in one pass over the calls, choosing offsets by
    the tag.  A field the payload is too short for is NULL.  Columns:
    ``position_change, custody_bytes, amount_pre, amount_post, pre_usd,
    post_usd, fee_usd, pool_fee_usd`` and the call's identity columns.
    ``pool_fee_usd`` is the fee as the daily fee report sums it: for deposits
    ``(usd_before - usd_after) / 1e6`` computed on the integers.

    ``unique`` keeps each call once.  Copies are folded after decoding, so the
    payloads themselves are never shuffled, and without the delivery time, so
    late copies fold too.
    """
    tag = payload_tag("data")
    kind = F.when(tag == DEPOSIT_TAG, F.lit("deposit")).when(tag == WITHDRAW_TAG, F.lit("withdraw"))
    typed = calls.withColumn("position_change", kind).where(F.col("position_change").isNotNull())
    d = F.col("data")
    dep, wd = _is("deposit"), _is("withdraw")
    amount_pre = F.when(dep, le_int64_at(d, 80)).otherwise(le_int64_at(d, 104))
    amount_post = F.when(dep, le_int64_at(d, 120)).otherwise(le_int64_at(d, 112))
    pre_usd_raw = F.when(dep, le_int64_at(d, 104)).otherwise(le_int64_at(d, 88))
    post_usd_raw = F.when(dep, le_int64_at(d, 128))
    custody = F.when(F.length(d) >= 48, F.substring(d, 17, 32))
    decoded = typed.select(
        "position_change",
        custody.alias("custody_bytes"),
        amount_pre.alias("amount_pre"),
        amount_post.alias("amount_post"),
        pre_usd_raw.alias("pre_usd_raw"),
        post_usd_raw.alias("post_usd_raw"),
        *CALL_COLUMNS,
    )
    if unique:
        decoded = decoded.distinct()
    pre_usd = F.col("pre_usd_raw") / F.lit(1e6)
    withdraw_post = F.try_divide(pre_usd, F.col("amount_pre").cast("double")) * F.col("amount_post")
    post_usd = F.when(dep, F.col("post_usd_raw") / F.lit(1e6)).when(wd, withdraw_post)
    deposit_fee = (F.col("pre_usd_raw").cast("decimal(20,0)") - F.col("post_usd_raw")).cast("double") / F.lit(1e6)
    return (
        decoded.withColumn("pre_usd", pre_usd)
        .withColumn("post_usd", post_usd)
        .withColumn("fee_usd", F.col("pre_usd") - F.col("post_usd"))
        .withColumn("pool_fee_usd", F.when(dep, deposit_fee).otherwise(F.col("fee_usd")))
        .drop("pre_usd_raw", "post_usd_raw")
    )


def pool_liquidity_events(calls: DataFrame, program: str) -> DataFrame:
    """Decoded liquidity events of the pool: successful calls, each once."""
    return liquidity_events(program_calls(calls, program), unique=True)
