"""Declared schemas of the raw input tables.

Reading with a declared schema (never inference) keeps types stable across
files and lets Parquet skip columns a job does not need.
"""

from pyspark.sql import types as T


_TYPES = {
    "TIMESTAMP": T.TimestampType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "BINARY": T.BinaryType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DECIMAL(38,0)": T.DecimalType(38, 0),
    "DECIMAL(38,18)": T.DecimalType(38, 18),
}


def _schema(columns: str) -> T.StructType:
    """Schema from ``name TYPE, ...`` text (no session needed)."""
    fields = []
    for item in columns.split(", "):
        name, kind = item.rsplit(" ", 1)
        fields.append(T.StructField(name.strip("`"), _TYPES[kind], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "token_transfers": _schema(
        "evt_block_time TIMESTAMP, evt_block_number BIGINT, evt_tx_hash BINARY, evt_index INT, "
        "contract_address BINARY, `from` BINARY, `to` BINARY, value DECIMAL(38,0), ingested_at TIMESTAMP"
    ),
    "balance_snapshots": _schema(
        "day DATE, block_time TIMESTAMP, address STRING, token_mint_address STRING, token_balance DECIMAL(38,18)"
    ),
    "instruction_calls": _schema(
        "block_slot BIGINT, block_time TIMESTAMP, tx_id STRING, outer_instruction_index INT, "
        "inner_instruction_index INT, executing_account STRING, tx_success BOOLEAN, data BINARY, "
        "ingested_at TIMESTAMP"
    ),
    "swap_events": _schema(
        "block_time TIMESTAMP, tx_id STRING, owner STRING, custody_in STRING, custody_out STRING, price DOUBLE, "
        "amount_out BIGINT, amount_out_post_fee BIGINT, decimals INT"
    ),
    "position_events": _schema(
        "block_time TIMESTAMP, tx_id STRING, position_key STRING, owner STRING, custody STRING, event_kind STRING, "
        "side STRING, size_usd DOUBLE, fee_usd DOUBLE, liq_fee_usd DOUBLE"
    ),
    "pool_apr_daily": _schema(
        "date DATE, total_fees DOUBLE, pool_revenue DOUBLE, total_value_locked DOUBLE, daily_apr DOUBLE, "
        "weekly_moving_avg DOUBLE, monthly_moving_avg DOUBLE, quarterly_moving_avg DOUBLE, "
        "half_year_moving_avg DOUBLE, yearly_moving_avg DOUBLE"
    ),
    "reward_responses": _schema("fetched_at TIMESTAMP, source STRING, http_status INT, body STRING"),
    "dex_trades": _schema(
        "trade_id BIGINT, block_time TIMESTAMP, chain STRING, venue STRING, token_bought_symbol STRING, "
        "token_sold_symbol STRING, token_bought_amount DOUBLE, token_sold_amount DOUBLE, amount_usd DOUBLE, "
        "taker STRING, tx_hash STRING"
    ),
    "account_labels": _schema(
        "address STRING, chain STRING, label STRING, label_source STRING, labelled_at TIMESTAMP"
    ),
    "token_registry": _schema(
        "token_id BIGINT, chain STRING, symbol STRING, role STRING, address STRING, decimals INT, start_date DATE"
    ),
    "bsc_transactions": _schema("tx_hash BINARY, block_time TIMESTAMP, gas_used BIGINT, gas_price BIGINT"),
    "token_accounts": _schema("address STRING, owner STRING, changed_at TIMESTAMP"),
    "dex_liquidity": _schema("snapshot_at TIMESTAMP, chain STRING, venue STRING, depth_usd DOUBLE"),
}
