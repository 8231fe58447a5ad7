"""SQL fragments shared by the DuckDB statements of the reports.

They are written over views named like the raw tables.  Day keys use the
UTC date of each timestamp.
"""

# Stable token (symbol STBL, role stable): Solana mint and BSC contract bytes.
STABLE_MINT = "(SELECT address FROM token_registry WHERE symbol = 'STBL' AND role = 'stable' AND chain = 'solana')"
STABLE_CONTRACT = (
    "(SELECT unhex(substr(address, 3)) FROM token_registry "
    "WHERE symbol = 'STBL' AND role = 'stable' AND chain = 'bsc')"
)
STAKED_MINT = "(SELECT address FROM token_registry WHERE symbol = 'sSTBL' AND role = 'staked' AND chain = 'solana')"
STAKED_CONTRACT = (
    "(SELECT unhex(substr(address, 3)) FROM token_registry "
    "WHERE symbol = 'sSTBL' AND role = 'staked' AND chain = 'bsc')"
)


def utc_date(column: str) -> str:
    return f"CAST(timezone('UTC', {column}) AS DATE)"


def contract_events(contract_sql: str) -> str:
    """Each transfer event of one contract once."""
    return f"""
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY evt_tx_hash, evt_index ORDER BY ingested_at, evt_block_time, contract_address, "from", "to", value) AS copy_no
      FROM token_transfers WHERE contract_address = {contract_sql}
    ) WHERE copy_no = 1"""


def legs(events_cte: str) -> str:
    """Signed legs of the events: the receiver gains, the sender loses."""
    return f"""
    SELECT evt_block_time, "to" AS address, value AS amount FROM {events_cte}
    UNION ALL
    SELECT evt_block_time, "from" AS address, -value AS amount FROM {events_cte}"""


def latest_snapshot_rows(mint_sql: str, start: str) -> str:
    """Per (day, address) of the mint from ``start``: the last snapshot, ties to the larger balance."""
    return f"""
    SELECT day, address, token_balance FROM (
      SELECT day, address, token_balance,
             row_number() OVER (PARTITION BY day, address
                                ORDER BY block_time DESC, token_balance DESC NULLS LAST) AS rn
      FROM balance_snapshots
      WHERE token_mint_address = {mint_sql} AND day >= DATE '{start}'
    ) WHERE rn = 1"""


def le_int64(offset: int, data: str = "data") -> str:
    """Signed little-endian 64-bit integer at byte ``offset`` of a blob; NULL past the end."""
    piece = f"substr(hex({data}), {2 * offset + 1}, 16)"
    reversed_hex = " || ".join(f"substr({piece}, {15 - 2 * i}, 2)" for i in range(8))
    unsigned = f"CAST(('0x' || {reversed_hex}) AS UBIGINT)"
    signed = (f"CAST(CASE WHEN {unsigned} >= 9223372036854775808 "
              f"THEN CAST({unsigned} AS HUGEINT) - 18446744073709551616 ELSE {unsigned} END AS BIGINT)")
    return f"(CASE WHEN octet_length({data}) >= {offset + 8} THEN {signed} END)"


def tag(data: str = "data") -> str:
    """Bytes 8-15 of a payload as lower-case hex; NULL when shorter than 16 bytes."""
    return f"(CASE WHEN octet_length({data}) >= 16 THEN lower(substr(hex({data}), 17, 16)) END)"


POOL_PROGRAM = "(SELECT address FROM token_registry WHERE role = 'pool_program')"


def pool_events(successful_only: bool = True) -> str:
    """Decoded pool deposit and withdrawal calls, each call once."""
    success = "AND tx_success" if successful_only else ""
    return f"""
    SELECT * FROM (
      SELECT DISTINCT block_slot, block_time, tx_id, outer_instruction_index, inner_instruction_index, data
      FROM instruction_calls WHERE executing_account = {POOL_PROGRAM} {success}
    ), LATERAL (SELECT CASE {tag()} WHEN '1bb299ba2fc48c2d' THEN 'deposit'
                                     WHEN '8dc7b67b9f5ed766' THEN 'withdraw' END AS position_change),
       LATERAL (SELECT
         CASE WHEN position_change = 'deposit' THEN {le_int64(80)} ELSE {le_int64(104)} END AS amount_pre,
         CASE WHEN position_change = 'deposit' THEN {le_int64(120)} ELSE {le_int64(112)} END AS amount_post,
         CASE WHEN position_change = 'deposit' THEN {le_int64(104)} ELSE {le_int64(88)} END AS pre_usd_raw,
         CASE WHEN position_change = 'deposit' THEN {le_int64(128)} END AS post_usd_raw)
    WHERE position_change IS NOT NULL"""
