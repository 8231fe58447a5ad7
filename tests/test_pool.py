"""Decoded pool events and per-custody fees against DuckDB byte decoding.

DuckDB has no base58 function, so the statement returns each custody key as
hex and the test encodes it with a plain big-integer base58 encoder.
"""

import duckdb
import pytest

from ledgerlens.plans import fees, sql
from tests.oracle import register_views, spark_rows, _close

BASE58_DIGITS = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

DECODED_SQL = f"""
WITH ev AS ({sql.pool_events()})
SELECT position_change,
       CASE WHEN octet_length(data) >= 48 THEN substr(hex(data), 33, 64) END AS custody_hex,
       amount_pre, amount_post, pre_usd_raw / 1e6 AS pre_usd,
       CASE WHEN position_change = 'deposit' THEN post_usd_raw / 1e6
            ELSE (pre_usd_raw / 1e6) / NULLIF(CAST(amount_pre AS DOUBLE), 0) * amount_post END AS post_usd,
       block_slot, block_time, tx_id, outer_instruction_index, inner_instruction_index
FROM ev
"""


def base58(hex_text):
    if hex_text is None:
        return None
    raw = bytes.fromhex(hex_text)
    n, out = int.from_bytes(raw, "big"), ""
    while n:
        n, r = divmod(n, 58)
        out = BASE58_DIGITS[r] + out
    return "1" * (len(raw) - len(raw.lstrip(b"\0"))) + out


def expected_events(tables_dir):
    con = duckdb.connect()
    register_views(con, tables_dir)
    out = []
    for change, custody, pre, post, pre_usd, post_usd, slot, time, tx, outer, inner in con.execute(DECODED_SQL).fetchall():
        fee = None if pre_usd is None or post_usd is None else pre_usd - post_usd
        out.append((change, base58(custody), pre, post, pre_usd, post_usd, fee, slot,
                    time.replace(tzinfo=None) if time is not None and time.tzinfo else time, tx, outer, inner))
    return out


def same_rows(got, want, key):
    assert len(got) == len(want)
    got, want = sorted(got, key=key), sorted(want, key=key)
    for a, b in zip(got, want):
        assert all(_close(x, y, rel=1e-9) for x, y in zip(a, b)), (a, b)


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_decoded_events(spark, request, dataset, tmp_path):
    tables_dir = request.getfixturevalue(dataset)
    cols, got = spark_rows(fees.decode_pool_events(spark, tables_dir, str(tmp_path / "pool")))
    assert cols == fees.EVENT_COLUMNS
    same_rows(got, expected_events(tables_dir), key=lambda r: (r[9], r[10], r[11] if r[11] is not None else -1))


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_fees_by_custody(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    groups: dict = {}
    for change, custody, _, _, pre_usd, _, fee, _, time, *_ in expected_events(tables_dir):
        g = groups.setdefault((time.date(), custody, change), [0, None, None])
        g[0] += 1
        if pre_usd is not None:
            g[1] = (g[1] or 0.0) + pre_usd
        if fee is not None:
            g[2] = (g[2] or 0.0) + fee
    want = [(day, custody, change, *vals) for (day, custody, change), vals in groups.items()]
    _, got = spark_rows(fees.pool_fees_by_custody(spark, tables_dir))
    same_rows(got, want, key=lambda r: (r[0], r[1] or "", r[2]))
