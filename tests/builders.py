"""Small hand-built input tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import struct
from datetime import date, datetime, timezone
from decimal import Decimal

from ledgerlens.sources.schemas import SCHEMAS

D = [date(2025, 6, d) for d in range(1, 6)]  # D[0] .. D[4] are 2025-06-01 .. 2025-06-05
TOKEN_UNIT = 10 ** 18


def at(day: date, hour: int, minute: int = 0) -> datetime:
    return datetime(day.year, day.month, day.day, hour, minute, tzinfo=timezone.utc)


def address(n: int) -> bytes:
    """A made-up 20-byte BSC address."""
    return n.to_bytes(20, "big")


def frame(spark, table: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[table])


def snapshot(day, hour, addr, mint, balance):
    return (day, at(day, hour), addr, mint, None if balance is None else Decimal(str(balance)))


def transfer(ts, frm, to, tokens, contract: bytes, tx: int, index: int = 0, ingested=None):
    value = Decimal(int(Decimal(str(tokens)) * TOKEN_UNIT))
    return (ts, tx, tx.to_bytes(32, "big"), index, contract, frm, to, value, ingested or ts)


def le64(n: int) -> bytes:
    return struct.pack("<q", n)


DEPOSIT_TAG = bytes.fromhex("1bb299ba2fc48c2d")
WITHDRAW_TAG = bytes.fromhex("8dc7b67b9f5ed766")


def deposit_payload(tokens_pre, tokens_post, usd_pre, usd_post, custody: bytes = bytes([1]) * 32) -> bytes:
    data = bytearray(136)
    data[8:16] = DEPOSIT_TAG
    data[16:48] = custody
    data[80:88] = le64(tokens_pre)
    data[104:112] = le64(usd_pre)
    data[120:128] = le64(tokens_post)
    data[128:136] = le64(usd_post)
    return bytes(data)


def withdraw_payload(tokens_pre, tokens_post, usd_pre, custody: bytes = bytes([2]) * 32) -> bytes:
    data = bytearray(120)
    data[8:16] = WITHDRAW_TAG
    data[16:48] = custody
    data[88:96] = le64(usd_pre)
    data[104:112] = le64(tokens_pre)
    data[112:120] = le64(tokens_post)
    return bytes(data)


def call(ts, tx_id, data, program, success=True, outer=0, inner=None):
    return (1, ts, tx_id, outer, inner, program, success, data, ts)
