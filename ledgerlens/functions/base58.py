"""Base58 text of 32-byte keys (Solana addresses).

Spark has no base58 built-in.  The encoder is a vectorised pandas UDF that
remembers recent keys, so a key that many rows share is encoded once per
worker, and the rows are read only once.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

# The Bitcoin/Solana base58 alphabet: digits and letters without 0, O, I and l.
ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


@lru_cache(maxsize=100_000)
def b58encode(raw: bytes) -> str:
    """Base58 text of ``raw``; each leading zero byte becomes a leading '1'."""
    number = int.from_bytes(raw, "big")
    digits = []
    while number:
        number, rem = divmod(number, 58)
        digits.append(ALPHABET[rem])
    leading = len(raw) - len(raw.lstrip(b"\x00"))
    return "1" * leading + "".join(reversed(digits))


@F.pandas_udf(T.StringType())
def base58_udf(keys: pd.Series) -> pd.Series:
    return keys.map(lambda k: None if k is None else b58encode(bytes(k)))


def with_base58(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Add ``text_col``, the base58 text of binary ``key_col`` (NULL stays NULL)."""
    return df.withColumn(text_col, base58_udf(F.col(key_col)))
