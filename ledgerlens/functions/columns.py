"""Built-in column expressions (JVM side, code-generated).

Days, hours and months are computed from epoch microseconds so that they are
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """Start of the UTC clock hour of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_month(ts) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def week_start(day) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)).cast("int"))


def hex_address(c) -> Column:
    """Binary address rendered as ``0x`` plus upper-case hex."""
    return F.concat(F.lit("0x"), F.hex(_col(c)))


def raw_to_double(c, decimals: int | None) -> Column:
    """Raw integer amount scaled by ``10**decimals``; converted to double last."""
    value = _col(c).cast("double")
    if not decimals:
        return value
    return value / F.lit(float(10 ** decimals))


def payload_tag(data="data") -> Column:
    """Bytes 8-15 (zero-based) of a payload as lower-case hex, NULL if shorter."""
    d = _col(data)
    return F.when(F.length(d) >= 16, F.lower(F.hex(F.substring(d, 9, 8))))


def le_int64_at(data, offset: int) -> Column:
    """Signed little-endian 64-bit integer at byte ``offset``; NULL past the end.

    The 8 bytes are rendered as hex, their byte pairs reversed, and the hex read
    as a signed two's-complement number.
    """
    d = _col(data)
    h = F.hex(F.substring(d, offset + 1, 8))
    reversed_hex = F.concat(*[F.substring(h, 15 - 2 * i, 2) for i in range(8)])
    return F.when(F.length(d) >= offset + 8, F.conv(reversed_hex, 16, -10).cast("long"))
