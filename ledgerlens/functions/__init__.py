"""Column expressions shared by the operators: days, addresses, payloads, JSON."""

from ledgerlens.functions.columns import (
    hex_address,
    le_int64_at,
    payload_tag,
    raw_to_double,
    utc_day,
    utc_hour,
    utc_month,
    week_start,
)
from ledgerlens.functions.rewards import reward_value, valid_json

__all__ = [
    "hex_address",
    "le_int64_at",
    "payload_tag",
    "raw_to_double",
    "reward_value",
    "utc_day",
    "utc_hour",
    "utc_month",
    "valid_json",
    "week_start",
]
