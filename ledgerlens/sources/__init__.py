"""Input tables: declared schemas, readers and the token registry."""

from ledgerlens.sources.registry import Token, pool_program, staking_accounts, token
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.tables import Tables, read_table

__all__ = ["SCHEMAS", "Tables", "Token", "pool_program", "read_table", "staking_accounts", "token"]
