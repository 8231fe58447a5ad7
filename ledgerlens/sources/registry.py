"""Token, program and account addresses from the token registry.

The registry is a small dimension table (one row per token, program or
account, not per event), so resolving a few of its rows on the driver is
cheap.  Turning addresses into literals lets the transfer and snapshot
filters reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

# Symbols and roles of the tokens the reports follow.
STABLE = ("STBL", "stable")
STAKED = ("sSTBL", "staked")


@dataclass(frozen=True)
class Token:
    """One token on both chains.

    ``mint`` is the Solana mint address (base58, case-sensitive), ``contract``
    the 20-byte BSC contract, ``decimals`` the BSC decimals (None when the
    registry does not state them) and ``start`` the registry's start date.
    """

    symbol: str
    role: str
    mint: str | None
    contract: bytes | None
    decimals: int | None
    start: date | None

    @property
    def contract_hex(self) -> str | None:
        return None if self.contract is None else "0x" + self.contract.hex().upper()


def hex_to_bytes(text: str) -> bytes:
    """``0x``-prefixed hex text, in any case, as raw bytes."""
    body = text[2:] if text[:2].lower() == "0x" else text
    return bytes.fromhex(body)


_COLLECTED: dict[int, tuple[DataFrame, list]] = {}


def _rows(registry: DataFrame, condition) -> list:
    """Registry rows matching a Python predicate.

    The registry holds one row per token, program or account, so it is
    collected once per DataFrame and filtered on the driver.
    """
    key = id(registry)
    if key not in _COLLECTED or _COLLECTED[key][0] is not registry:
        rows = registry.select("chain", "symbol", "role", "address", "decimals", "start_date").collect()
        _COLLECTED[key] = (registry, rows)
    return [r for r in _COLLECTED[key][1] if condition(r)]


def token(registry: DataFrame, symbol: str, role: str) -> Token:
    """Resolve a token's Solana mint and BSC contract from the registry."""
    rows = _rows(registry, lambda r: r["symbol"] == symbol and r["role"] == role)
    by_chain = {r["chain"]: r for r in rows}
    sol, bsc = by_chain.get("solana"), by_chain.get("bsc")
    return Token(
        symbol=symbol,
        role=role,
        mint=sol["address"] if sol else None,
        contract=hex_to_bytes(bsc["address"]) if bsc else None,
        decimals=bsc["decimals"] if bsc else None,
        start=(sol or bsc)["start_date"] if (sol or bsc) else None,
    )


def stable_token(registry: DataFrame) -> Token:
    return token(registry, *STABLE)


def staked_token(registry: DataFrame) -> Token:
    return token(registry, *STAKED)


def bsc_contracts(registry: DataFrame, roles: tuple[str, ...] = ("stable", "staked")) -> list[tuple[bytes, int | None]]:
    """(contract bytes, decimals) of the BSC tokens with the given roles."""
    rows = _rows(registry, lambda r: r["chain"] == "bsc" and r["role"] in roles)
    return [(hex_to_bytes(r["address"]), r["decimals"]) for r in rows]


def pool_program(registry: DataFrame) -> str:
    """Address of the liquidity pool's Solana program."""
    rows = _rows(registry, lambda r: r["role"] == "pool_program")
    if not rows:
        raise ValueError("the registry has no pool_program row")
    return rows[0]["address"]


@dataclass(frozen=True)
class StakingAccounts:
    solana: str | None
    bsc: bytes | None


def staking_accounts(registry: DataFrame, symbol: str = "STBL") -> StakingAccounts:
    """The staking pool's account on each chain."""
    rows = _rows(registry, lambda r: r["role"] == "staking_account" and r["symbol"] == symbol)
    by_chain = {r["chain"]: r["address"] for r in rows}
    bsc = by_chain.get("bsc")
    return StakingAccounts(solana=by_chain.get("solana"), bsc=hex_to_bytes(bsc) if bsc else None)
