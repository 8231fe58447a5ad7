"""Worked examples of the core reports on small hand-built tables."""

from datetime import date

import pytest

from ledgerlens.plans import apr, fees, rewards, staking, supply
from ledgerlens.sources.registry import StakingAccounts, Token
from tests.builders import (
    D,
    address,
    at,
    call,
    deposit_payload,
    frame,
    snapshot,
    transfer,
    withdraw_payload,
)

MINT, OTHER_MINT = "MintOurs111", "MintOther11"
CONTRACT = address(0xC0FFEE)
Z, A, B, P = address(0), address(0xA), address(0xB), address(0x9)
TOKEN = Token("STBL", "stable", MINT, CONTRACT, 18, D[0])
AS_OF = at(D[3], 12)


@pytest.fixture(scope="module")
def ledger(spark):
    snaps = frame(spark, "balance_snapshots", [
        snapshot(D[0], 9, "s1", MINT, 10),
        snapshot(D[0], 18, "s1", MINT, 12),
        snapshot(D[0], 10, "s2", MINT, 5),
        snapshot(D[1], 10, "s2", MINT, 0),
        snapshot(D[2], 10, "s9", OTHER_MINT, 99),
        snapshot(D[3], 8, "s1", MINT, 7),
        snapshot(D[3], 9, "s3", MINT, 0.25),
    ])
    moves = frame(spark, "token_transfers", [
        transfer(at(D[0], 1), Z, A, 100, CONTRACT, 1),
        transfer(at(D[1], 1), A, B, 30, CONTRACT, 2),
        transfer(at(D[1], 1), A, B, 30, CONTRACT, 2, ingested=at(D[1], 5)),  # a repeated delivery
        transfer(at(D[3], 1), B, P, 10, CONTRACT, 3),
        transfer(at(D[3], 2), P, P, 4, CONTRACT, 4),
        transfer(at(D[4], 0), P, A, 1, CONTRACT, 5),
        transfer(at(D[0], 3), A, B, 50, address(0xDEAD), 6),  # another token
    ])
    return snaps, moves


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_supply(ledger):
    snaps, moves = ledger
    got = rows(supply.daily_supply(snaps, moves, TOKEN, D[0], 18))
    assert got == [(D[4], 0.0, 80.0, 80.0), (D[3], 7.25, 30.0, 37.25), (D[1], 0.0, 100.0, 100.0),
                   (D[0], 17.0, 100.0, 117.0)]


def test_daily_supply_raw_units(ledger):
    snaps, moves = ledger
    got = rows(supply.daily_supply(snaps, moves, TOKEN, D[0], None))
    assert [r[2] for r in got] == [80e18, 30e18, 100e18, 100e18]
    assert got[1][3] == pytest.approx(30e18 + 7.25)


def test_stake_pool_balance(ledger):
    snaps, moves = ledger
    got = rows(staking.stake_pool_report(snaps, moves, TOKEN, StakingAccounts("s1", P)))
    assert got[:2] == [(D[4], None, 9.0, 9.0), (D[3], 7.0, 10.0, 17.0)]
    assert sorted(got[2:]) == [(D[0], 10.0, None, 10.0), (D[0], 12.0, None, 12.0)]


def test_carried_forward_supply_counts_idle_holders(ledger):
    snaps, moves = ledger
    got = {r[0]: r[1:] for r in supply.carried_supply(snaps, moves, TOKEN, D[0], D[4]).collect()}
    assert got[D[2]] == (12.0, 100.0, 112.0)  # nobody moved on D3, balances carry
    assert got[D[3]] == (7.25, 100.0, 107.25)  # s1's new snapshot replaces its old balance
    assert got[D[4]] == (7.25, 100.0, 107.25)


PROGRAM = "PoolProgram1111"


def test_fee_breakdown(spark):
    calls = frame(spark, "instruction_calls", [
        call(at(D[0], 1), "t1", deposit_payload(1000, 995, 100_000_000, 99_500_000), PROGRAM),
        call(at(D[0], 2), "t2", deposit_payload(1000, 995, 100_000_000, 99_500_000), PROGRAM, success=False),
        call(at(D[0], 3), "t3", withdraw_payload(1000, 990, 200_000_000), PROGRAM),
        call(at(D[0], 3), "t3", withdraw_payload(1000, 990, 200_000_000), PROGRAM),  # a repeated delivery
        call(at(D[2], 3), "t4", deposit_payload(10, 9, 5_000_000, 4_000_000), PROGRAM),
        call(at(D[0], 4), "t5", deposit_payload(10, 9, 5_000_000, 4_000_000), "SomeOtherProgram"),
    ])
    swaps = frame(spark, "swap_events", [(at(D[0], 5), "s", "o", "ci", "co", 2.0, 5_000_000, 4_750_000, 6)])
    positions = frame(spark, "position_events", [
        (at(D[0], 6), "p1", "k", "o", "c", "open", "long", 10.0, 1.0, None),
        (at(D[0], 7), "p2", "k", "o", "c", "liquidate", "long", 10.0, 2.0, 4.0),
        (at(D[1], 7), "p3", "k", "o", "c", "close", "short", 10.0, 3.0, None),
    ])
    stored = frame(spark, "pool_apr_daily", [(D[0], 11.0, 8.0, 1e7, 0.1, None, None, None, None, None)] * 2)
    got = rows(fees.fee_breakdown(calls, swaps, positions, stored, PROGRAM))
    assert got[0] == (D[1], None, None, 3.0, None, 3.0, None)
    assert got[1] == pytest.approx((D[0], 2.5, 0.5, 3.0, 4.0, 10.0, 11.0))
    assert len(got) == 2


def test_withdrawal_of_zero_tokens_has_no_fee(spark):
    calls = frame(spark, "instruction_calls", [call(at(D[0], 1), "t", withdraw_payload(0, 0, 5_000_000), PROGRAM)])
    got = fees.decoded_events(calls, PROGRAM).collect()
    assert got[0]["fee_usd"] is None and got[0]["pre_usd"] == 5.0


def test_truncated_payload_fields_are_null(spark):
    short = deposit_payload(7, 6, 5_000_000, 4_000_000)[:112]
    calls = frame(spark, "instruction_calls", [call(at(D[0], 1), "t", short, PROGRAM)])
    r = fees.decoded_events(calls, PROGRAM).collect()[0]
    assert (r["amount_pre"], r["pre_usd"], r["amount_post"], r["post_usd"]) == (7, 5.0, None, None)
    listed = fees.short_payloads(calls, PROGRAM).collect()
    assert [(x["kind"], x["payload_length"], x["reason"]) for x in listed] == [("deposit", 112, "truncated")]


def test_expected_apr_and_history(spark):
    table = frame(spark, "pool_apr_daily", [
        (date(2025, 5, 5), 1.0, 1.0, 1.0, 0.9, None, None, None, None, None),
        (date(2025, 5, 6), 1.0, 1.0, 1.0, 0.2, None, None, None, None, None),
        (D[0], 1.0, 1.0, 1.0, 0.4, None, None, None, None, None),
        (D[0], 1.0, 1.0, 1.0, 0.4, None, None, None, None, None),
    ])
    assert rows(apr.expected_apr_report(table, AS_OF)) == [(21.0,)]
    # at exactly midnight the date 30 days back counts
    assert rows(apr.expected_apr_report(table, at(D[3], 0))) == [(pytest.approx(35.0),)]
    assert [r[0] for r in apr.apr_history_report(table).collect()] == [D[0], date(2025, 5, 6), date(2025, 5, 5)]
    assert rows(apr.expected_apr_report(table.limit(0), AS_OF)) == [(None,)]


def test_latest_rewards(spark):
    # made-up feed responses, including malformed ones
    table = frame(spark, "reward_responses", [
        (at(D[0], 1), "solana", 200, '{"rewards": 1}'),
        (at(D[1], 1), "solana", 200, '{"rewards":"12.5"}'),
        (at(D[1], 2), "bsc", 200, '{"rewards":"n/a"}'),
        (at(D[4], 2), "bsc", 200, '{"rewards": 99}'),  # after as_of
        (at(D[1], 3), "ethereum", 200, '{"rewards": 5}'),
    ])
    got = rows(rewards.latest_rewards_report(table, AS_OF))
    assert got[0][:4] == (D[1], 12.5, 12.5, None)
    assert rows(rewards.latest_rewards_report(table.limit(0), AS_OF))[0][:4] == (D[1], None, None, None)
