"""Worked examples of wallets, reward shares, market depth and transfer costs, on made-up rows."""

from datetime import date, datetime, timedelta, timezone

import pytest

from ledgerlens.plans import costs, stakers, wallets
from tests.builders import D, address, at, frame, snapshot, transfer

MINT, CONTRACT = "MintOurs111", address(0xC0FFEE)


def test_account_that_changes_owner_twice(spark):
    snaps = frame(spark, "balance_snapshots", [
        snapshot(D[0], 9, "a", MINT, 5), snapshot(D[0], 10, "b", MINT, 1), snapshot(D[4], 1, "a", MINT, 0),
        snapshot(D[2], 3, "b", MINT, None), snapshot(D[1], 3, "c", MINT, 2), snapshot(D[3], 3, "c", MINT, 2)])
    owners = frame(spark, "token_accounts", [
        ("a", "ann", at(D[0], 23)), ("b", "bob", at(D[0], 1)), ("a", "ann", at(D[0], 23)),
        ("a", "eve", at(D[1], 8)), ("a", "bob", at(D[1], 9)), ("a", "cat", at(D[3], 0)), ("c", "bob", at(D[4], 0))])
    counts = wallets.wallet_counts(wallets.ownership_changes(snaps, owners), date(2025, 5, 31), D[4]).collect()
    # Day 1: ann, bob. Day 2: bob owns both a and b, and c has no owner yet. Day 4: cat has a. Day 5: a is empty, bob has b and c.
    assert [tuple(r)[1:] for r in counts] == [(0, 0, 0), (2, 2, 0), (3, 2, 1), (3, 2, 1), (3, 3, 0), (2, 1, 1)]


def test_rewards_follow_balance_and_time(spark):
    monday = date(2025, 6, 2)
    days = [monday + timedelta(n) for n in range(21)]
    balances = spark.createDataFrame([
        ("solana", "a", days[0], 10.0), ("solana", "a", days[3], 0.0), ("solana", "b", days[3], 10.0),
        ("solana", "b", days[9], 30.0), ("solana", "early", monday - timedelta(40), 5.0), ("bsc", "a", days[0], 1.0),
        ("solana", "debtor", days[0], -4.0)], "source string, address string, day date, balance double")
    rewards = spark.createDataFrame([(monday, "solana", 21.0), (days[14], "solana", 1.0), (days[7], "bsc", 6.0)],
                                    "week_start date, source string, reward double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in stakers.allocate(stakers.weekly_weights(balances, rewards), rewards).collect()}
    assert got == {
        (monday, "solana", "a"): pytest.approx((30 / 105, 6.0)), (monday, "solana", "b"): pytest.approx((40 / 105, 8.0)),
        (monday, "solana", "early"): pytest.approx((35 / 105, 7.0)), (days[7], "bsc", "a"): (1.0, 6.0),
        (days[14], "solana", "b"): pytest.approx((6 / 7, 6 / 7)), (days[14], "solana", "early"): pytest.approx((1 / 7, 1 / 7))}


def test_transfer_costs_count_each_transaction_once(spark):
    moves = frame(spark, "token_transfers", [
        transfer(at(D[0], 23), address(1), address(2), 5, CONTRACT, 1), transfer(at(D[1], 0), address(2), address(3), 5, CONTRACT, 1, 1),
        transfer(at(D[0], 5), address(1), address(2), 5, CONTRACT, 2), transfer(at(D[0], 6), address(1), address(2), 5, CONTRACT, 3),
        transfer(at(D[2], 6), address(1), address(2), 5, CONTRACT, 4)])
    gas = 10 ** 9
    transactions = frame(spark, "bsc_transactions", [
        ((1).to_bytes(32, "big"), at(D[0], 1), 3 * gas, gas), ((1).to_bytes(32, "big"), at(D[0], 1), 3 * gas, gas),
        ((2).to_bytes(32, "big"), at(D[0], 1), None, gas), ((9).to_bytes(32, "big"), at(D[0], 1), 8 * gas, gas),
        ((4).to_bytes(32, "big"), at(D[0], 1), 2 * gas, 6 * gas)])
    trade = lambda i, day, bought, sold, a, b, usd: (i, at(day, 3), "bsc", "v", bought, sold, a, b, usd, "t", "h")
    prices = costs.daily_coin_prices(frame(spark, "dex_trades", [
        trade(1, D[1], "wbnb ", "STBL", 2.0, 9.0, 1000.0), trade(2, D[1], "STBL", "WBNB", 9.0, 2.0, 1400.0),
        trade(3, D[1], "WBNB", "WBNB", 1.0, 1.0, 5.0), trade(4, D[2], "WBNB", "USDT", 1.0, 1.0, None)]))
    got = [tuple(r) for r in costs.priced_fees(costs.daily_fees(moves, transactions), prices).orderBy("day").collect()]
    assert got == [(D[0], 3, 2, 3.0, None, None), (D[2], 1, 0, 12.0, 7200.0, 7200.0)]
