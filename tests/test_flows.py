"""Circles, arrival times and holding times against plain-Python versions, on made-up transfers with a busy address."""

import random
from collections import defaultdict
from datetime import timedelta, timezone
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.graph import directed_triangles, earliest_arrivals
from ledgerlens.operators.running import running
from ledgerlens.plans.lots import holding_times
from tests.builders import D, address, at, frame, transfer

CONTRACT = address(0xC0FFEE)


def made_up(n, seed, nodes=25):
    """Transfers between a few addresses; address 1 takes part in a third of them, several share a time."""
    rng = random.Random(seed)
    pick = lambda: 1 if rng.random() < 0.3 else rng.randrange(nodes)
    rows = []
    for tx in range(n):
        a, b = pick(), pick()
        if a != b:
            when = at(D[0], 0) + timedelta(hours=rng.randrange(100))
            rows.append(transfer(when, address(a), address(b), rng.choice([1, 2, 5, 40]), CONTRACT, tx, rng.randrange(3)))
    return rows


def test_circles_match_all_triples(spark):
    flows = defaultdict(int)
    for r in made_up(260, 1, 40):
        flows[r[5], r[6]] += int(r[7])
    nodes = {n for edge in flows for n in edge}
    want = {(a, b, c, flows[a, b], flows[b, c], flows[c, a]) for a, b, c in permutations(nodes, 3)
            if a < b and a < c and (a, b) in flows and (b, c) in flows and (c, a) in flows}
    edges = spark.createDataFrame([(*e, Decimal(w)) for e, w in flows.items()], "src binary, dst binary, weight decimal(38,0)")
    got = [(bytes(r.a), bytes(r.b), bytes(r.c), r.ab, r.bc, r.ca) for r in directed_triangles(edges).collect()]
    assert len(got) == len(set(got)) > 20 and set(got) == want


def test_arrivals_match_a_walk_in_time_order(spark):
    rows = made_up(300, 2, 60)
    sources = {address(3), address(4)}
    first = {}
    for moment in sorted({(r[0], r[3]) for r in rows}):
        now = [r for r in rows if (r[0], r[3]) == moment and (r[5] in sources or r[5] in first) and r[6] not in sources]
        new = defaultdict(list)
        for r in now:
            if r[6] not in first:
                new[r[6]].append(r[5])
        first.update({n: (*moment, min(senders)) for n, senders in new.items()})
    edges = frame(spark, "token_transfers", rows).select(
        F.col("from").alias("src"), F.col("to").alias("dst"), F.struct("evt_block_time", "evt_index").alias("time"))
    got = earliest_arrivals(edges, spark.createDataFrame([(s,) for s in sources], "node binary"))
    assert {bytes(r.node): (r.arrival.time[0].astimezone(timezone.utc), r.arrival.time[1], bytes(r.arrival.src)) for r in got.collect()} == first
    assert 20 < len(first) < 60


def slow_holding_times(rows):
    queues = defaultdict(list)
    out = {}
    for r in sorted(rows, key=lambda r: (r[0], r[3], r[2])):
        left, parts = int(r[7]), []
        queue = queues[r[5]]
        while r[5] != address(0) and left and queue:
            amount, since = queue[0]
            taken = min(left, amount)
            parts.append((taken, (r[0] - since) / timedelta(days=1)))
            left -= taken
            queue[0] = (amount - taken, since)
            if not queue[0][0]:
                queue.pop(0)
        queues[r[6]].append((int(r[7]), r[0]))
        if r[5] != address(0):
            matched = sum(p[0] for p in parts)
            out["0x" + r[2].hex().upper(), r[3]] = (
                matched, sum(n * d for n, d in parts) / matched if matched else None, max((d for _, d in parts), default=None))
    return out


def test_holding_times_match_queues(spark):
    rows = made_up(900, 3)
    got = {(r.tx_hash, r.evt_index): (int(r.matched), r.mean_held_days, r.longest_held_days)
           for r in holding_times(frame(spark, "token_transfers", rows)).collect()}
    want = slow_holding_times(rows)
    assert got.keys() == want.keys()
    for event, times in want.items():
        assert got[event] == pytest.approx(times), event


@pytest.mark.parametrize("how", ["sum", "max", "last"])
@pytest.mark.parametrize("before", [False, True])
def test_running_values_match_a_loop(spark, how, before):
    rng = random.Random(4)
    rows = [(rng.choice("ab"), i // 7, i, rng.choice([None, rng.randrange(-9, 9)])) for i in range(90)]
    got = running(spark.createDataFrame(rows, "k string, block int, i int, v long"), ["k"], "block", ["i"], {"out": F.col("v")}, how, before)
    for r in got.collect():
        seen = [v for k, _, i, v in rows if k == r.k and (i < r.i or i == r.i and not before) and v is not None]
        assert r.out == (sum(seen) if how == "sum" else max(seen, default=None) if how == "max" else seen[-1] if seen else None)
