"""Reruns, arrival order and odd input of the stored and streaming jobs."""

import json
import tempfile
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.rewards import reward_value, valid_json
from ledgerlens.plans.supply import merge_by_day, supply_reconciliation
from ledgerlens.session import build_session
from tests.builders import D, address, at, frame, transfer


def test_session_keeps_the_partition_count_of_the_cluster(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session("local[4]").conf.get("spark.sql.shuffle.partitions") == before


@pytest.mark.parametrize("body, valid, reward", [
    ('{"rewards": 12.5}', True, 12.5), ('{"rewards": " 1e3 "}', True, 1000.0), ('{"rewards": "12d"}', True, None),
    ('{"rewards": "5f"}', True, None), ('{"rewards": "0x1p3"}', True, None), ('{"rewards": "NaN"}', True, None),
    ('{"rewards": "Infinity"}', True, None), ('{"rewards":5} trailing', False, None), ('{"a":1,"a":2,"rewards":3}', True, 3.0),
    ('{"rewards": null}', True, None), ('{"rewards": [5]}', True, None), ('{"x": {"rewards": 5}}', True, None),
    ("{'rewards': 5}", False, None), ("", False, None), ("1,2", False, None), ("1],[2", False, None), ("7", True, None),
    ("<html>", False, None), (None, False, None), (json.dumps({"x": "it's", "rewards": "-0.5"}), True, -0.5)])
def test_rewards_are_read_strictly(spark, body, valid, reward):
    row = spark.createDataFrame([(body,)], "body string").select(valid_json("body"), reward_value("body")).first()
    assert tuple(row) == (valid, reward)


def test_merged_history_follows_the_report(spark):
    path = tempfile.mkdtemp(prefix="history-") + "/t"
    table = lambda *rows: spark.createDataFrame(list(rows), "day date, v double")
    read = lambda: sorted(tuple(r) for r in spark.read.parquet(path).collect())
    first, old = (date(2025, 1, 1), 1.0), (date(2025, 2, 1), 2.0)
    merge_by_day(spark, table(first, old), path)
    merge_by_day(spark, table(first, (date(2025, 2, 2), 3.0)), path)
    assert read() == [first, (date(2025, 2, 2), 3.0)]
    merge_by_day(spark, table((date(2025, 2, 2), None), old), path, complete=False)
    assert read() == [first, old, (date(2025, 2, 2), None)]


def write_in_order(df, folder, name, order, parts=4):
    """One file per range of ``ingested_at``, written first to last in the given order."""
    rows = df.orderBy("ingested_at").collect()
    size = -(-len(rows) // parts)
    for part in order(range(parts)):
        df.sparkSession.createDataFrame(rows[part * size:(part + 1) * size], df.schema).coalesce(1).write.mode(
            "append").parquet(f"{folder}/{name}.parquet")


def test_reconciliation_by_hand(spark):
    contract, zero = b"\x07" * 20, bytes(20)
    rows = [transfer(at(D[0], 1), zero, address(1), 10, contract, 1), transfer(at(D[1], 1), address(1), address(2), 4, contract, 2),
            transfer(at(D[1], 1), address(1), address(2), 4, contract, 2), transfer(at(D[2], 1), address(3), zero, 1, contract, 3)]
    got = supply_reconciliation(frame(spark, "token_transfers", rows), contract, D[0], D[3]).orderBy("day").collect()
    tokens = lambda *v: [Decimal(x) * 10**18 for x in v]
    assert [list(r)[1:5] for r in got] == [tokens(10, 10, 0, 0), tokens(10, 10, 0, 0), tokens(9, 10, 1, 1), tokens(9, 10, 1, 1)]
    assert [r.disagrees for r in got] == [False, False, True, True]
