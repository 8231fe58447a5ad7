"""Approximate quantiles against exact nearest-rank targets, and the address classifier on held-out labels."""

import math

import duckdb
import pytest

from ledgerlens.plans import classify, transfers
from ledgerlens.sources import Tables

STABLE_SIZES_SQL = """
WITH ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY evt_tx_hash, evt_index
                                 ORDER BY ingested_at, evt_block_time, contract_address, "from", "to", value) AS rn
    FROM read_parquet('{d}/token_transfers.parquet')
    WHERE contract_address = (SELECT unhex(substr(address, 3)) FROM read_parquet('{d}/token_registry.parquet')
                              WHERE symbol = 'STBL' AND role = 'stable' AND chain = 'bsc')
  ) WHERE rn = 1
)
SELECT CAST(timezone('UTC', evt_block_time) AS DATE) AS day, CAST(value AS DOUBLE) / 1e18 FROM ev
"""

UNLABELLED_ADDRESSES_SQL = """
WITH latest AS (
  SELECT lower(address) AS a, arg_max(label, labelled_at) AS label
  FROM read_parquet('{d}/account_labels.parquet') WHERE chain = 'bsc' GROUP BY 1
),
seen AS (
  SELECT DISTINCT lower('0x' || hex(x)) AS a FROM (
    SELECT "from" AS x FROM read_parquet('{d}/token_transfers.parquet')
    UNION ALL SELECT "to" FROM read_parquet('{d}/token_transfers.parquet'))
  WHERE x <> unhex('0000000000000000000000000000000000000000')
)
SELECT a FROM seen WHERE a NOT IN (SELECT a FROM latest WHERE label IN ('user', 'bot', 'exchange'))
"""


def nearest_rank(sizes: list[float], q: float) -> float:
    ordered = sorted(sizes)
    return ordered[max(math.ceil(q * len(ordered)), 1) - 1]


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir", "mid_dir"])
def test_approx_quantiles_within_one_percent(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    per_day: dict = {}
    for day, size in duckdb.connect().execute(STABLE_SIZES_SQL.format(d=tables_dir)).fetchall():
        per_day.setdefault(day, []).append(size)
    got = {r.day: r for r in transfers.approx_transfer_size_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(per_day)
    for day, sizes in per_day.items():
        row = got[day]
        assert row.transfers == len(sizes)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            exact, estimate = nearest_rank(sizes, q), row[name]
            if exact == 0:
                assert estimate == 0, (day, name)
            else:
                assert abs(estimate - exact) <= 0.01 * abs(exact), (day, name, estimate, exact)


def test_classifier_meets_held_out_bounds(spark, mid_dir):
    t = Tables(spark, mid_dir)
    predictions, evaluation = classify.classify(t.transfers, t.labels)
    assert evaluation.evaluated > 0
    assert evaluation.accuracy >= 0.95, evaluation
    assert all(r >= 0.8 for r in evaluation.recall.values()), evaluation
    rows = predictions.collect()
    assert {r.address for r in rows} == {r[0] for r in duckdb.connect().execute(
        UNLABELLED_ADDRESSES_SQL.format(d=mid_dir)).fetchall()}
    assert all(r.label in classify.CLASSES and 0.0 <= r.score <= 1.0 for r in rows)
