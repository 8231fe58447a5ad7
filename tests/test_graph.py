"""Graph reports against plain-Python versions over the same edges."""

from datetime import timezone

import duckdb
import pytest

from ledgerlens.operators.graph import connected_components
from ledgerlens.plans import network
from tests import graph_reference as ref

TREASURY_SQL = """
SELECT '0x' || upper(regexp_replace(address_key, '^0x', '')) FROM (
  SELECT lower(address) AS address_key,
         arg_min(label, struct_pack(age := -epoch_us(labelled_at), label := label)) AS label
  FROM read_parquet('{d}/account_labels.parquet') WHERE chain = 'bsc' GROUP BY 1
) WHERE label = 'treasury'
"""


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_components_match_union_find(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    want = ref.components(ref.stable_edges(tables_dir))
    got = {r.address: (r.component_id, r.component_size)
           for r in network.address_components(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_pagerank_matches_power_iteration(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    want = ref.pagerank(ref.stable_edges(tables_dir))
    got = {r.address: r.pagerank for r in network.address_pagerank(spark, tables_dir).collect()}
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
    for node, score in want.items():
        assert got[node] == pytest.approx(score, rel=1e-6), node


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_fund_flow_matches_breadth_first_search(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    sources = {r[0] for r in duckdb.connect().execute(TREASURY_SQL.format(d=tables_dir)).fetchall()}
    assert sources, "the tables label at least one treasury address"
    want = {a: (h, _naive_utc(t)) for a, (h, t) in
            ref.hops_from(ref.stable_edges(tables_dir), sources, network.MAX_TRACE_HOPS).items()}
    got = {r.address: (r.hops, r.first_received_at) for r in network.fund_flow_trace(spark, tables_dir).collect()}
    assert got == want


def _naive_utc(t):
    """DuckDB returns zone-aware instants; the session works in naive UTC."""
    if t is None or t.tzinfo is None:
        return t
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def test_hub_and_long_path_form_one_component(spark):
    hub = [("hub", f"leaf{i:04d}") for i in range(500)]
    path = [(f"leaf{i:04d}", f"tail{i:04d}") for i in range(3)] + [(f"tail{i:04d}", f"tail{i + 1:04d}") for i in range(2, 40)]
    edges = spark.createDataFrame(hub + path + [("x", "y"), ("y", "x")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert {v for k, v in got.items() if k not in ("x", "y")} == {"hub"}
    assert got["x"] == got["y"] == "x"
