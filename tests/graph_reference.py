"""Plain-Python versions of the graph reports, for comparison on small tables."""

from __future__ import annotations

from collections import deque

import duckdb
import numpy as np

STABLE_EDGES_SQL = """
WITH ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY evt_tx_hash, evt_index
                                 ORDER BY ingested_at, evt_block_time, contract_address, "from", "to", value) AS rn
    FROM read_parquet('{d}/token_transfers.parquet')
    WHERE contract_address = (SELECT unhex(substr(address, 3)) FROM read_parquet('{d}/token_registry.parquet')
                              WHERE symbol = 'STBL' AND role = 'stable' AND chain = 'bsc')
  ) WHERE rn = 1
)
SELECT '0x' || hex("from"), '0x' || hex("to"), evt_block_time FROM ev
WHERE "from" <> unhex('0000000000000000000000000000000000000000')
  AND "to" <> unhex('0000000000000000000000000000000000000000') AND "from" <> "to"
"""


def stable_edges(tables_dir: str) -> list[tuple]:
    return duckdb.connect().execute(STABLE_EDGES_SQL.format(d=tables_dir)).fetchall()


def components(edges) -> dict[str, tuple[str, int]]:
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, *_ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        name = min(members)
        for m in members:
            out[m] = (name, len(members))
    return out


def pagerank(edges, damping: float = 0.85, iterations: int = 2000) -> dict[str, float]:
    nodes = sorted({a for a, *_ in edges} | {b for _, b, *_ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, *_ in edges:
        w[idx[a], idx[b]] += 1.0
    out = w.sum(axis=1)
    dangling = out == 0
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(iterations):
        nxt = (1 - damping) / n + damping * (r @ p + r[dangling].sum() / n)
        if np.max(np.abs(nxt - r) / nxt) < 1e-15:
            r = nxt
            break
        r = nxt
    return dict(zip(nodes, r))


def hops_from(edges, sources: set[str], max_hops: int) -> dict[str, tuple[int, object]]:
    succ: dict[str, list[tuple[str, object]]] = {}
    for a, b, t in edges:
        succ.setdefault(a, []).append((b, t))
    dist = {s: 0 for s in sources}
    queue = deque(sources)
    while queue:
        u = queue.popleft()
        if dist[u] == max_hops:
            continue
        for v, _ in succ.get(u, []):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    first = {}
    for a, b, t in edges:
        if a in dist and b in dist and dist[a] == dist[b] - 1:
            first[b] = min(first.get(b, t), t)
    return {v: (h, first.get(v) if h > 0 else None) for v, h in dist.items()}
