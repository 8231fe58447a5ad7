"""Transfer-network reports: connected address groups, PageRank and fund-flow tracing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.functions.columns import hex_address
from ledgerlens.operators.graph import connected_components, directed_triangles, earliest_arrivals, pagerank, shortest_hops
from ledgerlens.operators.labels import current_labels
from ledgerlens.operators.ledger import ZERO_ADDRESS, contract_transfers, earliest_events, unique_events
from ledgerlens.plans import sql
from ledgerlens.sources import Tables
from ledgerlens.sources.registry import stable_token

# Fund-flow tracing stops at this many hops from the treasury.
MAX_TRACE_HOPS = 6


def transfer_edges(t: Tables) -> DataFrame:
    """Stable-token events as ``src, dst, evt_block_time`` (hex text), without the zero address or self-transfers."""
    tok = stable_token(t.registry)
    events = unique_events(contract_transfers(t.transfers, tok.contract))
    zero = F.lit(ZERO_ADDRESS)
    kept = events.where((F.col("from") != zero) & (F.col("to") != zero) & (F.col("from") != F.col("to")))
    return kept.select(hex_address("from").alias("src"), hex_address("to").alias("dst"), "evt_block_time")


def address_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of BSC addresses linked, directly or through others, by stable-token transfers."""
    edges = transfer_edges(Tables(spark, tables_dir)).select("src", "dst").distinct()
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("address"), F.col("component").alias("component_id"), "component_size")


def address_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of BSC addresses over the directed, event-weighted stable-token transfer graph."""
    edges = transfer_edges(Tables(spark, tables_dir)).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    return pagerank(edges).select(F.col("node").alias("address"), "pagerank")


def fund_flow_trace(spark: SparkSession, tables_dir: str, max_hops: int = MAX_TRACE_HOPS) -> DataFrame:
    """Addresses reachable from treasury addresses by transfers, with hop distance and first receipt."""
    t = Tables(spark, tables_dir)
    edges = transfer_edges(t)
    treasury = current_labels(t.labels, chain="bsc").where(F.col("label") == "treasury").select(
        F.upper(F.regexp_replace("address_key", "^0x", "")).alias("h")).select(
        F.concat(F.lit("0x"), F.col("h")).alias("node"))
    reached = shortest_hops(edges, treasury, max_hops)
    prev = reached.select(F.col("node").alias("src"), F.col("hops").alias("src_hops"))
    firsts = (
        edges.join(prev, "src").join(reached.select(F.col("node").alias("dst"), "hops"), "dst")
        .where(F.col("src_hops") == F.col("hops") - 1)
        .groupBy("dst").agg(F.min("evt_block_time").alias("first_received_at"))
    )
    return reached.join(firsts.withColumnRenamed("dst", "node"), "node", "left").select(
        F.col("node").alias("address"), F.col("hops").cast("int").alias("hops"),
        F.when(F.col("hops") > 0, F.col("first_received_at")).alias("first_received_at"))


def _payments(t: Tables) -> DataFrame:
    """Stable-token events that move something between two addresses other than the zero address."""
    zero = F.lit(ZERO_ADDRESS)
    events = earliest_events(contract_transfers(t.transfers, stable_token(t.registry).contract))
    return events.where((F.col("value") > 0) & (F.col("from") != zero) & (F.col("to") != zero))


def circular_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circles of three BSC addresses that pass stable tokens round, with the amounts."""
    flows = _payments(Tables(spark, tables_dir)).where(F.col("from") != F.col("to")).groupBy(
        F.col("from").alias("src"), F.col("to").alias("dst")).agg(F.sum("value").cast("decimal(38,0)").alias("weight"))
    circles = directed_triangles(flows)
    return circles.select(*[hex_address(c).alias(f"address_{i}") for i, c in enumerate("abc", 1)],
                          *[F.col(c).alias(f"flow_{n}") for c, n in (("ab", 12), ("bc", 23), ("ca", 31))],
                          F.least("ab", "bc", "ca").alias("circulated"))


def treasury_addresses(t: Tables) -> DataFrame:
    """``node``: BSC addresses now labelled as treasury, in bytes."""
    return current_labels(t.labels, chain="bsc").where("label = 'treasury'").select(
        F.unhex(F.regexp_replace("address_key", "^0x", "")).alias("node"))


def earliest_fund_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When treasury stable tokens could first have reached each BSC address."""
    t = Tables(spark, tables_dir)
    events = _payments(t).select(F.col("from").alias("src"), F.col("to").alias("dst"), F.struct("evt_block_time", "evt_index").alias("time"))
    return earliest_arrivals(events, treasury_addresses(t)).select(
        hex_address("node").alias("address"), F.col("arrival.time.evt_block_time").alias("arrived_at"),
        hex_address("arrival.src").alias("from_address"))


CIRCULAR_TRANSFERS_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (evt_tx_hash, evt_index) * FROM token_transfers WHERE contract_address = {sql.STABLE_CONTRACT}
            ORDER BY evt_tx_hash, evt_index, evt_block_time, ingested_at),
f AS (SELECT '0x' || hex("from") AS a, '0x' || hex("to") AS b, CAST(sum(value) AS DECIMAL(38,0)) AS flow FROM ev
      WHERE value > 0 AND "from" <> "to" AND unhex(repeat('00', 20)) NOT IN ("from", "to") GROUP BY 1, 2)
SELECT x.a AS address_1, y.a AS address_2, z.a AS address_3, x.flow AS flow_12, y.flow AS flow_23, z.flow AS flow_31,
       least(x.flow, y.flow, z.flow) AS circulated
FROM f x JOIN f y ON y.a = x.b JOIN f z ON z.a = y.b AND z.b = x.a WHERE x.a < y.a AND x.a < z.a
"""
