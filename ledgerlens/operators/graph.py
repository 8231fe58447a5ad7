"""Graph algorithms over edge tables, as iterated DataFrame joins.

Every iteration is a join of an edge table with a per-node table followed by
a grouped aggregate.  The edge table is written once and read in place by
each iteration.  Both sides of the join go through an ordinary shuffle, so
adaptive execution can split the partition of a hub (an address on a large
share of all edges) over several tasks, and aggregates fold each hub's
contributions before the shuffle.  Per-node results are checkpointed every
iteration, so lineage stays short and a lost executor only recomputes the
current step.  Loops end when the result has converged, never at a count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from ledgerlens.session import checkpoint_dir

def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component``: each node's component, named by its smallest node id.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label.  Labels only decrease and stay inside the component, so the loop
    ends, and its fixed point is the component minimum; jumping makes long
    paths converge in logarithmically many rounds.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("label")).checkpoint()
    while True:
        seen = both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("nl").alias("cand"))
        step = labels.join(seen, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "cand").alias("label"))
        heads = step.select(F.col("node").alias("label"), F.col("label").alias("ll"))
        # each row carries its previous label, so convergence is read off the checkpoint without a join
        jumped = step.join(heads, "label").select("node", "old", F.least("label", "ll").alias("label")).checkpoint()
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            return labels.withColumnRenamed("label", "component")


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight", damping: float = 0.85,
             tolerance: float = 1e-9) -> DataFrame:
    """``node, pagerank`` by power iteration until the largest relative change is below ``tolerance``.

    A node passes ``damping`` of its score to its successors in proportion
    to edge weight; nodes without successors spread theirs evenly over all
    nodes; every node also gets ``(1 - damping) / N``.  Scores sum to 1.
    Each round shrinks the distance to the fixed point by ``damping``, so the
    loop ends for any tolerance above the precision of a double.

    What nodes without successors spread is the same for every node, so the
    rounds leave it out and the scores are scaled to sum to 1 at the end.
    Nodes are numbered, and the links are kept partitioned by these numbers, so
    a round shuffles only scores and the sums that nodes receive.
    All links of one node lie in one partition, at most one for every other node.
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w")).checkpoint()
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct().select(
        "node", F.monotonically_increasing_id().alias("id")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("pagerank"))
    source, target = (nodes.select(F.col("node").alias(c), F.col("id").alias(f"{c}_id")) for c in ("src", "dst"))
    share = (F.col("w") / F.col("out_w")).alias("p")
    links = e.join(e.groupBy("src").agg(F.sum("w").alias("out_w")), "src").join(source, "src").join(target, "dst").select(
        "src_id", "dst_id", share).repartition(parts, "src_id").sortWithinPartitions("src_id").persist(StorageLevel.DISK_ONLY)
    base = (1.0 - damping) / n
    ranks = nodes.select("id", F.lit(base).alias("r"))
    while True:
        received = links.join(ranks.hint("merge"), links["src_id"] == ranks["id"]).groupBy("dst_id").agg(
            F.sum(F.col("p") * F.col("r")).alias("c"))
        new = ranks.join(received.hint("merge"), ranks["id"] == received["dst_id"], "left").select(
            "id", F.col("r").alias("old"), (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("r")).checkpoint()
        stats = new.agg(F.max(F.abs(F.col("r") - F.col("old")) / F.col("r")).alias("delta"), F.sum("r").alias("total")).first()
        ranks = new.select("id", "r")
        if stats["delta"] < max(tolerance, 1e-14):
            links.unpersist()
            return nodes.join(ranks, "id").select("node", (F.col("r") / F.lit(stats["total"])).alias("pagerank"))


def shortest_hops(edges: DataFrame, sources: DataFrame, max_hops: int, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, hops``: fewest directed edges from any source, up to ``max_hops``; sources have 0.

    Breadth-first: each round joins the frontier with the edges and keeps
    nodes not reached before.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct().checkpoint()
    reached = sources.select(F.col("node")).distinct().withColumn("hops", F.lit(0)).checkpoint()
    frontier = reached.select("node")
    for h in range(1, max_hops + 1):
        found = (links.join(frontier.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"))
                 .distinct().join(reached, "node", "left_anti")).checkpoint()
        if found.isEmpty():
            break
        reached = reached.unionByName(found.withColumn("hops", F.lit(h))).checkpoint()
        frontier = found
    return reached


def directed_triangles(edges: DataFrame) -> DataFrame:
    """``a, b, c, ab, bc, ca``: every directed circle of three nodes once, ``a`` being its smallest, with its edges' weights.

    ``edges`` has ``src, dst, weight``, each pair once and no loops.  Each
    undirected edge is listed at its end of the lower degree, and only pairs of
    edges at one such end are looked up.  No node has many edges there, however
    many it has in all, so a hub costs no more than its neighbours do.
    """
    checkpoint_dir(edges.sparkSession)
    forward = F.when(F.col("src") < F.col("dst"), F.col("weight"))
    back = F.when(F.col("src") > F.col("dst"), F.col("weight"))
    pairs = edges.groupBy(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).agg(
        F.max(forward).alias("uv"), F.max(back).alias("vu")).checkpoint()
    degrees = pairs.select(F.explode(F.array("u", "v")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    u, v = (degrees.select(F.col("node").alias(n), F.struct("degree", "node").alias(f"{n}_rank")) for n in "uv")
    ranked = pairs.join(u, "u").join(v, "v")
    first = F.col("u_rank") < F.col("v_rank")
    listed = ranked.select(
        F.when(first, F.col("u")).otherwise(F.col("v")).alias("low"), F.when(first, F.col("v")).otherwise(F.col("u")).alias("high"),
        F.when(first, F.col("uv")).otherwise(F.col("vu")).alias("up"), F.when(first, F.col("vu")).otherwise(F.col("uv")).alias("down")).checkpoint()
    one = listed.select("low", F.col("high").alias("x"), F.col("up").alias("low_x"), F.col("down").alias("x_low"))
    two = listed.select("low", F.col("high").alias("y"), F.col("up").alias("low_y"), F.col("down").alias("y_low"))
    # x < y names each pair of edges once, and the third edge by its ends.
    wedges = one.join(two, "low").where("x < y and (low_x is not null and y_low is not null or low_y is not null and x_low is not null)")
    closed = wedges.join(pairs.select(F.col("u").alias("x"), F.col("v").alias("y"), F.col("uv").alias("xy"), F.col("vu").alias("yx")), ["x", "y"])
    circles = closed.select(F.inline(F.array(
        F.struct(F.col("low").alias("p"), F.col("x").alias("q"), F.col("y").alias("r"), F.col("low_x").alias("pq"),
                 F.col("xy").alias("qr"), F.col("y_low").alias("rp")),
        F.struct(F.col("low").alias("p"), F.col("y").alias("q"), F.col("x").alias("r"), F.col("low_y").alias("pq"),
                 F.col("yx").alias("qr"), F.col("x_low").alias("rp"))))).where("pq is not null and qr is not null and rp is not null")
    turns = [("p", "q", "r", "pq", "qr", "rp"), ("q", "r", "p", "qr", "rp", "pq"), ("r", "p", "q", "rp", "pq", "qr")]
    turned = [F.struct(*[F.col(c).alias(n) for c, n in zip(t, ("a", "b", "c", "ab", "bc", "ca"))]) for t in turns]
    smallest = F.when(F.col("p") == F.least("p", "q", "r"), turned[0]).when(F.col("q") == F.least("p", "q", "r"), turned[1]).otherwise(turned[2])
    return circles.select(smallest.alias("circle")).select("circle.*")


def earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """``node, arrival``: the earliest edge that ends a walk from a source whose edges follow one another in time.

    ``edges`` has ``src, dst`` and ``time``, a struct with an order; each edge of
    a walk must have a greater ``time`` than the one before.  ``arrival`` has
    ``time`` and ``src`` of the last edge, the smallest ``src`` if several tie.  Sources have
    no row.  Each round follows only the nodes whose arrival has improved, until
    none does.
    """
    checkpoint_dir(edges.sparkSession)
    sources = sources.select("node").distinct().checkpoint()
    inner = edges.join(sources.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst", "time").checkpoint()
    arrival = F.struct("time", "src")
    found = inner.join(sources.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
        F.min(arrival).alias("arrival"))
    known = found.withColumn("improved", F.lit(True)).checkpoint()
    while not known.where("improved").isEmpty():
        front = known.where("improved").select(F.col("node").alias("src"), F.col("arrival.time").alias("since"))
        later = inner.join(front, "src").where("time > since").groupBy(F.col("dst").alias("node")).agg(F.min(arrival).alias("other"))
        better = F.col("arrival").isNull() | (F.col("other") < F.col("arrival"))
        known = known.join(later, "node", "full").select("node", F.when(F.col("other").isNotNull() & better, F.col("other")).otherwise(
            F.col("arrival")).alias("arrival"), F.coalesce(F.col("other").isNotNull() & better, F.lit(False)).alias("improved")).checkpoint()
    return known.select("node", "arrival")
