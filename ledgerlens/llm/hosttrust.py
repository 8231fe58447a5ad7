"""URL filter: explicit rules first, then trust that spreads over the links between hosts.

Pages that an allow rule covers make their host trusted, pages that a block
rule covers make theirs distrusted.  Trust follows links forwards (whom a
trusted host links to is likelier good), distrust follows them backwards (who
links to a blocked host is likelier bad); both are personalised PageRanks.
Hosts that publish the same passages are linked as well, through a node for
all passages of the same hosts, so a passage on very many hosts costs one link
for each of them and not one for each pair.  A page without a rule of its own is judged by its
host's two scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.llm.common import read_table, stored

# (verdict, rule): a host with its subdomains, and the beginning of a path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/"))
KINDS = ("trust", "distrust")
DAMPING = 0.85
PRECISION = 1e-6  # share of all trust that may still be on its way when spreading stops
STEPS_STORED = 5  # steps between two written tables
PASSAGE_WORDS = 5  # shorter texts say nothing about who copies whom
LINKS_PER_TASK = 1_000_000
LINK = r"""(?i)href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """``verdict, rule`` of the longest rule that fits; null if none does."""
    choice = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        choice = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(choice)
    return choice


def host_links(pages: DataFrame) -> DataFrame:
    """``src, dst, n``: links between different hosts, from absolute links in ``html``."""
    links = pages.select(host_of(F.col("url")).alias("src"), F.explode(
        F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
    targets = links.select("src", host_of(F.concat(F.lit("http:"), F.regexp_replace("link", "(?i)^https?:", ""))).alias("dst"))
    return targets.where("src != dst and src != '' and dst != ''").groupBy("src", "dst").agg(F.count("*").alias("n"))


def passage_links(pages: DataFrame) -> DataFrame:
    """``src, dst, n``: links from hosts to the passages that other hosts have too, and back.

    A passage is the text between two tags; it counts once for a host that
    repeats it.  Passages that are held by exactly the same hosts pass on
    trust in the same way, so they share one node, and ``n`` is their number.
    The node is named ``#`` and a hash of its hosts, which no host can be;
    each step of spreading shuffles these names, so the hash is in base 64.
    """
    texts = pages.select(host_of(F.col("url")).alias("host"), F.explode(
        F.regexp_extract_all("html", F.lit(">([^<>]+)"), F.lit(1))).alias("text")).where("host != ''")
    words = F.array_remove(F.split("text", r"\s+"), "")
    held = stored(texts.select("host", words.alias("words")).where(F.size("words") >= PASSAGE_WORDS).select(
        "host", F.xxhash64("words").alias("passage")).distinct(), "host-passages")
    holders = held.groupBy("passage").agg(F.count("*").alias("hosts"), F.bit_xor(F.xxhash64("host")).alias("holders"))
    node = F.concat(F.lit("#"), F.rtrim(F.base64(F.unhex(F.hex(F.xxhash64("hosts", "holders")))), F.lit("=")))
    shared = held.join(holders.where("hosts > 1").select("passage", node.alias("node")), "passage").groupBy("host", "node").agg(
        F.count("*").alias("n"))
    return shared.select(F.explode(F.array(
        F.struct(F.col("host").alias("src"), F.col("node").alias("dst"), "n"),
        F.struct(F.col("node").alias("src"), F.col("host").alias("dst"), "n"))).alias("link")).select("link.*")


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, precision: float = PRECISION) -> DataFrame:
    """``kind, host, score``: personalised PageRank of both kinds of seeds (``kind, host, weight``).

    Trust moves from ``src`` to ``dst``, distrust from ``dst`` to ``src``.
    Each step passes on ``damping`` of what arrived in the last one, until all
    that can still arrive is less than ``precision``.  A step is one join of
    the links with a small row per host, in as many tasks as the links need;
    a row holds both kinds, so hosts that link to each other are joined once.
    Every host also has a link to itself (``own``) that carries its scores along.
    """
    none = F.lit(0).cast("long")
    both = links.select(F.explode(F.array(
        F.struct(F.col("src").alias("host"), F.col("dst").alias("to"), F.col("n").cast("long").alias("trust"), none.alias("distrust")),
        F.struct(F.col("dst").alias("host"), F.col("src").alias("to"), none.alias("trust"), F.col("n").cast("long").alias("distrust"))
    )).alias("link")).select("link.*").groupBy("host", "to").agg(*[F.sum(k).alias(k) for k in KINDS])
    out = both.groupBy("host").agg(*[F.sum(k).alias(f"all_{k}") for k in KINDS])
    moves = both.join(out, "host").select("host", "to", *[
        F.when(F.col(k) > 0, F.col(k) / F.col(f"all_{k}") * damping).otherwise(0.0).alias(k) for k in KINDS], F.lit(0.0).alias("own"))
    # Every link is there from both of its ends, so ``host`` has all of them.
    hosts = both.select("host").unionByName(seeds.select("host")).distinct()
    shares = stored(moves.unionByName(hosts.select(
        "host", F.col("host").alias("to"), *[F.lit(0.0).alias(k) for k in KINDS], F.lit(1.0).alias("own"))), "host-links")
    parts = 1 + shares.count() // LINKS_PER_TASK
    shares = shares.coalesce(parts)
    totals = seeds.groupBy("kind").agg(F.sum("weight").alias("all"))
    start = seeds.join(totals, "kind").select("kind", "host", (F.col("weight") / F.col("all") * (1 - damping)).alias("start"))
    first = {k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("start"))), F.lit(0.0)) for k in KINDS}
    state = start.groupBy("host").agg(*[first[k].alias(f"{what}_{k}") for what in ("moving", "score") for k in KINDS]).coalesce(parts)
    while True:
        state = stored(state, "host-scores").coalesce(parts)
        moving = max(left or 0.0 for left in state.agg(*[F.sum(f"moving_{k}") for k in KINDS]).first())
        if moving * damping / (1 - damping) < precision:
            return state.select("host", F.explode(F.array(*[
                F.struct(F.lit(k).alias("kind"), F.col(f"score_{k}").alias("score")) for k in KINDS])).alias("s")).where(
                "s.score > 0").select("s.kind", "host", "s.score")
        for _ in range(STEPS_STORED):
            # With one task's worth of links a merge join needs no shuffle, and all steps run in that task.
            state = shares.join(state.hint("merge"), "host").groupBy(F.col("to").alias("host")).agg(
                *[F.sum(F.col(k) * F.col(f"moving_{k}")).alias(f"moving_{k}") for k in KINDS],
                *[F.sum(F.col("own") * F.col(f"score_{k}")).alias(f"before_{k}") for k in KINDS]).select(
                "host", *[f"moving_{k}" for k in KINDS],
                *[(F.col(f"before_{k}") + F.col(f"moving_{k}")).alias(f"score_{k}") for k in KINDS]).coalesce(parts)


def judge(pages: DataFrame, links: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``pages`` (``page_id, url``).

    ``links`` has ``src, dst, n``.  A page that no rule fits is blocked when its
    host has more distrust than trust, and allowed otherwise, also when it
    has neither.  Null urls and urls without ``://`` have an empty host and
    path, and are allowed unless a rule says otherwise.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    known = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "fit", fitting_rule(F.col("host"), F.col("path"), rules))
    kind = F.when(F.col("fit.verdict") == "allow", "trust").otherwise("distrust")
    seeds = known.where("fit is not null and host != ''").groupBy(kind.alias("kind"), "host").agg(
        F.count("*").alias("weight"))
    scores = spread(seeds, links).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("score"))).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("score"))).alias("distrust"))
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    return known.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(distrust > trust, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the stored pages, by the links that they hold and the passages that their hosts share."""
    pages = read_table(spark, tables_dir, "pages")
    return judge(pages, stored(host_links(pages).unionByName(passage_links(pages)), "page-links"))
