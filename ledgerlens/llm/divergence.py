"""How the sources of each language differ in their words: an audit of a corpus before it is mixed.

Words are counted by chunks, the pieces between white space.  Each task counts
chunks, each different chunk of the corpus is taken apart into terms once, and
the terms are joined back to the counts.  So the costly part depends on
the number of different chunks and not on the length of the corpus.

A term counts if enough documents of its language have it.  Each source then has a
smoothed share for every such term, in parts of a billion, and sources are
compared by how far their shares are apart.  All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerlens.llm.common import read_table, stored

MIN_DOCUMENTS = 3
TOP_TERMS = 200
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"  # runs of ASCII letters and of anything beyond ASCII
SCALE = 1_000_000_000
STEP_BYTES = 32 << 20  # text that a task counts at a time
CHUNKS = "lang string, source string, chunk string, n long, docs long, first long, last long"


def count_chunks(docs: DataFrame) -> DataFrame:
    """Occurrences of each chunk by language and source, and its documents: how many, the lowest and the highest id.

    ``docs`` has ``lang, source, text`` and ``id``, which must differ from row
    to row.  A chunk has a row for each part of a task's text.
    """

    def steps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + STEP_BYTES)))
            yield batch.slice(start, end - start)
            start = end

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in steps(batch)):
            split = pc.ascii_split_whitespace(pc.ascii_lower(part["text"]))
            words = pc.list_flatten(split).dictionary_encode()
            in_document = pa.table({"row": pc.list_parent_indices(split), "word": words.indices}).group_by(
                ["row", "word"], use_threads=False).aggregate([([], "count_all")])
            groups = pa.StructArray.from_arrays([part["lang"], part["source"]], ["lang", "source"])
            numbers: dict[tuple, int] = {}
            group = pa.array([numbers.setdefault((g["lang"], g["source"]), len(numbers)) for g in groups.to_pylist()], pa.int32())
            counts = in_document.append_column("group", group.take(in_document["row"])).append_column(
                "id", part["id"].take(in_document["row"])).group_by(["group", "word"], use_threads=False).aggregate(
                [("count_all", "sum"), ("id", "count"), ("id", "min"), ("id", "max")])
            names = list(zip(*numbers)) or [(), ()]
            yield from pa.table({
                "lang": pa.array(names[0], pa.string()).take(counts["group"]),
                "source": pa.array(names[1], pa.string()).take(counts["group"]),
                "chunk": words.dictionary.take(counts["word"]), "n": counts["count_all_sum"], "docs": counts["id_count"],
                "first": counts["id_min"], "last": counts["id_max"]}).to_batches(100_000)

    return docs.select("lang", "source", "id", "text").mapInArrow(count, CHUNKS)


def term_counts(docs: DataFrame, enough: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, term, counts``: the terms in at least ``enough`` (3 at most) documents of a language, counted by source.

    ``counts`` has ``source, n`` for the sources that have the term.
    """
    if not 1 <= enough <= 3:
        raise ValueError("chunks keep the ids of two documents, which decides whether a term has up to three")
    # The tasks have added up their chunks already, so they are dealt out before Spark adds up the rest.
    chunks = stored(count_chunks(docs).repartition("lang", "source", "chunk").groupBy("lang", "source", "chunk").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.min("first").alias("first"), F.max("last").alias("last")),
        "chunk-counts")
    terms = chunks.select("chunk").distinct().select("chunk", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), 0)).alias("term"))
    # Several chunks can bring a term to the same documents.  Two ids are all that a chunk of fewer than three
    # documents has, so a term has a third document if a chunk has three or an id is neither the lowest nor the highest.
    term = Window.partitionBy("lang", "term")
    rows = chunks.join(terms, "chunk").withColumn("most", F.sum("docs").over(term)).where(F.col("most") >= enough)
    rows = rows.withColumn("low", F.min("first").over(term)).withColumn("high", F.max("last").over(term))
    between = F.col("first").between(F.col("low") + 1, F.col("high") - 1) | F.col("last").between(F.col("low") + 1, F.col("high") - 1)
    known = F.when((F.col("docs") > 2) | between, 3).when(F.col("low") < F.col("high"), 2).otherwise(1)
    return rows.withColumn("known", known).groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.max("known").alias("known")).groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("counts"), F.max("known").alias("known")).where(
        F.col("known") >= enough).drop("known")


def share(n: str, total: str) -> Column:
    """A term's smoothed share of ``total`` in parts of a billion, from 1; ``total`` has one more for every term."""
    return F.expr(f"1 + (cast({n} + 1 as decimal(20, 0)) * {SCALE}) div cast({total} as decimal(20, 0))")


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``share`` of arrays, by long division in steps of three digits, so that nothing overflows."""
    left, out = n + 1, np.zeros_like(n)
    for _ in range(3):
        left = left * 1000
        out, left = out * 1000 + left // total, left % total
    return out + 1


def distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def distance_sums(terms: DataFrame, sources: dict[str, dict[str, int]]) -> DataFrame:
    """``lang, source, item, value``: distance of a source from each other one, summed over all terms of their language.

    ``terms`` is that of ``term_counts``; ``sources`` has the totals of each language's sources.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, counts = np.array(batch["lang"].to_pylist(), object), batch["counts"]
            rows = pc.list_parent_indices(counts).to_numpy()
            source, n = counts.flatten().flatten()
            for lang in set(langs):
                names, totals = list(sources[lang]), np.array(list(sources[lang].values()))
                total = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                own = np.flatnonzero(langs == lang)
                step = max(1, (1 << 20) // len(names))
                for start in range(0, len(own), step):
                    place = np.full(len(langs), -1)
                    part = own[start:start + step]
                    place[part] = np.arange(len(part))
                    here = place[rows] >= 0
                    table = np.zeros((len(part), len(names)), np.int64)
                    table[place[rows[here]], pc.index_in(source.filter(here), pa.array(names)).to_numpy()] = n.filter(here)
                    table = shares(table, totals)
                    for other in range(len(names)):
                        q = table[:, other:other + 1]
                        total[:, other] += ((table - q) ** 2 // q).sum(0)
        for lang, total in sums.items():
            names = pa.array(sources[lang])
            source, item = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch([pa.array([lang] * len(item), pa.string()), names.take(pa.array(source)), names.take(
                pa.array(item)), pa.array(total.ravel())], names=["lang", "source", "item", "value"])

    parts = terms.select("lang", "counts").mapInArrow(add, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, enough: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for ``docs`` (``text, lang, source``).

    Part ``pair`` ranks the other sources of the language by their distance from
    the source.  Part ``term`` ranks the terms that the source has more of than
    its language, up to ``top``.  A null language, source or text is an empty
    one.  Every row is a document of its own, repeated rows too.  Without terms
    all distances are 0.

    The list of sources is held in memory: the result has its square of rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")],
                       F.monotonically_increasing_id().alias("id"))
    kept = stored(term_counts(docs, enough), "term-counts")
    sizes = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = stored(groups.select("lang", "source", (F.col("n") + F.col("terms")).alias("total"), (
        F.sum("n").over(Window.partitionBy("lang")) + F.col("terms")).alias("lang_total")), "source-sizes")
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.orderBy("lang", "source").collect():
        totals[row.lang][row.source] = row.total

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item").join(
        distance_sums(kept, dict(totals)), ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    held = F.aggregate("counts", F.lit(0).cast("long"), lambda total, c: total + c["n"]).alias("held")
    telling = kept.select("lang", "term", held, F.inline("counts")).join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share("n", "total").alias("p"), share("held", "lang_total").alias("q")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value"))
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(
        telling.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of the stored documents differ, by language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
