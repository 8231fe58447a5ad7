"""Removal of passages that a document shares with an earlier one, by aligning the two line by line.

Documents are paired through shared lines.  A rare line, held by a handful of
documents, pairs each of them with all earlier ones.  A passage of frequent
lines only pairs each holder with the earliest document that has those lines
in a row, so it costs one pair per document however many hold it.  Each pair
is aligned with patience diff, and the aligned blocks are deleted from the
later document.  What is left of it is compared with the whole earlier one by
runs of lines, so passages in another order or repeated ones go as well.  The earliest holder of a passage never loses it, so no text
vanishes from the corpus.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.llm.common import read_table, stored, unused

RARE_HOLDERS = 8  # a line held by so many documents at most pairs all of them
MIN_WORDS = 51  # shorter common blocks, such as a licence line, stay

Line = tuple[int, int, int]  # position, hash, number of words


def anchors(a: list[Line], b: list[Line]) -> list[tuple[int, int]]:
    """Longest run of lines, in order in both, of those that occur once in each."""
    once_a = {h: i for i, h in enumerate(x[1] for x in a)}
    once_b = {h: i for i, h in enumerate(x[1] for x in b)}
    count_a, count_b = Counter(x[1] for x in a), Counter(x[1] for x in b)
    pairs = [(i, once_b[h]) for h, i in once_a.items() if count_a[h] == 1 and count_b.get(h) == 1]
    pairs.sort()
    tops: list[int] = []  # smallest last position in b of a run of each length
    ends: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(pairs):
        length = bisect_left(tops, j)
        back.append(ends[length - 1] if length else -1)
        tops[length:length + 1] = [j]
        ends[length:length + 1] = [k]
    run, k = [], ends[-1] if ends else -1
    while k >= 0:
        run.append(pairs[k])
        k = back[k]
    return run[::-1]


def patience(a: list[Line], b: list[Line]) -> list[tuple[int, int]]:
    """Aligned lines of ``a`` and ``b``, as indexes: equal ends, then anchors, then the gaps between them."""
    out: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0][1] == b[b0][1]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1][1] == b[b1 - 1][1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        found = anchors(a[a0:a1], b[b0:b1]) if a0 < a1 and b0 < b1 else []
        if found:
            marks = [(-1, -1), *found, (a1 - a0, b1 - b0)]
            out += [(a0 + i, b0 + j) for i, j in found]
            gaps += [(a0 + i + 1, a0 + k, b0 + j + 1, b0 + m) for (i, j), (k, m) in zip(marks, marks[1:])]
    return sorted(out)


def aligned_blocks(later: list[Line], earlier: list[Line], min_words: int) -> list[int]:
    """Positions of ``later``'s lines in aligned blocks, unbroken in both documents, of ``min_words`` words at least."""
    blocks: list[list[tuple[int, int, int]]] = []
    for i, j in patience(later, earlier):
        here = (later[i][0], earlier[j][0], later[i][2])
        if blocks and (blocks[-1][-1][0] + 1, blocks[-1][-1][1] + 1) == here[:2]:
            blocks[-1].append(here)
        else:
            blocks.append([here])
    return [p for block in blocks if sum(w for *_, w in block) >= min_words for p, *_ in block]


def line_runs(lines: list[Line], min_words: int) -> Iterator[tuple[int, int, int]]:
    """``start, end, hash`` of the shortest unbroken run with ``min_words`` words from each line that is not blank.

    Two documents with a common block of so many words have a run in common.
    """
    end, words = 0, 0
    for start, (_, _, count) in enumerate(lines):
        while end < len(lines) and words < min_words and (end == start or lines[end][0] == lines[end - 1][0] + 1):
            words += lines[end][2]
            end += 1
        if count and words >= min_words:
            run = np.array([x[1] for x in lines[start:end]], np.int64)
            yield start, end, int(np.uint64(xxhash.xxh64_intdigest(run.tobytes())).astype(np.int64))
        words -= count


def common_blocks(later: list[Line], earlier: list[Line], min_words: int) -> list[int]:
    """Positions of ``later``'s lines in blocks of ``min_words`` words at least that ``earlier`` has too, anywhere."""
    lost = set(aligned_blocks(later, earlier, min_words))
    held = {x[1] for x in earlier}
    left = [x for x in later if x[0] not in lost and x[1] in held]
    if sum(x[2] for x in left) >= min_words:
        # The shortest runs from each line onwards and back cover every line of a common block.
        for a, b in ((left, earlier), (backwards(left), backwards(earlier))):
            known = {run for *_, run in line_runs(b, min_words)}
            reached = 0
            for start, end, run in line_runs(a, min_words):
                if run in known:
                    lost.update(abs(x[0]) for x in a[max(start, reached):end])
                    reached = end
    return sorted(lost)


def backwards(lines: list[Line]) -> list[Line]:
    return [(-position, line, words) for position, line, words in reversed(lines)]


def _rows(lines) -> list[Line]:
    return [(x["position"], x["hash"], x["words"]) for x in lines]


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def shared_lines(docs: DataFrame, min_words: int = MIN_WORDS, rare: int = RARE_HOLDERS) -> DataFrame:
    """``doc, positions``: the lines that each document loses to earlier ones, counted from 0.

    ``docs`` has ``doc`` (any type that has an order) and ``text``; documents
    that lose nothing have no row.  Rows that repeat both columns count once.
    """
    lines = docs.select("doc", F.posexplode(F.transform(lines_of(F.col("text")), lambda line: F.struct(
        F.xxhash64(F.trim(line)).alias("hash"), F.size(F.split(F.trim(line), " +")).alias("words"),
        (F.trim(line) == "").alias("blank")))).alias("position", "line")).select("doc", "position", "line.*")
    lines = stored(lines, "line-hashes")
    holders = lines.where("not blank").select("hash", "doc").distinct()
    shared = holders.groupBy("hash").agg(F.count("*").alias("held")).where("held > 1")
    # Blank lines count as shared, so that they do not break a block.
    kept = lines.join(shared, "hash", "left").where("blank or held is not null")
    line = F.struct("position", "hash", F.when(F.col("blank"), 0).otherwise(F.col("words")).alias("words"),
                    (F.col("blank") | (F.col("held") > rare)).alias("frequent"))
    known = stored(kept.groupBy("doc").agg(
        F.sort_array(F.collect_set(line)).alias("lines"),  # a set: repeated rows bring each line again
        F.collect_set(F.when(F.col("held") <= rare, F.col("hash"))).alias("rare")), "shared-lines")
    by_rare = known.select("doc", F.explode("rare").alias("hash"))
    few = by_rare.groupBy("hash").agg(F.collect_list("doc").alias("docs"))

    @F.pandas_udf("array<long>")
    def runs(lines: pd.Series) -> pd.Series:
        return pd.Series([sorted({run for *_, run in line_runs(_rows(x), min_words)}) for x in lines], dtype=object)

    frequent = known.select("doc", F.filter("lines", lambda x: x["frequent"]).alias("lines")).where(
        F.exists("lines", lambda x: x["words"] > 0))
    by_run = stored(frequent.select("doc", F.explode(runs("lines")).alias("run")), "line-runs")
    earliest = by_run.groupBy("run").agg(F.min("doc").alias("other"))
    pairs = by_run.join(earliest, "run").select("doc", "other").unionByName(
        few.select(F.explode("docs").alias("doc"), "docs").select("doc", F.explode("docs").alias("other"))
    ).where(F.col("other") < F.col("doc")).distinct()

    @F.pandas_udf("array<int>")
    def blocks(later: pd.Series, earlier: pd.Series) -> pd.Series:
        return pd.Series([common_blocks(_rows(a), _rows(b), min_words) for a, b in zip(later, earlier)], dtype=object)

    both = pairs.join(known.select("doc", F.col("lines").alias("later")), "doc").join(
        known.select(F.col("doc").alias("other"), F.col("lines").alias("earlier")), "other")
    found = both.select("doc", F.explode(blocks("later", "earlier")).alias("position"))
    return found.groupBy("doc").agg(F.collect_set("position").alias("positions"))


def delete_shared_lines(docs: DataFrame, min_words: int = MIN_WORDS, count: str | None = None) -> DataFrame:
    """``docs`` (``doc_id, text`` and others) without the blocks that each document shares with an earlier one.

    "Earlier" is a smaller ``doc_id``, then a smaller hash of the text.  Rows
    that repeat both are one document and are treated alike.  Rows with a null
    id or text stay as they are.  ``count`` names a column for the number of
    deleted lines.
    """
    doc = F.when(F.col("doc_id").isNotNull() & F.col("text").isNotNull(),
                 F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")))
    key, gone = unused(docs, "doc"), unused(docs, "lost")
    lost = shared_lines(docs.select(doc.alias("doc"), "text").where("doc is not null"), min_words).select(
        F.col("doc").alias(key), F.col("positions").alias(gone))
    left = F.filter(lines_of(F.col("text")), lambda line, i: ~F.array_contains(gone, i))
    cut = docs.withColumn(key, doc).join(lost, key, "left").withColumn(
        "text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    if count:
        cut = cut.withColumn(count, F.coalesce(F.size(gone), F.lit(0)))
    return cut.select(*[F.col(f"`{c}`") for c in docs.columns], *([count] if count else []))


def documents_without_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents after deletion of shared passages, with the number of lines each one lost."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return delete_shared_lines(docs, count="deleted_lines")
