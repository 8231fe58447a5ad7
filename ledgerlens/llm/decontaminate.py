"""Removal of benchmark passages from training documents.

The benchmark's word windows form a set that every task holds; each document
is scanned once, and a word is hit when a window that contains it occurs in
the document.  Each task first maps words to the benchmark's own vocabulary,
so only runs of known words are hashed, and every hash match is verified
word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.llm.common import read_table, stored, unused

WINDOW_WORDS = 13
MAX_WINDOWS = 2_000_000  # benchmark windows held by a task at a time, about 100 bytes each
SCANNED_CHARACTERS = 1_000_000  # of texts whose words a task holds at a time, about 100 bytes each
HIT_SHARE = 20  # a document is contaminated when one word in so many is hit

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
# UTF-8 bytes of words stay, with A-Z in lower case; every other byte becomes a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
HITS = "n_words long, n_hit long, spans array<long>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class WindowSet:
    """Word windows of benchmark items, searched for in many texts at once."""

    def __init__(self, window: int = WINDOW_WORDS):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set[str]]] = {}  # by length, then by the window's word numbers
        self.size = 0

    def add(self, item: str, text: str | None) -> None:
        """An item of fewer words than a window is one window; one without words has none."""
        words = words_of(text)
        ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32)
        length = min(self.window, len(ids))
        for i in range(len(ids) - length + 1 if length else 0):
            self.items.setdefault(length, {}).setdefault(ids[i:i + length].tobytes(), set()).add(item)
            self.size += 1

    def prepare(self) -> WindowSet:
        """Sorted hashes of each length's windows, for the vectorised first look."""
        self.hashes = {n: np.unique(self._hash(np.frombuffer(b"".join(w), np.int32), np.arange(len(w)) * n, n))
                       for n, w in self.items.items()}
        return self

    @staticmethod
    def _hash(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        out = np.zeros(len(starts), np.uint64)
        for k in range(length):
            out = (out + ids[starts + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return out

    def scan(self, texts: list[str | None]) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
        """Per text: its number of words, the hit word ranges (apart and in order), and the items found."""
        words = [words_of(t) for t in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        starts = np.concatenate([[0], np.cumsum(lengths + 1)])  # an unknown word stands between two texts
        ids = np.fromiter(map(self.vocabulary.get, chain.from_iterable(chain(w, (b"",)) for w in words), repeat(0)),
                          np.int32, int(starts[-1]))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        found: list[dict] = [{} for _ in texts]
        for n, windows in self.items.items():
            at = np.nonzero(unknown[n:] == unknown[:-n])[0]
            at = at[np.isin(self._hash(ids, at, n), self.hashes[n])]
            for i, text in zip(at.tolist(), (np.searchsorted(starts, at, "right") - 1).tolist()):
                if items := windows.get(ids[i:i + n].tobytes()):
                    found[text][(i - int(starts[text]), n)] = items
        out = []
        for count, hits in zip(lengths.tolist(), found):
            spans: list[tuple[int, int]] = []
            for start, n in sorted(hits):
                if spans and start <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], max(spans[-1][1], start + n))
                else:
                    spans.append((start, start + n))
            out.append((count, spans, set().union(*hits.values())))
        return out

    def scan_all(self, texts: list[str | None]) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """``scan`` in steps of about ``SCANNED_CHARACTERS``, so that the words of few texts are held at a time."""
        steps = np.cumsum([len(t or "") for t in texts]) // SCANNED_CHARACTERS
        cuts = [0, *(np.flatnonzero(np.diff(steps)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            yield from self.scan(texts[start:end])


def window_sets(benchmark: DataFrame, window: int, max_windows: int) -> Iterator[WindowSet]:
    """The benchmark (``item_id, text``) in sets of about ``max_windows`` windows at most; one empty set at least."""
    current, given = WindowSet(window), False
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    for row in rows.toLocalIterator():
        current.add(row.item, row.text)
        if current.size >= max_windows:
            yield current.prepare()
            current, given = WindowSet(window), True
    if current.size or not given:
        yield current.prepare()


def with_hits(docs: DataFrame, benchmark: DataFrame, name: str = "benchmark_hits", window: int = WINDOW_WORDS,
              max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``docs`` with a column ``name``: words, hit words, hit word ranges (from, to, from, ...) and items found.

    A benchmark of more than ``max_windows`` windows is searched for in
    several passes, each adding to the hits of the one before, so a task's
    memory stays bounded.  Null and wordless texts have no words and no hits;
    repeated items count once.
    """
    found = None
    for windows in window_sets(benchmark, window, max_windows):
        if found is not None:
            docs = stored(docs, "benchmark-hits")
        held = docs.sparkSession.sparkContext.broadcast(windows)

        @F.pandas_udf(HITS)
        def scan(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
            rows = []
            for (count, new, names), old, old_names in zip(held.value.scan_all(texts.tolist()), spans, items):
                merged: list[int] = []
                pairs = new if old is None else sorted([*new, *zip(old[::2].tolist(), old[1::2].tolist())])
                for start, end in pairs:
                    if merged and start <= merged[-1]:
                        merged[-1] = max(merged[-1], end)
                    else:
                        merged += [start, end]
                names = names if old_names is None else names.union(old_names)
                rows.append((count, sum(merged[1::2]) - sum(merged[::2]), merged, sorted(names)))
            return pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])

        spans, items = ((F.col(f"`{name}`")[c] for c in ("spans", "items")) if found is not None else
                        (F.lit(None).cast("array<long>"), F.lit(None).cast("array<string>")))
        docs = found = docs.withColumn(name, scan(F.col("text"), spans, items))
    return docs


def contaminated(hits: Column) -> Column:
    """Whether at least one word is hit, and one in 20 of all words."""
    return (hits["n_hit"] > 0) & (hits["n_hit"] * HIT_SHARE >= hits["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated rows; all other rows and columns stay as they are."""
    hits = unused(docs, "hits")
    return with_hits(docs, benchmark, hits).where(~contaminated(F.col(hits))).drop(hits)


def cut_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every hit passage cut out of ``text``, from its first word to its last."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def without(text: str | None, ranges: np.ndarray) -> str | None:
            if text is None or not len(ranges):
                return text
            places = [m.span() for m in WORD.finditer(text)]
            kept, last = [], 0
            for start, end in zip(ranges[::2], ranges[1::2]):
                kept.append(text[last:places[start][0]])
                last = places[end - 1][1]
            return "".join([*kept, text[last:]])

        return pd.Series([without(t, s) for t, s in zip(texts, spans)], dtype=object)

    hits = unused(docs, "hits")
    return with_hits(docs, benchmark, hits).withColumn("text", cut("text", f"{hits}.spans")).drop(hits)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored document, how much of it is benchmark text and from which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = F.col("hits")
    return with_hits(docs, read_table(spark, tables_dir, "benchmark"), "hits").select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), contaminated(hits).alias("contaminated"))
