"""Near-duplicate documents by SimHash fingerprints, found with Golay-code fuzzy keys.

A fingerprint has 64 bits; two documents are linked when their fingerprints
differ in at most three.  The bits are cut into segments of 23, 23 and 18.
Three errors either leave one segment untouched and put one error at most in
another, or put exactly one in each.  The binary Golay code puts every 23-bit
word within distance 3 of exactly one codeword, so for two words that differ in
at most one bit, the codeword nearest to either lies within distance 4 of the
other.  Fingerprints therefore join under an untouched segment with a codeword
of a second one, and under codewords of all three.  No link is missed, and keys
of 30 to 36 bits keep unrelated fingerprints apart in very large corpora.
Candidates are verified on the full fingerprint inside the join.

Tables with a row per fingerprint are joined by sorting: Spark estimates them
from compressed columns and would gather them on the driver to broadcast them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.llm.common import read_table, stored
from ledgerlens.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and width of each segment
GENERATOR = 0b101011100011  # of the cyclic binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _remainder(words: np.ndarray) -> np.ndarray:
    """Syndrome of 23-bit words: their remainder by the generator polynomial."""
    left = words.astype(np.int64)
    for bit in range(22, 10, -1):
        left = np.where(left >> bit & 1, left ^ (GENERATOR << (bit - 11)), left)
    return left


@lru_cache(maxsize=1)
def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome: the error to the nearest codeword, and the errors to those at distance 4 (0 where none)."""
    nearest = np.zeros(2048, np.int64)
    further: dict[int, list[int]] = {}
    for weight in range(1, 5):
        errors = np.array([sum(1 << i for i in c) for c in combinations(range(23), weight)], np.int64)
        for syndrome, error in zip(_remainder(errors).tolist(), errors.tolist()):
            if weight < 4:
                nearest[syndrome] = error
            else:
                further.setdefault(syndrome, []).append(error)
    around = np.zeros((2048, max(map(len, further.values()))), np.int64)
    for syndrome, errors in further.items():
        around[syndrome, : len(errors)] = errors
    return nearest, around


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of 64-bit fingerprints, as two matrices with a row each; -1 pads a row.

    Fingerprints x and y that differ in at most three bits have a key that is
    in x's row of the first matrix and in y's row of the second.
    """
    nearest, around = _decoder()
    words, own, near = [], [], []
    for start, width in SEGMENTS:
        word = (fingerprints >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)
        syndrome = _remainder(word)
        words.append(word[:, None])
        own.append((word ^ nearest[syndrome])[:, None] >> 11)  # the code is systematic: its upper 12 bits are the index
        errors = around[syndrome]
        near.append(np.column_stack([own[-1], np.where(errors > 0, (word[:, None] ^ errors) >> 11, -1)]))
    left, right = [], []
    for number, (same, close) in enumerate(permutations(range(3), 2), 1):  # one segment untouched
        start = number << 36 | words[same] << 12
        left.append(start | own[close])
        right.append(np.where(near[close] >= 0, start | near[close], -1))
    # One error in each segment; each side lists the codewords around some segments, so that neither needs too many keys.
    left.append(np.where(near[2] >= 0, own[0] << 24 | own[1] << 12 | near[2], -1))
    first, second = near[0][:, :, None], near[1][:, None, :]
    both = np.where((first >= 0) & (second >= 0), first << 24 | second << 12 | own[2][:, :, None], -1)
    right.append(both.reshape(len(fingerprints), near[0].shape[1] * near[1].shape[1]))
    return np.hstack(left), np.hstack(right)


def _majority(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document, the bits set in over half of its hashes; documents lie one after another, none empty."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    # Runs of at most 255 hashes are counted in the byte lanes of 64-bit words, eight bits at a time.
    runs = [np.arange(a, b, 255) for a, b in zip(starts.tolist(), ends.tolist())]
    first_run = np.cumsum([0, *map(len, runs)])[:-1]
    cuts = np.concatenate(runs)
    out = np.zeros(len(lengths), np.uint64)
    lanes = np.uint64(0x0101010101010101)
    for bit in range(8):
        counts = np.add.reduceat(hashes >> np.uint64(bit) & lanes, cuts).view(np.uint8).reshape(-1, 8)
        totals = np.add.reduceat(counts, first_run, axis=0, dtype=np.int64)
        for lane in range(8):
            out |= (2 * totals[:, lane] > lengths).astype(np.uint64) << np.uint64(8 * lane + bit)
    return out


def fingerprints_of(texts: list[str | None], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash fingerprints of texts; without words (or null) a fingerprint is zero."""
    lengths = np.zeros(len(texts), np.int64)
    digest = xxhash.xxh64_intdigest
    parts = []
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()  # on bytes, both see ASCII only
        if words:
            longer = len(words) > shingle_words
            shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if longer else [b" ".join(words)]
            hashes = [digest(s, 42) for s in shingles]
            lengths[i] = len(hashes)
            parts.append(np.array(hashes, np.uint64))
    out = np.zeros(len(texts), np.uint64)
    if parts:
        out[lengths > 0] = _majority(np.concatenate(parts), lengths[lengths > 0])
    return out


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    every word shingle is hashed with XXH64 (seed 42), repeats included.  A
    text of fewer words is one shingle.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints_of(texts.tolist(), shingle_words).view(np.int64))

    return of(text)


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: every pair of different fingerprints (column ``fp``, distinct) within ``max_bits`` (3 at most)."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find differences of up to {MAX_BITS} bits")

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = batch["fp"].to_numpy()
            for side, matrix in enumerate(golay_keys(fp.view(np.uint64))):
                row, column = np.nonzero(matrix >= 0)
                yield pd.DataFrame({"side": side, "key": matrix[row, column], "fp": fp[row]})

    keyed = fingerprints.select("fp").mapInPandas(keys, "side int, key long, fp long")
    left = keyed.where("side = 0").select("key", F.col("fp").alias("a"))
    right = keyed.where("side = 1").select("key", F.col("fp").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return left.hint("merge").join(right, (left["key"] == right["key"]) & near).select("a", "b").distinct()


def fingerprint_groups(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fp, group``: the linked fingerprints only, with the smallest fingerprint they reach."""
    return connected_components(close_pairs(fingerprints.select("fp").distinct(), max_bits), "a", "b").select(
        F.col("node").alias("fp"), F.col("component").alias("group"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that a document reaches over
    links, itself included.  Copies share a fingerprint and so a component.
    Null and wordless texts have fingerprint zero and are linked like others.
    Rows with a null ``doc_id`` are linked too, but never name a component
    unless it has no other row; repeated rows stay repeated.
    """
    prints = stored(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    smallest = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    grouped = smallest.join(fingerprint_groups(smallest, max_bits).hint("merge"), "fp", "left").withColumn(
        "group", F.coalesce("group", "fp"))
    named = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    component = grouped.join(named.hint("merge"), "group").select("fp", "component_id")
    return prints.join(component.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest ``doc_id``, then of the smallest text.

    All columns stay as they are.  Rows are first folded to one per
    fingerprint, which spreads each group of exact copies over all tasks
    before the shuffle, and only then joined to the groups.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text"))
    rows = docs.select(row.alias("row"), order.alias("order"), simhash(F.col("text"), shingle_words).alias("fp"))
    firsts = stored(rows.groupBy("fp").agg(F.min_by("row", "order").alias("row"), F.min("order").alias("order")),
                    "fingerprint-firsts")
    groups = fingerprint_groups(firsts, max_bits)
    linked = firsts.select("fp", "order").join(groups.hint("merge"), "fp")
    kept = linked.groupBy("group").agg(F.min_by("fp", "order").alias("fp"))
    dropped = groups.select("fp").join(kept.hint("merge"), "fp", "left_anti")
    return firsts.join(dropped.hint("merge"), "fp", "left_anti").select("row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
