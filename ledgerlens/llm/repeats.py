"""Removal of byte strings that occur more than once, by suffix buckets refined through later buckets.

Every position of every text starts a suffix.  Suffixes with the same first 8
bytes share a bucket, and a bucket of twice the length follows from the buckets
of a suffix and of the one that far behind it, again and again up to the
length asked for.  A bucket is named by a hash of the two names before it, so
all tasks give it the same name without any exchange.

Most buckets hold one suffix, so only few need to be compared across texts.
Each string of the full length is represented by the shorter bucket with the
smallest name inside it, its anchor.  Neighbouring strings share anchors and so
form runs.  Equal strings have equal anchors at equal distances, therefore:

1. runs whose anchor occurs nowhere else are unique;
2. runs that are equal as a whole repeat as a whole;
3. only strings in the other runs are compared one by one, with one run of each
   kind from step 2.  Runs with the same anchor meet in one task, unless there
   are very many of them; then their strings are dealt out one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.llm.common import read_table, stored

LENGTH = 200
STEP = 1 << 18  # bytes that a task names buckets for at a time
MANY_RUNS = 10_000  # so many different runs with one anchor at most are compared in one task
SPAN = "id long, hash int, first int, last int"
RUNS = "id long, hash int, first int, last int, anchor long, run long"


def refined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Names of the buckets of suffixes in ``a`` whose later suffixes are in ``b``."""
    name = a * np.uint64(0x9E3779B97F4A7C15) + b
    name ^= name >> np.uint64(32)
    name *= np.uint64(0xD6E8FEB86659FD93)
    return name ^ name >> np.uint64(29)


def buckets(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bucket names of every position: for the anchors' length and for the full one, and the anchors' length."""
    names = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    size = short = 8
    anchors = names
    while 2 * size <= length:
        names = refined(names[:-size], names[size:])
        size *= 2
        if 6 * size <= length:
            anchors, short = names, size
    return anchors, refined(names[:len(data) - length + 1], names[length - size:]), short


def steps(texts: Iterable[bytes], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined in steps of bounded size: the bytes, and for each string of ``length`` in one text its
    position there, the text's number and its position in that text."""
    held: list[tuple[int, int, bytes]] = []
    size = 0

    def joined():
        counts = np.array([len(part) - length + 1 for *_, part in held])
        number, first = (np.array(x) for x in list(zip(*held))[:2])
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = np.cumsum([0, *(len(part) for *_, part in held[:-1])])
        return (b"".join(part for *_, part in held), offset + np.repeat(begin, counts), np.repeat(number, counts),
                offset + np.repeat(first, counts))

    for number, text in enumerate(texts):
        for first in range(0, len(text) - length + 1, STEP):
            held.append((number, first, text[first:first + STEP + length - 1]))
            size += len(held[-1][2])
            if size >= STEP:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def anchor_runs(data: bytes, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: first and last index in ``at``, the anchor's bucket and the run's name."""
    anchors, full, short = buckets(data, length)
    places = np.uint64(4 * STEP - 1)  # a step has fewer bytes than that
    least = anchors & ~places | np.arange(len(anchors), dtype=np.uint64)
    inside, width = length - short + 1, 1
    while 2 * width <= inside:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(data) - length + 1], least[inside - width:])
    anchor = (least[at] & places).astype(np.int64)
    cuts = np.flatnonzero(np.diff(anchor)) + 1
    first, last = np.append(0, cuts), np.append(cuts, len(at)) - 1
    anchor = anchor[first]
    shape = ((at[last] - at[first]) << 32 | anchor - at[first]).astype(np.uint64)
    return first, last, anchors[anchor], refined(refined(full[at[first]], full[at[last]]), shape)


def text_runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of every text (``id, hash, data``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, at, number, position in steps(batch["data"].to_pylist(), length):
                first, last, anchor, run = anchor_runs(data, at, length)
                rows = pa.array(number[first])
                yield pa.record_batch([
                    batch["id"].take(rows), batch["hash"].take(rows), pa.array(position[first], pa.int32()),
                    pa.array(position[last], pa.int32()), pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64))],
                    names=["id", "hash", "first", "last", "anchor", "run"])

    return texts.select("id", "hash", "data").mapInArrow(find, RUNS)


def by_text(spans: DataFrame) -> DataFrame:
    """One row a text, with the columns of its spans as arrays."""
    more = [c for c in spans.columns if c not in ("id", "hash")]
    rows = spans.groupBy("id", "hash").agg(F.collect_list(F.struct(*more)).alias("spans"))
    return rows.select("id", "hash", *[F.col(f"spans.{c}").alias(c) for c in more])


def packed(data: Column) -> Column:
    """Bytes compressed one by one, which takes half the room of Spark's own compression in a shuffle."""

    @F.pandas_udf("binary")
    def pack(data: pd.Series) -> pd.Series:
        return data.map(zstandard.ZstdCompressor(level=1).compress)

    return pack(data)


def contexts(texts: DataFrame, length: int) -> DataFrame:
    """``id, hash, first, anchor, open, many, context``: the bytes of each run in ``texts`` (``packed, first, last, ...``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for i, (data, *runs) in enumerate(zip(*(batch[c].to_pylist() for c in ("packed", "first", "last", "anchor", "open", "many")))):
                text = unpack(data)
                rows += [(i, a, *more, text[a:b + length]) for a, b, *more in zip(*runs)]
            number, *columns = zip(*rows)
            number = pa.array(number)
            yield pa.record_batch([batch["id"].take(number), batch["hash"].take(number), pa.array(columns[0], pa.int32()), *map(
                pa.array, columns[1:])], names=["id", "hash", "first", "anchor", "open", "many", "context"])

    return texts.mapInArrow(cut, "id long, hash int, first int, anchor long, open boolean, many boolean, context binary")


def named(rows: dict[str, list], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every string in ``context``: its bucket's name, the number of its row, and its position there."""
    parts = [(buckets(data, length)[1][at], number, position) for data, at, number, position in steps(rows["context"], length)]
    return tuple(map(np.concatenate, zip(*parts)))


def compared_together(runs: DataFrame, length: int) -> DataFrame:
    """Spans of the repeated strings in open runs, which are compared with all runs of their anchor."""

    def again(rows: dict[str, list]) -> pa.RecordBatch:
        names, number, position = named(rows, length)
        _, kind, times = np.unique(names, return_inverse=True, return_counts=True)
        hit = np.flatnonzero((times[kind] > 1) & np.array(rows["open"])[number])
        number, position = number[hit], position[hit]
        cuts = np.flatnonzero((np.diff(number) != 0) | (np.diff(position) != 1)) + 1 if len(hit) else hit
        first, last = (np.append(0, cuts), np.append(cuts, len(hit)) - 1) if len(hit) else (hit, hit)
        columns = [np.array(rows[c], t)[number[first]] for c, t in (("id", np.int64), ("hash", np.int32), ("first", np.int32))]
        starts = columns.pop()
        return pa.record_batch([*map(pa.array, columns), pa.array((starts + position[first]).astype(np.int32)),
                                pa.array((starts + position[last]).astype(np.int32))], names=["id", "hash", "first", "last"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            if size > 4 * STEP and row["anchor"] != held[-1]["anchor"]:
                yield again({c: [r[c] for r in held] for c in row})
                held, size = [], 0
            held.append(row)
            size += len(row["context"])
        if held:
            yield again({c: [r[c] for r in held] for c in held[0]})

    return runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, SPAN)


def compared_apart(runs: DataFrame, length: int) -> DataFrame:
    """The same for anchors with many runs: every string is a row, so the strings of one anchor reach all tasks."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, number, position = named(batch.to_pydict(), length)
            number = pa.array(number)
            yield pa.record_batch([
                *(batch[c].take(number) for c in ("id", "hash", "open")),
                pa.array((batch["first"].take(number).to_numpy() + position).astype(np.int32)), pa.array(names.view(np.int64))],
                names=["id", "hash", "open", "first", "string"])

    strings = runs.mapInArrow(name, "id long, hash int, open boolean, first int, string long")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return strings.where("open").join(again, "string").select("id", "hash", "first", F.col("first").alias("last"))


def repeated_strings(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id, hash, first, last``: ranges of positions at which a string of ``length`` bytes starts that has another start.

    ``texts`` has ``id, hash, data``; rows that repeat ``id`` and ``hash`` hold the same bytes.
    """
    runs = text_runs(texts, length)  # found twice, which costs less than to store them
    # Both sides of these joins come from a shuffle or a table, so that Spark can split a very common anchor.
    anchors = stored(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    shared = stored(runs.join(anchors, "anchor"), "shared-runs")
    place = F.xxhash64("id", "hash", "first")
    kinds = shared.groupBy("anchor", "run").agg(F.count("*").alias("n"), F.min(place).alias("one"))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    kinds = stored(kinds.join(several, "anchor"), "run-kinds")
    known = stored(shared.join(kinds, ["anchor", "run"]).where("kinds > 1 or n > 1").select(
        "id", "hash", "first", "last", "anchor", (F.col("n") > 1).alias("whole"), (F.col("kinds") > MANY_RUNS).alias("many"),
        ((F.col("kinds") > 1) & ((F.col("n") == 1) | (place == F.col("one")))).alias("compared")), "known-runs")
    wanted = known.where("compared").select("id", "hash", "first", "last", "anchor", (~F.col("whole")).alias("open"), "many")
    rows = texts.select("id", "hash", packed(F.col("data")).alias("packed")).join(by_text(wanted), ["id", "hash"])
    compared = stored(contexts(rows, length), "run-contexts")
    return known.where("whole").select("id", "hash", "first", "last").unionByName(
        compared_together(compared.where("not many"), length)).unionByName(compared_apart(compared.where("many"), length))


def without(packed: Column, first: Column, last: Column, length: int) -> Column:
    """``data, kept, n_removed, n_spans``: bytes before and after every string goes that starts in one of the ranges."""

    @F.pandas_udf("data binary, kept binary, n_removed long, n_spans long")
    def cut(packed: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b in zip(packed.map(zstandard.ZstdDecompressor().decompress), first, last):
            if a is None:
                rows.append((text, text, 0, 0))
                continue
            change = np.zeros(len(text) + 1, np.int32)
            np.add.at(change, a, 1)
            np.add.at(change, b + length, -1)
            covered = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~covered].tobytes()
            rows.append((text, kept, len(text) - len(kept), int(np.count_nonzero(np.diff(covered, prepend=False) & covered))))
        return pd.DataFrame(rows, columns=["data", "kept", "n_removed", "n_spans"])

    return cut(packed, first, last)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, data, kept, n_removed, n_spans`` for each row of ``docs`` (``doc_id, text``).

    ``data`` is the text's UTF-8 bytes and ``kept`` what is left after every byte
    goes that lies in a string of ``length`` bytes (24 at least) which also
    starts elsewhere, be it in the same text or in a copy of the row.  No string
    is spared, not even the first.  A null text is an empty one.
    """
    if length < 24:
        raise ValueError("strings must have 24 bytes at least")
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("id"), F.hash("doc_id", "text").alias("hash"), data.alias("data"))
    spans = by_text(repeated_strings(texts, length))
    found = without(F.col("packed"), F.col("first"), F.col("last"), length)
    return texts.withColumn("packed", packed(F.col("data"))).drop("data").join(spans, ["id", "hash"], "left").select(
        "doc_id", found.alias("found")).select("doc_id", "found.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of the stored documents once all strings of 200 bytes that occur more than once are removed."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.octet_length("data").cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
