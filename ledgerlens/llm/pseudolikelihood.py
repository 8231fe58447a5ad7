"""Language-model scores of documents by masked pseudo-likelihood.

Every word is predicted from the words on both sides of it, and the summed
log-probabilities score the text.  The vocabulary is that of the corpus, so
a word is predicted in two steps, P(class | both sides) and P(word | class):

- A small network sees the classes of two words on each side.  The most frequent
  words are classes of their own, all others share classes by their shape.
  Spark counts how often each class stands between each two others over
  the whole corpus, and these counts are all that training needs: each gradient
  step, in numpy, is one over every word of the corpus.
- The counts of all words stay in a Spark table that grows with the corpus.
  Texts are cut into parts of bounded size, and each part is scored beside the
  counts of its own words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.llm.common import read_table, stored

FREQUENT_WORDS = 96
HIDDEN = 24
STEPS = 120
NEAR = 0.8  # weight of the next words on either side; the ones behind them have the rest
PART_BYTES = 16 << 20  # text that is scored at a time
KEPT_WORDS = 500_000  # words whose class a Python worker remembers
WORDS = "part long, word binary, n long"


def shape_class(word: str) -> int:
    """Which of 32 classes a word outside the vocabulary belongs to: length, first letter's case, and other marks."""
    letters = word.isalpha()
    kind = (0 if word.islower() else 1 if word[1:].islower() else 2) if letters else (
        3 if word[:-1].isalpha() else 4 if any(map(str.isdigit, word)) else 5 if any(map(str.isalpha, word)) else 6)
    return min(kind, 6) * 4 + (len(word) > 4) + (len(word) > 8) + (len(word) > 14)


SHAPES = 7 * 4


class Vocabulary:
    """Classes of words: 0 is the edge of a text, then the shapes, then the frequent words."""

    def __init__(self, words: list[str]):
        self.numbers = {w: 1 + SHAPES + i for i, w in enumerate(words)}
        self.size = 1 + SHAPES + len(words)
        self.known = dict(self.numbers)  # classes of the words met so far

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The classes of all texts' words with two edges around each text, and the number of words in each."""
        words = [(t or "").split() for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.known = dict(self.numbers)
        known = self.known
        known.update((w, 1 + shape_class(w)) for w in set().union(*words).difference(known))
        flat = [0, 0]
        for w in words:
            flat.extend(map(known.__getitem__, w))
            flat += (0, 0)
        return np.array(flat, np.int64), np.array([len(w) for w in words], np.int64)


def in_parts(docs: DataFrame) -> DataFrame:
    """``part, doc_id, packed``: compressed texts in parts of bounded size, each from one task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        size = 0
        for batch in batches:
            ends = size + np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
            size = int(ends[-1]) if len(ends) else size
            texts = [None if t is None else pack(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([pa.array((TaskContext.get().partitionId() << 32) + ends // PART_BYTES, pa.int64()),
                                   batch["doc_id"], pa.array(texts, pa.binary())], names=["part", "doc_id", "packed"])

    return docs.select("doc_id", "text").mapInArrow(cut, "part long, doc_id long, packed binary")


def unpacked(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    unpack = zstandard.ZstdDecompressor().decompress
    return ["" if t is None else unpack(t).decode() for t in texts.to_pylist()]


def word_counts(parts: DataFrame) -> DataFrame:
    """``part, word, n, total``: how often each word stands in a part of the corpus, and in all of it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = None, Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array([part] * len(seen), pa.int64()), pa.array(seen.keys(), pa.string()).cast(pa.binary()),
                                    pa.array(seen.values(), pa.int64())], names=["part", "word", "n"])

        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for own, text in zip(batch["part"].to_pylist(), batch["packed"].to_pylist()):
                if own != part:
                    yield counted()
                    part, seen = own, Counter()
                seen.update(unpack(text).decode().split() if text else ())
        yield counted()

    total = F.sum("n").over(Window.partitionBy("word"))  # a word has a row a part at most, and parts are large
    return parts.select("part", "packed").mapInArrow(count, WORDS).withColumn("total", total)


def frequent_words(counts: DataFrame, n: int = FREQUENT_WORDS) -> list[str]:
    """The ``n`` most frequent words of the whole corpus; ties go by alphabet."""
    totals = counts.groupBy("word").agg(F.max("total").alias("total"))
    return [bytes(r.word).decode() for r in totals.orderBy(F.desc("total"), "word").limit(n).collect()]


def neighbour_counts(parts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class (last axis) stands between each two others, next to it and one word further."""
    size = vocabulary.size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * size ** 3, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                tokens, _ = vocabulary.read(unpacked(batch["packed"].slice(start, 1000)))
                middle = np.flatnonzero(tokens)
                for distance in (1, 2):
                    places = ((distance - 1) * size + tokens[middle - distance]) * size + tokens[middle + distance]
                    total += np.bincount(places * size + tokens[middle], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["place", "n"])

    found = parts.select("packed").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * size ** 3, np.float32)  # the classes bound these rows, not the corpus
    counts[found["place"].to_numpy(np.int64)] = found["n"]
    return counts.reshape(2, size, size, size)


def train(counts: np.ndarray, hidden: int = HIDDEN, steps: int = STEPS, seed: int = 0) -> np.ndarray:
    """Log-probability of each token between each two neighbours, from a network fitted to ``counts``."""
    size = len(counts)
    rng = np.random.default_rng(seed)
    seen = np.argwhere(counts.sum(2) > 0)
    total = max(1.0, float(counts.sum()))
    target = counts[seen[:, 0], seen[:, 1]] / total
    weight = target.sum(1, keepdims=True)
    frequency = (counts.sum((0, 1)) + 1) / (total + size)
    shapes = {"left": (size, hidden), "right": (size, hidden), "out": (hidden, size)}
    net = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()} | {
        "bias": np.log(frequency).astype(np.float32)}
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))

    def forward(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = np.tanh(net["left"][left] + net["right"][right])
        logits = middle @ net["out"] + net["bias"]
        logits -= logits.max(1, keepdims=True)
        return middle, logits - np.log(np.exp(logits).sum(1, keepdims=True))

    def summed(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.column_stack([np.bincount(at, column, size) for column in rows.T]).astype(np.float32)

    for step in range(1, steps + 1 if len(seen) else 1):
        middle, logs = forward(seen[:, 0], seen[:, 1])
        error = np.exp(logs) * weight - target
        back = error @ net["out"].T * (1 - middle ** 2)
        slope = {"left": summed(back, seen[:, 0]), "right": summed(back, seen[:, 1]), "out": middle.T @ error,
                 "bias": error.sum(0)}
        for k in net:
            mean[k] = 0.9 * mean[k] + 0.1 * slope[k]
            square[k] = 0.99 * square[k] + 0.01 * slope[k] ** 2
            net[k] -= 0.05 * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return np.stack([forward(np.full(size, left), np.arange(size))[1] for left in range(size)]).astype(np.float32)


def class_costs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of each class by the next words and by those behind them, one network for each."""
    return train(counts[0]), train(counts[1])


def score(docs: DataFrame, words: int = FREQUENT_WORDS) -> DataFrame:
    """``doc_id, n_tokens, log_likelihood, mean_log_likelihood`` by a model of these same documents.

    A null or wordless text has no words and a sum of 0.  Repeated rows are
    scored each, and count each in the model.
    """
    spark = docs.sparkSession
    parts = stored(in_parts(docs), "text-parts")
    counts = stored(word_counts(parts), "word-counts")
    vocabulary = Vocabulary(frequent_words(counts, words))
    seen = neighbour_counts(parts, vocabulary)
    in_class = np.log(np.maximum(seen[0].sum((0, 1), dtype=np.float64), 1))
    in_class[1 + SHAPES:] = 0  # a frequent word is its class
    held = spark.sparkContext.broadcast((vocabulary, *(np.exp(t) for t in class_costs(seen)), in_class))

    def of(texts: pa.Table, own: pa.Table) -> pa.Table:
        classes, near, far, totals = held.value
        logs = dict(zip((w.decode() for w in own["word"].to_pylist()), np.log(own["total"].to_numpy()).tolist()))
        logs.update(dict.fromkeys(classes.numbers, 0.0))
        lengths, sums = [], []
        for start in range(0, len(texts), 500):
            part = unpacked(texts["packed"].slice(start, 500))
            tokens, n = classes.read(part)
            at = np.flatnonzero(tokens)
            word = tokens[at]
            chance = NEAR * near[tokens[at - 1], tokens[at + 1], word] + (1 - NEAR) * far[tokens[at - 2], tokens[at + 2], word]
            so_far = np.concatenate([[0.0], np.cumsum(np.log(chance.astype(float)) - totals[word])])
            ends = np.cumsum(n)
            lengths.append(n)
            sums.append(so_far[ends] - so_far[ends - n] + [sum(map(logs.__getitem__, t.split())) for t in part])
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": np.concatenate(lengths), "log_likelihood": np.concatenate(sums)})

    found = parts.groupBy("part").cogroup(counts.select("part", "word", "total").groupBy("part")).applyInArrow(
        of, "doc_id long, n_tokens long, log_likelihood double")
    return found.withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood scores of the stored documents."""
    return score(read_table(spark, tables_dir, "documents"))
