"""Toxicity scores that see through disguised spelling.

Abusive words are often written as ``1d10t``, ``!diot``, ``i d i o t`` or
``idiooot``.  Such a word is taken for a noisy copy of a plain one: every
character stands for itself or for the letters it can replace, repeats may be
one letter, and separators and symbols at the edges may be nothing.  A Viterbi
search picks the likeliest plain word under a character model of the whole
corpus.  A logistic model over words and word stems, learned from labelled
documents, then scores the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.llm.common import read_table, stored

MAX_LABELLED = 20_000  # labelled documents that the model is fitted on
MAX_FEATURES = 2_000
MIN_EVIDENCE = 8.0  # log-likelihood ratio of a feature that is worth a weight
TOXIC = 0.3
KEPT_WORDS = 500_000  # words whose features a Python worker remembers

LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâäæçèéêëìíîïñòóôöùúûüýÿœ"
# Letters that a digit or symbol is written for.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
SEPARATORS = ".-_*'~^ "
EDGES = ".,;:?%&*#\"'()[]{}<>-_/~^=«»"  # punctuation around a word that never is a letter of it there
# Costs of the channel, as negative log-probabilities.
DISGUISED, REPEATED, SEPARATED = 1.0, 4.0, 0.3
OPENING, CLOSING = {"|": 1.0}, {"!": 0.0, "|": 1.0}  # symbols that often stand before or after a word
UNUSUAL = 5.0  # any other symbol there is rarely mere punctuation
SPACED = re.compile(r"(?<!\S)[\w@$!|+€£](?:[ .\-_*]+[\w@$!|+€£]){2,}(?!\S)")
_REPEAT = re.compile(r"([^\W\d_])\1")
_NUMBER = re.compile(r"[+$€£]*\d[\d.,:/+\-]*[$€£+!|]*")
_EMPHASIS = re.compile(r"([^\w\s])\1\1+$")

_N = len(LETTERS) + 1  # 0 stands for anything else
_CODES = {c: i + 1 for i, c in enumerate(LETTERS)}
_LOOKUP = np.zeros(0x180, np.int64)
_LOOKUP[[ord(c) for c in LETTERS]] = range(1, _N)


def letter_costs(texts: DataFrame) -> np.ndarray:
    """``-log P(letter | three letters before)`` over every text, as an array by the four letters' codes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_N ** 4, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                text = "   ".join(batch["text"].iloc[start:start + 1000]).lower()
                points = np.frombuffer(f"   {text} ".encode("utf-32-le", "replace"), "<u4")
                codes = _LOOKUP[np.where(points < len(_LOOKUP), points, 0)]
                np.add.at(total, ((codes[:-3] * _N + codes[1:-2]) * _N + codes[2:-1]) * _N + codes[3:], 1)
        seen = np.nonzero(total)[0]
        yield pd.DataFrame({"letters": seen, "n": total[seen]})

    rows = texts.select("text").where("text is not null").mapInPandas(count, "letters long, n long").groupBy(
        "letters").agg(F.sum("n").alias("n")).toPandas()  # at most one row for each four letters
    counts = np.zeros(_N ** 4, np.float32)
    counts[rows["letters"].to_numpy(np.int64)] = rows["n"]
    four = counts.reshape(_N, _N, _N, _N)
    shares = np.full(_N, 1 / _N)
    for unused in (3, 2, 1, 0):  # each order is smoothed with the one below it
        seen = four.sum(tuple(range(unused)), dtype=np.float64)
        shares = (seen + 5 * shares) / (seen.sum(-1, keepdims=True) + 5)
    return -np.log(shares).astype(np.float32)


def readings(word: str) -> list[tuple[list[tuple[str, float]], float | None]]:
    """For each character: the letters it can stand for with their costs, and the cost of its being nothing (None: never)."""
    inner = [i for i, c in enumerate(word) if c.isalnum()] or [len(word)]
    out = []
    for i, char in enumerate(word):
        letters = [(char, 0.0)] if char.isalpha() else [(c, DISGUISED) for c in DISGUISES.get(char, "")]
        if char in SEPARATORS or not letters:
            nothing = SEPARATED
        elif i < inner[0]:
            nothing = OPENING.get(char, UNUSUAL)
        else:
            nothing = CLOSING.get(char, UNUSUAL) if i > inner[-1] else None
        out.append((letters, nothing))
    return out


def restore(word: str, costs: np.ndarray) -> str:
    """The likeliest plain spelling of a lower-case word; letters outside ``LETTERS`` stay as they are."""
    best: dict[tuple[int, int, int], tuple[float, tuple]] = {(0, 0, 0): (0.0, ())}  # by the last three letters' codes
    for letters, nothing in readings(word):
        following: dict[tuple[int, int, int], tuple[float, tuple]] = {}

        def reach(state: tuple[int, int, int], cost: float, text: tuple) -> None:
            if state not in following or cost < following[state][0]:
                following[state] = (cost, text)

        for state, (cost, text) in best.items():
            if nothing is not None:
                reach(state, cost + nothing, text)
            for letter, noise in letters:
                code = _CODES.get(letter, 0)
                reach((*state[1:], code), cost + noise + costs.item(*state, code), (text, letter))
                if code and state[-1] == code:
                    reach(state, cost + noise + REPEATED, text)
        best = following
    text = min(((cost + costs.item(*state, 0), text) for state, (cost, text) in best.items()), key=lambda x: x[0])[1]
    spelled = []
    while text:
        text, letter = text
        spelled.append(letter)
    return "".join(reversed(spelled))


def plain(token: str, costs: np.ndarray) -> str:
    """A token without the punctuation around it, restored if any character may be a disguise; numbers stay."""
    core = _EMPHASIS.sub("", token).strip(EDGES)
    if core.isalpha() and not _REPEAT.search(core) or _NUMBER.fullmatch(core):
        return core
    return restore(core, costs)


def features(word: str) -> tuple[str, ...]:
    """A word and its stems, by which inflected forms are known."""
    return (word,) if len(word) < 5 else (word, word[:4] + "*", word[:5] + "*")


class Reader:
    """Finds the features of texts; ``known`` maps features to what is returned for them (None: all, as they are)."""

    def __init__(self, costs: np.ndarray, known: dict[str, int] | None = None):
        self.costs, self.known = costs, known
        self.words: dict[str, tuple] = {}

    def _of(self, token: str) -> tuple:
        found = features(w) if (w := plain(token, self.costs)) else ()
        return found if self.known is None else tuple(self.known[f] for f in found if f in self.known)

    def read(self, text: str | None) -> set:
        text = (text or "").lower()
        tokens = set(text.split())
        tokens.update(re.sub(r"[ .\-_*]", "", m[0]) for m in SPACED.finditer(text))
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        for token in tokens:
            if token not in self.words:
                self.words[token] = self._of(token)
        return set().union(*set(map(self.words.__getitem__, tokens)))


def fit(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, n_features: int) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model over present features, by gradient steps with momentum (Adam)."""
    n = max(1, len(toxic))
    weights = np.zeros(n_features + 1)  # the last one is the bias
    weights[-1] = math.log((toxic.sum() + 0.01) / (n - toxic.sum() + 1))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 301 if n_features else 1):
        logits = np.bincount(rows, weights[columns], len(toxic)) + weights[-1]
        error = 1 / (1 + np.exp(-logits)) - toxic
        gradient = np.append(np.bincount(columns, error[rows], n_features) + 0.1 * weights[:-1], error.sum()) / n
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weights -= 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def evidence(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """Log-likelihood ratio of a feature found in ``toxic`` and ``clean`` documents of so many."""
    n, total = toxic + clean, all_toxic + all_clean

    def part(seen: Column, of: int) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (n * of))).otherwise(0.0)

    return 2 * (part(toxic, all_toxic) + part(clean, all_clean))


def toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Column:
    """A column with the score of ``text``, from 0 to 1, learned from ``labels`` (``doc_id, toxic``) of ``docs``.

    The letter model covers every text; the classifier is fitted on at most
    ``max_labelled`` labelled documents, picked by a hash of their id.  A null
    or empty text gets the score of a text without any telling word.  Without
    labels of both kinds every score is near the share of toxic labels.
    """
    costs = letter_costs(docs)
    chosen = labels.select("doc_id", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", F.col("toxic").cast("int").alias("toxic")), "labelled-texts")
    held = docs.sparkSession.sparkContext.broadcast(costs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(held.value)
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update(reader.read(text))
            words = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"feature": words, "clean": [seen[0][w] for w in words], "toxic": [seen[1][w] for w in words]})

    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    all_clean, all_toxic = totals.get(0, 0), totals.get(1, 0)
    known: dict[str, int] = {}
    if all_clean and all_toxic:
        counts = sample.mapInPandas(count, "feature string, clean long, toxic long").groupBy("feature").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        telling = counts.where(F.col("toxic") * all_clean > F.col("clean") * all_toxic).withColumn(
            "evidence", evidence(F.col("toxic"), F.col("clean"), all_toxic, all_clean)).where(F.col("evidence") > MIN_EVIDENCE)
        top = telling.orderBy(F.desc("evidence"), "feature").limit(MAX_FEATURES).collect()
        known = {r.feature: i for i, r in enumerate(top)}

    @F.pandas_udf("array<int>")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(held.value, known)
        for batch in texts:
            yield pd.Series([sorted(reader.read(t)) for t in batch], dtype=object)

    rows = sample.select("toxic", found("text").alias("found")).collect() if known else []
    weights, bias = fit(np.repeat(np.arange(len(rows)), [len(r.found) for r in rows]),
                        np.array([f for r in rows for f in r.found], np.int64),
                        np.array([r.toxic for r in rows], float) if rows else np.repeat([1.0, 0.0], [all_toxic, all_clean]),
                        len(known))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(held.value, known)
        for batch in texts:
            logits = np.array([weights[list(reader.read(t))].sum() + bias for t in batch], float)
            yield pd.Series(1 / (1 + np.exp(-logits)))

    return score(docs["text"])


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the stored documents, learned from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", toxicity(docs, training_labels(spark, tables_dir)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))
