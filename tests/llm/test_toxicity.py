"""Restored spelling, and scores on labels that the model has not seen (all words are made up for the test or mild)."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.toxicity import LETTERS, REPEATED, document_toxicity, letter_costs, plain, readings, restore, toxicity

SCHEMA = "doc_id long, text string, score string"


def texts(rng, n):
    plain = ["the", "river", "and", "stone", "market", "of", "window", "garden", "paper", "in"]
    rows = []
    for i in range(n):
        words = [rng.choice(plain) for _ in range(rng.randint(5, 60))]
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["blockhead", "nitwit"]))
        rows.append((i, " ".join(words), "own"))
    return rows


def test_disguised_words_are_restored(spark):
    costs = letter_costs(spark.createDataFrame(texts(random.Random(12), 400), SCHEMA))
    for disguised in ("bl0ckhead", "b.l.o.c.k.h.e.a.d", "blockheeeead", "bl0ckh3@d", "blockhead"):
        assert restore(disguised, costs) == "blockhead"


def test_disguised_words_score_like_plain_ones(spark):
    docs = spark.createDataFrame(texts(random.Random(13), 400), SCHEMA)
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    odd = [(900, "you n1tw1t", ""), (901, "n i t w i t", ""), (902, "NITWIT!!!", ""), (903, "the river", ""), (904, None, ""),
           (905, "", ""), (906, "%%% $$$ 12345 " * 2000, "")]
    everything = docs.unionByName(spark.createDataFrame(odd, SCHEMA))
    scored = everything.withColumn("toxicity", toxicity(everything, labels)).collect()
    got = {r.doc_id: r.toxicity for r in scored}
    assert len(got) == len(scored) == 407 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(400))
    assert min(got[900], got[901], got[902]) >= 0.3 > max(got[i] for i in (903, 904, 905, 906))


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(None, 1), (1, None)]])
def test_without_both_kinds_of_labels(spark, labels):
    docs = spark.createDataFrame([(1, "a b", ""), (2, None, "")], SCHEMA)
    frame = spark.createDataFrame(labels, "doc_id long, toxic int")
    assert all(0 <= r.s < 0.3 for r in docs.select(toxicity(docs, frame).alias("s")).collect())


def test_held_out_labels_are_told_apart(spark, data_dir_of):
    tables = data_dir_of("sf0.1")
    scored = document_toxicity(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.8 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.02 * counts[0, 0]


def cheapest_by_trying_all(word, costs):
    """Every way to read a word, one by one."""
    code = lambda text: [LETTERS.find(c) + 1 for c in text]
    ways = [(0.0, "")]
    for letters, nothing in readings(word):
        longer = []
        for cost, text in ways:
            if nothing is not None:
                longer.append((cost + nothing, text))
            for letter, noise in letters:
                longer.append((cost + noise + costs[tuple(([0, 0, 0] + code(text))[-3:] + code(letter))], text + letter))
                if text.endswith(letter) and letter in LETTERS:
                    longer.append((cost + noise + REPEATED, text))
        ways = longer
    return min(cost + costs[tuple(([0, 0, 0] + code(text))[-3:] + [0])] for cost, text in ways), ways


def test_search_finds_the_likeliest_of_all_readings(spark):
    costs = letter_costs(spark.createDataFrame(texts(random.Random(14), 200), SCHEMA))
    rng = random.Random(15)
    for _ in range(300):
        word = "".join(rng.choice("abdeiost01!$@+|(.-*жé") for _ in range(rng.randint(0, 7)))
        least, ways = cheapest_by_trying_all(word, costs)
        got = restore(word, costs)
        ends = tuple(([0, 0, 0] + [LETTERS.find(c) + 1 for c in got])[-3:] + [0])
        assert min(cost for cost, text in ways if text == got) + costs[ends] == pytest.approx(least, abs=1e-4), word


def test_disguises_at_the_edges_doubled_letters_and_numbers(spark):
    rows = [(i, f"an idiot or a stupid ass {'met the fellow' if i % 2 else 'shit happens'} in the summer", "") for i in range(200)]
    costs = letter_costs(spark.createDataFrame(rows, SCHEMA))
    words = {"!diot": "idiot", "shi+": "shit", "@$$": "ass", "stuupid": "stupid", "idiot!!": "idiot", "(idiot)": "idiot",
             "fellow": "fellow", "summer,": "summer", "$100": "$100", "12,455": "12,455", "!!!": "", "$$$": "", "россия": "россия",
             "": "", "s" * 50_000 + "tupid": "stupid"}
    assert {w: plain(w, costs) for w in words} == words


def test_short_spaced_words_and_repeated_rows_and_labels(spark):
    docs = spark.createDataFrame(texts(random.Random(16), 300), SCHEMA).withColumn(
        "text", F.regexp_replace("text", "blockhead|nitwit", "oaf"))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    odd = spark.createDataFrame([(900, "you o a f", ""), (901, "o-a-f", ""), (901, "o-a-f", "")], SCHEMA)
    everything = docs.unionByName(docs.limit(20)).unionByName(odd)
    scored = everything.select("doc_id", toxicity(everything, labels.unionByName(labels.limit(10))).alias("s")).collect()
    assert len(scored) == 323 and all(r.s >= 0.3 for r in scored if r.doc_id >= 900)
    assert len({(r.doc_id, r.s) for r in scored}) == 302
