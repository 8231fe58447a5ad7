"""Benchmark hits against a brute-force search."""

import random
import re
import tracemalloc

import pytest

from ledgerlens.llm.decontaminate import WindowSet, cut_hits, drop_contaminated, with_hits

SCHEMA = "doc_id long, text string, items string"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_hits(text, items):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        n = min(13, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1 if n else 0):
            if tuple(doc[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


def tables(spark):
    """Made-up documents and benchmark items: short items, shared windows, nulls, punctuation and case changes."""
    rng = random.Random(7)
    vocabulary = ["stone", "été", "x1", "lamp", "Öl", "river", "of", "the"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(20)) for i in range(5)] + [(5, "rare quiz, phrase"), (6, None), (7, "--"), (8, text(13)), (9, "solo")]
    items.append((10, items[0][1][10:]))
    docs = []
    for i in range(40):
        passage = (rng.choice(items)[1] or "").replace(" ", ", ")
        docs.append((i, f"{text(rng.randint(0, 300))} | {passage}! {text(30)}", "q"))
    docs += [(50, None, None), (51, "", "q"), (52, "SOLO", "q"), (53, "a " * 50000 + "rare quiz phrase", "q"), (0, "solo", "q")]
    return docs, items, spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("max_windows", [1_000_000, 10])
def test_hits_match_brute_force(spark, max_windows):
    docs, items, d, b = tables(spark)
    got = with_hits(d, b, "hits", max_windows=max_windows).collect()
    assert sorted((r.doc_id, r.text or "", r.hits.n_words, r.hits.n_hit, r.hits["items"]) for r in got) == sorted(
        (i, t or "", *slow_hits(t, items)) for i, t, _ in docs)


def test_contaminated_documents_go_and_others_stay(spark):
    docs, items, d, b = tables(spark)
    clean = [r for r in docs if not (h := slow_hits(r[1], items))[1] or 20 * h[1] < h[0]]
    assert sorted(map(tuple, drop_contaminated(d, b).collect()), key=str) == sorted(clean, key=str)


def test_passages_are_cut_out(spark):
    _, items, d, b = tables(spark)
    row = spark.createDataFrame([(1, "Keep this: Rare QUIZ phrase! And this.", None), (2, None, None)], SCHEMA)
    assert [r.text for r in cut_hits(row, b).orderBy("doc_id").collect()] == ["Keep this: ! And this.", None]


def test_empty_tables(spark):
    _, _, d, b = tables(spark)
    assert with_hits(d.limit(0), b).count() == 0
    assert drop_contaminated(d, b.limit(0)).count() == d.count()


def test_memory_of_a_scan_does_not_follow_the_number_of_texts():
    windows = WindowSet()
    windows.add("quiz", "rare quiz phrase")
    windows.prepare()
    text = "some words before a rare quiz phrase and after " * 200

    def peak(n):
        tracemalloc.start()
        assert all(len(spans) == 200 and items == {"quiz"} for _, spans, items in windows.scan_all([text] * n))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(1000) < 1.5 * peak(250)
