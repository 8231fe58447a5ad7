"""Removal of repeated strings against a count of every string."""

import random
from collections import Counter

import pytest

from ledgerlens.llm import repeats

SCHEMA = "doc_id long, text string, hash string, data int, first int"


def slow_removal(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        lost = set()
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                lost.update(range(i, i + length))
        yield bytes(b for i, b in enumerate(t) if i not in lost), len(lost), sum(i - 1 not in lost for i in lost)


def made_up(length):
    """Documents of invented words with copies, edited copies, shared passages around the length, runs of one letter."""
    rng = random.Random(length)
    words = ["ab", "cd", "é", "x😀", "klm", "nopqr", "s"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(1000)) for _ in range(n))
    passages = [prose(2 * length)[:length + k] for k in (-1, 0, 1, 5, 60, 300)]
    texts = [prose(rng.randrange(1, 200)) for _ in range(40)]
    texts += [prose(rng.randrange(30)) + rng.choice(passages) + prose(rng.randrange(30)) for _ in range(60)]
    for _ in range(30):
        text = rng.choice(texts[:60])
        place = rng.randrange(len(text))
        texts.append(text[:place] + rng.choice(["", "!", "new "]) + text[place + rng.randrange(3):])
    texts += [None, "", "a" * length, "a" * (3 * length), "ab" * length, "short", "short", texts[3] * 2, texts[5], prose(3000)]
    return [(i, t, "h", 1, 2) for i, t in enumerate(texts)] + [(7, texts[7], "h", 1, 2), (7, "other", "h", 1, 2),
                                                              (None, texts[8], "h", 1, 2), (None, None, "h", 1, 2)]


@pytest.mark.parametrize("length, step, many", [(200, 1 << 18, 10_000), (200, 512, 2), (24, 1 << 10, 3), (97, 1 << 18, 1)])
def test_removal_matches_a_count_of_every_string(spark, monkeypatch, length, step, many):
    monkeypatch.setattr(repeats, "STEP", step)
    monkeypatch.setattr(repeats, "MANY_RUNS", many)
    rows = made_up(length)
    got = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), length).collect()
    want = [(r[0], *x) for r, x in zip(rows, slow_removal([r[1] for r in rows], length))]
    assert sorted(((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in got), key=str) == sorted(want, key=str)
    assert any(x[2] for x in want) and not all(x[2] for x in want)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
