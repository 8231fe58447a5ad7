"""Source divergence against a plain count in Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, id string"


def slow_audit(rows):
    groups, held = defaultdict(Counter), defaultdict(set)
    for row, (_, text, lang, source, *_) in enumerate(rows):
        text, lang, source = text or "", lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang, source].update(terms)
        for t in terms:
            held[lang, t].add(row)
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for (one, t), docs in held.items() if one == lang and len(docs) >= 3]
        own = {s: c for (one, s), c in groups.items() if one == lang}
        whole = sum(own.values(), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(whole)
        far = lambda a, b: (a - b) ** 2 // b
        for source in own:
            pairs = [(s, sum(far(p[source][t], p[s][t]) for t in kept)) for s in own if s != source]
            terms = [(t, far(p[source][t], q[t])) for t in kept if own[source][t] and p[source][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 200)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, source, part, *x, i + 1) for i, x in enumerate(found[:most])]
    return sorted(out)


def made_up(n):
    """Documents of invented words: marks around them, characters beyond ASCII, nulls, repeated rows and ids."""
    rng = random.Random(5)
    words = [rng.choice(["ba", "Ko", "é", "ÀB", "zu", " x", "😀", "li"]) + rng.choice("abcdefgXYZ") + rng.choice(["", "-", "n't", "1"])
             for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words[i % 5 * 20:], k=rng.randrange(60))) + rng.choice(["", ".\tEnd,\x1cend", "\n"]),
             rng.choice(["en", "de", None]), rng.choice(["web", "news", "books", None, "Ü"]), 1, "t", "i") for i in range(n)]
    rows += rows[:3] * 3 + [(None, None, "fr", "web", 1, "t", "i"), (None, "same text", "it", "a", 1, "t", "i"),
                            (None, "same text", "it", "b", 1, "t", "i"), (None, "same text", "it", "a", 1, "t", "i"),
                            (9000, "long " * 30_000, "en", "web", 1, "t", "i"), (9001, "", "pt", "", 1, "t", "i")]
    return rows if n else []


@pytest.mark.parametrize("n", [0, 400])
@pytest.mark.parametrize("step", [1 << 25, 500])
def test_audit_matches_plain_count(spark, monkeypatch, n, step):
    monkeypatch.setattr(divergence, "STEP_BYTES", step)
    rows = made_up(n)
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got)) == slow_audit(rows)


def test_shares_stay_exact_for_huge_counts(spark):
    n, total = 7 * 10**15 + 3, 9 * 10**15 + 1
    got = spark.range(1).select(divergence.share(f"{n}L", f"{total}L").alias("p")).first().p
    assert got == divergence.shares(np.array([n]), np.array([total]))[0] == 1 + 10**9 * (n + 1) // total
