"""SimHash groups against a brute-force comparison of all fingerprints."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm.simhash import (
    close_pairs,
    fingerprints_of,
    golay_keys,
    keep_one_per_group,
    near_duplicate_groups,
    simhash,
)

SCHEMA = "doc_id long, text string, fp string"  # fp: a column of the caller's that must not get in the way


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition():
    rng = random.Random(1)
    texts = [None, "", " \t\n", "One", "Ünï ÀB cd", "a b c", "A B c d", "x" * 5000,
             " ".join(rng.choice("abcdefg") for _ in range(3000))]
    assert fingerprints_of(texts).tolist() == [slow_fingerprint(t) for t in texts]


def test_every_pair_within_three_bits_shares_a_key():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 2**64, 4000, dtype=np.uint64)
    y = x.copy()
    for _ in range(3):
        y ^= np.uint64(1) << rng.integers(0, 64, len(x), dtype=np.uint64)
    for a, b in ((x, y), (y, x)):
        left, right = golay_keys(a)[0], golay_keys(b)[1]
        assert all(set(p[p >= 0]) & set(q[q >= 0]) for p, q in zip(left, right))


def test_close_pairs_match_brute_force(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(8)}
    signed = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    got = {(r.a, r.b) for r in close_pairs(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()}
    assert got == {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if bin((a ^ b) % 2**64).count("1") <= 3}


def corpus(spark):
    """Made-up documents: copies, near copies, nulls, empty texts and a repeated row."""
    rng = random.Random(4)
    base = [" ".join(rng.choice(["ab", "cd", "ef", "gh", "ij", "kl"]) + str(rng.randint(0, 99)) for _ in range(400))
            for _ in range(6)]
    rows = [(i, t, "x") for i, t in enumerate(base)]
    rows += [(10 + i, t + " tail", "y") for i, t in enumerate(base[:4])]
    rows += [(20, base[0], None), (21, base[0].upper(), "z"), (30, None, None), (31, "", "q"), (32, " \n", "q"),
             (None, base[1], "n"), (5, base[5], "x")]
    return rows, spark.createDataFrame(rows, SCHEMA)


def components(rows):
    """Smallest id within reach of each row, by comparing all rows."""
    prints = [slow_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [(r[0], f"{p:016x}", min((q[0] for q, h in zip(rows, group) if h == g and q[0] is not None), default=None))
            for r, p, g in zip(rows, prints, group)]


def test_groups_match_brute_force(spark):
    rows, docs = corpus(spark)
    got = near_duplicate_groups(docs)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(components(rows), key=str)


def test_one_row_of_each_group_stays_as_it_was(spark):
    rows, docs = corpus(spark)
    kept = keep_one_per_group(docs)
    assert kept.schema == docs.schema
    wanted = {c for _, _, c in components(rows)}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(wanted)
    assert set(map(tuple, kept.collect())) <= set(rows)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_kept_rows_are_found_without_a_broadcast(spark):
    _, docs = corpus(spark)
    prints = docs.select(simhash(F.col("text")).alias("fp")).distinct()
    assert "Broadcast" not in plan(close_pairs(prints))
    assert "Broadcast" not in plan(keep_one_per_group(docs))


def test_groups_are_named_without_a_broadcast(spark):
    _, docs = corpus(spark)
    assert "Broadcast" not in plan(near_duplicate_groups(docs))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == 0
    assert keep_one_per_group(empty).count() == 0


def test_unrelated_fingerprints_rarely_share_a_key():
    prints = np.random.default_rng(5).integers(0, 2**64, 30_000, dtype=np.uint64)
    left, right = (np.unique(m[m >= 0], return_counts=True) for m in golay_keys(prints))
    _, i, j = np.intersect1d(left[0], right[0], return_indices=True)
    own = sum(len(set(a[a >= 0]) & set(b[b >= 0])) for a, b in zip(*golay_keys(prints)))
    assert (left[1][i] * right[1][j]).sum() - own < len(prints) ** 2 / 2**24
