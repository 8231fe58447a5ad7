"""Sketches against exact shingle sets, and the order of neighbouring texts."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.sketches import (as_text, containment, distinct_shingles, merged, resemblance, sketch,
                                     with_next_text)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates_are_near_the_exact_figures(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(str(rng.randint(0, 9999)) for _ in range(n))
    long = text(3000)
    pairs = [(long, long[:len(long) // 2] + text(1500)), (text(60), text(60)), (long, long), ("", None), ("a b", ""),
             ("A b c", "a  b\nc"), (long, " ".join(long.split()[:1000])), (text(100), "x" * 100000)]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, x string, y string")
    a, b = sketch(F.col("x")), sketch(F.col("y"))
    rows = frame.select("i", a.alias("a"), b.alias("b")).select(
        "i", resemblance(F.col("a"), F.col("b")).alias("r"), containment(F.col("b"), F.col("a")).alias("c"),
        distinct_shingles(merged(F.col("a"), F.col("b"))).alias("n"),
        (as_text(F.col("a")) == as_text(F.col("b"))).alias("equal")).collect()
    for row in rows:
        x, y = map(shingles, pairs[row.i])
        assert row.r == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=0.13)
        assert row.c == pytest.approx(len(x & y) / len(y) if y else 1, abs=0.25)
        assert row.n == pytest.approx(len(x | y), rel=0.3)
        assert row.equal == (x == y)


@pytest.mark.parametrize("parts", [1, 3, 50])
def test_each_text_gets_the_next_one(spark, parts):
    rows = [(i * i, f"text {i}") for i in range(40)] + [(1600, None), (None, "no id"), (4, "again"), (4, "again")]
    got = with_next_text(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), parts).collect()
    order = sorted((r[0] is not None, r[0] or 0, r[1] or "") for r in rows)
    want = [(o[1] if o[0] else None, o[2], n[2]) for o, n in zip(order, order[1:] + order[:1])]
    assert sorted(((r.doc_id, r.text, r.next_text) for r in got), key=str) == sorted(want, key=str)


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, "alone")], "doc_id long, text string")
    assert [r.next_text for r in with_next_text(one, 4).collect()] == ["alone"]
    assert with_next_text(one.limit(0), 4).count() == 0
