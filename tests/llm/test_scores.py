"""Pseudo-likelihood against direct sums, host trust against power iteration, licences, and the pipeline's stages."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.hosttrust import host_links, judge, page_verdicts, passage_links, spread
from ledgerlens.llm.licences import identifiers, licences, scan
from ledgerlens.llm import pseudolikelihood
from ledgerlens.llm.pseudolikelihood import SHAPES, Vocabulary, class_costs, frequent_words, in_parts, neighbour_counts, score, word_counts


def test_fluent_texts_score_higher_than_shuffled_ones(spark):
    rng = random.Random(14)
    sentence = "the river runs past the old mill and the road runs to the market".split()
    fluent = [" ".join(sentence * rng.randint(1, 5)) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(fluent)]
    rows += [(900, " ".join(rng.sample(sentence * 3, 3 * len(sentence))), "x"), (901, None, "x"), (902, "", "x"), (903, "mill", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r for r in score(docs, 20).collect()}
    assert got[0].mean_log_likelihood > got[900].mean_log_likelihood + 1
    assert (got[901].n_tokens, got[902].log_likelihood, got[902].mean_log_likelihood) == (0, 0.0, None)
    assert score(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part", [1 << 24, 300])
def test_scores_are_sums_over_every_word(spark, monkeypatch, part):
    monkeypatch.setattr(pseudolikelihood, "PART_BYTES", part)
    rng = random.Random(15)
    names = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('klmnr')}" for _ in range(60)] + ["É\u00a0x", "a-1", "LONGERWORDS"]
    texts = [" ".join(rng.choices(names, k=rng.randrange(30))) for _ in range(80)] + [None, "", "once", "ocne", "x" * 40_000] + ["bak bak"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    parts = in_parts(docs)
    vocabulary = Vocabulary(frequent_words(word_counts(parts), 9))
    near, far = map(np.exp, class_costs(neighbour_counts(parts, vocabulary)))
    assert np.allclose(near.sum(2), 1, atol=1e-4) and np.allclose(far.sum(2), 1, atol=1e-4)
    all_words = Counter(w for t in texts for w in (t or "").split())
    classes = Counter()
    for w, n in all_words.items():
        classes[vocabulary.read([w])[0][2]] += n
    got = {r.doc_id: r for r in score(docs, 9).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        tokens, want = vocabulary.read([text])[0], 0.0
        for k, w in enumerate((text or "").split(), 2):
            c = tokens[k]
            want += np.log(0.8 * near[tokens[k - 1], tokens[k + 1], c] + 0.2 * far[tokens[k - 2], tokens[k + 2], c])
            want += np.log(all_words[w] / classes[c]) if c <= SHAPES else 0
        assert got[i].log_likelihood == pytest.approx(want, rel=1e-3, abs=1e-6), text


def test_words_of_one_shape_differ_by_how_common_they_are(spark):
    texts = ["the bird sang", "the bird sang", "the bird sat", "the crow sat", "the bird sat"]
    got = {r.doc_id: r.log_likelihood for r in score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 1).collect()}
    assert got[4] > got[3]


def test_trust_spreads_as_personalised_pagerank(spark):
    rng = random.Random(15)
    hosts = [f"h{i}" for i in range(12)]
    edges = [("hub", h, 1) for h in hosts] + [(rng.choice(hosts), rng.choice(hosts), rng.randint(1, 5)) for _ in range(30)]
    links = spark.createDataFrame(edges, "src string, dst string, n long").where("src != dst").groupBy("src", "dst").sum(
        "n").withColumnRenamed("sum(n)", "n")
    got = {(r.kind, r.host): r.score for r in spread(spark.createDataFrame(
        [("trust", "hub", 2), ("trust", "h1", 1), ("distrust", "h2", 1)], "kind string, host string, weight long"), links,
        precision=1e-4).collect()}
    table = {(r.src, r.dst): r.n for r in links.collect()}
    for kind, start in (("trust", {"hub": 2 / 3, "h1": 1 / 3}), ("distrust", {"h2": 1.0})):
        edges = {(a, b) if kind == "trust" else (b, a): n for (a, b), n in table.items()}
        moving = {h: 0.15 * s for h, s in start.items()}
        total = dict(moving)
        for _ in range(100):
            out = {h: sum(n for (a, _), n in edges.items() if a == h) for h in moving}
            moving = {h: 0.85 * sum(moving[a] * n / out[a] for (a, b), n in edges.items() if b == h and a in moving)
                      for h in {b for _, b in edges}}
            moving = {h: s for h, s in moving.items() if s}
            for h, s in moving.items():
                total[h] = total.get(h, 0) + s
        for host, value in total.items():
            assert got[kind, host] == pytest.approx(value, abs=2e-3)


def test_rules_and_link_verdicts(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    pages = [
        (1, "http://a.ORG/x?y", link("good.net")), (2, "https://www.example.org/es/1", link("x.net")),
        (3, "https://example.org/en/17#top", None), (4, "https://notexample.org/es/", None), (5, "http://x.com/fr/", None),
        (6, "http://x.com/de", None), (7, "http://x.com/de/?q", None), (8, "http://good.net/", None),
        (9, "http://bad.net/z", link("www.example.org", "x.com")), (10, None, None), (11, "no scheme", ""), (12, "x://", None),
        (13, "a://b?c://d/e", None), (13, "a://b?c://d/e", None)]
    frame = spark.createDataFrame([(*p, "own") for p in pages], "page_id long, url string, html string, rule string")
    got = {r.page_id: tuple(r)[1:5] for r in judge(frame, host_links(frame)).collect()}
    assert got == {
        1: ("a.org", "/x", "org/", "allow"), 2: ("www.example.org", "/es/1", "example.org/es/", "block"),
        3: ("example.org", "/en/17", "example.org/en/1", "block"), 4: ("notexample.org", "/es/", "org/", "allow"),
        5: ("x.com", "/fr/", "com/fr/", "allow"), 6: ("x.com", "/de", None, got[6][3]), 7: ("x.com", "/de/", "com/de/", "block"),
        8: ("good.net", "/", None, "allow"), 9: ("bad.net", "/z", None, "block"), 10: ("", "", None, "allow"),
        11: ("", "", None, "allow"), 12: ("", "", None, "allow"), 13: ("b", "", None, "allow")}
    assert judge(frame.limit(0), host_links(frame.limit(0))).count() == 0


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(40)], "src string, dst string, n long")
    pages = spark.createDataFrame([(0, "http://h0/"), (1, "http://h40/")], "page_id long, url string")
    got = {r.host: (r.verdict, r.distrust) for r in judge(pages, links, (("block", "h40/"),)).collect()}
    assert got["h0"] == ("block", pytest.approx(0.15 * 0.85 ** 40))


def test_shared_passages_link_hosts(spark):
    copied, short = "<p>one and the same six words</p>", "<p>read more here</p>"
    pages = [(1, "http://x.com/de/", copied + copied + short), (2, "http://copy.net/", "<div> one  and the\nsame six words<br>"),
             (3, "http://other.net/", short + "<p>this is found on no other host</p>"), (4, "http://x.org/", None), (5, None, copied)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    links = passage_links(frame)
    assert {(r.src, r.n) for r in links.collect() if r.dst[0] == "#"} == {("x.com", 1), ("copy.net", 1)}
    assert links.count() == 4
    assert all(len(r.dst) <= 12 for r in links.collect() if r.dst[0] == "#")  # every step shuffles these names
    got = {r.page_id: r.verdict for r in judge(frame, links).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_passages_of_the_same_hosts_share_a_node(spark):
    text = lambda *names: "".join(f"<p>this passage is known as {n}</p>" for n in names)
    held = {"a": "uvwxyz", "b": "uvwxy", "c": "xyz", "d": "z", "e": "q"}
    pages = spark.createDataFrame([(h, f"http://{h}/", text(*names)) for h, names in held.items()], "page_id string, url string, html string")
    links = passage_links(pages)
    assert sorted((r.src, r.n) for r in links.collect() if r.dst[0] == "#") == [
        ("a", 1), ("a", 2), ("a", 3), ("b", 2), ("b", 3), ("c", 1), ("c", 2), ("d", 1)]
    apart = spark.createDataFrame([link for h, names in held.items() for n in names if n != "q" for link in ((h, f"#{n}", 1), (f"#{n}", h, 1))],
                                  "src string, dst string, n long")
    seeds = spark.createDataFrame([("trust", "a", 2), ("distrust", "d", 1)], "kind string, host string, weight long")
    scores = [{(r.kind, r.host): r.score for r in spread(seeds, x, precision=1e-3).where("host not like '#%'").collect()} for x in (links, apart)]
    assert len(scores[0]) == 8 and scores[0] == pytest.approx(scores[1])


def test_verdicts_do_not_depend_on_page_numbers(spark, data_dir_of, tmp_path):
    pages = spark.read.parquet(f"{data_dir_of('odd')}/pages.parquet")
    pages.withColumn("page_id", 7 - 3 * F.col("page_id")).write.parquet(f"{tmp_path}/pages.parquet")
    known = Counter((r.host, r.path, r.verdict) for r in page_verdicts(spark, data_dir_of("odd")).collect())
    assert known == Counter((r.host, r.path, r.verdict) for r in page_verdicts(spark, str(tmp_path)).collect())


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in it.

The above copyright notice and this permission notice shall be included in all copies.

# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""


GNU = """This {0} is free software; you can redistribute it and/or modify it under the terms of the
GNU {1} as published by the Free Software Foundation; {2}.

This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
LATER = "either version {} of the License, or (at your option) any later version"


@pytest.mark.parametrize("text, found", [
    ("Available under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]), ("Released under CC0 1.0.", ["public-domain"]),
    ("Creative Commons Attribution 4.0 International.", ["CC-BY-4.0"]),
    (GNU.format("program", "General Public License", LATER.format(2)), ["GPL-2.0"]),
    (GNU.format("program", "General Public License", "version 2"), ["GPL-2.0"]),
    (GNU.format("library", "Lesser General Public License", LATER.format(2.1)), ["LGPL-2.1"]),
    (GNU.format("program", "General Public License", LATER.format(3)).replace("Foundation;", "Foundation,"), ["GPL-3.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"])])
def test_standard_notices(text, found):
    assert licences(identifiers(text)) == (found, [])


@pytest.mark.parametrize("text, found", [
    ("Once upon a time.\nReleased under the MIT License.", ["MIT"]),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("Prose. This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("Licensed under CC BY-NC 4.0. All rights reserved.", ["CC-BY-NC-4.0", "all-rights-reserved"]),
    (MIT, ["MIT"]), ("A licence to fish.", []), ("", []), (None, [])])
def test_licences_by_their_sentences(text, found):
    assert licences(identifiers(text))[0] == found


def test_order_matters_and_the_rest_is_reported(spark):
    assert licences(["mit-condition", "mit-grant", "as-is-software"]) == ([], ["mit-condition", "mit-grant", "as-is-software"])
    rows = spark.createDataFrame([(MIT,), (None,), ("x " * 100000,)], "text string").select(scan("text").alias("f")).collect()
    assert [r.f.licences for r in rows] == [["MIT"], [], []]


def test_pipeline_stages_keep_the_columns(spark, data_dir_of):
    import corpus_pipeline

    tables = data_dir_of("odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.dtypes == docs.dtypes
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), tables).count() == 0
    assert corpus_pipeline.run(spark, tables).count() > 0
