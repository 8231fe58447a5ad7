"""Shared passages: what goes, what stays, and patience alignment."""

import random
from collections import Counter

from ledgerlens.llm.decontaminate import cut_hits, drop_contaminated
from ledgerlens.llm.linededup import delete_shared_lines, patience

SCHEMA = "doc_id long, text string, positions string"  # positions: a column of the caller's


def line(rng, words):
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 99999)}" for _ in range(words))


def test_alignment_is_in_order_and_equal():
    rng = random.Random(9)
    for _ in range(200):
        a, b = ([(i, rng.randint(0, 12), 1) for i in range(rng.randint(0, 15))] for _ in range(2))
        pairs = patience(a, b)
        assert all(a[i][1] == b[j][1] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        assert len(patience(a, a)) == len(a)


def test_passages_go_from_later_documents_only(spark):
    rng = random.Random(10)
    passage = "\n".join([line(rng, 20), "", line(rng, 40)])
    common, notice = line(rng, 60), "Made-up notice. All rights reserved."
    own = [f"{line(rng, 30)}\n{line(rng, 30)}" for _ in range(40)]
    rows = [(i, f"{notice}\n{t}\n{common}", "p") for i, t in enumerate(own)]  # a line that every document holds
    rows += [(100, f"{own[0]}\n{passage}", None), (101, f"{line(rng, 5)}\n{passage}\nend", None), (102, own[3], "copy"),
             (103, None, None), (104, "", None), (None, common, "no id"), (105, common + "\nlast", "r"),
             (105, common + "\nlast", "r")]
    docs = spark.createDataFrame(rows, SCHEMA)
    cut = delete_shared_lines(docs, count="lost")
    assert cut.columns == [*docs.columns, "lost"]
    got = {(r.doc_id, r.text) for r in cut.collect()}
    assert cut.count() == len(rows)
    want = {(0, rows[0][1])} | {(i, f"{notice}\n{own[i]}") for i in range(1, 40)}
    want |= {(100, passage), (101, rows[41][1].split("\n")[0] + "\nend"), (102, ""), (103, None), (104, ""), (None, common),
             (105, "last")}
    assert got == want


def test_passage_of_frequent_lines_goes_though_others_hold_each_line_first(spark):
    rng = random.Random(12)
    a, b = line(rng, 30), line(rng, 30)
    texts = [f"{line(rng, 9)}\n{part}" for part in (a, b, f"{a}\n{b}") for _ in range(12)]
    cut = delete_shared_lines(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA))
    want = {i: t if i <= 24 else t.split("\n")[0] for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in cut.collect()} == want


def test_repeated_rows_count_once(spark):
    """A passage of several lines in the middle goes from repeated later rows, and from all that follow a repeated first one."""
    rng = random.Random(13)
    passage = "\n".join(line(rng, 20) for _ in range(4))
    texts = {i: (f"{line(rng, 5)}", f"{line(rng, 5)}") for i in range(12)}
    for n in (3, 12):  # few holders, then many
        rows = [(i, f"{texts[i][0]}\n{passage}\n{texts[i][1]}", None) for i in range(n) for _ in range(2 if i < 2 else 1)]
        got = {(r.doc_id, r.text) for r in delete_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == {(0, rows[0][1])} | {(i, "\n".join(texts[i])) for i in range(1, n)}


def test_reordered_and_repeated_passages_go(spark):
    rng = random.Random(15)
    p, q = ("\n".join([line(rng, 30), line(rng, 30), line(rng, 4)]) for _ in range(2))
    own = [line(rng, 9) for _ in range(30)]
    for n in (3, 12):  # few holders, then many
        first = f"{own[0]}\n{p}\n{own[1]}\n{q}\n{own[2]}\n{p}"
        texts = [first] + [f"{own[i]}\n{q}\n{own[i + 12]}\n{p}\n{own[i]}\n{q}" for i in range(3, n + 3)]
        got = delete_shared_lines(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).collect()
        want = {0: first} | {i - 2: f"{own[i]}\n{own[i + 12]}\n{own[i]}" for i in range(3, n + 3)}
        assert {r.doc_id: r.text for r in got} == want


def test_every_line_stays_somewhere(spark):
    rng = random.Random(11)
    lines = [line(rng, rng.randint(1, 40)) for _ in range(60)]
    rows = []
    for i in range(80):
        start = rng.randrange(50)
        rows.append((i, "\n".join(lines[start:start + rng.randint(1, 10)]), None))
    got = delete_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    before, after = (Counter(x for r in part for x in set((r[1] or "").split("\n")) - {""}) for part in (rows, got))
    assert before.keys() == after.keys()
    assert sum(after.values()) < sum(before.values()) / 2


def test_empty_table(spark):
    assert delete_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_columns_of_the_same_names_as_its_own_stay(spark):
    passage = "\n".join(f"line {i} of a passage that is shared" for i in range(20))
    schema = "doc_id long, text string, doc string, lost string, Doc_ string, hits string, before string"
    docs = spark.createDataFrame([(i, f"{passage}\nown {i}", *"abcde") for i in range(3)], schema)
    got = [tuple(r) for r in delete_shared_lines(docs).orderBy("doc_id").collect()]
    assert got == [(0, f"{passage}\nown 0", *"abcde"), (1, "own 1", *"abcde"), (2, "own 2", *"abcde")]
    benchmark = spark.createDataFrame([("item", passage)], "item_id string, text string")
    assert [tuple(r) for r in drop_contaminated(delete_shared_lines(docs), benchmark).orderBy("doc_id").collect()] == got[1:]
    assert [r[2:] for r in cut_hits(docs, benchmark).collect()] == [tuple("abcde")] * 3
