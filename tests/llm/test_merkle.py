"""Merkle manifests against a plain tree of lists."""

import random
import zlib
from hashlib import sha256

import pytest

from ledgerlens.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size int, tree string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def slow_leaf(row, lower=False):
    doc_id, source, lang, n, text = row[:5]
    if lower and text is not None:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n, text)))


def slow_climb(nodes):
    """Root of some nodes, and each one's siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % 16
            path.append((nodes[run:i], nodes[i + 1:run + 16]))
        at = [i // 16 for i in at]
        nodes = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return (nodes or [None])[0], paths


def slow_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, slow_leaf(r)))
        trees[name] = slow_climb([slow_leaf(r) for r in groups[name]])
    root, upper = slow_climb([trees[n][0] for n in names])
    out = []
    for name, over in zip(names, upper):
        for row, path in zip(groups[name], trees[name][1]):
            path = path + over
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0
            folded = slow_leaf(row, changed)
            for left, right in path:
                folded = h(*left, folded, *right)
            proof = h(*(x for left, right in path for x in left + right))
            out.append((row[0], slow_leaf(row), trees[name][0], root, proof, folded, folded == root))
    return sorted(out, key=str)


def documents(sizes):
    """Made-up rows: nulls in every column, empty and long texts, repeated rows and ids."""
    rng = random.Random(1)
    rows = []
    for source, n in sizes.items():
        rows += [(rng.randrange(10**6), source, rng.choice(["en", None]), i, f"Text {i} É") for i in range(n)]
    if rows:
        rows += [rows[0], (None, None, None, None, None), (None, None, "en", 3, ""), (7, "", "", 0, "A" * 50_000),
                 (rows[0][0], rows[0][1], "fr", None, "other")]
    return [(*r, 1, "x") for r in rows]


@pytest.mark.parametrize("sizes", [{}, {"b": 1, "a": 16, "É": 17}, {"one": 4200, "two": 256, "three": 257},
                                   {f"s{i}": 1 + i % 3 for i in range(300)}])
def test_manifest_matches_plain_trees(spark, tmp_path, sizes):
    rows = documents(sizes)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = merkle.document_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == slow_manifest(rows)


def test_lone_row_is_its_own_root(spark):
    row = spark.createDataFrame([("g", 1, "ab", 5)], "group string, id long, digest string, item int")
    got = merkle.manifest(row).first()
    assert (got.path, got.subroot, got.root) == ([], "ab", "ab")


def test_versions_copy_ancestors_only(spark):
    rows = [("g", i, h(str(i)), i) for i in range(300)]
    found = merkle.manifest(spark.createDataFrame(rows, "group string, id long, digest string, item int"))
    new = merkle.copied_nodes(merkle.digest(merkle.F.lit("new")), merkle.F.col("path"))
    got = found.where("item = 299").select(new.alias("nodes")).first().nodes
    changed = [r[2] for r in rows[:-1]] + [h("new")]
    assert len(got) == 4 and got[-1] == slow_climb(changed)[0]  # the leaf and one node on each of three levels
