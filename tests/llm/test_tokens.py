"""Token ids, record files and packing against direct encoding and exact round trips."""

import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import packing, records
from ledgerlens.llm.packing import pieces_of
from ledgerlens.llm.tokens import WordTokenizer, default_tokenizer, word_tokenizer
from ledgerlens.session import output_dir

SCHEMA = "doc_id long, text string, source string, ids string, start string"  # the last two: columns of the caller's


TOKENIZER = Tokenizer.from_file(default_tokenizer())


def direct(text, end):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, end]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab 's\n\t  é1.<|>　\x85\x1c"), max_size=14), min_size=1, max_size=5))
def test_word_by_word_ids_are_those_of_the_whole_text(texts):
    encoder = word_tokenizer(default_tokenizer())
    got = [np.frombuffer(b, encoder.dtype).tolist() for b in encoder.encode(texts)]
    assert got == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["<|endoftext|>", "<|", "|>", " ", "ab", "\n", ".", "é", "\u3000"]), max_size=9).map("".join), min_size=1))
def test_special_tokens_are_found_as_the_library_finds_them(texts):
    encoder = word_tokenizer(default_tokenizer())
    got = [np.frombuffer(b, encoder.dtype).tolist() for b in encoder.encode(texts)]
    assert got == [direct(t, 0)[:-1] for t in texts]


def documents(spark):
    """Made-up documents with nulls, empty and long texts, a repeated row and a large source."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["the", "of", "Ünder", "x1", "\n", "stone,"]) for _ in range(n))
    rows = [(i * 3 % 101, text(rng.randint(0, 300)), "big" if i % 3 else f"s{i % 5}", "x", None) for i in range(101)]
    rows += [(200, None, "big", None, None), (201, "", None, None, None), (202, text(9000), "s1", None, None),
             (None, "no id", "s2", None, None), (203, "again", "s2", None, None), (203, "again", "s2", None, None)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_new_words_of_letters_take_the_merges_alone(monkeypatch):
    encoder, whole = WordTokenizer(default_tokenizer()), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: whole.extend(texts) or encode(texts))
    text = "First line, then\nanother, and\nanother one."
    assert np.frombuffer(encoder.encode([text])[0], encoder.dtype).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert {t for t in whole if t} == {"First", ",", "."}


def test_pieces_are_whole_runs_within_a_window():
    part = lambda at, start, length: {"at": at, "start": start, "length": length}
    parts = pa.array([[part(14, 4, 3), part(10, 0, 4)], [], [part(0, 0, 2), part(5, 2, 1)]])
    assert list(zip(*(c.tolist() for c in pieces_of(parts, 8)))) == [(0, 10, 0, 6), (0, 16, 6, 1), (2, 0, 0, 2), (2, 5, 2, 1)]
    assert [len(c) for c in pieces_of(parts[:0], 8)] == [0] * 4


def test_records_round_trip_in_id_order(spark):
    rows, docs = documents(spark)
    folder = output_dir(spark, "records-test")
    records.write_documents(docs, folder, default_tokenizer())
    got = sorted(records.read_records(spark, folder).collect(), key=lambda r: r.start)
    want = [(r[0], direct(r[1], 2)) for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))]
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    assert [r.start for r in got] == np.cumsum([0, *(len(ids) for _, ids in want)])[:-1].tolist()
    first, again, other = ([(r.doc_id, bytes(r.ids)) for r in records.read_shuffled(spark, folder, seed).collect()]
                           for seed in (1, 1, 2))
    assert first == again != other
    assert sorted(first, key=str) == sorted(other, key=str) == sorted([(r.doc_id, bytes(r.ids)) for r in got], key=str)


def test_many_files_are_read_by_many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that small data has several files
    try:
        folder = output_dir(spark, "records-many")
        records.write_documents(documents(spark)[1], folder, default_tokenizer())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for read in (records.read_records(spark, folder), records.read_shuffled(spark, folder, 1)):
        assert read.select(F.spark_partition_id()).distinct().count() > 2


def test_damaged_records_are_refused(tmp_path):
    data = bytearray(records.framed(7, b"\x01\x00\x02\x00"))
    for at in (0, 9, 14, len(data) - 1):
        broken = bytearray(data)
        broken[at] ^= 1
        (tmp_path / "r").write_bytes(broken)
        with open(tmp_path / "r", "rb") as source, pytest.raises((ValueError, struct.error)):
            records.read_record(source)


@pytest.mark.parametrize("shares", [None, {"big": 0.5, "s1": 0.25}])
def test_packing_places_every_token_once(spark, shares):
    rows, docs = documents(spark)
    pieces = packing.pack(docs, default_tokenizer(), shares, window=256).collect()
    windows, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 and p.ids_crc32 == zlib.crc32(p.ids)
        windows[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id, p.doc_tokens].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    total = sum(len(direct(r[1], 1)) for r in rows)
    assert sorted(windows) == list(range(-(-total // 256)))
    for number, parts in windows.items():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] == (256 if number < len(windows) - 1 else total - 256 * number)
    for doc_id, text, *_ in rows:
        ids = direct(text, 1)
        copies = sum(r[0] == doc_id for r in rows)
        got = [i for _, part in sorted(texts[doc_id, len(ids)]) for i in part]
        assert sorted(got) == sorted(ids * copies) and (copies > 1 or got == ids)


def test_windows_keep_to_the_mixture(spark):
    """Up to any window, each source is within one document and one round of its share."""
    rng = random.Random(6)
    rows = [(i, "a " * rng.randint(5, 150), rng.choice(["x", "x", "x", "y", "z"]), None, None) for i in range(600)]
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA), default_tokenizer(), window=256).collect()
    total, share, served = sum(p.length for p in pieces), defaultdict(int), defaultdict(int)
    for p in pieces:
        share[p.source] += p.length / total
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        served[p.source] += p.length
        if p.offset + p.length == 256:
            for source in share:
                assert abs(served[source] - share[source] * 256 * (p.sequence_id + 1)) <= 2 * 256 + 160


@pytest.mark.parametrize("shares", [None, {"x": 0.5, "y": 0.3, "z": 0.2}, {"x": 0.6, "y": 0.2}])
def test_every_window_holds_every_sources_share(spark, shares):
    """Documents longer than a source's share of a window are cut, also after a queue has run empty."""
    rng = random.Random(7)
    rows = [(i, "a " * rng.randint(5, 900), "xyz"[i % 3], None, None) for i in range(150)]
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA), default_tokenizer(), shares, window=256).collect()
    left, held = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for p in pieces:
        left[p.source] += p.length
        held[p.sequence_id][p.source] += p.length
    weights = shares or {s: n / sum(left.values()) for s, n in left.items()}
    checked = 0
    for number in range(len(held) - 1):
        going = {s: weights.get(s, 0) for s in left if left[s] > 256} if any(
            left[s] > 0 for s in weights) else {s: 1 for s in left if left[s] > 0}
        if all(left[s] > 256 or left[s] == 0 for s in left):  # no queue runs empty in this window
            checked += 1
            for source, weight in going.items():
                assert abs(held[number][source] - 256 * weight / sum(going.values())) <= 6
        for source, n in held[number].items():
            left[source] -= n
    assert checked > len(held) / 2


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack(empty, default_tokenizer()).count() == 0
    folder = output_dir(spark, "records-empty")
    assert records.write_documents(empty, folder, default_tokenizer()).count() == 0
    assert records.read_records(spark, folder).count() == 0
