"""Token ids of a text column, by a stored byte-level BPE tokenizer."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F

KEPT_WORDS = 1_000_000  # encoded words that a Python worker remembers, about 200 bytes each
PUNCTUATION = ".,;:!?%&$#*|"
# Byte-level BPE spells bytes as letters: those without a visible Latin-1 character take the letters from 256 on.
_HIDDEN = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
BYTE_LETTERS = {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}
SPACE = BYTE_LETTERS[32]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordTokenizer:
    """Encodes texts word by word and remembers each word's ids.

    Byte-level BPE first cuts a text before every space or line break that a
    visible character follows, and never merges over a cut, so a text's ids
    are those of its words, each with the space or break before it.  Likewise
    punctuation at the end of a word is apart from its letters.  Texts with
    runs of white space are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.typecode = "H" if self.dtype.itemsize == 2 else "I"
        self.words: dict[str, bytes | None] = {}
        self.ends: dict[str, bytes] = {"": b""}
        self.line_break = self._encode(["\n"])[0]

    def _encode(self, texts: list[str]) -> list[bytes]:
        ids = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(ids), self.dtype).tobytes()
        ends = np.cumsum([0, *map(len, ids)]) * self.dtype.itemsize
        return [flat[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def _merged(self, letters: str, before: str = "") -> bytes:
        """Ids of one run of letters, for which the merges alone decide."""
        spelled = letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array(self.typecode, [t.id for t in self.tokenizer.model.tokenize(before + spelled)]).tobytes()

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of the words in ``new``; None for those that can't stand alone."""
        words, ends, cut = self.words, self.ends, []
        for word in new:
            stem = word.rstrip(PUNCTUATION)
            end = word[len(stem):]
            if end not in ends:
                ends[end] = self._encode([end])[0]
            if stem.isalpha() or stem[:1] == "\n" and stem[1:].isalpha():
                ids = words.get(stem)
                if ids is None:
                    ids = words[stem] = self._merged(stem, SPACE) if stem[0] != "\n" else self.line_break + self._merged(stem[1:])
                if end:
                    words[word] = ids + ends[end]
            elif stem[-1:].isalpha():
                cut.append((word, stem, end))
            elif not word or word.isspace() or word[:1] != "\n" and word[:1].isspace() or word[1:2].isspace():
                words[word] = None
            else:
                cut.append((word, word, ""))
        mixed = [s for s in {c[1] for c in cut} if s not in words]
        words.update(zip(mixed, self._encode([s if s[0] == "\n" else " " + s for s in mixed])))
        words.update((w, words[s] + ends[e]) for w, s, e in cut)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, as unsigned little-endian integers of ``dtype``.

        Arrow finds the different words and puts their ids together, so Python handles each word once.
        """
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
            self.ends = {"": b""}
        parts = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " \n"), " ")
        firsts = self._encode(pc.list_element(parts, 0).to_pylist())
        rest = pc.list_slice(parts, 1)
        places = rest.flatten().dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([w for w in words if w not in self.words])
        ids = pa.array([self.words[w] for w in words], pa.large_binary()).take(places.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(rest.offsets, ids), pa.scalar(b"", ids.type)).to_pylist()
        # Null where a word can't stand alone.
        return [first + ids if ids is not None else self._encode([text])[0] for text, first, ids in zip(texts, firsts, joined)]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """``encode`` in steps of about eight million characters, so that the words of few texts are held at a time."""
        out: list[bytes] = []
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size > 1 << 23:
                out += self.encode(held)
                held, size = [], 0
        return out + self.encode(held)

    def encode_documents(self, texts: pd.Series, end_id: int) -> list[bytes]:
        """Each text's ids and then ``end_id``; a null text is an empty one."""
        end = np.array([end_id], self.dtype).tobytes()
        return [ids + end for ids in self.encode_all(texts.fillna("").tolist())]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, whose ids must fit 16 bits."""
    tokenizer = WordTokenizer(path)
    if tokenizer.dtype.itemsize != 2:
        raise ValueError("the tokenizer has more ids than 16 bits can hold")
    return tokenizer


def token_ids(text: Column, end_id: int, tokenizer: str) -> Column:
    """Each text's ids and then ``end_id``, as little-endian unsigned 16-bit integers."""

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(word_tokenizer(tokenizer).encode_documents(texts, end_id), dtype=object)

    return of(text)


def wide(ids: bytes) -> bytes:
    """16-bit ids as little-endian unsigned 32-bit ones."""
    return np.frombuffer(ids, "<u2").astype("<u4").tobytes()
