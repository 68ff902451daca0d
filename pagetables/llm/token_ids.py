"""Token ids of whole texts, from a ``tokenizers`` file, for whole Arrow columns at once.

Words repeat, so each distinct word is encoded once per Python worker and remembered. A text is
cut only before single spaces, where the tokenizer's own pre-tokenization cuts as well, so the
ids are exactly those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_SPACE = r"\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: A space between white space belongs to a longer run; texts with one are encoded in one piece.
SPACE_IN_RUN = rf"[{_SPACE}] (?:[{_SPACE}]|\z)"
#: A word of Latin letters, and one mark but an apostrophe after it, which is always a new token.
PLAIN_WORD = re.compile(r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([!-&(-/:-@\[-`{-~]?)")
#: Byte-level vocabularies write a byte as the character with its number if that is printable,
#: and the others, in order, as the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
CHUNK_BYTES = 4_000_000


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to be sent to the tasks; a vocabulary has a fixed size."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES):
    """Slices of ``batch`` whose texts hold about ``limit`` bytes, or one row if it is longer."""
    if not batch.num_rows:
        return
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64))
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


class WordMemo:
    """Encodes text columns with one tokenizer and remembers the ids of up to ``limit`` words."""

    def __init__(self, tokenizer_json: str, limit: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a Python worker of its own
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.limit = limit
        self.marks: dict[str, list[int]] = {}
        self.form = self._find_word_form()
        self.forget()

    def forget(self) -> None:
        """Drop all known words; the next texts' words are learned again."""
        self.words: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.begins = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return self._flat([e.ids for e in found])

    @staticmethod
    def _flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _find_word_form(self) -> tuple[str, bool] | None:
        """How the model gets a word: what stands for the space, and whether it is lower-cased.

        None if direct use of the model doesn't give the tokenizer's own ids for sample words.
        """
        samples = ["The", "word,", "\xc9t\xe9.", "\xfcber", "x", "INFORMATION!"]
        want = [self.tokenizer.encode(" " + w, add_special_tokens=False).ids for w in samples]
        for form in (("\u0120", False), ("", True), ("", False)):
            self.form = form
            if [self._by_model(PLAIN_WORD.fullmatch(w)) for w in samples] == want:
                return form
        return None

    def _by_model(self, word) -> list[int]:
        """Ids of " word" from the model itself, which skips normalizing and splitting."""
        letters, mark = word.groups()
        space, lower = self.form
        if lower:
            letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = [t.id for t in self.tokenizer.model.tokenize(space + letters)]
        if mark:
            if mark not in self.marks:
                self.marks[mark] = self.tokenizer.encode(mark, add_special_tokens=False).ids
            ids += self.marks[mark]
        return ids

    def _joined(self, words: list[str], group: int = 1000) -> tuple[np.ndarray, np.ndarray]:
        """Ids of " word" for words without a zero and not ending in white space.

        Many words share one call, parted by " 0", which is always the same single id.
        """
        part, = self.tokenizer.encode(" 0", add_special_tokens=False).ids
        lines = [" " + " 0 ".join(words[i:i + group]) + " 0" for i in range(0, len(words), group)]
        ids = self._plain(lines)[0]
        parts = np.flatnonzero(ids == part)
        return np.delete(ids, parts), np.diff(parts, prepend=-1) - 1

    def _learn(self, words: list[str]) -> None:
        plain, joined, alone, ids = [], [], [], []
        for w in words:
            if self.form and (m := PLAIN_WORD.fullmatch(w)):
                plain.append(w)
                ids.append(self._by_model(m))
            elif w and "0" not in w and not w[-1].isspace():
                joined.append(w)
            else:
                alone.append(w)
        found = (self._flat(ids), self._joined(joined), self._plain([" " + w for w in alone]))
        ids, sizes = map(np.concatenate, zip(*found))
        at = range(len(self.words), len(self.words) + len(sizes))
        self.words.update(zip(chain(plain, joined, alone), at))
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
        self.ids = np.concatenate([self.ids, ids])
        self.sizes = np.concatenate([self.sizes, sizes])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` one after another, and how many each has; null is empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, SPACE_IN_RUN)
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        counts = np.asarray(pc.list_value_length(parts), np.int64)
        flat = parts.flatten()
        firsts = np.cumsum(counts) - counts
        coded = flat.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.words) > self.limit:
            self.forget()
        entry = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        if len(new := np.flatnonzero(entry < 0)):
            self._learn(unseen := words[new].tolist())
            entry[new] = np.fromiter(map(self.words.__getitem__, unseen), np.int64, len(new))
        entry = entry[np.asarray(coded.indices)]
        # A text's first word has no space before it; a text that isn't cut stands there whole.
        lead_ids, lead_sizes = self._plain(
            pc.if_else(whole, texts, flat.take(pa.array(firsts))).to_pylist())
        entry[firsts] = len(self.sizes) + np.arange(len(texts))
        begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(lead_sizes) - lead_sizes])
        sizes = np.concatenate([self.sizes, lead_sizes])[entry]
        ends = np.cumsum(sizes)
        at = np.repeat(begins[entry] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        ids = np.concatenate([self.ids, lead_ids])[at]
        return ids, np.add.reduceat(sizes, firsts) if len(texts) else counts


@lru_cache(maxsize=2)
def word_memo(tokenizer_json: str) -> WordMemo:
    """One memo per tokenizer and Python worker, kept between tasks."""
    return WordMemo(tokenizer_json)


def with_end_ids(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with ``end_id`` after each text."""
    return np.insert(ids, np.cumsum(counts), end_id).astype("<u4"), counts + 1


def binary_slices(values: np.ndarray, begins: np.ndarray, total: int) -> pa.Array:
    """A binary array whose elements begin at ``begins`` (elements of ``values``) without gaps."""
    offsets = np.append(begins, total) * values.itemsize
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(begins),
        [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())
