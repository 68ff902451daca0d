"""Quality rules over whole texts as a short-circuit cascade.

Each task tries all rules on the first texts that it gets, notes what share each rejects and how
long it takes, and from then on asks the rule with the most rejections per second first. A text
that one rule has rejected is not shown to the others. A text is kept if no rule rejects it, so
the order changes the cost and never the result.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm.tasks import map_batches
from pagetables.llm.text_hashes import Texts, mix, windows
from pagetables.llm.token_ids import chunks

SYMBOLS = b"#*$%&|<>"
SAMPLE_TEXTS = 200
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _flags(values: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(values)] = True
    return flags


_IS_SYMBOL = _flags(SYMBOLS)
_IS_UPPER = _flags(bytes(range(65, 91)))
_IS_LETTER = _flags(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


def _per_text(texts: Texts, flags: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    sums = np.concatenate([[0], np.cumsum(flags)])[texts.offsets]
    return np.diff(sums)


def _repeated(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur in their text more than once, and which also occurred before."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice = again.copy()
    twice[order[:-1][same]] = True
    return twice, again


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text; null has none of anything.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters of #*$%&|<>;
    ``n_dup_lines``: lines with a word that equal an earlier line; ``n_repeat_words``: words in
    a run of three that the text has twice or more.
    """
    texts = Texts.of(column)
    n = len(column)
    starts, ends, rows = texts.words()
    in_words = np.zeros(len(texts.data) + 1, np.int8)
    in_words[starts] += 1
    in_words[ends] -= 1
    in_words = np.cumsum(in_words[:-1], dtype=np.int8).astype(bool)


    twice = np.zeros(len(starts), bool)
    runs, at = windows(texts.hashes(starts, ends), rows, 3)
    found = at[_repeated(runs, rows[at])[0]] if len(at) else at
    for k in range(3):
        twice[found + k] = True

    line_starts, line_ends, line_rows = texts.spans(texts.data == 10)
    words_before = np.concatenate([[0], np.cumsum(in_words)])
    worded = words_before[line_ends] > words_before[line_starts]
    line_starts, line_ends, line_rows = (x[worded] for x in (line_starts, line_ends, line_rows))
    again = _repeated(texts.hashes(line_starts, line_ends), line_rows)[1]
    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": _per_text(texts, in_words & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": _per_text(texts, _IS_SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(line_rows[again], minlength=n),
        "n_repeat_words": np.bincount(rows[twice], minlength=n)}


def too_many_symbols(texts: Texts) -> np.ndarray:
    """More than one symbol to five words."""
    return 5 * _per_text(texts, _IS_SYMBOL[texts.data]) > _word_counts(texts)


def shouted(texts: Texts) -> np.ndarray:
    """More than three in ten letters are capitals, or more than one mark "!" to five words."""
    letters = _per_text(texts, _IS_LETTER[texts.data])
    return ((10 * _per_text(texts, _IS_UPPER[texts.data]) > 3 * letters)
            | (5 * _per_text(texts, texts.data == ord("!")) > _word_counts(texts)))


def repeated_lines(texts: Texts) -> np.ndarray:
    """More than half of the lines equal an earlier one."""
    starts, ends, rows = texts.spans(texts.data == 10)
    again = _repeated(texts.hashes(starts, ends), rows)[1]
    n = len(texts.offsets) - 1
    return 2 * np.bincount(rows[again], minlength=n) > np.bincount(rows, minlength=n)


def few_letters(texts: Texts) -> np.ndarray:
    """Less than two thirds of the bytes in words are letters."""
    spaces = _per_text(texts, (texts.data <= 32))
    return 3 * _per_text(texts, _IS_LETTER[texts.data]) < 2 * (np.diff(texts.offsets) - spaces)


def odd_word_length(texts: Texts) -> np.ndarray:
    """Words have under 2 or over 20 characters on average, as in lists of letters or glued text.

    Characters of three bytes or more, such as Chinese ones, may be whole words and need no
    spaces. So they count twice for the lower limit and not at all for the upper one.
    """
    wide = _per_text(texts, texts.data >= 0xE0)
    size = _per_text(texts, (texts.data > 32) & ((texts.data & 0xC0) != 0x80))
    words = _word_counts(texts)
    return (size + wide < 2 * words) | (size - wide > 20 * words)


def _word_counts(texts: Texts) -> np.ndarray:
    return np.bincount(texts.words()[2], minlength=len(texts.offsets) - 1)


RULES: tuple[Callable[[Texts], np.ndarray], ...] = (
    too_many_symbols, shouted, repeated_lines, few_letters, odd_word_length)


class Cascade:
    """The rules in the order that one task's first texts suggest."""

    def __init__(self, rules: tuple[Callable[[Texts], np.ndarray], ...]):
        self.rules, self.tried = list(rules), 0
        self.worth = dict.fromkeys(rules, 0.0)

    def _try_all(self, column: pa.Array) -> np.ndarray:
        rejected = np.zeros(len(column), bool)
        texts = Texts.of(column)
        for rule in self.rules:
            began = time.perf_counter()
            found = rule(texts)
            self.worth[rule] += found.sum() / (time.perf_counter() - began + 1e-9)
            rejected |= found
        self.tried += len(column)
        self.rules.sort(key=lambda r: -self.worth[r])
        return rejected

    def keeps(self, column: pa.Array) -> np.ndarray:
        """Which texts no rule rejects."""
        sample = max(0, min(len(column), SAMPLE_TEXTS - self.tried))
        kept = np.ones(len(column), bool)
        if sample:
            kept[:sample] = ~self._try_all(column[:sample])
        left = np.arange(sample, len(column))
        for rule in self.rules:
            if len(left):
                found = rule(Texts.of(column.take(pa.array(left))))
                kept[left[found]] = False
                left = left[~found]
        return kept


def apply_rules(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id",
                text_col: str = "text",
                rules: tuple[Callable[[Texts], np.ndarray], ...] = RULES) -> DataFrame:
    """Measures of every whole text, and whether it passes.

    ``base_failed``: under ``min_words`` words, or over half of them in repeated runs of three.
    ``kept``: neither that nor rejected by a rule. Returns a row for each row of ``docs``; a null
    text has no words, so it fails. Other columns are left out.
    """
    def judge(batches):
        cascade = Cascade(rules)
        for batch in batches:
            for part in chunks(batch, "text"):
                m = measure(part["text"])
                failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
                kept, passed = np.zeros(len(failed), bool), np.flatnonzero(~failed)
                if len(passed):
                    kept[passed] = cascade.keeps(part["text"].take(pa.array(passed)))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(m[c], pa.int64()) for c in MEASURES),
                     pa.array(failed), pa.array(kept)],
                    names=["doc_id", *MEASURES, "base_failed", "kept"])

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(columns, judge, "doc_id long, " + ", ".join(f"{c} long" for c in MEASURES)
                       + ", base_failed boolean, kept boolean")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure all documents and tell which ones the quality rules keep."""
    return apply_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
