"""Cumulative-link regression of ordered grades on hashed parts of words.

All grades share one weight per feature and differ by ordered thresholds:
P(grade > k) = sigmoid(x . w - threshold[k]). Features are the words of a text, their beginnings
and their endings, hashed to a fixed number of slots, so that inflected and unseen words count
too; each weighs 1 / sqrt(words of the text). A word that only repeats the one before it counts as
a repetition and not as itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm.tasks import map_batches, release_memory
from pagetables.llm.text_hashes import Texts, mix
from pagetables.llm.token_ids import chunks

SLOT_BITS = 20
CHUNK_BYTES = 500_000


def text_features(column: pa.Array, lower: bool) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Slots of each word, once for each kind of feature; the word's text; words of each text."""
    texts = Texts.of(column, lower)
    starts, ends, rows = texts.words()
    parts = [(starts, ends), *((starts, np.minimum(starts + n, ends)) for n in (4, 5)),
             *((np.maximum(ends - n, starts), ends) for n in (2, 3))]
    hashes = [texts.hashes(a, b) for a, b in parts]
    again = np.zeros(len(rows), bool)
    again[1:] = (hashes[0][1:] == hashes[0][:-1]) & (rows[1:] == rows[:-1])
    slots = []
    for kind, h in enumerate(hashes):
        h = mix(h + np.uint64(kind)) >> np.uint64(64 - SLOT_BITS)
        h[again] = 0
        slots.append(h.astype(np.int32))
    return slots, rows, np.bincount(rows, minlength=len(column))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray
    lower: bool

    def tails(self, column: pa.Array) -> np.ndarray:
        """P(grade > k) for each text and threshold k; a text without words has grade 0."""
        slots, rows, n = text_features(column, self.lower)
        sums = np.bincount(rows, sum(self.weights[s] for s in slots), minlength=len(n))
        z = sums / np.sqrt(np.maximum(n, 1))
        return (n > 0)[:, None] / (1 + np.exp(self.thresholds - z[:, None]))


def fit_grades(slots: np.ndarray, values: np.ndarray, sizes: np.ndarray, grades: np.ndarray,
               costs: np.ndarray, lower: bool, rounds: int = 40, batches: int = 16,
               ridge: float = 1e-4) -> tuple[OrdinalModel, np.ndarray]:
    """Fit by adaptive gradient steps over batches of texts; returns the model and each text's x . w.

    Text i has the next ``sizes[i]`` of ``slots`` and ``values``, grade ``grades[i]`` from 0 and
    the weight ``costs[i]``. Each of the ``rounds`` sees all texts once, in ``batches`` of
    neighbours, so texts should come in mixed order.
    """
    used = np.flatnonzero(np.bincount(slots, minlength=1 << SLOT_BITS))
    place = np.zeros(1 << SLOT_BITS, np.int32)
    place[used] = np.arange(len(used))
    slots, n = place[slots], len(sizes)
    top = max(1, int(grades.max(initial=0)))
    share = np.clip((costs[:, None] * (grades[:, None] > np.arange(top))).sum(0)
                    / max(costs.sum(), 1e-9), 1e-3, 1 - 1e-3)
    thresholds, weights = np.log((1 - share) / share), np.zeros(len(used))
    steps, threshold_steps = np.full(len(used), 1e-10), np.full(top, 1e-10)
    ends, bounds = np.append(0, np.cumsum(sizes)), np.linspace(0, n, min(batches, n) + 1).astype(int)
    parts = [(slice(ends[a], ends[b]), slice(a, b)) for a, b in zip(bounds, bounds[1:])]

    def scores(features: slice, texts: slice) -> tuple[np.ndarray, ...]:
        row = np.repeat(np.arange(texts.stop - texts.start), sizes[texts])
        slot, value = slots[features], values[features]
        return slot, value, row, np.bincount(row, weights[slot] * value, minlength=texts.stop - texts.start)

    for _ in range(rounds):
        for features, texts in parts:
            slot, value, row, z = scores(features, texts)
            grade, cost = grades[texts], costs[texts] / costs.sum() * batches
            at = np.arange(len(grade))
            tail = np.hstack([np.ones((len(at), 1)), 1 / (1 + np.exp(thresholds - z[:, None])),
                              np.zeros((len(at), 1))])
            p = np.maximum(tail[at, grade] - tail[at, grade + 1], 1e-9)
            slope = tail * (1 - tail)
            g = -cost * (slope[at, grade] - slope[at, grade + 1]) / p
            gw = np.bincount(slot, g[row] * value, minlength=len(used)) + ridge * weights
            gt = np.array([(cost / p * slope[:, k + 1] * ((grade == k + 1) * 1.0 - (grade == k))).sum()
                           for k in range(top)])
            steps += gw ** 2
            threshold_steps += gt ** 2
            weights -= 0.3 * gw / np.sqrt(steps)
            thresholds = np.maximum.accumulate(thresholds - 0.3 * gt / np.sqrt(threshold_steps))
    full = np.zeros(1 << SLOT_BITS, np.float32)
    full[used] = weights
    return OrdinalModel(full, thresholds, lower), np.concatenate([np.empty(0), *(scores(*p)[3] for p in parts)])


def graded_sample(docs: DataFrame, ratings: DataFrame, grades: int, per_grade: int, lower: bool,
                  id_col: str, text_col: str, least_texts: int = 3) -> tuple[np.ndarray, ...]:
    """Features of at most ``per_grade`` rated documents of each grade, for ``fit_grades``.

    ``ratings`` has ``id`` and ``grade``. The documents with the smallest hashes of their ids are
    taken. Each stands for its share of all ratings of its grade. Features that fewer than
    ``least_texts`` of them have are left out; most parts of words are that rare, and one or two
    texts don't show what they mean. Without any rated document this is an error.
    """
    ratings = ratings.where("id is not null and grade is not null")
    counts = dict(ratings.groupBy("grade").count().collect())
    if not counts:
        raise ValueError("there are no ratings to learn from")
    chosen = reduce(DataFrame.union, [
        ratings.where(F.col("grade") == g).orderBy(F.xxhash64("id"), "id").limit(per_grade)
        for g in range(grades)])

    def features(batches):
        for batch in batches:
            for part in chunks(batch, "text", CHUNK_BYTES):
                slots, rows, n = text_features(part["text"], lower)
                keys, times = np.unique(np.concatenate(
                    [rows.astype(np.int64) << SLOT_BITS | s for s in slots]), return_counts=True)
                row = keys >> SLOT_BITS
                ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(n))))
                slot = (keys & (1 << SLOT_BITS) - 1).astype("<i4")
                value = (times / np.sqrt(n[row])).astype("<f4")
                yield pa.RecordBatch.from_arrays(
                    [part["grade"], *(pa.array([x[a:b].tobytes() for a, b in zip(ends, ends[1:])],
                                               pa.binary()) for x in (slot, value))],
                    names=["grade", "slots", "values"])

    rated = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), "id").select("text", F.col("grade").cast("int")))
    found = map_batches(rated, features, "grade int, slots binary, values binary").toArrow()
    grade = np.asarray(found["grade"], np.int64)
    seen = np.zeros(1 << SLOT_BITS, np.int32)
    for x in found["slots"]:
        seen[np.frombuffer(x.as_buffer(), "<i4")] += 1
    slots, values = [], []
    for x, v in zip(found["slots"], found["values"]):
        x, v = np.frombuffer(x.as_buffer(), "<i4"), np.frombuffer(v.as_buffer(), "<f4")
        slots.append(x[common := seen[x] >= least_texts])
        values.append(v[common])
    del found
    order = np.random.default_rng(0).permutation(len(slots))
    slots, values, grade = [slots[i] for i in order], [values[i] for i in order], grade[order]
    taken = np.bincount(grade, minlength=grades)
    costs = np.array([counts.get(g, 0) / max(1, taken[g]) for g in range(grades)])[grade]
    return (np.concatenate([np.empty(0, "<i4"), *slots]), np.concatenate([np.empty(0, "<f4"), *values]),
            np.fromiter(map(len, slots), np.int64, len(slots)), grade, costs)


def score_grades(docs: DataFrame, model: OrdinalModel, expected: str, tail: str, id_col: str,
                 text_col: str) -> DataFrame:
    """``doc_id``, the expected grade and P(grade > 0) of every whole text; null is empty."""
    release_memory()  # the sample that the model was fitted to is gone
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for part in chunks(batch, "text", CHUNK_BYTES):
                tails = shared.value.tails(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(tails.sum(1)), pa.array(tails[:, 0])],
                    names=["doc_id", expected, tail])

    return map_batches(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")),
        score, T.StructType([T.StructField("doc_id", T.LongType()),
                             T.StructField(expected, T.DoubleType()),
                             T.StructField(tail, T.DoubleType())]))
