"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by rounds of assigning parts and averaging them. The nearest entry is found
by Orchard's search. Every entry has a list of all entries, nearest first. A part goes along the
list of the best entry so far, and moves to another list as soon as that one's entry is nearer. An
entry further from the best one than twice the part's distance can't be nearer, nor any after it.
Vectors are turned into integers first, so results are exact and don't depend on how rows are
spread over tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm.components import stored
from pagetables.llm.tasks import map_batches
from pagetables.llm.vectors import as_table, usable_vectors

SCALE = 1024
#: Squared distances of parts with 30 such components still fit into 64 bits.
LARGEST = 1 << 28
SLICE = 4096


class Codebook:
    """The entries for one part of the vectors, each with its list of neighbours."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(2)
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, 1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, of equal ones the first, and its squared distance."""
        found = [self._search(points[i:i + SLICE]) for i in range(0, len(points), SLICE)]
        empty = np.empty(0, np.int64)
        return tuple(np.concatenate([empty, *x]) for x in (zip(*found) if found else ((), ())))

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.zeros(len(points), np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(1)
        place = np.zeros(len(points), np.int64)
        visited = np.zeros((len(points), len(self.entries)), bool)
        visited[:, 0] = True
        active = np.arange(len(points))
        while len(active):
            of, at = best[active], place[active]
            near = self.apart[of, at] <= 4 * distance[active]
            active, entry = active[near], self.neighbours[of, at][near]
            place[active] += 1
            new = ~visited[active, entry]
            point, entry = active[new], entry[new]
            visited[point, entry] = True
            found = ((points[point] - self.entries[entry]) ** 2).sum(1)
            better = ((found < distance[point])
                      | ((found == distance[point]) & (entry < best[point])))
            point = point[better]
            best[point], distance[point], place[point] = entry[better], found[better], 0
            active = active[place[active] < len(self.entries)]
        return best, distance


def whole_numbers(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors' parts, scaled and rounded down: part, vector, component."""
    table = np.floor(as_table(column) * SCALE)
    if table.shape[1] % parts:
        raise ValueError(f"vectors of {table.shape[1]} components can't be cut into {parts} parts")
    if np.abs(table).max(initial=0) >= LARGEST:
        raise ValueError(f"a component is not within {LARGEST // SCALE} of zero")
    return table.astype(np.int64).reshape(len(table), parts, table.shape[1] // parts).transpose(1, 0, 2)


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256,
                  rounds: int = 4) -> list[Codebook]:
    """One codebook for each part of ``vectors`` (``id`` and ``vector``, as usable_vectors gives).

    They begin with the vectors of the smallest ids, and there are fewer entries if there are
    fewer vectors. Each round reads all vectors; only sums for each entry leave the tasks.
    """
    first = vectors.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries)
    start = whole_numbers(first.toArrow()["vector"].combine_chunks(), parts)
    if not start.size:
        return []
    size = start.shape[2]
    books = [Codebook(x) for x in start]
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast([b.entries for b in books])

        def add_up(batches, shared=shared):
            books = [Codebook(x) for x in shared.value]
            # The last column counts the parts.
            sums = np.zeros((parts, len(books[0].entries), size + 1), np.int64)
            for batch in batches:
                for k, points in enumerate(whole_numbers(batch["vector"], parts)):
                    entry = books[k].nearest(points)[0]
                    np.add.at(sums[k], entry, np.pad(points, ((0, 0), (0, 1)), constant_values=1))
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])],
                                             names=["slot", "total"])

        found = (map_batches(vectors.select("vector"), add_up, "slot long, total long")
                 .groupBy("slot").agg(F.sum("total").alias("total")).toArrow())
        sums = np.zeros((parts, len(books[0].entries), size + 1), np.int64)
        sums.ravel()[np.asarray(found["slot"])] = np.asarray(found["total"])
        count = sums[:, :, -1:]
        books = [Codebook(np.where(n > 0, s // np.maximum(n, 1), b.entries))
                 for b, s, n in zip(books, sums[:, :, :-1], count)]
    return books


def codebooks_digest(books: list[Codebook]) -> str:
    """SHA-256 of all entries' components as decimal numbers with commas between."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.entries.ravel()).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, books: list[Codebook]) -> DataFrame:
    """``vectors`` without ``vector``, but with its ``code`` and ``error``.

    ``code`` has two hex digits for each part, ``error`` is the squared distance between the
    scaled vector and what its code stands for.
    """
    kept = vectors.drop("vector", "code", "error")
    names = kept.columns
    schema = T.StructType([*kept.schema.fields, T.StructField("code", T.StringType()),
                           T.StructField("error", T.LongType())])
    shared = vectors.sparkSession.sparkContext.broadcast([b.entries for b in books])

    def encode(batches):
        books = [Codebook(x) for x in shared.value]
        for batch in batches:
            if not batch.num_rows:
                continue
            points = whole_numbers(batch["vector"], len(books))
            entry, distance = zip(*(b.nearest(p) for b, p in zip(books, points)))
            codes = np.stack(entry, 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array([c.tobytes().hex() for c in codes]),
                 pa.array(np.sum(distance, axis=0))], names=schema.names)

    return map_batches(vectors.select(*names, "vector"), encode, schema)


def compress_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> DataFrame:
    """Codes of all vectors in four parts, with the errors that they bring.

    Returns ``vec_id``, ``code``, ``error``, ``label_error`` (the errors of all vectors with the
    same label, nulls together) and ``codebooks_sha256``. Rows whose vector is null, empty or has
    a component that is null or not finite are left out; equal rows get equal codes. Other
    columns are left out. Vectors must have one length, a multiple of four, and components
    within 262,144 of zero; others raise an error.
    """
    vectors = usable_vectors(rows, id_col, vector_col, F.col(label_col).alias("label"))
    books = fit_codebooks(vectors)
    coded = stored(encode_vectors(vectors, books), "vector_codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error",
                    F.lit(codebooks_digest(books)).alias("codebooks_sha256")))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
