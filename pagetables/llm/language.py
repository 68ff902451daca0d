"""Language identification by the nearest of several centroids per language.

A text is the vector of its letter trigrams, hashed to 4096 slots, weighed by inverse document
frequency and normalised. The vectors of each language's sample are clustered, and a text gets
the language of the centroid with the largest cosine; of equal ones, the first language's.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetables.llm.tasks import map_batches
from pagetables.llm.text_hashes import Texts
from pagetables.llm.token_ids import chunks

SLOTS = 4096
NO_LETTER = "und"
#: Letters and bytes of characters beyond ASCII keep their value, A-Z count as a-z, others end a
#: word.
_LETTERS = np.zeros(256, np.uint32)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def trigram_counts(column: pa.Array) -> np.ndarray:
    """How often each text has the trigrams of each slot; a row per text."""
    texts = Texts.of(column)
    data, n = _LETTERS[texts.data], len(column)
    if len(data) < 3:
        return np.zeros((n, SLOTS), np.float32)
    grams = data[:-2] * np.uint32(65536) + data[1:-1] * np.uint32(256) + data[2:]
    slots = grams * np.uint32(2654435761) >> np.uint32(20)
    rows = np.repeat(np.arange(n), np.diff(texts.offsets))[:-2]
    whole = (data[1:-1] > 0) & (np.arange(2, len(data)) < texts.offsets[1:][rows])
    keys = rows[whole] * SLOTS + slots[whole]
    return np.bincount(keys, minlength=n * SLOTS).reshape(n, SLOTS).astype(np.float32)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _parts(batches, size: int = 500_000):
    """Chunks of few enough texts for a dense table of counts."""
    for batch in batches:
        for part in chunks(batch, "text", size):
            for at in range(0, part.num_rows, 256):
                yield part.slice(at, 256)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all ``texts`` each slot occurs, and how many texts there are."""
    def add_up(batches):
        total, n = np.zeros(SLOTS, np.int64), 0
        for part in _parts(batches):
            total += (trigram_counts(part["text"]) > 0).sum(0)
            n += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([*range(SLOTS), -1], pa.int32()),
                                          pa.array([*total.tolist(), n])], names=["slot", "n"])

    found = map_batches(texts.select("text"), add_up, "slot int, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS + 1, np.int64)
    counts[np.asarray(found["slot"])] = np.asarray(found["n"])
    return counts[:SLOTS], int(counts[-1])


@dataclass
class Centroids:
    """Unit vectors with their languages; ``least``: the cosine below which a text is unlike all."""

    languages: list[str]
    vectors: np.ndarray
    idf: np.ndarray
    least: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether that is too small, for each text."""
        cosines = _vectors(trigram_counts(column), self.idf) @ self.vectors.T
        best = cosines.argmax(1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
        return [self.languages[i] for i in best], score, score < self.least[best]


def _cluster(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Unit centroids by cosine k-means, begun with vectors that are far from each other."""
    chosen = [vectors.mean(0)]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(vectors[np.argmin((vectors @ np.stack(chosen).T).max(1))])
    centroids = np.stack(chosen)
    for _ in range(rounds):
        of = (vectors @ centroids.T).argmax(1)
        centroids = np.stack([vectors[of == c].sum(0) for c in range(len(centroids)) if (of == c).any()])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def fit_centroids(labelled: DataFrame, per_language: int = 1000, clusters: int = 3) -> Centroids:
    """Learn from ``labelled`` (``id``, ``text``, ``lang``), of which no value is null.

    Document frequencies count all its texts. Centroids come from at most ``per_language`` texts
    of each language, those with the smallest hashes of their ids; up to 1000, Spark limits them
    in each task before the shuffle. Each language is clustered in a task of its own. The cosine
    that all but one in 200 of a centroid's own texts exceed is the limit for its rejections.
    """
    frequencies, n = document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + frequencies)).astype(np.float32) + 1

    def count(batches):
        for part in _parts(batches):
            counts = trigram_counts(part["text"])
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["lang"], pa.array([c.tobytes() for c in counts], pa.binary())],
                names=["id", "lang", "counts"])

    def cluster(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.float32).reshape(-1, SLOTS)
        vectors = _vectors(counts, idf)
        centroids = _cluster(vectors, clusters)
        cosines = vectors @ centroids.T
        of = cosines.argmax(1)
        least = [np.quantile(c, 0.005) if len(c := cosines[of == k, k]) else 0.0
                 for k in range(len(centroids))]
        return pa.table({"lang": [table["lang"][0].as_py()] * len(centroids),
                         "place": pa.array(range(len(centroids)), pa.int32()),
                         "vector": pa.array([c.astype(np.float32).tobytes() for c in centroids], pa.binary()),
                         "least": pa.array(least, pa.float64())})

    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (labelled.select("id", "lang").withColumn("place", F.row_number().over(by_hash))
              .where(F.col("place") <= per_language).select("id", "lang"))
    sample = labelled.join(F.broadcast(chosen), ["id", "lang"], "left_semi").select("id", "lang", "text")
    found = (map_batches(sample, count, sample.select("id", "lang").schema.add("counts", "binary"))
             .dropDuplicates(["id", "lang"])
             .groupBy("lang").applyInArrow(cluster, "lang string, place int, vector binary, least double")
             .orderBy("lang", "place").collect())
    if not found:
        return Centroids([NO_LETTER], np.zeros((1, SLOTS), np.float32), idf, np.ones(1))
    return Centroids([c.lang for c in found],
                     np.stack([np.frombuffer(c.vector, np.float32) for c in found]), idf,
                     np.array([c.least for c in found]))


def predict_languages(docs: DataFrame, model: Centroids, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``lang_pred``, its cosine ``score`` (0 to 1) and ``unlike_known`` for every whole text.

    A text that is null or has no letter gets "und" and 0. ``unlike_known`` marks texts that are
    too far from their centroid to be sure of any known language. Returns a row for each row of
    ``docs``, without its other columns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for part in _parts(batches):
            known = pc.fill_null(pc.match_substring_regex(part["text"], r"\p{L}"), False)
            lang, score, unlike = shared.value.predict(part["text"])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pc.if_else(known, pa.array(lang, pa.string()), NO_LETTER),
                 pc.if_else(known, pa.array(score, pa.float64()), 0.0),
                 pc.or_(pa.array(unlike), pc.invert(known))],
                names=["doc_id", "lang_pred", "score", "unlike_known"])

    return map_batches(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")),
        predict, "doc_id long, lang_pred string, score double, unlike_known boolean")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from three quarters of the documents with a language and predict that of all.

    ``held_out`` marks the other quarter, by the CRC-32 of the id.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    seen = (docs.where(~apart).where("text is not null and lang is not null")
            .select(F.col("doc_id").alias("id"), "text", "lang"))
    return (predict_languages(docs, fit_centroids(seen))
            .select("doc_id", apart.alias("held_out"), "lang_pred", "score", "unlike_known"))
