"""Nearest vectors by inner product, found through projections to a few dimensions.

A Gaussian projection changes squared distances by a factor with a known distribution: chi-square
with as many degrees of freedom as it has dimensions. So vectors are visited in the order of their
projected distance, along a kd-tree, and compared in full. The search stops when anything nearer
than what it has would, with the wanted probability, have been met before.

Largest inner products become smallest distances by one more component that gives all vectors the
same length. Vectors are taken in bands of similar length, so that a very long one doesn't put all
others at almost the same distance.

The upper part of the tree, built from a sample, deals all vectors out into blocks, and each
block has the rest of the tree. A query first searches the block where it lies itself. What it
finds there rules out other blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagetables.llm.tasks import map_batches
from pagetables.llm.text_hashes import mix
from pagetables.llm.vectors import as_table, usable_vectors

DIMENSIONS = 16
BUCKET = 256
FOUND = "query_id long, vec_id long, score double"


def chi_square_limit(dimensions: int, share: float) -> float:
    """The value that chi-square stays below with probability ``share``; ``dimensions`` is even."""
    low, high = 0.0, 1e4
    for _ in range(60):
        x = (low + high) / 2
        term, total = 1.0, 1.0
        for i in range(1, dimensions // 2):
            term *= x / 2 / i
            total += term
        low, high = (x, high) if 1 - math.exp(-x / 2) * total < share else (low, x)
    return high


def project(vectors: np.ndarray, longest: np.ndarray | float) -> np.ndarray:
    """Projections of vectors that one more component makes as long as ``longest``."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    matrix = np.random.default_rng(0).normal(size=(vectors.shape[1] + 1, DIMENSIONS))
    return vectors @ matrix[:-1] + rest[:, None] * matrix[-1]


def split(points: np.ndarray, rows: np.ndarray, most: int, low: np.ndarray, high: np.ndarray):
    """Halve ``rows`` at the widest dimension until they are ``most``: rows, box, and cuts on the way.

    Equal points stay together, even if they are more.
    """
    own = points[rows]
    if len(rows) > most:
        axis = int(np.argmax(own.max(0) - own.min(0)))
        cut = np.median(own[:, axis])
        right = own[:, axis] >= cut if cut > own[:, axis].min() else own[:, axis] > cut
        if right.any():
            middle = own[right, axis].min()
            below, above = high.copy(), low.copy()
            below[axis] = above[axis] = middle
            yield from split(points, rows[~right], most, low, below)
            yield from split(points, rows[right], most, above, high)
            return
    yield rows, low, high


@dataclass
class Blocks:
    """Boxes of the projected space; each is for one band of lengths and has one or more blocks."""

    longest: np.ndarray
    band: np.ndarray
    low: np.ndarray
    high: np.ndarray
    parts: np.ndarray

    def __post_init__(self):
        self.first = np.cumsum(self.parts) - self.parts

    def place(self, ids: np.ndarray, vectors: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """The block of each vector."""
        box = np.zeros(len(ids), np.int64)
        for band in np.unique(bands):
            own = np.flatnonzero(bands == band)
            boxes = np.flatnonzero(self.band == band)
            points = project(vectors[own], self.longest[boxes[0]])
            for i in boxes:
                inside = ((points >= self.low[i]) & (points < self.high[i])).all(1)
                box[own[inside]] = i
        return self.first[box] + (mix(ids.astype(np.uint64)) % self.parts[box].astype(np.uint64)).astype(np.int64)

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """Smallest squared distance of each query (of length 1) from each box, if projected."""
        out = np.empty((len(queries), len(self.band)))
        for longest in np.unique(self.longest):
            boxes = np.flatnonzero(self.longest == longest)
            points = project(queries * longest, longest)
            for i in boxes:
                out[:, i] = box_distances(points, self.low[i], self.high[i])
        return out


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return (np.maximum(np.maximum(low - points, points - high), 0) ** 2).sum(1)


def squared_distance(longest: np.ndarray | float, score: np.ndarray | float) -> np.ndarray | float:
    """Of a vector from a query of length ``longest``, by its product with the query of length 1."""
    return 2 * longest * (longest - score) + 1e-9 * longest ** 2


def plan_blocks(vectors: DataFrame, sample: int, rows: int) -> Blocks:
    """Blocks of about ``rows`` vectors each, from at most ``sample`` vectors of all bands."""
    bands = {b: (longest, n) for b, longest, n in vectors.groupBy("band").agg(
        F.max("length"), F.count("*")).collect()}
    some = vectors.select("band", "vector").orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()
    band, table = np.asarray(some["band"]), as_table(some["vector"].combine_chunks())
    boxes = []
    for b, (longest, n) in sorted(bands.items(), key=lambda x: -x[1][1]):
        points = project(table[band == b], longest)
        share = n / max(1, len(points))
        ends = np.full(DIMENSIONS, np.inf)
        boxes += [(longest, b, low, high, max(1, math.ceil(share * len(own) / rows)))
                  for own, low, high in split(points, np.arange(len(points)),
                                              max(8, int(rows / share)), -ends, ends)]
    return Blocks(*map(np.array, zip(*boxes)))


class Index:
    """The vectors of one block in the leaves of a kd-tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        points = project(vectors, longest)
        leaves = [rows for rows, *_ in split(points, np.arange(len(ids)), BUCKET,
                                             *np.full((2, DIMENSIONS), np.inf))]
        order = np.concatenate(leaves)
        self.longest = longest
        self.ids, self.vectors, self.points = ids[order], vectors[order], points[order]
        self.ends = np.append(0, np.cumsum([len(x) for x in leaves]))
        self.boxes = [(p.min(0), p.max(0)) for p in (points[x] for x in leaves)]

    def search(self, ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int, limit: float):
        """Up to ``k`` vectors for each query with products of at least its bound: ids and products."""
        lengths = np.sqrt((queries ** 2).sum(1))
        units = queries / lengths[:, None]
        points = project(units * self.longest, self.longest)
        distances = np.stack([box_distances(points, *box) for box in self.boxes], 1)
        for own, query, length, unit, point, distance, bound in zip(
                ids, queries, lengths, units, points, distances, bounds):
            found, scores = np.empty(0, np.int64), np.empty(0)
            for leaf in np.argsort(distance):
                most = limit * squared_distance(self.longest, bound)
                if distance[leaf] > most:
                    break
                a, b = self.ends[leaf:leaf + 2]
                near = np.flatnonzero(((self.points[a:b] - point) ** 2).sum(1) <= most) + a
                near = near[(self.vectors[near] @ unit >= bound - 1e-9 * self.longest)
                            & (self.ids[near] != own)]
                if len(near):
                    found = np.append(found, self.ids[near])
                    # Summed row by row, so that equal vectors have equal products in any block.
                    scores = np.append(scores, (self.vectors[near] * query).sum(1))
                    best = np.lexsort((found, -scores))[:k]
                    found, scores = found[best], scores[best]
                    if len(found) == k:
                        bound = max(bound, scores[-1] / length)
            yield found, scores


def _search(placed: DataFrame, queries: DataFrame, blocks: Blocks, k: int, limit: float) -> DataFrame:
    """Search the blocks that ``queries`` name; a task has one block and some queries in memory."""
    shared = placed.sparkSession.sparkContext.broadcast(blocks)

    def search(batches):
        blocks, current, parts, index = shared.value, None, [], None
        for batch in batches:
            block, is_query = np.asarray(batch["block"]), np.asarray(batch["is_query"])
            cuts = np.flatnonzero(np.append(True, np.diff(2 * block + is_query) != 0)[:len(block)])
            for a, b in zip(cuts, [*cuts[1:], len(block)]):
                part = batch.slice(a, b - a)
                if block[a] != current:
                    current, parts, index = block[a], [], None
                ids, vectors = np.asarray(part["id"]), as_table(part["vector"])
                if not is_query[a]:
                    parts.append((ids, vectors))
                elif parts:
                    box = np.searchsorted(blocks.first, current, "right") - 1
                    index = index or Index(*map(np.concatenate, zip(*parts)), blocks.longest[box])
                    found = list(index.search(ids, vectors, np.asarray(part["bound"]), k, limit))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids, [len(x) for x, _ in found])),
                         *(pa.array(np.concatenate(x)) for x in zip(*found))],
                        names=["query_id", "vec_id", "score"])

    columns = ["block", "is_query", "id", "vector", "bound"]
    both = (placed.withColumns({"is_query": F.lit(0), "bound": F.lit(0.0)}).select(columns)
            .union(queries.withColumn("is_query", F.lit(1)).select(columns)))
    return map_batches(both.repartition("block").sortWithinPartitions("block", "is_query"), search, FOUND)


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 20, confidence: float = 0.9,
                    sample: int = 20_000, block_rows: int = 4096, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of ``rows`` with the largest inner products for each of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the product in double
    precision; of equal ones the smaller id comes first. Each true neighbour is found with a
    probability of ``confidence`` at least. A vector isn't its own neighbour. Vectors that are
    null, empty or zero, or have a component that is null or not finite, take no part, and
    without any there are no rows. Vectors must have one length. Of queries with the same id one is
    taken. ``sample`` vectors decide where blocks begin; all are indexed.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    vectors, asked = (
        usable_vectors(df, id_col, vector_col).withColumn("length", length).where("length > 0")
        .withColumn("band", F.floor(F.log2("length")).cast("int")) for df in (rows, queries))
    asked = asked.groupBy("id").agg(F.min("vector").alias("vector"))
    if vectors.isEmpty():
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blocks = plan_blocks(vectors, sample, block_rows)
    shared = rows.sparkSession.sparkContext.broadcast(blocks)
    limit = chi_square_limit(DIMENSIONS, confidence)

    def place(batches):
        for batch in batches:
            block = shared.value.place(np.asarray(batch["id"]), as_table(batch["vector"]),
                                       np.asarray(batch["band"]))
            yield pa.RecordBatch.from_arrays([pa.array(block), batch["id"], batch["vector"]],
                                             names=["block", "id", "vector"])

    def route(batches):
        """Send a query without a bound to the block nearest to it, others to all that may help."""
        blocks = shared.value
        for batch in batches:
            table, bound = as_table(batch["vector"]), np.asarray(batch["bound"].fill_null(-np.inf))
            distances = blocks.distances(table / np.sqrt((table ** 2).sum(1))[:, None])
            if "first" in batch.schema.names:
                row, box = np.arange(len(table)), distances.argmin(1)
                block = blocks.first[box]
            else:
                row, box = np.nonzero(distances <= limit * squared_distance(blocks.longest, bound[:, None]))
                n = blocks.parts[box]
                row, box = np.repeat(row, n), np.repeat(box, n)
                block = blocks.first[box] + np.arange(len(box)) - np.repeat(np.cumsum(n) - n, n)
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block), batch["id"].take(at), batch["vector"].take(at), pa.array(bound[row])],
                names=["block", "id", "vector", "bound"])

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = map_batches(vectors.select("id", "vector", "band"), place, f"block long, id long, vector {kind}")
    routed = f"block long, id long, vector {kind}, bound double"
    near = _search(placed, map_batches(asked.withColumns({"bound": F.lit(None).cast("double"),
                                                          "first": F.lit(True)}), route, routed),
                   blocks, k, limit)
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    bounds = near.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("least"))
    asked = asked.join(bounds, "id", "left").select("id", "vector", (F.col("least") / size).alias("bound"))
    found = _search(placed, map_batches(asked, route, routed), blocks, k, limit)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth of them."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(rows, rows.where("vec_id % 20 = 0"))
