"""Exact similarity join of documents on word shingles, as groups of linked documents.

Candidates come from prefixes. All shingles have one order, rare before frequent. Two sets that
overlap enough differ in few shingles, so among the first ones of either there must be some that
both have. A rare shingle is an index key by itself. Frequent shingles would put too many
documents under one key, so they are indexed in pairs: the prefix is extended until two similar
sets must share a rare shingle or two frequent ones of the same class. The smaller of two similar
sets lacks fewer shingles than the larger one may, so its key must be from a shorter prefix.
Candidates are then compared in full.

Links are wanted only as groups. Under each key every document is first compared with one, and
only documents that are still in different groups are compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm.components import components, stored, stored_briefly
from pagetables.llm.tasks import map_batches
from pagetables.llm.text_hashes import Texts, distinct, mix, windows
from pagetables.llm.token_ids import chunks

CHUNK_BYTES = 500_000
COUNT_BITS = 19
FILTER_BITS = 23
PARITY_WORDS = 8
PAIRS_A_MEMBER = 100
_PAIR = np.uint64(0xA24BAED4963EE407)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles of ``words`` words.

    A-Z count as a-z. A text with fewer words is one shingle; one without words has none.
    """
    texts = Texts.of(column, lower=True)
    starts, ends, rows = texts.words()
    hashes = texts.hashes(starts, ends)
    n = np.bincount(rows, minlength=len(column))
    found, at = windows(hashes, rows, words)
    ends = np.cumsum(np.maximum(n - words + 1, 0))
    sets = [distinct(found[b - k:b]) for b, k in zip(ends, np.maximum(n - words + 1, 0))]
    for size in range(1, words):
        short = n[rows] == size
        for value, i in zip(*windows(hashes[short], rows[short], size)):
            sets[rows[short][i]] = np.array([value])
    return sets


def count_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """How many documents have shingles in each of 2**19 slots; all documents count.

    The table has the same size for any corpus. It only sets the order of the shingles, so two
    that share a slot cost time and no links.
    """
    def add_up(batches):
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for part in chunks(batch, "text", CHUNK_BYTES):
                slots = np.concatenate(shingle_sets(part["text"], words)) >> np.uint64(64 - COUNT_BITS)
                total += np.bincount(slots.astype(np.int64), minlength=len(total))
        slots = np.flatnonzero(total)
        for at in range(0, len(slots), 1 << 16):
            some = slots[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])],
                                             names=["slot", "n"])

    found = map_batches(texts.select("text"), add_up, "slot int, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[np.asarray(found["slot"])] = np.asarray(found["n"])
    return counts


def index_keys(tokens: np.ndarray, frequent: np.ndarray, percent: int, spare: int) -> np.ndarray:
    """Keys of a set, of which a set with at least ``percent`` similarity shares one.

    ``tokens`` come in the common order, the ``frequent`` ones last. The other set lacks at most
    ``spare`` of them. Each rare token of the prefix, and each frequent one after the first of its
    class, takes away one way to avoid a common key; the prefix ends when over ``spare`` are
    gone. Classes follow the set's size, so that a small set can reach that number too and a
    large one has few pairs; sets near a limit are indexed for the sizes on both sides.
    """
    n = len(tokens)
    rare = n - int(frequent.sum())
    if rare > spare:
        return tokens[:spare + 1]
    keys = [tokens[:rare]]
    limit, classes = 24, 1
    while True:
        if n < limit:
            late = tokens[rare:]
            of = mix(late ^ _PAIR) % np.uint64(classes)
            first = np.zeros(len(late), bool)
            first[np.unique(of, return_index=True)[1]] = True
            gone = np.cumsum(~first)
            end = int(np.searchsorted(gone, spare + 1 - rare)) + 1
            order = np.argsort(of[:end], kind="stable")
            late, of = late[:end][order], of[:end][order]
            for apart in range(1, int(np.bincount(of.astype(np.int64)).max(initial=0))):
                same = of[apart:] == of[:-apart]
                keys.append(mix(late[:-apart][same] * _PAIR + late[apart:][same]
                                + np.uint64(limit)))
        if 100 * n < percent * limit:
            return np.concatenate(keys)
        classes = max(1, percent * percent * limit // 10_000 - 2)
        limit *= 4


def index_documents(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """For each document: number of shingles, identity of its set, index keys, and a summary.

    ``keys`` find similar sets that are no smaller, and with ``more_keys`` also smaller ones.
    ``parity`` has a bit for each of 512 classes of shingles: whether their number is odd. Sets
    differ in at least as many shingles as parities.
    """
    counts = count_shingles(texts, words)
    even = counts.mean()
    shared = texts.sparkSession.sparkContext.broadcast(
        (counts.astype(np.int64), even + 100 + 10 * np.sqrt(even)))

    def describe(batches):
        counts, many = shared.value
        for batch in batches:
            for part in chunks(batch, "text", CHUNK_BYTES):
                rows = []
                for tokens in shingle_sets(part["text"], words):
                    n = counts[(tokens >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
                    order = np.argsort(n, kind="stable")
                    frequent = n[order] > many
                    classes = (tokens & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64)
                    parity = np.packbits(np.bincount(classes, minlength=64 * PARITY_WORDS) & 1 == 1)
                    size = len(tokens)
                    few, many_keys = (index_keys(tokens[order], frequent, percent, spare) for spare in (
                        size * (100 - percent) // (100 + percent), size * (100 - percent) // 100))
                    rows.append((size, int(mix(tokens ^ _PAIR).sum(dtype=np.uint64)),
                                 int(size - frequent.sum()), parity.view("<i8"), few.view(np.int64),
                                 np.setdiff1d(many_keys, few).view(np.int64)))
                n, same, rare, parity, keys, more_keys = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(n, pa.int64()),
                     pa.array(np.array(same, np.uint64).view(np.int64)), pa.array(rare, pa.int32()),
                     *(pa.array(x, pa.list_(pa.int64())) for x in (parity, keys, more_keys))],
                    names=["id", "n", "content", "rare", "parity", "keys", "more_keys"])

    return stored(map_batches(texts, describe, "id long, n long, content long, rare int, "
                              "parity array<long>, keys array<long>, more_keys array<long>"),
                  "shingles")


def _whole_sets(texts: DataFrame, nodes: DataFrame, wanted: DataFrame,
                words: int) -> tuple[DataFrame, Callable[[], None]]:
    """The shingles of the documents whose ids are ``wanted``.

    A filter of fixed size on the ids keeps most other texts from being cut up and shuffled.
    """
    slot = F.col("id").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    bits = np.zeros(1 << FILTER_BITS, bool)
    for bucket, some in (wanted.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
                         .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect()):
        bits[(bucket - 1) * 32768:bucket * 32768] = np.unpackbits(
            np.frombuffer(some, np.uint8), bitorder="little")
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def sets(batches):
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            ids = np.asarray(batch["id"].fill_null(0))
            batch = batch.filter(pa.array(wanted[ids & ((1 << FILTER_BITS) - 1)]))
            for part in chunks(batch, "text", CHUNK_BYTES):
                found = shingle_sets(part["text"], words)
                same = [mix(t ^ _PAIR).sum(dtype=np.uint64) for t in found]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(np.array(same, np.uint64).view(np.int64)),
                     pa.array([t.view(np.int64) for t in found], pa.list_(pa.int64()))],
                    names=["id", "content", "tokens"])

    return stored_briefly(
        map_batches(texts, sets, "id long, content long, tokens array<long>")
        .join(wanted.join(nodes, "id").select("id", "content"), ["id", "content"])
        .dropDuplicates(["id"]).select("id", "tokens"), "tokens")


def _may_be_similar(percent: int, parities: list[tuple[str, str]]):
    """What sizes and parities of two similar sets must meet; only sets that aren't fail it.

    Kept beside the join of two documents under a key, it is part of the join's condition, so
    pairs that fail never leave the join.
    """
    apart = sum(F.bit_count(F.expr(one).bitwiseXOR(F.expr(other))) for one, other in parities)
    return ((100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n"))
            & (apart * (100 + percent) <= (F.col("n") + F.col("other_n")) * (100 - percent)))


def _compare(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int,
             percent: int) -> DataFrame | None:
    """The ``pairs`` (a, b) of documents that are similar, by their whole sets; None if none is likely.

    Only documents of pairs that sizes and parities leave have their texts cut up again.
    """
    marks = nodes.select("id", "n", "parity")
    likely, forget_likely = stored_briefly(
        pairs.join(marks.toDF("a", "n", "parity"), "a")
        .join(marks.toDF("b", "other_n", "other_parity"), "b")
        .where(_may_be_similar(percent, [(f"parity[{i}]", f"other_parity[{i}]")
                                         for i in range(PARITY_WORDS)]))
        .select("a", "b"), "likely")
    if likely.isEmpty():
        return None
    wanted = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    tokens, forget_tokens = _whole_sets(texts, nodes, wanted, words)
    common = F.size(F.array_intersect("x", "y"))
    links = stored(
        likely.join(tokens.toDF("b", "y"), "b").join(tokens.toDF("a", "x"), "a")
        .where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"),
        "links")
    forget_likely()
    forget_tokens()
    return links


def _join_groups(members: DataFrame, nodes: DataFrame, texts: DataFrame, words: int,
                 percent: int) -> DataFrame:
    """Compare documents under the same ``key`` until every link between groups is found.

    In a round, one document under each key is compared with those of other groups. The first
    is the one with the fewest rare shingles, which is nearest to the others, and then any. All
    pairs that are still in different groups are compared when a round finds few links, or when
    they are few enough for the number of documents under the keys.
    """
    spark = members.sparkSession
    links = spark.createDataFrame([], "a long, b long")
    groups = spark.createDataFrame([], "node long, component long")
    order, last, total, most = F.col("rare").cast("long"), False, members.count(), 0
    for turn in count(1):
        apart = members.withColumn("component", F.col("id"))
        if turn > 1:
            placed = (members.join(groups.withColumnRenamed("node", "id"), "id", "left")
                      .withColumn("component", F.coalesce("component", "id")))
            split = (placed.groupBy("key")
                     .agg(F.min("component").alias("low"), F.max("component").alias("high"))
                     .where("low < high").select("key"))
            apart = stored(placed.join(split, "key").select(*members.columns, "component"), "split")
            (pairs,) = apart.groupBy("key").count().agg(
                F.sum(F.col("count").cast("double") ** 2 / 2)).first()
            last = last or (pairs or 0) <= PAIRS_A_MEMBER * total
        marks = ("id", "component", "n", "short", "parity", "more_parity")
        one = apart.select("key", *(F.col(c).alias(f"other_{c}") for c in marks))
        if not last:
            one = apart.groupBy("key").agg(
                F.min(F.struct(order.alias("order"), *(F.col(c).alias(f"other_{c}") for c in marks)))
                .alias("one")).select("key", "one.*")
        pairs = (apart.join(one, "key").where("component != other_component")
                 .where("(short or n > other_n) and (other_short or other_n > n)")
                 .where(_may_be_similar(percent, [("parity", "other_parity"),
                                                  ("more_parity", "other_more_parity")]))
                 .where("id < other_id" if last else "id != other_id")
                 .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"))
                 .distinct())
        found = _compare(pairs, nodes, texts, words, percent)
        n_found = found.count() if found else 0
        most = max(most, n_found)
        if n_found:
            links = links.union(found)
            groups = components(links)
        if last:
            return groups
        last = n_found <= most // 10
        order = F.xxhash64("id", F.lit(turn))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Groups of documents that are linked by similar sets of word shingles.

    Two documents are linked when their sets have at least ``percent`` of 100 shingles of their
    union in common. Returns a row for each row of ``docs``: ``doc_id``, ``n_shingles`` (distinct
    ones) and ``component_id``, the smallest id that links reach, the document's own included. A
    document without words is linked with nothing. One without an id has no component. No link
    is left out, whatever the size of a group. Distinct sets are told apart by 64 bits, so among
    some billions of different documents two may count as equal.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marks = index_documents(texts, words, percent)
    # One document stands for all with the same set.
    nodes = stored(marks.where("n > 0 and id is not null").groupBy("content").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("rare").alias("rare"),
        F.first("parity").alias("parity")), "sets")

    worded = marks.where("n > 0 and id is not null")
    # Dealt out by key once, for the search of shared keys and for the join with them.
    keys = (worded.select(F.explode("keys").alias("key"), "content", F.lit(True).alias("short"))
            .union(worded.select(F.explode("more_keys"), "content", F.lit(False))).repartition("key"))
    met = (keys.groupBy("key").agg(F.min("content").alias("low"), F.max("content").alias("high"),
                                   F.max("short").alias("any"))
           .where("low < high and any").select("key"))
    # The parities of 128 wider classes go along with every key, all 512 wait for likely pairs.
    halves = [F.col("parity")[i].bitwiseXOR(F.col("parity")[i + 2]).bitwiseXOR(F.col("parity")[i + 4])
              .bitwiseXOR(F.col("parity")[i + 6]) for i in range(2)]
    members = stored(
        keys.join(met, "key").distinct().join(nodes, "content")
        .select("key", "id", "rare", "short", "n", halves[0].alias("parity"), halves[1].alias("more_parity")),
        "members")

    groups = _join_groups(members, nodes, texts, words, percent)

    first = nodes.select("content", F.col("id").alias("node")).join(groups, "node", "left").select(
        "content", F.coalesce("component", "node").alias("component"))
    return (marks.join(first, "content", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("id")).when(F.col("id").isNotNull(), F.col("component"))
                    .alias("component_id")))


def keep_first_of_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without those that ``groups`` puts after another document."""
    later = groups.where("component_id != doc_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(later, id_col, "left_anti").select(docs.columns)


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents that share at least 85 % of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), 4, 85)
