"""How far the sources of each language differ in their use of words.

Word counts come from one pass over the texts. A task counts the words of a block of documents in
memory. When the block is full, its counts leave the task as a run in the order of the words, and a
new block begins. Runs are dealt out by a hash of the word, and the runs of each share are merged
as Spark sorts them and summed up as they stream by.

Two sources are compared over all words of their language, though each has only some of them. So
the sum for a pair starts with what it would be if both had none, and only words that one or both
have correct it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagetables.llm.components import stored
from pagetables.llm.tasks import map_batches
from pagetables.llm.token_ids import chunks

#: A-Z become a-z; other ASCII characters part words.
_WORD_BYTES = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                    for b in range(256))
TEXT_PIECE = 1_000_000
PAIRS_AT_ONCE = 500_000
#: Shares are whole numbers of this many parts.
UNIT = 1_000_000_000
RUN = "lang string, term string, source string, n long, docs long"


def words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in pieces of bounded size."""
    at = 0
    while at < len(text):
        end = at + TEXT_PIECE
        while end < len(text) and _WORD_BYTES[text[end]] != 32:
            end += 1
        yield text[at:end].translate(_WORD_BYTES).split()
        at = end


class Block:
    """Counts of the words in each language and source: all of them, and documents with them."""

    def __init__(self):
        self.counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(
            lambda: (Counter(), Counter()))

    def add(self, lang: str, source: str, text: bytes) -> None:
        n, docs = self.counts[lang, source]
        seen: set[bytes] = set()
        for piece in words(text):
            n.update(piece)
            seen.update(piece)
        docs.update(seen)

    def __len__(self) -> int:
        return sum(len(n) for n, _ in self.counts.values())

    def run(self) -> pa.RecordBatch:
        """The counts in the order of language, word and source.

        Each source also has an empty word, so that one without words is known too.
        """
        rows = sorted((lang, term, source, n, docs[term])
                      for (lang, source), (counts, docs) in self.counts.items()
                      for term, n in [(b"", 0), *counts.items()])
        lang, term, source, n, docs = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang), pa.array(term, pa.binary()).cast(pa.string()), pa.array(source),
             pa.array(n, pa.int64()), pa.array(docs, pa.int64())],
            names=["lang", "term", "source", "n", "docs"])


def _index_blocks(most: int):
    """Count batches of documents in blocks that end when they hold ``most`` counts."""
    def index(batches):
        block = Block()
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = part["text"].cast(pa.binary()).to_pylist()
                for row in zip(part["lang"].to_pylist(), part["source"].to_pylist(), texts):
                    block.add(*row)
                if len(block) >= most:
                    yield block.run()
                    block = Block()
        if block.counts:
            yield block.run()
    return index


def _starts(table: pa.Table, *columns: str) -> np.ndarray:
    """Where rows begin that differ from the one before in one of the ``columns``."""
    new = np.ones(table.num_rows, bool)
    if table.num_rows:
        new[1:] = np.any([pc.not_equal(table[c][1:], table[c][:-1]) for c in columns], axis=0)
    return np.flatnonzero(new)


def _merged(table: pa.Table) -> pa.Table:
    """Sums over rows of the same language, word and source, which follow each other."""
    at = _starts(table, "lang", "term", "source")
    out = table.take(pa.array(at))
    for k, name in ((3, "n"), (4, "docs")):
        out = out.set_column(k, name, pa.array(np.add.reduceat(np.asarray(table[name]), at)))
    return out


def _frequencies(least: int):
    """Turn rows in the order of a run into one row for each word of ``least`` documents."""
    def finish(table: pa.Table) -> pa.RecordBatch:
        at = _starts(table, "lang", "term")
        docs = np.add.reduceat(np.asarray(table["docs"]), at)
        first = table.take(pa.array(at))
        ends = pa.array([*at, table.num_rows], pa.int32())
        lists = [pa.ListArray.from_arrays(ends, table[c].combine_chunks()) for c in ("source", "n")]
        kept = pc.or_(pa.array(docs >= least), pc.equal(first["term"], "").combine_chunks())
        return pa.RecordBatch.from_arrays(
            [first["lang"].combine_chunks(), first["term"].combine_chunks(), *lists],
            names=["lang", "term", "sources", "counts"]).filter(kept)

    def merge(batches):
        rest = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                table = _merged(table if rest is None else pa.concat_tables([rest, table]))
                last = int(_starts(table, "lang", "term")[-1])  # more of it may follow
                if last:
                    yield finish(table[:last])
                rest = table[last:]
        if rest is not None:
            yield finish(rest)
    return merge


def word_frequencies(docs: DataFrame, least: int = 3, block: int = 300_000, text_col: str = "text",
                     lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """How often each source has each word that ``least`` documents of its language have.

    Returns ``lang``, ``term``, ``sources`` (in order) and ``counts`` beside them. The row of a
    language with the empty word lists all of its sources. A task keeps about ``block`` counts in
    memory, besides the words of one document.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    order = ["lang", "term", "source"]
    runs = map_batches(texts, _index_blocks(block), RUN).repartition("lang", "term").sortWithinPartitions(*order)
    return stored(map_batches(runs, _frequencies(least), "lang string, term string, "
                              "sources array<string>, counts array<long>"), "word_frequencies")


def share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(UNIT * count / total), in steps that stay within 64 bits."""
    out = np.zeros_like(count)
    for _ in range(3):
        digits, count = np.divmod(count * 1000, total)
        out = out * 1000 + digits
    return out + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class Sources:
    """The sources of one language, their numbers of words and the number of different words."""

    def __init__(self, names: list[str], totals: list[int], terms: int):
        order = np.argsort(np.array(names, object), kind="stable")
        self.names = pa.array([names[i] for i in order], pa.string())
        self.terms = terms
        self.all_words = sum(totals) + terms
        self.sizes = np.array(totals, np.int64)[order] + terms
        #: The share of a word that a source doesn't have.
        self.absent = share(np.ones_like(self.sizes), np.maximum(self.sizes, 1))

    def index(self, names: pa.Array) -> np.ndarray:
        return np.asarray(pc.index_in(names, self.names), np.int64)


def language_sources(frequencies: DataFrame) -> dict[str, Sources]:
    """One row for each source comes to the driver, far less than the table of their pairs."""
    terms = dict(frequencies.where("term != ''").groupBy("lang").count().collect())
    found = (frequencies.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x"))
             .groupBy("lang", "x.sources").agg(F.sum("x.counts").alias("n")).collect())
    by_lang = defaultdict(list)
    for lang, source, n in found:
        by_lang[lang].append((source, n))
    return {lang: Sources(*map(list, zip(*rows)), terms.get(lang, 0)) for lang, rows in by_lang.items()}


def _by_language(batch: pa.RecordBatch, known: dict[str, Sources]):
    """For each language: its sources, words, and of each count its word, source and number."""
    for lang in pc.unique(batch["lang"]).to_pylist():
        own = batch.filter(pc.equal(batch["lang"], lang))
        of = np.repeat(np.arange(own.num_rows), np.asarray(pc.list_value_length(own["sources"])))
        yield (lang, known[lang], own["term"], of, known[lang].index(own["sources"].flatten()),
               np.asarray(own["counts"].flatten()))


def _summed(a: np.ndarray, b: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    keys = a * n + b
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(at):
        return keys, keys, value
    return *np.divmod(keys[at], n), np.add.reduceat(value[order], at)


def _corrections(s: Sources, words: pa.Array, of: np.ndarray, a: np.ndarray, n: np.ndarray):
    """Parts of the sums for pairs of sources: first source, second, part."""
    every, zero = np.arange(len(s.names)), s.absent
    if "" in (marks := words.to_pylist()):
        rows = max(1, PAIRS_AT_ONCE // len(every))
        for at in range(0, len(every), rows):
            x, y = (v.ravel() for v in np.meshgrid(every[at:at + rows], every, indexing="ij"))
            yield x, y, s.terms * excess(zero[x], zero[y])
        own = of != marks.index("")
        of, a, n = of[own], a[own], n[own]
    if not len(of):
        return
    # Against a source without the word, only the source and its count matter.
    (x, count), times = np.unique(np.stack([a, n]), axis=1, return_counts=True)
    p = share(count + 1, s.sizes[x])
    rows = max(1, PAIRS_AT_ONCE // len(every))
    for at in range(0, len(x), rows):
        i, y = (v.ravel() for v in np.meshgrid(np.arange(at, min(at + rows, len(x))), every, indexing="ij"))
        yield x[i], y, times[i] * (excess(p[i], zero[y]) - excess(zero[x[i]], zero[y]))
        yield y, x[i], times[i] * (excess(zero[y], p[i]) - excess(zero[y], zero[x[i]]))
    # Where both have it, that was one correction too many.
    p = share(n + 1, s.sizes[a])
    sizes = np.bincount(of)[of]
    first = np.searchsorted(of, of)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(of):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        i = np.repeat(np.arange(at, to), sizes[at:to])
        j = first[i] + np.arange(len(i)) - np.repeat(ends[at:to] - sizes[at:to] - ends[at] + sizes[at],
                                                     sizes[at:to])
        x, y, p_x, p_y = a[i], a[j], p[i], p[j]
        yield x, y, (excess(p_x, p_y) - excess(p_x, zero[y]) - excess(zero[x], p_y)
                     + excess(zero[x], zero[y]))
        at = to


def compare_sources(frequencies: DataFrame, known: dict[str, Sources]) -> DataFrame:
    """``lang``, ``source``, ``item`` (each other source) and how far the first departs from it."""
    shared = frequencies.sparkSession.sparkContext.broadcast(known)

    def correct(batches):
        for batch in batches:
            for lang, s, words, of, a, n in _by_language(batch, shared.value):
                for x, y, value in _corrections(s, words, of, a, n):
                    x, y, value = _summed(x, y, value, len(s.names))
                    apart = x != y
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * int(apart.sum()), pa.string()), s.names.take(pa.array(x[apart])),
                         s.names.take(pa.array(y[apart])), pa.array(value[apart])],
                        names=["lang", "source", "item", "value"])

    return (map_batches(frequencies, correct, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def favoured_words(frequencies: DataFrame, known: dict[str, Sources]) -> DataFrame:
    """``lang``, ``source``, ``item`` (each word it uses more than its language) and by how much."""
    shared = frequencies.sparkSession.sparkContext.broadcast(known)

    def favoured(batches):
        for batch in batches:
            batch = batch.filter(pc.not_equal(batch["term"], ""))
            for lang, s, words, of, a, n in _by_language(batch, shared.value):
                total = np.zeros(len(words), np.int64)
                np.add.at(total, of, n)
                p, q = share(n + 1, s.sizes[a]), share(total + 1, s.all_words)[of]
                more = (n > 0) & (p > q)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * int(more.sum()), pa.string()), s.names.take(pa.array(a[more])),
                     words.take(pa.array(of[more])), pa.array(excess(p, q)[more])],
                    names=["lang", "source", "item", "value"])

    return map_batches(frequencies, favoured, "lang string, source string, item string, value long")


def audit_sources(docs: DataFrame, most_terms: int = 200, **options) -> DataFrame:
    """What sets each source apart from the others of its language, and in which words it shows.

    Words are runs of letters and characters beyond ASCII, with A-Z as a-z. Those in at least
    three documents of a language count. A word's share in a source is the number of its uses plus
    one, of all uses plus one for each word, in billionths. Two shares p and q differ by
    (p - q) ** 2 / q, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` within source and part.
    Part ``pair`` has every other source of the language and the sum of differences over all
    words. Part ``term`` has the ``most_terms`` words that the source uses most beyond the language
    as a whole. Null languages, sources and texts are empty ones. A source without words
    has pairs, and a language with one source only words. Repeated rows count each time.
    ``options`` are those of ``word_frequencies``.
    """
    frequencies = word_frequencies(docs, **options)
    known = language_sources(frequencies)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs, terms = (found.withColumn("rank", F.row_number().over(order)) for found in (
        compare_sources(frequencies, known), favoured_words(frequencies, known)))
    return (pairs.withColumn("part", F.lit("pair"))
            .unionByName(terms.where(F.col("rank") <= most_terms).withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of all documents."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
