"""Search of documents for passages of a benchmark, also lightly edited ones.

Texts are compared without case and punctuation. A passage of m characters with at most k edits
keeps at least m + 1 - q * (k + 1) of the benchmark item's q-grams, on diagonals that lie at most
k apart. So common q-grams are counted in bands of diagonals that overlap by k, and only bands
that reach the number are aligned, within a window no wider than the band allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm.tasks import map_batches
from pagetables.llm.text_hashes import Texts, distinct
from pagetables.llm.token_ids import chunks

Q = 8
#: The search needs some 80 bytes of memory for each byte of text.
CHUNK_BYTES = 500_000
_PLAIN = np.full(256, 32, np.uint8)
for _low, _high, _to in ((48, 58, 48), (97, 123, 97), (65, 91, 97), (128, 256, 128)):
    _PLAIN[_low:_high] = np.arange(_to, _to + _high - _low)
#: What stands around the letters and digits of an item.
_MARKS = "".join(chr(c) for c in range(128) if _PLAIN[c] == 32)
FAR = 1 << 29
HIT = "doc_id long, item_id long, start long, end long, edits int"


def plain(column: pa.Array) -> tuple[Texts, np.ndarray]:
    """Lower-case letters and digits with one space for anything between.

    And which byte of its own text each of them was.
    """
    texts = Texts.of(column)
    data = _PLAIN[texts.data]
    kept = data != 32
    kept[1:] |= data[:-1] != 32
    kept[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    before = np.concatenate([[0], np.cumsum(kept)])
    begins = np.repeat(texts.offsets[:-1], np.diff(before[texts.offsets]))
    return Texts(data[kept], before[texts.offsets]), np.flatnonzero(kept) - begins


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Eight bytes from each place as one number, and the places where a text has that many."""
    data = texts.data
    if len(data) < Q:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    two = data[:-1] | data[1:].astype(np.uint16) << 8
    four = two[:-2] | two[2:].astype(np.uint32) << 16
    eight = four[:-4] | four[4:].astype(np.uint64) << np.uint64(32)
    sizes = np.maximum(np.diff(texts.offsets) - Q + 1, 0)
    ends = np.cumsum(sizes)
    at = np.repeat(texts.offsets[:-1] - (ends - sizes), sizes) + np.arange(ends[-1])
    return eight[at], at


def _edges(texts: Texts) -> np.ndarray:
    """Whether a passage may begin or end before each byte, and after the last.

    Not inside a character, nor between two letters or digits of ASCII. Other scripts may write
    without spaces.
    """
    edges = np.ones(len(texts.data) + 1, bool)
    in_word = (texts.data < 128) & (texts.data != 32)
    edges[1:-1] = ~(in_word[:-1] & in_word[1:])
    edges[:-1] &= (texts.data & 0xC0) != 0x80
    edges[texts.offsets] = True
    return edges


def _band(pattern: np.ndarray, window: np.ndarray, costs: np.ndarray, low: int) -> np.ndarray:
    """Fewest edits from ``pattern`` to what ends at each place of a band of diagonals.

    ``costs`` are those of beginning at the places from ``low`` on, which may be negative. The
    result is for the places from ``low + len(pattern)`` on.
    """
    before, width = max(0, -low), len(costs)
    padded = np.zeros(before + max(len(window), len(pattern) + low + width), np.uint8)
    padded[before:before + len(window)] = window
    steps = np.arange(width, dtype=np.int32)
    row = np.minimum.accumulate(costs.astype(np.int32) - steps) + steps
    for at, c in enumerate(pattern, before + low):
        new = row + (padded[at:at + width] != c)
        np.minimum(new[:-1], row[1:] + 1, out=new[:-1])
        row = np.minimum.accumulate(new - steps) + steps
    return row


def align(pattern: np.ndarray, window: np.ndarray, edges: np.ndarray, most: int,
          low: int, high: int) -> tuple[int, int, int] | None:
    """Fewest edits of ``pattern`` in ``window``, and start and end of that place.

    It begins and ends at ``edges`` and stays on the diagonals from ``low`` to ``high``. None if
    it takes over ``most`` edits.
    """
    size, text, exact = len(pattern), window.tobytes(), pattern.tobytes()
    start = text.find(exact)
    while start >= 0:
        if edges[start] and edges[start + size]:
            return 0, start, start + size
        start = text.find(exact, start + 1)
    if not most:
        return None

    def at_edges(first: int, n: int, edges: np.ndarray) -> np.ndarray:
        places = np.arange(first, first + n)
        inside = (places >= 0) & (places < len(edges))
        return inside & edges[np.where(inside, places, 0)]

    width = high - low + 1
    row = _band(pattern, window, np.where(at_edges(low, width, edges), 0, FAR), low)
    row[~at_edges(low + size, width, edges)] = FAR
    best = int(np.argmin(row))
    edits, end = int(row[best]), low + size + best
    if edits > most:
        return None
    begin = np.full(2 * edits + 1, FAR)
    begin[edits] = 0
    back = _band(pattern[::-1], window[:end][::-1], begin, -edits)
    back[~at_edges(size - edits, len(back), edges[:end + 1][::-1])] = FAR
    return edits, end - (size - edits + int(np.argmin(back))), end


class Passages:
    """A block of benchmark items and the places of their q-grams."""

    def __init__(self, ids: list[int], texts: list[str], percent: int):
        self.ids = np.array(ids, np.int64)
        self.texts = plain(pa.array([t.strip(_MARKS) for t in texts], pa.string()))[0]
        self.sizes = np.diff(self.texts.offsets)
        # Fewer edits where an item is so short that its q-grams could all be gone.
        self.edits = np.maximum(np.minimum(self.sizes * percent // 100, self.sizes // Q - 1), 0)
        self.least = self.sizes + 1 - Q * (self.edits + 1)
        grams, at = _grams(self.texts)
        order = np.argsort(grams, kind="stable")
        self.grams, at = grams[order], at[order]
        self.item = np.searchsorted(self.texts.offsets, at, "right") - 1
        self.place = at - self.texts.offsets[self.item]
        self.known = np.zeros(1 << 22, bool)
        self.known[self._slot(self.grams)] = True
        short = np.flatnonzero((self.sizes < Q) & (self.sizes > 0))
        self.short = {int(size): short[self.sizes[short] == size] for size in set(self.sizes[short])}

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)).astype(np.int64)

    def _find_short(self, texts: Texts, edges: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, start and end of each item of fewer than 8 bytes that stands there exactly."""
        padded = np.append(texts.data, np.zeros(Q, np.uint8))
        begins = np.flatnonzero(edges[:-1])
        for size, items in self.short.items():
            def number(data: np.ndarray, at: np.ndarray, size: int = size) -> np.ndarray:
                return sum(data[at + k].astype(np.uint64) << np.uint64(8 * k) for k in range(size))

            wanted = number(self.texts.data, self.texts.offsets[items])
            order = np.argsort(wanted, kind="stable")
            wanted, items = wanted[order], items[order]
            at = begins[edges[np.minimum(begins + size, len(texts.data))]]
            values = number(padded, at)
            low = np.searchsorted(wanted, values, "left")
            high = np.searchsorted(wanted, values, "right")
            for hit in np.flatnonzero(high > low).tolist():
                start = int(at[hit])
                row = int(np.searchsorted(texts.offsets, start, "right")) - 1
                if start + size <= texts.offsets[row + 1]:
                    for i in items[low[hit]:high[hit]].tolist():
                        yield row, i, start, start + size

    def find(self, column: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """Text, item, first and last byte + 1 and edits of each passage in the texts."""
        texts, origin = plain(column)
        grams, at = _grams(texts)
        maybe = self.known[self._slot(grams)]
        grams, at = grams[maybe], at[maybe]
        low = np.searchsorted(self.grams, grams, "left")
        n = np.searchsorted(self.grams, grams, "right") - low
        ends = np.cumsum(n)
        hit = np.repeat(low - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)
        item, at = self.item[hit], np.repeat(at, n)
        row = np.searchsorted(texts.offsets, at, "right") - 1
        # Bands are twice as wide as their distance, so k + 1 neighbouring diagonals share one.
        longest, step = int(self.sizes.max(initial=0)), self.edits[item] + 1
        diagonal = at - texts.offsets[row] - self.place[hit] + longest
        bands = int(np.diff(texts.offsets).max(initial=0)) + longest + 2
        band = np.concatenate([diagonal // step, diagonal // step - 1]) + 1
        keys = (np.tile(row, 2) * bands + band) * len(self.ids) + np.tile(item, 2)
        # A place of the item counts once, however often a repetitive text has its q-gram.
        places = longest + 1
        keys, counts = np.unique(distinct(keys * places + np.tile(self.place[hit], 2)) // places,
                                 return_counts=True)
        keys, item = np.divmod(keys, max(1, len(self.ids)))
        row, band = np.divmod(keys, bands)
        likely = np.flatnonzero(counts >= self.least[item])
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        if self.short or len(likely):
            edges = _edges(texts)
        if self.short:
            for r, i, start, end in self._find_short(texts, edges):
                found.setdefault((r, i), []).append((start, end, 0))
        for r, b, i in zip(row[likely].tolist(), band[likely].tolist(), item[likely].tolist()):
            k, m = int(self.edits[i]), int(self.sizes[i])
            pattern = self.texts.data[self.texts.offsets[i]:self.texts.offsets[i + 1]]
            low, high = texts.offsets[r:r + 2].tolist()
            first = low + (b - 1) * (k + 1) - longest
            begin, stop = max(low, first - k), min(high, first + 3 * k + m + 2)
            known = found.setdefault((r, i), [])
            if stop - begin < m - k or any(begin <= x and y <= stop for x, y, _ in known):
                continue
            if place := align(pattern, texts.data[begin:stop], edges[begin:stop + 1], k,
                              first - k - begin, first + 3 * k + 1 - begin):
                edits, start, end = place
                if not any(x < begin + end and begin + start < y for x, y, _ in known):
                    known.append((begin + start, begin + end, edits))
        return [(row, i, int(origin[start]), int(origin[end - 1]) + 1, edits)
                for (row, i), places in found.items() for start, end, edits in places]


def blocks(benchmark: DataFrame, percent: int, id_col: str, text_col: str,
           least_letters: int, characters: int = 2_000_000) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size, so that one at a time can go to all tasks.

    Null texts and those with fewer than ``least_letters`` letters or digits are left out.
    """
    ids, texts, size = [], [], 0
    items = (benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
             .where(F.length(F.regexp_replace("text", r"[^\p{L}\p{N}]", "")) >= least_letters))
    for item in items.toLocalIterator():
        if size and size + len(item.text) > characters:
            yield Passages(ids, texts, percent)
            ids, texts, size = [], [], 0
        ids.append(item.id)
        texts.append(item.text)
        size += len(item.text)
    if ids:
        yield Passages(ids, texts, percent)


def find_passages(docs: DataFrame, benchmark: DataFrame, percent: int = 10,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """Every place in ``docs`` that is a benchmark item but for edits of ``percent`` of its length.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (code points, end excluded) and
    ``edits``. Documents without a passage, null texts among them, have no row; a passage that
    occurs twice has two. Passages begin and end with whole words; what an edit adds to a word is
    an edit as well. Items of fewer than 8 bytes must occur exactly, and those without a letter or
    digit are never found. Items that are equal are all reported. Each block of the benchmark is
    held against all documents.
    """
    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = docs.sparkSession.createDataFrame([], HIT)
    for passages in blocks(benchmark, percent, item_col, item_text_col, 1):
        found = found.union(map_batches(columns, _finder(docs.sparkSession, passages), HIT))
    return found


def _finder(spark: SparkSession, passages: Passages):
    shared = spark.sparkContext.broadcast(passages)

    def find(batches):
        for batch in batches:
            for part in chunks(batch, "text", CHUNK_BYTES):
                rows = []
                for row, item, start, end, edits in shared.value.find(part["text"]):
                    text = part["text"][row].as_py().encode()
                    start, size = len(text[:start].decode()), len(text[start:end].decode())
                    rows.append((part["doc_id"][row].as_py(), int(shared.value.ids[item]), start,
                                 start + size, edits))
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "item_id", "start", "end", "edits"), r)) for r in rows],
                    pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()),
                               ("end", pa.int64()), ("edits", pa.int32())]))
    return find


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 10,
                      text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", least_letters: int = 8) -> DataFrame:
    """The rows of ``docs`` without a passage of the benchmark, with all their columns.

    Items of fewer than ``least_letters`` letters or digits, such as the answer "Paris", stand in
    clean documents as well and condemn none.
    """
    for passages in blocks(benchmark, percent, item_col, item_text_col, least_letters):
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def clean(batches, shared=shared):
            for batch in batches:
                for part in chunks(batch, text_col, CHUNK_BYTES):
                    kept = np.ones(part.num_rows, bool)
                    kept[[row for row, *_ in shared.value.find(part[text_col])]] = False
                    yield part.filter(pa.array(kept))

        docs = map_batches(docs, clean, docs.schema)
    return docs


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the benchmark in all documents."""
    return find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/benchmark.parquet"))
