"""Packing of documents into training sequences of a fixed number of tokens.

Documents become pieces of token ids, and pieces are placed by the sum-of-squares rule: of all
open sequences that have room, take one from the gap size that leaves the smallest sum of
squared counts of open sequences per gap size. That keeps gaps of many sizes open, so later
pieces find one that they fill exactly.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm.tasks import map_batches
from pagetables.llm.token_ids import (binary_slices, chunks, read_tokenizer, with_end_ids,
                                      word_memo)

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` ids.

    Each document ends with ``end_id``; a null or empty text is that id alone. Returns a row per
    piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit). Repeated rows give repeated pieces; other
    columns are left out.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def cut(batches):
        memo = word_memo(tokenizer.value)
        for batch in batches:
            for part in chunks(batch, "text", 1_000_000):
                ids, sizes = with_end_ids(*memo.encode(part["text"]), end_id)
                n = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * capacity
                begins = np.repeat(np.cumsum(sizes) - sizes, n) + start
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()),
                     pa.array(start), pa.array(np.minimum(capacity, sizes[row] - start)),
                     binary_slices(ids, begins, len(ids))],
                    names=["doc_id", "piece", "start", "length", "ids"])
        memo.forget()  # the worker may go on with tasks of other kinds, which need the memory

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                   F.col(text_col).alias("text")), cut, PIECES)


class OpenSequences:
    """Sequences of one task that still have room, by the size of their gap."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.counts = np.zeros(capacity + 1, np.int64)
        self.by_gap: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece; a new sequence only when it fits in none."""
        gap = self.capacity
        if length < self.capacity:
            before = self.counts[length:self.capacity]
            # Moving one sequence from gap g to g - length changes the sum of squares by
            # 2 * (counts[g - length] - counts[g] + 1); a filled one is no longer counted.
            change = 2 * (self.counts[:self.capacity - length] - before + 1)
            change[0] = 1 - 2 * before[0]
            change[before == 0] = np.iinfo(np.int64).max
            best = int(np.argmin(change))
            if before[best]:
                gap = best + length
        if gap < self.capacity:
            self.counts[gap] -= 1
            sequence = self.by_gap[gap].pop()
        else:
            sequence = self.next_id
            self.next_id += 1
        if gap > length:
            self.counts[gap - length] += 1
            self.by_gap[gap - length].append(sequence)
        return sequence, self.capacity - gap


def pack_pieces(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """Place each row in a sequence: adds ``sequence_id`` and ``offset`` to its columns.

    Rows are spread over tasks by a hash of all their columns, and each task places its own from
    the longest to the shortest, with only the open sequences in memory. The order is total, so a
    task that runs again places its rows alike. A row without a positive length gets nulls; one
    longer than ``capacity`` has a sequence to itself. Columns named like the two new ones are
    replaced.
    """
    kept = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*kept.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches):
        open_ones = OpenSequences(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [open_ones.place(min(n, capacity)) if n and n > 0 else (None, None)
                      for n in batch[length_col].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())], names=schema.names)

    order = [F.desc(length_col), *(F.col(c) for c in kept.columns if c != length_col)]
    return map_batches(kept.repartition(*kept.columns).sortWithinPartitions(*order),
                       place, schema)


def pack_documents(spark: SparkSession, data_dir: str,
                   tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and list where each piece lies.

    ``tokenizer_path`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    ``ids_crc32`` is the CRC-32 of the piece's ids.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length",
                                     F.crc32("ids").alias("ids_crc32")))
