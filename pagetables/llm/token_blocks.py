"""Token ids of a corpus in bit-packed files that can be read from any block.

The format is patched frame-of-reference. Ids are stored in blocks of 1024. A block keeps its
smallest id apart and packs the differences to it at the width that a set share of them needs;
larger differences go whole into the block's list of exceptions. Blocks lie one after another in
segments of whole documents, each with an index of its blocks' starts. Segments are rows of
Parquet files, so Spark's committer keeps a write whole when tasks are lost or run twice.
"""

from __future__ import annotations

import os
import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetables.llm.tasks import map_batches
from pagetables.llm.token_ids import chunks, read_tokenizer, with_end_ids, word_memo
from pagetables.session import scratch_path

BLOCK_IDS = 1024
SEGMENT_IDS = 65_536
#: A block begins with its smallest id, its number of exceptions and the width in bits; then
#: come the exceptions' places (16 bits each) and differences (32 bits each), and the packed words.
HEADER = struct.Struct("<IHB")
#: file_no numbers the files in the order of their documents; first_id is the number of ids in
#: the file before the segment; block_starts are byte positions in blocks.
SEGMENTS = ("file_no int, first_id long, n_ids long, blocks binary, block_starts array<int>, "
            "doc_ids array<long>, doc_sizes array<long>")


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 values of ``width`` bits as rows of ``width`` 64-bit words."""
    words = np.zeros((len(values), width), np.uint64)
    for i in range(64 if width else 0):
        word, bit = divmod(i * width, 64)
        words[:, word] |= values[:, i] << np.uint64(bit)
        if bit + width > 64:
            words[:, word + 1] |= values[:, i] >> np.uint64(64 - bit)
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    values = np.zeros((len(words), 64), np.uint64)
    mask = np.uint64((1 << width) - 1)
    for i in range(64 if width else 0):
        word, bit = divmod(i * width, 64)
        values[:, i] = words[:, word] >> np.uint64(bit)
        if bit + width > 64:
            values[:, i] |= words[:, word + 1] << np.uint64(64 - bit)
        values[:, i] &= mask
    return values


def pack_ids(ids: np.ndarray, share: float = 0.9) -> tuple[bytes, list[int]]:
    """The blocks of ``ids`` one after another, and where each starts.

    ``share`` of a block's differences set its width. The last block is filled up with its last
    id, so a reader has to know the number of ids.
    """
    if not len(ids):
        return b"", []
    rows = np.pad(ids.astype(np.uint64), (0, -len(ids) % BLOCK_IDS), "edge").reshape(-1, BLOCK_IDS)
    base = rows.min(axis=1)
    over = rows - base[:, None]
    at = int(share * (BLOCK_IDS - 1))
    widths = np.ceil(np.log2(np.partition(over, at, axis=1)[:, at] + 1.0)).astype(int)
    out: list[bytes] = [b""] * len(rows)
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        low = over[chosen] & np.uint64((1 << width) - 1)
        packed = _pack(low.reshape(-1, 64), width).reshape(len(chosen), -1)
        for k, words in zip(chosen.tolist(), packed):
            places = np.flatnonzero(over[k] >> np.uint64(width))
            out[k] = b"".join((HEADER.pack(int(base[k]), len(places), width),
                               places.astype("<u2").tobytes(),
                               over[k][places].astype("<u4").tobytes(), words.tobytes()))
    starts = np.cumsum([0, *map(len, out[:-1])])
    return b"".join(out), starts.tolist()


def unpack_ids(blocks: bytes, starts: list[int], n_ids: int) -> np.ndarray:
    """The ids of the blocks at ``starts``; any run of a segment's blocks can be given."""
    rows = np.empty((len(starts), BLOCK_IDS), np.uint64)
    words: dict[int, list] = {}
    patches = []
    for k, at in enumerate(starts):
        base, n, width = HEADER.unpack_from(blocks, at)
        at += HEADER.size
        patches.append((base, np.frombuffer(blocks, "<u2", n, at),
                        np.frombuffer(blocks, "<u4", n, at + 2 * n)))
        words.setdefault(width, []).append(
            (k, np.frombuffer(blocks, "<u8", BLOCK_IDS // 64 * width, at + 6 * n)))
    for width, found in words.items():
        packed = np.stack([w for _, w in found]).reshape(len(found) * BLOCK_IDS // 64, width)
        rows[[k for k, _ in found]] = _unpack(packed, width).reshape(-1, BLOCK_IDS)
    for row, (base, places, whole) in zip(rows, patches):
        row[places] = whole
        row += np.uint64(base)
    return rows.ravel()[:n_ids].astype("<u4")


def write_token_blocks(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2,
                       id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document and write the ids to the new folder ``path`` by ascending id.

    ``end_id`` follows each document; a null or empty text is that id alone. Documents are dealt
    to files by ranges of ``id_col`` (null first), and a task holds one chunk of texts at a time.
    Rows with the same id follow each other in the order of their texts. Other columns are left
    out.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def segments(batches):
        memo, file_no, first = word_memo(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in chunks(batch, "text"):
                ids, sizes = with_end_ids(*memo.encode(part["text"]), end_id)
                ends, names, rows, at = np.cumsum(sizes), part["doc_id"].to_pylist(), [], 0
                while at < len(sizes):
                    begin = int(ends[at - 1]) if at else 0
                    to = max(at + 1, int(np.searchsorted(ends, begin + SEGMENT_IDS, "right")))
                    own = ids[begin:ends[to - 1]]
                    rows.append({"file_no": file_no, "first_id": first, "n_ids": len(own),
                                 **dict(zip(("blocks", "block_starts"), pack_ids(own))),
                                 "doc_ids": names[at:to], "doc_sizes": sizes[at:to].tolist()})
                    first, at = first + len(own), to
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    in_order = (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                            F.col(text_col).alias("text"))
                .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    map_batches(in_order, segments, SEGMENTS).write.option("compression", "none").parquet(path)


_ARROW = pa.schema([("file_no", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                    ("blocks", pa.binary()), ("block_starts", pa.list_(pa.int32())),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64()))])


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids from files of ``write_token_blocks``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit).
    """
    stored = spark.read.schema(SEGMENTS).parquet(path)

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["blocks"], row["block_starts"], row["n_ids"])
                ends = np.cumsum(row["doc_sizes"])
                starts = ends - row["doc_sizes"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file_no"]] * len(ends), pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first_id"]),
                     pa.array(row["doc_sizes"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["file_no", "doc_id", "start", "n_tokens", "ids"])

    # One row a file: its ids before the file.
    before = (stored.groupBy("file_no").agg(F.sum("n_ids").alias("size"))
              .withColumn("before", F.sum("size").over(Window.orderBy("file_no")) - F.col("size")))
    found = map_batches(
        stored, documents, "file_no int, doc_id long, start long, n_tokens long, ids binary")
    return (found.join(F.broadcast(before), "file_no")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))


def store_token_ids(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None,
                    path: str | None = None) -> DataFrame:
    """Store the ids of all documents, read them back, and list each document's place.

    ``tokenizer_path`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names and
    ``path`` to a new folder beside the session's checkpoints. ``ids_crc32`` is the CRC-32 of
    the ids as they were read.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = path or scratch_path(spark, "token-blocks")
    write_token_blocks(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_path)
    return read_token_blocks(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
