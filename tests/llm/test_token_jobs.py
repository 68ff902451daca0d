"""Packing and stored token ids against direct use of the tokenizer."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pagetables.llm import packing, token_blocks
from pagetables.llm.token_ids import WordMemo, read_tokenizer
from tokenizers import Tokenizer

# Odd white space, apostrophes, special-token text and other scripts, made up for the test.
ODD = ["", "a", " a", "a ", "  a", "a  ", "a   b", "a \n b", "\n\nx", "don't ('tis)", "x\n\n\ny  z",
       "a\t \tb", "中 文", "<|endoftext|> b", "é ́a", "İstanbul ΣΑΣ", "  ", "\n", "10 0 x0"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def direct_ids(name, texts, end):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [np.array([*e.ids, end], "<u4")
            for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_tokenizers_ids(name):
    r = random.Random(5)
    texts = ODD + ["".join(r.choices("ab'. ,\n\té1!0中", k=r.randint(0, 30))) for _ in range(3000)]
    memo = WordMemo(read_tokenizer(tokenizer_path(name)), limit=500)
    for _ in range(2):  # the second time with known words
        ids, sizes = memo.encode(pa.array(texts))
        ends = np.cumsum(sizes)
        for text, want, end, size in zip(texts, direct_ids(name, texts, 0), ends, sizes):
            assert ids[end - size:end].tolist() == want[:-1].tolist(), repr(text)


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(1)
    texts = [*ODD, None, "word " * 5000, *(" ".join(r.choices(["red", "green", "blue!"], k=r.randint(1, 900)))
                                           for _ in range(150))]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, length int")


def test_packing_places_every_piece_once(docs):
    rows, df = docs
    want = direct_ids("word_bpe_49k.json", [t for _, t, _ in rows], 0)
    pieces = packing.pack_pieces(packing.token_pieces(df, tokenizer_path("word_bpe_49k.json"), 512), 512)
    seen, sequences = 0, {}
    for p in pieces.collect():
        ids = want[p.doc_id][p.start:p.start + p.length]
        assert bytes(p.ids) == ids.tobytes() and p.start == 512 * p.piece
        seen += p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert seen == sum(map(len, want))
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == np.cumsum([0, *(n for _, n in sorted(places))])[:-1].tolist()
        assert sum(n for _, n in places) <= 512
    assert len(sequences) <= 1.05 * seen / 512 + 4


def test_blocks_round_trip(docs, scratch_dir):
    rows, df = docs
    want = direct_ids("byte_bpe_50k.json", [t for _, t, _ in rows], 2)
    token_blocks.write_token_blocks(df, f"{scratch_dir}/ids", tokenizer_path("byte_bpe_50k.json"))
    start = 0
    for row, ids in zip(token_blocks.read_token_blocks(df.sparkSession, f"{scratch_dir}/ids")
                        .orderBy("doc_id").collect(), want, strict=True):
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("ids", [[7], [5] * 3000, [0, 2 ** 32 - 1], list(range(5000)), []])
def test_any_ids_can_be_packed(ids):
    blocks, starts = token_blocks.pack_ids(np.array(ids, np.uint32))
    assert token_blocks.unpack_ids(blocks, starts, len(ids)).tolist() == ids


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    path = tokenizer_path("word_bpe_49k.json")
    assert packing.pack_pieces(packing.token_pieces(empty, path)).count() == 0
