"""Packed token-id files: exact round trips and positions."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from keel.llm.text_encoder import TextEncoder, tokenizer_file
from keel.llm.token_files import read_token_files, write_token_files
from keel.llm.word_packing import BLOCK, pack, unpack


@pytest.mark.parametrize("top", [1, 2, 3, 100, 40_000, 2**20, 2**33, 2**60, 2**64])
@pytest.mark.parametrize("n", [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 1000])
def test_packed_ids_come_back(top, n):
    rng = random.Random(n)
    ids = np.array([rng.randrange(top) >> rng.choice([0, 0, 8, 40]) for _ in range(n)], np.uint64)
    assert (unpack(pack(ids)) == ids).all()
    for first, last in ((0, 5), (n // 2, n // 2 + 3), (BLOCK - 1, BLOCK + 1), (n, n + 9)):
        assert (unpack(pack(ids), first, last) == ids[first:last]).all()


def test_small_ids_share_words():
    assert len(pack(np.ones(BLOCK * 10, np.uint64))) < BLOCK * 10 / 4
    assert len(pack(np.full(BLOCK * 10, 30_000, np.uint64))) < BLOCK * 10 * 2.2


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_pieces_give_the_library_ids(name):
    # Made-up texts with odd blanks, marks and scripts.
    texts = ["", " ", "It's  ONE\n\n two", "don't''s 12 3²", "a  <|endoftext|> b", "Größe, ça — “ok”… €5", "\x1c a\x85b\xa0c",
             "ΣΑΣ İ 漢字 🙂", "é a\tb \r\n", "x" * 3000, "<|startoftext|>"]
    plain, mine = Tokenizer.from_file(tokenizer_file(name)), TextEncoder(tokenizer_file(name), most_pieces=3)
    for text in texts * 2:
        assert np.frombuffer(mine.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert mine.encode(None) == b""


def test_files_hold_all_documents_in_order(spark, tmp_path):
    rows = [(i * 7 % 50, f"text number {i} " * (i % 9), "x") for i in range(50)]
    rows += [(3, "again", "x"), (3, "again", "x"), (None, "no id", "x"), (60, None, None), (61, "", "x"), (62, "long " * 40_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    path = str(tmp_path / "files")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), 1, segment_ids=64)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    want = sorted((-1 if i is None else i, zlib.crc32(np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4"))) for i, t, _ in rows)
    assert [-1 if r["doc_id"] is None else r["doc_id"] for r in got] == [i for i, _ in want]
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["ids_crc32"]) for r in got) == want
    starts = np.cumsum([0] + [r["n_tokens"] for r in got])[:-1]
    assert [r["start"] for r in got] == starts.tolist()


def test_no_documents_give_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "none"), tokenizer_file("word_bpe_49k.json"), 1)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert os.listdir(tmp_path / "none")
