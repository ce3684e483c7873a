"""Token files give back the ids that the tokenizer finds in whole texts, and codes are as short as they can be."""

import os
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rivulet.llm import huffman, token_files


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def whole_text_ids(tokenizer, texts):
    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    return [found.ids for found in plain.encode_batch(texts, add_special_tokens=False)]


ODD_TEXTS = [
    "It's  two   spaces \n\n and a\tline ", " lead", "", "naïve  été  x \u0085 y", "你好 世界 🙂 🙂🙂", "<|endoftext|> is text",
    "a" * 3000, " ' s 's 'll ... !! 12 345", "\r\n \r\n x", "x\u001c y ​ z", " ﻿ a", "word " * 5000,
]


def test_pieces_have_the_ids_of_the_whole_text(tokenizer):
    encode = token_files.TextEncoder(tokenizer)
    assert encode.by_piece
    for _ in range(2):  # the second time from memory
        got = [np.frombuffer(ids, np.uint32).tolist() for ids in encode(ODD_TEXTS)]
        assert got == whole_text_ids(tokenizer, ODD_TEXTS)


def test_words_are_encoded_once_with_and_without_punctuation(tokenizer):
    encode = token_files.TextEncoder(tokenizer)
    texts = ["so words, words. (words) words!?", "and  words; été, été"]
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in encode(texts)] == whole_text_ids(tokenizer, texts)
    assert set(encode.known) == {"words", "(words)", "été"}


def test_round_trip(spark, tmp_path, tokenizer):
    texts = [*ODD_TEXTS, None]
    rows = [(7 * i % 13, text, "x") for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    token_files.write_tokens(df, str(tmp_path / "files"), tokenizer)
    got = token_files.read_tokens(spark, str(tmp_path / "files")).orderBy("start").collect()
    expected = {i: [*ids, 0] for (i, _, _), ids in zip(rows, whole_text_ids(tokenizer, [t or "" for t in texts]), strict=True)}
    assert [r.doc_id for r in got] == sorted(expected)
    start = 0
    for row in got:
        ids = expected[row.doc_id]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_repeated_and_missing_ids_are_kept(spark, tmp_path, tokenizer):
    df = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "c"), (None, None), (1, "")], "doc_id long, text string")
    token_files.write_tokens(df, str(tmp_path / "files"), tokenizer)
    got = token_files.read_tokens(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, 1, 3, 3]
    assert sum(r.n_tokens for r in got) == got[-1].start + got[-1].n_tokens == 5 + 1 + 2 + 2


def test_empty_table(spark, tmp_path, tokenizer):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "files"), tokenizer)
    assert token_files.read_tokens(spark, str(tmp_path / "files")).count() == 0


def test_query_gives_place_and_checksum(spark, sf0001, tokenizer):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    expected, start = [], 0
    for row, ids in zip(docs, whole_text_ids(tokenizer, [r.text or "" for r in docs]), strict=True):
        data = np.array([*ids, 0], "<u4").tobytes()
        expected.append((row.doc_id, start, len(ids) + 1, zlib.crc32(data)))
        start += len(ids) + 1
    assert sorted(map(tuple, token_files.document_tokens(spark, sf0001).collect())) == expected


def shortest_total(counts, max_bits):
    """Bits of the best code, from trying all ways to share out code lengths among the sorted counts."""
    counts = sorted(counts, reverse=True)
    best = {(0, 0): 0}  # (ids coded, share of the code space used in units of 2**-max_bits) -> bits
    for length in range(1, max_bits + 1):
        for (done, used), bits in list(best.items()):
            for more in range(1, len(counts) - done + 1):
                key = (done + more, used + (more << (max_bits - length)))
                if key[1] > 1 << max_bits:
                    break
                total = bits + length * sum(counts[done : done + more])
                best[key] = min(best.get(key, total), total)
    return min(bits for (done, _), bits in best.items() if done == len(counts))


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_codes_are_the_shortest_within_the_limit(max_bits):
    rng = np.random.default_rng(max_bits)
    for n in range(2, 9):
        counts = rng.integers(1, 1 << rng.integers(1, 12), n)
        lengths = huffman.code_lengths(counts, max_bits).astype(int)
        assert lengths.max() <= max_bits and (0.5**lengths).sum() <= 1
        assert int((lengths * counts).sum()) == shortest_total(counts.tolist(), max_bits)


def test_long_documents_decode_from_checkpoints():
    rng = np.random.default_rng(0)
    sizes = np.array([1, 511, 512, 513, 5000, 1])
    ids = np.minimum(rng.geometric(0.01, sizes.sum()), 900).astype(np.uint32)
    code = huffman.canonical_code(huffman.code_lengths(np.bincount(ids), 12))
    data, starts, places = huffman.encode(code, ids, sizes)
    assert len(places) == 1 + 1 + 1 + 2 + 10 + 1
    assert (huffman.decode(code, data, starts, sizes, places) == ids).all()
