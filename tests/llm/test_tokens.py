import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer, models

from carescore.llm.byte_bpe import PATTERN, ByteBpe, decode_documents, encode_documents, parse_ranks
from carescore.llm.queries import rank_file, tokenizer_file
from carescore.llm.text import Memo, word_hashes
from carescore.llm.token_counts import PieceCounter, load_pieces, token_counts
from carescore.llm.token_shards import WaveletMatrix, pack_shard, read_token_shards, unpack_shard, write_token_shards

from .corpus import frame, odd_texts, sentence


def test_counts_equal_the_tokenizer_library(spark):
    pieces = load_pieces(tokenizer_file("piece_bpe_32k.model"))
    vocabulary = [("<unk>", 0.0), *[(f"<0x{b:02X}>", 0.0) for b in range(256)], *pieces]
    library = Tokenizer(models.Unigram(vocabulary, 0, True))
    rows = odd_texts() + [(20, "  two  spaces \n\n and\ttabs "), (21, sentence(3, 300, "étheß日 ñ"))]
    got = token_counts(frame(spark, rows), tokenizer_file("piece_bpe_32k.model")).collect()
    want = [(i, len(library.encode("▁" + t.replace(" ", "▁"), add_special_tokens=False).ids) if t else 0) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_counts_of_an_empty_table(spark):
    assert token_counts(frame(spark, []), tokenizer_file("piece_bpe_32k.model")).isEmpty()


def test_ties_prefer_the_piece_that_starts_first():
    assert PieceCounter([("▁", 0.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0)])("ab") == 2
    with pytest.raises(ValueError):
        PieceCounter([("a▁b", 0.0)])


def test_wavelet_matrix_answers_like_the_list():
    made = random.Random(6)
    for size in (0, 1, 7, 8, 9, 1000):
        ids = np.array([made.choice([0, 1, 2, 500, 65535]) for _ in range(size)], np.uint16)
        lengths, matrix = unpack_shard(pack_shard(np.array([size]), ids, 16))
        assert lengths.tolist() == [size] and matrix.ids().tolist() == ids.tolist()
        assert [matrix.access(i) for i in range(size)] == ids.tolist()
        for value in (0, 2, 7, 65535):
            places = np.flatnonzero(ids == value).tolist()
            assert [matrix.locate(value, k) for k in range(len(places))] == places
            assert matrix.count(value, size // 3, size) == sum(p >= size // 3 for p in places)
            with pytest.raises(IndexError):
                matrix.locate(value, len(places))
    assert WaveletMatrix.of(np.array([3, 1], np.uint32), 2).access(0) == 3


def test_shards_hold_all_documents_in_order(spark, scratch):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    library.encode_special_tokens = True
    rows = odd_texts() + [(100 + i, sentence(i, 50, "abcÉÀß.,'12 ")) for i in range(50)]
    write_token_shards(frame(spark, rows).repartition(5), f"{scratch}/shards", tokenizer_file("word_bpe_49k.json"), end_id=1)
    got = sorted(read_token_shards(spark.read.parquet(f"{scratch}/shards")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    start, texts = 0, dict(rows)
    for row in got:
        ids = np.frombuffer(row.ids, "<u4")
        assert row.start == start
        assert ids.tolist() == [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        start += len(ids)
    write_token_shards(frame(spark, []), f"{scratch}/none", tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert read_token_shards(spark.read.parquet(f"{scratch}/none")).count() == 0


def test_byte_bpe_equals_the_tokenizer_library(spark):
    ranks = parse_ranks(rank_file())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    made = random.Random(7)
    long = ["aaaa" * 700, "bcbcbcabc" * 90, "".join(made.choice("abcde") for _ in range(3000)), "日本語" * 100]
    texts = [t or "" for _, t in odd_texts()] + long + [sentence(i, 40, "theanioréß'\n ") for i in range(60)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in ByteBpe(ranks).encode(texts)]
    assert got == [library.encode_ordinary(text) for text in texts]


def test_byte_bpe_round_trip(spark):
    rows = odd_texts()
    decoded = decode_documents(encode_documents(frame(spark, rows), rank_file()), rank_file()).collect()
    assert sorted(zlib.crc32(r.decoded) for r in decoded) == sorted(zlib.crc32((t or "").encode()) for _, t in rows)
    assert encode_documents(frame(spark, []), rank_file()).count() == 0


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file("x.json", "/some/folder") == os.path.join("/some/folder", "x.json")


def test_long_words_are_not_remembered():
    known = Memo(len)
    words = [bytes([65 + i]) * 5_000 for i in range(50)] + [b"short"] * 3
    assert [known[w] for w in words] == [len(w) for w in words] and list(known) == [b"short"]
    bpe = ByteBpe(parse_ranks(rank_file()))
    texts = ["".join(chr(0x4E00 + (i * j) % 900) for j in range(3_000)) + f" and word {i}" for i in range(1_200)]
    ids = list(bpe.encode(texts))
    assert ids == [next(ByteBpe.encode(bpe, [t])) for t in texts]
    assert sum(map(len, bpe.known)) < 20_000


def test_hashed_words_are_not_remembered():
    words = [b"word%d" % i for i in range(200_000)]  # made up, all different
    tracemalloc.start()
    try:
        assert len(set(word_hashes(words).tolist())) == len(words)
        assert tracemalloc.get_traced_memory()[0] < 5e6
    finally:
        tracemalloc.stop()
