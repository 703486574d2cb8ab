"""Byte-level BPE encoding and decoding with numpy.

Texts are split by the vocabulary's pattern, and the distinct pieces of a
batch are encoded together: pieces of similar length form a padded matrix of
byte ids, and every round merges the leftmost pair of least rank in each row.
A hash table gives the ranks of pairs, and rows with nothing left to merge
leave the matrix.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.llm.text import per_worker, slices

#: The split pattern that belongs to the public rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NEVER = np.int32(2**31 - 1)
#: Pieces are padded to a multiple of BUCKET bytes; longer ones than WIDEST are merged one by one.
BUCKET = 4
WIDEST = 64
#: Distinct pieces of up to WIDEST bytes that a Python worker remembers.
REMEMBERED = 200_000
#: Texts whose pieces are in memory at once.
ROUND = 100


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Tokens and ranks from the content of a .tiktoken file (base64 token and rank per line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class PairRanks:
    """The rank of the token that two adjacent tokens make, by a hash table with linear probing."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.shift = np.uint64(64 - max(4, (4 * len(pairs)).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.keys = np.full(size + 1, -1, np.int64)
        self.values = np.full(size + 1, NEVER, np.int32)
        self.mask = size - 1
        for slot, (key, rank) in zip(self._slots(np.array([k for k, _ in pairs], np.int64)).tolist(), pairs):
            while self.keys[slot] != -1:
                slot = slot + 1 & self.mask
            self.keys[slot], self.values[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks for arrays of token ids; NEVER where no token is made, as for the padding id -1."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        found = self.values[slots]
        stored = self.keys[slots]
        open_ = np.flatnonzero((stored != keys) & (stored != -1))
        found[stored != keys] = NEVER
        while len(open_):
            slots[open_] = slots[open_] + 1 & self.mask
            stored = self.keys[slots[open_]]
            hit = stored == keys[open_]
            found[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (stored != -1)]
        found[keys < 0] = NEVER
        return found.reshape(left.shape)


class ByteBpe:
    """Encodes as the ranks demand: always merge the leftmost pair of least rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.split = regex.compile(pattern).findall
        self.pair_ranks = PairRanks(ranks)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        self.long: list[str] = []

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        """Ids of pieces of up to `width` bytes."""
        ids = np.full((len(pieces), width), -1, np.int32)
        sizes = np.array([len(p) for p in pieces])
        ids[np.arange(width) < sizes[:, None]] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        out: list[np.ndarray] = [ids[0]] * len(pieces)
        rows, ranks = np.arange(len(pieces)), self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while True:
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            least = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NEVER)
            done = least == NEVER
            for row, line in zip(rows[done].tolist(), ids[done]):
                out[row] = line[line >= 0]
            if done.all():
                return out
            rows, ids, ranks, at, least = (x[~done] for x in (rows, ids, ranks, at, least))
            each = np.arange(len(rows))
            ids[each, at] = least
            keep = np.arange(ids.shape[1]) != at[:, None] + 1
            ids = ids[keep].reshape(len(rows), -1)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), -1)
            inner = at > 0
            ranks[each[inner], at[inner] - 1] = self.pair_ranks(ids[each[inner], at[inner] - 1], ids[each[inner], at[inner]])
            inner = at < ranks.shape[1]
            ranks[each[inner], at[inner]] = self.pair_ranks(ids[each[inner], at[inner]], ids[each[inner], at[inner] + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece: a round merges all places of the least pair, up to one that makes a lesser pair."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            ranks = self.pair_ranks(ids[:-1], ids[1:])
            least = ranks.min()
            if least == NEVER:
                break
            at = np.flatnonzero(ranks == least)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]  # places of a run such as "aaaa" overlap
            merged = np.full(len(at), least, np.int32)
            before = np.where(np.diff(at, prepend=-3) == 2, least, ids[at - 1])
            behind = ids[np.minimum(at + 2, len(ids) - 1)]
            left, right = self.pair_ranks(before, merged), self.pair_ranks(merged, behind)
            lesser = ((left < least) & (at > 0)) | ((right < least) & (at + 2 < len(ids)))
            at = at[: lesser.argmax() + 1] if lesser.any() else at
            ids[at] = least
            ids = np.delete(ids, at + 1)
        return ids

    def _learn(self, pieces: set[str]) -> None:
        if len(self.known) + len(pieces) > REMEMBERED:
            self.known = {}
        buckets: dict[int, list[str]] = defaultdict(list)
        for piece in pieces:
            size = len(piece.encode())
            buckets[-(-size // BUCKET) * BUCKET if size <= WIDEST else 0].append(piece)
        self.long = buckets.get(0, [])
        for width, some in buckets.items():
            data = [piece.encode() for piece in some]
            for first in range(0, len(some), 1 << 14):
                part = data[first : first + (1 << 14)]
                ids = self._merge_rows(part, width) if width else map(self._merge_long, part)
                self.known.update(zip(some[first : first + (1 << 14)], (x.astype("<u4").tobytes() for x in ids)))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian uint32 ids of each text."""
        for first in range(0, len(texts), ROUND):
            split = [self.split(text) for text in texts[first : first + ROUND]]
            for piece in self.long:  # only needed for the texts before
                del self.known[piece]
            self.long = []
            pieces = set().union(*split)
            self._learn(pieces if len(self.known) + len(pieces) > REMEMBERED else pieces - self.known.keys())
            for text in split:
                yield b"".join(map(self.known.__getitem__, text))


def _encoder(rank_file: bytes) -> ByteBpe:
    return ByteBpe(parse_ranks(rank_file))


def _tokens(rank_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(rank_file).items()}


def encode_documents(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) per row; ids are little-endian uint32 values, none for an empty or NULL text.

    rank_file is the content of a .tiktoken file, which is sent along with the tasks.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = per_worker(_encoder, rank_file)
        for rows in slices(batches, ROUND):
            ids = list(bpe.encode([text or "" for text in rows.column(1).to_pylist()]))
            yield pa.record_batch([rows.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """(doc_id, ids, decoded) per row of encoded documents; decoded holds the UTF-8 bytes of the text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = per_worker(_tokens, rank_file)
        for rows in slices(batches, ROUND):
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in rows.column(1).to_pylist()]
            yield pa.record_batch([*rows.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, decoded binary")
