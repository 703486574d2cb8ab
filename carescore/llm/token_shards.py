"""Token-id shards stored as wavelet matrices.

A wavelet matrix keeps one bit-plane per bit of the ids.  The first holds the
top bit of every id in text order; each further plane holds the next bit after
a stable sort by the bits above it.  Counts of ones up to a place (rank) lead
from plane to plane, so a shard answers which id stands at a place, how often
an id occurs in a range and where its k-th occurrence is, without being
unpacked.  A shard holds whole documents and is one self-contained value.
"""

from __future__ import annotations

import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carescore.llm.text import Memo, lower_words, per_worker

#: A shard is closed at the first document end behind so many ids.
SHARD_IDS = 1 << 20

#: Byte-level vocabularies write bytes that aren't printable in Latin-1 as characters from 256 on.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_SYMBOLS = {byte: 256 + number for number, byte in enumerate(_UNPRINTABLE)}

_HEADER = struct.Struct("<4sBIQ")
_MAGIC = b"WVM1"


class WaveletMatrix:
    """A sequence of ids below 2 ** len(planes), as packed bit-planes with a rank directory."""

    def __init__(self, length: int, planes: list[np.ndarray]) -> None:
        self.length = length
        self.planes = planes
        ones = [np.bitwise_count(plane) for plane in planes]
        self.ranks = [np.concatenate(([0], np.cumsum(o, dtype=np.int64))) for o in ones]
        self.zeros = [length - int(r[-1]) for r in self.ranks]

    @classmethod
    def of(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, order = [], ids
        for shift in range(bits - 1, -1, -1):
            ones = (order & order.dtype.type(1 << shift)) != 0
            planes.append(np.packbits(ones))
            order = np.concatenate((np.compress(~ones, order), np.compress(ones, order)))
        return cls(len(ids), planes)

    def _rank(self, level: int, place: int) -> int:
        """Ones of a plane before a place."""
        whole, rest = divmod(place, 8)
        more = int(self.planes[level][whole] >> (8 - rest)).bit_count() if rest else 0
        return int(self.ranks[level][whole]) + more

    def _bit(self, level: int, place: int) -> int:
        return int(self.planes[level][place >> 3]) >> (7 - (place & 7)) & 1

    def access(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, place), self._rank(level, place)
            value = value << 1 | bit
            place = zeros + ones if bit else place - ones
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, start), self._rank(level, end)
            one = value >> (len(self.planes) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of an id between two places."""
        a, b = self._range(value, start, self.length if end is None else end)
        return b - a

    def locate(self, value: int, k: int) -> int:
        """The place of the k-th occurrence of an id, counted from 0."""
        start, end = self._range(value, 0, self.length)
        if not 0 <= k < end - start:
            raise IndexError(f"id {value} occurs {end - start} times")
        place = start + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = place >= self.zeros[level]
            wanted = place - self.zeros[level] if one else place
            low, high = 0, self.length - 1
            while low < high:  # the first place with wanted + 1 such bits up to it
                middle = (low + high) // 2
                ones = self._rank(level, middle + 1)
                if (ones if one else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            place = low
        return place

    def ids(self) -> np.ndarray:
        """All ids in order."""
        order = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            above = np.empty_like(order)
            above[np.flatnonzero(~ones)] = order[:zeros]
            above[np.flatnonzero(ones)] = order[zeros:] | order.dtype.type(1 << shift)
            order = above
        return order


def pack_shard(lengths: np.ndarray, ids: np.ndarray, bits: int) -> bytes:
    """One compressed value holding the ids of several documents and their lengths."""
    planes = WaveletMatrix.of(ids, bits).planes
    body = zstandard.compress(lengths.astype("<u8").tobytes() + b"".join(p.tobytes() for p in planes), 1)
    return _HEADER.pack(_MAGIC, bits, len(lengths), len(ids)) + body


def unpack_shard(data: bytes) -> tuple[np.ndarray, WaveletMatrix]:
    """The document lengths and the wavelet matrix of a shard."""
    magic, bits, documents, length = _HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a token shard")
    body = np.frombuffer(zstandard.decompress(data[_HEADER.size :]), np.uint8)
    planes = body[8 * documents :].reshape(bits, -1) if length else np.zeros((bits, 0), np.uint8)
    return body[: 8 * documents].view("<u8"), WaveletMatrix(length, list(planes))


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and ignores case, each distinct word once.

    Ids are returned as the bytes of a little-endian array.  Strings of
    special tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        a, b, both = (tokenizer.encode(x, add_special_tokens=False).ids for x in ("ab", "ba", " AB \n ba"))
        if a + b != both:
            raise ValueError("the tokenizer must drop white space and ignore case")
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokenize = tokenizer.model.tokenize
        self.bits = max(tokenizer.get_vocab_size() - 1, 1).bit_length()
        self.dtype = np.dtype("<u2" if self.bits <= 16 else "<u4")
        self.of_word = Memo(self._encode)

    def _encode(self, word: bytes) -> bytes:
        if word[-1:] in (b",", b".") and word[-2:-1].isalpha():
            return self.of_word[word[:-1]] + self.of_word[word[-1:]]
        text = word.decode()
        if text.isalpha() and text.islower() and unicodedata.is_normalized("NFC", text):
            pieces = [word.decode("latin-1").translate(BYTE_SYMBOLS)]  # one piece, and nothing to normalise
        else:
            pieces = [piece for piece, _ in self.split(self.normalize(text))]
        return np.array([token.id for piece in pieces for token in self.tokenize(piece)], self.dtype).tobytes()

    def __call__(self, text: bytes | None) -> bytes:
        return b"".join(map(self.of_word.__getitem__, lower_words(text)))


def write_token_shards(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every document, append end_id to each and write the shards in ascending order of id.

    An empty or NULL text is end_id alone; a NULL id comes first; rows with
    equal ids stand in any order.  The folder holds one row per shard: part
    and ids_before (which order the shards), n_ids, doc_ids and the packed
    shard.  Spark's writer commits it, so a repeated task leaves no second
    copy and any file system that Spark knows will do.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(WordEncoder, tokenizer_json)
        end = np.array([end_id], encoder.dtype).tobytes()
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), encoder.dtype)
            lengths = np.array([len(t) // encoder.dtype.itemsize for t in texts])
            columns = [[part], [before], [len(ids)], [doc_ids], [pack_shard(lengths, ids, encoder.bits)]]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], _SHARD_COLUMNS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(encoder(text.as_py()) + end)
                size += len(texts[-1]) // encoder.dtype.itemsize
                if size >= SHARD_IDS:
                    yield shard()
                    before += size
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield shard()

    in_order = (
        docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards = in_order.mapInArrow(encode, "part int, ids_before bigint, n_ids bigint, doc_ids array<bigint>, shard binary")
    shards.write.option("compression", "none").parquet(path)


_SHARD_COLUMNS = ["part", "ids_before", "n_ids", "doc_ids", "shard"]


def read_token_shards(shards: DataFrame) -> DataFrame:
    """The documents of written shards: doc_id, start (ids of all documents before it), ids (little-endian uint32)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, doc_ids, data in zip(*(batch.column(i) for i in range(4))):
                lengths, matrix = unpack_shard(data.as_py())
                ends = np.cumsum(lengths, dtype=np.int64)
                ids = matrix.ids().astype("<u4")
                for first in range(0, len(ends), 1000):
                    some = slice(first, first + 1000)
                    starts = ends[some] - lengths[some].astype(np.int64)
                    yield pa.record_batch(
                        [
                            pa.array([part.as_py()] * len(starts), pa.int32()),
                            doc_ids.values[some],
                            pa.array(starts + before.as_py()),
                            pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends[some])], pa.binary()),
                        ],
                        ["part", "doc_id", "start", "ids"],
                    )

    documents = shards.select("part", "ids_before", "doc_ids", "shard").mapInArrow(
        unpack, "part int, doc_id bigint, start bigint, ids binary"
    )
    # One row per writing task, so the running total stays small however long the corpus is.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("part_start"))
    return documents.join(offsets, "part").select("doc_id", (F.col("start") + F.col("part_start")).alias("start"), "ids")
