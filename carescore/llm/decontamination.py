"""Benchmark passages inside documents, found by SimHash windows.

The SimHash of a stretch of words has 64 bits, each the majority of that bit
over the hashes of its words.  For every benchmark item the widest window
size is chosen that fits into the shortest part of it that is still similar, and
all its windows are fingerprinted; documents are fingerprinted at every few
places (`window_sizes`).  A document that holds the item, or so much of its
beginning or end, therefore has a window equal to one of the item's.  An
index over four 16-bit blocks finds every item window within RADIUS bits: with
seven bits different, at least one block differs in one bit or none.  The
weighted shingles of the item and of the passage then decide.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.llm.stored import stored
from carescore.llm.text import SHINGLE_WORDS, Memo, per_worker, shingle_hashes

RADIUS = 7
BLOCKS = 4
#: Bytes of benchmark items scanned for in one pass over the documents; their index takes about 50 times as much.
BYTES_PER_PASS = 4 << 20
#: Documents are strung together up to so many words; a longer one stands by itself.
STRETCH = 8_192


def _word_hash(word: bytes) -> int:
    lower = word.decode().lower()
    return xxhash.xxh3_64_intdigest(lower.strip(string.punctuation) or lower)


def _hash_memo() -> Memo:
    return Memo(_word_hash)


def _hashes(text: bytes | None) -> np.ndarray:
    """A hash per word, the same in either case and with or without punctuation around it."""
    words = text.split() if text else []
    return np.fromiter(map(per_worker(_hash_memo).__getitem__, words), np.uint64, len(words))


def window_sizes(longest: int) -> list[tuple[int, int]]:
    """(window, step) in words, ascending; items of window + step - 1 words or more hold a whole window."""
    sizes, window = [], SHINGLE_WORDS
    while window + max(1, window // 4) - 1 <= longest:
        sizes.append((window, max(1, window // 4)))
        window = window * 3 // 2 + 1
    return sizes


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """Ones of every bit before each word, modulo 2**16, as differences are below that."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    counts = np.zeros((len(hashes) + 1, 64), np.uint16)
    np.cumsum(bits, axis=0, dtype=np.uint16, out=counts[1:])
    return counts


def simhashes(counts: np.ndarray, window: int, step: int) -> np.ndarray:
    """The fingerprints of the windows at every step-th place."""
    ones = counts[window::step] - counts[:-window:step]
    return np.packbits(ones > window // 2, axis=1).view(np.uint64).ravel()


class _Windows:
    """The item windows of one size, by 16-bit block."""

    def __init__(self, window: int, step: int) -> None:
        self.window, self.step = window, step
        self.prints: list[np.ndarray] = []
        self.items: list[tuple[int, int]] = []

    def add(self, item: int, hashes: np.ndarray) -> None:
        prints = simhashes(bit_counts(hashes), self.window, 1)
        self.prints.append(prints)
        self.items += [(item, place) for place in range(len(prints))]

    def build(self) -> None:
        self.all = np.concatenate(self.prints)
        self.item, self.place = np.array(self.items).T
        self.blocks = []
        near = np.array([0] + [1 << bit for bit in range(16)], np.uint16)
        for block in self.all.view(np.uint16).reshape(-1, BLOCKS).T:
            keys = (block[:, None] ^ near).ravel()
            order = np.argsort(keys, kind="stable")
            starts = np.searchsorted(keys[order], np.arange(65537))
            self.blocks.append((starts, (order // len(near)).astype(np.int32)))

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of a document window, number of an item window) within RADIUS bits, perhaps repeated."""
        found = []
        for block, (starts, members) in zip(prints.view(np.uint16).reshape(-1, BLOCKS).T, self.blocks):
            first = starts[block]
            times = starts[block.astype(np.int64) + 1] - first
            at = np.repeat(np.arange(len(prints)), times)
            behind = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
            mine = members[first[at] + behind]
            near = np.bitwise_count(prints[at] ^ self.all[mine]) <= RADIUS
            found.append((at[near], mine[near]))
        return tuple(np.concatenate(x) for x in zip(*found))


class BenchmarkIndex:
    """Finds passages of documents that are similar to benchmark items."""

    def __init__(self, items: list[tuple[int, bytes | None]], percent: int) -> None:
        self.percent = percent
        self.items = [(item_id, hashes) for item_id, text in items if len(hashes := _hashes(text)) >= SHINGLE_WORDS]
        self.weights = [Counter(shingle_hashes(hashes).tolist()) for _, hashes in self.items]
        sizes = window_sizes(max((len(h) for _, h in self.items), default=0))
        by_size = {size: _Windows(*size) for size in sizes}
        for number, (_, hashes) in enumerate(self.items):
            shingles = len(hashes) - SHINGLE_WORDS + 1
            shortest = -(-shingles * percent // 100) + SHINGLE_WORDS - 1
            by_size[max((s for s in sizes if sum(s) - 1 <= shortest), default=sizes[0])].add(number, hashes)
        self.windows = [w for w in by_size.values() if w.items]
        for windows in self.windows:
            windows.build()

    def similarity(self, item: int, passage: np.ndarray) -> float:
        """Shared weight over joint weight of the item's and the passage's shingles, repeats counted."""
        mine, other = self.weights[item], Counter(shingle_hashes(passage).tolist())
        shared = sum((mine & other).values())
        return shared / (mine.total() + other.total() - shared)

    def find(self, documents: list[np.ndarray]) -> list[tuple[int, int, int, float]]:
        """The best passage of each document for each item: (document, item id, first word, similarity)."""
        ends = np.cumsum([len(d) for d in documents])
        hashes = np.concatenate(documents)
        counts = bit_counts(hashes)
        tried, best = set(), {}
        for windows in self.windows:
            if len(hashes) < windows.window:
                continue
            at, mine = windows.find(simhashes(counts, windows.window, windows.step))
            items, places = windows.item[mine], at * windows.step
            starts = places - windows.place[mine]
            # a window can reach over several of the documents strung together
            touched = np.searchsorted(ends, places, "right"), np.searchsorted(ends, places + windows.window - 1, "right")
            for item, start, *span in zip(items.tolist(), starts.tolist(), *(t.tolist() for t in touched)):
                for document in range(span[0], span[1] + 1):
                    if (document, item, start) in tried:
                        continue
                    tried.add((document, item, start))
                    first = int(ends[document]) - len(documents[document])
                    passage = hashes[max(start, first) : min(start + len(self.items[item][1]), ends[document])]
                    similarity = self.similarity(item, passage)
                    if 100 * similarity >= self.percent and similarity > best.get((document, item), (0, 0))[1]:
                        best[document, item] = (max(start, first) - first, similarity)
        return [(d, self.items[i][0], place, similarity) for (d, i), (place, similarity) in best.items()]


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    percent: int = 75,
) -> DataFrame:
    """Documents that hold a passage similar to a benchmark item.

    One row per document row and item found in it: doc_id, item_id,
    first_word (of the best passage, from 0) and similarity (shared over
    joint weight of five-word shingles, at least percent / 100).  Words are
    compared without case and without punctuation around them.
    Items of fewer than five words have no shingle and match nothing, nor do
    empty or NULL texts.  Other columns of both tables are ignored.

    The items are read in blocks of BYTES_PER_PASS, and each block is sent to
    a pass over all documents whose result is written before the next block is
    read.  Neither a task nor the driver thereby holds more than one block.
    """
    items = benchmark.select(F.col(item_col).cast("bigint"), F.col(item_text_col).cast("binary")).distinct()
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    columns = "doc_id bigint, item_id bigint, first_word bigint, similarity double"
    found = texts.sparkSession.createDataFrame([], columns)
    for block in _blocks((i, bytes(t)) for i, t in items.toLocalIterator() if t):
        found = found.union(stored(texts.mapInArrow(_scan(block, percent), columns), "passages"))
    return found


def _blocks(items: Iterable[tuple[int, bytes]]) -> Iterator[list[tuple[int, bytes]]]:
    """The items in lists of up to BYTES_PER_PASS; a longer one stands by itself."""
    block, size = [], 0
    for item in items:
        if block and size + len(item[1]) > BYTES_PER_PASS:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item[1])
    if block:
        yield block


def _scan(items: list[tuple[int, bytes]], percent: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(items, percent)
        for batch in batches:
            ids, documents, words, rows = [], [], 0, []
            last = len(batch) - 1
            for number, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                ids.append(doc_id)
                documents.append(_hashes(text.as_py()))
                words += len(documents[-1])
                if words >= STRETCH or number == last:
                    rows += [(ids[d], *found) for d, *found in index.find(documents)]
                    ids, documents, words = [], [], 0
            columns = list(zip(*rows)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "first_word", "similarity"]
            )

    return scan
