"""Words, shingles and hashes of texts, vectorised with numpy inside Spark tasks.

Texts arrive as UTF-8 bytes.  A word is a run of bytes other than ASCII
white space; comparing words ignores the case of A-Z only.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5

#: An odd multiplier that gives each place in a shingle its own weight.
_PLACE = np.uint64(0x9E3779B97F4A7C15)


#: Longer words and pieces aren't remembered: they rarely come again, and texts without spaces would fill the memory.
REMEMBERED_BYTES = 200


class Memo(dict):
    """Remembers compute(key) for repeated keys up to a length; emptied when full, so its memory is bounded."""

    def __init__(self, compute: Callable[[Any], Any], limit: int = 700_000, longest: float = REMEMBERED_BYTES) -> None:
        super().__init__()
        self.longest = longest
        self.compute = compute
        self.limit = limit

    def __missing__(self, key: Any) -> Any:
        if len(self) >= self.limit:
            self.clear()
        value = self.compute(key)
        if len(key) <= self.longest:
            self[key] = value
        return value


@functools.lru_cache(maxsize=1)
def per_worker(make: Callable[..., Any], *args: Any) -> Any:
    """make(*args), kept for later tasks of the same Python worker.

    Only the latest one is kept.  Workers live on from job to job, and what
    one operator remembers would otherwise stay in memory beside the next.
    """
    return make(*args)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of up to `rows` rows, so that what is computed for a whole batch never stands in memory at once."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def lower_words(text: bytes | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased; none for NULL."""
    return text.lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word; hashing takes less time than looking up remembered hashes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_hashes(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash per run of `size` words, in text order; a shorter text is one shingle, no words give none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for place in range(size):
        total = total * _PLACE + hashes[place : place + len(total)]
    return mix(total + np.uint64(size))


def shingle_set(text: bytes | None) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending."""
    return np.unique(shingle_hashes(word_hashes(lower_words(text))))
