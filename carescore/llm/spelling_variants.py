"""Spelling variants: words one letter apart, grouped under the spelling that is used most.

All words one edit away from a word of the vocabulary can be listed, but most
of them aren't words.  So the edits are first probed against Bloom filters of
the vocabulary, one per word length, which every task holds.  Only the few
edits that pass are shuffled, and an exact join with the vocabulary removes
those that passed by chance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.llm.stored import stored
from carescore.llm.text import mix

#: Letters are a-z and U+00C0 to U+00FF; each is one byte in Latin-1 and, from U+00C0 on, \xC3 and a second byte in UTF-8.
LEAST_LETTERS = 6
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % LEAST_LETTERS)
LEAST_TIMES = 5
#: A form must be so many times as frequent as its variant.
FORM_TIMES = 5

#: Tasks hand on their counts after so many different words or bytes of text, which bounds their memory.
WORDS_COUNTED_AT_ONCE = 200_000
BYTES_COUNTED_AT_ONCE = 1 << 26
#: The filters of one pass over the vocabulary hold so many words, in 4 bytes each; a larger vocabulary takes more passes.
WORDS_PER_PASS = 8_000_000
#: Letters whose edits are generated at once.
CELLS = 1 << 20

#: An odd number, so that it can be divided by as well.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def word_counts(docs: DataFrame) -> DataFrame:
    """Every word of at least LEAST_LETTERS letters in the texts, A-Z lower-cased, with its number of occurrences n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, read = Counter(), 0

        def rows() -> pa.RecordBatch:
            words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            return pa.record_batch([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or b""
                counts.update(WORD.findall(text.lower()))
                read += len(text)
                if len(counts) >= WORDS_COUNTED_AT_ONCE or read >= BYTES_COUNTED_AT_ONCE:
                    yield rows()
                    counts, read = Counter(), 0
        yield rows()

    texts = docs.select(F.col("text").cast("binary"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(length: int) -> np.ndarray:
    factors = np.full(length, _BASE, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _matrices(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as the rows of a letter matrix, with their places in `words`; at most CELLS letters or one word."""
    encoded = [word.encode("latin-1") for word in words.to_pylist()]
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        step = max(1, CELLS // length)
        for first in range(0, len(places), step):
            some = places[first : first + step]
            letters = np.frombuffer(b"".join([encoded[i] for i in some.tolist()]), np.uint8)
            yield letters.reshape(len(some), length), some


def hashes(letters: np.ndarray) -> np.ndarray:
    """A polynomial hash per row, from which the hash of an edited row follows without reading the row again."""
    return letters.astype(np.uint64) @ _powers(letters.shape[1])


def _bits(mixed: np.ndarray) -> np.ndarray:
    """The five bits (some may coincide) that a word sets in its block of 64."""
    mask = np.zeros(len(mixed), np.uint64)
    for place in range(5):
        mask |= np.uint64(1) << ((mixed >> np.uint64(6 * place)) & np.uint64(63))
    return mask


def _block(mixed: np.ndarray, blocks: int) -> np.ndarray:
    return ((mixed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)


class Filters:
    """Bloom filters of a part of the vocabulary: for each word length an array of 64-bit blocks."""

    def __init__(self, blocks: dict[int, np.ndarray], alphabet: bytes, part: int = 0, parts: int = 1) -> None:
        self.blocks = blocks
        self.alphabet = alphabet
        self.part = np.uint64(part)
        self.parts = np.uint64(parts)

    def hold(self, length: int, found: np.ndarray) -> np.ndarray:
        """The places in `found`, the hashes of strings of one length, that the filter doesn't exclude."""
        mixed = mix(found)
        of_block = self.blocks[length][_block(mixed, len(self.blocks[length]))]
        mask = _bits(mixed)
        held = (of_block & mask) == mask
        if self.parts > 1:
            held &= mixed % self.parts == self.part
        return np.flatnonzero(held)


def likely_neighbours(letters: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Edits of the rows that may be words: row numbers and edited words.

    An edit replaces a letter by a greater one or deletes it.  Of two words
    that are one edit apart, exactly one leads to the other in this way.
    """
    length = letters.shape[1]
    whole, powers = hashes(letters), _powers(length)
    if length in filters.blocks:
        for letter in filters.alphabet:
            rows, places = np.nonzero(letters < letter)
            change = (np.uint64(letter) - letters[rows, places].astype(np.uint64)) * powers[places]
            held = filters.hold(length, whole[rows] + change)
            edited = letters[rows[held]]
            edited[np.arange(len(held)), places[held]] = letter
            yield rows[held], [row.tobytes() for row in edited]
    if length - 1 in filters.blocks:
        # Of a run of equal letters only the last is deleted, as the others give the same word.
        rows, places = np.nonzero(np.diff(letters, append=0))
        before = np.cumsum(letters * powers, axis=1, dtype=np.uint64)
        kept = before[rows, places] - letters[rows, places] * powers[places]
        found = kept + (whole[rows] - before[rows, places]) * _INVERSE
        held = filters.hold(length - 1, found)
        edited = letters[rows[held]]
        left = np.arange(length) != places[held][:, None]
        yield rows[held], [row[some].tobytes() for row, some in zip(edited, left)]


def _filters(vocabulary: DataFrame, part: int, parts: int, sizes: dict[int, int], alphabet: bytes) -> Filters:
    """Filters of the words whose hash falls into `part`; tasks set the bits of their words, and Spark joins the bits."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for letters, _ in _matrices(batch.column(0)):
                mixed = mix(hashes(letters))
                mixed = mixed[mixed % np.uint64(parts) == part]
                length = letters.shape[1]
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(mixed), length)),
                        pa.array(_block(mixed, sizes[length]).astype(np.int64)),
                        pa.array(_bits(mixed).view(np.int64)),
                    ],
                    ["length", "block", "bits"],
                )

    rows = vocabulary.select("word").mapInArrow(set_bits, "length bigint, block bigint, bits bigint")
    found = rows.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    lengths, places, bits = (found.column(i).to_numpy() for i in range(3))
    blocks = {}
    for length in np.unique(lengths).tolist():
        blocks[length] = np.zeros(sizes[length], np.uint64)
        here = lengths == length
        blocks[length][places[here]] = bits[here].view(np.uint64)
    return Filters(blocks, alphabet, part, parts)


def _candidates(vocabulary: DataFrame, filters: Broadcast) -> DataFrame:
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for letters, places in _matrices(batch.column(0)):
                for rows, edited in likely_neighbours(letters, filters.value):
                    near = pa.array([word.decode("latin-1") for word in edited], pa.string())
                    yield pa.record_batch([*(c.take(pa.array(places[rows])) for c in batch.columns), near], ["word", "n", "near"])

    return vocabulary.mapInArrow(probe, "word string, n bigint, near string")


def word_links(vocabulary: DataFrame) -> DataFrame:
    """Each two words of the vocabulary that are one edit apart, once: (word, n, near, near_n).

    vocabulary is a stored table of distinct words with their n.
    """
    sizes = dict(map(tuple, vocabulary.groupBy(F.length("word")).count().collect()))
    parts = max(1, -(-sum(sizes.values()) // WORDS_PER_PASS))
    blocks = {length: count // (2 * parts) + 1 for length, count in sizes.items()}
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = "".join(sorted(row.letter for row in letters)).encode("latin-1")
    exact = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    links = None
    for part in range(parts):
        filters = vocabulary.sparkSession.sparkContext.broadcast(_filters(vocabulary, part, parts, blocks, alphabet))
        found = _candidates(vocabulary, filters).join(exact, "near").select("word", "n", "near", "near_n")
        links = found if links is None else links.union(found)
    return links


def _last_forms(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms.  forms: (word, form), all words that have a form.

    Each pass doubles the length of the chains followed.  A form is FORM_TIMES
    as frequent as its variant, so chains are short.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        if reached.where("next is not null").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word with the more frequent spelling that it is a variant of.

    docs has the column text; others are ignored.  Words are the longest runs
    of the letters A-Z, a-z and U+00C0 to U+00FF; A-Z are lower-cased.  Those
    of LEAST_LETTERS letters or more that occur LEAST_TIMES or more in all
    texts make up the vocabulary.  One row per word of it:

    - word, n: the word and its number of occurrences;
    - n_near: how many words of the vocabulary are one letter inserted,
      deleted or replaced away;
    - form, form_n: the most frequent of these, the first in code-point order
      of several, if it is FORM_TIMES as frequent as the word; else NULL;
    - root: the last of the chain word, form, form of the form and so on.

    Repeated rows count as often as they occur.  NULL and empty texts have no
    words, and an empty table gives no rows.
    """
    vocabulary = stored(word_counts(docs).where(F.col("n") >= LEAST_TIMES), "vocabulary")
    both_ways = F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    links = word_links(vocabulary).select(F.inline(both_ways))
    alone = vocabulary.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("bigint").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("minus_n"), "near")))
    words = links.union(alone).groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.minus_n") >= FORM_TIMES * F.col("n")
    words = stored(
        words.select(
            "word", "n", "n_near",
            F.when(has_form, F.col("best.near")).alias("form"),
            F.when(has_form, -F.col("best.minus_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _last_forms(words.where("form is not null").select("word", "form"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
