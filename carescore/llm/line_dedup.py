"""Repeated lines, found by winnowing.

A document is the sequence of its lines that hold a word.  Whatever run of
lines stood earlier and has LEAST_WORDS words or more is repeated text, be it
one long line or many short ones.

Only some lines serve as fingerprints: of every shortest run with enough words,
the line with the least hash.  The choice depends on the run alone, so wherever
the run stands again, the same line is chosen.  Lines that are fingerprints in
several places are joined, and each such match is extended in both directions:
the runs around it that have just enough words are looked up, and those that
stood earlier mark their lines.  A longer repeated run consists of such runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from carescore.llm.stored import stored
from carescore.llm.text import mix

#: The fewest words of a repeated run, whatever its number of lines.
LEAST_WORDS = 10
#: So many bytes count as a word at least, as some scripts don't put spaces between words.
BYTES_PER_WORD = 12

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def words_in(line: bytes) -> int:
    """The length of a line in words; lines longer than a run needs aren't told apart."""
    return min(LEAST_WORDS, max(len(line.split()), len(line) // BYTES_PER_WORD))


def shortest_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last lines of the runs that have enough words, but not without their last line or not without their first."""
    before = np.concatenate([[0], np.cumsum(words)])
    places = np.arange(len(words))
    last = np.searchsorted(before, before[:-1] + LEAST_WORDS) - 1
    first = np.searchsorted(before, before[1:] - LEAST_WORDS, side="right") - 1
    from_start, to_end = last < len(words), first >= 0
    runs = np.stack([np.concatenate([places[from_start], first[to_end]]), np.concatenate([last[from_start], places[to_end]])])
    return tuple(np.unique(runs, axis=1))


def fingerprints(lines: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The places of the lines with the least hash of a shortest run; the first of equal ones."""
    first, last = shortest_runs(words)
    least = first.copy()
    # Every line has a word, so no shortest run has more than LEAST_WORDS lines.
    for step in range(1, LEAST_WORDS):
        other = np.minimum(first + step, last)
        least = np.where(lines[other] < lines[least], other, least)
    return np.unique(least)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def run_hashes(lines: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of the lines of each run, wherever it stands."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines * _powers(_BASE, len(lines)))])
    return mix((sums[last + 1] - sums[first]) * _powers(_INVERSE, len(lines))[first] + (last - first).astype(np.uint64))


def _sequences(docs: DataFrame) -> DataFrame:
    """Each document's line hashes and lengths, and the places and hashes of its fingerprints."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], []]
            for text in batch.column(1):
                found = [line for line in map(bytes.strip, (text.as_py() or b"").split(b"\n")) if line]
                lines = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
                words = np.fromiter(map(words_in, found), np.int64, len(found))
                places = fingerprints(lines, words) if len(found) else np.zeros(0, np.int64)
                for column, values in zip(columns, (lines.view(np.int64), words, places, lines[places].view(np.int64))):
                    column.append(values)
            kinds = pa.list_(pa.int64())
            yield pa.record_batch([batch.column(0), *(pa.array(c, kinds) for c in columns)], names)

    names = ["doc_id", "lines", "words", "places", "prints"]
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).where("doc_id is not null")
    return texts.mapInArrow(read, "doc_id bigint, " + ", ".join(f"{c} array<bigint>" for c in names[1:]))


@F.arrow_udf(
    ArrayType(StructType([StructField("run", LongType()), StructField("first", IntegerType()), StructField("last", IntegerType())]))
)
def _around(lines: pa.Array, words: pa.Array, places: pa.Array) -> pa.Array:
    """The shortest runs that contain one of the places."""
    out = []
    for of_text, lengths, matched in zip(lines, words, places):
        first, last = shortest_runs(lengths.values.to_numpy())
        held = np.zeros(len(of_text) + 1, np.int64)
        held[matched.values.to_numpy() + 1] = 1
        held = np.cumsum(held)
        some = held[last + 1] > held[first]
        first, last = first[some], last[some]
        runs = run_hashes(of_text.values.to_numpy().view(np.uint64), first, last).view(np.int64)
        out.append([{"run": r, "first": a, "last": b} for r, a, b in zip(runs.tolist(), first.tolist(), last.tolist())])
    return pa.array(out, pa.list_(pa.struct([("run", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of lines that stood earlier: (doc_id, first, last), lines with a word counted from 0.

    Earlier means in a document of lesser id or further up in the same one.
    Every repeated run of LEAST_WORDS words or more is found; a longer one
    comes as several rows that overlap or adjoin.  Lines are compared without
    white space around them.
    """
    sequences = stored(_sequences(docs), "line-sequences")
    prints = sequences.select("doc_id", F.inline(F.arrays_zip("places", "prints")))
    shared = prints.groupBy("prints").count().where("count > 1").select("prints")
    matches = prints.join(shared, "prints").groupBy("doc_id").agg(F.collect_set("places").alias("matched"))
    around = sequences.select("doc_id", "lines", "words").join(matches, "doc_id")
    runs = stored(around.select("doc_id", F.inline(_around("lines", "words", "matched"))), "line-runs")
    earliest = (
        runs.groupBy("run").agg(F.min(F.struct("doc_id", "first")).alias("at"), F.count("*").alias("times"))
        .where("times > 1").select("run", F.col("at.doc_id").alias("first_id"), F.col("at.first").alias("first_place"))
    )
    return runs.join(earliest, "run").where("doc_id != first_id or first != first_place").select("doc_id", "first", "last")


@F.arrow_udf(StringType())
def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The texts without the lines of the given runs; NULL where no line with a word is left, or without runs."""
    out = []
    for text, gone in zip(texts, runs.to_pylist()):
        gone = {i for run in gone for i in range(run["first"], run["last"] + 1)}
        kept, number, left = [], 0, 0
        for line in (text.as_py() or "").split("\n"):
            word = bool(line.encode().strip())
            if not word or number not in gone:
                kept.append(line)
                left += word
            number += word
        out.append("\n".join(kept) if left else None)
    return pa.array(out, pa.string())


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs without the lines that stood in an earlier document or further up in the same one.

    Only runs of LEAST_WORDS words or more go, so common short lines stay
    unless their neighbours are repeated along with them.

    docs has the columns doc_id and text; all its columns are returned, with
    the repeated lines cut out of the text.  A document of which no line with
    a word is left was repeated as a whole, and its row goes.  Blank lines
    stay where they are.  Texts without repeats, empty and NULL ones and rows
    with a NULL id are returned as they are.  Rows that share an id are
    expected to be copies, and are cut alike.
    """
    runs = (
        repeated_runs(docs)
        .groupBy(F.col("doc_id").alias("run_id"))
        .agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    )
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    text = F.when(F.col("runs").isNull(), F.col("doc.text")).otherwise(_cut(F.when(F.col("runs").isNotNull(), F.col("doc.text")), F.coalesce("runs", F.array())))
    cut = rows.join(runs, F.col("doc.doc_id") == F.col("run_id"), "left").select("doc", "runs", text.alias("left_text"))
    return (
        cut.where("runs is null or left_text is not null")
        .select(*[(F.col("left_text") if name == "text" else F.col("doc").getField(name)).alias(name) for name in docs.columns])
    )
