"""Hard negatives: for an anchor and each of its nearest positives, the rows of other labels that score almost as high.

Vectors are whole numbers, so scores are exact.  Anchors and candidates are cut
into groups of bounded size, and each pair of groups is one unit of work.  A
group pair is scored tile by tile as a product of two matrices, by Strassen's
recursion.  Every tile keeps the best few rows per anchor only, and these
short lists are merged: first those of the positives, then, with the scores of
the positives known, those of the negatives inside each positive's window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carescore.llm.stored import stored

#: Components become floor(SCALE * x).
SCALE = 256
#: Every so-manieth id is an anchor.
ANCHOR_STEP = 100
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this share of the positive's score, and at most all of it.
LEAST_PERCENT = 80

#: Rows of a group, and of a tile of scores inside a pair of groups.
ANCHORS_PER_GROUP, CANDIDATES_PER_GROUP = 4096, 8192
ANCHORS_PER_TILE, CANDIDATES_PER_TILE = 256, 4096
#: Matrices with a side up to this are multiplied directly.
DIRECT = 32


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b for int64 matrices by Strassen's recursion: seven products of half the size instead of eight.

    Odd sides are padded with zeros.  All steps are additions and products of
    whole numbers, so the result is exact as long as it fits into 64 bits.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= DIRECT:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    both = product(a11 + a22, b11 + b22)
    low_left = product(a21 + a22, b11)
    high_right = product(a11, b12 - b22)
    high_left = product(a22, b21 - b11)
    low_right = product(a11 + a12, b22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c] = both + high_left - low_right + product(a12 - a22, b21 + b22)
    out[:r, c:] = high_right + low_right
    out[r:, :c] = low_left + high_left
    out[r:, c:] = both - low_left + high_right + product(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def whole_vectors(rows: DataFrame) -> DataFrame:
    """Usable rows as (vec_id, label, vector), the vector's components as little-endian 64-bit integers.

    Rows with a NULL id, label or vector, or with a component that is NULL or
    not finite, are left out.  Of rows with the same id one is kept, that with
    the least label and vector.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, vectors = [], [], []
            for vec_id, label, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                parts = vector.values
                if parts.null_count:
                    continue
                numbers = parts.to_numpy(zero_copy_only=False)
                if np.isfinite(numbers).all():
                    ids.append(vec_id)
                    labels.append(label)
                    vectors.append(np.floor(SCALE * numbers).astype("<i8").tobytes())
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(labels, pa.int64()), pa.array(vectors, pa.binary())], ["vec_id", "label", "vector"]
            )

    given = rows.select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>")
    ).where("vec_id is not null and label is not null and embedding is not null")
    whole = given.mapInArrow(convert, "vec_id bigint, label bigint, vector binary")
    return whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("x")).select("vec_id", "x.*")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    return np.frombuffer(b"".join([v.ljust(8 * width, b"\0") for v in vectors.to_pylist()]), np.int64).reshape(-1, width)


def _tiles(anchors: pa.Table, candidates: pa.Table) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Scores of all anchors with all candidates, tile by tile."""
    width = max(len(v) // 8 for t in (anchors, candidates) for v in t["vector"].to_pylist()) or 1
    a, c = _matrix(anchors["vector"], width), _matrix(candidates["vector"], width)
    for top in range(0, len(a), ANCHORS_PER_TILE):
        for left in range(0, len(c), CANDIDATES_PER_TILE):
            rows, columns = slice(top, top + ANCHORS_PER_TILE), slice(left, left + CANDIDATES_PER_TILE)
            yield rows, columns, product(a[rows], c[columns].T)


def _ordered(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Places in the order of rank: greater scores first, then smaller ids."""
    return np.lexsort((ids, -scores))


def _positives_of(anchors: pa.Table, candidates: pa.Table) -> Iterator[tuple[int, int, int]]:
    """The best rows per anchor and tile, all of them having the anchor's label: (anchor_id, positive_id, score)."""
    anchor_ids, ids = anchors["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    for rows, columns, scores in _tiles(anchors, candidates):
        keep = min(POSITIVES + 1, scores.shape[1])  # the anchor may be among them
        least = np.partition(scores, -keep, axis=1)[:, -keep]
        for anchor, of_anchor, bound in zip(anchor_ids[rows].tolist(), scores, least):
            some = np.flatnonzero(of_anchor >= bound)
            some = some[ids[columns][some] != anchor]
            best = some[_ordered(of_anchor[some], ids[columns][some])][:POSITIVES]
            yield from ((anchor, i, s) for i, s in zip(ids[columns][best].tolist(), of_anchor[best].tolist()))


def _negatives_of(anchors: pa.Table, candidates: pa.Table) -> Iterator[tuple[int, int, int, int, int]]:
    """The best rows per anchor, positive and tile inside the positive's window.

    Yields (anchor_id, positive_id, positive_score, negative_id, negative_score).
    """
    anchor_ids, ids = anchors["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    anchor_labels, labels = anchors["label"].to_numpy(), candidates["label"].to_numpy()
    positives = [[(p["id"], p["score"]) for p in of_anchor] for of_anchor in anchors["positives"].to_pylist()]
    highest = np.array([max(s for _, s in p) for p in positives])
    lowest = np.array([min(s for _, s in p) for p in positives])
    for rows, columns, scores in _tiles(anchors, candidates):
        wanted = (scores <= highest[rows, None]) & (100 * scores >= LEAST_PERCENT * lowest[rows, None])
        wanted &= anchor_labels[rows, None] != labels[None, columns]
        for place in np.flatnonzero(wanted.any(axis=1)).tolist():
            some = np.flatnonzero(wanted[place])
            some = some[_ordered(scores[place][some], ids[columns][some])]
            best, best_ids = scores[place][some], ids[columns][some].tolist()
            for positive, score in positives[rows.start + place]:
                first = int(np.searchsorted(-best, -score))
                for i in range(first, min(first + NEGATIVES, len(best))):
                    if 100 * int(best[i]) < LEAST_PERCENT * score:
                        break
                    yield int(anchor_ids[rows.start + place]), positive, score, best_ids[i], int(best[i])


def _score(
    anchors: DataFrame, candidates: DataFrame, by: list[str], groups: tuple[int, int], work: Callable, columns: list[str]
) -> DataFrame:
    """work(anchors, candidates) for every pair of an anchor group and a candidate group with equal values of `by`."""
    schema = pa.schema([(c, pa.int64()) for c in columns])

    def pair(some: pa.Table, others: pa.Table) -> pa.Table:
        found = list(zip(*work(some, others))) if len(some) and len(others) else []
        return pa.table([pa.array(c, pa.int64()) for c in found], schema=schema) if found else schema.empty_table()

    # Each group meets all groups of the other side, so it is sent once for each of them.
    of_anchor, of_candidate = F.pmod(F.xxhash64("vec_id"), F.lit(groups[0])), F.pmod(F.xxhash64("vec_id"), F.lit(groups[1]))
    left = anchors.withColumns(
        {"anchor_group": of_anchor, "candidate_group": F.explode(F.sequence(F.lit(0), F.lit(groups[1] - 1)).cast("array<bigint>"))}
    )
    right = candidates.withColumns(
        {"candidate_group": of_candidate, "anchor_group": F.explode(F.sequence(F.lit(0), F.lit(groups[0] - 1)).cast("array<bigint>"))}
    )
    keys = [*by, "anchor_group", "candidate_group"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(pair, ", ".join(f"{c} bigint" for c in columns))


def hard_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives of every anchor: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    rows has the columns vec_id, embedding (numbers) and label; others are
    ignored.  Anchors are the rows whose vec_id is divisible by ANCHOR_STEP.  A
    row's score is its inner product with the anchor, after every component x
    became floor(SCALE * x).  Greater scores come first, then smaller ids.

    The positives of an anchor are its first POSITIVES other rows with the same
    label.  For each, the first NEGATIVES rows of other labels are returned
    whose score is at most the positive's and at least LEAST_PERCENT of it;
    pairs without any have no row.  rank counts from 1.

    See `whole_vectors` for the rows that take no part and for repeated ids.
    Shorter vectors count as filled up with zeros.  Scores must stay below
    2^56.  An empty table, or one without anchors, gives no rows.
    """
    vectors = stored(whole_vectors(rows), "whole-vectors")
    anchors = vectors.where(F.col("vec_id") % ANCHOR_STEP == 0)
    many, largest_label = vectors.count(), vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    anchor_groups = math.ceil(anchors.count() / ANCHORS_PER_GROUP) or 1

    same_label = _score(
        anchors, vectors, ["label"], (anchor_groups, math.ceil(largest_label / CANDIDATES_PER_GROUP) or 1),
        _positives_of, ["anchor_id", "positive_id", "positive_score"],
    )
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (
        same_label.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= POSITIVES)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    )
    with_positives = stored(anchors.join(positives, "vec_id"), "anchors")
    found = _score(
        with_positives, vectors, [], (anchor_groups, math.ceil(many / CANDIDATES_PER_GROUP) or 1),
        _negatives_of, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
