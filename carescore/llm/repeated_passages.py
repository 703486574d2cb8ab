"""Passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends wherever the
hash of the last 16 bytes is small.  Chunk ends thus depend on the nearby
text only: an insertion changes the chunks around it and leaves the others
as they were.  Chunks are compared by digest over all documents, and runs of
repeated chunks that are long enough are repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carescore.llm.stored import stored
from carescore.llm.text import mix

#: One byte in so many ends a chunk; ends closer than CLOSEST bytes behind another one don't count.
SPACING = 20
CLOSEST = 8
#: A stretch without an end, such as a run of one letter, is cut every so many bytes.
LONGEST = 1024

GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


def chunk_ends(data: bytes) -> np.ndarray:
    """The offsets behind the chunks of a UTF-8 text, ascending and between characters; the last is its length."""
    values = np.frombuffer(data, np.uint8)
    rolled = GEAR[values]
    for reach in (1, 2, 4, 8):  # doubles the bytes that each hash covers, up to 16
        rolled[reach:] += rolled[:-reach] << np.uint16(reach)
    whole = np.append((values[1:] & 0xC0) != 0x80, True)
    ends = np.flatnonzero((rolled < 65536 // SPACING) & whole) + 1
    ends = ends[np.diff(ends, prepend=-CLOSEST) >= CLOSEST]
    ends = np.append(ends[ends < len(data)], len(data))
    starts = np.concatenate(([0], ends[:-1]))
    if (ends - starts).max() > LONGEST:
        behind = np.flatnonzero(whole) + 1
        for start, end in zip(starts, ends):
            cuts = np.arange(start + LONGEST, end, LONGEST)
            ends = np.append(ends, behind[np.searchsorted(behind, cuts)])
        ends = np.unique(ends)
    return ends


def _chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            ids, digests, ends, again = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not text:
                    continue
                cuts = chunk_ends(text)
                start, view, of_text = 0, memoryview(text), np.empty(len(cuts), np.uint64)
                for i, end in enumerate(cuts.tolist()):
                    of_text[i] = digest(view[start:end])
                    start = end
                repeats = np.ones(len(cuts), bool)
                repeats[np.unique(of_text, return_index=True)[1]] = False
                ids.append(doc_id)
                digests.append(of_text.view(np.int64))
                ends.append(cuts.astype(np.int32))
                again.append(repeats)
            yield pa.record_batch(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(digests, pa.list_(pa.int64())),
                    pa.array(ends, pa.list_(pa.int32())),
                    pa.array(again, pa.list_(pa.bool_())),
                ],
                ["doc_id", "digests", "ends", "again"],
            )

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.where("doc_id is not null").mapInArrow(
        cut, "doc_id bigint, digests array<bigint>, ends array<int>, again array<boolean>"
    )


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_bytes: int = 100) -> DataFrame:
    """Passages that stood in an earlier document, or earlier in the same one.

    One row per passage: doc_id, start and length (in UTF-8 bytes of its
    text), first_doc_ids (the least ids of documents that hold its parts,
    ascending).  Earlier means a lesser id.  A passage is a run of repeated
    chunks of at least `least_bytes` bytes, so short boilerplate lines stay.
    Its first and last few bytes may lie outside the row's span, as chunks
    end a little inside a passage.  Documents with nothing repeated, empty
    and NULL texts and rows with a NULL id give no row; rows that share an id
    count as one document.  Other columns are ignored.
    """
    chunks = stored(_chunks(docs, id_col, text_col), "chunks")
    holders = chunks.select("doc_id", F.explode("digests").alias("digest"))
    first = stored(
        holders.groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("times"))
        .where("times > 1")
        .select("digest", "first_doc_id"),
        "first-holders",
    )
    places = chunks.select(
        "doc_id", F.posexplode(F.arrays_zip("digests", F.array_insert("ends", 1, F.lit(0)).alias("starts"), "ends", "again")).alias("place", "x")
    ).where("x.digests is not null").select("doc_id", "place", "x.*")
    repeated = places.join(first, places.digests == first.digest).where("first_doc_id < doc_id or again")
    # Rows that share an id repeat each other's places, which dense_rank counts once.
    in_order = Window.partitionBy("doc_id").orderBy("place")
    return (
        repeated.withColumn("run", F.col("place") - F.dense_rank().over(in_order))
        .groupBy("doc_id", "run")
        .agg(
            F.min("starts").cast("bigint").alias("start"),
            (F.max("ends") - F.min("starts")).cast("bigint").alias("length"),
            F.sort_array(F.collect_set("first_doc_id")).alias("first_doc_ids"),
        )
        .where(F.col("length") >= least_bytes)
        .select("doc_id", "start", "length", "first_doc_ids")
    )


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """docs (doc_id, text and others) with the given passages cut out of their texts."""
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("_spans"))
    data = F.col("text").cast("binary")
    kept = F.aggregate(
        "_spans",
        F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(b"").alias("out")),
        lambda done, span: F.struct(
            (span.start + span.length).alias("at"),
            F.concat(done.out, F.substring(data, (done.at + 1).cast("int"), (span.start - done.at).cast("int"))).alias("out"),
        ),
        lambda done: F.concat(done.out, F.substring(data, (done.at + 1).cast("int"), F.length(data))),
    )
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.decode(kept, "UTF-8"))
    return docs.join(spans, "doc_id", "left").withColumn("text", text).select(docs.columns)
