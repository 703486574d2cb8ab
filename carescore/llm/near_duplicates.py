"""Near-duplicate documents by bottom-k sketches, inverted lists and exact Jaccard similarity.

A document's set holds the hashes of its distinct five-word shingles; its
sketch is the `SKETCH` least of them.  Documents with equal sets form a
class, and only one document of each class is compared with others.

* Inverted lists map each retained value to the classes that hold it.  Two
  similar classes share most of their sketches, so it is enough to look each
  class up by its rarest retained values (`_lookup_size`).  A line or passage
  that a third of the corpus repeats is never among them, unless it makes up
  most of a document.
* Within a list every class is first compared with the list's `HUBS` most
  typical members.  Lists of up to HUBS + 1 classes are thereby compared in
  full, and most members of a longer one are linked to its largest group.
* The sketch of the union estimates the similarity and drops most of the
  chance pairs; the full sets decide about the rest.
* The longer lists are then finished.  Their members are listed again, under the
  rarest shingles of their full sets (`_shared_rarest`): similar sets always share
  one of those, while pages that have only a template in common share none.
* In these families every member outside the largest group is compared with all
  members by its full set.  The comparisons run in pairs of blocks of bounded
  size and return at most one link per member and pair of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carescore.llm.components import connected_components
from carescore.llm.stored import stored
from carescore.llm.text import Memo, shingle_set, slices

SKETCH = 64
HUBS = 8
#: Similar documents (0.75) share this many of 64 retained values but for one case in ten million.
SHARED = 30
#: The least estimate, five standard deviations below 0.75, that is still checked exactly.
LEAST_ESTIMATE = 0.48
#: Counters by which shingles are told to be rare or common, 8 MB whatever the number of documents.
COUNTERS = 1 << 20
#: Shingles in a block of a family; each member counts as MEMBER_WEIGHT more, which bounds the members too.
BLOCK_WEIGHT = 1 << 17
MEMBER_WEIGHT = 128
#: Shingles compared at a time within a pair of blocks.
SLAB = 4096


def _profiles(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text) for text in batch.column(1).to_pylist()]
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "sketch"],
            )

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(profile, "doc_id bigint, n_shingles bigint, set_key binary, sketch array<bigint>")


def _lookup_size(n_shingles: Column, percent: int) -> Column:
    """How many of a class's rarest retained values must be looked up to meet every similar class.

    A set that is retained as a whole can have a similar one of up to
    100 / percent its size, which retains only SKETCH values.  What that one
    dropped is missing from the shared values too, and at the most their union
    less SKETCH values are not shared.
    """
    all_kept = n_shingles - F.ceil(n_shingles * percent / 100) + 1
    partner_cut = F.floor(n_shingles * 100 / percent) - SKETCH + 1
    return F.when(n_shingles <= SKETCH, F.greatest(all_kept, partner_cut)).otherwise(SKETCH - SHARED + 1)


def _inverted_lists(classes: DataFrame, percent: int) -> DataFrame:
    """The classes under each retained value by which they are looked up, and how typical each one is."""
    entries = classes.select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
    counts = entries.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = (
        entries.join(counts, "value")
        .groupBy("doc_id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("shared"))
    )
    alone = F.least("n_shingles", F.lit(SKETCH)) - F.size("shared")
    typical = F.aggregate("shared", F.lit(0.0), lambda total, x: total + x.holders) / F.least("n_shingles", F.lit(SKETCH))
    looked_up = F.greatest(_lookup_size(F.col("n_shingles"), percent) - alone, F.lit(0)).cast("int")
    return shared.select(
        "doc_id", typical.alias("typical"), F.explode(F.slice("shared", 1, looked_up)).alias("x")
    ).select("doc_id", "typical", "x.value")


def _candidates(lists: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of a class and one of the most typical members of a list that holds it."""
    ranked = Window.partitionBy("value").orderBy(F.desc("typical"), "doc_id")
    hubs = (
        lists.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= HUBS).select("value", F.col("doc_id").alias("hub"))
    )
    met = lists.join(hubs, "value").where("doc_id != hub")
    return met.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose union sketch doesn't rule out similarity."""
    sketches = classes.select("doc_id", "sketch")
    both = pairs.join(sketches.toDF("a", "of_a"), "a").join(sketches.toDF("b", "of_b"), "b")
    union = F.slice(F.array_sort(F.array_union("of_a", "of_b")), 1, SKETCH)
    common = F.size(F.array_intersect(union, F.array_intersect("of_a", "of_b")))
    return both.where(common >= LEAST_ESTIMATE * F.size(union)).select("a", "b")


def _confirmed(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = Memo(shingle_set, 64, longest=math.inf)
        for batch in slices(batches):
            keep = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                a, b = sets[a], sets[b]
                common = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.filter(pa.array(keep, pa.bool_())).select([0, 1])

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a bigint, b bigint")


def _unfinished(lists: DataFrame, classes: DataFrame) -> DataFrame:
    """The classes in lists that were too long to be compared in full and hold several components.

    classes has the columns doc_id, n_shingles and component, and so has the result.
    """
    long_lists = lists.groupBy("value").agg(F.count("*").alias("members")).where(F.col("members") > HUBS + 1)
    placed = lists.join(long_lists, "value").select("value", "doc_id").join(classes, "doc_id")
    return placed.join(_of_several(placed, "value"), "value").select("doc_id", "n_shingles", "component").distinct()


def _of_several(members: DataFrame, key: str) -> DataFrame:
    """The keys whose members belong to more than one component."""
    ends = members.groupBy(key).agg(F.min("component").alias("least"), F.max("component").alias("greatest"))
    return ends.where("least < greatest").select(key)


def _full_sets(members: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """members with the column shingles, the hashes of their full sets."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text).tobytes() for text in batch.column(3).to_pylist()]
            yield pa.record_batch([*batch.columns[:3], pa.array(sets, pa.binary())], ["doc_id", "n_shingles", "component", "shingles"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    # rows can share an id; the class is the one whose set has the size known for it
    return members.join(texts, "doc_id").select("doc_id", "n_shingles", "component", "text").mapInArrow(
        hashed, "doc_id bigint, n_shingles bigint, component bigint, shingles binary"
    ).where("octet_length(shingles) = 8 * n_shingles")


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How many sets have a shingle that falls to each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for shingles in batch.column(0).to_pylist():
                total[_counter(np.frombuffer(shingles, np.uint64))] += 1
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counted = sets.select("shingles").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    rows = counted.toArrow()
    frequencies = np.zeros(COUNTERS, np.int64)
    frequencies[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    return frequencies


def rarest(shingles: np.ndarray, frequencies: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles by which a set meets every similar one, rarest first, and how many do for a set at least as large.

    Two sets that share k shingles also share one among the first size - k + 1
    of each, in any order common to both.  Similar sets share at least percent
    of the larger one, and 2 * percent / (100 + percent) of the smaller one.
    """
    size = len(shingles)
    ordered = shingles[np.lexsort((shingles, frequencies[_counter(shingles)]))]
    return ordered[: size + 1 - -(-size * percent // 100)], size + 1 - -(-size * 2 * percent // (100 + percent))


def _shared_rarest(sets: DataFrame, percent: int) -> DataFrame:
    """Families (family, doc_id, n_shingles, component) that bring all similar sets of different components together."""
    frequencies = _frequencies(sets)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, small, lengths = [], [], []
            for shingles in batch.column(3).to_pylist():
                first, few = rarest(np.frombuffer(shingles, np.uint64), frequencies, percent)
                met = frequencies[_counter(first)] > 1  # held by another set too
                values.append(first[met])
                small.append((np.arange(len(first)) < few)[met])
                lengths.append(int(met.sum()))
            owner = pa.array(np.repeat(np.arange(len(batch)), lengths))
            yield pa.record_batch(
                [
                    pa.array(np.concatenate(values or [np.zeros(0, np.uint64)]).view(np.int64)),
                    *(batch.column(c).take(owner) for c in range(3)),
                    pa.array(np.concatenate(small or [np.zeros(0, bool)])),
                ],
                ["value", "doc_id", "n_shingles", "component", "small"],
            )

    entries = sets.mapInArrow(listed, "value bigint, doc_id bigint, n_shingles bigint, component bigint, small boolean")
    entries = stored(entries, "rarest")
    lists = (
        entries.groupBy("value")
        .agg(F.min("doc_id").alias("family"), F.bool_or("small").alias("small"), F.min("component").alias("least"), F.max("component").alias("greatest"))
        .where("small and least < greatest")
    )
    return entries.join(lists.select("value", "family"), "value").select("family", "doc_id", "n_shingles", "component").distinct()


def _block_pairs(members: DataFrame) -> DataFrame:
    """Rows (family, i, j, outside, doc_id, component) that bring every member outside its
    family's largest component together with all members, block by block."""
    weight = F.sum(F.col("n_shingles") + MEMBER_WEIGHT)
    components = members.groupBy("family", "component").agg(weight.alias("weight"))
    families = (
        components.groupBy("family")
        .agg(F.max_by("component", F.struct("weight", "component")).alias("largest"), F.max("weight").alias("inside"), F.sum("weight").alias("all"))
        .where("all > inside")
        .select(
            "family",
            "largest",
            F.ceil((F.col("all") - F.col("inside")) / BLOCK_WEIGHT).cast("int").alias("rows"),
            F.ceil(F.col("all") / BLOCK_WEIGHT).cast("int").alias("columns"),
        )
    )
    placed = members.join(families, "family")
    dealt = F.xxhash64("doc_id")
    every = placed.select(
        "family",
        F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"),
        F.pmod(dealt, "columns").cast("int").alias("j"),
        F.lit(False).alias("outside"),
        "doc_id",
        "component",
    )
    outside = placed.where("component != largest").select(
        "family",
        F.pmod(dealt, "rows").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("j"),
        F.lit(True).alias("outside"),
        "doc_id",
        "component",
    )
    return every.union(outside)


def _common(sets: list[np.ndarray], split: int) -> np.ndarray:
    """Intersection sizes between the first `split` sets and the others."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    repeated = count > 1
    kept = repeated[column]
    owner, column = owner[kept], (np.cumsum(repeated) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((split, len(sets) - split), np.int64)
    for start in range(0, int(repeated.sum()), SLAB):
        part = slice(*np.searchsorted(column, [start, start + SLAB]))
        held = np.zeros((len(sets), SLAB), np.float32)
        held[owner[part], column[part] - start] = 1
        common += (held[:split] @ held[split:].T).astype(np.int64)
    return common


def _joined(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least component that each row and column reaches over the links."""
    unlinked = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns, unlinked).min(1))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], unlinked).min(0))
        if np.array_equal(rows, new_rows) and np.array_equal(columns, new_columns):
            return rows, columns
        rows, columns = new_rows, new_columns


def _links_in_families(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components whose members are similar.

    members has the columns family, doc_id, n_shingles and component, sets
    doc_id and shingles.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("outside", "descending")])
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        component = table["component"].to_numpy()
        split = int(table["outside"].to_numpy().sum())
        a, b = component[:split], component[split:]
        if not len(a) or not len(b):
            return pa.table({"a": a[:0], "b": a[:0]})
        common = _common(sets, split)
        sizes = np.array([len(s) for s in sets])
        union = sizes[:split, None] + sizes[split:] - common
        joined = np.concatenate(_joined((100 * common >= percent * union) & (a[:, None] != b), a, b))
        moved = joined != component
        return pa.table({"a": component[moved], "b": joined[moved]})

    pairs = stored(_block_pairs(members), "blocks")
    return pairs.join(sets.select("doc_id", "shingles"), "doc_id").groupBy("family", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least percent / 100.

    One row per input row: doc_id, n_shingles (size of its set), component_id
    (the least id reachable over links, its own included), kept (whether it
    is that document).  A text of fewer than five words is one shingle; an
    empty or NULL text has none and is linked with nothing.  Rows with a NULL
    id are linked with nothing and kept; their component_id is NULL.  Ids are
    expected to be unique: rows that share an id are kept or dropped by their
    own text's group.  Other columns are ignored.
    """
    profiles = stored(_profiles(docs, id_col, text_col), "profiles")
    members = profiles.where("doc_id is not null and set_key is not null")
    keys = members.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    classes = stored(members.join(keys, ["set_key", "doc_id"]).dropDuplicates(["set_key"]), "classes")
    lists = stored(_inverted_lists(classes, percent), "lists")
    likely = stored(_likely(_candidates(lists), classes), "likely")
    linked = connected_components(_confirmed(likely, docs, id_col, text_col, percent))
    first = classes.join(linked, classes.doc_id == linked.node, "left").select(
        "set_key", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")
    )
    sets = stored(_full_sets(_unfinished(lists, first.drop("set_key")), docs, id_col, text_col), "sets")
    merged = connected_components(_links_in_families(_shared_rarest(sets, percent), sets, percent))
    of_class = first.join(merged.toDF("component", "merged"), "component", "left").select(
        "set_key", F.coalesce("merged", "component").alias("component_id")
    )
    return (
        profiles.join(of_class, "set_key", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
