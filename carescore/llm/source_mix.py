"""Mixing sources: how often to take each document so that every source gets its share of the words.

Each document has a fixed place on a line, the hash of its id, and a source's
budget is spent from the start of the line on.  Nothing is sorted: the words
are summed per source and stretch of the line, which tells the stretch in
which the budget runs out, and only that stretch is divided further.  The
result is a few thresholds per source, and a document needs nothing but its
hash and size to be judged by them.  A source that gets a greater budget keeps
what it took before, but for the few documents that fill its last gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carescore.llm.stored import stored

#: Weights of the sources in code-point order, NULL last, repeating.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_COPIES = 3
#: A budget counts as spent when so small a part of the source's target is left.
TOLERANCE = 0.001
STRETCHES = 1024
#: Hashes lie from 0 to LINE - 1.
LINE = 1 << 60

WORD = r"[^\x20\x09-\x0D]+"


def _source_key(source: Column) -> Column:
    """Sources in code-point order with NULL last, and equal to itself."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        _source_key(F.col("source")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 4).alias("place"),
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words that each source should contribute: (source_key, source_size, target).

    sizes has one row per source, source_key and source_size.  The targets add
    up to all words and are shared by weight, but none exceeds MOST_COPIES
    times its source's size; what such sources can't take is shared among the
    others.  The sources that reach this limit are those with the smallest
    size for their weight, so running sums in that order find them all.
    """
    number = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), number + 1).cast("double"))
    limit = (F.col("source_size") * MOST_COPIES).cast("double")
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = weighted.withColumns({"limit": limit, "per_weight": left / weight_left})
    full = F.col("limit") <= F.col("per_weight") * F.col("weight")
    # The first source below its limit sees what is left for it and all after it.
    level = F.max(F.when(~full, F.col("per_weight"))).over(everything)
    return shared.select("source_key", "source_size", F.when(full, F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def _spend(sizes: DataFrame, open_budgets: DataFrame) -> DataFrame:
    """One division of each source's open stretch; returns the thresholds found and what is left to do.

    A row of open_budgets (source_key, budget, low, high, laps, enough) asks
    for documents from low to below high, none larger than the budget.  The
    result tells the stretch whose documents are taken and the one to look at
    next, with the budget left for it.  At the end of the line the next lap
    begins, in which documents are taken once more.
    """
    rows = sizes.join(open_budgets, "source_key").where("place >= low and place < high and size <= budget and size > 0")
    width = F.ceil((F.col("high") - F.col("low")) / STRETCHES)
    stretch = F.floor((F.col("place") - F.col("low")) / width)
    sums = rows.groupBy("source_key", "budget", stretch.alias("stretch")).agg(
        F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last")
    )
    running = F.sum("words").over(Window.partitionBy("source_key").orderBy("stretch"))
    marked = sums.withColumn("running", running)
    over = F.col("running") > F.col("budget")
    found = marked.groupBy("source_key").agg(
        F.max(F.when(~over, F.col("running"))).alias("spent"),
        F.min(F.when(over, F.struct("stretch", "first", "last"))).alias("border"),
    )
    # In the border stretch, a single place whose documents don't fit is passed over.
    single = F.col("border.first") == F.col("border.last")
    inside = F.col("border").isNotNull() & ~single
    after = F.when(inside, F.col("border.first")).when(single, F.col("border.last") + 1).otherwise(F.col("high"))
    lap_ends = after >= LINE
    return open_budgets.join(found, "source_key", "left").select(
        "source_key",
        F.col("budget").alias("largest"),
        F.col("low").alias("taken_from"),
        F.coalesce("border.first", "high").alias("taken_to"),
        (F.col("budget") - F.coalesce("spent", F.lit(0))).alias("budget"),
        F.when(lap_ends, F.lit(0)).otherwise(after).cast("bigint").alias("low"),
        F.when(inside, F.col("border.last") + 1).otherwise(F.lit(LINE)).alias("high"),
        (F.col("laps") - lap_ends.cast("int")).alias("laps"),
        "enough",
    )


def mix_rules(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per source what decides how often a document is taken: (source_key, source_size, target, copies, thresholds).

    Every document is taken `copies` times, and once more for each threshold
    that it meets: its place lies in [taken_from, taken_to) and it isn't
    larger than `largest`.  The table has one row per source.
    """
    sizes = stored(_measured(docs), "document-sizes")
    return _rules(sizes, weights)


def _rules(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    per_source = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = stored(source_targets(per_source, weights).withColumn("copies", copies), "source-targets")
    budgets = targets.select(
        "source_key",
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"),
        F.lit(0).cast("bigint").alias("low"),
        F.lit(LINE).alias("high"),
        (MOST_COPIES - F.col("copies")).cast("int").alias("laps"),
        (F.col("target") * TOLERANCE).alias("enough"),
    )
    steps = []
    while not (budgets := budgets.where("budget >= 1 and budget > enough and laps > 0")).isEmpty():
        steps.append(stored(_spend(sizes, budgets), "thresholds"))
        budgets = steps[-1].select(budgets.columns)
    found = targets.select("source_key", F.lit(None).cast("struct<largest:double,taken_from:bigint,taken_to:bigint>").alias("threshold"))
    for step in steps:
        found = found.union(step.where("taken_from < taken_to").select("source_key", F.struct("largest", "taken_from", "taken_to")))
    thresholds = found.groupBy("source_key").agg(F.collect_list("threshold").alias("thresholds"))
    return stored(targets.join(thresholds, "source_key"), "mix-rules")


def _copies() -> Column:
    met = F.filter(
        "thresholds",
        lambda t: (F.col("place") >= t["taken_from"]) & (F.col("place") < t["taken_to"]) & (F.col("size") <= t["largest"]),
    )
    return F.when(F.col("size") > 0, F.col("copies") + F.size(met)).otherwise(F.lit(0)).cast("int")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How often the mix takes each document: (doc_id, size, source_size, target, copies), a row per row of docs.

    docs has the columns doc_id, source and text; others are ignored.  Sizes
    are in words, runs of characters other than ASCII white space.  See
    `source_targets` for the targets.  The words taken from a source (size
    times copies) differ from its target by less than TOLERANCE, or else by
    less than the smallest document taken fewer than MOST_COPIES times.  The
    result depends on the documents alone, so repeated runs agree.

    NULL sources form one source.  Empty and NULL texts have size 0 and are
    not taken.  Rows with the same id, or without one, are taken alike.  An
    empty table gives no rows.
    """
    sizes = stored(_measured(docs), "document-sizes")
    return sizes.join(_rules(sizes, weights), "source_key").select(
        "doc_id", "size", "source_size", "target", _copies().alias("copies")
    )


def mixed_documents(docs: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of docs, each as often as the mix takes it.  rules: the result of `mix_rules` for docs."""
    source = _source_key(F.col("source"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), source.alias("source_key")).withColumns(
        {
            "size": F.coalesce(F.regexp_count("doc.text", F.lit(WORD)), F.lit(0)),
            "place": F.shiftrightunsigned(F.xxhash64("doc.doc_id"), 4),
        }
    )
    taken = rows.join(rules, "source_key").select("doc", _copies().alias("copies")).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
