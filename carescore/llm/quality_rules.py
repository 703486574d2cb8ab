"""Quality rules with thresholds that follow each language and source.

Fixed rules reject very short and very repetitive texts.  The rest is judged
against its own kind: quantile sketches, merged over all tasks, give the
quartiles of each measure per language and source, and a document far outside
them is rejected.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carescore.llm.stored import stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: A document may lie so many times the quartile distance outside the quartiles.
FENCE = 6
#: Measures and the quartile distance that counts at least, so that groups of equal documents aren't too strict.
#: FENCE times that of repeated_share must stay below MOST_REPEATED_PERCENT, or it rejects nothing.
MEASURES = {"word_length": 0.3, "symbols_per_word": 0.03, "repeated_share": 0.02, "duplicate_lines_per_word": 0.01}
#: Relative error of the quantile sketches is 1 / ACCURACY.
ACCURACY = 1000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of REPEAT_WINDOW words that occur twice or more in the text."""
    places = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    hashes = F.transform(places, lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW)))

    def covered(ordered: Column) -> Column:
        """Length of the union of the windows whose hash has an equal neighbour in order."""
        again = F.filter(
            ordered,
            lambda x, i: F.coalesce(F.get(ordered, i - 1)["hash"] == x["hash"], F.lit(False))
            | F.coalesce(F.get(ordered, i + 1)["hash"] == x["hash"], F.lit(False)),
        )
        return let(
            F.array_sort(F.transform(again, lambda x: x["place"])),
            lambda at: F.aggregate(
                F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW))),
                F.lit(0).cast("bigint"),
                lambda total, x: total + x,
            ),
        )

    def count(of: Column) -> Column:
        ordered = F.array_sort(F.transform(of, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(of)) == F.size(of), F.lit(0).cast("bigint")).otherwise(let(ordered, covered))

    return F.when(F.size(words) < REPEAT_WINDOW, F.lit(0).cast("bigint")).otherwise(let(hashes, count))


def text_measures(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; zeros for NULL."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE + "+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        words,
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            let(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("bigint").alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One verdict per row of docs (doc_id, text, lang, source; other columns are ignored).

    Returns doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines with a word, equal to an earlier one), n_repeat_words
    (words in 8-word windows found twice or more), base_failed and kept.
    base_failed: fewer than 20 words, or more than 30 % of the words
    repeated; so empty and NULL texts fail.  kept is false for these, and for
    documents with a measure more than FENCE quartile distances outside the
    quartiles of their language and source.  NULL languages and sources form
    groups of their own.  The quartiles are those of all documents of the
    group that passed the base rules.
    """
    measured = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang"), F.col("source"), text_measures(F.col("text")).alias("m")
    ).select("doc_id", "lang", "source", "m.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = stored(measured.withColumn("base_failed", failed), "measures")
    values = {
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "repeated_share": F.try_divide("n_repeat_words", "n_words"),
        "duplicate_lines_per_word": F.try_divide("n_dup_lines", "n_words"),
    }
    passed = measured.where(~F.col("base_failed"))
    quartiles = passed.groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).agg(
        *[F.percentile_approx(value, [0.25, 0.75], ACCURACY).alias(name) for name, value in values.items()]
    )
    joined = measured.join(
        quartiles, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left"
    )
    kept = ~F.col("base_failed")
    for name, value in values.items():
        low, high = F.col(name)[0], F.col(name)[1]
        reach = FENCE * F.greatest(high - low, F.lit(MEASURES[name]))
        kept = kept & value.between(low - reach, high + reach)
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept")
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs that the rules keep, all columns unchanged; rows with a NULL doc_id stay."""
    rejected = quality_verdicts(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
