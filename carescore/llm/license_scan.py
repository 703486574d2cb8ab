"""License notices in documents, found by MinHash bands over overlapping windows.

Templates and texts are compared by hashes of five-word shingles.  A template
is looked for in windows of two to four times its size that overlap by half,
so some window holds it whole and shares a quarter of its shingles or more
with it.  Each of BANDS hash functions is a band of its own, and one equal
minimum is enough to compare a window with a template: at a quarter, 99.99 %
of the windows are retrieved.  The exact containment of the template's
shingles decides.  Everything runs as built-in Spark expressions.

Many licenses differ in a few words only.  Each template therefore knows what
tells it from every similar template of another license, the shingles that the
other one lacks, and a window must hold most of these as well.

A window can only share a minimum with a template if it holds the very shingle
that has it.  Windows without any of these shingles are therefore left out
before their minima are computed, which changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carescore.llm.license_texts import NOTICES

SHINGLE = 5
BANDS = 32


def notice_templates(spark: SparkSession) -> DataFrame:
    """The built-in templates as (license, template)."""
    return spark.createDataFrame(NOTICES, "license string, template string")


def _shingles(text: Column) -> Column:
    """Hashes of the five-word shingles in text order; case and punctuation don't matter; none below five words."""
    words = F.array_remove(F.split(F.lower(text), r"[\s\p{Punct}]+"), "")
    of = lambda w: F.when(
        F.size(w) >= SHINGLE,
        F.transform(F.sequence(F.lit(1), F.size(w) - (SHINGLE - 1)), lambda i: F.xxhash64(F.slice(w, i, SHINGLE))),
    )
    return F.transform(F.array(words), of)[0]


def _minima(shingles: Column) -> Column:
    """The least hash of the shingles under each band's function, with the shingle that has it."""
    bands = F.array([F.lit(band) for band in range(BANDS)])
    return F.transform(
        bands, lambda band: F.array_min(F.transform(shingles, lambda s: F.struct(F.xxhash64(s, band).alias("hash"), s.alias("shingle"))))
    )


def _with_rivals(known: DataFrame) -> DataFrame:
    """known with `telling`: for each template of another license that shares a shingle, the shingles that it lacks."""
    numbered = known.withColumn("id", F.struct("license", "shingles"))
    held = numbered.select("id", F.explode("shingles").alias("shingle"))
    other = held.select(F.col("id").alias("other"), "shingle")
    own, others = F.col("id.shingles"), F.col("other.shingles")
    rivals = (
        held.join(other, "shingle").where("id.license != other.license").select("id", "other").distinct()
        .select("id", F.array_except(own, others).alias("lacks")).where("size(lacks) > 0")
        .groupBy("id").agg(F.collect_set("lacks").alias("telling"))
    )
    telling = F.coalesce("telling", F.array().cast("array<array<bigint>>"))
    return numbered.join(rivals, "id", "left").select(*known.columns, telling.alias("telling"))


def license_notices(
    docs: DataFrame, templates: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", percent: int = 75
) -> DataFrame:
    """License notices per document: doc_id, license, containment, first_word.

    One row per document and license found, with the share of the best
    template's shingles that one window holds (at least percent / 100) and
    the place of that window in words.  At least half of what tells the
    template from each similar one of another license must be in the window
    too; a template that another one contains is reported along with it.
    templates has the columns license and
    template; templates of fewer than five words, empty and NULL ones match
    nothing, like such texts.  Rows with a NULL or repeated id are scanned
    like others and joined by id in the result.  Other columns are ignored.

    The templates are a reference table: BANDS hashes for each are collected
    and sent along with the plan.
    """
    templates = templates if templates is not None else notice_templates(docs.sparkSession)
    known = (
        templates.select("license", F.array_distinct(_shingles(F.col("template"))).alias("shingles"))
        .where("size(shingles) > 0")
        .withColumn("minima", _minima(F.col("shingles")))
        .withColumn("step", F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int"))
        .select("license", "shingles", "step", "minima")
        .distinct()
    )
    rows = known.select("step", "minima.shingle").collect()
    anchors: dict[int, set[int]] = {}
    for row in rows:
        anchors.setdefault(row.step, set()).update(row.shingle)
    empty = "doc_id bigint, license string, containment double, first_word bigint"
    if not anchors:
        return docs.sparkSession.createDataFrame([], empty)

    every = F.array(*[F.lit(x) for x in sorted(set().union(*anchors.values()))])
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), _shingles(F.col(text_col)).alias("text_shingles"))
    texts = texts.where(F.arrays_overlap("text_shingles", every))
    by_step = []
    for step, of_step in sorted(anchors.items()):
        wanted = F.array(*[F.lit(x) for x in sorted(of_step)])
        windows = F.transform(
            F.sequence(F.lit(0), F.size("text_shingles") - 1, F.lit(step)),
            lambda start: F.struct(start.alias("start"), F.slice("text_shingles", start + 1, 2 * step).alias("shingles")),
        )
        by_step.append(F.transform(F.filter(windows, lambda w: F.arrays_overlap(w["shingles"], wanted)),
                                   lambda w: F.struct(F.lit(step).alias("step"), w["start"].alias("start"), w["shingles"].alias("shingles"))))
    windows = texts.select("doc_id", F.explode(F.concat(*by_step)).alias("w")).select("doc_id", "w.*")
    banded = windows.select("*", F.posexplode(_minima(F.col("shingles"))).alias("band", "least"))
    of_known = _with_rivals(known).select(
        "license", "step", "telling", F.col("shingles").alias("template"), F.posexplode("minima").alias("band", "least")
    )
    met = banded.withColumn("hash", F.col("least.hash")).join(
        of_known.select("license", "step", "telling", "template", "band", F.col("least.hash").alias("hash")), ["step", "band", "hash"]
    )
    containment = F.size(F.array_intersect("template", "shingles")) / F.size("template")
    told = F.forall("telling", lambda lacks: 2 * F.size(F.array_intersect(lacks, F.col("shingles"))) >= F.size(lacks))
    return (
        met.where(told).select("doc_id", "license", containment.alias("containment"), F.col("start").cast("bigint").alias("start"))
        .where(100 * F.col("containment") >= percent)
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.max_by("start", F.struct("containment", -F.col("start"))).alias("first_word"))
    )
