"""Published scores in the shape other systems take them: one record per provider, and a table for look-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.operators.score_reports import scores_by_provider


def provider_score_feed(published: DataFrame, physicians: DataFrame) -> DataFrame:
    """One record per provider with a score: national id, practice, place and all scores, sorted by their key.

    The provider's latest physicians row counts.  Of repeated keys the greatest
    score is kept.  ZIP codes get their lost leading zeros back and lose their
    extension.
    """
    latest = F.max_by(F.struct("npi", "practicename", "state", "zip"), "updated_at")
    places = physicians.groupBy("providerid").agg(latest.alias("place"))
    short_zip = F.substring_index("place.zip", "-", 1)
    return scores_by_provider(published).join(places, "providerid", "left").select(
        "providerid", "place.npi", "place.practicename", "place.state",
        F.when(F.length(short_zip) < 5, F.lpad(short_zip, 5, "0")).otherwise(short_zip).alias("zip"),
        "scores",
    )


def write_lookup_table(detail: DataFrame, table: str, path: str, buckets: int) -> None:
    """Write detail rows as catalog table `table` at path, bucketed by provider.

    Rows are dealt out as Spark buckets them, so there is one sorted file per
    bucket, and a look-up of one provider reads a single one.
    """
    (
        detail.repartition(buckets, "providerid")
        .write.bucketBy(buckets, "providerid").sortBy("providerid").option("path", path).saveAsTable(table)
    )
