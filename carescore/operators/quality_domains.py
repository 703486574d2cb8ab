"""Full quality-domain names for provider quality detail rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_domain_names(details: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each detail row with its code replaced by the full name; NULL for NULL or unknown codes.

    Codes match exactly (case and spaces matter).  The lookup must hold
    each code once; there are a handful, so it is broadcast and detail rows
    stay where they are.
    """
    codes = lookup.select(F.col("shortformdomain").alias("domain_code"), F.col("domain").alias("domain_name"))
    return details.join(F.broadcast(codes), details["domain"] == codes["domain_code"], "left").select(
        "npi", "providerid", "measures", "avgmeasurescore", F.col("domain_name").alias("domain")
    )
