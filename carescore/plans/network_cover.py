"""Small panels of providers that together offer everything scored in a state.

An offer is a care category and payer group in which a provider has a score.
The provider with the most offers not yet covered is chosen, again and again,
in all states at once: one aggregate per round over the providers, from which
only each state's choice reaches the driver.  What is covered goes back to the
tasks; it is bounded by the care categories and payer groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.operators.score_reports import provider_states
from carescore.operators.task_sizes import SCORES_PER_TASK, tasks_for

PANEL_SCHEMA = "state string, pick int, providerid bigint, new_offers bigint, covered_offers bigint"
#: After so many rounds, providers are written again with only their offers that are still open.
ROUNDS_PER_REWRITE = 10


def provider_offers(published: DataFrame, physicians: DataFrame) -> DataFrame:
    """Each state's different sets of offers, each with the first provider that has it: (state, providerid, offers).

    Other providers with the same set can't add anything once that one is chosen.
    Scores are dealt out by provider before their offers are gathered: gathering
    them while a file is read would hold all rows of the file's part in memory.
    """
    offer = F.xxhash64("rollup_category_key", "payergroupnumber").alias("offer")
    dealt = published.select("providerid", offer).repartition(tasks_for(published, SCORES_PER_TASK), "providerid")
    per_provider = dealt.groupBy("providerid").agg(F.array_sort(F.collect_set("offer")).alias("offers"))
    return (
        per_provider.join(provider_states(physicians), "providerid", "left")
        .groupBy("state", "offers")
        .agg(F.min("providerid").alias("providerid"))
    )


def network_panels(offers: DataFrame, folder: str) -> DataFrame:
    """Greedy panels per state: (state, pick, providerid, new_offers, covered_offers).

    offers is the output of provider_offers; intermediate tables are written
    below folder.  Of providers with equally many open offers the lowest id is
    chosen.  Providers without a state form a panel of their own.
    """
    spark = offers.sparkSession

    def written(rows: DataFrame, number: int) -> DataFrame:
        rows.write.parquet(f"{folder}/open-offers-{number}")
        return spark.read.parquet(f"{folder}/open-offers-{number}")

    remaining, panels, newly_covered = written(offers, 0), [], {}
    totals: dict[str | None, tuple[int, int]] = {}
    for number in range(1, 1 << 31):
        covered = spark.createDataFrame(list(newly_covered.items()), "covered_state string, covered array<bigint>")
        left = F.array_except("offers", F.coalesce("covered", F.array().cast("array<bigint>")))
        still_open = (
            remaining.join(F.broadcast(covered), F.col("state").eqNullSafe(F.col("covered_state")), "left")
            .select("state", "providerid", left.alias("offers"))
            .where(F.size("offers") > 0)
        )
        if number % ROUNDS_PER_REWRITE == 0:
            still_open, newly_covered = written(still_open, number), {}
            remaining = still_open
        best = F.max(F.struct(F.size("offers").alias("count"), (-F.col("providerid")).alias("minus_id"), "offers"))
        chosen = still_open.groupBy("state").agg(best.alias("best")).select("state", "best.*").collect()
        if not chosen:
            return spark.createDataFrame(panels, PANEL_SCHEMA)
        for row in chosen:
            pick, before = totals.get(row["state"], (0, 0))
            totals[row["state"]] = pick + 1, before + row["count"]
            panels.append((row["state"], pick + 1, -row["minus_id"], row["count"], before + row["count"]))
            newly_covered[row["state"]] = newly_covered.get(row["state"], []) + row["offers"]
