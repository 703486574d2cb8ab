"""Published scores kept current as cost rows arrive late.

Only the providers with new cost rows are scored again; every other
provider's published rows stay as they are.  Every refresh is kept in a score
history under the load time that its costs reach up to, so the next one takes
in exactly the rows loaded after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carescore.config import DEFAULT_CONFIG, ScoringConfig
from carescore.plans.history import EPOCH, ScoreHistory
from carescore.plans.scoring_plan import ScoringPlan
from carescore.sources import Sources


def of_providers(sources: Sources, providers: DataFrame) -> Sources:
    """The sources reduced to the given providers where scoring starts from them: roster, office visits and cost."""
    names = ("physicians", "office_visit_roster", "cost_ntiles")
    return sources.replace(**{name: sources.tables[name].join(providers, "providerid", "left_semi") for name in names})


class CurrentScores:
    """The published scores under `path`, each row with whether the last refresh replaced its provider."""

    def __init__(self, spark: SparkSession, path: str, config: ScoringConfig = DEFAULT_CONFIG) -> None:
        self.history = ScoreHistory(spark, path)
        self.config = config

    def start(self, sources: Sources, included_until: dt.datetime) -> DataFrame:
        """Write the scores from the cost rows loaded up to a time."""
        costs = sources.cost_ntiles.where(F.col("loaded_at") <= F.lit(included_until))
        published = ScoringPlan(sources, self.config, cost_ntiles=costs).published
        return self._keep(included_until, published.withColumn("refreshed", F.lit(False)))

    def refresh(self, sources: Sources) -> DataFrame:
        """Take in the cost rows loaded since; with none, the scores stay and no row counts as refreshed."""
        latest = self.history.latest()
        if latest is None:
            raise ValueError(f"no scores to refresh under {self.history.path}")
        included_until, scores = latest
        scores = scores.withColumn("refreshed", F.lit(False))
        late = sources.cost_ntiles.where(F.col("loaded_at") > F.lit(included_until))
        last = late.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
        if last is None:
            return scores
        providers = late.select("providerid").distinct()
        kept = scores.join(providers, "providerid", "left_anti")
        replaced = ScoringPlan(of_providers(sources, providers), self.config).published
        return self._keep(
            EPOCH + dt.timedelta(microseconds=last), kept.unionByName(replaced.withColumn("refreshed", F.lit(True)))
        )

    def _keep(self, included_until: dt.datetime, scores: DataFrame) -> DataFrame:
        self.history.add(included_until, scores)
        return self.history.latest()[1]
