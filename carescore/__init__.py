"""Provider composite scoring on Spark.

The package turns raw provider, specialty, cost, experience and quality
snapshots into one composite score per provider, care category and payer
group, plus the audits that check a finished run.  Every step is a
DataFrame transformation, so Catalyst plans the joins and aggregations and
the work scales with the cluster.
"""

from carescore.config import DEFAULT_CONFIG, LevelWeights, ScoringConfig

__all__ = ["DEFAULT_CONFIG", "LevelWeights", "ScoringConfig"]
