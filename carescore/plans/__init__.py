"""Plans: the scoring stages wired together, lazily or as a written, resumable run."""

from carescore.plans.scoring_plan import ScoringPlan, final_score_detail, published_scores
from carescore.plans.run import ScoringRun

__all__ = ["ScoringPlan", "ScoringRun", "final_score_detail", "published_scores"]
