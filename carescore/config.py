"""Scoring constants: weights, eligibility inputs, cohorts and defaults.

Everything the scoring rules depend on lives in one frozen ScoringConfig so
that a rescoring run only has to pass a different value.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class LevelWeights:
    """Weights of the five pillars for one level of care; each row sums to 1."""

    level: int
    relex: Decimal
    cqm: Decimal
    pe: Decimal
    aoc: Decimal
    cost: Decimal

    def __post_init__(self) -> None:
        for name in ("relex", "cqm", "pe", "aoc", "cost"):
            value = Decimal(str(getattr(self, name)))
            if value != value.quantize(Decimal("0.01")) or not Decimal(0) <= value <= Decimal(1):
                raise ValueError(f"weight {name}={value} of level {self.level} must be in 0..1 with two decimals")
            object.__setattr__(self, name, value.quantize(Decimal("0.01")))
        total = self.relex + self.cqm + self.pe + self.aoc + self.cost
        if total != Decimal("1.00"):
            raise ValueError(f"weights of level {self.level} sum to {total}, not 1")

    def as_row(self) -> tuple:
        return (self.level, self.relex, self.cqm, self.pe, self.aoc, self.cost)


# Weights per level of care, in the order relex, CQM, PE, AOC, cost.
DEFAULT_WEIGHTS: tuple[LevelWeights, ...] = (
    LevelWeights(1, Decimal("0.20"), Decimal("0.35"), Decimal("0.15"), Decimal("0.10"), Decimal("0.20")),
    LevelWeights(2, Decimal("0.35"), Decimal("0.30"), Decimal("0.05"), Decimal("0.10"), Decimal("0.20")),
    LevelWeights(3, Decimal("0.45"), Decimal("0.45"), Decimal("0.00"), Decimal("0.10"), Decimal("0.00")),
    LevelWeights(4, Decimal("0.60"), Decimal("0.00"), Decimal("0.25"), Decimal("0.00"), Decimal("0.15")),
)


@dataclass(frozen=True)
class ScoringConfig:
    """All constants of the scoring rules, with the production values as defaults."""

    weights: tuple[LevelWeights, ...] = DEFAULT_WEIGHTS
    # Categories in which a provider who is not an MD/DO is scored at level 4.
    level4_override_keys: tuple[str, ...] = ("461", "485", "304", "266", "99", "102", "148", "166")
    override_level: str = "4"
    # The six payer groups every payer-less row and every office-visit score is copied to.
    payer_groups: tuple[str, ...] = ("001", "003", "005", "524", "MLP", "UPG")
    office_visit_category: str = "OFFICE VISIT"
    office_visit_key: str = "485"
    # Office-visit cohorts by care-category key.
    bh_keys: tuple[int, ...] = (515,)
    fm_keys: tuple[int, ...] = tuple(range(486, 496))
    peds_keys: tuple[int, ...] = tuple(range(496, 505))
    # Levels at which a row is scored and the pillars that must then be positive.
    # A rule marked True applies to MD/DO providers only; AOC is never required.
    eligibility_rules: tuple[tuple[str, bool, tuple[str, ...]], ...] = (
        ("1", True, ("relex_score", "cqm_final", "pe_score", "cost_score")),
        ("2", True, ("relex_score", "cqm_final", "cost_score")),
        ("3", True, ("relex_score", "cqm_final")),
        ("4", False, ("relex_score", "pe_score", "cost_score")),
    )
    fm_top_k: int = 4
    peds_top_k: int = 4
    uncat_top_k: int = 5
    # Values taken by an absent pillar.
    relex_default: int = 0
    pe_default: int = 61
    cost_default: int = 0
    cqm_default: Decimal = Decimal("0.61")
    aoc_default: Decimal = Decimal("0")
    # Patient-experience score that is read as the default instead.
    pe_recode_from: int = 50
    pe_recode_to: int = 61
    # Collapse pillars by text order (the production rule) or by numeric order.
    text_order_max: bool = True
    published_scale: int = 100

    def with_weights(self, weights: tuple[LevelWeights, ...]) -> "ScoringConfig":
        levels = sorted(w.level for w in weights)
        if len(set(levels)) != len(levels):
            raise ValueError("each level may have only one row of weights")
        return replace(self, weights=tuple(weights))

    def with_numeric_max(self) -> "ScoringConfig":
        return replace(self, text_order_max=False)

    @property
    def top_k(self) -> int:
        return max(self.fm_top_k, self.peds_top_k, self.uncat_top_k)


DEFAULT_CONFIG = ScoringConfig()
