"""Declared schemas of the raw snapshots the scoring job receives.

Each source lists every column it carries, the columns the job uses (which
must be present with exactly the declared type) and its key column for the
intake profile.  patient_experience arrives with positional names; _c0 is the
provider and _c7 the overall score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SCORE_DECIMAL = DecimalType(18, 6)


@dataclass(frozen=True)
class SourceSchema:
    name: str
    columns: tuple[tuple[str, DataType], ...]
    used: tuple[str, ...]
    key: str

    @property
    def struct(self) -> StructType:
        return StructType([StructField(c, t, True) for c, t in self.columns])

    def type_of(self, column: str) -> DataType:
        return dict(self.columns)[column]


def _schema(name: str, key: str, used: tuple[str, ...], *columns: tuple[str, DataType]) -> SourceSchema:
    return SourceSchema(name, tuple(columns), used, key)


SOURCE_SCHEMAS: dict[str, SourceSchema] = {
    s.name: s
    for s in (
        _schema(
            "physicians", "providerid", ("providerid", "ismddo"),
            ("providerid", LongType()), ("npi", LongType()), ("ismddo", BooleanType()),
            ("credential", StringType()), ("practicename", StringType()), ("state", StringType()),
            ("zip", StringType()), ("updated_at", TimestampType()),
        ),
        _schema(
            "provider_specialties", "providerid", ("providerid", "specialtyid"),
            ("providerid", LongType()), ("specialtyid", IntegerType()), ("primaryind", BooleanType()),
            ("effective_date", DateType()),
        ),
        _schema(
            "specialties", "specialtyid", ("specialtyid", "specialtycode"),
            ("specialtyid", IntegerType()), ("specialtycode", StringType()), ("specialtydesc", StringType()),
            ("specialtygroup", StringType()),
        ),
        _schema(
            "specialty_rollups", "specialtyid", ("specialtyid", "rollup_category_key", "rollup_category"),
            ("specialtyid", IntegerType()), ("rollup_category_key", IntegerType()), ("rollup_category", StringType()),
        ),
        _schema(
            "care_levels", "rollup_category_key", ("rollup_category_key", "level"),
            ("rollup_category_key", IntegerType()), ("level", IntegerType()), ("effective_date", DateType()),
        ),
        _schema(
            "cost_ntiles", "providerid", ("providerid", "specialtyid", "payergroup", "bestcomparativentile", "loaded_at"),
            ("providerid", LongType()), ("specialtyid", IntegerType()), ("payergroup", StringType()),
            ("market", StringType()), ("episodecount", IntegerType()), ("bestcomparativentile", IntegerType()),
            ("loaded_at", TimestampType()),
        ),
        _schema(
            "aoc_scores", "providerid", ("providerid", "domainscore"),
            ("providerid", LongType()), ("specialtyid", IntegerType()), ("domain", StringType()),
            ("domainscore", SCORE_DECIMAL),
        ),
        _schema(
            "experience_ranks", "providerid", ("providerid", "rollup_category_key", "rollup_category", "rank_combined"),
            ("providerid", LongType()), ("rollup_category_key", IntegerType()), ("rollup_category", StringType()),
            ("rank_combined", IntegerType()), ("case_volume", IntegerType()),
        ),
        _schema(
            "patient_experience", "_c0", ("_c0", "_c7"),
            ("_c0", LongType()), ("_c1", StringType()), ("_c2", IntegerType()), ("_c3", IntegerType()),
            ("_c4", IntegerType()), ("_c5", IntegerType()), ("_c6", IntegerType()), ("_c7", IntegerType()),
            ("_c8", StringType()), ("_c9", StringType()),
        ),
        _schema(
            "quality_scores", "providerid", ("providerid", "avgmeasurescore"),
            ("providerid", LongType()), ("avgmeasurescore", SCORE_DECIMAL), ("measurecount", IntegerType()),
        ),
        _schema(
            "office_visit_roster", "providerid", ("providerid",),
            ("providerid", LongType()), ("visitcount", IntegerType()), ("practicezip", StringType()),
        ),
        _schema(
            "quality_domain_details", "providerid", ("npi", "providerid", "measures", "avgmeasurescore", "domain"),
            ("npi", LongType()), ("providerid", LongType()), ("measures", IntegerType()),
            ("avgmeasurescore", SCORE_DECIMAL), ("performancemeasurescore", SCORE_DECIMAL), ("domain", StringType()),
        ),
    )
}

# The eleven sources of a scoring run, in the order they are first used.
SCORING_SOURCES: tuple[str, ...] = (
    "physicians", "provider_specialties", "specialties", "specialty_rollups", "care_levels", "cost_ntiles",
    "aoc_scores", "experience_ranks", "patient_experience", "quality_scores", "office_visit_roster",
)
