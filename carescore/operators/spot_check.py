"""Look up rows of any scoring stage by any of its columns."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carescore.operators.pillars import PILLARS
from carescore.operators.scoring import MISSING_COLUMNS

#: Columns of the stages, in the order in which they come up.
STAGE_COLUMNS = {
    "providerid": "bigint",
    "ismddo": "boolean",
    **dict.fromkeys(
        ("specialtyid", "specialtycode", "rollup_category_key", "rollup_category", "level", "payergroupnumber"), "string"
    ),
    **dict.fromkeys(PILLARS, "double"),
    "scoreflag": "string",
    **dict.fromkeys((*MISSING_COLUMNS.values(), "missingscores", "den"), "int"),
    **dict.fromkeys(
        ("num", "compscore", "avgtop4fm", "avgbhcompscore", "avgtop4ped", "avgtop5uncat", "officevisitscore"), "double"
    ),
}


def _value(stage: DataFrame, column: str) -> Column:
    """A stage's value; pillars held as text become numbers, blanks NULL, and absent columns NULL."""
    if column not in stage.columns:
        return F.lit(None).cast(STAGE_COLUMNS[column])
    if STAGE_COLUMNS[column] == "double":
        return F.col(column).try_cast("double")
    return F.col(column).cast(STAGE_COLUMNS[column])


def stage_rows(stages: Mapping[str, DataFrame], conditions: Mapping[str, object]) -> DataFrame:
    """The rows of the given stages that meet all conditions (a value per column; None finds NULL).

    A stage without a condition's column gives no row.  A column that no
    stage can have raises a ValueError.
    """
    unknown = [c for c in conditions if c not in STAGE_COLUMNS]
    if unknown:
        raise ValueError(f"no stage has the columns {unknown}")
    found = []
    for name, stage in stages.items():
        rows = stage.select(F.lit(name).alias("stage"), *[_value(stage, c).alias(c) for c in STAGE_COLUMNS])
        for column, value in conditions.items():
            held = F.lit(column in stage.columns)
            rows = rows.where(held & F.col(column).eqNullSafe(F.lit(value).cast(STAGE_COLUMNS[column])))
        found.append(rows)
    return functools.reduce(DataFrame.unionByName, found)
