"""Checked reads of the raw sources.

A source is read with its declared schema.  Before that, the file's own
schema is compared with the declaration: a used column that is missing or
has another type stops the run with SourceSchemaError instead of silently
reading NULLs.  Only Parquet footers are touched by the check.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carescore.sources.schemas import SCORING_SOURCES, SOURCE_SCHEMAS


class SourceSchemaError(ValueError):
    """A source lacks a used column or carries it with another type."""


def check_schema(name: str, found: Iterable) -> None:
    declared = SOURCE_SCHEMAS[name]
    actual = {f.name.lower(): f.dataType for f in found}
    for column in declared.used:
        if column not in actual:
            raise SourceSchemaError(f"source {name} has no column {column}")
        if actual[column] != declared.type_of(column):
            raise SourceSchemaError(
                f"source {name} column {column} is {actual[column].simpleString()}, "
                f"declared {declared.type_of(column).simpleString()}"
            )


def read_source(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one source from Parquet with its declared schema, after checking it.

    The file schema comes from the Parquet footers of the same read.  Used
    columns must match exactly; other declared columns are cast to their
    declared type, or read as NULL when the file lacks them.
    """
    declared = SOURCE_SCHEMAS[name]
    df = spark.read.parquet(path)
    check_schema(name, df.schema.fields)
    found = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for column, data_type in declared.columns:
        field = found.get(column)
        if field is None:
            columns.append(F.lit(None).cast(data_type).alias(column))
        elif field.dataType == data_type:
            columns.append(F.col(field.name).alias(column))
        else:
            columns.append(F.col(field.name).cast(data_type).alias(column))
    return df.select(*columns)


def source_paths(source_dir: str, names: Iterable[str] = SCORING_SOURCES) -> dict[str, str]:
    """Conventional layout: one `<name>.parquet` file or folder per source under source_dir."""
    root = source_dir.rstrip("/")
    return {name: f"{root}/{name}.parquet" for name in names}


@dataclass
class Sources:
    """The raw source DataFrames of one scoring run, by source name, and the paths of those read whole."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(f"no source {name}")

    def replace(self, **tables: DataFrame) -> "Sources":
        return Sources({**self.tables, **tables}, {n: p for n, p in self.paths.items() if n not in tables})


def load_sources(
    spark: SparkSession,
    source_dir: str | None = None,
    names: Iterable[str] = SCORING_SOURCES,
    paths: Mapping[str, str] | None = None,
) -> Sources:
    """Read the named sources, either from explicit paths or from `<source_dir>/<name>.parquet`."""
    names = tuple(names)
    located = dict(paths or {})
    if source_dir is not None:
        for name, path in source_paths(source_dir, names).items():
            located.setdefault(name, path)
    missing = [n for n in names if n not in located]
    if missing:
        raise ValueError(f"no path for sources {missing}")
    return Sources({name: read_source(spark, name, located[name]) for name in names}, {name: located[name] for name in names})
