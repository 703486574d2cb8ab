"""Shared test helpers: made-up source tables and tolerant row comparison."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import SparkSession

from carescore.sources import Sources
from carescore.sources.intake import PROFILED_SOURCES
from carescore.sources.schemas import SOURCE_SCHEMAS

LOADED = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def make_sources(spark: SparkSession, tables: dict[str, list[dict]]) -> Sources:
    """Sources from row dicts; absent tables and columns are empty or NULL."""
    frames = {}
    for name in PROFILED_SOURCES:
        struct = SOURCE_SCHEMAS[name].struct
        rows = [tuple(r.get(c) for c in struct.fieldNames()) for r in tables.get(name, [])]
        frames[name] = spark.createDataFrame(rows, struct)
    return Sources(frames)


def provider_rows(
    providerid: int,
    ismddo: bool | None = True,
    specialtyid: int = 10,
    key: int = 99,
    category: str | None = None,
    relex: int | None = 80,
    cqm: str | None = "70",
    pe: int | None = 90,
    aoc: str | None = "50",
    cost: dict | None = None,
) -> dict[str, list[dict]]:
    """One made-up provider with one specialty reaching one category, and its five pillars."""
    category = category or f"CAT {key}"
    cost = {"001": [60]} if cost is None else cost
    rows: dict[str, list[dict]] = {
        "physicians": [{"providerid": providerid, "ismddo": ismddo}],
        "provider_specialties": [{"providerid": providerid, "specialtyid": specialtyid}],
        "experience_ranks": [],
        "patient_experience": [],
        "quality_scores": [],
        "aoc_scores": [],
        "cost_ntiles": [],
    }
    if relex is not None:
        rows["experience_ranks"].append(
            {"providerid": providerid, "rollup_category_key": key, "rollup_category": category, "rank_combined": relex}
        )
    if pe is not None:
        rows["patient_experience"].append({"_c0": providerid, "_c1": "2023H1", "_c2": 10, "_c7": pe})
    if cqm is not None:
        rows["quality_scores"].append({"providerid": providerid, "avgmeasurescore": Decimal(cqm)})
    if aoc is not None:
        rows["aoc_scores"].append({"providerid": providerid, "domain": "D1", "domainscore": Decimal(aoc)})
    for payer, ntiles in cost.items():
        for ntile in ntiles:
            rows["cost_ntiles"].append(
                {"providerid": providerid, "specialtyid": specialtyid, "payergroup": payer, "market": "M1",
                 "episodecount": 5, "bestcomparativentile": ntile, "loaded_at": LOADED}
            )
    return rows


def categories(*entries: tuple[int, int, str, int | None]) -> dict[str, list[dict]]:
    """Dimension rows from (specialtyid, key, category name, level or None)."""
    out: dict[str, list[dict]] = {"specialties": [], "specialty_rollups": [], "care_levels": []}
    seen = set()
    for specialtyid, key, name, level in entries:
        if specialtyid not in seen:
            out["specialties"].append({"specialtyid": specialtyid, "specialtycode": f"S{specialtyid}",
                                       "specialtydesc": "made up", "specialtygroup": "OTHER"})
            seen.add(specialtyid)
        out["specialty_rollups"].append({"specialtyid": specialtyid, "rollup_category_key": key, "rollup_category": name})
        if level is not None:
            out["care_levels"].append({"rollup_category_key": key, "level": level, "effective_date": dt.date(2024, 1, 1)})
    return out


def merge(*parts: dict[str, list[dict]]) -> dict[str, list[dict]]:
    out: dict[str, list[dict]] = {}
    for part in parts:
        for name, rows in part.items():
            out.setdefault(name, []).extend(rows)
    return out


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(float(v), 6)) if isinstance(v, (float, Decimal)) else (2, str(v)) for v in row
    )


def _same(a, b) -> bool:
    for u, v in zip(a, b, strict=True):
        if u is None or v is None:
            if u is not v:
                return False
        elif isinstance(u, float) or isinstance(v, float):
            if not math.isclose(float(u), float(v), rel_tol=1e-9, abs_tol=1e-12):
                return False
        elif isinstance(u, Decimal) or isinstance(v, Decimal):
            if Decimal(str(u)) != Decimal(str(v)):
                return False
        elif u != v:
            return False
    return True


def assert_same_bag(left: list, right: list) -> None:
    """Equal as bags of rows, doubles compared to a relative 1e-9."""
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    a = sorted((tuple(r) for r in left), key=_sort_key)
    b = sorted((tuple(r) for r in right), key=_sort_key)
    for x, y in zip(a, b):
        assert _same(x, y), f"{x} != {y}"


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the source tables of a folder as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*PROFILED_SOURCES, "quality_domains"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
