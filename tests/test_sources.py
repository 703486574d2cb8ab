"""Checked reads of the sources and the intake profile."""

import pytest
from pyspark.sql import functions as F

from carescore.sources import SourceSchemaError, read_source
from carescore.sources.intake import profile_source, source_intake_profile


def test_missing_used_column_fails(spark, data_dir, scratch):
    path = f"{scratch}/cost_ntiles.parquet"
    spark.read.parquet(f"{data_dir}/sf0.001/cost_ntiles.parquet").drop("payergroup").write.parquet(path)
    with pytest.raises(SourceSchemaError, match="payergroup"):
        read_source(spark, "cost_ntiles", path)


def test_mistyped_used_column_fails(spark, data_dir, scratch):
    path = f"{scratch}/quality_scores.parquet"
    table = spark.read.parquet(f"{data_dir}/sf0.001/quality_scores.parquet")
    table.withColumn("avgmeasurescore", F.col("avgmeasurescore").cast("double")).write.parquet(path)
    with pytest.raises(SourceSchemaError, match="avgmeasurescore"):
        read_source(spark, "quality_scores", path)


def test_unused_column_is_cast_to_its_declared_type(spark, data_dir, scratch):
    path = f"{scratch}/office_visit_roster.parquet"
    table = spark.read.parquet(f"{data_dir}/sf0.001/office_visit_roster.parquet")
    table.withColumn("visitcount", F.col("visitcount").cast("long")).drop("practicezip").write.parquet(path)
    df = read_source(spark, "office_visit_roster", path)
    assert [f.simpleString() for f in df.schema.fields] == ["providerid:bigint", "visitcount:int", "practicezip:string"]
    assert df.where(F.col("practicezip").isNotNull()).count() == 0


def test_intake_profile_counts(spark, data_dir):
    rows = {r.source: r for r in source_intake_profile(spark, f"{data_dir}/sf0.001").collect()}
    assert len(rows) == 12
    specialties = rows["specialties"]
    assert specialties.row_count == specialties.distinct_rows == specialties.distinct_keys
    assert all(r.distinct_rows <= r.row_count and r.distinct_keys <= r.row_count for r in rows.values())


def test_rows_that_differ_in_nulls_or_one_column_are_distinct(spark):
    rows = [(1, None, 7), (1, 7, None), (1, None, None), (None, 1, 7), (None, 1, 7), (2, 0, 7)]
    profile = profile_source("quality_scores", spark.createDataFrame(rows, "providerid bigint, a int, b int")).first()
    assert tuple(profile) == ("quality_scores", 6, 5, 2, 2)
