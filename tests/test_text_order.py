"""The integer key orders values as their decimal text does."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carescore.functions import decimal_text_key, int_text_key, text_max_int

INTS = st.integers(min_value=-(2**31), max_value=2**31 - 1)


@settings(max_examples=20, deadline=None)
@given(st.lists(INTS, min_size=1, max_size=60))
def test_key_order_is_text_order(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    keyed = [(r.v, r.k) for r in df.select("v", int_text_key(F.col("v")).alias("k")).collect()]
    assert [v for v, _ in sorted(keyed, key=lambda vk: vk[1])] == sorted(values, key=str)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.decimals(-(10**12) + 1, 10**12 - 1, places=6), min_size=1, max_size=60))
def test_decimal_key_order_is_text_order(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,6)")
    rows = df.select(F.col("v").cast("string").alias("text"), decimal_text_key(F.col("v")).alias("k")).collect()
    assert [r.text for r in sorted(rows, key=lambda r: r.k)] == sorted(r.text for r in rows)


def test_text_max_ignores_nulls(spark):
    df = spark.createDataFrame([(1, 9), (1, 85), (1, 100), (1, None), (2, None)], "g int, v int")
    got = {r.g: r.m for r in df.groupBy("g").agg(text_max_int(F.col("v")).alias("m")).collect()}
    assert got == {1: 9, 2: None}
