"""The cost pillar stream, stopped and restarted, ends where the batch result does."""

import datetime as dt

import pytest
from helpers import assert_same_bag
from pyspark.sql import functions as F

from carescore.sources.schemas import SOURCE_SCHEMAS
from carescore.streaming import cost_pillar_updates, current_cost_pillars, start_cost_pillar_stream


def _cost_rows(month: int, rows):
    loaded = dt.datetime(2024, month, 3, tzinfo=dt.timezone.utc)
    return [(p, s, g, "M1", 1, n, loaded) for p, s, g, n in rows]


# Made-up cost loads: the last one arrives after the snapshot period.
LOADS = [
    _cost_rows(1, [(1, 10, "001", 85), (1, 10, "001", 9), (2, 10, None, 40), (2, 10, "", 7)]),
    _cost_rows(2, [(1, 10, "001", 100), (1, 11, "MLP", None), (3, 12, "UPG", 55)]),
    _cost_rows(5, [(1, 10, "001", 90), (1, 11, "MLP", 5), (2, 10, None, 41)]),
]


@pytest.mark.parametrize("bytes_per_trigger", [1, 1 << 30])
def test_restart_neither_loses_nor_double_counts(spark, scratch, bytes_per_trigger):
    schema = SOURCE_SCHEMAS["cost_ntiles"].struct
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    spark.createDataFrame(LOADS[0], schema).coalesce(1).write.mode("append").parquet(landing)
    start_cost_pillar_stream(spark, landing, checkpoint, bytes_per_trigger).awaitTermination()
    for load in LOADS[1:]:
        spark.createDataFrame(load, schema).coalesce(1).write.mode("append").parquet(landing)
    start_cost_pillar_stream(spark, landing, checkpoint, bytes_per_trigger).awaitTermination()
    # Restarting with nothing new changes nothing.
    start_cost_pillar_stream(spark, landing, checkpoint, bytes_per_trigger).awaitTermination()

    everything = spark.createDataFrame([r for load in LOADS for r in load], schema)
    expected = cost_pillar_updates(everything)
    got = current_cost_pillars(spark, checkpoint)
    assert_same_bag(got.collect(), expected.collect())
    key_1 = got.where((F.col("providerid") == 1) & (F.col("specialtyid") == 10)).first()
    assert (key_1.cost_score, key_1.cost_rows) == (90, 4)
