"""How many tasks share a table, so that larger tables mean more tasks and not larger ones.

Spark joins small shuffle partitions by their compressed size.  Rows of
providers compress to a small part of the memory that gathering, hashing or
sorting them takes, so the tasks that do this are counted by rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Providers, with all that is joined to them, per task.
PROVIDERS_PER_TASK = 50_000
#: Scores per task.
SCORES_PER_TASK = 250_000


def tasks_for(table: DataFrame, rows_per_task: int, least: int | None = None) -> int:
    """Tasks that take rows_per_task rows of table each, at least the session's shuffle partitions or the given number.

    The rows are counted, which takes only the footers of a table that is read from Parquet as it is.
    With fewer tasks than shuffle partitions, Spark would deal out the rows again for a join.
    """
    if least is None:
        least = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-table.count() // rows_per_task))
