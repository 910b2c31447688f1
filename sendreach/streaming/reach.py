"""Continuous reach: both logs stream into tables by day, and reach follows the days that change.

Receipts credit sends of any age, so no watermark can bound what must be kept.
Spark's file sink stores the normalized rows exactly once, partitioned by day.
After each run, the days that gained rows are counted again from those tables
(see :class:`sendreach.plans.incremental.DailyReach`), so late rows count like
any other and the work of a run follows what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.incremental import DailyReach, with_day

SEARCHES_SCHEMA = "ip string, sec long, keyword string, app_name string, day long"
FETCHES_SCHEMA = "ip string, sec long, url string, day long"


def store_stream(rows: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Start adding what is new in a stream of rows with ``sec`` to the table in ``path``."""
    writer = with_day(rows).writeStream.format("parquet").partitionBy("day").option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start(path)


def follow_logs(spark: SparkSession, searches: DataFrame, fetches: DataFrame, state_path: str) -> DataFrame:
    """Take in all that is new in both streams and return the reach table so far.

    Call it again, on a schedule or in a loop, to go on from there; a call
    that was stopped is made good by the next one.
    """
    tables = {"searches": searches, "fetches": fetches}
    running = [store_stream(df, f"{state_path}/{name}", f"{state_path}/checkpoints/{name}") for name, df in tables.items()]
    for query in running:
        query.awaitTermination()
    daily = DailyReach(spark, f"{state_path}/reach")
    daily.update(
        spark.read.schema(SEARCHES_SCHEMA).parquet(f"{state_path}/searches"),
        spark.read.schema(FETCHES_SCHEMA).parquet(f"{state_path}/fetches"),
    )
    return daily.read()
