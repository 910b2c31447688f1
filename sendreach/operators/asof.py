"""Carrying the latest earlier value of a key forward in time, without pairing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import SECONDS_PER_DAY


def latest_earlier(rows: DataFrame, key: str, value: str, out: str, chunk: int = SECONDS_PER_DAY) -> DataFrame:
    """``rows`` with ``out``: ``value`` of the latest row of the same ``key`` at an earlier ``sec``.

    Rows whose ``value`` is null are passed over; a value that may itself be
    null must come in a struct.  ``rows`` needs one row for each key and
    second.  A key's rows are split by time chunk: a window looks back within
    the chunk, and the last value of each chunk is carried to the later ones,
    so a popular key never meets in one task.
    """
    rows = rows.withColumn("_chunk", F.floor(F.col("sec") / chunk)).repartition(key, "_chunk")
    within = Window.partitionBy(key, "_chunk").orderBy("sec").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(key, "_chunk").agg(
        F.max(F.when(F.col(value).isNotNull(), F.struct("sec", F.col(value).alias("value")))).alias("_end")
    )
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_chunk", F.last("_end", ignorenulls=True).over(earlier)["value"].alias("_carried"))
    near = F.last(value, ignorenulls=True).over(within)
    return (
        rows.withColumn("_near", near)
        .join(carried, [key, "_chunk"])
        .withColumn(out, F.coalesce("_near", "_carried"))
        .drop("_near", "_carried", "_chunk")
    )
