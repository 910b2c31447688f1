"""Sessions: runs of searches and sends of one address with short gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import seconds_to_day, seconds_to_ts

SESSION_GAP = 300


def session_events(searches: DataFrame, matched: DataFrame) -> DataFrame:
    """Searches and sends as one table: ``ip, sec, keyword, app_name, url, searches, sends``.

    ``matched`` holds fetches with their match counts; each send counts once,
    however many searches match it.  Equal rows are added up.
    """
    s = searches.groupBy("ip", "sec", "keyword", "app_name").agg(F.count(F.lit(1)).alias("searches"))
    f = matched.filter(F.col("m") > 0).groupBy("ip", "sec", "url").agg(F.sum("n_f").alias("sends"))
    return s.unionByName(f, allowMissingColumns=True)


def send_sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """One row per session of each address.

    Within a UTC day, an event less than ``gap`` seconds after the one before
    it belongs to the same session.  Sessions are found over the distinct
    seconds of an address and day, so even a busy gateway brings at most
    86,400 rows together; its events join their session by second.
    """
    seconds = events.select("ip", "sec", seconds_to_day(F.col("sec")).alias("day")).distinct()
    by_time = Window.partitionBy("ip", "day").orderBy("sec")
    before = F.lag("sec").over(by_time)
    opens = F.when(before.isNull() | (F.col("sec") - before >= gap), F.col("sec"))
    seconds = seconds.withColumn("_opens", opens).select(
        "ip", "sec", "day", F.last("_opens", ignorenulls=True).over(by_time).alias("start")
    )
    distinct = [("keyword", "keywords"), ("app_name", "apps"), ("url", "images")]
    return (
        events.join(seconds, ["ip", "sec"])
        .groupBy("ip", "day", "start")
        .agg(
            F.max("sec").alias("end"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("searches", "sends")],
            *[F.countDistinct(c).alias(name) for c, name in distinct],
        )
        .select(
            "ip", "day", seconds_to_ts(F.col("start")).alias("start_ts"), seconds_to_ts(F.col("end")).alias("end_ts"),
            "searches", "sends", *[name for _, name in distinct],
        )
    )
