"""Continuous send detection: a stream-stream interval join.

Both Parquet log exports are read as streams and normalized with the batch
expressions.  Sends are fetches 1 to 9 seconds after a search from the same
address.  As in the batch plan, the join key is ``(ip, bucket)`` with each
search placed in the two ten-second buckets its window reaches, so a busy
gateway address does not pile its join state onto one key.

Watermarks bound the join state: rows may arrive up to ``lateness`` after
rows with later event times and still match; state older than that (plus the
ten-second window) is dropped.  The Parquet file sink with a checkpoint gives
exactly-once output, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import seconds_to_ts
from ..operators import ingest
from ..sources.logs import decode_binary_columns

# How late a row may arrive, relative to rows with later event times.
DEFAULT_LATENESS = "8 hours"
SENDS_SCHEMA = "ip string, ts timestamp, url string"


def search_stream(spark: SparkSession, source: str, schema, apps: DataFrame) -> DataFrame:
    """Normalized searches (``ip, sec, keyword, app_name``) from a stream of API exports."""
    raw = decode_binary_columns(spark.readStream.schema(schema).parquet(source))
    return ingest.searches_from_requests(raw, apps)


def fetch_stream(spark: SparkSession, source: str, schema) -> DataFrame:
    """Normalized fetches (``ip, sec, url``) from a stream of CDN exports."""
    raw = decode_binary_columns(spark.readStream.schema(schema).parquet(source))
    return ingest.normalize_fetches(raw)


def stream_sends(searches: DataFrame, fetches: DataFrame, lateness: str = DEFAULT_LATENESS, window: int = 10) -> DataFrame:
    """The streaming join: one ``ip, ts, url`` row per matching pair."""
    first = F.floor(F.col("sec") / window)
    s = (
        searches.select(
            F.col("ip").alias("s_ip"),
            seconds_to_ts(F.col("sec")).alias("s_ts"),
            F.explode(F.array(first, first + 1)).alias("s_jb"),
        )
        .withWatermark("s_ts", lateness)
    )
    f = fetches.select(
        "ip", seconds_to_ts(F.col("sec")).alias("ts"), "url", first.alias("jb")
    ).withWatermark("ts", lateness)
    cond = (
        (f["ip"] == s["s_ip"])
        & (f["jb"] == s["s_jb"])
        & (f["ts"] > s["s_ts"])
        & (f["ts"] < s["s_ts"] + F.expr(f"INTERVAL {int(window)} SECONDS"))
    )
    return f.join(s, cond, "inner").select("ip", "ts", "url")


def run_send_detection(sends: DataFrame, sink_path: str, checkpoint_path: str, wait: bool = True):
    """Append sends to a Parquet table exactly once, until the input is consumed."""
    query = (
        sends.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query
