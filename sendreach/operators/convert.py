"""Text access logs in the form of the Parquet exports, so that jobs on either can run over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before, between and after the four quotes of a line, by log.
HEAD = {"api": r"^([^ ]+) - -() \[([^\]]*)\] $", "cdn": r"^([^ ]+) - ([0-9]+) \[([^\]]*)\] $"}
TAIL = {"api": r"^ ([0-9]+(?:\.[0-9]+)?)$", "cdn": r"^()$"}
COUNTS = r"^ ([0-9]+) ([0-9]+) $"
REQUEST = r"(?s)^([^ ]+) (.*) HTTP/(.+)$"


def parsed_lines(lines: DataFrame, log: str) -> DataFrame:
    """Every line with its parts, verbatim, and whether it ``fits`` the layout of its ``log`` from start to end."""
    parts = F.split("value", '"', -1)
    part = lambda i: F.get(parts, F.lit(i))
    group = lambda text, pattern, i: F.regexp_extract(text, pattern, i)
    layout = [(0, HEAD[log]), (1, REQUEST), (2, COUNTS), (4, r"^ $"), (6, TAIL[log])]
    fits = F.size(parts) == 7
    for i, pattern in layout:
        fits = fits & part(i).rlike(pattern.replace("$", r"\z"))
    seconds = group(part(6), TAIL[log], 1).try_cast("decimal(30,9)")
    ms: Column = F.round(seconds * 1000).try_cast("int") if log == "api" else group(part(0), HEAD[log], 2).try_cast("int")
    return lines.select(
        "value",
        F.coalesce(fits, F.lit(False)).alias("fits"),
        F.lit(log).alias("log"),
        group(part(0), HEAD[log], 1).alias("ip"),
        group(part(0), HEAD[log], 3).alias("time"),
        group(part(1), REQUEST, 1).alias("method"),
        group(part(1), REQUEST, 2).alias("target"),
        group(part(2), COUNTS, 1).try_cast("int").alias("status"),
        group(part(2), COUNTS, 2).try_cast("long").alias("bytes"),
        part(3).alias("referer"),
        part(5).alias("ua"),
        ms.alias("ms"),
    )


def as_api_requests(rows: DataFrame) -> DataFrame:
    """Parsed search-API lines in the layout of the Parquet export."""
    mark = F.instr("target", "?")
    return rows.select(
        F.col("ip").alias("srcIP"), "method", F.col("time").alias("sTime"), F.col("ms").alias("latency"),
        F.substring_index("target", "?", 1).alias("api"),
        F.when(mark > 0, F.substr("target", mark + 1)).alias("params"),
        F.col("status").alias("code"),
    )


def as_cdn_requests(rows: DataFrame) -> DataFrame:
    """Parsed CDN lines in the layout of the Parquet export."""
    return rows.select("ip", F.col("ms").alias("resp_ms"), "method", "time", "status", F.col("target").alias("url"), "bytes", "referer", "ua")
