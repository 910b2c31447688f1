"""Health counts of each raw log delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import ingest


def repeats(df: DataFrame) -> DataFrame:
    """One row, ``repeats``: rows minus distinct rows (all columns, nulls equal)."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeats"))
    )


def delivery_quality(
    raw_api: DataFrame, raw_cdn: DataFrame, api_lines: DataFrame, cdn_lines: DataFrame, apps: DataFrame
) -> DataFrame:
    """Per source: rows, filtered out, malformed, accepted and exact repeats."""
    kept = ingest.search_request_predicate(raw_api)
    api_cols = raw_api.columns
    tagged = raw_api.select(*[F.col(c).alias(f"_raw_{c}") for c in api_cols], kept.alias("_kept"))
    classified = ingest.classify_search_requests(tagged, apps, keep=["_kept"])
    api_counts = classified.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(~F.col("_kept"), 1).otherwise(0)).alias("filtered"),
        F.sum(F.when(F.col("_kept") & F.col("reason").isNotNull(), 1).otherwise(0)).alias("malformed"),
    )
    cdn_counts = ingest.classify_fetches(raw_cdn).agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(0).alias("filtered"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).alias("malformed"),
    )
    api_line_counts = ingest.classify_search_lines(api_lines, apps).agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(0).alias("filtered"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).alias("malformed"),
    )
    cdn_line_counts = ingest.classify_fetch_lines(cdn_lines).agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(0).alias("filtered"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).alias("malformed"),
    )
    parts = []
    for source, counts, raw in [
        ("api_requests", api_counts, raw_api),
        ("cdn_requests", cdn_counts, raw_cdn),
        ("api_log_lines", api_line_counts, api_lines),
        ("cdn_log_lines", cdn_line_counts, cdn_lines),
    ]:
        counts = counts.select(
            F.lit(source).alias("source"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.col("filtered"), F.lit(0)).cast("long").alias("filtered"),
            F.coalesce(F.col("malformed"), F.lit(0)).cast("long").alias("malformed"),
            repeats(raw).scalar().alias("repeats"),
        )
        parts.append(counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "source",
        "rows",
        "filtered",
        "malformed",
        (F.col("rows") - F.col("filtered") - F.col("malformed")).cast("long").alias("accepted"),
        F.col("repeats").cast("long"),
    )
