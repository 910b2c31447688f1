"""Streaming ingestion of the text access logs.

New log files are read as a stream of lines.  Every micro-batch is parsed
with the same expressions as the batch jobs; accepted rows are appended to a
table and rejected lines to a quarantine.  Each micro-batch writes its own
``batch=<id>`` folder with overwrite, and the stream's checkpoint records
progress, so a restart replays at most the unfinished batch and rewrites the
same folder: no line is lost and none is written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import seconds_to_ts
from ..operators import ingest

LINE_SCHEMA = "value string"
SEARCH_ROWS_SCHEMA = "value string, ip string, ts timestamp, keyword string, app_name string"
FETCH_ROWS_SCHEMA = "value string, ip string, ts timestamp, url string"
QUARANTINE_SCHEMA = "value string, reason string"


def read_line_stream(spark: SparkSession, source: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """A stream of ``value`` lines from files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "parquet":
        return reader.parquet(source)
    return reader.text(source)


def _split_writer(
    classify: Callable[[DataFrame], DataFrame], accepted_cols: list, table_path: str, quarantine_path: str
) -> Callable[[DataFrame, int], None]:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = classify(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows.filter(F.col("reason").isNull()).select(*accepted_cols).write.mode(
                "overwrite"
            ).parquet(f"{table_path}/batch={batch_id}")
            rows.filter(F.col("reason").isNotNull()).select("value", "reason").write.mode(
                "overwrite"
            ).parquet(f"{quarantine_path}/batch={batch_id}")
        finally:
            rows.unpersist()

    return write_batch


def _run(lines: DataFrame, writer, checkpoint_path: str, wait: bool = True):
    query = (
        lines.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def ingest_search_stream(
    lines: DataFrame, apps: DataFrame, table_path: str, quarantine_path: str, checkpoint_path: str, wait: bool = True
):
    """Run the search-log stream until the available input is consumed."""
    writer = _split_writer(
        lambda b: ingest.classify_search_lines(b, apps),
        ["value", "ip", seconds_to_ts(F.col("sec")).alias("ts"), "keyword", "app_name"],
        table_path,
        quarantine_path,
    )
    return _run(lines, writer, checkpoint_path, wait)


def ingest_fetch_stream(
    lines: DataFrame, table_path: str, quarantine_path: str, checkpoint_path: str, wait: bool = True
):
    """Run the CDN-log stream until the available input is consumed."""
    writer = _split_writer(
        ingest.classify_fetch_lines,
        ["value", "ip", seconds_to_ts(F.col("sec")).alias("ts"), "url"],
        table_path,
        quarantine_path,
    )
    return _run(lines, writer, checkpoint_path, wait)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by a stream's micro-batches, without the batch column."""
    from ..sources.storage import path_exists

    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    return spark.read.schema(schema).parquet(path).select(*empty.columns)
