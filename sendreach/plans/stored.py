"""Clean, day-partitioned searches and fetches tables with quarantines.

Each writer classifies the raw export once, writes accepted rows partitioned
by UTC day and rejected rows (with their original columns and a reason) to a
quarantine.  Both outputs go to new folders; a path that exists is refused, so
no delivery is ever replaced or added to by accident.  Every input row lands in
exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import seconds_to_day, seconds_to_ts
from ..operators import convert, ingest, privacy, receivers
from ..sources.storage import checkpoint_table, fresh_folder, path_exists

SEARCHES_SCHEMA = "ip string, ts timestamp, keyword string, app_name string, day date"
FETCHES_SCHEMA = "ip string, ts timestamp, url string, day date"
#: Most files that one day's rows are written to.
DAY_FILES = 64


def _write_split(classified: DataFrame, accepted_cols, raw_cols, table_path: str, quarantine_path: str) -> None:
    classified = checkpoint_table(classified, fresh_folder(classified.sparkSession, "classified"))
    good = classified.filter(F.col("reason").isNull()).select(
        *accepted_cols,
        seconds_to_day(F.col("sec")).alias("day"),
    )
    # One day's rows go to few tasks, so that no task writes a file for every day.
    good = good.repartition("day", F.pmod(F.hash("ip"), F.lit(DAY_FILES)))
    good.write.partitionBy("day").parquet(table_path)
    classified.filter(F.col("reason").isNotNull()).select(*raw_cols, "reason").write.parquet(quarantine_path)


def store_searches(
    spark: SparkSession, raw_api: DataFrame, apps: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write the searches table and its quarantine; return the stored table.

    Only rows kept by the search-request filter are considered; of those,
    rows the normalization rejects go to the quarantine with their seven
    original columns.
    """
    filtered = ingest.filter_search_requests(raw_api)
    raw_cols = filtered.columns
    renamed = filtered.select(*[F.col(c).alias(f"_raw_{c}") for c in raw_cols])
    classified = ingest.classify_search_requests(renamed, apps, keep=renamed.columns)
    _write_split(
        classified,
        ["ip", seconds_to_ts(F.col("sec")).alias("ts"), "keyword", "app_name"],
        [F.col(f"_raw_{c}").alias(c) for c in raw_cols],
        table_path,
        quarantine_path,
    )
    return spark.read.schema(SEARCHES_SCHEMA).parquet(table_path)


def store_fetches(spark: SparkSession, raw_cdn: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the fetches table and its quarantine; return the stored table.

    Rows whose time is missing or malformed go to the quarantine with their
    nine original columns (binary ones as UTF-8 text).
    """
    raw_cols = raw_cdn.columns
    renamed = raw_cdn.select(*[F.col(c).alias(f"_raw_{c}") for c in raw_cols])
    # The raw columns are carried under new names so they cannot clash with
    # the parsed ones; positional parsing reads them by the same ordinals.
    classified = ingest.classify_fetches(renamed, keep=renamed.columns)
    _write_split(
        classified,
        ["ip", seconds_to_ts(F.col("sec")).alias("ts"), "url"],
        [F.col(f"_raw_{c}").alias(c) for c in raw_cols],
        table_path,
        quarantine_path,
    )
    return spark.read.schema(FETCHES_SCHEMA).parquet(table_path)


DAILY_RECEIVERS_SCHEMA = "app_name string, receipts long, receivers binary, day date"


def read_daily_receivers(spark: SparkSession, path: str) -> DataFrame:
    """The stored summary of receivers per app and day."""
    return spark.read.schema(DAILY_RECEIVERS_SCHEMA).parquet(path)


def add_daily_receivers(spark: SparkSession, frame: DataFrame, path: str) -> None:
    """Add the days after the last stored one to the summary of receivers in ``path``.

    ``frame`` is a match frame over all logs so far, since receipts count for
    sends of any earlier day.  Days that are stored already stay as they are.
    """
    days = receivers.daily_receivers(frame)
    if path_exists(spark, path):
        last = read_daily_receivers(spark, path).agg(F.max("day")).first()[0]
        if last is not None:
            days = days.filter(F.col("day") > F.lit(last))
    days.repartition("day").write.mode("append").partitionBy("day").parquet(path)


def convert_text_logs(api_lines: DataFrame, cdn_lines: DataFrame, path: str) -> DataFrame:
    """Write text logs in the layout of the Parquet exports; return the parts of all lines that fit.

    ``<path>/api_requests.parquet`` and ``<path>/cdn_requests.parquet`` can be
    read by every job on the exports; lines that do not fit their layout go to
    ``<path>/quarantine`` as they are.
    """
    rows = convert.parsed_lines(api_lines, "api").unionByName(convert.parsed_lines(cdn_lines, "cdn"))
    rows = checkpoint_table(rows, f"{path}/lines")
    good = rows.filter("fits").drop("fits", "value")
    convert.as_api_requests(good.filter("log = 'api'")).write.parquet(f"{path}/api_requests.parquet")
    convert.as_cdn_requests(good.filter("log = 'cdn'")).write.parquet(f"{path}/cdn_requests.parquet")
    rows.filter("NOT fits").select("log", "value").write.parquet(f"{path}/quarantine")
    return good


def write_pseudonymised_logs(api: DataFrame, cdn: DataFrame, key: bytes, path: str) -> DataFrame:
    """Write copies of both exports with pseudonyms for addresses; return that of the CDN log."""
    privacy.with_pseudonyms(api, key).write.parquet(f"{path}/api_requests.parquet")
    return checkpoint_table(privacy.with_pseudonyms(cdn, key), f"{path}/cdn_requests.parquet")
