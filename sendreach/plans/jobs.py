"""The two whole jobs: reach from Parquet exports and reach from text logs.

Each job reads the search-API and CDN logs, keeps malformed input out of the
joins, computes reach per (url, keyword, app_name) with the fused plan of
:func:`sendreach.operators.reach.reach`, stores the reach table (cutting the
lineage, so a lost executor never forces a rerun from the raw logs), and
writes the report lines as unordered text files.  The output path must not
exist yet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.params import anchored_param
from ..operators import ingest, matching, reach as reach_ops, report
from ..sources import logs, storage


def parquet_job_stages(raw_api: DataFrame, raw_cdn: DataFrame, apps: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Searches, fetches and the left match frame of the Parquet job."""
    searches = ingest.searches_from_requests(raw_api, apps)
    fetches = ingest.normalize_fetches(raw_cdn)
    return searches, fetches, matching.match_frame(searches, fetches)


def text_job_stages(api_lines: DataFrame, cdn_lines: DataFrame, apps: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Searches, fetches and the left match frame of the text job."""
    searches = ingest.parse_search_lines(api_lines, apps).drop("value")
    fetches = ingest.parse_fetch_lines(cdn_lines).drop("value")
    return searches, fetches, matching.match_frame(searches, fetches)


def stored_stage(work: str):
    """A reach stage that stores the tagged send and receipt rows under ``work``."""

    def store(rows: DataFrame) -> DataFrame:
        return storage.checkpoint_table(rows, f"{work}/sends-and-receipts")

    return store


def _refuse_existing(spark: SparkSession, output_path: str) -> None:
    if storage.path_exists(spark, output_path):
        raise FileExistsError(f"output path already exists: {output_path}")


def reach_from_parquet(
    spark: SparkSession,
    api_path: str,
    cdn_path: str,
    apps: DataFrame,
    output_path: str,
    work_path: str | None = None,
    **options,
) -> DataFrame:
    """Run the Parquet job and return the stored reach table.

    ``options`` are passed to :func:`sendreach.operators.reach.reach`.
    """
    _refuse_existing(spark, output_path)
    raw_api = logs.read_log_table(spark, api_path)
    raw_cdn = logs.read_log_table(spark, cdn_path)
    _, _, frame = parquet_job_stages(raw_api, raw_cdn, apps)
    work = work_path or storage.fresh_folder(spark, "parquet-job")
    stored = storage.checkpoint_table(reach_ops.reach(frame, stage=stored_stage(work), **options), f"{work}/reach")
    storage.write_report(report.format_report(stored, "markdown"), output_path)
    return stored


def reach_by_corrected_rules(
    spark: SparkSession,
    api_path: str,
    cdn_path: str,
    apps: DataFrame,
    output_path: str,
    work_path: str | None = None,
) -> DataFrame:
    """Reach by the corrected rules beside the legacy answer, as a stored table.

    Only successful search requests count, parameters are read by their whole
    names, and each matching search and fetch is credited once.  The report
    at ``output_path`` has the keys with a positive corrected reach.
    """
    _refuse_existing(spark, output_path)
    raw_api = logs.read_log_table(spark, api_path)
    work = work_path or storage.fresh_folder(spark, "corrected-job")
    searches, fetches, legacy = parquet_job_stages(raw_api, logs.read_log_table(spark, cdn_path), apps)
    searches = ingest.searches_from_requests(raw_api, apps, strict=True, param=anchored_param)
    corrected = reach_ops.reach(
        matching.match_frame(searches, fetches), weighting="pair", stage=stored_stage(f"{work}/corrected")
    )
    original = reach_ops.reach(legacy, stage=stored_stage(f"{work}/legacy")).withColumnRenamed("reach", "original_reach")
    both = corrected.join(original, ["url", "keyword", "app_name"], "full").fillna(0, ["reach", "original_reach"])
    stored = storage.checkpoint_table(both, f"{work}/reach")
    storage.write_report(report.format_report(stored.filter(F.col("reach") > 0), "markdown"), output_path)
    return stored


def reach_from_text(
    spark: SparkSession,
    api_path: str,
    cdn_path: str,
    apps: DataFrame,
    output_path: str,
    min_partitions: int | None = None,
    work_path: str | None = None,
    **options,
) -> DataFrame:
    """Run the text job and return the stored reach table.

    Rejected lines of both logs are written to ``<work>/quarantine`` with a
    reason instead of entering the joins.
    """
    _refuse_existing(spark, output_path)
    api_lines = logs.read_log_lines(spark, api_path, min_partitions)
    cdn_lines = logs.read_log_lines(spark, cdn_path, min_partitions)
    work = work_path or storage.fresh_folder(spark, "text-job")
    ingest.quarantine_lines(api_lines, cdn_lines, apps).write.parquet(f"{work}/quarantine")
    _, _, frame = text_job_stages(api_lines, cdn_lines, apps)
    stored = storage.checkpoint_table(reach_ops.reach(frame, stage=stored_stage(work), **options), f"{work}/reach")
    storage.write_report(report.format_report(stored, "markdown"), output_path)
    return stored


def register_stage_views(searches: DataFrame, fetches: DataFrame, frame: DataFrame) -> list[str]:
    """Register every stage of a job as a temporary SQL view; return the names.

    Views: ``searches``, ``fetches``, ``sends``, ``receipts``,
    ``attributions`` and ``links``, each with ``ts`` as a timestamp.
    """
    stages = {
        "searches": searches,
        "fetches": fetches,
        "sends": matching.match_sends(frame),
        "receipts": matching.find_receipts(frame),
        "attributions": matching.attribute_sends(frame),
        "links": matching.link_receipts(frame),
    }
    for name, df in stages.items():
        ingest.with_ts(df).createOrReplaceTempView(name)
    return list(stages)


def stage_row_counts(spark: SparkSession, searches: DataFrame, fetches: DataFrame, frame: DataFrame) -> DataFrame:
    """Register the stage views and return the number of rows of each: ``stage, rows``.

    Sends, attributions and links stand for many rows each in the match frame,
    so they are counted from it; no view is read to count its rows.
    """
    names = register_stage_views(searches, fetches, frame)
    pairs = F.col("n_s") * F.col("n_f")
    one = F.count(F.lit(1))
    counts = {
        "searches": searches.select(one),
        "fetches": fetches.select(one),
        "sends": frame.select(F.sum(pairs)),
        "receipts": frame.filter(F.col("m") == 0).select(F.sum("n_f")),
        "attributions": frame.select(F.sum(pairs * F.col("m"))),
        "links": reach_ops.reach(frame).select(F.sum("reach")),
    }
    rows = [counts[name].toDF("rows").select(F.lit(name).alias("stage"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows")) for name in names]
    return reduce(DataFrame.unionByName, rows)


__all__ = [
    "parquet_job_stages",
    "stored_stage",
    "reach_from_parquet",
    "reach_from_text",
    "register_stage_views",
    "stage_row_counts",
    "text_job_stages",
]
