"""Named queries over a folder of log tables.

Every function here takes a ``SparkSession`` and the path of a folder that
holds the log tables as Parquet (``api_requests``, ``cdn_requests``,
``api_log_lines``, ``cdn_log_lines`` and the ``apps`` lookup, each as
``<folder>/<name>.parquet``) and returns a DataFrame.  Times are returned as
``ts`` timestamps; ``day`` columns are UTC dates.

Queries that store tables, write reports or run streams keep their outputs
under the shared folder named by ``spark.checkpoint.dir`` (see
:mod:`sendreach.sources.storage`).  Stored tables get a new folder in each run;
reach state and stream checkpoints are keyed by the input folder, so a rerun
resumes them.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.decode import form_decode, repair_trailing_percent
from ..functions.params import anchored_param, substring_param
from ..functions.sql import register_sql_functions
from ..functions.times import log_time_seconds, seconds_to_ts
from ..operators import ingest, matching, quality, reach as reach_ops, receivers, report, rhythm, sessions, stats, suggestions, traffic
from ..operators.lookup import app_lookup, bounded_broadcast, with_app_known
from ..sources import logs, storage
from ..streaming import ingest as stream_ingest
from ..streaming import reach as stream_reach
from ..streaming import sends as stream_sends
from . import incremental, jobs, stored


# Layout of resumable state (daily reach state, stream checkpoints).  It is
# part of the state folder's key, so a run never resumes state written in
# another layout; change it whenever that layout changes.
STATE_LAYOUT = "layout-4"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a log folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_source(folder: str, name: str) -> str:
    """A glob naming the files of table ``name``, usable as a stream source."""
    return table_path(folder, name) + "*"


def _api(spark: SparkSession, folder: str) -> DataFrame:
    return logs.read_log_table(spark, table_path(folder, "api_requests"))


def _cdn(spark: SparkSession, folder: str) -> DataFrame:
    return logs.read_log_table(spark, table_path(folder, "cdn_requests"))


def _apps(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "apps"))


def _api_lines(spark: SparkSession, folder: str) -> DataFrame:
    return logs.read_log_lines(spark, table_path(folder, "api_log_lines"), fmt="parquet")


def _cdn_lines(spark: SparkSession, folder: str) -> DataFrame:
    return logs.read_log_lines(spark, table_path(folder, "cdn_log_lines"), fmt="parquet")


def _searches(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.searches_from_requests(_api(spark, folder), _apps(spark, folder))


def _fetches(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.normalize_fetches(_cdn(spark, folder))


def _parquet_stages(spark: SparkSession, folder: str):
    return jobs.parquet_job_stages(_api(spark, folder), _cdn(spark, folder), _apps(spark, folder))


def _frame(spark: SparkSession, folder: str) -> DataFrame:
    return _parquet_stages(spark, folder)[2]


def _stored_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Each fetch group with its match count, written once for summaries that need no keywords."""
    fetches = matching.matched_fetches(_searches(spark, folder), _fetches(spark, folder))
    return storage.checkpoint_table(fetches, storage.fresh_folder(spark, "matched-fetches"))


def _stored_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The match frame written once to the shared folder, for queries that read it twice or more."""
    return storage.checkpoint_table(_frame(spark, folder), storage.fresh_folder(spark, "match-frame"))


def _stored_app_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The match frame with the apps of searches but not their keywords, written once."""
    frame = matching.match_frame(_searches(spark, folder), _fetches(spark, folder), by=("app_name",))
    return storage.checkpoint_table(frame, storage.fresh_folder(spark, "app-frame"))


def _reach(spark: SparkSession, folder: str, **options) -> DataFrame:
    stage = jobs.stored_stage(storage.fresh_folder(spark, "reach"))
    return reach_ops.reach(_frame(spark, folder), stage=stage, **options)


# --- ingestion ----------------------------------------------------------------------


def decode_binary_cdn_table(spark: SparkSession, folder: str) -> DataFrame:
    """The CDN export with its binary text columns as UTF-8 strings."""
    return _cdn(spark, folder)


def filter_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Search requests of the API export by the legacy filter."""
    return ingest.filter_search_requests(_api(spark, folder))


def filter_search_requests_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Successful requests to any of the three search endpoints."""
    return ingest.filter_search_requests(_api(spark, folder), strict=True)


def normalize_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Searches of the Parquet job: ``ip, ts, keyword, app_name``."""
    return ingest.with_ts(_searches(spark, folder))


def normalize_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches of the Parquet job: ``ip, ts, url``."""
    return ingest.with_ts(_fetches(spark, folder))


def parse_log_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct time text of both exports with its parsed ``ts``."""
    api = _api(spark, folder)
    cdn = _cdn(spark, folder)
    texts = (
        api.select(F.col(api.columns[logs.API_POSITIONS["time"]]).alias("time_text"))
        .unionByName(cdn.select(F.col(cdn.columns[logs.CDN_POSITIONS["time"]]).alias("time_text")))
        .filter(F.col("time_text").isNotNull())
        .distinct()
    )
    return texts.select("time_text", seconds_to_ts(log_time_seconds(F.col("time_text"))).alias("ts"))


def _distinct_params(spark: SparkSession, folder: str) -> DataFrame:
    api = _api(spark, folder)
    params = F.col(api.columns[logs.API_POSITIONS["params"]])
    return api.select(params.alias("params")).filter(F.col("params").isNotNull()).distinct()


def extract_query_params(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ``q`` and ``app_id`` of each distinct query string, substring rule."""
    p = _distinct_params(spark, folder)
    return p.select(
        "params",
        substring_param(F.col("params"), "q").alias("q_raw"),
        substring_param(F.col("params"), "app_id").alias("app_id_raw"),
    )


def extract_query_params_anchored(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ``q`` and ``app_id`` of each distinct query string, whole-name rule."""
    p = _distinct_params(spark, folder)
    return p.select(
        "params",
        anchored_param(F.col("params"), "q").alias("q_raw"),
        anchored_param(F.col("params"), "app_id").alias("app_id_raw"),
    )


def decode_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw keyword decoded plainly and with the trailing-% repair."""
    raw = (
        _distinct_params(spark, folder)
        .select(substring_param(F.col("params"), "q").alias("q_raw"))
        .filter(F.col("q_raw").isNotNull())
        .distinct()
    )
    return raw.select(
        "q_raw",
        form_decode(F.col("q_raw")).alias("keyword"),
        form_decode(repair_trailing_percent(F.col("q_raw"))).alias("keyword_repaired"),
    )


def _decoded_app_ids(spark: SparkSession, folder: str) -> DataFrame:
    raw = _distinct_params(spark, folder).select(
        substring_param(F.col("params"), "app_id").alias("app_id_raw")
    )
    return (
        raw.filter(F.col("app_id_raw").isNotNull())
        .select(form_decode(F.col("app_id_raw")).alias("app_id"))
        .filter(F.col("app_id").isNotNull())
        .distinct()
    )


def resolve_app_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each app id seen in the search log with its name and whether it is known."""
    return with_app_known(_decoded_app_ids(spark, folder), "app_id", _apps(spark, folder))


def unknown_app_ids(spark: SparkSession, folder: str) -> DataFrame:
    """App ids carried by search requests but missing from the lookup, with counts."""
    req = ingest.filter_search_requests(_api(spark, folder))
    params = F.col(req.columns[logs.API_POSITIONS["params"]])
    ids = req.select(form_decode(substring_param(params, "app_id")).alias("app_id")).filter(
        F.col("app_id").isNotNull()
    )
    lookup = bounded_broadcast(app_lookup(_apps(spark, folder)))
    unknown = ids.join(lookup, ids["app_id"] == lookup["_app_id"], "left_anti")
    return unknown.groupBy("app_id").agg(F.count(F.lit(1)).cast("long").alias("searches"))


def sql_functions_over_api_log(spark: SparkSession, folder: str) -> DataFrame:
    """Time parser and keyword extractor called from SQL over the raw API log."""
    register_sql_functions(spark)
    _api(spark, folder).createOrReplaceTempView("api_requests")
    return spark.sql(
        """
        SELECT DISTINCT sTime, params,
               dateToLong(sTime) AS date_ms,
               getKeyFromUrl(params) AS keyword
        FROM api_requests
        WHERE sTime IS NOT NULL AND params IS NOT NULL
        """
    )


def parse_search_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted search-log lines: ``value, ip, ts, keyword, app_name``."""
    return ingest.with_ts(ingest.parse_search_lines(_api_lines(spark, folder), _apps(spark, folder)))


def parse_fetch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted CDN-log lines: ``value, ip, ts, url``."""
    return ingest.with_ts(ingest.parse_fetch_lines(_cdn_lines(spark, folder)))


def number_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of both text logs with an id unique within its log."""
    return ingest.number_lines(_api_lines(spark, folder), "api").unionByName(
        ingest.number_lines(_cdn_lines(spark, folder), "cdn")
    )


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected text-log line to a quarantine table and return it."""
    path = storage.fresh_folder(spark, "quarantine-malformed-lines")
    rejected = ingest.quarantine_lines(_api_lines(spark, folder), _cdn_lines(spark, folder), _apps(spark, folder))
    return storage.checkpoint_table(rejected, path)


def ingest_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, filtered, malformed, accepted and repeated per raw log."""
    return quality.delivery_quality(
        _api(spark, folder), _cdn(spark, folder), _api_lines(spark, folder), _cdn_lines(spark, folder), _apps(spark, folder)
    )


def store_searches_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the day-partitioned searches table and its quarantine; return the table."""
    base = storage.fresh_folder(spark, "store-searches-table")
    return stored.store_searches(spark, _api(spark, folder), _apps(spark, folder), f"{base}/searches", f"{base}/quarantine")


def store_fetches_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the day-partitioned fetches table and its quarantine; return the table."""
    base = storage.fresh_folder(spark, "store-fetches-table")
    return stored.store_fetches(spark, _cdn(spark, folder), f"{base}/fetches", f"{base}/quarantine")


def preview_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty searches, unordered, as printed for inspection."""
    return ingest.with_ts(_searches(spark, folder)).limit(20)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every stage of the Parquet job, by SQL over stage views."""
    searches, fetches, _ = _parquet_stages(spark, folder)
    return jobs.stage_row_counts(spark, searches, fetches, _stored_frame(spark, folder))


# --- matching stages ------------------------------------------------------------------


def match_sends(spark: SparkSession, folder: str) -> DataFrame:
    """One row per matching (search, fetch) pair: the fetch's ``ip, ts, url``."""
    return ingest.with_ts(matching.match_sends(_frame(spark, folder)))


def find_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch rows no search explains, repeats kept."""
    return ingest.with_ts(matching.find_receipts(matching.matched_fetches(_searches(spark, folder), _fetches(spark, folder))))


def find_receipts_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct fetch rows no search explains."""
    return ingest.with_ts(matching.find_receipts(matching.matched_fetches(_searches(spark, folder), _fetches(spark, folder)), distinct=True))


def attribute_sends(spark: SparkSession, folder: str) -> DataFrame:
    """Attributions with the legacy m-fold fan-out."""
    return ingest.with_ts(matching.attribute_sends(_frame(spark, folder)))


def attribute_sends_pairwise(spark: SparkSession, folder: str) -> DataFrame:
    """One attribution per matching (search, fetch) pair."""
    return ingest.with_ts(matching.attribute_sends(_frame(spark, folder), weighting="pair"))


def link_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Every (receipt, earlier attribution of the same url) link."""
    return ingest.with_ts(matching.link_receipts(_stored_frame(spark, folder)))


def attribute_first_search(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct fetch with one search from its address 1 to 2 s after it."""
    return stats.attribute_first_search(_searches(spark, folder), _fetches(spark, folder))


def count_one_sided_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per address, pairs with the fetch less than 10 s after the search (no lower bound)."""
    return stats.count_one_sided_pairs(_searches(spark, folder), _fetches(spark, folder))


def count_ip_join_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per address, the size of the plain join of searches and fetches."""
    return stats.count_ip_join_pairs(_searches(spark, folder), _fetches(spark, folder))


# --- reach ---------------------------------------------------------------------------------


def reach_from_parquet_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The Parquet job: writes its report and returns the stored reach table."""
    out = storage.fresh_folder(spark, "reach-from-parquet-logs")
    return jobs.reach_from_parquet(
        spark,
        table_path(folder, "api_requests"),
        table_path(folder, "cdn_requests"),
        _apps(spark, folder),
        f"{out}/report",
        work_path=out,
    )


def reach_from_text_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The text job: writes its report and quarantine, returns the stored reach table."""
    out = storage.fresh_folder(spark, "reach-from-text-logs")
    return jobs.reach_from_text(
        spark,
        table_path(folder, "api_log_lines"),
        table_path(folder, "cdn_log_lines"),
        _apps(spark, folder),
        f"{out}/report",
        work_path=out,
    )


def reach_corrected_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Reach by whole-name parameters, successful requests and single credit, beside the legacy reach."""
    out = storage.fresh_folder(spark, "reach-corrected-rules")
    return jobs.reach_by_corrected_rules(
        spark,
        table_path(folder, "api_requests"),
        table_path(folder, "cdn_requests"),
        _apps(spark, folder),
        f"{out}/report",
        work_path=out,
    )


def reach_distinct_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Reach with each distinct receipt row counted once."""
    return _reach(spark, folder, distinct_receipts=True)


def reach_pair_weighting(spark: SparkSession, folder: str) -> DataFrame:
    """Reach crediting each matching pair once, without the m-fold fan-out."""
    return _reach(spark, folder, weighting="pair")


def reach_with_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Reach counting only receipts within 24 hours of the send."""
    return _reach(spark, folder, horizon=86400)


def reach_excluding_sender_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Reach ignoring receipts from the sending address."""
    return _reach(spark, folder, exclude_sender=True)


def reach_by_canonical_image(spark: SparkSession, folder: str) -> DataFrame:
    """Reach per image with its URL variants (query strings dropped) taken as one."""
    return _reach(spark, folder, canonical_images=True).withColumnRenamed("url", "image")


def reach_by_send_day(spark: SparkSession, folder: str) -> DataFrame:
    """Reach split by the UTC day of the send."""
    return _reach(spark, folder, by_day=True).select("day", "url", "keyword", "app_name", "reach")


def reach_by_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Total reach per keyword with distinct images and apps."""
    return stats.reach_by(_reach(spark, folder), "keyword", [("url", "images"), ("app_name", "apps")])


def reach_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Total reach per app with distinct keywords and images."""
    return stats.reach_by(_reach(spark, folder), "app_name", [("keyword", "keywords"), ("url", "images")])


def reach_by_image(spark: SparkSession, folder: str) -> DataFrame:
    """Total reach per image url with distinct keywords and apps."""
    return stats.reach_by(_reach(spark, folder), "url", [("keyword", "keywords"), ("app_name", "apps")])


def reach_by_normalized_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Reach per folded keyword (case, width and white space folded)."""
    return stats.reach_by_normalized_keyword(_reach(spark, folder))


def top_images_per_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """The ten images with the most reach per keyword."""
    return stats.top_images_per_keyword(_reach(spark, folder))


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines of the Parquet job's reach."""
    return report.format_report(_reach(spark, folder), "markdown")


def format_report_plain(spark: SparkSession, folder: str) -> DataFrame:
    """Plain report lines (no separators) of the Parquet job's reach."""
    return report.format_report(_reach(spark, folder), "plain")


def format_report_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines of the text job's reach (a missing app prints as null)."""
    _, _, frame = jobs.text_job_stages(_api_lines(spark, folder), _cdn_lines(spark, folder), _apps(spark, folder))
    return report.format_report(reach_ops.reach(frame), "markdown")


def receipt_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, link count and p50/p90/p99 of send-to-receipt delays."""
    work = storage.fresh_folder(spark, "receipt-delay-quantiles")
    return stats.receipt_delay_quantiles(
        _frame(spark, folder), store=lambda df, name: storage.checkpoint_table(df, f"{work}/{name}")
    )


def reach_upsert_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a stored reach table up to date with each day of logs that is new or has gained rows."""
    daily = incremental.DailyReach(spark, storage.job_folder(spark, "reach-upsert-daily", folder, STATE_LAYOUT))
    daily.update(incremental.with_day(_searches(spark, folder)), incremental.with_day(_fetches(spark, folder)))
    return daily.read()


# --- summaries -------------------------------------------------------------------------------


def image_fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per url: fetches, sends, receipts, linked receipts, first and last time."""
    return stats.image_fetch_summary(_stored_fetches(spark, folder))


def ip_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per address: searches, fetches, sends and share of all fetches."""
    return stats.ip_activity_summary(_searches(spark, folder), _stored_fetches(spark, folder))


def daily_keyword_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Searches and distinct addresses per day and keyword."""
    return stats.daily_keyword_searches(_searches(spark, folder))


def daily_app_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Searches, send pairs and distinct addresses per day and app."""
    return stats.daily_app_activity(_searches(spark, folder), _fetches(spark, folder))


def image_first_sends(spark: SparkSession, folder: str) -> DataFrame:
    """Per sent url: first send time, senders then, sends and keywords."""
    return stats.image_first_sends(_stored_frame(spark, folder))


def unique_receivers_per_image(spark: SparkSession, folder: str) -> DataFrame:
    """Per sent url: distinct receiving addresses and linked receipt rows."""
    return stats.unique_receivers_per_image(_stored_fetches(spark, folder))


def approx_unique_receivers_per_image(spark: SparkSession, folder: str) -> DataFrame:
    """As unique_receivers_per_image with a HyperLogLog estimate of receivers."""
    return stats.unique_receivers_per_image(_stored_fetches(spark, folder), approx=True)


def failed_image_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Sent images that fail to load for their receivers, to find broken or expired links."""
    return stats.failed_deliveries(_stored_fetches(spark, folder), ingest.failed_fetches(_cdn(spark, folder)))


def trending_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the twenty keywords whose searches rose most against the week before."""
    daily = stats.searches_per_day(_searches(spark, folder))
    return stats.trending_keywords(storage.checkpoint_table(daily, storage.fresh_folder(spark, "searches-per-day")))


def approx_distinct_searchers_per_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword: searches and an estimate of distinct searching addresses."""
    return stats.approx_distinct_searchers(_searches(spark, folder))


def approx_top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most searched keywords from a bounded-memory sketch."""
    return stats.approx_top_keywords(_searches(spark, folder))


def sends_per_keyword_image(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword and image: send pairs, senders and apps."""
    return stats.sends_per_keyword_image(_frame(spark, folder))


def keyword_send_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword: searches, searches followed by a send, send pairs, rate."""
    return stats.with_rate(stats.conversion(_searches(spark, folder), _fetches(spark, folder), "keyword"))


def app_send_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per app: searches, searches followed by a send, send pairs, rate."""
    return stats.with_rate(stats.conversion(_searches(spark, folder), _fetches(spark, folder), "app_name"))


def sends_by_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint family: searches, matched searches and send pairs."""
    api = _api(spark, folder)
    requests = ingest.filter_search_requests(api).withColumn(
        "family", ingest.endpoint_family(F.col(api.columns[logs.API_POSITIONS["api"]]))
    )
    searches = ingest.normalize_searches(requests, _apps(spark, folder), keep=["family"])
    return stats.conversion(searches, _fetches(spark, folder), "family")


def top_keywords_per_app(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most searched keywords per app."""
    return stats.top_keywords_per_app(_searches(spark, folder))


def send_gap_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Search-then-fetch pairs at each gap of 0 to 60 seconds."""
    return stats.send_gap_distribution(_searches(spark, folder), _fetches(spark, folder))


def send_counts_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Sends, pairs and receipts for send windows of 3 to 60 seconds."""
    return stats.send_counts_by_window(_searches(spark, folder), _fetches(spark, folder))


# --- people and images ------------------------------------------------------------------------


def charge_traffic_to_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Downloads and bytes per app whose searches led to them, to split delivery costs."""
    downloads = ingest.sized_fetches(_cdn(spark, folder))
    base = storage.fresh_folder(spark, "charged-downloads")
    return traffic.charge_traffic(_searches(spark, folder), downloads, lambda df: storage.checkpoint_table(df, base))


def send_sessions_per_address(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of searches and sends of each address, to tell single shares from browsing."""
    matched = matching.matched_fetches(_searches(spark, folder), _fetches(spark, folder))
    events = sessions.session_events(_searches(spark, folder), matched)
    return sessions.send_sessions(storage.checkpoint_table(events, storage.fresh_folder(spark, "session-events")))


def receivers_turned_searchers(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, receivers of its images who began to search afterwards: whether sharing wins users."""
    return receivers.receivers_turned_searchers(_searches(spark, folder), _stored_app_frame(spark, folder))


def receivers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts and receivers per app over any period of days, from a stored summary of each day."""
    path = storage.fresh_folder(spark, "daily-receivers")
    stored.add_daily_receivers(spark, _stored_app_frame(spark, folder), path)
    return receivers.receivers_by_period(stored.read_daily_receivers(spark, path))


def share_chains(spark: SparkSession, folder: str) -> DataFrame:
    """For each sender of an image, from whom they had it and how far it had come."""
    base = storage.fresh_folder(spark, "share-chains")
    sources = receivers.share_sources(_stored_fetches(spark, folder))
    return receivers.share_chains(sources, lambda df, name: storage.checkpoint_table(df, f"{base}/{name}"))


def related_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """For each keyword, the ten whose searches lead to sends of the most similar images."""
    frame = matching.match_frame(_searches(spark, folder), _fetches(spark, folder), by=("keyword",), how="inner")
    images = suggestions.keyword_images(frame)
    return suggestions.related_keywords(storage.checkpoint_table(images, storage.fresh_folder(spark, "keyword-images")))


def keyword_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword people probably meant, for similar ones that hardly ever lead to a send."""
    results = suggestions.keyword_results(_searches(spark, folder), _fetches(spark, folder))
    return suggestions.keyword_corrections(storage.checkpoint_table(results, storage.fresh_folder(spark, "keyword-results")))


def image_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """When each image was suddenly received far more often than usual."""
    received = matching.unmatched_fetches(matching.matched_fetches(_searches(spark, folder), _fetches(spark, folder)))
    hourly = storage.checkpoint_table(rhythm.hourly_receipts(received), storage.fresh_folder(spark, "hourly-receipts"))
    return rhythm.image_bursts(hourly)


def searcher_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each app's new searching addresses come back in later weeks."""
    active = rhythm.active_weeks(_searches(spark, folder))
    return rhythm.searcher_retention(storage.checkpoint_table(active, storage.fresh_folder(spark, "active-weeks")))


def scripted_clients(spark: SparkSession, folder: str) -> DataFrame:
    """How regular the pauses between each client's downloads are, to find scripts."""
    gaps = rhythm.client_gaps(ingest.client_downloads(_cdn(spark, folder)))
    return rhythm.scripted_clients(storage.checkpoint_table(gaps, storage.fresh_folder(spark, "client-gaps")))


def search_refinements(spark: SparkSession, folder: str) -> DataFrame:
    """What people search for next when a search led to no send, and whether that helped."""
    steps = suggestions.search_steps(_searches(spark, folder), _fetches(spark, folder))
    return suggestions.search_refinements(storage.checkpoint_table(steps, storage.fresh_folder(spark, "search-steps")))


def text_logs_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write both text logs in the layout of the Parquet exports and return all parsed lines."""
    return stored.convert_text_logs(_api_lines(spark, folder), _cdn_lines(spark, folder), storage.fresh_folder(spark, "converted-logs"))


def pseudonymised_logs(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Write both exports with pseudonyms for addresses and return the CDN log.

    Logs written with one ``key`` can be joined; without one, a new key is made and forgotten.
    """
    path = storage.fresh_folder(spark, "pseudonymised-logs")
    return stored.write_pseudonymised_logs(_api(spark, folder), _cdn(spark, folder), key or secrets.token_bytes(32), path)


# --- streams --------------------------------------------------------------------------------


def streaming_search_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the search log into a searches table and quarantine; return the table."""
    base = storage.job_folder(spark, "streaming-search-ingest", folder, STATE_LAYOUT)
    lines = stream_ingest.read_line_stream(spark, stream_source(folder, "api_log_lines"))
    stream_ingest.ingest_search_stream(
        lines, _apps(spark, folder), f"{base}/searches", f"{base}/quarantine", f"{base}/checkpoint"
    )
    return stream_ingest.read_batches(spark, f"{base}/searches", stream_ingest.SEARCH_ROWS_SCHEMA)


def streaming_fetch_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the CDN log into a fetch table and quarantine; return the table."""
    base = storage.job_folder(spark, "streaming-fetch-ingest", folder, STATE_LAYOUT)
    lines = stream_ingest.read_line_stream(spark, stream_source(folder, "cdn_log_lines"))
    stream_ingest.ingest_fetch_stream(lines, f"{base}/fetches", f"{base}/quarantine", f"{base}/checkpoint")
    return stream_ingest.read_batches(spark, f"{base}/fetches", stream_ingest.FETCH_ROWS_SCHEMA)


def streaming_send_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both exports, join them continuously and return the sends table."""
    base = storage.job_folder(spark, "streaming-send-detection", folder, STATE_LAYOUT)
    apps = _apps(spark, folder)
    searches = stream_sends.search_stream(spark, stream_source(folder, "api_requests"), _api_schema(spark, folder), apps)
    fetches = stream_sends.fetch_stream(spark, stream_source(folder, "cdn_requests"), _cdn_schema(spark, folder))
    sends = stream_sends.stream_sends(searches, fetches)
    stream_sends.run_send_detection(sends, f"{base}/sends", f"{base}/checkpoint")
    return stream_ingest.read_batches(spark, f"{base}/sends", stream_sends.SENDS_SCHEMA)


def streaming_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both exports into a continuously refreshed reach table; return it."""
    base = storage.job_folder(spark, "streaming-reach", folder, STATE_LAYOUT)
    apps = _apps(spark, folder)
    searches = stream_sends.search_stream(spark, stream_source(folder, "api_requests"), _api_schema(spark, folder), apps)
    fetches = stream_sends.fetch_stream(spark, stream_source(folder, "cdn_requests"), _cdn_schema(spark, folder))
    return stream_reach.follow_logs(spark, searches, fetches, f"{base}/state")


def _api_schema(spark: SparkSession, folder: str):
    return spark.read.parquet(table_path(folder, "api_requests")).schema


def _cdn_schema(spark: SparkSession, folder: str):
    return spark.read.parquet(table_path(folder, "cdn_requests")).schema
