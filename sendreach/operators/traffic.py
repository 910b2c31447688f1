"""Charging delivery traffic to the apps whose searches caused it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .asof import latest_earlier
from .matching import match_frame


def latest_search_apps(searches: DataFrame, fetches: DataFrame) -> DataFrame:
    """For each address and second with sends, the app of the latest matching search: ``ip, sec, sent``.

    ``sent`` is a struct of ``app_name``.  If several searches are latest, the
    first app by code point counts.
    """
    pairs = match_frame(searches, fetches, by=("app_name",), how="inner", fetch_by=())
    latest = F.min(F.struct((-F.col("s_sec")).alias("age"), "app_name"))
    return pairs.groupBy("ip", "sec").agg(latest.alias("_latest")).select(
        "ip", "sec", F.struct(F.col("_latest.app_name").alias("app_name")).alias("sent")
    )


def charge_traffic(
    searches: DataFrame, downloads: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Downloads and bytes per app, each download charged once.

    ``downloads`` has ``ip, sec, url, bytes`` for every row of the CDN log,
    with a null ``sec`` where the time is missing or malformed.  A send is
    charged to the app of its latest matching search (``own_*``).  Any other
    download goes where the latest earlier send of its image went, or to no
    app (null) if there is none (``other_*``).  ``store`` writes the downloads
    with their senders' apps, which are read twice.
    """
    groups = downloads.groupBy("ip", "sec", "url").agg(
        F.count(F.lit(1)).alias("downloads"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")
    )
    timed = downloads.filter(F.col("sec").isNotNull())
    groups = store(groups.join(latest_search_apps(searches, timed), ["ip", "sec"], "left"))

    is_send, can_follow = F.col("sent").isNotNull(), F.col("url").isNotNull() & F.col("sec").isNotNull()
    own = groups.filter(is_send).select("sent", F.lit(True).alias("own"), "downloads", "bytes")
    lost = groups.filter(~is_send & ~can_follow).select("sent", F.lit(False).alias("own"), "downloads", "bytes")
    seconds = groups.filter(can_follow).groupBy("url", "sec").agg(
        F.min("sent").alias("sent"),
        F.coalesce(F.sum(F.when(~is_send, F.col("downloads"))), F.lit(0)).alias("downloads"),
        F.coalesce(F.sum(F.when(~is_send, F.col("bytes"))), F.lit(0)).alias("bytes"),
    )
    followed = latest_earlier(seconds, "url", "sent", "before").filter(F.col("downloads") > 0)
    followed = followed.select(F.col("before").alias("sent"), F.lit(False).alias("own"), "downloads", "bytes")

    def total(column: str, own: bool):
        return F.coalesce(F.sum(F.when(F.col("own") == own, F.col(column))), F.lit(0)).cast("long")

    return own.unionByName(lost).unionByName(followed).groupBy(F.col("sent.app_name").alias("app_name")).agg(
        total("downloads", True).alias("own_downloads"),
        total("bytes", True).alias("own_bytes"),
        total("downloads", False).alias("other_downloads"),
        total("bytes", False).alias("other_bytes"),
    )
