"""Who receives shared images, and what receivers do later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import seconds_to_day, seconds_to_ts
from .asof import latest_earlier
from .matching import pairs_of, unmatched_fetches
from .stats import HLL_LG_K

#: Parts that the receivers of one image are split into.
RECEIVER_PARTS = 16


def receipts_by_app(frame: DataFrame) -> DataFrame:
    """Receipts with each app from which their image had been sent before: ``app_name, ip, sec, n_f``.

    ``frame`` is a left match frame with the apps of searches.  An app counts
    a receipt once, however many of its sends came before it.  The receivers
    of an image are split into parts, each with a copy of the image's few apps.
    """
    firsts = pairs_of(frame).filter(F.col("url").isNotNull()).groupBy("url", "app_name").agg(F.min("sec").alias("first_send"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(RECEIVER_PARTS - 1)))
    received = unmatched_fetches(frame).filter(F.col("url").isNotNull())
    received = received.withColumn("part", F.pmod(F.hash("ip"), F.lit(RECEIVER_PARTS)))
    counted = received.join(firsts.withColumn("part", parts), ["url", "part"])
    return counted.filter(F.col("sec") > F.col("first_send")).select("app_name", "ip", "sec", "n_f")


def receivers_turned_searchers(searches: DataFrame, frame: DataFrame) -> DataFrame:
    """Per app, its receivers and how many of them first searched after, or before, their first receipt."""
    received = receipts_by_app(frame).groupBy("app_name", "ip").agg(F.min("sec").alias("received"))
    searched = searches.groupBy("ip").agg(F.min("sec").alias("searched"))
    return received.join(searched, "ip", "left").groupBy("app_name").agg(
        F.count(F.lit(1)).alias("receivers"),
        F.count_if(F.col("searched") > F.col("received")).alias("new_searchers"),
        F.count_if(F.col("searched") <= F.col("received")).alias("earlier_searchers"),
    ).withColumn("share", F.col("new_searchers") / F.col("receivers"))


def daily_receivers(frame: DataFrame) -> DataFrame:
    """Per app and UTC day, its receipts and a mergeable sketch of who received them.

    A day's rows depend on no later day, so a stored summary only ever grows.
    """
    return receipts_by_app(frame).groupBy("app_name", seconds_to_day(F.col("sec")).alias("day")).agg(
        F.sum("n_f").alias("receipts"), F.hll_sketch_agg("ip", HLL_LG_K).alias("receivers")
    )


def receivers_by_period(daily: DataFrame) -> DataFrame:
    """Receipts and distinct receivers of each app over every period between two of its days.

    Answered from :func:`daily_receivers` alone.  Numbers of receivers are
    exact while small and within a few percent otherwise.
    """
    starts = daily.select("app_name", F.col("day").alias("from_day"))
    so_far = Window.partitionBy("app_name", "from_day").orderBy("day")
    return (
        daily.join(starts, "app_name")
        .filter(F.col("day") >= F.col("from_day"))
        .select(
            "app_name",
            "from_day",
            F.col("day").alias("to_day"),
            F.sum("receipts").over(so_far).cast("long").alias("receipts"),
            F.hll_sketch_estimate(F.hll_union_agg("receivers").over(so_far)).cast("long").alias("receivers"),
        )
    )


def share_sources(matched: DataFrame) -> DataFrame:
    """Per sender (an image and an address that sent it), from whom it had the image.

    Columns: ``url, ip, sent, from_ip``.  A sender's source is whoever first
    sent the image last before the sender's latest receipt of it, of those
    that came before the sender's own first send.  Of several such senders at
    one second the first address by code point counts.
    """
    rows = matched.filter(F.col("url").isNotNull())
    sent = rows.filter(F.col("m") > 0).groupBy("url", "ip").agg(F.min("sec").alias("sent"))
    received = rows.filter(F.col("m") == 0).select("url", "ip", "sec")
    last_receipt = F.max(F.when(F.col("sec") < F.col("sent"), F.col("sec"))).alias("received")
    senders = sent.join(received, ["url", "ip"], "left").groupBy("url", "ip").agg(F.first("sent").alias("sent"), last_receipt)

    starts = senders.groupBy("url", F.col("sent").alias("sec")).agg(F.min("ip").alias("sender"))
    asked = senders.filter(F.col("received").isNotNull()).select("url", F.col("received").alias("sec")).distinct()
    seconds = starts.join(asked.withColumn("asked", F.lit(True)), ["url", "sec"], "full")
    sources = latest_earlier(seconds, "url", "sender", "from_ip").filter("asked")
    sources = sources.select("url", F.col("sec").alias("received"), "from_ip")
    return senders.join(sources, ["url", "received"], "left").select("url", "ip", "sent", "from_ip")


def share_chains(sources: DataFrame, store) -> DataFrame:
    """``sources`` with the ``depth`` of each sender in its chain, and ``origin_ip``, where that began.

    Each pass doubles the steps that a row has gone back, so chains of any
    length take few passes.  ``store(df, name)`` writes a pass and reads it back.
    """
    origin = F.coalesce("from_ip", "ip").alias("origin_ip")
    depth = F.col("from_ip").isNotNull().cast("int").alias("depth")
    chains = store(sources.select("url", "ip", "sent", "from_ip", depth, origin), "chains-0")
    step = 0
    while True:
        # A row whose origin has gone back further itself is not at the start yet.
        above = chains.filter(F.col("depth") > 0).select(
            "url", F.col("ip").alias("origin_ip"), F.col("depth").alias("more"), F.col("origin_ip").alias("further")
        )
        if chains.join(above, ["url", "origin_ip"], "left_semi").isEmpty():
            break
        step += 1
        chains = store(
            chains.join(above, ["url", "origin_ip"], "left").select(
                "url", "ip", "sent", "from_ip",
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.coalesce("further", "origin_ip").alias("origin_ip"),
            ),
            f"chains-{step}",
        )
    return chains.select("url", "ip", seconds_to_ts(F.col("sent")).alias("sent_ts"), "from_ip", "depth", "origin_ip")
