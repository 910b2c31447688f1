"""Matching searches to fetches: sends, receipts, attributions and links.

A search ``s`` matches a fetch ``f`` when both come from the same address and
``lo < f.sec - s.sec < hi`` (both bounds strict).  With the default window
``(0, 10)`` a matched fetch is a *send*; a fetch that no search matches is a
*receipt*.

How the join scales
-------------------
Both inputs are first collapsed to groups of identical rows with a
multiplicity (``n_s`` for searches, ``n_f`` for fetches), so repeated rows
cost nothing extra.  The interval join is then an equi-join on
``(ip, bucket)``, where ``bucket = floor(sec / (hi - lo))`` for a fetch and
each search is placed in the two buckets its window can reach.  A fetch has
exactly one bucket, so every pair is produced once, and a busy address such
as a carrier gateway is spread over one key per bucket instead of a single
hot key.  Both sides are hash-partitioned on ``(ip, bucket)`` once; the
grouping, the join and the per-fetch match count ``m`` all reuse that
partitioning without another shuffle.

Row-level outputs (one row per send, per attribution, per link) are expanded
from the grouped rows only at the very end, with ``explode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import SECONDS_PER_DAY

SEND_WINDOW = (0, 10)
SEARCH_KEY = ("keyword", "app_name")


#: Copies of a row made from one array.
REPEAT_BLOCK = 1 << 16
#: Most equal receipts, and most equal attributions, that one group of links stands for.
LINK_COPIES = 1 << 10
#: Least number of tasks for each core when receipts meet attributions.
LINK_TASKS_PER_CORE = 16


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Each row of ``df`` repeated ``times`` times (rows with 0 vanish).

    Copies are made in blocks, so that no row carries an array as long as its count.
    """
    left = F.col("_times") - F.col("_block") * REPEAT_BLOCK
    blocks = F.floor((F.col("_times") - 1) / REPEAT_BLOCK).cast("long")
    return (
        df.withColumn("_times", times.cast("long"))
        .filter(F.col("_times") > 0)
        .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), blocks)))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.least(left, F.lit(REPEAT_BLOCK)).cast("int"))))
        .drop("_times", "_block", "_copy")
    )


def search_groups(
    searches: DataFrame, lo: int, hi: int, by: Sequence[str] = SEARCH_KEY
) -> DataFrame:
    """Searches grouped on ``(ip, sec, *by)`` with count ``n_s``, per join bucket.

    Columns: ``ip, jb, sec, *by, n_s``; each group appears in the two buckets
    that fetches ``lo`` to ``hi`` seconds later can fall in.
    """
    width = hi - lo
    first = F.floor((F.col("sec") + lo) / width)
    return (
        searches.select("ip", "sec", *by, F.explode(F.array(first, first + 1)).alias("jb"))
        .repartition("ip", "jb")
        .groupBy("ip", "jb", "sec", *by)
        .agg(F.count(F.lit(1)).alias("n_s"))
    )


def fetch_groups(fetches: DataFrame, lo: int, hi: int, by: Sequence[str] = ("url",)) -> DataFrame:
    """Fetches grouped on ``(ip, sec, *by)`` with count ``n_f``, with their join bucket."""
    width = hi - lo
    return (
        fetches.select("ip", "sec", *by, F.floor(F.col("sec") / width).alias("jb"))
        .repartition("ip", "jb")
        .groupBy("ip", "jb", "sec", *by)
        .agg(F.count(F.lit(1)).alias("n_f"))
    )


def match_frame(
    searches: DataFrame,
    fetches: DataFrame,
    lo: int = SEND_WINDOW[0],
    hi: int = SEND_WINDOW[1],
    by: Sequence[str] = SEARCH_KEY,
    how: str = "left",
    fetch_by: Sequence[str] = ("url",),
) -> DataFrame:
    """The interval join at group level, with each fetch group's match count.

    One row per matching (search group, fetch group) pair, and with
    ``how='left'`` one row with null search columns for each fetch group no
    search matches.  Columns: ``ip, jb, sec, url, n_f, s_sec, *by, n_s, m``
    where ``m`` is the number of search rows matching the fetch group (0 when
    none) and ``n_s * n_f`` is the number of row pairs the row stands for.

    ``by`` and ``fetch_by`` name the columns that groups of searches and of
    fetches keep.  A summary that does not read them should pass ``()``: the
    frame then has at most one row for each pair of seconds of an address.
    """
    f = fetch_groups(fetches, lo, hi, fetch_by)
    s = search_groups(searches, lo, hi, by).select(
        F.col("ip").alias("_s_ip"),
        F.col("jb").alias("_s_jb"),
        F.col("sec").alias("s_sec"),
        *[F.col(c) for c in by],
        "n_s",
    )
    gap = f["sec"] - s["s_sec"]
    cond = (f["ip"] == s["_s_ip"]) & (f["jb"] == s["_s_jb"]) & (gap > lo) & (gap < hi)
    joined = f.join(s, cond, how).drop("_s_ip", "_s_jb")
    per_fetch = Window.partitionBy("ip", "jb", "sec", *fetch_by)
    return joined.withColumn(
        "m", F.coalesce(F.sum("n_s").over(per_fetch), F.lit(0)).cast("long")
    )


def pairs_of(frame: DataFrame) -> DataFrame:
    """Rows of a match frame that stand for matching pairs."""
    return frame.filter(F.col("n_s").isNotNull())


def matched_fetches(searches: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per fetch group with its match count: ``ip, jb, sec, url, n_f, m``.

    The searches of an address and bucket are one row with a count for each
    second that the bucket's fetches can match.  A fetch group thus meets one
    row at most and adds up its part of the counts, so no task has to sort or
    group the pairs.

    Fetches are sorted once, for both their groups and the join.  Counts alone
    would be grouped in hash tables, which hold the rows of a task twice more;
    Spark groups by sorting where a result is a text, as the largest url is.
    """
    lo, hi = SEND_WINDOW
    width = hi - lo
    f = (
        fetches.select("ip", "sec", F.col("url").alias("_url"), F.floor(F.col("sec") / width).alias("jb"))
        .repartition("ip", "jb")
        .groupBy("ip", "jb", "sec", "_url")
        .agg(F.max("_url").alias("url"), F.count(F.lit(1)).alias("n_f"))
    )
    first = F.floor((F.col("sec") + lo) / width)
    placed = searches.select("ip", "sec", F.explode(F.array(first, first + 1)).alias("jb"))
    second = F.col("sec") - F.col("jb") * width + hi - 1
    counts = F.array(*[F.count_if(second == i) for i in range(2 * width - 2)])
    s = placed.groupBy(F.col("ip").alias("_s_ip"), F.col("jb").alias("_s_jb")).agg(counts.alias("_counts"))
    joined = f.join(s, (f["ip"] == s["_s_ip"]) & (f["jb"] == s["_s_jb"]), "left")
    start = (F.col("sec") - F.col("jb") * width + 1).cast("int")
    matches = F.aggregate(F.slice("_counts", start, width - 1), F.lit(0).cast("long"), lambda total, n: total + n)
    return joined.select("ip", "jb", "sec", "url", "n_f", F.coalesce(matches, F.lit(0)).cast("long").alias("m"))


def fetch_level(frame: DataFrame) -> DataFrame:
    """One row per fetch group of a match frame: ``ip, jb, sec, url, n_f, m``."""
    return frame.groupBy("ip", "jb", "sec", "url").agg(
        F.first("n_f").alias("n_f"), F.first("m").alias("m")
    )


def unmatched_fetches(frame: DataFrame) -> DataFrame:
    """Fetch groups no search matches (receipts): ``ip, sec, url, n_f``.

    A left match frame holds exactly one row for each such group.
    """
    return frame.filter(F.col("m") == 0).select("ip", "sec", "url", "n_f")


# --- row-level stages ---------------------------------------------------------


def match_sends(frame: DataFrame) -> DataFrame:
    """One ``ip, sec, url`` row per matching (search row, fetch row) pair."""
    pairs = pairs_of(frame)
    return repeat_rows(pairs.select("ip", "sec", "url", "n_s", "n_f"), F.col("n_s") * F.col("n_f")).select(
        "ip", "sec", "url"
    )


def find_receipts(frame: DataFrame, distinct: bool = False) -> DataFrame:
    """Fetch rows no search matches: ``ip, sec, url``.

    Repeated rows stay repeated, as a bag difference keeps them (the legacy
    answer); ``distinct`` gives each row once, as a set difference does.
    """
    rec = unmatched_fetches(frame)
    if distinct:
        return rec.select("ip", "sec", "url")
    return repeat_rows(rec, F.col("n_f")).select("ip", "sec", "url")


def attribution_groups(frame: DataFrame, weighting: str = "fanout") -> DataFrame:
    """Attributions grouped per pair row: ``ip, sec, url, keyword, app_name, n_a``.

    ``n_a`` is how many attribution rows the pair row stands for: with the
    legacy fan-out (``'fanout'``) each (search, fetch) pair appears ``m``
    times, because sends were not deduplicated before the second match; with
    ``'pair'`` it appears once.
    """
    weight = F.col("n_s") * F.col("n_f")
    if weighting == "fanout":
        weight = weight * F.col("m")
    elif weighting != "pair":
        raise ValueError(f"unknown weighting {weighting!r}")
    return pairs_of(frame).select(
        "ip", "sec", "url", "keyword", "app_name", weight.alias("n_a")
    )


def attribute_sends(frame: DataFrame, weighting: str = "fanout") -> DataFrame:
    """Attribution rows ``ip, sec, keyword, url, app_name`` (ip and keyword of the search, time and url of the fetch)."""
    groups = attribution_groups(frame, weighting)
    return repeat_rows(groups, F.col("n_a")).select("ip", "sec", "keyword", "url", "app_name")


# --- links: receipts after attributed sends of the same image ------------------


def split_counts(df: DataFrame, count: str, most: int = LINK_COPIES) -> DataFrame:
    """``df`` with each row whose ``count`` is above ``most`` split into rows that share its count."""
    starts = F.sequence(F.lit(0).cast("long"), F.col(count) - 1, F.lit(most).cast("long"))
    part = F.least(F.col(count) - F.col("_start"), F.lit(most))
    return df.withColumn("_start", F.explode(starts)).withColumn(count, part).drop("_start")


def later_pairs(
    events: DataFrame,
    anchors: DataFrame,
    chunk: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Pairs ``(event, anchor)`` with the same url and ``event.sec > anchor.sec``.

    ``events`` has ``url, sec`` and payload columns prefixed ``r_``;
    ``anchors`` has ``url, sec`` and payload columns prefixed ``a_``.  The
    inequality join is split by time chunk so that a popular url is spread
    over one key per chunk: events are keyed by their own chunk, and each
    anchor is copied to every chunk from its own on that has events of its
    url.  Only pairs in the anchor's own chunk need the time test.
    Columns: ``url, r_sec, a_sec`` and both payloads.

    Pairs grow with the square of the rows, so the number of tasks is fixed:
    Spark would merge shuffled partitions that are small to read, and a few
    tasks would then make all pairs.
    """
    spark = events.sparkSession
    tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        LINK_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    ev = events.filter(F.col("url").isNotNull()).withColumn(
        "_c", F.floor(F.col("sec") / chunk)
    )
    chunks = ev.select(F.col("url").alias("_l_url"), "_c").distinct()
    an = anchors.filter(F.col("url").isNotNull()).withColumn(
        "_a_c", F.floor(F.col("sec") / chunk)
    )
    an = an.join(chunks, (an["url"] == chunks["_l_url"]) & (F.col("_c") >= F.col("_a_c"))).drop("_l_url")
    an = an.select(
        F.col("url").alias("_a_url"),
        F.col("_c").alias("_a_ck"),
        F.col("sec").alias("a_sec"),
        *[F.col(c) for c in an.columns if c.startswith("a_") and c != "a_sec"],
    ).repartition(tasks, "_a_url", "_a_ck")
    ev = ev.select(
        "url",
        "_c",
        F.col("sec").alias("r_sec"),
        *[F.col(c) for c in ev.columns if c.startswith("r_") and c != "r_sec"],
    ).repartition(tasks, "url", "_c")
    cond = (
        (ev["url"] == an["_a_url"])
        & (ev["_c"] == an["_a_ck"])
        & (ev["r_sec"] > an["a_sec"])
    )
    return ev.join(an, cond, "inner").drop("_a_url", "_a_ck", "_c")


def link_groups(frame: DataFrame, weighting: str = "fanout") -> DataFrame:
    """Links grouped: ``url, r_ip, r_sec, a_sec, keyword, app_name, n``.

    ``n`` is the number of (receipt row, attribution row) links the group
    stands for.  It is at most ``LINK_COPIES`` squared: rows repeated more often
    give several groups.
    """
    rec = unmatched_fetches(frame).select(
        "url", "sec", F.col("ip").alias("r_ip"), F.col("n_f").alias("r_n")
    )
    att = (
        attribution_groups(frame, weighting)
        .groupBy("url", "sec", "keyword", "app_name")
        .agg(F.sum("n_a").alias("a_n"))
        .select(
            "url",
            "sec",
            F.col("keyword").alias("a_keyword"),
            F.col("app_name").alias("a_app_name"),
            "a_n",
        )
    )
    pairs = later_pairs(split_counts(rec, "r_n"), split_counts(att, "a_n"))
    return pairs.select(
        "url",
        "r_ip",
        "r_sec",
        "a_sec",
        F.col("a_keyword").alias("keyword"),
        F.col("a_app_name").alias("app_name"),
        (F.col("r_n") * F.col("a_n")).alias("n"),
    )


def link_receipts(frame: DataFrame, weighting: str = "fanout") -> DataFrame:
    """One row per (receipt row, attribution row) link: ``ip, sec, keyword, url, app_name``.

    ``ip`` and ``sec`` are the receipt's; keyword, url and app come from the
    attribution.  This is quadratic in an image's popularity by nature.
    """
    groups = link_groups(frame, weighting)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int")))
    return groups.withColumn("_copy", copies).select(
        F.col("r_ip").alias("ip"),
        F.col("r_sec").alias("sec"),
        "keyword",
        "url",
        "app_name",
    )
