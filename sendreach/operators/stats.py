"""Summaries over searches, fetches, sends and reach.

All of these are aggregations over the match frame of
:mod:`sendreach.operators.matching`, over its fetches with their match counts
(``matched``, from ``matched_fetches``) or over reach rows.  Hot keys (a gateway
address, a popular image, a common keyword) are handled by partial
aggregation before every shuffle, by two-stage top-k, and by sketches where an
estimate is asked for; no step gathers a whole group into one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold_keyword
from ..functions.times import SECONDS_PER_DAY, seconds_to_day, seconds_to_ts
from .lookup import BROADCAST_MAX_ROWS
from .matching import attribution_groups, fetch_level, match_frame, pairs_of, unmatched_fetches
from .reach import later_counts, suffix_counts, tag_sends_and_receipts

# Log2 of the number of HyperLogLog buckets: about 0.8% relative error, and
# exact-in-practice counts for small sets (the sketch keeps a list then).
HLL_LG_K = 14
# Sub-groups per group in the first stage of a top-k.
TOP_K_SALT = 64


def _count() -> Column:
    return F.count(F.lit(1))


def _total(df: DataFrame, value: Column) -> Column:
    """A scalar subquery holding the sum of ``value`` over ``df``."""
    return df.select(F.sum(value)).scalar()


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_by: str,
    rank: str = "rank",
) -> DataFrame:
    """Top ``k`` rows per ``group`` by ``order``, with a gap-free ``rank``.

    The first stage ranks within ``(group, hash(salt_by) mod TOP_K_SALT)`` so
    that a hot group is spread over many tasks; the second stage ranks at
    most ``TOP_K_SALT * k`` survivors per group.  ``order`` must be a total
    order (include a tie-breaker).
    """
    group = list(group)
    salted = df.withColumn("_salt", F.pmod(F.hash(F.col(salt_by)), F.lit(TOP_K_SALT)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    stage1 = salted.withColumn("_r1", F.row_number().over(first)).filter(F.col("_r1") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        stage1.drop("_salt", "_r1")
        .withColumn(rank, F.row_number().over(final))
        .filter(F.col(rank) <= k)
    )


# --- per image, per address, per day ------------------------------------------


def first_sends(matched: DataFrame) -> DataFrame:
    """Earliest send second per non-null url: ``url, first_send``."""
    sends = matched.filter((F.col("m") > 0) & F.col("url").isNotNull())
    return sends.groupBy("url").agg(F.min("sec").alias("first_send"))


def linked_receipts(matched: DataFrame) -> DataFrame:
    """Receipt groups after the url's first send: ``url, ip, sec, n_f``."""
    firsts = first_sends(matched).withColumnRenamed("url", "_fs_url")
    rec = unmatched_fetches(matched).filter(F.col("url").isNotNull())
    return rec.join(firsts, rec["url"] == firsts["_fs_url"], "inner").filter(
        F.col("sec") > F.col("first_send")
    ).select("url", "ip", "sec", "n_f")


def image_fetch_summary(matched: DataFrame) -> DataFrame:
    """Per url: fetches, sends, receipts, linked receipts, first and last time."""
    fetched = matched.filter(F.col("url").isNotNull())
    per_url = fetched.groupBy("url").agg(
        F.sum("n_f").alias("fetches"),
        F.sum(F.when(F.col("m") > 0, F.col("n_f")).otherwise(0)).alias("sends"),
        F.min("sec").alias("_first"),
        F.max("sec").alias("_last"),
    )
    linked = (
        linked_receipts(matched)
        .groupBy(F.col("url").alias("_l_url"))
        .agg(F.sum("n_f").alias("linked_receipts"))
    )
    out = per_url.join(linked, per_url["url"] == linked["_l_url"], "left")
    return out.select(
        "url",
        F.col("fetches").cast("long").alias("fetches"),
        F.col("sends").cast("long").alias("sends"),
        (F.col("fetches") - F.col("sends")).cast("long").alias("receipts"),
        F.coalesce(F.col("linked_receipts"), F.lit(0)).cast("long").alias("linked_receipts"),
        seconds_to_ts(F.col("_first")).alias("first_ts"),
        seconds_to_ts(F.col("_last")).alias("last_ts"),
    )


def ip_activity_summary(searches: DataFrame, matched: DataFrame) -> DataFrame:
    """Per address: searches, fetches, sends and its share of all fetches."""
    s = searches.groupBy(F.col("ip").alias("_s_ip")).agg(_count().alias("searches"))
    f = matched.groupBy("ip").agg(
        F.sum("n_f").alias("fetches"),
        F.sum(F.when(F.col("m") > 0, F.col("n_f")).otherwise(0)).alias("sends"),
    )
    total = _total(matched, F.col("n_f"))
    out = f.join(s, f["ip"] == s["_s_ip"], "full")
    return out.select(
        F.coalesce(F.col("ip"), F.col("_s_ip")).alias("ip"),
        F.coalesce(F.col("searches"), F.lit(0)).cast("long").alias("searches"),
        F.coalesce(F.col("fetches"), F.lit(0)).cast("long").alias("fetches"),
        F.coalesce(F.col("sends"), F.lit(0)).cast("long").alias("sends"),
        (F.coalesce(F.col("fetches"), F.lit(0)) / total).cast("double").alias("share"),
    )


def daily_keyword_searches(searches: DataFrame) -> DataFrame:
    """Searches and distinct addresses per (UTC day, keyword)."""
    return (
        searches.withColumn("day", seconds_to_day(F.col("sec")))
        .groupBy("day", "keyword")
        .agg(_count().alias("searches"), F.countDistinct("ip").alias("ips"))
    )


def daily_app_activity(searches: DataFrame, fetches: DataFrame) -> DataFrame:
    """Searches, send pairs and distinct addresses per (UTC day, app)."""
    base = (
        searches.withColumn("day", seconds_to_day(F.col("sec")))
        .groupBy("day", "app_name")
        .agg(_count().alias("searches"), F.countDistinct("ip").alias("ips"))
    )
    pairs = (
        match_frame(searches, fetches, by=("app_name",), how="inner", fetch_by=())
        .withColumn("_day", seconds_to_day(F.col("s_sec")))
        .groupBy("_day", F.col("app_name").alias("_app"))
        .agg(F.sum(F.col("n_s") * F.col("n_f")).alias("send_pairs"))
    )
    cond = (base["day"] == pairs["_day"]) & base["app_name"].eqNullSafe(pairs["_app"])
    return base.join(pairs, cond, "left").select(
        "day",
        "app_name",
        F.col("searches").cast("long"),
        F.coalesce(F.col("send_pairs"), F.lit(0)).cast("long").alias("send_pairs"),
        F.col("ips").cast("long"),
    )


def image_first_sends(frame: DataFrame) -> DataFrame:
    """Per sent url: first send time, senders then, send rows and keywords."""
    sends = fetch_level(frame).filter((F.col("m") > 0) & F.col("url").isNotNull())
    per_second = sends.groupBy("url", "sec").agg(
        F.countDistinct("ip").alias("_ips"), F.sum("n_f").alias("_n")
    )
    per_url = per_second.groupBy("url").agg(
        F.min("sec").alias("_first"),
        F.min_by("_ips", "sec").alias("senders"),
        F.sum("_n").alias("sends"),
    )
    kws = (
        pairs_of(frame)
        .filter(F.col("url").isNotNull())
        .groupBy(F.col("url").alias("_k_url"))
        .agg(F.countDistinct("keyword").alias("keywords"))
    )
    out = per_url.join(kws, per_url["url"] == kws["_k_url"], "left")
    return out.select(
        "url",
        seconds_to_ts(F.col("_first")).alias("first_send_ts"),
        F.col("senders").cast("long"),
        F.col("sends").cast("long"),
        F.coalesce(F.col("keywords"), F.lit(0)).cast("long").alias("keywords"),
    )


def unique_receivers_per_image(matched: DataFrame, approx: bool = False) -> DataFrame:
    """Distinct receiving addresses and linked receipt rows per sent url.

    With ``approx`` the distinct count is a HyperLogLog estimate, whose
    sketches are small and mergeable across deliveries.
    """
    linked = linked_receipts(matched)
    receivers = (
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", HLL_LG_K))
        if approx
        else F.countDistinct("ip")
    )
    return linked.groupBy("url").agg(
        receivers.cast("long").alias("receivers"),
        F.sum("n_f").cast("long").alias("linked_receipts"),
    )


def failed_deliveries(matched: DataFrame, failures: DataFrame) -> DataFrame:
    """Sent images that failed to load for some receiver.

    ``failures`` holds the failed fetches (``ip, sec, url``), repeats kept.
    Per url with a failed linked receipt: linked receipts, how many of them
    failed, distinct receivers, and the receivers for whom every one failed.
    """
    key = ["url", "ip", "sec"]
    failed = failures.groupBy(*key).agg(_count().alias("n_failed"))
    per_receiver = (
        linked_receipts(matched)
        .join(failed, key, "left")
        .groupBy("url", "ip")
        .agg(F.sum("n_f").alias("n"), F.coalesce(F.sum("n_failed"), F.lit(0)).alias("n_failed"))
    )
    return (
        per_receiver.groupBy("url")
        .agg(
            F.sum("n").cast("long").alias("linked_receipts"),
            F.sum("n_failed").cast("long").alias("failed"),
            _count().alias("receivers"),
            F.count_if(F.col("n") == F.col("n_failed")).alias("never_received"),
        )
        .filter(F.col("failed") > 0)
    )


def approx_distinct_searchers(searches: DataFrame) -> DataFrame:
    """Per keyword: exact searches and an estimate of distinct addresses."""
    return searches.groupBy("keyword").agg(
        _count().alias("searches"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", HLL_LG_K)).cast("long").alias("searchers"),
    )


def approx_top_keywords(searches: DataFrame, k: int = 20, tracked: int = 10000) -> DataFrame:
    """The ``k`` most searched keywords with estimated counts, in one pass.

    Uses a frequent-items sketch of bounded size (``tracked`` items), merged
    across partitions, so memory does not grow with the number of keywords.
    """
    top = searches.select(
        F.expr(f"approx_top_k(keyword, {int(k)}, {int(tracked)})").alias("_top")
    )
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").cast("string").alias("keyword"),
        F.col("_t.count").cast("long").alias("searches"),
    )


# --- conversions ----------------------------------------------------------------


def conversion(searches: DataFrame, fetches: DataFrame, key: str) -> DataFrame:
    """Per ``key`` of the searches: searches, matched searches and send pairs."""
    frame = match_frame(searches, fetches, by=(key,), how="inner", fetch_by=())
    per_search = frame.groupBy("ip", "s_sec", key).agg(
        F.first("n_s").alias("_n_s"), F.sum(F.col("n_s") * F.col("n_f")).alias("_pairs")
    )
    matched = per_search.groupBy(F.col(key).alias("_m_key")).agg(
        F.sum("_n_s").alias("matched"), F.sum("_pairs").alias("send_pairs")
    )
    base = searches.groupBy(key).agg(_count().alias("searches"))
    out = base.join(matched, base[key].eqNullSafe(matched["_m_key"]), "left")
    return out.select(
        key,
        F.col("searches").cast("long"),
        F.coalesce(F.col("matched"), F.lit(0)).cast("long").alias("matched"),
        F.coalesce(F.col("send_pairs"), F.lit(0)).cast("long").alias("send_pairs"),
    )


def with_rate(df: DataFrame) -> DataFrame:
    """Add ``rate = matched / searches``."""
    return df.withColumn("rate", (F.col("matched") / F.col("searches")).cast("double"))


def sends_per_keyword_image(frame: DataFrame) -> DataFrame:
    """Per (keyword, url): send pairs, distinct senders and distinct apps."""
    return pairs_of(frame).groupBy("keyword", "url").agg(
        F.sum(F.col("n_s") * F.col("n_f")).cast("long").alias("send_pairs"),
        F.countDistinct("ip").cast("long").alias("senders"),
        F.countDistinct("app_name").cast("long").alias("apps"),
    )


# --- the send window ---------------------------------------------------------------


def send_gap_distribution(searches: DataFrame, fetches: DataFrame, max_gap: int = 60) -> DataFrame:
    """Pairs and fetch rows at each whole gap ``0..max_gap`` seconds (zeros included)."""
    frame = match_frame(searches, fetches, lo=-1, hi=max_gap + 1, by=(), how="inner", fetch_by=())
    gaps = frame.withColumn("gap", (F.col("sec") - F.col("s_sec")).cast("int"))
    per_fetch = gaps.groupBy("ip", "jb", "sec", "gap").agg(
        F.first("n_f").alias("n_f"), F.sum(F.col("n_s") * F.col("n_f")).alias("pairs")
    )
    per_gap = per_fetch.groupBy(F.col("gap").alias("_gap")).agg(
        F.sum("pairs").alias("pairs"), F.sum("n_f").alias("fetches")
    )
    axis = searches.sparkSession.range(0, max_gap + 1).select(F.col("id").cast("int").alias("gap_s"))
    out = axis.join(per_gap, axis["gap_s"] == per_gap["_gap"], "left")
    return out.select(
        "gap_s",
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        F.coalesce(F.col("fetches"), F.lit(0)).cast("long").alias("fetches"),
    )


def send_counts_by_window(
    searches: DataFrame, fetches: DataFrame, windows: Sequence[int] = (3, 5, 10, 20, 30, 60)
) -> DataFrame:
    """Sends, pairs and receipts for each upper bound ``W`` of the send window.

    One interval join with the widest window; each fetch group's smallest gap
    decides for which ``W`` it is a send.
    """
    widest = max(windows)
    frame = match_frame(searches, fetches, lo=0, hi=widest, by=(), how="inner", fetch_by=())
    gaps = frame.withColumn("gap", F.col("sec") - F.col("s_sec"))
    per_fetch = gaps.groupBy("ip", "jb", "sec").agg(
        F.first("n_f").alias("n_f"),
        F.min("gap").alias("min_gap"),
    )
    per_gap = gaps.groupBy("gap").agg(F.sum(F.col("n_s") * F.col("n_f")).alias("pairs"))
    per_min = per_fetch.groupBy("min_gap").agg(F.sum("n_f").alias("sends"))
    rows = per_gap.select(F.col("gap").alias("g"), "pairs", F.lit(0).alias("sends")).unionByName(
        per_min.select(F.col("min_gap").alias("g"), F.lit(0).alias("pairs"), "sends")
    )
    total = _total(fetches, F.lit(1))
    aggs = []
    for w in windows:
        aggs.append(F.coalesce(F.sum(F.when(F.col("g") < w, F.col("pairs"))), F.lit(0)).alias(f"p{w}"))
        aggs.append(F.coalesce(F.sum(F.when(F.col("g") < w, F.col("sends"))), F.lit(0)).alias(f"s{w}"))
    wide = rows.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(w).alias("window_s"),
                        F.col(f"s{w}").cast("long").alias("sends"),
                        F.col(f"p{w}").cast("long").alias("pairs"),
                    )
                    for w in windows
                ]
            )
        ).alias("_r")
    ).select("_r.*")
    return stacked.select(
        F.col("window_s").cast("int"),
        "sends",
        "pairs",
        (F.coalesce(total, F.lit(0)) - F.col("sends")).cast("long").alias("receipts"),
    )


def count_one_sided_pairs(searches: DataFrame, fetches: DataFrame, upper: int = 10) -> DataFrame:
    """Per address, pairs with ``f.sec - s.sec < upper`` and no lower bound.

    Counted, not enumerated: each search group pairs with every fetch of its
    address except those ``upper`` or more seconds after it, which is a
    suffix count per address (split by day).
    """
    s = searches.groupBy("ip", "sec").agg(_count().alias("n_s"))
    queries = s.withColumn("sec", F.col("sec") + (upper - 1))
    events = fetches.groupBy("ip", "sec").agg(_count().alias("ew"))
    counted = later_counts(queries, events, [["ip"]])
    totals = fetches.groupBy(F.col("ip").alias("_t_ip")).agg(_count().alias("_tot"))
    out = counted.join(totals, counted["ip"] == totals["_t_ip"], "inner")
    return (
        out.groupBy("ip")
        .agg(F.sum(F.col("n_s") * (F.col("_tot") - F.col("later_0"))).cast("long").alias("pairs"))
        .filter(F.col("pairs") > 0)
    )


def count_ip_join_pairs(searches: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per address in both logs: searches, fetches and their product."""
    s = searches.groupBy("ip").agg(_count().alias("searches"))
    f = fetches.groupBy(F.col("ip").alias("_f_ip")).agg(_count().alias("fetches"))
    out = s.join(f, s["ip"] == f["_f_ip"], "inner")
    return out.select(
        "ip",
        F.col("searches").cast("long"),
        F.col("fetches").cast("long"),
        (F.col("searches") * F.col("fetches")).cast("long").alias("pairs"),
    )


def attribute_first_search(searches: DataFrame, fetches: DataFrame, lo: int = -3, hi: int = 0) -> DataFrame:
    """One search per distinct fetch, among searches 1 to 2 seconds after it.

    The window is the reversed one of the legacy variant
    (``lo < f.sec - s.sec < hi``).  The chosen search is the earliest, ties
    broken by keyword and app, so keyword and app come from the same search.
    """
    frame = match_frame(searches, fetches, lo=lo, hi=hi, how="inner")
    picked = frame.groupBy("ip", "jb", "sec", "url").agg(
        F.min_by(
            F.struct("keyword", "app_name"), F.struct("s_sec", "keyword", "app_name")
        ).alias("_s")
    )
    return picked.select(
        "ip", seconds_to_ts(F.col("sec")).alias("ts"), "url", "_s.keyword", "_s.app_name"
    )


# --- delays between send and receipt --------------------------------------------------


def _tag(df: DataFrame, query: bool, weight: str) -> DataFrame:
    return df.withColumn("_q", F.lit(query)).withColumn(
        "_ew", (F.lit(0) if query else F.col(weight)).cast("long")
    )


def sends_with_receipts(sends: DataFrame, receipts: DataFrame, chunk: int = 7 * SECONDS_PER_DAY) -> DataFrame:
    """Each app's sends of an image beside the image's receipts: ``app_name, sends, receipts``.

    ``sends`` and ``receipts`` become lists by time chunk, so the lists of a
    popular image stay bounded; sends meet the chunks from their own on.
    """
    at = F.floor(F.col("sec") / chunk)
    s = sends.groupBy("url", "app_name", at.alias("_a_c")).agg(F.collect_list(F.struct("sec", F.col("a_n").alias("n"))).alias("sends"))
    r = receipts.groupBy("url", at.alias("_r_c")).agg(F.sort_array(F.collect_list(F.struct("sec", F.col("r_n").alias("n")))).alias("receipts"))
    return s.join(r, "url").filter(F.col("_r_c") >= F.col("_a_c")).select("app_name", "sends", "receipts")


def _links_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many links of each app have a delay of at most each of its ``delays``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        (a_row, a_sec, a_n), (r_row, r_sec, r_n) = (
            (pc.list_parent_indices(x).to_numpy(), *(x.flatten().field(i).to_numpy() for i in (0, 1)))
            for x in (batch.column("sends"), batch.column("receipts"))
        )
        # One sorted array holds the receipts of all rows, each row in a range of its own.
        first, last = r_sec.min(), r_sec.max()
        width = last - first + 2
        keys, received = r_row * width + r_sec - first, np.concatenate([[0], np.cumsum(r_n)])

        def until(sec: np.ndarray) -> np.ndarray:
            return received[np.searchsorted(keys, a_row * width + np.clip(sec - first, -1, width - 2), "right")]

        names = batch.column("app_name").dictionary_encode()
        app, before = names.indices.to_numpy()[a_row], until(a_sec)
        _, rows = np.unique(names.indices.to_numpy(), return_index=True)
        delays = batch.column("delays").take(pa.array(rows)).to_pylist()
        most = max(map(len, delays))
        grid = np.array([x + [0] * (most - len(x)) for x in delays], np.int64)
        found = np.zeros_like(grid)
        for k in range(most):
            np.add.at(found[:, k], app, a_n * (until(a_sec + grid[app, k]) - before))
        real = np.arange(most) < np.array([[len(x)] for x in delays])
        yield pa.RecordBatch.from_arrays(
            [names.dictionary.take(pa.array(np.nonzero(real)[0])), pa.array(grid[real]), pa.array(found[real])], ["app_name", "t", "found"]
        )


def receipt_delay_quantiles(
    frame: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    fanout: int = 32,
    store: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Per app: number of links and exact delay quantiles (seconds) over all links.

    A link is a (receipt row, attribution row) pair of the same url with the
    receipt strictly later; its delay is the difference of their times.
    No link is ever produced.  Sends are stored once beside the receipts of
    their image; a pass reads them where they lie and counts, by search in the
    sorted receipts, the links with delay at most ``t`` for ``fanout``
    thresholds per app and open interval at once.  Each quantile
    is the smallest delay whose count reaches ``q * links``, found by a
    ``fanout``-ary search that narrows its interval ``fanout``-fold per pass,
    so the number of passes grows with the logarithm of the time span only.

    ``store(df, name)``, when given, stores the inputs every pass reads and
    each pass's intervals as tables, which keeps the lineage short.
    """
    def keep(df: DataFrame, name: str) -> DataFrame:
        return store(df, name) if store is not None else df

    # One stored table of the frame's sends and receipts feeds both inputs,
    # so the interval join behind the frame runs once.
    tagged = keep(tag_sends_and_receipts(frame), "delay-sends-and-receipts")
    receipts = tagged.filter(~F.col("_q")).groupBy("url", "sec").agg(F.sum("_ew").alias("r_n"))
    sends = keep(
        tagged.filter(F.col("_q")).groupBy("url", "sec", "app_name").agg(F.sum("w").alias("a_n")),
        "delay-sends",
    )
    events = _tag(receipts, False, "r_n").select("url", "sec", "_q", "_ew")
    counted = suffix_counts(_tag(sends, True, "a_n").unionByName(events, allowMissingColumns=True), [["url"]])
    links = counted.groupBy("app_name").agg(F.sum(F.col("a_n") * F.col("later_0")).alias("links"))
    links = keep(links.filter(F.col("links") > 0), "delay-links")
    meetings = keep(sends_with_receipts(sends, receipts), "delay-meetings")
    first_send = sends.agg(F.min("sec")).first()[0]
    last_receipt = receipts.agg(F.max("sec")).first()[0]
    longest = max(int((last_receipt or 0) - (first_send or 0)), 1)
    passes = max(1, math.ceil(math.log(longest) / math.log(fanout)) + 1)
    q_values = F.array(*[F.lit(float(q)) for q in quantiles])
    # Invariant: the quantile lies in (lo, hi]; fewer than q * links links
    # have a delay of at most lo, at least that many of at most hi.
    intervals = links.select(
        "app_name",
        "links",
        F.explode(q_values).alias("q"),
        F.lit(0).cast("long").alias("lo"),
        F.lit(longest).cast("long").alias("hi"),
    )
    for step in range(passes):
        open_ = intervals.filter(F.col("hi") - F.col("lo") > 1)
        still_open = open_.count()
        if still_open == 0:
            break
        steps = open_.select(
            "app_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(fanout))).alias("_k")
        )
        # Quantiles of one app share its thresholds: a count serves all of them.
        t = (F.col("lo") + F.ceil((F.col("hi") - F.col("lo")) * F.col("_k") / fanout)).cast("long")
        grid = steps.groupBy("app_name").agg(F.collect_set(t).alias("delays"))
        # The grid has at most a row for each open interval: a proven bound.
        if still_open * fanout <= BROADCAST_MAX_ROWS:
            grid = F.broadcast(grid)
        found = meetings.join(grid, "app_name").mapInArrow(_links_within, "app_name string, t long, found long")
        counts = found.groupBy("app_name", "t").agg(F.sum("found").alias("_c")).join(
            open_.select("app_name", "links", "q"), "app_name"
        )
        reached = F.col("_c") >= F.col("q") * F.col("links")
        bounds = counts.groupBy("app_name", "q").agg(
            F.max(F.when(~reached, F.col("t"))).alias("_lo"),
            F.min(F.when(reached, F.col("t"))).alias("_hi"),
        )
        intervals = intervals.join(bounds, ["app_name", "q"], "left").select(
            "app_name",
            "links",
            "q",
            F.greatest(F.col("lo"), F.coalesce(F.col("_lo"), F.col("lo"))).alias("lo"),
            F.least(F.col("hi"), F.coalesce(F.col("_hi"), F.col("hi"))).alias("hi"),
        )
        intervals = keep(intervals, f"delay-intervals-{step}")
    names = [f"p{int(round(q * 100))}_s" for q in quantiles]
    return intervals.groupBy("app_name").agg(
        F.first("links").cast("long").alias("links"),
        *[
            F.max(F.when(F.col("q") == float(q), F.col("hi"))).cast("double").alias(n)
            for q, n in zip(quantiles, names)
        ],
    )


# --- over reach rows ----------------------------------------------------------------


def reach_by(reach: DataFrame, key: str, distinct_of: Sequence[tuple[str, str]]) -> DataFrame:
    """Total reach per ``key`` and distinct counts of other key parts."""
    return reach.groupBy(key).agg(
        F.sum("reach").cast("long").alias("reach"),
        *[F.countDistinct(col).cast("long").alias(name) for col, name in distinct_of],
    )


def reach_by_normalized_keyword(reach: DataFrame) -> DataFrame:
    """Reach per folded keyword and the number of original spellings."""
    per_kw = reach.groupBy("keyword").agg(F.sum("reach").alias("_r"))
    folded = per_kw.withColumn("folded", fold_keyword(F.col("keyword")))
    return folded.groupBy("folded").agg(
        F.sum("_r").cast("long").alias("reach"), F.count("keyword").cast("long").alias("variants")
    )


def top_images_per_keyword(reach: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` urls with the most reach per keyword, ties by url."""
    per = reach.groupBy("keyword", "url").agg(F.sum("reach").cast("long").alias("reach"))
    ranked = top_k(per, ["keyword"], [F.col("reach").desc(), F.col("url").asc()], k, "url")
    return ranked.select("keyword", F.col("rank").cast("int"), "url", "reach")


def top_keywords_per_app(searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most searched keywords per app, ties by keyword."""
    per = searches.groupBy("app_name", "keyword").agg(_count().cast("long").alias("searches"))
    ranked = top_k(per, ["app_name"], [F.col("searches").desc(), F.col("keyword").asc()], k, "keyword")
    return ranked.select("app_name", F.col("rank").cast("int"), "keyword", "searches")


def searches_per_day(searches: DataFrame) -> DataFrame:
    """Searches per UTC day and folded keyword: ``day, keyword, searches``."""
    spelt = searches.groupBy(seconds_to_day(F.col("sec")).alias("day"), "keyword").agg(_count().alias("n"))
    folded = spelt.select("day", fold_keyword(F.col("keyword")).alias("keyword"), "n")
    return folded.groupBy("day", "keyword").agg(F.sum("n").alias("searches"))


def trending_keywords(daily: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keywords of each day whose searches rose most against the week before.

    ``daily`` is the result of :func:`searches_per_day`.  The rise is the day's
    searches over one more than the daily mean of the seven days before.  The
    first seven days of the log have no full week before them and are left out.
    """
    week = Window.partitionBy("keyword").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    before = F.coalesce(F.sum("searches").over(week), F.lit(0)).alias("week_before")
    first = daily.select(F.min("day")).scalar()
    rises = (
        daily.filter(F.col("keyword") != "")
        .select("day", "keyword", "searches", before)
        .filter(F.col("day") >= F.date_add(first, 7))
        .withColumn("rise", 7 * F.col("searches") / (F.col("week_before") + 7))
    )
    ranked = top_k(rises, ["day"], [F.col("rise").desc(), F.col("searches").desc(), F.col("keyword").asc()], k, "keyword")
    return ranked.select("day", "rank", "keyword", "searches", "week_before", "rise")
