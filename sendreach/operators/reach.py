"""Reach: how often an image is fetched again after it was sent.

For a send ``f`` (a fetch matched by ``m(f) > 0`` searches), ``later(f)`` is
the number of receipts of the same URL at a strictly later time.  The reach
of ``(url, keyword, app_name)`` is the sum, over matching (search, fetch)
pairs with that key, of ``m(f) * later(f)`` (the legacy fan-out) or
of ``later(f)`` (``weighting='pair'``).  It equals the number of links the
explicit link join would produce, without producing them.

``later`` is a suffix count, computed by :func:`suffix_counts` as a window
over ``(url, day)`` partitions plus a per-url suffix over day totals.  A
popular URL is therefore spread over one partition per day, and no partition
ever holds more than a day of one URL's rows.

Sends and receipts are both rows of one match frame (a pair row or an
unmatched fetch group), so reach reads the frame once: one projection tags
each row as a query (a send) or an event (a receipt), one shuffle on
``(url, day)`` feeds both the window and the day totals, and the scans, the
parsing and the interval join behind the frame run a single time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import SECONDS_PER_DAY, seconds_to_day


def image_of(url: Column) -> Column:
    """The image a URL names: the URL up to its first ``?``."""
    return F.substring_index(url, "?", 1)


def suffix_counts(
    rows: DataFrame,
    key_sets: Sequence[Sequence[str]],
    horizon: int | None = None,
    chunk: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Query rows of ``rows`` with ``later_<i>`` added for each key set ``i``.

    ``rows`` mixes query rows (``_q`` true) and event rows (``_q`` false,
    weight ``_ew``; queries carry ``_ew`` 0).  ``later_<i>`` is the sum of
    ``_ew`` over events with the same values of ``key_sets[i]`` and ``sec``
    strictly greater than the query's (and, with ``horizon``, at most
    ``horizon`` seconds greater).  The first key set must be contained in
    every other one, so that one partitioning on it serves all of them.
    """
    first = list(key_sets[0])
    if any(not set(first) <= set(ks) for ks in key_sets):
        raise ValueError("the first key set must be contained in every other one")
    if horizon is not None:
        return _within_horizon(rows, key_sets, horizon, chunk)
    tagged = rows.withColumn("_c", F.floor(F.col("sec") / chunk))
    # One explicit shuffle; the window and the chunk totals both reuse it.
    parted = tagged.repartition(*first, "_c")
    out = parted
    for i, ks in enumerate(key_sets):
        # From the latest second back, the frame only grows: a running total.
        frame = (
            Window.partitionBy(*ks, "_c")
            .orderBy(F.col("sec").desc())
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        out = out.withColumn(f"_within_{i}", F.coalesce(F.sum("_ew").over(frame), F.lit(0)))
    out = out.filter(F.col("_q"))
    for i, ks in enumerate(key_sets):
        ks = list(ks)
        totals = parted.groupBy(*ks, "_c").agg(F.sum("_ew").alias("_tot"))
        after_w = (
            Window.partitionBy(*ks)
            .orderBy(F.col("_c").desc())
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        after = totals.select(
            *[F.col(k).alias(f"_a{i}_{k}") for k in ks],
            F.col("_c").alias(f"_a{i}_c"),
            F.coalesce(F.sum("_tot").over(after_w), F.lit(0)).alias(f"_after_{i}"),
        )
        cond = F.col("_c") == F.col(f"_a{i}_c")
        for k in ks:
            cond = cond & (F.col(k) == F.col(f"_a{i}_{k}"))
        out = out.join(after, cond, "left").drop(*[f"_a{i}_{k}" for k in ks], f"_a{i}_c")
        later = F.col(f"_within_{i}") + F.coalesce(F.col(f"_after_{i}"), F.lit(0))
        out = out.withColumn(f"later_{i}", later).drop(f"_within_{i}", f"_after_{i}")
    return out.drop("_ew", "_q", "_c")


def _within_horizon(
    rows: DataFrame, key_sets: Sequence[Sequence[str]], horizon: int, chunk: int
) -> DataFrame:
    """As :func:`suffix_counts` with a horizon: what comes later less what comes after it."""
    keys = sorted({k for ks in key_sets for k in ks})
    ends = rows.filter(F.col("_q")).select(*keys, (F.col("sec") + horizon).alias("sec")).distinct()
    ends = ends.withColumn("_ew", F.lit(0).cast("long")).withColumn("_q", F.lit(True))
    events = rows.filter(~F.col("_q")).select(*keys, "sec", "_ew", "_q")
    beyond = suffix_counts(ends.unionByName(events), key_sets, chunk=chunk).select(
        *[F.col(k).alias(f"_b_{k}") for k in keys],
        F.col("sec").alias("_b_sec"),
        *[F.col(f"later_{i}").alias(f"_beyond_{i}") for i in range(len(key_sets))],
    )
    cond = F.col("sec") + horizon == F.col("_b_sec")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_b_{k}"))
    out = suffix_counts(rows, key_sets, chunk=chunk).join(beyond, cond)
    for i in range(len(key_sets)):
        out = out.withColumn(f"later_{i}", F.col(f"later_{i}") - F.col(f"_beyond_{i}"))
    return out.drop(*[c for c in beyond.columns])


def later_counts(
    queries: DataFrame,
    events: DataFrame,
    key_sets: Sequence[Sequence[str]],
    horizon: int | None = None,
    chunk: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Add ``later_<i>`` to every row of ``queries`` for each key set ``i``.

    As :func:`suffix_counts`, with queries and events given apart;
    ``events`` has ``sec``, every key column and the weight ``ew``.
    """
    keys = sorted({k for ks in key_sets for k in ks})
    q = queries.withColumn("_ew", F.lit(0).cast("long")).withColumn("_q", F.lit(True))
    e = events.select(*keys, "sec", F.col("ew").cast("long").alias("_ew")).withColumn(
        "_q", F.lit(False)
    )
    return suffix_counts(q.unionByName(e, allowMissingColumns=True), key_sets, horizon, chunk)


def tag_sends_and_receipts(
    frame: DataFrame, weighting: str = "fanout", distinct_receipts: bool = False
) -> DataFrame:
    """Sends and receipts of a left match frame as one tagged table.

    A left match frame row is either a matching pair (a send: ``_q`` true,
    weight ``w``) or an unmatched fetch group (a receipt: ``_q`` false,
    event weight ``_ew``).  Rows with a null url are left out, as they never
    link.  Columns: ``url, sec, ip, keyword, app_name, w, _q, _ew``.
    """
    weight = F.col("n_s") * F.col("n_f")
    if weighting == "fanout":
        weight = weight * F.col("m")
    elif weighting != "pair":
        raise ValueError(f"unknown weighting {weighting!r}")
    is_send = F.col("n_s").isNotNull()
    receipt_weight = F.lit(1).cast("long") if distinct_receipts else F.col("n_f")
    return frame.filter(F.col("url").isNotNull()).select(
        "url",
        "sec",
        "ip",
        "keyword",
        "app_name",
        F.when(is_send, weight).alias("w"),
        is_send.alias("_q"),
        F.when(is_send, F.lit(0).cast("long")).otherwise(receipt_weight).alias("_ew"),
    )


def reach(
    frame: DataFrame,
    weighting: str = "fanout",
    distinct_receipts: bool = False,
    exclude_sender: bool = False,
    horizon: int | None = None,
    by_day: bool = False,
    canonical_images: bool = False,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Reach per ``(url, keyword, app_name)`` from a left match frame.

    Options, all off by default (the legacy answer):

    * ``weighting='pair'`` credits each (search, fetch) pair once instead of
      ``m`` times;
    * ``distinct_receipts`` counts each distinct receipt row once;
    * ``exclude_sender`` ignores receipts from the sending fetch's address;
    * ``horizon`` counts only receipts at most that many seconds after the send;
    * ``by_day`` adds ``day``, the UTC date of the send, to the key;
    * ``canonical_images`` takes URLs that differ only in their query string
      (plain, thumbnail and signed variants of one image) as one image, so a
      receipt of any variant counts for a send of any other.

    ``stage``, when given, is applied to the tagged send and receipt rows
    before counting; whole jobs pass one that stores them as a table, which
    cuts the lineage and lets the two counting branches read that table
    instead of recomputing the interval join.

    Keys whose reach is 0 are left out.  Null URLs never link.
    """
    rows = tag_sends_and_receipts(frame, weighting, distinct_receipts)
    if canonical_images:
        rows = rows.withColumn("url", image_of(F.col("url")))
    # Equal rows of one second add up before they are shuffled by url and day.
    by_ip = ["ip"] if exclude_sender else []
    rows = rows.groupBy("url", "sec", *by_ip, "keyword", "app_name", "_q").agg(
        F.sum("w").alias("w"), F.sum("_ew").alias("_ew")
    )
    if stage is not None:
        rows = stage(rows)
    key_sets = [["url"], ["url", "ip"]] if exclude_sender else [["url"]]
    counted = suffix_counts(rows, key_sets, horizon=horizon)
    later = F.col("later_0")
    if exclude_sender:
        later = later - F.col("later_1")
    keys = ["url", "keyword", "app_name"]
    if by_day:
        counted = counted.withColumn("day", seconds_to_day(F.col("sec")))
        keys = ["day"] + keys
    return (
        counted.groupBy(*keys)
        .agg(F.sum(F.col("w") * later).cast("long").alias("reach"))
        .filter(F.col("reach") > 0)
    )
