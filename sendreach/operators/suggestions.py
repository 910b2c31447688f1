"""Suggesting keywords: related ones, and corrections of misspelt ones.

Keywords are folded here, so case, width and white space make no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold_keyword
from .asof import latest_earlier
from .matching import match_frame, pairs_of
from .stats import conversion, top_k

#: Keywords of one image that a task compares with all others of that image.
HOLDERS_PER_PART = 2000


def keyword_images(frame: DataFrame) -> DataFrame:
    """The distinct images sent after searches for each folded keyword: ``keyword, url``."""
    pairs = pairs_of(frame).filter(F.col("url").isNotNull()).select("keyword", "url").distinct()
    folded = pairs.select(fold_keyword(F.col("keyword")).alias("keyword"), "url")
    return folded.filter(F.col("keyword") != "").distinct()


def related_keywords(images: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keywords whose images are most like those of each keyword.

    ``images`` is a stored result of :func:`keyword_images`.  Keywords are
    related if they share two images at least; similarity is the number of
    shared images over that of images of either.  Of two shared images only
    one can be the commonest of a keyword, so pairs are found without it: the
    most popular images, which nearly all keywords share, bring no pairs
    together.  Whether a pair shares its commonest images too is looked up.
    Other popular images are split into parts.
    """
    sizes = images.groupBy("keyword").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > 1)
    holders = images.groupBy("url").agg(F.count(F.lit(1)).alias("holders")).filter(F.col("holders") > 1)
    held = images.join(holders, "url").join(sizes, "keyword")
    commonest = held.groupBy("keyword").agg(F.max(F.struct("holders", "url"))["url"].alias("commonest"))
    rarer = held.join(commonest, "keyword").filter(F.col("url") != F.col("commonest"))

    parts = F.ceil(F.col("holders") / HOLDERS_PER_PART).cast("int")
    one = F.struct("keyword", "size", "commonest")
    left = rarer.select("url", F.pmod(F.hash("keyword"), parts).alias("part"), one.alias("a"))
    right = rarer.select("url", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), one.alias("b"))
    pairs = left.join(right, ["url", "part"]).filter(F.col("a.keyword") < F.col("b.keyword"))
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    for one, other in (("a", "b"), ("b", "a")):
        also = images.select(F.col("keyword").alias("_keyword"), F.col("url").alias("_url"))
        holds = (F.col(f"{one}.keyword") == F.col("_keyword")) & (F.col(f"{other}.commonest") == F.col("_url"))
        pairs = pairs.join(also, holds, "left").withColumn(f"{one}_holds", F.col("_url").isNotNull().cast("int")).drop("_keyword", "_url")
    same = (F.col("a.commonest") == F.col("b.commonest")).cast("int")
    pairs = pairs.withColumn("shared", F.col("common") + F.col("a_holds") + F.col("b_holds") - same).filter(F.col("shared") > 1)
    similarity = F.col("shared") / (F.col("a.size") + F.col("b.size") - F.col("shared"))
    both = F.explode(F.array(*[F.struct(F.col(f"{x}.keyword").alias("keyword"), F.col(f"{y}.keyword").alias("related")) for x, y in ("ab", "ba")]))
    rows = pairs.select(both.alias("pair"), "shared", similarity.alias("similarity")).select("pair.*", "shared", "similarity")
    ranked = top_k(rows, ["keyword"], [F.col("similarity").desc(), F.col("related")], k, "related")
    return ranked.select("keyword", "rank", "related", "shared", "similarity")


def keyword_results(searches: DataFrame, fetches: DataFrame) -> DataFrame:
    """Searches per folded keyword, and how many of them led to a send: ``keyword, searches, sent``."""
    spelt = conversion(searches, fetches, "keyword")
    folded = spelt.select(fold_keyword(F.col("keyword")).alias("keyword"), "searches", "matched")
    return (
        folded.filter(F.col("keyword") != "")
        .groupBy("keyword")
        .agg(F.sum("searches").alias("searches"), F.sum("matched").alias("sent"))
    )


def _segment(size: Column, edits: Column, number: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``number`` of a word that is cut into ``edits + 1`` even ones."""
    start = F.floor(size * number / (edits + 1)).cast("int")
    return start, F.floor(size * (number + 1) / (edits + 1)).cast("int") - start


def keyword_corrections(results: DataFrame, factor: int = 10) -> DataFrame:
    """The keyword that was probably meant, for keywords that lead to few sends.

    ``results`` is a stored result of :func:`keyword_results`.  Keywords of 3
    to 5 characters allow one edit, longer ones two.  Candidates lead to more
    than ``factor`` times as many sends; the one with the most is taken, then
    that with fewer edits, then the first by code point.  A word cut into one
    segment more than there are edits keeps one of them whole, moved by as
    many places at most; words meet only where such segments are equal.
    """
    size, edits, segment = F.length("keyword"), F.col("edits"), F.col("segment")
    segments = F.explode(F.sequence(F.lit(0), edits)).alias("segment")

    meant = results.filter((F.col("sent") > 0) & (size > 1)).select(
        F.col("keyword").alias("intended"), F.col("sent").alias("intended_sent"),
        F.length("keyword").alias("size"), F.explode(F.array(F.lit(1), F.lit(2))).alias("edits"),
    )
    meant = meant.filter(F.col("size") > F.col("edits")).select("*", segments)
    start, length = _segment(F.col("size"), edits, segment)
    meant = meant.withColumn("piece", F.xxhash64(F.substring("intended", start + 1, length)))

    misspelt = results.select("keyword", "searches", "sent", F.when(size > 5, 2).when(size > 2, 1).alias("edits"))
    misspelt = misspelt.filter(edits.isNotNull())
    misspelt = misspelt.select("*", F.explode(F.sequence(size - edits, size + edits)).alias("size")).select("*", segments)
    misspelt = misspelt.select("*", F.explode(F.sequence(-edits, edits)).alias("moved"))
    at = start + F.col("moved")
    misspelt = misspelt.filter((at >= 0) & (at + length <= F.length("keyword"))).withColumn(
        "piece", F.xxhash64(F.substring("keyword", at + 1, length))
    )

    near = misspelt.join(meant, ["edits", "size", "segment", "piece"]).filter(F.col("intended_sent") > factor * F.col("sent"))
    distance = F.levenshtein("keyword", "intended")
    near = near.withColumn("distance", distance).filter(F.col("distance") <= edits)
    best = F.min(F.struct((-F.col("intended_sent")).alias("rank"), "distance", "intended")).alias("best")
    return near.groupBy("keyword", "searches", "sent").agg(best).select(
        "keyword", "best.intended", F.col("best.distance").alias("edits"), "searches", "sent", (-F.col("best.rank")).alias("intended_sent")
    )


def search_steps(searches: DataFrame, fetches: DataFrame) -> DataFrame:
    """Distinct searches by folded keyword, and whether each led to a send: ``searcher, sec, keyword, sent``.

    ``searcher`` is a struct of ``ip`` and ``app_name``.
    """
    spelt = searches.select("keyword").distinct().withColumn("folded", fold_keyword(F.col("keyword")))
    sent = match_frame(searches, fetches, by=(), how="inner", fetch_by=()).select("ip", F.col("s_sec").alias("sec")).distinct()
    rows = searches.join(spelt.filter(F.col("folded") != ""), "keyword").select("ip", "app_name", "sec", "folded").distinct()
    return rows.join(sent.withColumn("sent", F.lit(True)), ["ip", "sec"], "left").select(
        F.struct("ip", "app_name").alias("searcher"), "sec", F.col("folded").alias("keyword"), F.coalesce("sent", F.lit(False)).alias("sent")
    )


def search_refinements(steps: DataFrame, within: int = 300) -> DataFrame:
    """What people search for next after a search without a send, and how often that led to one.

    ``steps`` is a stored result of :func:`search_steps`.  The next search of
    the same address in the same app counts if it comes less than ``within``
    seconds later and has another keyword; of several at one second the first
    by code point is next.
    """
    seconds = steps.groupBy("searcher", "sec").agg(F.min(F.struct("keyword", "sec", "sent")).alias("step"))
    # Seen backwards in time, the next search is the latest earlier one.
    backwards = seconds.withColumn("sec", -F.col("sec"))
    following = latest_earlier(backwards, "searcher", "step", "next").select("searcher", (-F.col("sec")).alias("sec"), "next")
    tried = steps.filter(~F.col("sent")).join(following, ["searcher", "sec"])
    tried = tried.filter((F.col("next.sec") - F.col("sec") < within) & (F.col("next.keyword") != F.col("keyword")))
    return tried.groupBy("keyword", F.col("next.keyword").alias("next_keyword")).agg(
        F.count(F.lit(1)).alias("times"), F.count_if("next.sent").alias("helped")
    )
