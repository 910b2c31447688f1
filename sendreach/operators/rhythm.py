"""Patterns in time: bursts of an image, returning searchers, and clients that fetch like clockwork."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import seconds_to_day, seconds_to_ts
from .asof import latest_earlier

HOUR = 3600


def hourly_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts per image and clock hour: ``url, hour, receipts``; ``receipts`` has ``sec, url, n_f``."""
    known = receipts.filter(F.col("url").isNotNull())
    return known.groupBy("url", F.floor(F.col("sec") / HOUR).alias("hour")).agg(F.sum("n_f").alias("receipts"))


def image_bursts(hourly: DataFrame, usual: int = 10, least: int = 10) -> DataFrame:
    """The hours in which each image was received far more often than usual.

    ``hourly`` is a stored result of :func:`hourly_receipts`.  The excess of a
    period is its receipts beyond ``usual`` times what the image has in as many
    hours on average; an image's burst is the period with the highest one, if
    that is ``least`` or more.  Of equal ones the earliest counts, then the
    shortest.  One pass over an image's hours finds it: the best start for a
    period that ends now is where the running sum was lowest so far.  Sums are
    scaled by the length of the log, so they are whole numbers and ties exact.
    """
    span = hourly.select(F.max("hour") - F.min("hour") + 1).scalar()
    image = Window.partitionBy("url")
    so_far = image.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = hourly.select("url", "hour", "receipts", span.alias("span"), F.sum("receipts").over(image).alias("all_receipts"))
    rows = rows.withColumn("total", F.sum("receipts").over(so_far))
    expected = usual * F.col("all_receipts")
    before = (F.col("total") - F.col("receipts")) * F.col("span") - expected * F.col("hour")
    start = F.min(F.struct(before.alias("sum"), F.col("hour").alias("hour"), (F.col("total") - F.col("receipts")).alias("total"))).over(so_far)
    rows = rows.withColumn("start", start)
    excess = F.col("total") * F.col("span") - expected * (F.col("hour") + 1) - F.col("start.sum")
    hours = F.col("hour") - F.col("start.hour") + 1
    found = F.struct(
        (-excess).alias("rank"), F.col("start.hour").alias("hour"), hours.alias("hours"), (F.col("total") - F.col("start.total")).alias("receipts")
    )
    bursts = rows.groupBy("url", "all_receipts", "span").agg(F.min(found).alias("burst"))
    return bursts.filter(-F.col("burst.rank") >= least * F.col("span")).select(
        "url",
        seconds_to_ts(F.col("burst.hour") * HOUR).alias("start_ts"),
        "burst.hours",
        "burst.receipts",
        "all_receipts",
        (-F.col("burst.rank") / F.col("span")).alias("excess"),
    )


def week_of(sec: Column) -> Column:
    """The Monday of the UTC week of epoch seconds."""
    day = seconds_to_day(sec)
    return F.date_sub(day, F.weekday(day))


def active_weeks(searches: DataFrame) -> DataFrame:
    """The weeks in which each address searched in each app, with its first one there."""
    weeks = searches.select("app_name", "ip", week_of(F.col("sec")).alias("week")).distinct()
    return weeks.withColumn("first_week", F.min("week").over(Window.partitionBy("app_name", "ip")))


def searcher_retention(active: DataFrame) -> DataFrame:
    """How many newcomers of each app and week search there again in each later week.

    ``active`` is a stored result of :func:`active_weeks`.  Weeks in which
    nobody searches in any app are left out; weeks without returning
    newcomers have 0.
    """
    returned = active.groupBy("app_name", "first_week", "week").agg(F.count(F.lit(1)).alias("returned"))
    last = active.select(F.max("week")).scalar()
    rows = returned.filter(F.col("week") == F.col("first_week")).select(
        "app_name", "first_week", F.col("returned").alias("newcomers"),
        F.explode(F.sequence("first_week", last, F.expr("interval 7 days"))).alias("week"),
    )
    rows = rows.join(active.select("week").distinct(), "week", "left_semi")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("app_name", "first_week", "week")]
    found = F.coalesce("b.returned", F.lit(0))
    return rows.alias("a").join(returned.alias("b"), same, "left").select(
        "a.app_name", "a.first_week", "a.week", "newcomers", found.alias("returned"), (found / F.col("newcomers")).alias("share")
    )


def client_gaps(downloads: DataFrame) -> DataFrame:
    """How often each pause occurs between a client's downloads: ``client, gap, times``.

    ``downloads`` has ``client, sec``.  Downloads of one second count as one.
    The pause before a client's first download is null.
    """
    seconds = downloads.groupBy("client", "sec").agg(F.count(F.lit(1)).alias("downloads")).withColumn("at", F.col("sec"))
    gaps = latest_earlier(seconds, "client", "at", "before").withColumn("gap", F.col("sec") - F.col("before"))
    return gaps.groupBy("client", "gap").agg(F.count(F.lit(1)).alias("times"), F.sum("downloads").alias("downloads"))


def scripted_clients(gaps: DataFrame) -> DataFrame:
    """How regular the pauses of each client with at least two of them are.

    ``gaps`` is a stored result of :func:`client_gaps`.  A client's usual pause
    is its most frequent one, the shortest of several; pauses within a second
    of it are regular.
    """
    real = F.col("gap").isNotNull()
    usual = F.max(F.when(real, F.struct("times", (-F.col("gap")).alias("shorter"))))
    clients = gaps.groupBy("client").agg(
        F.sum("downloads").alias("downloads"),
        F.coalesce(F.sum(F.when(real, F.col("times"))), F.lit(0)).alias("gaps"),
        (-usual["shorter"]).alias("usual_gap"),
    ).filter(F.col("gaps") > 1)
    near = F.abs(F.col("gap") - F.col("usual_gap")) <= 1
    return (
        gaps.join(clients.withColumnRenamed("downloads", "all_downloads"), "client")
        .groupBy("client", F.col("all_downloads").alias("downloads"), "gaps", "usual_gap")
        .agg(F.sum(F.when(near, F.col("times")).otherwise(0)).alias("regular"))
        .select("client.*", "downloads", "gaps", "usual_gap", "regular", (F.col("regular") / F.col("gaps")).alias("share"))
    )
