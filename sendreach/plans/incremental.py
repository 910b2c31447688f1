"""Keeping reach current as new logs land, from sums that are stored for each day.

A receipt credits every earlier send of its image.  Within a day, reach is
counted from the day's own rows; across days it is the send weight of each key
on the earlier day times the image's receipts on the later one.  So it is enough
to store, for each day, every key's reach within the day and its send weight,
and every image's receipts.  No day's sums depend on another day's, except that
a search in its last seconds can match a fetch after midnight.

Days are written in any order, again whenever rows of theirs come in late, and
totals are derived when the table is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import day_number
from ..operators import matching, reach as reach_ops
from ..operators.lookup import bounded_broadcast
from ..sources import storage

SUMS_SCHEMA = "url string, keyword string, app_name string, reach long, sent long, receipts long, day long, run string"
APPLIED_SCHEMA = "day long, searches long, fetches long, run string, applied_at timestamp"
KEY = ("url", "keyword", "app_name")
#: Most files that one day's sums are written to.
DAY_FILES = 64


def with_day(df: DataFrame) -> DataFrame:
    """``df`` with the number of each row's UTC day, by which tables of rows may be partitioned."""
    return df.withColumn("day", day_number(F.col("sec")))


def _last_match(sec: Column) -> Column:
    """The latest second at which a fetch can match a search."""
    return sec + matching.SEND_WINDOW[1] - 1


class DailyReach:
    """Reach under ``path``: the sums of each day, and a list of what was applied.

    Every application of a day has a name of its own (``run``) and is listed
    once its sums are written; the latest one listed counts.  So a stop at any
    point, or applying a day again, leaves right totals, and nothing is ever
    deleted or overwritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.sums_path = f"{path}/sums"
        self.applied_path = f"{path}/applied"

    def _read(self, path: str, schema: str) -> DataFrame:
        if not storage.path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def applied(self) -> DataFrame:
        """The latest application of each day: ``day, searches, fetches, run``."""
        latest = F.max_by(F.struct("searches", "fetches", "run"), F.struct("applied_at", "run")).alias("latest")
        return self._read(self.applied_path, APPLIED_SCHEMA).groupBy("day").agg(latest).select("day", "latest.*")

    def update(self, searches: DataFrame, fetches: DataFrame) -> list[int]:
        """Apply every day that is new or has gained rows; return those days.

        ``searches`` (``ip, sec, keyword, app_name, day``) and ``fetches``
        (``ip, sec, url, day``) hold all rows so far of the days they cover
        (see :func:`with_day`).  Days are compared by their numbers of rows;
        only those of changed days are read again.
        """
        reached = F.explode(F.array_distinct(F.array("day", day_number(_last_match(F.col("sec"))))))
        rows = searches.select(reached.alias("day"), F.lit(1).alias("s"), F.lit(0).alias("f")).union(
            fetches.select("day", F.lit(0), F.lit(1))
        )
        counts = rows.groupBy("day").agg(F.sum("s").alias("searches"), F.sum("f").alias("fetches"))
        changed = counts.join(self.applied(), ["day", "searches", "fetches"], "left_anti").collect()
        if not changed:
            return []
        days = sorted(r["day"] for r in changed)
        before = sorted({d - 1 for d in days} | set(days))
        near = searches.filter(F.col("day").isin(before) & (F.col("day").isin(days) | day_number(_last_match(F.col("sec"))).isin(days)))
        frame = matching.match_frame(near, fetches.filter(F.col("day").isin(days)))
        run = uuid.uuid4().hex
        self._add_sums(frame, run)
        listed = self.spark.createDataFrame([(*r, run) for r in changed], "day long, searches long, fetches long, run string")
        listed.withColumn("applied_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.applied_path)
        return days

    def _add_sums(self, frame: DataFrame, run: str) -> None:
        """Write the sums of all days in a match frame."""
        tagged = with_day(reach_ops.tag_sends_and_receipts(frame))
        tagged = storage.checkpoint_table(tagged, storage.fresh_folder(self.spark, "changed-days"))
        keys = reach_ops.suffix_counts(tagged, [["url", "day"]]).groupBy("day", *KEY).agg(
            F.sum(F.col("w") * F.col("later_0")).alias("reach"), F.sum("w").alias("sent")
        )
        receipts = tagged.filter(~F.col("_q")).groupBy("day", "url").agg(F.sum("_ew").alias("receipts"))
        sums = keys.unionByName(receipts, allowMissingColumns=True).withColumn("run", F.lit(run))
        sums = sums.repartition("day", F.pmod(F.hash("url"), F.lit(DAY_FILES)))
        sums.write.mode("append").partitionBy("day", "run").parquet(self.sums_path)

    def read(self) -> DataFrame:
        """Reach over all applied days: ``url, keyword, app_name, reach`` with reach above 0."""
        latest = bounded_broadcast(self.applied().select("day", "run"))
        sums = self._read(self.sums_path, SUMS_SCHEMA).join(latest, ["day", "run"])
        later_days = Window.partitionBy("url").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
        later = sums.groupBy("url", "day").agg(F.sum("receipts").alias("receipts"))
        later = later.select("url", "day", F.coalesce(F.sum("receipts").over(later_days), F.lit(0)).alias("later"))
        total = F.sum(F.col("reach") + F.col("sent") * F.col("later")).cast("long").alias("reach")
        sent = sums.filter(F.col("sent").isNotNull())
        return sent.join(later, ["url", "day"]).groupBy(*KEY).agg(total).filter(F.col("reach") > 0)
