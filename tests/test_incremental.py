"""Reach kept by day against reach counted at once, with days that stop, repeat and gain late rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sendreach.operators import matching
from sendreach.operators import reach as reach_ops
from sendreach.plans import queries as q
from sendreach.plans.incremental import DailyReach, with_day
from sendreach.sources.storage import checkpoint_table, fresh_folder
from sendreach.streaming import reach as stream_reach

COLUMNS = ["url", "keyword", "app_name", "reach"]


def rows_of(df):
    return sorted(map(tuple, df.select(COLUMNS).collect()), key=str)


@pytest.fixture(scope="module", params=["smallest", "odd"])
def logs(request, spark):
    folder = request.getfixturevalue(request.param)
    return [checkpoint_table(with_day(df), fresh_folder(spark, "rows")) for df in (q._searches(spark, folder), q._fetches(spark, folder))]


def test_each_day_gives_the_reach_so_far(spark, logs):
    searches, fetches = logs
    daily = DailyReach(spark, fresh_folder(spark, "daily"))
    assert rows_of(daily.read()) == []
    last = fetches.agg(F.max("day")).first()[0]
    done = []
    for day in (last - 20, last - 19, last):
        so_far = [df.filter(F.col("day") <= day) for df in logs]
        done += daily.update(*so_far)
        assert rows_of(daily.read()) == rows_of(reach_ops.reach(matching.match_frame(*so_far)))
    assert len(done) == len(set(done)) and last in done
    assert daily.update(*logs) == []


def test_late_rows_and_stops(spark, logs, monkeypatch):
    searches, fetches = logs
    daily = DailyReach(spark, fresh_folder(spark, "daily"))
    early = fetches.filter("pmod(hash(ip, sec, url), 50) > 0")
    daily.update(searches, early)
    with monkeypatch.context() as patched:  # stopped after some sums were written, before they are listed
        patched.setattr(spark, "createDataFrame", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily.update(searches, fetches)
    assert rows_of(daily.read()) == rows_of(reach_ops.reach(matching.match_frame(searches, early)))
    assert daily.update(searches, fetches)
    assert rows_of(daily.read()) == rows_of(reach_ops.reach(matching.match_frame(searches, fetches)))


def test_search_before_midnight_matches_fetch_after_it(spark):
    searches = [("a", 86395, "cat", "App"), ("a", 86399, "cat", "App")]
    fetches = [("a", 86402, "u"), ("b", 86500, "u"), ("b", 200_000, "u")]
    daily = DailyReach(spark, fresh_folder(spark, "daily"))
    s = with_day(spark.createDataFrame(searches, "ip string, sec long, keyword string, app_name string"))
    f = with_day(spark.createDataFrame(fetches, "ip string, sec long, url string"))
    daily.update(s.limit(1), f)
    assert rows_of(daily.read()) == [("u", "cat", "App", 2)]
    assert daily.update(s, f) == [0, 1]  # the late search belongs to one day and matches on the next
    assert rows_of(daily.read()) == [("u", "cat", "App", 8)]


def test_stream_goes_on_where_it_stopped(spark, logs):
    """Files that arrive between two runs count as if they had been there from the start."""
    searches, fetches = (df.drop("day") for df in logs)
    source, state = fresh_folder(spark, "source"), fresh_folder(spark, "state")
    late = F.pmod(F.hash("ip", "sec"), F.lit(3)) == 0
    for part in (late, ~late):
        for name, df in (("searches", searches), ("fetches", fetches)):
            df.filter(part).write.mode("append").parquet(f"{source}/{name}")
        streams = [spark.readStream.schema(df.schema).parquet(f"{source}/{name}") for name, df in (("searches", searches), ("fetches", fetches))]
        got = rows_of(stream_reach.follow_logs(spark, *streams, state))
    assert got == rows_of(reach_ops.reach(matching.match_frame(searches, fetches)))
