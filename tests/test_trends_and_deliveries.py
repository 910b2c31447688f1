"""Trending keywords, failed deliveries and corrected reach against plain Python over the same rows."""

from __future__ import annotations

import datetime
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sendreach.functions.params import anchored_param
from sendreach.operators import ingest
from sendreach.plans import queries as q

from .test_matching import brute, brute_reach


@pytest.fixture(scope="module", params=["smallest", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_trending_keywords(spark, folder):
    daily, first = Counter(), None
    for sec, keyword in tuples(q._searches(spark, folder).select("sec", "keyword")):
        day = datetime.date(1970, 1, 1) + datetime.timedelta(days=sec // 86400)
        first = min(first or day, day)
        daily[day, " ".join(unicodedata.normalize("NFKC", keyword).lower().split())] += 1
    want = defaultdict(list)
    for (day, keyword), n in daily.items():
        if keyword and (day - first).days >= 7:
            before = sum(daily.get((day - datetime.timedelta(days=i), keyword), 0) for i in range(1, 8))
            want[day].append((-7 * n / (before + 7), -n, keyword, before))
    rows = [
        (day, rank, keyword, -n, before, -rise)
        for day, found in want.items()
        for rank, (rise, n, keyword, before) in enumerate(sorted(found)[:20], 1)
    ]
    assert rows and sorted(tuples(q.trending_keywords(spark, folder))) == sorted(rows)


def test_failed_deliveries(spark, folder):
    searches = tuples(q._searches(spark, folder).select("ip", "sec", "keyword", "app_name"))
    raw = q._cdn(spark, folder)
    fetches = tuples(ingest.accepted(ingest.classify_fetches(raw, ["status"]), ["ip", "sec", "url", "status"]))
    sends, _, _ = brute(searches, [f[:3] for f in fetches])
    sent, first = set(sends), {}
    for _, sec, url in sends:
        first[url] = min(first.get(url, sec), sec)
    linked = defaultdict(list)
    for ip, sec, url, status in fetches:
        if url is not None and url in first and sec > first[url] and (ip, sec, url) not in sent:
            linked[url].append((ip, status >= 400))
    want = []
    for url, rows in linked.items():
        reached = {ip for ip, failed in rows if not failed}
        receivers = {ip for ip, _ in rows}
        if any(failed for _, failed in rows):
            want.append((url, len(rows), sum(failed for _, failed in rows), len(receivers), len(receivers - reached)))
    assert sorted(tuples(q.failed_image_deliveries(spark, folder))) == sorted(want)


def test_corrected_reach(spark, folder):
    raw, apps = q._api(spark, folder), q._apps(spark, folder)
    columns = ["ip", "sec", "keyword", "app_name"]
    fetches = tuples(q._fetches(spark, folder).select("ip", "sec", "url"))
    strict = ingest.searches_from_requests(raw, apps, strict=True, param=anchored_param)
    corrected = brute_reach(tuples(strict.select(columns)), fetches, "pair")
    legacy = brute_reach(tuples(q._searches(spark, folder).select(columns)), fetches)
    want = [(*key, corrected[key], legacy[key]) for key in corrected.keys() | legacy.keys()]
    assert want and sorted(tuples(q.reach_corrected_rules(spark, folder))) == sorted(want)


def test_whole_name_parameters_reach_searches(spark):
    # Requests made up for the test: a last parameter without '&', and a name that ends in q.
    rows = [("10.0.0.1", "GET", "02/Mar/2026:00:00:01", 1, "/v1/gifs/search", p, 200) for p in ("app_id=a&q=cat", "seq=3&q=dog&x=1")]
    raw = spark.createDataFrame(rows, "srcIP string, method string, sTime string, latency int, api string, params string, code int")
    apps = spark.createDataFrame([("a", "App")], "app_id string, app_name string")
    found = ingest.searches_from_requests(raw, apps, strict=True, param=anchored_param).select("keyword", "app_name")
    assert sorted(tuples(found)) == [("cat", "App"), ("dog", "None")]
    assert found.filter(F.col("keyword") == "3").count() == 0
