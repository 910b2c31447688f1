"""Matching and reach plans against brute-force enumeration of all pairs.

The inputs are small, random and deliberately awkward: exact repeats,
same-second rows, a busy address, null URLs and null keywords, and times
that straddle bucket and day boundaries.
"""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sendreach.operators import matching, reach as reach_ops
from sendreach.operators.matching import REPEAT_BLOCK, repeat_rows
from sendreach.operators.reach import suffix_counts

DAY = 86400


def make_rows(seed: int):
    rnd = random.Random(seed)
    ips = ["10.0.0.1", "10.0.0.2", "100.64.0.9", "2001:db8::1"]
    urls = ["https://img.example/a.gif", "https://img.example/b.gif", "https://img.example/a.gif?s=1", None]
    base = 20 * DAY - 30
    searches, fetches = [], []
    for _ in range(60):
        row = (
            rnd.choice(ips),
            base + rnd.randrange(0, 2 * DAY, 7) + rnd.randrange(0, 40),
            rnd.choice(["cat", "Cat", "dog", None]),
            rnd.choice(["App One", "None", "abc"]),
        )
        searches.append(row)
        if rnd.random() < 0.15:
            searches.append(row)
    for s_ip, s_sec, _, _ in list(searches):
        for _ in range(rnd.randrange(0, 3)):
            fetches.append((s_ip, s_sec + rnd.randrange(-2, 14), rnd.choice(urls)))
    for _ in range(150):
        fetches.append((rnd.choice(ips), base + rnd.randrange(0, 3 * DAY), rnd.choice(urls)))
    for f in list(fetches):
        if rnd.random() < 0.1:
            fetches.append(f)
    return searches, fetches


def brute(searches, fetches, lo=0, hi=10):
    """Sends, receipts and attributions by enumerating every (search, fetch) pair."""
    sends, attributions, receipts = [], [], []
    for f_ip, f_sec, url in fetches:
        matched = [s for s in searches if s[0] == f_ip and lo < f_sec - s[1] < hi]
        if not matched:
            receipts.append((f_ip, f_sec, url))
        for s_ip, s_sec, kw, app in matched:
            sends.append((f_ip, f_sec, url))
            attributions.append(((s_ip, f_sec, kw, url, app), len(matched), s_ip))
    return sends, receipts, attributions


def brute_reach(searches, fetches, weighting="fanout", distinct=False, exclude_sender=False, horizon=None, by_day=False):
    _, receipts, attributions = brute(searches, fetches)
    if distinct:
        receipts = list(set(receipts))
    out = Counter()
    for (ip, a_sec, kw, url, app), m, s_ip in attributions:
        if url is None:
            continue
        weight = m if weighting == "fanout" else 1
        later = sum(
            1
            for r_ip, r_sec, r_url in receipts
            if r_url == url
            and r_sec > a_sec
            and (horizon is None or r_sec - a_sec <= horizon)
            and not (exclude_sender and r_ip == s_ip)
        )
        key = (url, kw, app)
        if by_day:
            key = (a_sec // DAY,) + key
        out[key] += weight * later
    return Counter({k: v for k, v in out.items() if v > 0})


@pytest.fixture(scope="module", params=[1, 2])
def case(spark, request):
    searches, fetches = make_rows(request.param)
    s = spark.createDataFrame(searches, "ip string, sec long, keyword string, app_name string")
    f = spark.createDataFrame(fetches, "ip string, sec long, url string")
    return searches, fetches, matching.match_frame(s, f)


def rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_sends(case):
    searches, fetches, frame = case
    sends, _, _ = brute(searches, fetches)
    assert rows(matching.match_sends(frame), ["ip", "sec", "url"]) == Counter(sends)


def test_receipts_keep_repeats(case):
    searches, fetches, frame = case
    _, receipts, _ = brute(searches, fetches)
    assert rows(matching.find_receipts(frame), ["ip", "sec", "url"]) == Counter(receipts)
    assert rows(matching.find_receipts(frame, distinct=True), ["ip", "sec", "url"]) == Counter(set(receipts))


@pytest.mark.parametrize("weighting", ["fanout", "pair"])
def test_attributions(case, weighting):
    searches, fetches, frame = case
    _, _, attributions = brute(searches, fetches)
    want = Counter()
    for row, m, _ in attributions:
        want[row] += m if weighting == "fanout" else 1
    got = rows(matching.attribute_sends(frame, weighting), ["ip", "sec", "keyword", "url", "app_name"])
    assert got == want


def test_links(case):
    searches, fetches, frame = case
    _, receipts, attributions = brute(searches, fetches)
    want = Counter()
    for (a_ip, a_sec, kw, url, app), m, _ in attributions:
        for r_ip, r_sec, r_url in receipts:
            if url is not None and r_url == url and r_sec > a_sec:
                want[(r_ip, r_sec, kw, url, app)] += m
    got = rows(matching.link_receipts(frame), ["ip", "sec", "keyword", "url", "app_name"])
    assert got == want
    # Reach is the link count per key, computed without the links.
    per_key = Counter()
    for (ip, sec, kw, url, app), n in want.items():
        per_key[(url, kw, app)] += n
    assert rows(reach_ops.reach(frame), ["url", "keyword", "app_name", "reach"]) == Counter(
        {k + (v,): 1 for k, v in per_key.items()}
    )


def test_links_of_few_rows_are_made_by_many_tasks(spark):
    urls = [f"https://img.example/{i}.gif" for i in range(40)]
    searches = spark.createDataFrame([("10.0.0.1", 100, "cat", "abc")], "ip string, sec long, keyword string, app_name string")
    fetches = [("10.0.0.1", 105, url) for url in urls] + [("10.0.0.2", 200, url) for url in urls]
    frame = matching.match_frame(searches, spark.createDataFrame(fetches, "ip string, sec long, url string"))
    links = matching.link_receipts(frame).select("url", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.url for r in links) == sorted(urls)
    assert len({r.task for r in links}) > spark.sparkContext.defaultParallelism


def test_links_of_rows_repeated_very_often(spark):
    often = matching.LINK_COPIES + 5
    url = "https://img.example/a.gif"
    searches = spark.range(often).selectExpr("'10.0.0.1' ip", "100L sec", "'cat' keyword", "'abc' app_name")
    sent = spark.createDataFrame([("10.0.0.1", 105, url)], "ip string, sec long, url string")
    received = spark.range(3).selectExpr("'10.0.0.2' ip", "200L sec", f"'{url}' url")
    frame = matching.match_frame(searches, sent.unionByName(received))
    assert matching.link_receipts(frame, "pair").count() == 3 * often
    assert matching.link_groups(frame).agg(F.sum("n")).first()[0] == 3 * often * often


OPTIONS = [
    {},
    {"weighting": "pair"},
    {"distinct": True},
    {"exclude_sender": True},
    {"horizon": 3600},
    {"horizon": DAY},
    {"by_day": True},
]


@pytest.mark.parametrize("options", OPTIONS, ids=lambda o: ",".join(o) or "default")
def test_reach_options(case, options):
    searches, fetches, frame = case
    want = brute_reach(searches, fetches, **options)
    spark_options = dict(options)
    if spark_options.pop("distinct", False):
        spark_options["distinct_receipts"] = True
    got_df = reach_ops.reach(frame, **spark_options)
    if options.get("by_day"):
        got_df = got_df.withColumn("day", F.unix_date("day").cast("long"))
        cols = ["day", "url", "keyword", "app_name", "reach"]
    else:
        cols = ["url", "keyword", "app_name", "reach"]
    got = {tuple(r[:-1]): r[-1] for r in got_df.select(*cols).collect()}
    assert got == dict(want)


def test_other_windows(spark, case):
    searches, fetches, _ = case
    s = spark.createDataFrame(searches, "ip string, sec long, keyword string, app_name string")
    f = spark.createDataFrame(fetches, "ip string, sec long, url string")
    for lo, hi in [(0, 5), (0, 30), (-3, 2)]:
        frame = matching.match_frame(s, f, lo, hi)
        sends, receipts, _ = brute(searches, fetches, lo, hi)
        assert rows(matching.match_sends(frame), ["ip", "sec", "url"]) == Counter(sends), (lo, hi)
        assert rows(matching.find_receipts(frame), ["ip", "sec", "url"]) == Counter(receipts), (lo, hi)


def test_later_count_is_linear_in_the_seconds_of_one_image(spark):
    seconds = 50_000
    rows = spark.range(2 * seconds).selectExpr(
        "'u' as url", "id div 2 as sec", "id % 2 = 0 as _q", "cast(id % 2 as long) as _ew"
    )
    began = time.monotonic()
    got = suffix_counts(rows, [["url"]]).selectExpr("sum(later_0)").first()[0]
    assert got == seconds * (seconds - 1) // 2
    within = suffix_counts(rows, [["url"]], horizon=3 * DAY).selectExpr("sum(later_0)").first()[0]
    assert within == got
    assert time.monotonic() - began < 60


def test_repeated_rows_beyond_one_block(spark):
    rows = spark.createDataFrame([("a", 2 * REPEAT_BLOCK + 3), ("b", 0), ("c", 1)], "k string, n long")
    got = {r["k"]: r["count"] for r in repeat_rows(rows, rows["n"]).groupBy("k").count().collect()}
    assert got == {"a": 2 * REPEAT_BLOCK + 3, "c": 1}


@pytest.mark.parametrize("seed", [3, 4])
def test_matched_fetches_count_searches_without_pairing_rows(spark, capsys, seed):
    searches, fetches = make_rows(seed)
    # Seconds before 1970 and every gap around the window, with a busy second of searches.
    searches += [("10.0.0.5", second, "cat", "abc") for second in (-7, 0, 100) for _ in range(3)]
    fetches += [("10.0.0.5", second + gap, "https://img.example/c.gif") for second in (-7, 0, 100) for gap in range(-2, 13)]
    s = spark.createDataFrame(searches, "ip string, sec long, keyword string, app_name string")
    f = spark.createDataFrame(fetches, "ip string, sec long, url string")
    matched = matching.matched_fetches(s, f)
    expected = {
        row: (n, sum(x[0] == row[0] and 0 < row[1] - x[1] < 10 for x in searches)) for row, n in Counter(fetches).items()
    }
    rows = matched.collect()
    assert len(rows) == len(expected)
    assert {(r.ip, r.sec, r.url): (r.n_f, r.m) for r in rows} == expected
    capsys.readouterr()
    matched.explain()
    # Pairs would have to be sorted for a window, which takes most of a task's memory.
    assert "Window" not in capsys.readouterr().out


def test_matched_fetches_are_held_once_by_a_task(spark, capsys):
    s = spark.createDataFrame([("10.0.0.1", 5, "cat", "abc")], "ip string, sec long, keyword string, app_name string")
    f = spark.createDataFrame([("10.0.0.1", 7, "u"), ("10.0.0.1", 7, None), ("10.0.0.1", 7, None), (None, 7, "u")], "ip string, sec long, url string")
    matched = matching.matched_fetches(s, f)
    assert rows(matched, ["ip", "sec", "url", "n_f", "m"]) == Counter(
        [("10.0.0.1", 7, "u", 1, 1), ("10.0.0.1", 7, None, 2, 1), (None, 7, "u", 1, 0)]
    )
    capsys.readouterr()
    matched.explain()
    plan = capsys.readouterr().out
    # Groups come from the one sorted copy that the join needs, not from hash tables beside it.
    assert not re.search(r"HashAggregate\(keys=\[[^]]*url", plan)
    assert len(re.findall(r"\bSort \[", plan)) == 2
