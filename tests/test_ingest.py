"""Text-log parsing, quarantine and the Parquet request filter.

Each rule is restated in plain Python and applied line by line to the
smallest copy of the logs and to hand-written awkward lines.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sendreach.operators import ingest

from .test_functions import decode_rule, parse_time, substring_rule


def apps_map(folder):
    t = pq.read_table(os.path.join(folder, "apps.parquet")).to_pylist()
    first, second = list(t[0])[:2]
    return {r[first]: r[second] for r in t}


def search_line_rule(line, apps):
    if line is None:
        return None
    q = substring_rule(line, "q")
    if q is None or "[" not in line or "]" not in line or " " not in line:
        return None
    left, right = line.find("["), line.find("]")
    if right <= left:
        return None
    sec = parse_time(line[left + 1:right])
    keyword = decode_rule(q)
    if sec is None or keyword is None:
        return None
    raw_app = substring_rule(line, "app_id")
    app_name = None
    if raw_app is not None:
        app_id = decode_rule(raw_app)
        if app_id is None:
            return None
        app_name = apps.get(app_id, app_id)
    return (line, line[: line.find(" ")], sec, keyword, app_name)


def fetch_line_rule(line):
    if line is None or " " not in line:
        return None
    left, right = line.find("["), line.find("]")
    get, http = line.find("GET "), line.find(" HTTP")
    if min(left, right, get, http) < 0 or right <= left or http < get + 4:
        return None
    sec = parse_time(line[left + 1:right])
    if sec is None:
        return None
    return (line, line[: line.find(" ")], sec, line[get + 4:http])


# Access-log lines made up for the test, including broken ones.
SEARCH_LINES = [
    '10.0.0.1 - - [02/Mar/2026:10:00:00 +0800] "GET /v1/gifs/search?q=cat&app_id=x1& HTTP/1.1" 200 1 "-" "ua" 0.01',
    '10.0.0.1 - - [02/Mar/2026:10:00:00 +0800] "GET /v1/gifs/search?q=cat&app_id=x1& HTTP/1.1" 200 1 "-" "ua" 0.01',
    '10.0.0.2 - - [02/Mar/2026:10:00:01 +0800] "GET /v1/gifs/search?app_id=x1&q=dog HTTP/1.1" 200 1 "https://r.example/?a=1&b=2" "ua" 0.01',
    '10.0.0.3 - - [02/Mar/2026:10:00:02 +0800] "GET /v1/gifs/search?q=100%&x=1 HTTP/1.1" 200 1 "-" "ua" 0.01',
    '10.0.0.4 - - [31/Feb/2026:10:00:02 +0800] "GET /v1/gifs/search?q=a&x=1 HTTP/1.1" 200 1 "-" "ua" 0.01',
    '10.0.0.5 - - 02/Mar/2026:10:00:02 +0800 "GET /v1/gifs/search?q=a&x=1 HTTP/1.1"',
    '10.0.0.6 - - ]02/Mar/2026:10:00:02[ "GET /v1/gifs/search?q=a&x=1 HTTP/1.1"',
    '[02/Mar/2026:10:00:02]q=a&',
    '10.0.0.7 - - [02/Mar/2026:10:00:03 +0800] "POST /v1/trending?q=%E7%8C%AB&app_id=%zz& HTTP/1.1"',
    '10.0.0.8 - - [02/Mar/2026:10:00:04 +0800] "GET /v1/trending?q=%E7%8C%AB+x&app_id=unknown& HTTP/1.1"',
    "",
    "   ",
    "#Fields: junk",
    '10.0.0.9 - - [02/Mar/2026:10:00',
]

FETCH_LINES = [
    '10.0.0.1 - 12 [02/Mar/2026:10:00:05 +0800] "GET https://img.example/a.gif?s=1 HTTP/1.1" 200 10 "-" "ua"',
    '10.0.0.1 - 12 [02/Mar/2026:10:00:05 +0800] "GET https://img.example/a.gif?s=1 HTTP/1.1" 200 10 "-" "ua"',
    '10.0.0.2 - 12 [02/Mar/2026:10:00:06 +0800] "HEAD https://img.example/a.gif HTTP/1.1" 200 0 "-" "ua"',
    '10.0.0.3 - 12 [02/Mar/2026:10:00:07 +0800] "GET https://img.example/b.gif" 200 10 "-" "ua"',
    '10.0.0.4 - 12 [02/Mar/2026:10:00:08 +0800] "GET  HTTP/1.1" 304 0 "-" "ua"',
    '10.0.0.5 - 12 [2026-03-02 10:00:08] "GET https://img.example/b.gif HTTP/1.1" 200 1 "-" "ua"',
    ' HTTP GET [02/Mar/2026:10:00:08]',
    "",
    "garbage",
]


def as_rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def lines_of(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).select("value")


@pytest.fixture(scope="module")
def search_lines(spark, smallest):
    made = spark.createDataFrame([(v,) for v in SEARCH_LINES], "value string")
    return lines_of(spark, smallest, "api_log_lines").unionByName(made)


@pytest.fixture(scope="module")
def fetch_lines(spark, smallest):
    made = spark.createDataFrame([(v,) for v in FETCH_LINES], "value string")
    return lines_of(spark, smallest, "cdn_log_lines").unionByName(made)


def test_search_lines(spark, smallest, search_lines):
    apps = apps_map(smallest)
    apps_df = spark.read.parquet(os.path.join(smallest, "apps.parquet"))
    want = Counter()
    for (line,) in search_lines.collect():
        parsed = search_line_rule(line, apps)
        if parsed is not None:
            want[parsed] += 1
    got = as_rows(ingest.parse_search_lines(search_lines, apps_df), ["value", "ip", "sec", "keyword", "app_name"])
    assert got == want
    assert sum(want.values()) > 0


def test_fetch_lines(fetch_lines):
    want = Counter()
    for (line,) in fetch_lines.collect():
        parsed = fetch_line_rule(line)
        if parsed is not None:
            want[parsed] += 1
    got = as_rows(ingest.parse_fetch_lines(fetch_lines), ["value", "ip", "sec", "url"])
    assert got == want
    assert any(p[3] == "" for p in want)


def test_quarantine_completes_every_log(spark, smallest, search_lines, fetch_lines):
    apps_df = spark.read.parquet(os.path.join(smallest, "apps.parquet"))
    rejected = ingest.quarantine_lines(search_lines, fetch_lines, apps_df)
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    for log, lines, accepted in [
        ("api", search_lines, ingest.parse_search_lines(search_lines, apps_df)),
        ("cdn", fetch_lines, ingest.parse_fetch_lines(fetch_lines)),
    ]:
        back = as_rows(accepted, ["value"]) + as_rows(rejected.filter(F.col("log") == log), ["value"])
        assert back == as_rows(lines, ["value"])
    blank = rejected.filter(F.trim(F.coalesce(F.col("value"), F.lit(""))) == "").count()
    assert blank >= 3


def test_line_numbers_are_unique(spark, search_lines):
    numbered = ingest.number_lines(search_lines.repartition(5), "api")
    assert numbered.count() == numbered.select("line_id").distinct().count() == search_lines.count()


def test_request_filters(spark):
    # Requests made up for the test: endpoint, status.
    reqs = [
        ("/v1/gifs/search", 200),
        ("/v2/gifs/search", 500),
        ("/v1/stickers/search", 404),
        ("/v1/emojis/net/search", None),
        ("/V1/GIFS/search", 200),
        ("/v1/trending", 200),
        (None, 200),
        ("/v1/gifs/search", None),
    ]
    raw = spark.createDataFrame(
        [("1.1.1.1", "GET", "02/Mar/2026:10:00:00", 1, api, "q=a&", code) for api, code in reqs],
        "srcIP string, method string, sTime string, latency int, api string, params string, code int",
    )
    loose = [r.api for r in ingest.filter_search_requests(raw).collect()]
    strict = [r.api for r in ingest.filter_search_requests(raw, strict=True).collect()]
    assert sorted(loose) == sorted(["/v1/gifs/search", "/v1/stickers/search", "/v1/emojis/net/search"])
    assert strict == ["/v1/gifs/search"]


def test_malformed_modes(spark, fetch_lines):
    classified = ingest.classify_fetch_lines(fetch_lines)
    total = fetch_lines.count()
    accepted = ingest.parse_fetch_lines(fetch_lines).count()
    placeholders = ingest.handle_malformed(classified, "fetch")
    assert placeholders.count() == total
    assert placeholders.filter(F.col("ip") == ingest.PLACEHOLDER_IP).count() >= total - accepted
    assert placeholders.filter(F.col("sec") == ingest.PLACEHOLDER_SEC["fetch"]).select("url").distinct().collect() == [(None,)]
    assert ingest.handle_malformed(classified, "fetch", "drop").count() == accepted
    with pytest.raises(Exception, match="malformed line"):
        ingest.handle_malformed(classified, "fetch", "fail").collect()
    ok = ingest.handle_malformed(classified.filter(F.col("reason").isNull()), "fetch", "fail")
    assert ok.count() == accepted
