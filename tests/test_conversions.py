"""Refinements, converted text logs and pseudonymised logs against plain Python over the same rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from sendreach.plans import queries as q
from sendreach.plans import stored
from sendreach.sources.storage import fresh_folder

from .test_ingest import FETCH_LINES, SEARCH_LINES
from .test_sharing import Logs, fold, tuples

API = re.compile(r'([^ ]+) - - \[([^\]]*)\] "([^ "]+) ([^"]*) HTTP/[^"]+" (\d+) (\d+) "([^"]*)" "([^"]*)" (\d+(?:\.\d+)?)', re.A)
CDN = re.compile(r'([^ ]+) - (\d+) \[([^\]]*)\] "([^ "]+) ([^"]*) HTTP/[^"]+" (\d+) (\d+) "([^"]*)" "([^"]*)"', re.A)


@pytest.fixture(scope="module", params=["smallest", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_search_refinements(spark, folder):
    logs = Logs(spark, folder)
    followed = {(ip, sec - gap) for ip, sec, *_ in logs.downloads if sec is not None for gap in range(1, 10)}
    steps = defaultdict(set)
    for ip, sec, keyword, app in logs.searches:
        if fold(keyword):
            steps[ip, app].add((sec, fold(keyword)))
    want = defaultdict(lambda: [0, 0])
    for (ip, _), own in steps.items():
        for sec, keyword in own:
            later = min((s for s in own if s[0] > sec), default=None)
            if (ip, sec) not in followed and later and later[0] - sec < 300 and later[1] != keyword:
                want[keyword, later[1]][0] += 1
                want[keyword, later[1]][1] += (ip, later[0]) in followed
    assert {r[:2]: list(r[2:]) for r in tuples(q.search_refinements(spark, folder))} == want


def plain_rows(api, cdn):
    rows = []
    for line in api:
        if found := API.fullmatch(line or ""):
            ip, time, method, target, status, size, referer, ua, seconds = found.groups()
            ms = int((Decimal(seconds) * 1000).quantize(Decimal(1), ROUND_HALF_UP))
            rows.append(("api", ip, time, method, target, int(status), int(size), referer, ua, ms))
    for line in cdn:
        if found := CDN.fullmatch(line or ""):
            ip, ms, time, method, target, status, size, referer, ua = found.groups()
            rows.append(("cdn", ip, time, method, target, int(status), int(size), referer, ua, int(ms)))
    return rows


def test_text_logs_to_tables(spark, folder):
    # Lines made up for the test: spaces and a second " HTTP/" in the target, and a line break at the end.
    odd = '10.0.0.1 - - [x] "GET /a b HTTP/1 c?q=1?2 HTTP/1.1" 200 1 "-" "ua" 0.0125'
    lines = [[v for (v,) in tuples(df)] + made + [odd, odd + "\n"] for df, made in ((q._api_lines(spark, folder), SEARCH_LINES), (q._cdn_lines(spark, folder), FETCH_LINES))]
    path = fresh_folder(spark, "converted")
    frames = [spark.createDataFrame([(x,) for x in own], "value string") for own in lines]
    got = tuples(stored.convert_text_logs(*frames, path))
    want = plain_rows(*lines)
    assert want and Counter(got) == Counter(want)
    assert len(got) + spark.read.parquet(f"{path}/quarantine").count() == sum(map(len, lines))
    api = Counter(tuples(spark.read.parquet(f"{path}/api_requests.parquet")))
    split = lambda target: (target.split("?", 1) + [None])[:2]
    assert api == Counter((ip, method, time, ms, *split(target), status) for log, ip, time, method, target, status, _, _, _, ms in want if log == "api")
    assert spark.read.parquet(f"{path}/cdn_requests.parquet").columns == q._cdn(spark, folder).columns
    assert Counter(tuples(q.text_logs_to_tables(spark, folder))) == Counter(plain_rows(*[[v for (v,) in tuples(df)] for df in (q._api_lines(spark, folder), q._cdn_lines(spark, folder))]))


def test_pseudonymised_logs(spark, folder):
    api, cdn, path = q._api(spark, folder), q._cdn(spark, folder), fresh_folder(spark, "pseudonyms")
    got = tuples(stored.write_pseudonymised_logs(api, cdn, b"made up for the test", path))
    plain, written = tuples(api) + tuples(cdn), tuples(spark.read.parquet(f"{path}/api_requests.parquet")) + got
    assert Counter(r[1:] for r in written) == Counter(r[1:] for r in plain)
    names = lambda rows: sorted(Counter(r[0] for r in rows).values())
    assert names(written) == names(plain) and not {r[0] for r in written} & {r[0] for r in plain}
    q._apps(spark, folder).write.parquet(f"{path}/apps.parquet")
    assert Counter(tuples(q.reach_from_parquet_logs(spark, path))) == Counter(tuples(q.reach_from_parquet_logs(spark, folder)))
    other = stored.write_pseudonymised_logs(api, cdn, b"another one", fresh_folder(spark, "pseudonyms"))
    assert not {r[0] for r in tuples(other)} & {r[0] for r in got}
