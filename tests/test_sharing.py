"""Traffic, sessions, receivers, share chains and suggestions against plain Python over the same rows."""

from __future__ import annotations

import datetime
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from sendreach.operators import ingest, suggestions
from sendreach.operators.asof import latest_earlier
from sendreach.plans import queries as q
from sendreach.plans import stored
from sendreach.sources.storage import fresh_folder

DAY = 86400


def tuples(df):
    return [tuple(r) for r in df.collect()]


def stamp(sec):
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=sec)


def fold(keyword):
    return " ".join(unicodedata.normalize("NFKC", keyword).lower().split())


class Logs:
    """All searches and fetches of a folder, and for each fetch the searches it follows."""

    def __init__(self, spark, folder):
        self.searches = tuples(q._searches(spark, folder).select("ip", "sec", "keyword", "app_name"))
        self.downloads = tuples(ingest.sized_fetches(q._cdn(spark, folder)))
        by_second = defaultdict(list)
        for s in self.searches:
            by_second[s[0], s[1]].append(s)
        self.fetches = []
        for ip, sec, url, size in self.downloads:
            near = [] if sec is None else [s for gap in range(1, 10) for s in by_second[ip, sec - gap]]
            self.fetches.append((ip, sec, url, size, near))
        self.sends = [f for f in self.fetches if f[4]]
        self.receipts = [f for f in self.fetches if not f[4] and f[1] is not None]


@pytest.fixture(scope="module", params=["smallest", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def logs(spark, folder):
    return Logs(spark, folder)


def test_traffic_is_charged_once(spark, folder, logs):
    sent, want = defaultdict(dict), defaultdict(lambda: [0, 0, 0, 0])
    for _, sec, url, size, near in logs.sends:
        latest = max(s[1] for s in near)
        app = min(s[3] for s in near if s[1] == latest)
        want[app][0] += 1
        want[app][1] += size
        if url is not None:
            sent[url][sec] = min(app, sent[url].get(sec, app))
    for _, sec, url, size, near in logs.fetches:
        if not near:
            earlier = [s for s in sent.get(url, {}) if sec is not None and s < sec]
            app = sent[url][max(earlier)] if earlier else None
            want[app][2] += 1
            want[app][3] += size
    got = tuples(q.charge_traffic_to_apps(spark, folder))
    assert {r[0]: list(r[1:]) for r in got} == want and len(got) == len(want)
    assert sum(r[1] + r[3] for r in got) == len(logs.downloads)


def test_sessions(spark, folder, logs):
    events = defaultdict(list)
    for ip, sec, keyword, app in logs.searches:
        events[ip, sec // DAY].append((sec, "s", keyword, app))
    for ip, sec, url, _, _ in logs.sends:
        events[ip, sec // DAY].append((sec, "f", url, None))
    want = []
    for (ip, day), found in events.items():
        runs = []
        for event in sorted(found, key=lambda e: e[0]):
            if not runs or event[0] - runs[-1][-1][0] >= 300:
                runs.append([])
            runs[-1].append(event)
        for run in runs:
            s, f = [e for e in run if e[1] == "s"], [e for e in run if e[1] == "f"]
            kinds = [len({e[2] for e in s}), len({e[3] for e in s}), len({e[2] for e in f} - {None})]
            want.append((ip, stamp(day * DAY).date(), stamp(run[0][0]), stamp(run[-1][0]), len(s), len(f), *kinds))
    assert sorted(tuples(q.send_sessions_per_address(spark, folder))) == sorted(want)


@pytest.fixture(scope="module")
def received(logs):
    """Receipts per app from which their image had been sent before: address and second, repeats kept."""
    first, found = {}, defaultdict(list)
    for _, sec, url, _, near in logs.sends:
        for app in {s[3] for s in near} if url is not None else ():
            first[url, app] = min(sec, first.get((url, app), sec))
    apps = defaultdict(list)
    for (url, app), sec in first.items():
        apps[url].append((app, sec))
    for ip, sec, url, *_ in logs.receipts:
        for app, sent in apps.get(url, ()):
            if sent < sec:
                found[app].append((ip, sec))
    return found


def test_receivers_turned_searchers(spark, folder, logs, received):
    searched = {}
    for ip, sec, *_ in logs.searches:
        searched[ip] = min(sec, searched.get(ip, sec))
    want = []
    for app, rows in received.items():
        first = {}
        for ip, sec in rows:
            first[ip] = min(sec, first.get(ip, sec))
        new = sum(searched.get(ip, 0) > sec for ip, sec in first.items())
        earlier = sum(ip in searched and searched[ip] <= sec for ip, sec in first.items())
        want.append((app, len(first), new, earlier, new / len(first)))
    assert want and sorted(tuples(q.receivers_turned_searchers(spark, folder))) == sorted(want)


def test_receivers_by_period(spark, folder, received):
    want = {}
    for app, rows in received.items():
        days = sorted({sec // DAY for _, sec in rows})
        for start in days:
            for end in days:
                if start <= end:
                    own = [ip for ip, sec in rows if start <= sec // DAY <= end]
                    want[app, stamp(start * DAY).date(), stamp(end * DAY).date()] = (len(own), len(set(own)))
    got = {r[:3]: r[3:] for r in tuples(q.receivers_by_period(spark, folder))}
    assert got.keys() == want.keys()
    for key, (receipts, people) in want.items():
        assert got[key][0] == receipts
        assert got[key][1] == people if people <= 20 else abs(got[key][1] - people) <= 0.05 * people


def test_new_days_leave_stored_ones_alone(spark, smallest):
    """A summary kept up to a day and then continued equals one that is made at once."""
    frame, path = q._stored_app_frame(spark, smallest), fresh_folder(spark, "daily")
    stored.add_daily_receivers(spark, frame.filter("sec < unix_timestamp(timestamp'2026-03-15 00:00:00')"), path)
    before = tuples(stored.read_daily_receivers(spark, path).drop("receivers"))
    for _ in range(2):
        stored.add_daily_receivers(spark, frame, path)
    after = tuples(stored.read_daily_receivers(spark, path).drop("receivers"))
    whole = fresh_folder(spark, "daily")
    stored.add_daily_receivers(spark, frame, whole)
    assert before and set(before) < set(after)
    assert sorted(after) == sorted(tuples(stored.read_daily_receivers(spark, whole).drop("receivers")))


def test_share_chains(spark, folder, logs):
    sent, receipts = defaultdict(dict), defaultdict(list)
    for ip, sec, url, *_ in logs.sends:
        if url is not None:
            sent[url][ip] = min(sec, sent[url].get(ip, sec))
    for ip, sec, url, *_ in logs.receipts:
        receipts[url, ip].append(sec)
    want = {}
    for url, senders in sent.items():
        for sec, ip in sorted((sec, ip) for ip, sec in senders.items()):
            last = max((r for r in receipts[url, ip] if r < sec), default=-1)
            earlier = [(-s, other) for other, s in senders.items() if s < last]
            source = min(earlier)[1] if earlier else None
            depth, origin = (want[url, source][2] + 1, want[url, source][3]) if source else (0, ip)
            want[url, ip] = (stamp(sec), source, depth, origin)
    assert {r[:2]: r[2:] for r in tuples(q.share_chains(spark, folder))} == want


def test_long_share_chains(spark):
    from sendreach.operators import receivers

    rows = [("u", f"ip{i:03}", i, f"ip{i - 1:03}" if i % 100 else None) for i in range(250)]
    sources = spark.createDataFrame(rows, "url string, ip string, sent long, from_ip string")
    base = fresh_folder(spark, "chains")

    def store(df, name):
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    got = {r["ip"]: (r["depth"], r["origin_ip"]) for r in receivers.share_chains(sources, store).collect()}
    assert got == {f"ip{i:03}": (i % 100, f"ip{i - i % 100:03}") for i in range(250)}


def test_related_keywords(spark, folder, logs):
    images = defaultdict(set)
    for _, _, url, _, near in logs.sends:
        for s in near:
            if url is not None and fold(s[2]):
                images[fold(s[2])].add(url)
    assert sorted(tuples(q.related_keywords(spark, folder))) == plain_related(images)


def plain_related(images):
    want = []
    for keyword, own in images.items():
        near = [(-len(own & x) / len(own | x), other, len(own & x)) for other, x in images.items() if other != keyword and len(own & x) > 1]
        want += [(keyword, rank, other, shared, -s) for rank, (s, other, shared) in enumerate(sorted(near)[:10], 1)]
    return sorted(want)


def test_related_keywords_with_popular_images(spark, monkeypatch):
    """Keywords made up for the test, with images of very different popularity, split into many parts."""
    monkeypatch.setattr(suggestions, "HOLDERS_PER_PART", 7)
    rnd = random.Random(1)
    images = {f"k{i}": {f"u{int(60 * rnd.random() ** 3)}" for _ in range(rnd.randrange(1, 12))} for i in range(150)}
    rows = spark.createDataFrame([(k, u) for k, own in images.items() for u in own], "keyword string, url string")
    assert sorted(tuples(suggestions.related_keywords(rows))) == plain_related(images)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_corrections(results):
    want = []
    for keyword, (searches, sent) in results.items():
        allowed = 0 if len(keyword) < 3 else 1 if len(keyword) < 6 else 2
        near = [
            (-n, edits(keyword, other), other)
            for other, (_, n) in results.items()
            if other != keyword and n > 10 * sent and abs(len(other) - len(keyword)) <= allowed and edits(keyword, other) <= allowed
        ]
        if near:
            n, distance, other = min(near)
            want.append((keyword, other, distance, searches, sent, -n))
    return sorted(want)


def test_keyword_corrections(spark, folder, logs):
    followed = {(ip, sec - gap) for ip, sec, *_ in logs.downloads if sec is not None for gap in range(1, 10)}
    results = defaultdict(lambda: [0, 0])
    for ip, sec, keyword, _ in logs.searches:
        if fold(keyword):
            results[fold(keyword)][0] += 1
            results[fold(keyword)][1] += (ip, sec) in followed
    assert sorted(tuples(q.keyword_corrections(spark, folder))) == plain_corrections(results)


def test_corrections_of_all_lengths(spark):
    """Keywords made up for the test from few letters, so that many are one or two edits apart."""
    rnd = random.Random(2)
    results = {"".join(rnd.choices("ab猫😀", k=rnd.randrange(1, 10))): (50, rnd.choice([0, 0, 1, 5, 40, 60])) for _ in range(600)}
    rows = spark.createDataFrame([(k, *v) for k, v in results.items()], "keyword string, searches long, sent long")
    want = plain_corrections(results)
    assert len(want) > 100 and sorted(tuples(suggestions.keyword_corrections(rows))) == want


def test_latest_earlier_value_crosses_chunks(spark):
    rows = [("a", 1, "x"), ("a", 5, None), ("a", 25, None), ("a", 26, "y"), ("a", 47, None), ("b", 3, None), ("b", 90, "z")]
    got = latest_earlier(spark.createDataFrame(rows, "url string, sec long, app string"), "url", "app", "before", chunk=10)
    want = {("a", 1): None, ("a", 5): "x", ("a", 25): "x", ("a", 26): "x", ("a", 47): "y", ("b", 3): None, ("b", 90): None}
    assert {(r["url"], r["sec"]): r["before"] for r in got.collect()} == want
    assert Counter(r["app"] for r in got.collect()) == Counter(r[2] for r in rows)
