"""Bursts, retention and scripted clients against plain Python over the same rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from sendreach.functions.times import log_time_seconds
from sendreach.operators import rhythm
from sendreach.plans import queries as q

from .test_sharing import DAY, Logs, stamp, tuples


@pytest.fixture(scope="module", params=["smallest", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def plain_bursts(hourly):
    """The best period of each image by trying all of them."""
    hours = [h for own in hourly.values() for h in own]
    span, want = max(hours) - min(hours) + 1, []
    for url, own in hourly.items():
        n, best = sum(own.values()), None
        for start in own:
            for end in (h for h in own if h >= start):
                c, length = sum(x for h, x in own.items() if start <= h <= end), end - start + 1
                found = (10 * length * n - c * span, start, length, c)
                best = min(best or found, found)
        if -best[0] >= 10 * span:
            want.append((url, stamp(best[1] * 3600), best[2], best[3], n, -best[0] / span))
    return sorted(want)


def test_image_bursts(spark, folder):
    hourly = defaultdict(Counter)
    for _, sec, url, *_ in Logs(spark, folder).receipts:
        if url is not None:
            hourly[url][sec // 3600] += 1
    assert sorted(tuples(q.image_bursts(spark, folder))) == plain_bursts(hourly)


def test_bursts_with_ties(spark):
    """Images made up for the test, with even bursts of equal excess."""
    rnd = random.Random(3)
    hourly = {f"u{i}": Counter(rnd.choices([10, 11, 12, 400, 401, 402, 403, 900], k=rnd.randrange(1, 80))) for i in range(60)}
    hourly |= {"twice": Counter({50: 40, 800: 40}), "ends": Counter({0: 1, 999: 1})}
    rows = spark.createDataFrame([(u, h, n) for u, own in hourly.items() for h, n in own.items()], "url string, hour long, receipts long")
    want = plain_bursts(hourly)
    assert len(want) > 20 and sorted(tuples(rhythm.image_bursts(rows))) == want


def test_searcher_retention(spark, folder):
    active = defaultdict(set)
    for ip, sec, _, app in tuples(q._searches(spark, folder).select("ip", "sec", "keyword", "app_name")):
        active[app, ip].add((sec // DAY + 3) // 7)
    weeks = sorted(set().union(*active.values()))
    newcomers = defaultdict(list)
    for (app, _), own in active.items():
        newcomers[app, min(own)].append(own)
    monday = lambda week: stamp((week * 7 - 3) * DAY).date()
    want = []
    for (app, first), people in newcomers.items():
        for week in weeks:
            if week >= first:
                back = sum(week in own for own in people)
                want.append((app, monday(first), monday(week), len(people), back, back / len(people)))
    assert all(monday(w).weekday() == 0 for w in weeks)
    assert sorted(tuples(q.searcher_retention(spark, folder))) == sorted(want)


def test_scripted_clients(spark, folder):
    raw = q._cdn(spark, folder)
    clients = defaultdict(list)
    for ip, sec, agent in tuples(raw.select(raw.columns[0], log_time_seconds(raw[raw.columns[3]]), raw.columns[8])):
        if sec is not None:
            clients[ip, agent].append(sec)
    want = []
    for client, found in clients.items():
        seconds = sorted(set(found))
        gaps = Counter(b - a for a, b in zip(seconds, seconds[1:]))
        if gaps.total() > 1:
            usual = min(gaps, key=lambda g: (-gaps[g], g))
            regular = sum(n for g, n in gaps.items() if abs(g - usual) <= 1)
            want.append((*client, len(found), gaps.total(), usual, regular, regular / gaps.total()))
    assert want and sorted(tuples(q.scripted_clients(spark, folder))) == sorted(want)
