"""Whole pipelines: the two jobs, streams, the daily upsert, reports and summaries.

Streaming and incremental answers must equal the batch answers over the
same tables; summaries are checked against the row-level stages they
summarize; every named query must run and give stable columns.
"""

from __future__ import annotations

import inspect
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sendreach.operators import report
from sendreach.plans import queries as q

REACH_COLS = ["url", "keyword", "app_name", "reach"]


def as_set(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def batch_reach(spark, smallest):
    return as_set(q.reach_from_parquet_logs(spark, smallest), REACH_COLS)


def test_parquet_job_writes_report(spark, smallest, batch_reach):
    assert batch_reach
    lines = as_set(q.format_report(spark, smallest), ["line"])
    assert all(line.startswith("(![](") and line.endswith(")") for (line,) in lines)
    assert sum(int(line.rsplit(",", 1)[1][:-1]) for (line,) in lines) == sum(
        r[-1] for r in batch_reach
    )


def test_text_job_runs(spark, smallest):
    text = q.reach_from_text_logs(spark, smallest)
    assert text.columns == REACH_COLS
    assert text.filter(F.col("reach") <= 0).count() == 0


def test_streaming_sends_equal_batch(spark, smallest):
    streamed = as_set(q.streaming_send_detection(spark, smallest), ["ip", "ts", "url"])
    assert streamed == as_set(q.match_sends(spark, smallest), ["ip", "ts", "url"])
    # A rerun resumes from its checkpoint and adds nothing.
    assert as_set(q.streaming_send_detection(spark, smallest), ["ip", "ts", "url"]) == streamed


def test_streaming_reach_equals_batch(spark, smallest, batch_reach):
    assert as_set(q.streaming_reach(spark, smallest), REACH_COLS) == batch_reach


def test_streaming_ingest_equals_batch(spark, smallest):
    streamed = as_set(q.streaming_search_ingest(spark, smallest), ["ip", "ts", "keyword", "app_name"])
    assert streamed == as_set(q.parse_search_lines(spark, smallest), ["ip", "ts", "keyword", "app_name"])
    fetched = as_set(q.streaming_fetch_ingest(spark, smallest), ["ip", "ts", "url"])
    assert fetched == as_set(q.parse_fetch_lines(spark, smallest), ["ip", "ts", "url"])


def test_daily_upsert_equals_batch(spark, smallest, batch_reach):
    assert as_set(q.reach_upsert_daily(spark, smallest), REACH_COLS) == batch_reach


def test_report_merges_keys_that_render_alike(spark):
    reach = spark.createDataFrame(
        [("u", "ab", "c", 2), ("u", "a", "bc", 3), ("u", None, "c", 1), ("ua", "b", "c", 4)],
        "url string, keyword string, app_name string, reach long",
    )
    plain = {r.label: r["count"] for r in report.format_report(reach, "plain").collect()}
    assert plain == {"uabc": 9, "unullc": 1}
    md = {r.line for r in report.format_report(reach, "markdown").collect()}
    assert "(![](u)  null  c,1)" in md and "(![](u)  ab  c,2)" in md


def test_summaries_agree_with_stages(spark, smallest):
    first_send = {}
    for r in q.match_sends(spark, smallest).collect():
        if r.url is not None:
            first_send[r.url] = min(first_send.get(r.url, r.ts), r.ts)
    linked = Counter()
    receivers = {}
    for r in q.find_receipts(spark, smallest).collect():
        if r.url in first_send and first_send[r.url] < r.ts:
            linked[r.url] += 1
            receivers.setdefault(r.url, set()).add(r.ip)
    want = {url: (len(receivers[url]), n) for url, n in linked.items()}
    exact = q.unique_receivers_per_image(spark, smallest).collect()
    got = {r.url: (r.receivers, r.linked_receipts) for r in exact if r.linked_receipts > 0}
    assert got == want
    approx = {r.url: r.receivers for r in q.approx_unique_receivers_per_image(spark, smallest).collect()}
    for url, (receivers, _) in want.items():
        assert abs(approx[url] - receivers) <= max(2, 0.1 * receivers)

    fetched = Counter(r.url for r in q.normalize_fetches(spark, smallest).collect() if r.url is not None)
    received = Counter(r.url for r in q.find_receipts(spark, smallest).collect() if r.url is not None)
    summary = {r.url: r for r in q.image_fetch_summary(spark, smallest).collect()}
    assert {u: r.fetches for u, r in summary.items()} == dict(fetched)
    assert {u: r.receipts for u, r in summary.items() if r.receipts} == dict(received)
    assert all(r.sends == r.fetches - r.receipts for r in summary.values())
    assert {u: r.linked_receipts for u, r in summary.items() if r.linked_receipts} == dict(linked)


def test_top_keywords_are_the_most_searched(spark, smallest):
    searches = q.normalize_searches(spark, smallest)
    counts = Counter({r.keyword: r["count"] for r in searches.groupBy("keyword").count().collect()})
    top = q.approx_top_keywords(spark, smallest).collect()
    assert len(top) == min(20, len(counts))
    threshold = sorted(counts.values(), reverse=True)[len(top) - 1]
    assert all(counts[r.keyword] >= threshold * 0.5 for r in top)


QUERY_FUNCTIONS = sorted(
    name
    for name, fn in inspect.getmembers(q, inspect.isfunction)
    if not name.startswith("_")
    and fn.__module__ == q.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    and not name.startswith("streaming_")
    and name not in {"reach_upsert_daily", "reach_from_parquet_logs", "reach_from_text_logs"}
)


@pytest.mark.parametrize("name", QUERY_FUNCTIONS)
def test_every_query_runs_on_odd_rows(spark, odd, name):
    df = getattr(q, name)(spark, odd)
    first = df.columns
    df.write.format("noop").mode("overwrite").save()
    assert getattr(q, name)(spark, odd).columns == first


def test_delay_quantiles_against_links(spark, smallest):
    from sendreach.operators import matching

    got = {r.app_name: r for r in q.receipt_delay_quantiles(spark, smallest).collect()}
    links = matching.link_groups(q._frame(spark, smallest))
    hist = {}
    for r in links.select("app_name", (F.col("r_sec") - F.col("a_sec")).alias("d"), "n").collect():
        per_app = hist.setdefault(r.app_name, Counter())
        per_app[r.d] += r.n
    assert set(got) == set(hist)
    for app, delays in hist.items():
        total = sum(delays.values())
        assert got[app].links == total
        for quantile, col in [(0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")]:
            d = got[app][col]
            below = sum(n for k, n in delays.items() if k < d)
            at_most = sum(n for k, n in delays.items() if k <= d)
            assert d in delays and below <= (quantile + 0.01) * total and at_most >= (quantile - 0.01) * total


def test_delay_passes_do_not_shuffle_sends_again(spark, capsys, tmp_path):
    from sendreach.operators import matching, stats
    from sendreach.sources import checkpoint_table

    day = 86400
    searches = [("10.0.0.1", 5 * day + 50 * i, "cat", app) for i in range(20) for app in ("one", "two")]
    fetches = [("10.0.0.1", 5 * day + 50 * i + 3, "a") for i in range(20)]
    received = [("10.0.0.2", 5 * day + 997 * i * i, "a") for i in range(60)]
    frame = matching.match_frame(
        spark.createDataFrame(searches, "ip string, sec long, keyword string, app_name string"),
        spark.createDataFrame(fetches + received, "ip string, sec long, url string"),
    )
    plans = {}

    def store(df, name):
        capsys.readouterr()
        df.explain()
        plans[name] = capsys.readouterr().out
        return checkpoint_table(df, f"{tmp_path}/{name}")

    got = {r.app_name: r for r in stats.receipt_delay_quantiles(frame, store=store).collect()}
    # Both apps search before each send, so each send counts twice for each app.
    delays = sorted(r[1] - f[1] for f in fetches for r in received if r[1] > f[1] for _ in range(2))
    for app in ("one", "two"):
        assert got[app].links == len(delays)
        for q, found in ((0.5, got[app].p50_s), (0.9, got[app].p90_s), (0.99, got[app].p99_s)):
            assert found == next(d for d in delays if sum(x <= d for x in delays) >= q * len(delays))
    passes = [plan for name, plan in plans.items() if name.startswith("delay-intervals")]
    assert passes and not any("Window" in plan for plan in passes)
