"""The text job on plain text files, and the stages kept for inspection, by value."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from sendreach.plans import jobs
from sendreach.plans import queries as q
from sendreach.sources import logs
from sendreach.sources.storage import fresh_folder

from .test_functions import decode_rule, parse_time, substring_rule
from .test_ingest import FETCH_LINES, SEARCH_LINES, apps_map, fetch_line_rule, search_line_rule
from .test_matching import brute, brute_reach

DAY = 86400


@pytest.fixture(scope="module", params=["smallest", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def tuples(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


@pytest.fixture(scope="module")
def searches(spark, folder):
    return tuples(q._searches(spark, folder), "ip", "sec", "keyword", "app_name")


@pytest.fixture(scope="module")
def fetches(spark, folder):
    return tuples(q._fetches(spark, folder), "ip", "sec", "url")


def write_text(spark, lines, name):
    """``lines`` as plain text in two files of a folder."""
    path = fresh_folder(spark, name)
    local = path.removeprefix("file:")
    os.makedirs(local)
    for part in range(2):
        with open(f"{local}/access-{part}.log", "w", encoding="utf-8", newline="") as out:
            out.writelines(line + "\n" for line in lines[part::2])
    return path


def test_text_job_on_text_files(spark, folder):
    lines = {
        name: [v for (v,) in tuples(spark.read.parquet(f"{folder}/{name}.parquet"), "value") if v is not None and "\n" not in v and "\r" not in v] + made
        for name, made in (("api_log_lines", SEARCH_LINES), ("cdn_log_lines", FETCH_LINES))
    }
    apps, out = apps_map(folder), fresh_folder(spark, "text-job")
    paths = [write_text(spark, found, name) for name, found in lines.items()]
    got = jobs.reach_from_text(spark, *paths, q._apps(spark, folder), f"{out}/report", min_partitions=5, work_path=out)

    found = [x[1:] for line in lines["api_log_lines"] if (x := search_line_rule(line, apps))]
    fetched = [x[1:] for line in lines["cdn_log_lines"] if (x := fetch_line_rule(line))]
    want = brute_reach(found, fetched)
    assert want and {r[:3]: r[3] for r in tuples(got, "url", "keyword", "app_name", "reach")} == want

    report = Counter(r["value"] for r in spark.read.text(f"{out}/report").collect())
    shown = Counter()
    for (url, keyword, app), n in want.items():
        shown[f"(![]({url})  {keyword}  {'null' if app is None else app}"] += n
    # A keyword may hold a line break, which the text format cannot keep apart.
    whole = {f"{key},{n})" for key, n in shown.items() if "\n" not in key and "\r" not in key}
    assert whole and whole <= set(report)

    rejected = Counter(tuples(spark.read.parquet(f"{out}/quarantine"), "log", "value"))
    assert rejected == Counter(
        [("api", x) for x in lines["api_log_lines"] if not search_line_rule(x, apps)]
        + [("cdn", x) for x in lines["cdn_log_lines"] if not fetch_line_rule(x)]
    )
    with pytest.raises(FileExistsError):
        jobs.reach_from_text(spark, *paths, q._apps(spark, folder), f"{out}/report")


def test_partition_hint(spark):
    lines = [f"line {i}" for i in range(50)]
    path = write_text(spark, lines, "hint")
    read = logs.read_log_lines(spark, path, min_partitions=7)
    assert read.rdd.getNumPartitions() >= 7 and sorted(r["value"] for r in read.collect()) == sorted(lines)
    assert logs.read_log_lines(spark, path, min_partitions=2).rdd.getNumPartitions() == 2


def test_stage_views_and_their_row_counts(spark, folder, searches, fetches):
    sends, receipts, attributions = brute(searches, fetches)
    links = sum(brute_reach(searches, fetches).values())
    fanned_out = sum(times for _, times, _ in attributions)
    want = {"searches": len(searches), "fetches": len(fetches), "sends": len(sends), "receipts": len(receipts), "attributions": fanned_out, "links": links}
    assert dict(tuples(q.stage_row_counts(spark, folder))) == want
    for name, rows in want.items():
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == rows, name


def test_preview_shows_searches(spark, folder, searches):
    shown = tuples(q.preview_stage(spark, folder).selectExpr("ip", "unix_seconds(ts)", "keyword", "app_name"))
    assert len(shown) == 20 and not Counter(shown) - Counter(searches)


def test_first_search_after_a_fetch(spark, folder, searches, fetches):
    want = set()
    for ip, sec, url in set(fetches):
        near = [(s[1], s[2], s[3]) for s in searches if s[0] == ip and 0 < s[1] - sec < 3]
        if near:
            want.add((ip, sec, url, *min(near)[1:]))
    got = tuples(q.attribute_first_search(spark, folder).selectExpr("ip", "unix_seconds(ts)", "url", "keyword", "app_name"))
    assert set(got) == want and len(got) == len(want)


def test_pairs_per_address(spark, folder, searches, fetches):
    by_ip = {ip: [f[1] for f in fetches if f[0] == ip] for ip in {s[0] for s in searches}}
    one_sided = Counter()
    for ip, sec, *_ in searches:
        one_sided[ip] += sum(f - sec < 10 for f in by_ip[ip])
    assert dict(tuples(q.count_one_sided_pairs(spark, folder))) == +one_sided
    counts = Counter(s[0] for s in searches)
    want = {(ip, n, len(by_ip[ip]), n * len(by_ip[ip])) for ip, n in counts.items() if by_ip[ip]}
    assert set(tuples(q.count_ip_join_pairs(spark, folder))) == want


def test_sql_functions(spark, folder):
    rows = tuples(q.sql_functions_over_api_log(spark, folder))
    assert rows and len(rows) == len(set(rows))
    for time, params, milliseconds, keyword in rows:
        sec = parse_time(time)
        assert milliseconds == (None if sec is None else sec * 1000), time
        assert keyword == decode_rule(substring_rule(params, "q")), params
