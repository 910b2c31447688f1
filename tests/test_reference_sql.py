"""Named queries against DuckDB statements of the same results.

The DuckDB SQL runs over the raw tables with plain joins, so it checks the
bucketed and suffix-count plans independently.  Both the smallest copy of the
tables and the odd copy (nulls, repeats, repeated keys) are compared.
"""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb
import pandas as pd
import pytest

from sendreach.plans import queries as q
from sendreach.plans import reference_sql as ref

TABLES = ["api_requests", "cdn_requests", "apps", "api_log_lines", "cdn_log_lines"]

CASES = {
    "filter_search_requests": (q.filter_search_requests, ref.FILTER_SEARCH_REQUESTS_SQL),
    "normalize_searches": (q.normalize_searches, ref.NORMALIZE_SEARCHES_SQL),
    "normalize_fetches": (q.normalize_fetches, ref.NORMALIZE_FETCHES_SQL),
    "match_sends": (q.match_sends, ref.MATCH_SENDS_SQL),
    "find_receipts": (q.find_receipts, ref.FIND_RECEIPTS_SQL),
    "reach_from_parquet_logs": (q.reach_from_parquet_logs, ref.REACH_FROM_PARQUET_LOGS_SQL),
    "reach_pair_weighting": (q.reach_pair_weighting, ref.REACH_PAIR_WEIGHTING_SQL),
    "reach_with_horizon": (q.reach_with_horizon, ref.REACH_WITH_HORIZON_SQL),
    "reach_excluding_sender_ip": (q.reach_excluding_sender_ip, ref.REACH_EXCLUDING_SENDER_IP_SQL),
    "reach_distinct_receipts": (q.reach_distinct_receipts, ref.REACH_DISTINCT_RECEIPTS_SQL),
    "reach_by_send_day": (q.reach_by_send_day, ref.REACH_BY_SEND_DAY_SQL),
    "reach_by_canonical_image": (q.reach_by_canonical_image, ref.REACH_BY_CANONICAL_IMAGE_SQL),
}


def canon(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert(None) if v.tzinfo else v
        return int(v.value // 1000)
    if isinstance(v, datetime.datetime):
        if v.tzinfo:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return int((v - datetime.datetime(1970, 1, 1)).total_seconds() * 1e6)
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return canon(v.item())
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    return v


def counted(records) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in records)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


@pytest.fixture(scope="module")
def folders(smallest, odd):
    return {"smallest": smallest, "odd": odd}


@pytest.mark.parametrize("which", ["smallest", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folders, which, name):
    folder = folders[which]
    query, sql = CASES[name]
    con = duck(folder)
    want = con.execute(sql).fetchall()
    got_df = query(spark, folder)
    got = [tuple(r) for r in got_df.collect()]
    assert len(got_df.columns) == len(con.execute(sql).description)
    assert counted(got) == counted(want)
