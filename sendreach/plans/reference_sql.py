"""DuckDB SQL that states what several queries return, by brute force.

These statements are tests of the Spark plans, not part of them: they run
over the raw tables registered as DuckDB views under their own names
(``api_requests``, ``cdn_requests``, ``apps``, ``api_log_lines``,
``cdn_log_lines``) and use plain joins instead of the bucketed and
suffix-count plans of the library, so they check those plans independently.

DuckDB's ``url_decode`` keeps ``+`` and passes bad escapes through, so the
statements replace ``+`` first and test for bad escapes themselves.
"""

from __future__ import annotations

# Epoch seconds of a log time text (UTC wall clock), null when malformed.
_TIME = """
CASE WHEN regexp_full_match(split_part({t}, ' ', 1),
        '[0-9]{{1,2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND CAST(split_part(split_part({t}, ' ', 1), ':', 2) AS INT) < 24
  AND CAST(split_part(split_part({t}, ' ', 1), ':', 3) AS INT) < 60
  AND CAST(split_part(split_part({t}, ' ', 1), ':', 4) AS INT) < 60
THEN epoch(try_strptime(
        split_part(split_part({t}, ' ', 1), '/', 3)[1:4] || '-' ||
        list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                      lower(split_part(split_part({t}, ' ', 1), '/', 2))) || '-' ||
        split_part(split_part({t}, ' ', 1), '/', 1), '%Y-%m-%d'))::BIGINT
     + CAST(split_part(split_part({t}, ' ', 1), ':', 2) AS INT) * 3600
     + CAST(split_part(split_part({t}, ' ', 1), ':', 3) AS INT) * 60
     + CAST(split_part(split_part({t}, ' ', 1), ':', 4) AS INT)
END"""


def log_time_sql(text: str) -> str:
    """DuckDB expression for the epoch seconds of a log time text."""
    return _TIME.format(t=text)


def substring_param_sql(text: str, name: str) -> str:
    """DuckDB expression for the substring-rule value of ``name``."""
    key = name + "="
    rest = f"substr({text}, instr({text}, '{key}') + {len(key)})"
    return (
        f"CASE WHEN instr({text}, '{key}') > 0 AND instr({rest}, '&') > 0 "
        f"THEN substr({rest}, 1, instr({rest}, '&') - 1) END"
    )


def form_decode_sql(raw: str) -> str:
    """DuckDB expression for the form decoding of ``raw``; null on a bad escape."""
    bad = f"regexp_matches({raw}, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')"
    return f"CASE WHEN NOT {bad} THEN url_decode(replace({raw}, '+', ' ')) END"


_Q = substring_param_sql("params", "q")
_A = substring_param_sql("params", "app_id")
_KW_RAW = f"coalesce({_Q}, '')"
_KW_FIXED = f"CASE WHEN ends_with({_KW_RAW}, '%') THEN {_KW_RAW} || '25' ELSE {_KW_RAW} END"

FILTERED_REQUESTS_SQL = """
SELECT * FROM api_requests
WHERE coalesce(code = 200 AND contains(api, '/gifs/search'), false)
   OR coalesce(contains(api, 'emojis/net/search'), false)
   OR coalesce(contains(api, '/stickers/search'), false)
"""

# Searches of the Parquet job: ip, sec, keyword, app_name.
SEARCHES_SQL = f"""
WITH filtered AS ({FILTERED_REQUESTS_SQL}),
parsed AS (
  SELECT srcIP AS ip, {log_time_sql('sTime')} AS sec, params,
         {form_decode_sql(_KW_FIXED)} AS keyword,
         {_A} AS app_raw,
         {form_decode_sql(_A)} AS app_id
  FROM filtered
)
SELECT p.ip, p.sec, p.keyword,
       CASE WHEN p.app_raw IS NULL THEN 'None' ELSE coalesce(a.app_name, p.app_id) END AS app_name
FROM parsed p LEFT JOIN apps a ON a.app_id = p.app_id
WHERE p.params IS NOT NULL AND p.sec IS NOT NULL AND p.keyword IS NOT NULL
  AND (p.app_raw IS NULL OR p.app_id IS NOT NULL)
"""

# Fetches of the Parquet job: ip, sec, url.
FETCHES_SQL = f"""
SELECT decode(ip) AS ip, {log_time_sql('decode(time)')} AS sec, decode(url) AS url
FROM cdn_requests
WHERE {log_time_sql('decode(time)')} IS NOT NULL
"""

_STAGES = f"""
WITH s AS ({SEARCHES_SQL}),
f0 AS ({FETCHES_SQL}),
f AS (SELECT *, row_number() OVER () AS fid FROM f0),
pairs AS (
  SELECT f.fid, f.ip, f.sec, f.url, s.keyword, s.app_name
  FROM f JOIN s ON s.ip = f.ip AND f.sec - s.sec > 0 AND f.sec - s.sec < 10
),
m AS (SELECT fid, count(*) AS m FROM pairs GROUP BY fid),
receipts AS (SELECT f.* FROM f WHERE fid NOT IN (SELECT fid FROM m))
"""

# Reach of the Parquet job, by the explicit link join.
REACH_FROM_PARQUET_LOGS_SQL = (
    _STAGES
    + """
SELECT p.url, p.keyword, p.app_name, CAST(sum(m.m) AS BIGINT) AS reach
FROM pairs p JOIN m USING (fid) JOIN receipts r ON r.url = p.url AND r.sec > p.sec
GROUP BY p.url, p.keyword, p.app_name
"""
)

# One row per matching (search row, fetch row) pair.
MATCH_SENDS_SQL = (
    _STAGES
    + """
SELECT ip, to_timestamp(sec) AS ts, url FROM pairs
"""
)

FIND_RECEIPTS_SQL = (
    _STAGES
    + """
SELECT ip, to_timestamp(sec) AS ts, url FROM receipts
"""
)

NORMALIZE_SEARCHES_SQL = f"""
SELECT ip, to_timestamp(sec) AS ts, keyword, app_name FROM ({SEARCHES_SQL})
"""

NORMALIZE_FETCHES_SQL = f"""
SELECT ip, to_timestamp(sec) AS ts, url FROM ({FETCHES_SQL})
"""

FILTER_SEARCH_REQUESTS_SQL = FILTERED_REQUESTS_SQL

REACH_PAIR_WEIGHTING_SQL = (
    _STAGES
    + """
SELECT p.url, p.keyword, p.app_name, CAST(count(*) AS BIGINT) AS reach
FROM pairs p JOIN receipts r ON r.url = p.url AND r.sec > p.sec
GROUP BY p.url, p.keyword, p.app_name
"""
)

REACH_WITH_HORIZON_SQL = (
    _STAGES
    + """
SELECT p.url, p.keyword, p.app_name, CAST(sum(m.m) AS BIGINT) AS reach
FROM pairs p JOIN m USING (fid)
JOIN receipts r ON r.url = p.url AND r.sec > p.sec AND r.sec - p.sec <= 86400
GROUP BY p.url, p.keyword, p.app_name
"""
)

REACH_EXCLUDING_SENDER_IP_SQL = (
    _STAGES
    + """
SELECT p.url, p.keyword, p.app_name, CAST(sum(m.m) AS BIGINT) AS reach
FROM pairs p JOIN m USING (fid)
JOIN receipts r ON r.url = p.url AND r.sec > p.sec AND r.ip <> p.ip
GROUP BY p.url, p.keyword, p.app_name
"""
)

REACH_DISTINCT_RECEIPTS_SQL = (
    _STAGES
    + """
SELECT p.url, p.keyword, p.app_name, CAST(sum(m.m) AS BIGINT) AS reach
FROM pairs p JOIN m USING (fid)
JOIN (SELECT DISTINCT ip, sec, url FROM receipts) r ON r.url = p.url AND r.sec > p.sec
GROUP BY p.url, p.keyword, p.app_name
"""
)

REACH_BY_SEND_DAY_SQL = (
    _STAGES
    + """
SELECT CAST(to_timestamp(p.sec) AS DATE) AS day, p.url, p.keyword, p.app_name,
       CAST(sum(m.m) AS BIGINT) AS reach
FROM pairs p JOIN m USING (fid) JOIN receipts r ON r.url = p.url AND r.sec > p.sec
GROUP BY 1, 2, 3, 4
"""
)

# Sends and receipts linked on the URL up to its first '?', so the plain,
# thumbnail and signed variants of one image count as that image.
REACH_BY_CANONICAL_IMAGE_SQL = (
    _STAGES
    + """
SELECT split_part(p.url, '?', 1) AS image, p.keyword, p.app_name, CAST(sum(m.m) AS BIGINT) AS reach
FROM pairs p JOIN m USING (fid)
JOIN receipts r ON split_part(r.url, '?', 1) = split_part(p.url, '?', 1) AND r.sec > p.sec
GROUP BY 1, 2, 3
"""
)
