"""Turning raw logs into searches and fetches.

Searches have columns ``ip, sec, keyword, app_name`` and fetches ``ip, sec,
url``, where ``sec`` is the event time in epoch seconds (UTC wall clock).
Public results expose ``ts`` instead; see :func:`with_ts`.

Each ingestion step has a *classify* form that keeps every input row and adds
a ``reason`` column (null for accepted rows) so that rejected rows can be
quarantined, and a plain form that keeps only accepted rows.  Everything is
built from native column expressions, so parsing runs inside whole-stage code
generation and filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.decode import form_decode, repair_trailing_percent
from ..functions.params import substring_param
from ..functions.times import log_time_seconds, seconds_to_ts
from ..sources.logs import API_POSITIONS, CDN_POSITIONS
from .lookup import with_app_name

# Endpoint markers of the search API, matched as case-sensitive substrings.
GIF_SEARCH = "/gifs/search"
EMOJI_SEARCH = "emojis/net/search"
STICKER_SEARCH = "/stickers/search"


def _pos(df: DataFrame, field: str, positions=API_POSITIONS) -> Column:
    return F.col(df.columns[positions[field]])


def with_ts(df: DataFrame, sec: str = "sec", ts: str = "ts") -> DataFrame:
    """Replace the epoch-seconds column with a timestamp column in its place."""
    return df.select(
        *[seconds_to_ts(F.col(c)).alias(ts) if c == sec else F.col(c) for c in df.columns]
    )


# --- search-API Parquet export -------------------------------------------------


def search_request_predicate(raw: DataFrame, strict: bool = False) -> Column:
    """Which API rows are search requests.

    By default the status test guards only the GIF endpoint, as in the
    legacy rule: ``(code = 200 and api has /gifs/search) or api has
    emojis/net/search or api has /stickers/search``.  ``strict`` requires
    status 200 for all three.  A null code or endpoint fails its own test.
    """
    api = _pos(raw, "api")
    code_ok = F.coalesce(_pos(raw, "code").try_cast("int") == 200, F.lit(False))

    def has(marker: str) -> Column:
        return F.coalesce(api.contains(marker), F.lit(False))

    if strict:
        return code_ok & (has(GIF_SEARCH) | has(EMOJI_SEARCH) | has(STICKER_SEARCH))
    return (code_ok & has(GIF_SEARCH)) | has(EMOJI_SEARCH) | has(STICKER_SEARCH)


def filter_search_requests(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Search requests of the API export, all columns unchanged, repeats kept."""
    return raw.filter(search_request_predicate(raw, strict))


def endpoint_family(api: Column) -> Column:
    """``gifs``, ``emojis`` or ``stickers`` for a search endpoint path."""
    return (
        F.when(api.contains(GIF_SEARCH), "gifs")
        .when(api.contains(EMOJI_SEARCH), "emojis")
        .otherwise("stickers")
    )


def classify_search_requests(
    requests: DataFrame,
    apps: DataFrame,
    keep: Sequence[str] = (),
    param: Callable[[Column, str], Column] = substring_param,
) -> DataFrame:
    """Every (already filtered) request as a search, with a rejection ``reason``.

    ``param`` reads a raw parameter, by the legacy substring rule unless told
    otherwise.  The keyword is the value of ``q`` ('' when missing), with a trailing ``%`` repaired, form-decoded.  The app is the decoded value of
    ``app_id`` named through ``apps``, or ``'None'`` when missing.  Rows with
    null parameters, a null or malformed time, or a bad escape are rejected.
    Columns: ``ip, sec, keyword, app_name, reason`` and then ``keep``.
    """
    params = _pos(requests, "params")
    q_raw = F.coalesce(param(params, "q"), F.lit(""))
    keyword = form_decode(repair_trailing_percent(q_raw))
    app_raw = param(params, "app_id")
    app_id = form_decode(app_raw)
    sec = log_time_seconds(_pos(requests, "time"))
    reason = (
        F.when(params.isNull(), "null params")
        .when(_pos(requests, "time").isNull(), "null time")
        .when(sec.isNull(), "malformed time")
        .when(keyword.isNull(), "bad escape in keyword")
        .when(app_raw.isNotNull() & app_id.isNull(), "bad escape in app id")
    )
    staged = requests.select(
        _pos(requests, "ip").alias("ip"),
        sec.alias("sec"),
        keyword.alias("keyword"),
        app_id.alias("_app_id"),
        reason.alias("reason"),
        *[F.col(c) for c in keep],
    )
    named = with_app_name(staged, F.col("_app_id"), apps, missing=F.lit("None"))
    return named.select("ip", "sec", "keyword", "app_name", "reason", *keep)


def accepted(classified: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of a classified frame whose ``reason`` is null, with ``cols``.

    Written as one generator rather than a filter: a filter over parsed
    columns is pushed below their projection and would evaluate the whole
    parse a second time.
    """
    kept = F.when(F.col("reason").isNull(), F.array(F.struct(*cols))).otherwise(F.array())
    return classified.select(F.inline(kept))


def normalize_searches(
    requests: DataFrame,
    apps: DataFrame,
    keep: Sequence[str] = (),
    param: Callable[[Column, str], Column] = substring_param,
) -> DataFrame:
    """Accepted searches of filtered API requests: ``ip, sec, keyword, app_name``."""
    rows = classify_search_requests(requests, apps, keep, param)
    return accepted(rows, ["ip", "sec", "keyword", "app_name", *keep])


def searches_from_requests(
    raw: DataFrame,
    apps: DataFrame,
    strict: bool = False,
    keep: Sequence[str] = (),
    param: Callable[[Column, str], Column] = substring_param,
) -> DataFrame:
    """Filter the API export and normalize it to searches."""
    return normalize_searches(filter_search_requests(raw, strict), apps, keep, param)


# --- CDN Parquet export -------------------------------------------------------


def classify_fetches(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every CDN row as a fetch ``ip, sec, url`` with a rejection ``reason``.

    Only a null or malformed time rejects a row.  There is no method or
    status filter, and URLs are kept verbatim (a null URL stays null).
    Columns ``keep`` of the input follow ``reason``.
    """
    time = _pos(raw, "time", CDN_POSITIONS)
    sec = log_time_seconds(time)
    reason = F.when(time.isNull(), "null time").when(sec.isNull(), "malformed time")
    return raw.select(
        _pos(raw, "ip", CDN_POSITIONS).alias("ip"),
        sec.alias("sec"),
        _pos(raw, "url", CDN_POSITIONS).alias("url"),
        reason.alias("reason"),
        *[F.col(c) for c in keep],
    )


def normalize_fetches(raw: DataFrame) -> DataFrame:
    """Accepted fetches of the CDN export: ``ip, sec, url``, repeats kept."""
    return accepted(classify_fetches(raw), ["ip", "sec", "url"])


def sized_fetches(raw: DataFrame) -> DataFrame:
    """Every row of the CDN export: ``ip, sec, url, bytes``; ``sec`` is null for a missing or malformed time."""
    size = _pos(raw, "bytes", CDN_POSITIONS).alias("_size")
    return classify_fetches(raw.select("*", size), ["_size"]).select("ip", "sec", "url", F.col("_size").alias("bytes"))


def client_downloads(raw: DataFrame) -> DataFrame:
    """Accepted rows of the CDN export by client: ``client`` (a struct of ``ip`` and ``ua``) and ``sec``."""
    agent = _pos(raw, "ua", CDN_POSITIONS).alias("_ua")
    rows = accepted(classify_fetches(raw.select("*", agent), ["_ua"]), ["ip", "sec", "_ua"])
    return rows.select(F.struct("ip", F.col("_ua").alias("ua")).alias("client"), "sec")


def failed_fetches(raw: DataFrame) -> DataFrame:
    """Accepted fetches that the CDN answered with a status of 400 or more: ``ip, sec, url``."""
    return normalize_fetches(raw.filter(_pos(raw, "status", CDN_POSITIONS) >= 400))


# --- plain-text access logs ---------------------------------------------------


def _line_ip(value: Column) -> Column:
    space = F.instr(value, " ")
    return F.when(space > 0, F.substr(value, F.lit(1), space - 1))


def _line_time_text(value: Column) -> Column:
    left = F.instr(value, "[")
    right = F.instr(value, "]")
    return F.when((left > 0) & (right > left), F.substr(value, left + 1, right - left - 1))


def classify_search_lines(lines: DataFrame, apps: DataFrame) -> DataFrame:
    """Every search-API log line with its parse and a rejection ``reason``.

    A line needs ``q=`` with an ``&`` after it, a ``[`` and a ``]``; its
    address is the text before the first space, its time the text in the
    first brackets, its keyword the substring-rule ``q`` value decoded, and
    its app the decoded ``app_id`` value when one is followed by ``&``
    (otherwise null).  No method, endpoint or status check is made.
    Columns: ``value, ip, sec, keyword, app_name, reason``.
    """
    value = F.col("value")
    q_raw = substring_param(value, "q")
    keyword = form_decode(q_raw)
    app_raw = substring_param(value, "app_id")
    app_id = form_decode(app_raw)
    ip = _line_ip(value)
    time_text = _line_time_text(value)
    sec = log_time_seconds(time_text)
    has_markers = (F.instr(value, "[") > 0) & (F.instr(value, "]") > 0)
    reason = (
        F.when(q_raw.isNull(), "no q= followed by &")
        .when(~has_markers, "no time brackets")
        .when(ip.isNull(), "no address")
        .when(time_text.isNull(), "misplaced brackets")
        .when(sec.isNull(), "malformed time")
        .when(keyword.isNull(), "bad escape in keyword")
        .when(app_raw.isNotNull() & app_id.isNull(), "bad escape in app id")
    )
    staged = lines.select(
        value,
        ip.alias("ip"),
        sec.alias("sec"),
        keyword.alias("keyword"),
        app_id.alias("_app_id"),
        reason.alias("reason"),
    )
    named = with_app_name(staged, F.col("_app_id"), apps)
    return named.select("value", "ip", "sec", "keyword", "app_name", "reason")


def parse_search_lines(lines: DataFrame, apps: DataFrame) -> DataFrame:
    """Accepted search lines: ``value, ip, sec, keyword, app_name``."""
    return accepted(classify_search_lines(lines, apps), ["value", "ip", "sec", "keyword", "app_name"])


def classify_fetch_lines(lines: DataFrame) -> DataFrame:
    """Every CDN log line with its parse and a rejection ``reason``.

    A line needs ``[``, ``]``, ``GET `` and `` HTTP``; the URL is the text
    between the first ``GET `` and the first `` HTTP``, verbatim and possibly
    empty.  HEAD and other methods lack ``GET `` and are rejected; there is no
    status check.  Columns: ``value, ip, sec, url, reason``.
    """
    value = F.col("value")
    get = F.instr(value, "GET ")
    http = F.instr(value, " HTTP")
    url = F.when((get > 0) & (http >= get + 4), F.substr(value, get + 4, http - get - 4))
    ip = _line_ip(value)
    time_text = _line_time_text(value)
    sec = log_time_seconds(time_text)
    has_markers = (
        (F.instr(value, "[") > 0) & (F.instr(value, "]") > 0) & (get > 0) & (http > 0)
    )
    reason = (
        F.when(~has_markers, "missing [, ], GET or HTTP")
        .when(ip.isNull(), "no address")
        .when(time_text.isNull(), "misplaced brackets")
        .when(sec.isNull(), "malformed time")
        .when(url.isNull(), "HTTP before GET")
    )
    return lines.select(
        value, ip.alias("ip"), sec.alias("sec"), url.alias("url"), reason.alias("reason")
    )


def parse_fetch_lines(lines: DataFrame) -> DataFrame:
    """Accepted CDN lines: ``value, ip, sec, url``."""
    return accepted(classify_fetch_lines(lines), ["value", "ip", "sec", "url"])


# Placeholder rows for rejected lines: an address no client has and times far
# from any real event (9,999,999 ms for searches, 1,999,999,909 ms for
# fetches, in whole seconds), so a placeholder can never match anything.
PLACEHOLDER_IP = "0.0.0.0"
PLACEHOLDER_SEC = {"search": 9999, "fetch": 1999999}


def handle_malformed(classified: DataFrame, kind: str, mode: str = "placeholder") -> DataFrame:
    """Deal with the rejected rows of a classified log (a frame with ``reason``).

    ``kind`` is ``'search'`` or ``'fetch'``.  Modes:

    * ``placeholder``: a rejected row keeps its place as a row with the
      placeholder address and time and a null keyword or url;
    * ``drop``: rejected rows are left out;
    * ``fail``: the first rejected row stops the job with its reason.

    The ``reason`` column is dropped from the result.
    """
    if kind not in PLACEHOLDER_SEC:
        raise ValueError(f"unknown log kind {kind!r}")
    bad = F.col("reason").isNotNull()
    if mode == "drop":
        return classified.filter(~bad).drop("reason")
    if mode == "fail":
        # A predicate, not a dropped column, so column pruning cannot skip it.
        checked = F.when(bad, F.raise_error(F.concat(F.lit("malformed line: "), F.col("reason"))))
        return classified.filter(checked.isNull()).drop("reason")
    if mode != "placeholder":
        raise ValueError(f"unknown mode {mode!r}")
    blank = ["keyword", "app_name"] if kind == "search" else ["url"]
    out = classified.withColumn("ip", F.when(bad, F.lit(PLACEHOLDER_IP)).otherwise(F.col("ip")))
    out = out.withColumn("sec", F.when(bad, F.lit(PLACEHOLDER_SEC[kind]).cast("long")).otherwise(F.col("sec")))
    for c in blank:
        out = out.withColumn(c, F.when(bad, F.lit(None).cast("string")).otherwise(F.col(c)))
    return out.drop("reason")


def quarantine_lines(search_lines: DataFrame, fetch_lines: DataFrame, apps: DataFrame) -> DataFrame:
    """Rejected lines of both text logs: ``log, value, reason``, repeats kept."""
    api = (
        classify_search_lines(search_lines, apps)
        .filter(F.col("reason").isNotNull())
        .select(F.lit("api").alias("log"), "value", "reason")
    )
    cdn = (
        classify_fetch_lines(fetch_lines)
        .filter(F.col("reason").isNotNull())
        .select(F.lit("cdn").alias("log"), "value", "reason")
    )
    return api.unionByName(cdn)


def number_lines(lines: DataFrame, log: str) -> DataFrame:
    """Give every line a unique 64-bit ``line_id``: ``log, line_id, value``.

    The id packs the partition index and the row's position in it, so it is
    unique without any shuffle or coordination.
    """
    return lines.select(
        F.lit(log).alias("log"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value"),
    )
