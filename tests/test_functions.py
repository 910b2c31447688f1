"""Column expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import calendar
import re
import urllib.parse
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sendreach.functions.decode import form_decode, repair_trailing_percent
from sendreach.functions.params import anchored_param, substring_param
from sendreach.functions.sql import register_sql_functions
from sendreach.functions.text import fold_keyword
from sendreach.functions.times import log_time_seconds, seconds_to_day

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def parse_time(text):
    if text is None:
        return None
    head = text.split(" ", 1)[0]
    m = re.fullmatch(r"([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})", head)
    if not m or m.group(2).lower() not in MONTHS:
        return None
    day, mon, year, hh, mm, ss = m.groups()
    try:
        dt = datetime(int(year), MONTHS.index(mon.lower()) + 1, int(day), int(hh), int(mm), int(ss))
    except ValueError:
        return None
    return calendar.timegm(dt.timetuple())


TIME_TEXTS = [
    "02/Mar/2026:00:00:00",
    "2/Mar/2026:08:15:09",
    "29/Mar/2026:23:59:59 +0800",
    "01/mar/2026:10:00:00",
    "01/MAR/2026:10:00:00",
    "29/Feb/2024:12:00:00",
    "29/Feb/2026:12:00:00",
    "31/Apr/2026:10:00:00",
    "32/Mar/2026:10:00:00",
    "00/Mar/2026:10:00:00",
    "01/March/2026:10:00:00",
    "01/Mar/2026:1:02:03",
    "01/Mar/2026:24:00:00",
    "01/Mar/2026:23:60:00",
    "01/Mar/2026:23:59:60",
    "2026-03-01T10:00:00",
    "01/Abc/2026:10:00:00",
    "01/Anf/2026:10:00:00",
    "01/Mar/2026:10:00:00\n",
    "01/Mar/2026:10:00:00junk",
    "01/Mar/2026:10:00:00 junk after the space",
    "-",
    "",
    " 01/Mar/2026:10:00:00",
    "０１/Mar/2026:10:00:00",
    None,
]


def test_log_time_matches_python_rule(spark):
    df = spark.createDataFrame([(t,) for t in TIME_TEXTS], "t string")
    got = {r.t: r.s for r in df.select("t", log_time_seconds(F.col("t")).alias("s")).collect()}
    for t in TIME_TEXTS:
        assert got[t] == parse_time(t), t


def test_sql_time_function_agrees(spark):
    register_sql_functions(spark)
    spark.createDataFrame([(t,) for t in TIME_TEXTS], "t string").createOrReplaceTempView("times")
    got = {r.t: r.ms for r in spark.sql("SELECT t, dateToLong(t) AS ms FROM times").collect()}
    for t in TIME_TEXTS:
        want = parse_time(t)
        assert got[t] == (None if want is None else want * 1000), t


def test_day_of_seconds(spark):
    row = spark.range(1).select(
        seconds_to_day(F.lit(86399)).alias("a"), seconds_to_day(F.lit(86400)).alias("b")
    ).first()
    assert (row.a.isoformat(), row.b.isoformat()) == ("1970-01-01", "1970-01-02")


def substring_rule(text, name):
    if text is None:
        return None
    key = name + "="
    i = text.find(key)
    if i < 0:
        return None
    rest = text[i + len(key):]
    j = rest.find("&")
    return rest[:j] if j >= 0 else None


def anchored_rule(text, name):
    if text is None:
        return None
    for item in text.split("&"):
        if item.split("=", 1)[0] == name:
            return item.split("=", 1)[1] if "=" in item else None
    return None


# Query strings made up for the test, in the shapes the search log carries.
PARAMS = [
    "q=cat&app_id=abc&limit=20",
    "app_id=abc&q=cat",
    "q=cat",
    "seq=7&q=dog&app_id=x&",
    "Q=cat&app_id=abc&",
    "q=&app_id=abc&",
    "limit=5&freq=2&q=a%20b&",
    "q&app_id=&",
    "xq=1&q=2&",
    "",
    None,
]


@pytest.mark.parametrize("name", ["q", "app_id"])
def test_parameter_rules(spark, name):
    df = spark.createDataFrame([(p,) for p in PARAMS], "p string")
    rows = df.select(
        "p",
        substring_param(F.col("p"), name).alias("sub"),
        anchored_param(F.col("p"), name).alias("anc"),
    ).collect()
    for r in rows:
        assert r.sub == substring_rule(r.p, name), r.p
        assert r.anc == anchored_rule(r.p, name), r.p


def decode_rule(raw):
    if raw is None or re.search(r"%(?![0-9A-Fa-f]{2})", raw):
        return None
    return urllib.parse.unquote_plus(raw, encoding="utf-8", errors="replace")


RAW_KEYWORDS = [
    "cat",
    "hello+world",
    "hello%20world",
    "%E7%8C%AB",
    "%e7%8c%ab",
    "caf%C3%A9",
    "100%",
    "a%zz",
    "%",
    "%2",
    "%2B%26%3D",
    "%FF",
    "猫",
    "",
    None,
]


def test_form_decode_matches_python(spark):
    df = spark.createDataFrame([(k,) for k in RAW_KEYWORDS], "k string")
    rows = df.select(
        "k",
        form_decode(F.col("k")).alias("d"),
        form_decode(repair_trailing_percent(F.col("k"))).alias("r"),
    ).collect()
    for r in rows:
        assert r.d == decode_rule(r.k), r.k
        fixed = None if r.k is None else (r.k + "25" if r.k.endswith("%") else r.k)
        assert r.r == decode_rule(fixed), r.k
    assert {r.k: r.r for r in rows}["100%"] == "100%"


def test_fold_keyword(spark):
    words = ["Cat", "  cat  ", "Ｃａｔ", "big   cat", "Café", "café", None]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.f for r in df.select(fold_keyword(F.col("w")).alias("f")).collect()]
    assert got == ["cat", "cat", "cat", "big cat", "café", "café", None]
