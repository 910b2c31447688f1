"""Ranked search against plain scoring of every document, on small rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sendreach.llm import lexical
from sendreach.llm.text import staged

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(items, docs, k):
    held = [(i, Counter(terms_of(text))) for i, text in docs]
    held = [(i, c) for i, c in held if c]
    total, df = sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * n + 1))) for t, n in df.items()}
    asked = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms_of(text))
    out = []
    for item, terms in asked.items():
        scores = []
        for doc_id, c in held:
            m = 10 + 90 * c.total() * len(held) // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item, rank, None if no_id else i, -s) for rank, (s, no_id, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    """Words of very different frequency, with copies, so that scores tie."""
    rnd = random.Random(8)
    words = ["the", "Sun", "MOON", "été", "Été", "x1", "don't", "日本", "a-b", "İ", "😀"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(words))]
    made = [" ".join(rnd.choices(words, weights, k=rnd.randrange(1, 60))) for _ in range(300)]
    return made + made[:20] + [None, "", " .,;\n", "the " * 100_000, "tail\x7fcut_here"]


@pytest.mark.parametrize("segment_bytes", [1000, 1 << 25])
def test_search_equals_plain_scores(spark, texts, segment_bytes, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", 7)
    docs = [(i * 7 % 331, t) for i, t in enumerate(texts)] + [(None, texts[3]), (None, "sun tail")]
    items = [(i, t) for i, t in enumerate(texts[:25])] + [(90, "The THE été"), (91, None), (92, "..."), (93, "unheard"), (94, "cut sun"), (94, "w1"), (None, "sun")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, term string, segment int").repartition(3)
    index = staged(lexical.index_documents(table, segment_bytes), "index")
    got = lexical.search(spark.createDataFrame([(*i, 0) for i in items], "item_id int, text string, weight int"), index)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_search(items, docs, 10)


def test_skipping_loses_nothing(monkeypatch):
    """Lists of every length, with small strides, against plain sums."""
    monkeypatch.setattr(lexical, "STRIDE", 16)
    monkeypatch.setattr(lexical, "SHORT_ENTRIES", 40)
    rnd = np.random.default_rng(2)
    for case in range(300):
        size = int(rnd.integers(1, 400))
        lists, total = [], np.zeros(size, np.int64)
        for _ in range(rnd.integers(1, 12)):
            places = np.flatnonzero(rnd.random(size) < rnd.choice([0.01, 0.1, 0.9]))
            if len(places):
                lists.append((places, rnd.integers(0, rnd.choice([2, 9, 1000]), len(places))))
                total[places] += lists[-1][1]
        want = [i for i in np.lexsort((np.arange(size), -total)) if total[i] > 0][:5]
        if lists:
            places, scores = lexical.best_documents(lists, size, 5)
            assert (places.tolist(), scores.tolist()) == (want, total[want].tolist()), case


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "sun")], "doc_id long, text string"), spark.createDataFrame([(1, "sun")], "item_id long, text string")
    assert lexical.search(items, staged(lexical.index_documents(docs.limit(0)), "index")).count() == 0
    assert lexical.search(items.limit(0), staged(lexical.index_documents(docs), "index")).count() == 0
