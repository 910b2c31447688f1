"""The quality classifier: context sums against plain counting, and accuracy on held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from sendreach.llm import quality_model
from sendreach.llm.text import WordHashes

SCHEMA = "doc_id long, text string, quality int, score double"


@pytest.fixture(scope="module")
def rows():
    """Good rows are varied prose; bad ones repeat words, add marks to them or are lists."""
    rnd = random.Random(6)
    words = ["the", "sun", "été", "river", "of", "and", "was", "home", "日本"] + [f"{a}{b}" for a in ("st", "wa", "lo") for b in ("ne", "ter", "ng")]
    rows = []
    for i in range(500):
        own = rnd.choices(words, k=rnd.randrange(15, 120))
        if i % 4 == 0:
            own = [[w for w in own for _ in range(6)], [w + "&&&" for w in own], [w + " |" for w in own]][i % 3]
        rows.append((i, " ".join(own) + ".", int(i % 4 > 0), 0.0))
    return rows


def test_context_sums_count_all_neighbours(spark, rows):
    patterns, want, hashes = quality_model.patterns().tolist(), {}, WordHashes()
    for _, text, *_ in rows[:40]:
        words = quality_model.word_buckets(text.encode(), hashes).tolist()
        for i, word in enumerate(words):
            seen = want.setdefault(word, [0] * (quality_model.DIMENSIONS + 1))
            seen[0] += 1
            for other in words[max(0, i - 2) : i] + words[i + 1 : i + 3]:
                seen[1:] = [a + b for a, b in zip(seen[1:], patterns[other], strict=True)]
    docs = spark.createDataFrame([*rows[:40], (None, None, None, None), (9, "", 1, None)], SCHEMA).repartition(3)
    assert {r[0]: list(r[1:]) for r in quality_model.context_sums(docs).collect()} == want


def test_held_out_rows_are_told_apart(spark, rows):
    odd = [(900, None, None, None), (901, "", None, None), (None, "no id", 1, None), (902, "sun " * 200_000, None, None), rows[1]]
    docs = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(4)
    labels = docs.select("doc_id", "quality")
    got = quality_model.judge_documents(docs, labels).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in got if r["doc_id"] is not None)
    truth = {i: good for i, _, good, _ in rows}
    tested = [r for r in got if r["held_out"] and r["doc_id"] in truth]
    assert len(tested) > 50 and np.mean([r["predicted"] == truth[r["doc_id"]] for r in tested]) >= 0.95


def test_labels_of_held_out_rows_change_nothing(spark, rows):
    docs = spark.createDataFrame(rows[:120], SCHEMA).coalesce(2)
    wrong = [(i, 1 - good) if zlib.crc32(str(i).encode()) % 5 == 0 else (i, good) for i, _, good, _ in rows[:120]]
    scores = [
        {r["doc_id"]: r["score"] for r in quality_model.judge_documents(docs, labels).collect()}
        for labels in (docs.select("doc_id", "quality"), spark.createDataFrame(wrong, "doc_id long, quality int"))
    ]
    assert scores[0] == scores[1]


def test_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows[:3], SCHEMA)
    labels = docs.select("doc_id", "quality")
    assert quality_model.judge_documents(docs.limit(0), labels).count() == 0
    assert {r["score"] for r in quality_model.judge_documents(docs, labels.limit(0)).collect()} == {0.5}
