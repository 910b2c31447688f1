"""The Merkle manifest against a plain recursive one, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from sendreach.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, tree string, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    fields = [None if x is None else str(x) for x in (doc_id, source, lang, n_chars, text)]
    return digest(*["-" if x is None else f"{len(x.encode())}:{x}" for x in fields])


def root_and_paths(nodes, arity):
    """The root over ``nodes``, and for each its (left, right) siblings on every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for i in run:
                step = ("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i))
                for leaf in members[i]:
                    paths[leaf].append(step)
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
    return nodes[0], paths


def plain_manifest(rows, arity):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf_of(*row[:5])))
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    inner = {n: root_and_paths([leaf for *_, leaf in sorted(trees[n])], arity) for n in names}
    root, outer = root_and_paths([inner[n][0] for n in names], arity)
    return sorted(
        (str(doc_id if named else None), leaf, path + outer[i], inner[n][0], root)
        for i, n in enumerate(names)
        for (named, doc_id, leaf), path in zip(sorted(trees[n]), inner[n][1], strict=True)
    )


def odd_rows():
    rnd = random.Random(4)
    rows = [(i, f"text {i}", rnd.choice(["en", "en", "en", "de", None]), f"s{i % 3}", i) for i in rnd.sample(range(1000), 90)]
    rows += [(2000, None, "é", None, None), (2001, "", "", "", 0), (None, "no id", "en", "s", 5), (None, "no id either", "en", "s", 5)]
    rows += [(3000, "long " * 50_000, "de", "ß", 9), (7, "same id", "fr", "s", 1), (7, "same id, other text", "fr", "s", 1)]
    return [(*row, "x", "y") for row in [*rows, rows[0]]]


@pytest.mark.parametrize(("arity", "levels"), [(2, 8), (2, 2), (3, 1)])
def test_manifest_equals_plain_trees(spark, arity, levels):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = merkle.manifest(docs, arity=arity, levels=levels).collect()
    found = [(str(r["doc_id"]), r["leaf"], [tuple(s) for s in r["path"]], r["subroot"], r["root"]) for r in got]
    assert sorted(found) == plain_manifest(rows, arity)


def test_only_altered_rows_fail_their_proof(spark):
    rows = odd_rows()
    got = merkle.check_altered(spark.createDataFrame(rows, SCHEMA)).collect()
    altered = {r[0] for r in rows if r[0] is not None and r[4] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0}
    assert {r["doc_id"] for r in got if not r["verified"]} == altered and altered
    proofs = {(str(i), leaf): digest(*[x for step in path for x in step]) for i, leaf, path, *_ in plain_manifest(rows, 2)}
    assert {(str(r["doc_id"]), r["leaf"]): r["proof_sha256"] for r in got} == proofs


def test_small_tables(spark):
    rows = odd_rows()
    assert merkle.check_altered(spark.createDataFrame([], SCHEMA)).count() == 0
    one = merkle.manifest(spark.createDataFrame(rows[:1], SCHEMA)).first()
    assert one["path"] == [] and one["root"] == one["subroot"] == one["leaf"] == leaf_of(*rows[0][:5])
