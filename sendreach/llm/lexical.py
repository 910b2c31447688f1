"""Ranked search for words over an inverted index kept in segments.

Each segment indexes some megabytes of text: for every term, the documents that
hold it and how often.  Segments are written where their documents are read, so
indexing shuffles nothing.  A search sends each segment only the lists of terms
that are asked for and gets each item's best documents back.

Within a segment, an item's short lists are added up first, into one list of
partial scores.  That list and the long ones are then read side by side in the
order of documents.  Each has a highest score, so lists that cannot lift a
document into the result are only looked up where others found one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendreach.llm.text import portions, spread, utf8
from sendreach.operators.lookup import bounded_broadcast

#: A term is a run of ASCII letters, digits and any characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The same rule for UTF-8 bytes: what ends a term becomes a space, and A to Z lower case.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode())
)
#: Text that one segment indexes, in bytes.
SEGMENT_BYTES = 32 << 20
#: Items that are searched together.
BLOCK_ITEMS = 2000
#: Most entries of the short lists that are added up first.
SHORT_ENTRIES = 4096
#: Documents that are read side by side before the bar for the result is raised.
STRIDE = 2048

INDEX_SCHEMA = "segment long, term string, holders long, words long, doc_ids array<long>, places array<int>, counts array<int>"


class TermNumbers(dict):
    """Terms (byte strings) numbered in the order they are first seen."""

    def __missing__(self, term: bytes) -> int:
        value = self[term] = len(self)
        return value


def segment_rows(number: int, ids: list[int | None], words: list[np.ndarray], terms: TermNumbers) -> pa.RecordBatch:
    """One row for the documents of a segment, with the empty term, and one for each term."""
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
    lengths = np.array([len(words[i]) for i in order], np.int32)
    entries = np.concatenate([words[i] for i in order]).astype(np.int64) * len(ids) + np.repeat(np.arange(len(ids)), lengths)
    entries, counts = np.unique(entries, return_counts=True)
    term, place = np.divmod(entries, len(ids))
    ends = np.searchsorted(term, np.arange(len(terms)), side="right")
    holders = np.diff(ends, prepend=0)

    def lists(own: list, values: np.ndarray, kind: pa.DataType) -> pa.Array:
        flat = pa.concat_arrays([pa.array(own, kind), pa.array(values, kind)])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0, len(own)], ends + len(own)]), pa.int32()), flat)

    size = len(terms) + 1
    return pa.record_batch({
        "segment": pa.array(np.full(size, number), pa.int64()),
        "term": pa.array(["", *[t.decode("utf-8", "replace") for t in terms]], pa.string()),
        "holders": pa.array(np.concatenate([[len(ids)], holders]), pa.int64()),
        "words": pa.array(np.concatenate([[lengths.sum()], np.add.reduceat(counts, ends - holders)]), pa.int64()),
        "doc_ids": pa.array([[ids[i] for i in order]] + [None] * len(terms), pa.list_(pa.int64())),
        "places": lists([], place, pa.int32()),
        "counts": lists(lengths.tolist(), counts, pa.int32()),
    })


def index_documents(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """The inverted index of ``docs`` (doc_id, text), to be written as a table before it is searched.

    Each segment has a row with the empty term, which lists the ids and lengths
    of its documents by doc_id, those without one last, and a row for each
    term.  Documents without terms are left out; null texts have none.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, words, terms, size = [], [], TermNumbers(), 0
        for batch in portions(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), strict=True):
                found = text.translate(PLAIN).split()
                if not found:
                    continue
                ids.append(doc_id)
                words.append(np.fromiter(map(terms.__getitem__, found), np.int32, len(found)))
                size += len(text)
                if size >= segment_bytes:
                    yield segment_rows(number, ids, words, terms)
                    number += 1
                    ids, words, terms, size = [], [], TermNumbers(), 0
        if ids:
            yield segment_rows(number, ids, words, terms)

    return docs.select("doc_id", "text").mapInArrow(index, INDEX_SCHEMA)


def item_terms(text: Column) -> Column:
    """The distinct terms of ``text``; null has none."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(TERM), F.lit(0)))


def summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of (places, scores) added up into one."""
    places = np.concatenate([p for p, _ in lists])
    order = np.argsort(places, kind="stable")
    places = places[order]
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    return places[starts], np.add.reduceat(np.concatenate([s for _, s in lists])[order], starts)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places and scores of the ``k`` documents with the highest sums above 0, equal ones by place.

    ``lists`` holds the places of each term's documents, ascending, and what
    the term adds to each one's score; ``size`` is the number of places.
    """
    lists = sorted(lists, key=lambda x: len(x[0]))
    short = int(np.searchsorted(np.cumsum([len(p) for p, _ in lists]), SHORT_ENTRIES, side="right"))
    if short > 1:
        lists = [summed(lists[:short]), *lists[short:]]
    lists.sort(key=lambda x: int(x[1].max()))
    # What the lists before each one can add to a score at most.
    before = np.concatenate([[0], np.cumsum([x[1].max() for x in lists])])
    places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    bar = 0  # a document must beat this: later places lose ties
    for start in range(0, size, STRIDE):
        # No document that only these lists hold can beat the bar.
        weak = int(np.searchsorted(before, bar, side="right")) - 1
        if weak == len(lists):
            break
        total = np.zeros(min(STRIDE, size - start), np.int64)
        for at, add in lists[weak:]:
            a, b = np.searchsorted(at, (start, start + STRIDE))
            total[at[a:b] - start] += add[a:b]
        found = np.flatnonzero(total + before[weak] > bar)
        total = total[found]
        for i in reversed(range(weak)):
            if not len(found):
                break
            at, add = lists[i]
            spot = np.minimum(np.searchsorted(at, found + start), len(at) - 1)
            total += np.where(at[spot] == found + start, add[spot], 0)
            hopeful = total + before[i] > bar
            found, total = found[hopeful], total[hopeful]
        if len(found):
            places, scores = np.concatenate([places, found + start]), np.concatenate([scores, total])
            first = np.lexsort((places, -scores))[:k]
            places, scores = places[first], scores[first]
            bar = int(scores[-1]) if len(scores) == k else 0
    return places, scores


def search(queries: DataFrame, index: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``index`` for each item of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score.  Scores add up, over the
    item's distinct terms, how rare a term is times how often the document
    holds it, with less weight in long documents.  Equal scores rank by
    doc_id, documents without one last.  Rows that share an item_id are one
    item with the terms of all; rows without one are not searched.  An item of
    which no document holds a term has no rows.
    """
    totals = index.where("term = ''").agg(F.sum("holders").alias("docs"), F.sum("words").alias("words")).first()
    docs, words = totals["docs"] or 0, totals["words"] or 1
    asked = queries.where("item_id is not null").select("item_id", F.explode(item_terms(F.col("text"))).alias("term")).distinct()
    blocks = -(-queries.count() // BLOCK_ITEMS) or 1
    asked = asked.groupBy(spread(blocks, "item_id").alias("block"), "term").agg(F.collect_list("item_id").alias("items"))

    found = index.select("term", "holders").join(bounded_broadcast(asked.select("term").distinct()), "term")
    found = found.groupBy("term").agg(F.sum("holders").alias("df"))
    rarity = F.floor(1000 * F.log((2 * F.lit(docs) + 2) / (2 * F.col("df") + 1)))
    weighed = asked.join(found, "term").select("block", "term", "items", rarity.alias("weight"))
    # The row that lists a segment's documents goes along with every block.
    heads = queries.sparkSession.range(blocks).select(
        F.col("id").cast("int").alias("block"), F.lit("").alias("term"), F.slice(F.array(F.lit(None).cast(queries.schema["item_id"].dataType)), 1, 0).alias("items"), F.lit(0).cast("long").alias("weight")
    )
    wanted = index.join(bounded_broadcast(weighed.union(heads)), "term")

    def best(segment: pa.Table) -> pa.Table:
        doc_ids, norm, lists, items = None, None, [], {}
        rows = segment.take(pa.compute.sort_indices(segment["term"])).to_batches()
        for batch in rows:
            for i in range(batch.num_rows):
                counts = batch["counts"][i].values.to_numpy(zero_copy_only=False).astype(np.int64)
                if batch["term"][i].as_py() == "":
                    doc_ids, norm = batch["doc_ids"][i].as_py(), 10 + 90 * counts * docs // words
                    continue
                places = batch["places"][i].values.to_numpy(zero_copy_only=False)
                score = batch["weight"][i].as_py() * (10**9 * counts // (1000 * counts + 8 * norm[places]))
                for item in batch["items"][i].as_py():
                    items.setdefault(item, []).append(len(lists))
                lists.append((places, score))
        out = {"item_id": [], "doc_id": [], "score": []}
        for item, own in items.items():
            places, scores = best_documents([lists[i] for i in own], len(doc_ids), k)
            out["item_id"] += [item] * len(places)
            out["doc_id"] += [doc_ids[p] for p in places]
            out["score"] += scores.tolist()
        return pa.table({"item_id": pa.array(out["item_id"], segment.schema.field("items").type.value_type), "doc_id": pa.array(out["doc_id"], pa.int64()), "score": pa.array(out["score"], pa.int64())})

    kind = queries.schema["item_id"].dataType.simpleString()
    best_each = wanted.groupBy("segment", "block").applyInArrow(best, f"item_id {kind}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = best_each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
