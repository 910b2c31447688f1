"""Removal of passages that an earlier document already holds.

A window is a run of consecutive words, and is named by a hash.  Documents are
dealt into chunks of bounded size in the order of their ids.  A window of a
document therefore belongs to an earlier one if an earlier chunk holds it too,
or a smaller document of the same chunk.

Each chunk sends its distinct windows, spread evenly over buckets by their
names, and a bucket tells each chunk which of them an earlier chunk holds, in
one bit for each.  Neither texts nor ids travel with the windows, and a passage
that a third of all documents share reaches its bucket once from each chunk,
not once from each document.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendreach.llm.text import group_count, spread, utf8, window_hashes, word_hashes

#: Text dealt to one chunk and to one bucket, in bytes.
CHUNK_BYTES = 8 << 20
#: Text that counts as one when documents are dealt into chunks, in bytes.
WEIGHED_BYTES = 256
#: Stands for a missing doc_id; it comes after all others.
NO_ID = (1 << 63) - 1


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(new)


def _windows(texts: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """(words before each text and in all, hash of each word, first word of each window, its text)."""
    begins, hashes = word_hashes(b"\n".join(texts))
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    bounds = np.append(0, np.searchsorted(begins, ends))
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    first = np.flatnonzero(text[size - 1 :] == text[: max(0, len(text) - size + 1)])
    return bounds, hashes, first, text[first]


def _packed(names: np.ndarray) -> bytes:
    """Sorted names as differences, byte by byte, so that their leading zeros are compressed."""
    return np.diff(names, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel())


def _spans(names: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of sorted names, and where the part of each begins; the end comes last."""
    bucket = ((names >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    starts = _starts(bucket)
    return bucket[starts].astype(np.int32), np.append(starts, len(names))


def _send(size: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    """For each bucket: the distinct windows of one chunk, by a name and a second, shorter hash."""

    def send(docs: pa.Table) -> pa.Table:
        _, hashes, first, _ = _windows(utf8(docs["text"].combine_chunks()), size)
        names = window_hashes(hashes, size)[first]
        checks = window_hashes(hashes ^ (hashes >> np.uint64(29)), size)[first].astype(np.uint16)
        order = np.argsort(names)
        order = order[_starts(names[order])]
        names, checks = names[order], checks[order]
        bucket, cuts = _spans(names, buckets)
        spans = list(itertools.pairwise(cuts.tolist()))
        return pa.table(
            {
                "bucket": pa.array(bucket),
                "chunk": pa.array(np.full(len(bucket), docs["chunk"][0].as_py(), np.int32)),
                "names": pa.array([_packed(names[a:b]) for a, b in spans], pa.binary()),
                "checks": pa.array([checks[a:b].tobytes() for a, b in spans], pa.binary()),
            }
        )

    return send


def _answer(last: int) -> Callable[[pa.Table], pa.Table]:
    """For each chunk: which of its windows an earlier chunk holds; those from ``last`` on count as one."""

    def answer(sent: pa.Table) -> pa.Table:
        parts = [_unpacked(x) for x in sent["names"].to_pylist()]
        names = np.concatenate(parts)
        checks = np.frombuffer(b"".join(sent["checks"].to_pylist()), np.uint16)
        place = np.repeat(np.minimum(sent["chunk"].to_numpy(), last), [len(x) for x in parts])
        order = np.argsort(names)
        if ((names[order][1:] == names[order][:-1]) & (checks[order][1:] != checks[order][:-1])).any():
            order = np.lexsort((checks, names))  # different windows with one name
        starts = _starts(names[order], checks[order])
        first = np.repeat(np.minimum.reduceat(place[order], starts), np.diff(np.append(starts, len(names))))
        held = np.empty(len(names), bool)
        held[order] = place[order] > first
        cuts = itertools.pairwise(itertools.accumulate(map(len, parts), initial=0))
        return pa.table(
            {
                "chunk": sent["chunk"],
                "bucket": sent["bucket"],
                "held": pa.array([np.packbits(held[a:b]).tobytes() for a, b in cuts], pa.binary()),
            }
        )

    return answer


def _cut(size: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The documents of one chunk without the windows that belong to smaller documents."""

    def cut(docs: pa.Table, told: pa.Table) -> pa.Table:
        texts = utf8(docs["text"].combine_chunks())
        bounds, hashes, first, text = _windows(texts, size)
        names = window_hashes(hashes, size)[first]
        order = np.argsort(names)
        names, first, doc_id = names[order], first[order], docs["doc_id"].to_numpy()[text[order]]
        starts = _starts(names)
        if len(starts):
            _, cuts = _spans(names[starts], buckets)
            answers = told.sort_by("bucket")["held"].to_pylist()
            held = [
                np.unpackbits(np.frombuffer(bits, np.uint8), count=count)
                for bits, count in zip(answers, np.diff(cuts).tolist(), strict=True)
            ]
            owner = np.minimum.reduceat(doc_id, starts)
            owner[np.concatenate(held).astype(bool)] = np.iinfo(np.int64).min
            first = first[doc_id > np.repeat(owner, np.diff(np.append(starts, len(names))))]
        edges = np.bincount(first, minlength=len(hashes) + 1) - np.bincount(first + size, minlength=len(hashes) + 1)
        stays = np.cumsum(edges)[:-1] == 0
        removed = np.diff(np.append(0, np.cumsum(~stays))[bounds])
        left = []
        for i, plain in enumerate(texts):
            words = plain.split()
            if removed[i]:
                words = itertools.compress(words, stays[bounds[i] : bounds[i + 1]].tolist())
            left.append(b" ".join(words))
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": pa.array(np.diff(bounds), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "text": pa.array(left, pa.binary()).cast(pa.string()),
            }
        )

    return cut


def _edges(docs: DataFrame, chunks: int) -> list[int]:
    """The ids that part the documents into ``chunks`` ranges with about as much text each."""
    if chunks == 1:
        return []
    weight = F.coalesce(F.octet_length("text") / WEIGHED_BYTES, F.lit(0)).cast("int")
    shares = [i / chunks for i in range(1, chunks)]
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(F.sequence(F.lit(0), weight)))
    return weighed.agg(F.percentile_approx("doc_id", shares, max(10_000, 4 * chunks))).first()[0] or []


def _place(value: Column, edges: list[int]) -> Column:
    """How many of the sorted ``edges`` are smaller than ``value``, by binary search."""
    sorted_edges = F.lit(edges).cast("array<long>")
    steps = [1 << i for i in reversed(range(len(edges).bit_length()))]
    if not steps:
        return F.lit(0)
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(F.get(sorted_edges, at + step - 1) < value, at + step).otherwise(at),
    )


def remove_repeated_passages(docs: DataFrame, size: int = 13, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Every document without the passages that a document of smaller doc_id holds.

    Each word goes that lies in a window of ``size`` words which also starts in
    such a document; windows are judged on the input, not on what is left.
    ``doc_id`` is an integer.  Returns a row for each input row: doc_id, n_words,
    n_removed and text (the words that stay, joined by one space).  Null texts,
    empty ones and those shorter than a window lose nothing.  Rows that repeat
    a doc_id take nothing from each other; rows without one give way to all
    others and take nothing from each other either.  An empty table gives an empty
    result.  Other columns are ignored.
    """
    chunks = group_count(docs, chunk_bytes)
    edges = _edges(docs, chunks)
    last = len(edges) + 1  # rows without an id fill the chunks from here on
    doc_id = F.col("doc_id").cast("long")
    chunk = F.when(doc_id.isNull(), spread(chunks, "text") + last).otherwise(_place(doc_id, edges))
    docs = docs.select(F.coalesce(doc_id, F.lit(NO_ID)).alias("doc_id"), "text", chunk.cast("int").alias("chunk"))
    docs = docs.repartition("chunk")
    sent = docs.groupBy("chunk").applyInArrow(
        _send(size, chunks), "bucket int, chunk int, names binary, checks binary"
    )
    told = sent.groupBy("bucket").applyInArrow(_answer(last), "chunk int, bucket int, held binary")
    return (
        docs.groupBy("chunk")
        .cogroup(told.groupBy("chunk"))
        .applyInArrow(_cut(size, chunks), "doc_id long, n_words long, n_removed long, text string")
        .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    )


def passage_digests(cut: DataFrame) -> DataFrame:
    """The result of :func:`remove_repeated_passages` with a SHA-256 in place of each text."""
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
