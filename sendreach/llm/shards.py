"""Token sequences written in training order, as shards of fixed-stride records.

Sequences are numbered without gaps.  A keyed Feistel network permutes the
numbers; a result outside their range is encrypted again until it falls inside
(cycle-walking), so every sequence gets a slot of its own without any sort of
random keys.  Slots are then gathered by range, and record ``slot`` of the
training order lies at a place that arithmetic gives: a reader can start, stop
and resume anywhere.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sendreach.llm.text import group_count, mixed, portions, spread, staged, utf8
from sendreach.llm.tokens import word_tokens

ROUNDS = 4
END = 1
#: Text dealt to one group, in bytes.  A group is read as a stream, so its size costs no memory.
GROUP_BYTES = 2 << 20
#: Groups are larger where there would be more of them, so that the table of their starts stays small.
MOST_GROUPS = 1 << 16


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed one-to-one mapping of 0 .. ``count`` - 1 onto itself."""
    half = np.uint64(max(1, (max(1, count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)

    def encrypt(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for i in range(ROUNDS):
            secret = np.uint64((key + i * 0x9E3779B97F4A7C15) % 2**64)
            left, right = right, left ^ (mixed(right ^ secret) & mask)
        return (left << half) | right

    out = encrypt(numbers.astype(np.uint64))
    while (outside := out >= count).any():
        out[outside] = encrypt(out[outside])
    return out.astype(np.int64)


@lru_cache(maxsize=1)
def id_type(tokenizer: str) -> np.dtype:
    """The smallest unsigned integers, of 16 or 32 bits, that hold every id of the tokenizer."""
    return np.dtype("<u2" if max(Tokenizer.from_file(tokenizer).get_vocab().values()) < 1 << 16 else "<u4")


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Small portions of the batches, each of one group."""
    for batch in portions(batches, 250):
        groups = batch["group"].to_numpy()
        for start, stop in pairwise([0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]):
            yield int(groups[start]), batch.slice(start, stop - start)


def _sequences(path: str, length: int, kind: np.dtype) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join the documents of each group end to end and cut the ids into even sequences."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, codec, end = word_tokens(path), zstandard.ZstdCompressor(), END.to_bytes(4, "little")

        def table(group: int, place: int, docs: list[list[int]], size: int, ids: np.ndarray) -> pa.RecordBatch:
            """Compressed records for their way to the shards; ``size`` ids of each are no padding."""
            return pa.RecordBatch.from_pydict(
                {
                    "group": pa.array(np.full(len(docs), group, np.int32)),
                    "place": pa.array(np.arange(place, place + len(docs))),
                    "doc_ids": pa.array(docs, pa.list_(pa.int64())),
                    "size": pa.array(np.full(len(docs), size, np.int32)),
                    "ids": pa.array([codec.compress(x) for x in ids.reshape(-1, length)], pa.binary()),
                }
            )

        for group, parts in groupby(_by_group(batches), itemgetter(0)):
            rest, members, place = np.empty(0, kind), [], 0
            for _, batch in parts:
                coded = [tokens.of(text) + end for text in utf8(batch["text"])]
                doc_ids = batch["doc_id"].to_pylist()
                stops = len(rest) + np.cumsum([len(x) // 4 for x in coded])
                starts = np.append(len(rest), stops[:-1])
                ids = np.concatenate([rest, np.frombuffer(b"".join(coded), "<u4").astype(kind)])
                full = len(ids) // length
                cuts = np.arange(full + 1) * length
                first, last = np.searchsorted(stops, cuts, "right"), np.searchsorted(starts, cuts, "left")
                docs = [doc_ids[a:b] for a, b in zip(first[:-1], last[1:], strict=True)]
                if full:
                    docs[0] = members + docs[0]
                    yield table(group, place, docs, length, ids[: full * length])
                    members, place = [], place + full
                members = members + doc_ids[first[-1] :]
                rest = ids[full * length :]
            if len(rest):
                yield table(group, place, [members], len(rest), np.pad(rest, (0, length - len(rest))))

    return cut


def shard_file(folder: str, shard: int) -> str:
    return os.path.join(folder, f"shard-{shard:08d}.bin")


def _writer(folder: str) -> Callable[[tuple, pa.Table], pa.Table]:
    def write(key: tuple, table: pa.Table) -> pa.Table:
        table, codec = table.sort_by("slot"), zstandard.ZstdDecompressor()
        shard = key[0].as_py()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = shard_file(path, shard)
        # A task that runs twice writes the same bytes; the last rename is whole either way.
        part = f"{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(part) as out:
            for record in table["ids"]:
                out.write(codec.decompress(record.as_buffer()))
        store.move(part, name)
        return table.select(["slot", "shard", "size", "doc_ids"])

    return write


def write_training_order(
    docs: DataFrame, tokenizer: str, folder: str, key: int = 2024, length: int = 1024, shard_records: int = 4096
) -> DataFrame:
    """Write all documents of ``docs`` to ``folder`` in a keyed random order of sequences.

    ``folder`` is a URI that all executors reach (``file:``, ``s3:``,
    ``hdfs:``).  Documents are dealt into groups, joined end to end by doc_id in
    each, every one closed by an id of 1, and cut into sequences of ``length``
    ids of :func:`id_type`; each group's last one is padded with 0.  The order
    depends on the documents and ``key`` alone, not on the cluster.  Returns a row
    for each sequence: slot, shard, byte_offset in its shard, ``size`` (its ids
    before any padding) and doc_ids, the documents it holds.
    :func:`read_training_order` reads the records.  Null and empty texts are an
    end alone; repeated rows and those without a doc_id are written each for
    itself; an empty table writes nothing.
    """
    kind = id_type(tokenizer)
    groups = min(MOST_GROUPS, group_count(docs, GROUP_BYTES))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", spread(groups, "doc_id", "text").alias("group"))
    rows = rows.repartition("group").sortWithinPartitions("group", "doc_id", "text")
    rows = rows.mapInArrow(
        _sequences(tokenizer, length, kind), "group int, place long, doc_ids array<long>, size int, ids binary"
    )
    rows = staged(rows, "sequences")
    total, before = 0, []
    for group, count in sorted(map(tuple, rows.groupBy("group").count().collect())):
        before.append((group, total))
        total += count
    starts = docs.sparkSession.createDataFrame(before, "group int, before long")

    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(), total, key))

    # MOST_GROUPS bounds the starts: safe to broadcast, and no sequence moves for them.
    rows = rows.join(F.broadcast(starts), "group").withColumn("slot", slot(F.col("before") + F.col("place")))
    rows = rows.select("slot", F.expr(f"slot div {shard_records}").alias("shard"), "size", "doc_ids", "ids")
    written = rows.groupBy("shard").applyInArrow(
        _writer(folder), "slot long, shard long, size int, doc_ids array<long>"
    )
    offset = F.col("slot") % shard_records * kind.itemsize * length
    return staged(written, "shards").select("slot", "shard", offset.alias("byte_offset"), "size", "doc_ids")


def read_training_order(
    folder: str, tokenizer: str, start: int = 0, length: int = 1024, shard_records: int = 4096
) -> Iterator[np.ndarray]:
    """The records that :func:`write_training_order` wrote, from slot ``start`` on, one at a time.

    The other arguments are those of the writing call.
    """
    kind = id_type(tokenizer)
    store, path = fs.FileSystem.from_uri(folder)
    shard, skipped = divmod(start, shard_records)
    while store.get_file_info(shard_file(path, shard)).type == fs.FileType.File:
        with store.open_input_file(shard_file(path, shard)) as records:
            records.seek(skipped * kind.itemsize * length)
            while record := records.read(kind.itemsize * length):
                yield np.frombuffer(record, kind)
        shard, skipped = shard + 1, 0
