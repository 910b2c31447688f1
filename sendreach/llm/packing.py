"""Packing documents into training sequences by first-fit decreasing.

Documents are dealt into randomised groups of bounded size.  In each group the
pieces are placed longest first, each into the first sequence with room; a
tournament tree over the room of the sequences finds it in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendreach.llm.text import group_count, portions, spread, utf8
from sendreach.llm.tokens import word_tokens

#: Ends every document.
END = (1).to_bytes(4, "little")
#: Text dealt to one group, in bytes.
GROUP_BYTES = 8 << 20


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin and the offset in it of each length, none of which is over ``capacity``."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # the most room below each node; bin b is leaf leaves + b
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        node, size = 1, lengths[i]
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def _pieces(path: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, step = word_tokens(path), 4 * capacity
        for batch in portions(batches):
            doc_ids, starts, sizes, ids, groups = [], [], [], [], []
            rows = zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), batch.column("group").to_pylist(), strict=True)
            for doc_id, text, group in rows:
                coded = tokens.of(text) + END
                for at in range(0, len(coded), step):
                    doc_ids.append(doc_id)
                    starts.append(at // 4)
                    sizes.append(len(coded) // 4)
                    ids.append(coded[at : at + step])
                    groups.append(group)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, batch.schema.field("doc_id").type), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(groups, pa.int32())],
                ["doc_id", "start", "doc_tokens", "ids", "group"],
            )

    return cut


def _packed(capacity: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")])
        lengths = [len(x) // 4 for x in table["ids"].to_pylist()]
        bins, offsets = first_fit_decreasing(lengths, capacity)
        sequence = (np.int64(key[0].as_py()) << np.int64(32)) + np.array(bins, np.int64)
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "start": table["start"],
                "doc_tokens": table["doc_tokens"],
                "ids": table["ids"],
                "sequence_id": pa.array(sequence),
                "offset": pa.array(offsets, pa.int64()),
            }
        )

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, group_bytes: int = GROUP_BYTES, seed: int = 11) -> DataFrame:
    """Every document's ids, cut into pieces and packed into sequences.

    ``tokenizer`` is the path of the word tokenizer's file.  A document is its
    text's ids and an end id of 1; null and empty texts are that end alone.
    Longer documents are cut at multiples of ``capacity``.  Returns a row for
    each piece: doc_id, start (ids of its document before it), doc_tokens (ids
    of its document), ids (packed little-endian unsigned 32-bit integers),
    sequence_id and offset (ids before it in its sequence, without gaps).  Rows
    that repeat a doc_id or lack one are packed each for itself; reruns agree.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    groups = group_count(docs, group_bytes)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    # Rows without a doc_id are dealt by their text; a null adds nothing to the hash of the others.
    unnamed = F.col("doc_id").isNull()
    group = spread(groups, "doc_id", F.when(unnamed, F.col("text")), seed=seed).alias("group")
    pieces = docs.select("doc_id", "text", group).mapInArrow(
        _pieces(tokenizer, capacity), f"doc_id {doc_id}, start long, doc_tokens long, ids binary, group int"
    )
    # Only the rest of a long document must share a group with others; whole sequences are dealt evenly.
    whole = F.octet_length("ids") == 4 * capacity
    pieces = pieces.withColumn("group", F.when(whole, spread(groups, "doc_id", "start", F.when(unnamed, F.col("ids")), seed=seed)).otherwise(F.col("group")))
    return pieces.groupBy("group").applyInArrow(
        _packed(capacity), f"doc_id {doc_id}, start long, doc_tokens long, ids binary, sequence_id long, offset long"
    )


def piece_digests(packed: DataFrame) -> DataFrame:
    """The packed pieces with the length and CRC-32 of their ids in place of the ids."""
    return packed.select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
