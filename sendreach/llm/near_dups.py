"""Near-duplicate documents by an exact Jaccard join of word shingles.

The join is a grouped prefix join.  Two sets can only be similar if the rarest
few of their shingles, their prefixes, have one in common.

1. Documents with equal sets count as one set.
2. Every shingle is counted over all sets.  Shingles that no other set holds
   are dropped; a set with too many of them has no partner and is done.
3. Sets of one size with one prefix form a group, and groups are paired by
   prefix shingles.
4. First each group meets only the most typical group of each shingle.  Once
   those links are merged into components, only pairs that lie in different
   components are still open, and all of them that can be similar are checked.
   A cluster of thousands of near copies thus costs pairs in proportion to its
   size, and no link between components is missed.

Counting moves packed arrays between tasks, not a row for each shingle.  Sets
are dealt into chunks, and a chunk sends each of its shingles once, without
saying which of its sets hold it, so what travels grows as the texts do.
Shingles and sets are compared by hashes of 46 bits and more, and 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendreach.llm.text import WordHashes, document_key, group_count, portions, staged, utf8, window_hashes

#: Text whose shingles one task counts at once, in bytes.
CHUNK_BYTES = 16 << 20
#: Bits of a shingle's hash that travel, besides those that the bucket tells.
CODE_BITS, CODE_BYTES = 40, 5
#: Bits of a shingle's hash below its rarity, which leads in the order of all shingles.
ORDER_BITS = 58
#: Shingles that a task gathers for a chunk before it sends them.
SENT_SHINGLES = 2_000_000


def shingles(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """The sorted hashes of the distinct runs of ``size`` words, A-Z in lower case.

    A shorter text is one shingle, one without words none.
    """
    words = hashes.of(text.lower().split())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def set_key(values: np.ndarray) -> int:
    """A signed 64-bit hash of a sorted set."""
    return xxhash.xxh3_64_intdigest(values.tobytes()) - 2**63


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The set of each row and its size; the text goes along once for each set of a task."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in portions(batches):
            counts, keys, texts = [], [], []
            for text in utf8(batch["text"]):
                values = shingles(text, size, hashes)
                counts.append(len(values))
                keys.append(set_key(values))
                texts.append(text if len(values) and keys[-1] not in seen else None)
                seen.add(keys[-1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(keys, pa.int64()), pa.array(texts, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "text"],
            )

    return sets


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """``values`` cut into consecutive lists of ``counts`` elements."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values))


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, length) of each run of equal neighbours."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return starts, np.diff(np.append(starts, len(keys)))


def _lengths(packed: list[bytes]) -> np.ndarray:
    """How many shingles each of some packed strings holds."""
    return np.fromiter((len(x) // CODE_BYTES for x in packed), np.int64, len(packed))


def _buckets(values: np.ndarray, buckets: int) -> np.ndarray:
    return (values & np.uint64(0xFFFFFF)) % np.uint64(buckets)


def _send(size: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shingles of each chunk, by bucket; those that several of its sets hold are sent twice."""

    def message(chunk: int, found: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        values = np.repeat(values, np.minimum(counts, 2))
        bucket = _buckets(values, buckets).astype(np.uint32)
        order = np.argsort(bucket, kind="stable")
        codes = (values[order] >> np.uint64(64 - CODE_BITS)).view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES]
        to, counts = _runs(bucket[order])
        return pa.RecordBatch.from_pydict(
            {
                "bucket": pa.array(bucket[order][to].astype(np.int32)),
                "chunk": pa.array(np.full(len(to), chunk, np.int32)),
                "codes": pa.array([codes[a : a + n].tobytes() for a, n in zip(to, counts, strict=True)], pa.binary()),
            }
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        found: dict[int, list[np.ndarray]] = {}
        held: dict[int, int] = {}
        for batch in portions(batches):
            for set_id, text, chunk in zip(batch["set_id"].to_pylist(), utf8(batch["text"]), batch["chunk"].to_pylist(), strict=True):
                if set_id in seen:  # several tasks may have found one set
                    continue
                seen.add(set_id)
                values = shingles(text, size, hashes)
                found.setdefault(chunk, []).append(values)
                held[chunk] = held.get(chunk, 0) + len(values)
                if held[chunk] >= SENT_SHINGLES:
                    yield message(chunk, found.pop(chunk))
                    del held[chunk]
        for chunk, values in found.items():
            yield message(chunk, values)

    return send


def _count(key: tuple, table: pa.Table) -> pa.Table:
    """The shingles of one bucket that several sets hold, with their rarity, to the chunks that sent them."""
    sent = table["codes"].to_pylist()
    raw = np.frombuffer(b"".join(sent), np.uint8).reshape(-1, CODE_BYTES)
    values = np.zeros((len(raw), 8), np.uint8)
    values[:, :CODE_BYTES] = raw
    values = values.view(np.uint64).ravel()
    chunk = np.repeat(table["chunk"].to_numpy(), _lengths(sent))
    order = np.argsort(values)
    values, chunk = values[order], chunk[order]
    _, held = _runs(values)
    shared = np.repeat(held > 1, held)
    rarity = np.repeat(np.floor(np.log2(held)).astype(np.uint8), held)[shared]
    values, chunk, raw = values[shared], chunk[shared], raw[order][shared]
    order = np.lexsort((values, chunk))
    values, chunk = values[order], chunk[order]
    once = np.append(True, (values[1:] != values[:-1]) | (chunk[1:] != chunk[:-1]))[: len(values)]
    chunk, rarity, raw = chunk[once], rarity[order][once], raw[order][once]
    to, counts = _runs(chunk)
    cut = lambda x: pa.array([x[a : a + n].tobytes() for a, n in zip(to, counts, strict=True)], pa.binary())
    return pa.table(
        {
            "chunk": pa.array(chunk[to].astype(np.int32)),
            "bucket": pa.array(np.full(len(to), key[0].as_py(), np.int32)),
            "codes": cut(raw),
            "rarity": cut(rarity),
        }
    )


def _told(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """What the buckets told a chunk: shared shingles (leading bits and bucket), ascending, and their rarity."""
    codes = table["codes"].to_pylist()
    raw = np.frombuffer(b"".join(codes), np.uint8).reshape(-1, CODE_BYTES)
    names = np.zeros((len(raw), 8), np.uint8)
    names[:, 8 - CODE_BYTES :] = raw
    bucket = np.repeat(table["bucket"].to_numpy().astype(np.uint64), _lengths(codes))
    names = names.view(np.uint64).ravel() | bucket
    order = np.argsort(names)
    return names[order], np.frombuffer(b"".join(table["rarity"].to_pylist()), np.uint8)[order]


def _gather(size: int, percent: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The sets of one chunk that share enough shingles to have a partner, with their prefixes."""

    def gather(texts: pa.Table, told: pa.Table) -> pa.Table:
        names, rarity = _told(told)
        hashes, found, sizes = WordHashes(), {}, {}
        for batch in portions(texts.to_batches()):
            for set_id, text in zip(batch["set_id"].to_pylist(), utf8(batch["text"]), strict=True):
                if set_id in found or not len(names):
                    continue
                values = shingles(text, size, hashes)
                own = (values >> np.uint64(64 - CODE_BITS) << np.uint64(64 - CODE_BITS)) | _buckets(values, buckets)
                at = np.minimum(np.searchsorted(names, own), len(names) - 1)
                held = names[at] == own
                # Rarity and hash name a shingle and give all shingles one order.
                order = (rarity[at[held]].astype(np.uint64) << np.uint64(ORDER_BITS)) | (values[held] >> np.uint64(64 - ORDER_BITS))
                found[set_id], sizes[set_id] = np.sort(order.view(np.int64)), len(values)
        found = {i: x for i, x in found.items() if 100 * len(x) >= percent * sizes[i]}
        sets = np.fromiter(found, np.int64, len(found))
        sizes = np.fromiter((sizes[i] for i in found), np.int64, len(found))
        values = np.concatenate([np.empty(0, np.int64), *found.values()])
        shared = np.fromiter(map(len, found.values()), np.int64, len(found))
        needed = -(-sizes * percent // 100)
        # Shingles of no other set come first in a prefix; the shared ones fill the rest of it.
        starts = np.append(0, np.cumsum(shared))[:-1]
        prefix = shared - needed + 1
        first = np.repeat(starts, prefix) + np.arange(prefix.sum()) - np.repeat(np.append(0, np.cumsum(prefix))[:-1], prefix)
        prefixes = lists(values[first], prefix)
        groups = [
            xxhash.xxh3_64_intdigest(values[a : a + p].tobytes(), int(n) & 0xFFFFFFFF) - 2**63
            for a, p, n in zip(starts, prefix, sizes, strict=True)
        ]
        return pa.table(
            {
                "set_id": pa.array(sets),
                "size": pa.array(sizes),
                "shared": pa.array(shared.astype(np.int64)),
                "group": pa.array(groups, pa.int64()),
                "prefix": prefixes,
                "shingles": lists(values, shared),
            }
        )

    return gather


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b); a component is named by its smallest node.

    Alternates between linking each node's larger and its smaller neighbours to
    the smallest of them.  Paths shrink to stars in a number of rounds that
    grows with the logarithm of the graph.
    """

    def to_least(links: DataFrame, larger: bool) -> DataFrame:
        both = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        met = both.join(least, "a")
        moved = met.where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            moved = moved.union(least.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").distinct()

    links, before = staged(edges.select("a", "b").where("a <> b").distinct(), "links"), None
    while True:
        links = staged(to_least(to_least(links, True), False), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    named = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return named.union(links.select("b", "b").distinct())


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets whose Jaccard similarity reaches ``percent``."""
    side = lambda name: sets.select(
        F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("shingles").alias(f"shingles_{name}")
    )
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    met = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "size_a", "size_b", common.alias("common"))
    return met.where(100 * F.col("common") >= percent * (F.col("size_a") + F.col("size_b") - F.col("common"))).select("a", "b")


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the sets that similarities join, from the sets that may have partners."""

    def feasible(x: str, y: str, shared: str = "shared") -> Column:
        """Whether two sets can have enough common shingles.

        Shingles have one order everywhere.  So if a shingle is the first that
        two sets have in common, all others stand after it in both, and
        ``room``, the number from there on, bounds what they share.
        """
        least = F.least(f"{x}.{shared}", f"{y}.{shared}")
        return (100 + percent) * least >= percent * (F.col(f"{x}.size") + F.col(f"{y}.size"))

    members = sets.select("set_id", "size", "shared", "group")
    groups = sets.groupBy("group").agg(
        F.first("size").alias("size"), F.max("shared").alias("shared"), F.max_by("set_id", F.struct("shared", "set_id")).alias("typical"),
        F.first("prefix").alias("prefix"),
    )
    groups = staged(groups, "groups")
    tokens = groups.select("group", "size", "shared", "typical", F.posexplode("prefix").alias("place", "token"))
    tokens = tokens.withColumn("room", F.col("shared") - F.col("place")).drop("place")

    # Each group's members meet the most typical set of each of its shingles, and of the group.
    typical = F.struct((F.col("shared") / F.col("size")).alias("share"), F.col("size"), F.col("shared"), F.col("typical").alias("set_id"))
    hubs = tokens.groupBy("token").agg(F.max(typical).alias("hub"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    enough = (100 + percent) * F.col("room") >= percent * (F.col("size") + F.col("hub.size"))
    hubs = tokens.join(hubs, "token").where(enough).select("group", "hub").union(groups.select("group", typical.alias("hub"))).distinct()
    stars = members.alias("x").join(hubs.select("group", "hub.*").alias("y"), "group").where(feasible("x", "y") & (F.col("x.set_id") != F.col("y.set_id")))
    stars = stars.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
    stars = staged(_similar(stars, sets, percent), "stars")
    merged = components(stars)

    # What is still open lies between components.
    members = members.join(merged.withColumnRenamed("node", "set_id"), "set_id", "left")
    members = staged(members.withColumn("component", F.coalesce("component", "set_id")), "members")
    state = members.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    tokens = staged(tokens.drop("typical").join(state, "group"), "tokens")
    usual = tokens.groupBy("token", "low").agg(F.count(F.lit(1)).alias("groups"), F.min("size").alias("least"), F.min("low").alias("first"), F.max("high").alias("last"))
    usual = usual.groupBy("token").agg(
        F.max_by("low", F.struct("groups", "low")).alias("usual"), F.min("least").alias("least"),
        (F.min("first") != F.max("last")).alias("open"),
    )
    odd = tokens.join(usual.where("open"), "token").where("low <> usual or high <> usual")
    odd = odd.where((100 + percent) * F.col("room") >= percent * (F.col("size") + F.col("least")))
    across = odd.alias("x").join(tokens.alias("y"), "token").where(
        feasible("x", "y", "room") & ((F.col("x.low") != F.col("y.high")) | (F.col("x.high") != F.col("y.low")))
    )
    across = across.select(F.least("x.group", "y.group").alias("g"), F.greatest("x.group", "y.group").alias("h")).distinct()
    open_pairs = (
        across.join(members.withColumnRenamed("group", "g").alias("x"), "g")
        .join(members.withColumnRenamed("group", "h").alias("y"), "h")
        .where(feasible("x", "y") & (F.col("x.component") != F.col("y.component")))
        .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
        .distinct()
    )
    found = staged(_similar(open_pairs, sets, percent), "across")
    return components(stars.union(found)) if found.take(1) else merged


def near_duplicates(docs: DataFrame, size: int = 3, percent: int = 90, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The component of similar documents that each row of ``docs`` belongs to.

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``percent`` in a hundred.  Returns doc_id,
    n_shingles and component_id, the smallest doc_id that links lead to.  A text
    with fewer words is one shingle; null texts and those without words have no
    links.  Rows that repeat a doc_id get each a row.  An empty table gives an
    empty result.  Other columns are ignored.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(_sets(size), f"doc_id {doc_id}, n_shingles long, set_id long, text binary")
    rows = staged(rows, "sets")
    chunks = group_count(docs, chunk_bytes)
    texts = rows.where("text is not null").select("set_id", "text", F.pmod("set_id", F.lit(chunks)).cast("int").alias("chunk")).repartition("chunk")
    told = (
        texts.mapInArrow(_send(size, chunks), "bucket int, chunk int, codes binary")
        .groupBy("bucket")
        .applyInArrow(_count, "chunk int, bucket int, codes binary, rarity binary")
    )
    sets = (
        texts.groupBy("chunk")
        .cogroup(told.groupBy("chunk"))
        .applyInArrow(_gather(size, percent, chunks), "set_id long, size long, shared long, group long, prefix array<long>, shingles array<long>")
    )
    merged = linked_sets(staged(sets, "candidates"), percent)
    first = rows.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    first = first.join(merged.withColumnRenamed("node", "set_id"), "set_id", "left")
    first = staged(first.withColumn("component", F.coalesce("component", "set_id")), "firsts")
    least = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(least, "component").select("set_id", "component_id")
    alone = F.col("n_shingles") == 0
    return rows.drop("text").join(named, "set_id").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document left of each component, that of the smallest doc_id.

    Rows without a doc_id stay only where no similar document has one; equal
    texts among them count as one document.
    """
    found = near_duplicates(docs.select(document_key().alias("doc_id"), "text"), size, percent)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return docs.join(kept, document_key() == F.col("key"), "left_semi").select(docs.columns)
