"""A Merkle manifest of a table: one hash for all of it, and a short proof for each row.

Each language has a tree over its rows in the order of their ids, and one more
tree joins the roots of the languages.  Whoever holds the root can check a
single row by its proof, without reading any other row.

Rows are numbered within their language and cut into blocks that hold whole
subtrees, so a language of any size is spread over many tasks.  Within a block,
windows with fixed offsets find the siblings on each level.  The roots of the
blocks are the leaves of the next round, which has a small fraction of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendreach.llm.text import staged
from sendreach.operators.lookup import bounded_broadcast

#: Columns that a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a node.
ARITY = 2
#: Levels that one block of rows covers.
BLOCK_LEVELS = 8
#: Bits of a row number that count within its partition.
ROW_BITS = 33


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over ``fields``, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def proof_text(path: Column) -> Column:
    """All siblings of a path from the leaf up, each level from left to right."""
    return F.concat_ws("", F.transform(path, lambda step: F.concat(step["left"], step["right"])))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]).cast("binary"), 256))


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` by ``order``, from 0, and the tree's ``size``."""
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = staged(ranged.withColumn("row", F.monotonically_increasing_id()), "merkle-order")
    ranged = ranged.withColumn("part", F.shiftright("row", ROW_BITS))
    runs = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "tree", "part", "first",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
        F.sum("rows").over(tree).alias("size"),
    )
    runs = bounded_broadcast(staged(runs, "merkle-runs"))
    return (
        ranged.join(runs, ["tree", "part"])
        .withColumn("place", F.col("before") + F.col("row") - F.col("first"))
        .drop("row", "part", "first", "before")
    )


def climb(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """``nodes`` with their siblings on each level and, on the first row of each block, its root as ``node``.

    A node above the leaves lives on the row of its first leaf, so its siblings
    are always the same number of rows away.
    """
    within = Window.partitionBy("tree", "block").orderBy("place")
    nodes = nodes.withColumn("block", F.expr(f"place div {arity**levels}")).withColumn("node", F.col("digest"))
    for level in range(levels):
        width = arity**level
        slot = F.expr(f"place div {width} % {arity}")
        lags = [F.when(slot >= i, F.lag("node", i * width).over(within)) for i in range(arity - 1, 0, -1)]
        leads = [F.when(slot + i < arity, F.lead("node", i * width).over(within)) for i in range(1, arity)]
        nodes = nodes.withColumns({"left": F.concat_ws("", *lags), "right": F.concat_ws("", *leads)})
        unfinished = F.col("size") > width
        parent = F.sha2(F.concat("node", "right").cast("binary"), 256)
        nodes = nodes.withColumns({
            f"siblings_{level}": F.when(unfinished, F.array(F.struct("left", "right"))).otherwise(F.array()),
            "node": F.when(~unfinished, F.col("node")).when(slot == 0, parent),
        })
    return nodes.drop("left", "right")


def descend(climbed: DataFrame, arity: int, levels: int) -> DataFrame:
    """The result of :func:`climb` with each row's ``path`` to the root of its block."""
    within = Window.partitionBy("tree", "block").orderBy("place")
    rows = climbed.withColumn("path", F.slice(F.col("siblings_0"), 1, 0))
    for level in reversed(range(levels)):
        width = arity**level
        slot = F.expr(f"place div {width} % {arity}")
        above = F.col("path")
        for i in range(1, arity):
            above = F.when(slot == i, F.lag("path", i * width).over(within)).otherwise(above)
        rows = rows.withColumn("above", above).withColumn("path", F.concat(f"siblings_{level}", "above"))
    return rows.drop("above", *[f"siblings_{level}" for level in range(levels)])


def rounds(leaves: DataFrame, arity: int, levels: int) -> list[DataFrame]:
    """``leaves`` and the block roots above them, round by round, until each tree has one node left."""
    found = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        tops = climb(found[-1], arity, levels).where(f"place % {arity**levels} = 0")
        size = F.expr(f"(size + {arity**levels - 1}) div {arity**levels}")
        tops = tops.select("tree", F.col("block").alias("place"), size.alias("size"), F.col("node").alias("digest"))
        found.append(staged(tops, "merkle-roots"))
        most = -(-most // arity**levels)
    return found


def with_paths(found: list[DataFrame], tops: DataFrame, arity: int, levels: int) -> DataFrame:
    """The first of ``found`` with paths that lead on as those of ``tops`` do.

    ``tops`` has one row for each tree: tree, path, and columns that all rows of the tree get.
    """
    given = [c for c in tops.columns if c not in ("tree", "path")]
    upper = tops.select("tree", F.lit(0).cast("long").alias("block"), F.col("path").alias("onward"), *given)
    for nodes in reversed(found[:-1]):
        rows = descend(climb(nodes, arity, levels), arity, levels).drop("node")
        rows = rows.join(upper, ["tree", "block"]).withColumn("path", F.concat("path", "onward")).drop("block", "onward")
        upper = rows.select("tree", F.col("place").alias("block"), F.col("path").alias("onward"), *given)
    return rows if len(found) > 1 else found[0].join(tops, "tree")


def manifest(docs: DataFrame, carry: tuple[str, ...] = (), arity: int = ARITY, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The leaf, path, language root and table root of every row of ``docs``.

    Returns doc_id, the columns named in ``carry``, leaf, path (an array of the
    digests to the left and right on each level), subroot and root.  A row's
    leaf covers :data:`FIELDS`; nulls differ from empty texts.  Rows without a
    language have a tree of their own, which comes first.  Rows without a
    doc_id come first in their tree, and rows that share one are ordered by
    their leaves, so the root depends on the rows alone.  Rows that repeat
    count each for itself.  An empty table gives an empty result.
    """
    leaves = docs.select(
        F.struct("lang").alias("tree"),  # inside a struct, null equals null
        "doc_id", *carry, leaf_digest(*[F.col(c) for c in FIELDS]).alias("digest"),
        F.monotonically_increasing_id().alias("entry"),
    )
    leaves = placed(staged(leaves, "merkle-leaves"), ["doc_id", "digest", "entry"]).drop("entry")
    leaf_rounds = rounds(leaves, arity, levels)

    subroots = leaf_rounds[-1].select(F.struct(F.lit(0)).alias("tree"), F.col("tree").alias("language"), "digest")
    root_rounds = rounds(placed(subroots, ["language"]), arity, levels)
    steps = "array<struct<left:string,right:string>>"
    root = root_rounds[-1].select("tree", F.array().cast(steps).alias("path"), F.col("digest").alias("root"))
    subroots = with_paths(root_rounds, root, arity, levels)
    subroots = staged(subroots.select(F.col("language").alias("tree"), "path", F.col("digest").alias("subroot"), "root"), "merkle-subroots")

    rows = with_paths(leaf_rounds, subroots, arity, levels)
    return rows.select("doc_id", *carry, F.col("digest").alias("leaf"), "path", "subroot", "root")


def check_altered(docs: DataFrame) -> DataFrame:
    """The manifest of ``docs``, and what it says of a copy in which some rows' n_chars grew by one.

    The altered rows are those whose doc_id has a CRC-32 that 7 divides.
    Returns doc_id, leaf, subroot, root, proof_sha256 (over the siblings from
    the leaf to the root), folded_root (from the copy's leaf) and verified.
    """
    fields = {c: F.col(c) for c in FIELDS} | {"n_chars": F.col("n_chars") + 1}
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    copies = docs.withColumn("copy_leaf", F.when(altered, leaf_digest(*fields.values())))
    rows = manifest(copies, carry=("copy_leaf",))
    return rows.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(proof_text(F.col("path")).cast("binary"), 256).alias("proof_sha256"),
        folded(F.coalesce("copy_leaf", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
