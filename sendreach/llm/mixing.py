"""Mixing sources to target weights when documents may belong to several sources.

Documents are summed by membership pattern (the set of sources they belong
to).  A minimum-cost flow then routes each pattern's words to the quotas of its
sources; taking a pattern again costs more each time, so text is repeated only
where no fresh text is left.  The flow needs one row for each pattern, however
many documents there are.  Documents are then picked in a seeded order until
each pattern's share is reached.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendreach.llm.text import WORD, document_key, staged

#: Sources are weighed by these in turn, in the order of their names, null last.
WEIGHTS = (5.0, 2.0, 1.0)
#: How often the mix may take one document.
MOST_COPIES = 3
#: Slices of the seeded order over which running sums are spread.
SLICES = 4096


def by_name(sources: list[str | None]) -> list[str | None]:
    """Sources by code point, null last."""
    return sorted(sources, key=lambda s: (s is None, s or ""))


def quotas(sizes: dict[str | None, int], weights: tuple[float, ...], most_copies: int) -> dict[str | None, float]:
    """The words wanted from each source.

    All words are shared out by weight.  A source's quota ends at
    ``most_copies`` times its size; what is over goes to the others by weight.
    """
    weight = {s: weights[i % len(weights)] for i, s in enumerate(by_name(list(sizes)))}
    left, open_sources, quota = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        each = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if each * weight[s] > most_copies * sizes[s]}
        if not full:
            return quota | {s: each * weight[s] for s in open_sources}
        for s in full:
            quota[s] = float(most_copies * sizes[s])
        left -= sum(quota[s] for s in full)
        open_sources -= full
    return quota


def route(patterns: dict[tuple, int], quota: dict[str | None, float], most_copies: int) -> dict[tuple, int]:
    """Words to take of each pattern, with as little repetition as the quotas allow.

    A first copy of a text costs nothing and each further one more than the
    last.  Such convex costs make the cheapest flow the one that is augmented
    to its maximum with one copy of everything, then with two, and so on.
    """
    room = {s: round(q) for s, q in quota.items()}
    flow: dict[tuple, dict] = {p: dict.fromkeys(p, 0) for p in patterns}
    members = {s: [p for p in patterns if s in p] for s in quota}
    for copies in range(1, most_copies + 1):
        for pattern, size in patterns.items():
            while (free := copies * size - sum(flow[pattern].values())) > 0:
                # The shortest way to a source with room; flow of other patterns may move aside.
                came, queue, end = {("p", pattern): None}, deque([("p", pattern)]), None
                while queue and end is None:
                    kind, at = node = queue.popleft()
                    if kind == "p":
                        ahead = [("s", s) for s in at]
                    elif room[at] > 0:
                        end = node
                        break
                    else:
                        ahead = [("p", p) for p in members[at] if flow[p][at] > 0]
                    for x in ahead:
                        if x not in came:
                            came[x] = node
                            queue.append(x)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                steps = list(zip(path, path[1:], strict=False))
                moved = min(free, room[end[1]], *[flow[b[1]][a[1]] for a, b in steps if a[0] == "s"])
                for a, b in steps:
                    if a[0] == "p":
                        flow[a[1]][b[1]] += moved
                    else:
                        flow[b[1]][a[1]] -= moved
                room[end[1]] -= moved
    return {p: sum(f.values()) for p, f in flow.items()}


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    ``docs`` has doc_id, text and ``sources``, an array of the sources that a
    document belongs to (null is a source of its own; an empty array is never
    taken).  Returns doc_id, sources, size (words; null text: 0), copies (0 to
    ``most_copies``) and ``plan``, an array of (source, source_size, target)
    for the document's sources.  Whole documents are taken, so each pattern
    comes within half a document of its share.  Documents without words are
    never taken.  Repeated rows count each for itself.  The same input and seed
    give the same mix; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), "doc_id")
    rows = docs.select(
        "doc_id",
        F.array_sort(F.array_distinct("sources")).alias("sources"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("order"),
    )
    rows = staged(rows.withColumn("slice", F.pmod(F.shiftright("order", 40), F.lit(SLICES))), "mixing")
    slices = rows.groupBy("sources", "slice").agg(F.sum("size").alias("words"))
    patterns = {tuple(r["sources"]): r["words"] for r in slices.groupBy("sources").agg(F.sum("words").alias("words")).collect()}
    sizes: dict[str | None, int] = {}
    for pattern, words in patterns.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + words
    quota = quotas(sizes, weights, most_copies)
    taken = route(patterns, quota, most_copies)
    plan = spark.createDataFrame(
        [
            (list(p), taken[p] // max(w, 1), taken[p] % max(w, 1), [(s, sizes[s], quota[s]) for s in by_name(list(p))])
            for p, w in patterns.items()
        ],
        "sources array<string>, whole int, part long, plan array<struct<source:string,source_size:long,target:double>>",
    )
    before = Window.partitionBy("sources").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
    # Documents meet the plan through their slices, so that no source has to meet in one task.
    slices = slices.join(plan, "sources")
    within = Window.partitionBy("sources", "slice").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    return (
        rows.join(slices, ["sources", "slice"])
        .select(
            "doc_id",
            "sources",
            "size",
            F.when(F.col("size") == 0, 0).otherwise(F.col("whole") + (middle < F.col("part")).cast("int")).alias("copies"),
            "plan",
        )
    )


def take_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """The rows of ``docs`` as the mix by their ``source`` takes them, repeats as repeated rows.

    Rows that repeat a doc_id are taken alike, as are equal texts without one.
    """
    rows = docs.select(document_key().alias("doc_id"), "text", F.array("source").alias("sources"))
    copies = mix(rows, weights, most_copies).where("copies > 0").select("doc_id", "copies")
    whole = docs.select(document_key().alias("doc_id"), F.struct(*docs.columns).alias("doc"))
    return (
        whole.join(copies.groupBy("doc_id").agg(F.max("copies").alias("copies")), "doc_id")
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc.*")
    )
