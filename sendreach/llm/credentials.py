"""Credentials in text, with the weak parts of a login linked by an interval join.

Some strings are secrets on their own: assignments such as ``token = "..."``,
cloud access ids and long hexadecimal runs.  Others (an account name, a server
address, a bare random key) are harmless alone and give access together.  These
weak parts are reported only where complementary parts stand within one scope,
a stretch of characters of one document.  A weak part that overlaps a secret,
such as an address with a token in it, still completes others, but is not
reported itself: its secret is.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendreach.llm.text import staged

#: Kinds that count alone, in the order in which ties are listed.
STRONG = ("assign", "access", "hex")
#: Kinds that count only together, and what each is to a login.
WEAK = ("key", "account", "endpoint")
ROLES = {"assign": "secret", "hex": "secret", "key": "secret", "access": "account", "account": "account", "endpoint": "endpoint"}

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Any of these must stand in a text, in lower case, for ASSIGN to match.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KEY = re.compile(r"(?<![A-Za-z0-9+/=])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}")
LOGIN = re.compile(
    r"(?:user(?:name)?|login|account|client_id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9._@-]{3,64}", re.I | re.A
)
EMAIL = re.compile(r"(?<![A-Za-z0-9._+-])[A-Za-z0-9._+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+")
ENDPOINT = re.compile(r"[a-z][a-z0-9+.-]{1,15}://[A-Za-z0-9._~:/?#@!$&'()*+,;=%-]+")

SPANS = "array<struct<kind:string,start:int,stop:int>>"


def strong_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that count alone, by start and kind."""
    found = []
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], STRONG.index(x[0])))


def weak_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of parts that count only together."""
    found = [("key", *m.span()) for m in KEY.finditer(text)]
    if ":" in text or "=" in text:
        found += [("account", *m.span()) for m in LOGIN.finditer(text)]
    if "@" in text:
        found += [("account", *m.span()) for m in EMAIL.finditer(text)]
    if "://" in text:
        found += [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    return found


def overlapped(spans: list[tuple[str, int, int]], others: list[tuple[str, int, int]]) -> list[bool]:
    """For each span, whether it has characters in common with any of ``others``, which are in order of their starts."""
    starts = [start for _, start, _ in others]
    furthest = list(accumulate((stop for _, _, stop in others), max, initial=0))
    return [furthest[bisect_left(starts, stop)] > start for _, start, stop in spans]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def listed(column: list[list[tuple[str, int, int]]]) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "stop"), x, strict=True)) for x in row] for row in column], span)

    for batch in batches:
        texts = [x or "" for x in batch.column("text").to_pylist()]
        strong = [strong_spans(x) for x in texts]
        weak, covered = [], []
        for text, secrets in zip(texts, strong, strict=True):
            found = weak_spans(text)
            hidden = overlapped(found, secrets)
            covered.append([x for x, h in zip(found, hidden, strict=True) if h])
            weak.append([x for x, h in zip(found, hidden, strict=True) if not h])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), listed(strong), listed(weak), listed(covered)], ["doc_id", "strong", "weak", "covered"]
        )


def linked_parts(rows: DataFrame, scope: int) -> DataFrame:
    """The weak spans with complementary parts in reach, gathered by ``row``.

    Complements may be strong, weak or covered: weak parts that overlap a
    strong one, which are not gathered themselves.

    A weak part is filed under all blocks of ``scope`` characters that it
    touches, and every part under those that its reach touches, so that parts
    within ``scope`` of each other meet in some block however long they are.
    Parts of one kind do not overlap, so a block holds a bounded number of them
    and the join grows with the length of the spans alone.
    """
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    rows = rows.where(F.size("weak") > 0)

    def parts(spans: Column) -> DataFrame:
        return rows.select("row", F.explode(spans).alias("part")).withColumn("role", role[F.col("part.kind")])

    touched = F.sequence(F.floor(F.col("part.start") / scope), F.floor(F.col("part.stop") / scope))
    weak = parts(F.col("weak")).withColumn("block", F.explode(touched))
    reach = F.sequence(
        F.floor((F.col("part.start") - scope) / scope), F.floor((F.col("part.stop") + scope) / scope)
    )
    near = parts(F.concat("strong", "weak", "covered")).select(
        "row", F.explode(reach).alias("block"), F.col("part.start").alias("near_start"),
        F.col("part.stop").alias("near_stop"), F.col("role").alias("near_role"),
    )
    met = weak.join(near, ["row", "block"]).where(
        (F.col("role") != F.col("near_role"))
        & (F.col("near_start") - F.col("part.stop") <= scope)
        & (F.col("part.start") - F.col("near_stop") <= scope)
    )
    # An account or an endpoint needs a secret; a bare key needs either of them.
    met = met.where((F.col("role") == "secret") | (F.col("near_role") == "secret"))
    return met.groupBy("row").agg(F.collect_set("part").alias("linked"))


def find_credentials(docs: DataFrame, scope: int = 200) -> DataFrame:
    """All credentials in every text of ``docs``.

    Returns a row for each input row: doc_id, ``strong`` (spans that count
    alone) and ``linked`` (weak parts outside these, within ``scope`` characters
    of their complement), both arrays of (kind, start, stop) in code points,
    stop exclusive.  Null and empty texts have no spans.  Repeated rows are judged
    each on its own.  Other columns are ignored.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, strong {SPANS}, weak {SPANS}, covered {SPANS}"
    found = docs.select("doc_id", "text").mapInArrow(_scan, schema)
    found = staged(found.withColumn("row", F.monotonically_increasing_id()), "credentials")
    return found.join(linked_parts(found, scope), "row", "left").select(
        "doc_id", "strong", F.coalesce("linked", F.array().cast(SPANS)).alias("linked")
    )


def credential_digest(found: DataFrame) -> DataFrame:
    """Counts, the digest of the strong spans and all spans of each document, as text."""
    order = F.create_map(*[x for i, kind in enumerate(STRONG + WEAK) for x in (F.lit(kind), F.lit(i))])

    def joined(spans: Column) -> Column:
        keyed = F.transform(
            spans, lambda x: F.struct(x["start"].alias("start"), order[x["kind"]].alias("kind"), x["stop"].alias("stop"), x["kind"].alias("name"))
        )
        return F.array_join(
            F.transform(F.array_sort(keyed), lambda x: F.concat_ws(":", x["name"], x["start"], x["stop"])), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in STRONG],
        F.sha2(joined(F.col("strong")).cast("binary"), 256).alias("base_sha256"),
        joined(F.concat("strong", "linked")).alias("spans"),
    )
