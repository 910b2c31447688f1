"""Words, word hashes and staging shared by the corpus operators.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendreach.sources.storage import checkpoint_table, fresh_folder

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Word hashes kept by one task before it starts anew.
CACHED_WORDS = 1_000_000
#: Text whose words are hashed at once, in bytes.
HASHED_BYTES = 1 << 17


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage."""
    return checkpoint_table(df, fresh_folder(df.sparkSession, f"corpus/{name}"))


def document_key() -> Column:
    """What names the document of a row: its doc_id or, where that is null, its text.

    Keys with a doc_id come first in order, and hash as the doc_id alone does.
    """
    return F.struct(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_hash"), "doc_id")


def group_count(docs: DataFrame, group_bytes: int) -> int:
    """How many even groups hold at most about ``group_bytes`` of text each."""
    total = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    return max(1, math.ceil(total / group_bytes))


def spread(groups: int, *keys: Column | str, seed: int = 0) -> Column:
    """A group number from 0 to ``groups`` - 1, by the hash of ``keys``."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(groups)).cast("int")


def portions(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Arrow batches in portions of at most ``rows``, which bounds what one holds in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """An Arrow text column as UTF-8 byte strings, nulls as empty ones."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


class WordHashes(dict):
    """64-bit hashes of words (byte strings), remembered within bounds."""

    def __init__(self, seed: int = 0):
        super().__init__()
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word, self.seed)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        """The hashes of ``words`` as an array of unsigned 64-bit integers."""
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit integers, each scrambled one to one."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: Whether each byte belongs to a word, and the number that stands for it in a hash.
IN_WORD = np.array([byte != 32 and not 9 <= byte <= 13 for byte in range(256)])
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


@functools.lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    return tuple(
        np.cumprod(np.append(np.uint64(1), np.full(count - 1, x, np.uint64)))
        for x in (base, pow(base, -1, 1 << 64))
    )


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``text`` begins, and its 64-bit hash.

    A hash is a polynomial of the word's bytes, so running sums over the text
    give all of them at once, without making an object of each word.
    """
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, begin + HASHED_BYTES, "right")))
        part = data[begin : ends[stop - 1]]
        powers, inverses = _powers(max(HASHED_BYTES, len(part)))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_CODES[part] * powers[: len(part)], out=sums[1:])
        first = starts[at:stop] - begin
        hashes[at:stop] = (sums[ends[at:stop] - begin] - sums[first]) * inverses[first]
        at = stop
    return starts, mixed(hashes)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive word hashes, order included."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[i : i + count]
    return mixed(total)
