"""A text quality classifier over word vectors that are counted from the corpus.

Each word has a fixed random pattern of a few signed entries.  A word's vector
is the sum of the patterns of its neighbours in all documents, so words used
alike have vectors alike.  One pass gathers the vectors; they have a fixed size
however large the corpus is, since words share :data:`BUCKETS` rows by hash.  A
document is the mean and the spread of its words' vectors.  A small network
learns from labelled documents, and its probabilities are calibrated on some of
them that it did not learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendreach.llm.text import WordHashes, mixed, portions, utf8

#: Runs of letters and digits, and runs of other marks.
PIECE = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^\sA-Za-z0-9\x80-\xff]+")
#: Rows that words share by hash; the last one stands for a word that repeats the one before.
BUCKETS = 1 << 15
DIMENSIONS = 64
#: Signed entries in each word's random pattern.
ENTRIES = 4
#: Neighbours on either side that count as context.
REACH = 2
#: Most labelled documents that one model learns from.
MOST_LABELS = 20_000
HIDDEN = 32
EPOCHS = 60
#: A document is good from this probability on.
THRESHOLD = 0.3


def patterns(seed: int = 1) -> np.ndarray:
    """The pattern of each bucket, and an empty one for no word."""
    drawn = mixed(np.arange(BUCKETS * ENTRIES, dtype=np.uint64) + np.uint64(seed << 32))
    rows, places = np.repeat(np.arange(BUCKETS), ENTRIES), (drawn % np.uint64(DIMENSIONS)).astype(np.int64)
    found = np.zeros((BUCKETS + 1, DIMENSIONS), np.int8)
    np.add.at(found, (rows, places), (drawn >> np.uint64(40) & np.uint64(1)).astype(np.int8) * 2 - 1)
    return found


def word_buckets(text: bytes, hashes: WordHashes) -> np.ndarray:
    """The bucket of each word of ``text``."""
    found = (hashes.of(PIECE.findall(text)) % np.uint64(BUCKETS - 1)).astype(np.int64)
    found[1:][found[1:] == found[:-1]] = BUCKETS - 1
    return found


def context_sums(docs: DataFrame) -> DataFrame:
    """For each bucket of words in ``docs``: its words, and the sum of their neighbours' patterns."""
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, hashes, gap = patterns(), WordHashes(), np.full(REACH, BUCKETS)
        sums, seen = np.zeros((BUCKETS + 1, DIMENSIONS), np.int64), np.zeros(BUCKETS + 1, np.int64)
        for batch in portions(batches, 200):
            # Gaps keep the words of one document from being neighbours of the next one's.
            words = np.concatenate([x for text in utf8(batch["text"]) for x in (word_buckets(text, hashes), gap)])
            near, context = own[words], np.zeros((len(words), DIMENSIONS), np.int8)
            for distance in range(1, REACH + 1):
                context[:-distance] += near[distance:]
                context[distance:] += near[:-distance]
            order = np.argsort(words.astype(np.uint16), kind="stable")
            counts = np.bincount(words, minlength=BUCKETS + 1)
            found = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[found]
            sums[found] += np.add.reduceat(context[order], starts, axis=0, dtype=np.int64)
            seen += counts
        held = np.flatnonzero(seen[:BUCKETS])
        columns = [pa.array(held), pa.array(seen[held]), *[pa.array(x) for x in sums[held].T]]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "seen", *names])

    parts = docs.select("text").mapInArrow(gather, ", ".join(f"{c} long" for c in ["bucket", "seen", *names]))
    return parts.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ["seen", *names]])


def word_vectors(sums: pa.Table) -> np.ndarray:
    """One vector of length 1 for each bucket: its mean context without what all words have in common."""
    columns = [sums[c].to_numpy() for c in sums.column_names]
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    if len(sums):
        seen, total = columns[1], np.stack(columns[2:], 1).astype(np.float64)
        own = total / seen[:, None] - total.sum(0) / seen.sum()
        vectors[columns[0]] = own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)
    return vectors


def pooled(text: bytes, vectors: np.ndarray, hashes: WordHashes) -> np.ndarray:
    """The mean and the spread of the vectors of a text's words; zeros without words."""
    words, counts = np.unique(word_buckets(text, hashes), return_counts=True)
    if not len(words):
        return np.zeros(2 * DIMENSIONS, np.float32)
    share, own = (counts / counts.sum()).astype(np.float32), vectors[words]
    mean = share @ own
    return np.concatenate([mean, np.sqrt(np.maximum(share @ own**2 - mean**2, 0))])


@dataclass
class Network:
    """Two layers over scaled inputs; a temperature tempers its confidence."""

    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        hidden, bias, out, shift = self.layers
        return np.tanh((inputs - self.center) / self.scale @ hidden + bias) @ out + shift

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return probability(self.logits(inputs) / self.temperature)


def probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit(inputs: np.ndarray, good: np.ndarray, seed: int = 3) -> Network:
    """A network that tells rows with ``good`` 1 from those with 0.

    Every fifth row is kept back to find the temperature at which the
    probabilities of such rows are most likely.  Without rows, all scores are 0.5.
    """
    rnd = np.random.default_rng(seed)
    layers = [rnd.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    kept_back = np.arange(len(good)) % 5 == 4
    own, want = inputs[~kept_back].astype(np.float64), good[~kept_back].astype(np.float64)
    if not len(own):
        return Network(np.zeros(inputs.shape[1]), np.ones(inputs.shape[1]), layers)
    network = Network(own.mean(0), own.std(0) + 1e-3, layers)
    scaled = (own - network.center) / network.scale
    means, squares, step = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rnd.permutation(len(want)), -(-len(want) // 128)):
            hidden = np.tanh(scaled[rows] @ layers[0] + layers[1])
            error = (probability(hidden @ layers[2] + layers[3]) - want[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            slopes = [scaled[rows].T @ back + 1e-3 * layers[0], back.sum(0), hidden.T @ error + 1e-3 * layers[2], error.sum(keepdims=True)]
            step += 1
            for x, slope, mean, square in zip(layers, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                x -= 0.003 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    if kept_back.any():
        logits, want = network.logits(inputs[kept_back]), good[kept_back]

        def surprise(temperature: float) -> float:
            return -np.log(probability(np.where(want == 1, logits, -logits) / temperature)).mean()

        network.temperature = min(np.geomspace(0.25, 8, 60).tolist(), key=surprise)
    return network


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network


def train(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> QualityModel:
    """A model with word vectors from all of ``docs`` that learns from ``labels`` (doc_id, quality).

    If there are more than ``most_labels`` labelled documents, it learns from
    that many, drawn by a hash of their ids.  Labels that are null are ignored.
    """
    vectors = word_vectors(context_sums(docs).orderBy("bucket").toArrow())
    drawn = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_labels)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in portions(batches):
            inputs = [pooled(text, vectors, hashes) for text in utf8(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "quality": batch["quality"].cast(pa.int32()), "inputs": pa.array(inputs, pa.list_(pa.float32()))})

    found = rows.mapInArrow(pool, "doc_id long, quality int, inputs array<float>").orderBy(F.xxhash64("doc_id"), "doc_id", "inputs").toArrow()
    inputs = found["inputs"].combine_chunks().flatten().to_numpy().reshape(-1, 2 * DIMENSIONS)
    return QualityModel(vectors, fit(inputs, found["quality"].to_numpy()))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score, the probability that a text is good, for every row of ``docs``.

    Null and empty texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, own = WordHashes(), shared.value
        for batch in portions(batches):
            inputs = np.array([pooled(text, own.vectors, hashes) for text in utf8(batch["text"])])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": own.network.scores(inputs)})

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is left for testing: a fifth by the CRC-32 of its id, and those without one."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 for good) of every row of ``docs``.

    The model learns only from labels of documents that are not held out.
    """
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
