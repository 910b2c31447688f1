"""Language of web pages, from the text and from what surrounds it.

A naive Bayes model over byte trigrams gives the likelihood of a page's text.
It is fused with the language that the markup declares, weighed by how often
such declarations agree with the text over all pages, and with a prior for the
host.  Host priors lean on those of the domain, the address suffix and all
pages in turn, the more so the fewer pages a host has.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendreach.llm.text import staged, utf8

#: Trigrams are counted by hash in so many bins; a model has this many weights for each language.
BINS = 1 << 15
#: Overlapping trigrams repeat each other's evidence; each counts for this much.
EVIDENCE = 0.3
#: Pages that the next wider prior counts for.
SMOOTHING = 5.0

MARKUP = re.compile(rb"<(script|style)\b.*?</\1\s*>|<[^>]*>|&[a-z]+;", re.S | re.I)
DECLARED = r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]{2,3})"""
HOST = r"(?s)^.*?://([^/?#]*)"


class Model(NamedTuple):
    languages: list[str]
    #: Log-probability of each bin, by language.
    weights: np.ndarray


def trigram_bins(text: bytes) -> np.ndarray:
    """The bin of each byte trigram of ``text``, in lower case."""
    raw = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.empty(0, np.uint32)
    return ((raw[:-2] * 0x9E3779B1 + raw[1:-1] * 0x85EBCA6B + raw[2:] * 0xC2B2AE35) & 0xFFFFFFFF) >> 17


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), utf8(batch["text"]), strict=True):
            held = counts.setdefault(language, np.zeros(BINS, np.int64))
            held += np.bincount(trigram_bins(text), minlength=BINS)
    for language, held in counts.items():
        bins = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(bins), pa.string()), pa.array(bins, pa.int32()), pa.array(held[bins])], ["lang", "bin", "count"]
        )


def train(docs: DataFrame) -> Model:
    """A model of the languages of ``docs`` (text, lang), counted over all its rows.

    Rows without a language are left out; at least one must have one.  At most
    ``BINS`` counts for each language reach the driver, however many documents
    there are.
    """
    tally = docs.where("lang is not null").select("lang", "text").mapInArrow(_tally, "lang string, bin int, count long")
    table = tally.groupBy("lang", "bin").agg(F.sum("count").alias("count")).toArrow().to_pydict()
    languages = sorted(set(table["lang"]))
    counts = np.full((len(languages), BINS), 0.5)
    counts[[languages.index(x) for x in table["lang"]], table["bin"]] += table["count"]
    return Model(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _score(weights: np.ndarray, markup: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Append the log-likelihood of each row's text in every language."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_bin = np.ascontiguousarray(weights.T)
        for batch in batches:
            texts = utf8(batch["text"])
            if markup:
                texts = [MARKUP.sub(b" ", x) for x in texts]
            likely = [(by_bin[trigram_bins(x)].sum(axis=0, dtype=np.float64) * EVIDENCE).tolist() for x in texts]
            yield batch.drop_columns("text").append_column("likely", pa.array(likely, pa.list_(pa.float64())))

    return score


def score_texts(rows: DataFrame, model: Model, markup: bool = False) -> DataFrame:
    """``rows`` with ``likely``, the log-likelihood of ``text`` by language, in place of ``text``."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(_score(model.weights, markup), f"{schema}, likely array<double>")


def _guess(likely: Column) -> Column:
    """The most likely language of a text; null for a text that tells nothing."""
    return F.when(F.array_max(likely) > F.array_min(likely), _best(likely))


def _best(values: Column) -> Column:
    """The position of the largest value, the first of equals."""
    return F.array_position(values, F.array_max(values)).cast("int") - 1


def host_priors(pages: DataFrame, count: int) -> DataFrame:
    """(host, tally, wider, pages): languages among each host's pages, and the prior of what lies above it."""
    tally = F.array(*[F.count_if(F.col("guess") == i).cast("double") for i in range(count)])
    total = pages.agg(tally.alias("tally"), F.count("guess").alias("pages")).first()
    prior = F.array(*[F.lit(((x or 0.0) + 1) / (total["pages"] + count)) for x in total["tally"]])

    def counted(*keys: str) -> DataFrame:
        return pages.groupBy(*keys).agg(tally.alias("tally"), F.count("guess").alias("pages"))

    smooth = F.zip_with("tally", "wider", lambda n, p: (n + SMOOTHING * p) / (F.col("pages") + SMOOTHING)).alias("wider")
    suffixes = counted("suffix").withColumn("wider", prior).select("suffix", smooth)
    domains = counted("suffix", "domain").join(suffixes, "suffix").select("domain", smooth)
    return counted("domain", "host").join(domains, "domain").select("host", "tally", "wider", "pages")


def identify_languages(pages: DataFrame, model: Model) -> DataFrame:
    """The language of every row of ``pages`` (page_id, url, html), with its probability.

    Returns page_id, language, probability, text_language (by the text alone)
    and declared (by the markup; null if absent or unknown to the model).  A
    page's own guess does not count in its host's prior.  Null and empty pages
    have no guess, count for nothing and are judged by their host.  Repeated rows are judged alike.  An empty table
    gives an empty result.  Other columns are ignored.
    """
    count = len(model.languages)
    names = F.array(*[F.lit(x) for x in model.languages])
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), HOST, 1)
    rows = pages.select("page_id", host.alias("host"), F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), DECLARED, 1)).alias("declared"), F.col("html").alias("text"))
    labels = F.split("host", r"\.")
    rows = score_texts(rows, model, markup=True).select(
        "page_id",
        "host",
        F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - 1), F.lit(2)), ".").alias("domain"),
        F.element_at(labels, -1).alias("suffix"),
        (F.array_position(names, F.col("declared")).cast("int") - 1).alias("declared"),
        "likely",
        _guess(F.col("likely")).alias("guess"),
    )
    rows = staged(rows, "scored")
    # How often pages of a language declare each language, or none (-1).
    said = {(r["guess"], r["declared"]): r["count"] for r in rows.groupBy("guess", "declared").count().collect()}
    made = [[said.get((i, j), 0) + 1.0 for j in range(-1, count)] for i in range(count)]
    declares = F.array(*[F.array(*[F.lit(float(np.log(made[i][j] / sum(made[i])))) for i in range(count)]) for j in range(count + 1)])
    joined = rows.join(host_priors(rows, count), "host")
    others = F.transform("tally", lambda n, i: n - F.coalesce((i == F.col("guess")).cast("double"), F.lit(0.0)))
    own = F.col("guess").isNotNull().cast("int")
    prior = F.zip_with(others, "wider", lambda n, p: F.log((n + SMOOTHING * p) / (F.col("pages") - own + SMOOTHING)))
    total = F.zip_with(F.zip_with("likely", prior, lambda a, b: a + b), declares[F.col("declared") + 1], lambda a, b: a + b)
    fused = joined.select("page_id", "guess", "declared", total.alias("total"))
    odds = F.aggregate(F.transform("total", lambda x: F.exp(x - F.array_max("total"))), F.lit(0.0), lambda a, b: a + b)
    return fused.select(
        "page_id",
        names[_best(F.col("total"))].alias("language"),
        (1 / odds).alias("probability"),
        F.get(names, F.col("guess")).alias("text_language"),
        F.get(names, F.col("declared")).alias("declared"),
    )
