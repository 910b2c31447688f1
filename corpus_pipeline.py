"""From raw documents to packed training sequences, in stages.

Each stage works on all that the one before it kept.  Stages take (spark, docs,
folder) and return a table, which is written to the shared folder and read
again before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendreach.llm import exact_dedup, line_rules, mixing, near_dups, packing, queries
from sendreach.llm.text import staged
from sendreach.sources.storage import fresh_folder


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents worth keeping, without their bad lines."""
    return line_rules.clean_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs, exact_dedup.open_index(spark, fresh_folder(spark, "corpus/digest-index")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return near_dups.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.take_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences."""
    return packing.pack_documents(docs, queries.word_tokenizer())


STAGES = [
    ("quality rules", clean_lines),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
