"""The corpus operators with production settings, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendreach.llm import (
    credentials,
    exact_dedup,
    language,
    lexical,
    line_rules,
    link_graph,
    merkle,
    mixing,
    near_dups,
    packing,
    passages,
    quality_model,
    shards,
)
from sendreach.llm.text import staged
from sendreach.sources.storage import fresh_folder


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/pages.parquet")


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def linked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, so that none is trained on."""
    return credentials.credential_digest(credentials.find_credentials(read_documents(spark, folder)))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document after removing its bad lines."""
    return line_rules.judge_documents(read_documents(spark, folder)).drop("cleaned")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rules for addresses and trust between hosts."""
    return link_graph.judge_pages(read_pages(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, by a digest index started for this delivery."""
    index = exact_dedup.open_index(spark, fresh_folder(spark, "corpus/digest-index"))
    return exact_dedup.deduplicate(read_documents(spark, folder), index)


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in a keyed random order, written as fixed-stride shards."""
    docs = read_documents(spark, folder)
    return shards.write_training_order(docs, word_tokenizer(), fresh_folder(spark, "corpus/training-order"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the passages of earlier ones."""
    return passages.passage_digests(passages.remove_repeated_passages(read_documents(spark, folder)))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each page, with a text model counted over all documents."""
    return language.identify_languages(read_pages(spark, folder), language.train(read_documents(spark, folder)))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return near_dups.near_duplicates(read_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, with its source's target."""
    docs = read_documents(spark, folder).select("doc_id", "text", F.array("source").alias("sources"))
    return mixing.mix(docs).select(
        "doc_id",
        "size",
        F.col("plan")[0]["source_size"].alias("source_size"),
        F.col("plan")[0]["target"].alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.piece_digests(packing.pack_documents(read_documents(spark, folder), word_tokenizer()))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to find text that gives its answers away."""
    index = staged(lexical.index_documents(read_documents(spark, folder)), "lexical-index")
    return lexical.search(spark.read.parquet(f"{folder}/benchmark.parquet"), index)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for each document that it is part of this data set, and which rows of an altered copy fail theirs."""
    return merkle.check_altered(read_documents(spark, folder))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be good text, learnt from the labelled ones."""
    return quality_model.judge_documents(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
