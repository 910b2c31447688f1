"""Exact deduplication against a persistent index of text digests.

The index is a table of digests, bucketed and sorted by digest.  A delivery of
documents is reduced to one row for each digest, a sort-merge anti-join finds
the digests that the index lacks, and those are appended.  The index side is
read by bucket and never shuffled, so a delivery costs what it weighs itself.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendreach.llm.text import SPACE, staged


def text_digest(text: Column) -> Column:
    """SHA-256 of ``text`` with each white-space run as one space; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")
    return F.sha2(plain.cast("binary"), 256)


def open_index(spark: SparkSession, folder: str, buckets: int = 64) -> str:
    """The table over the digest index in ``folder``, created there if it is new.

    ``folder`` must be reachable by all executors.  Every session must open an
    index with the number of buckets it was created with.
    """
    name = "digest_index_" + hashlib.sha1(folder.encode()).hexdigest()[:16]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT, keep_row BIGINT, delivery STRING) "
        f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'"
    )
    return name


def deduplicate(docs: DataFrame, index: str, delivery: str | None = None) -> DataFrame:
    """Judge every row of ``docs`` against the index and against each other.

    Returns a row for each input row: doc_id, keep_id (the document that
    stands for this text), group_size (rows of this delivery with this text),
    kept and text_sha256.  Of equal texts in one delivery the smallest doc_id
    stays, and a row without one only if no other has one; a text that an earlier delivery brought is dropped.  Null and empty
    texts are equal.  Of rows that repeat a doc_id with the same text, one
    stays.  An empty table gives an empty result.  Other columns are ignored.

    The texts are in the index before the result is read.  To be able to judge
    a delivery again after its result was lost, give it a name of its own as
    ``delivery``: texts stored under that name count as new.
    """
    spark, delivery = docs.sparkSession, delivery or uuid.uuid4().hex
    rows = docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "digests")
    texts = rows.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"), F.count(F.lit(1)).alias("group_size")
    )
    fresh = texts.hint("merge").join(spark.table(index), "digest", "left_anti")
    fresh = fresh.select(
        "digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"),
        F.lit(delivery).alias("delivery"),
    )
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    fresh.repartition(buckets, "digest").write.insertInto(index)
    known = texts.select("digest", "group_size", "first.row").withColumnRenamed("row", "first_row").hint("merge").join(spark.table(index), "digest")
    return rows.join(known, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        ((F.col("delivery") == delivery) & (F.col("row") == F.col("first_row"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, index: str) -> DataFrame:
    """The rows of ``docs`` that :func:`deduplicate` keeps, with all their columns.

    Rows that repeat a doc_id with the same text count as one document.
    """
    # Inside a struct, null equals null.
    key = F.struct("doc_id").alias("key")
    kept = deduplicate(docs, index).where("kept").select(key, F.col("text_sha256").alias("digest"))
    rows = docs.select(
        key, text_digest(F.col("text")).alias("digest"), F.struct(*docs.columns).alias("doc")
    )
    rows = rows.join(kept, ["key", "digest"], "left_semi")
    return rows.groupBy("key", "digest").agg(F.first("doc").alias("doc")).select("doc.*")
