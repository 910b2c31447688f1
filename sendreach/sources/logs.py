"""Readers for the raw logs.

Text logs are read one row per line.  Parquet exports are read as they are;
text columns that were written as binary without a text annotation are cast
to UTF-8 strings.  Parquet exports are addressed by column position, as the
export's column names are not part of its contract.

A delivery of a few large unsplittable files (one Parquet row group, one
compressed text file) scans as fewer partitions than the cluster has task
slots, and everything up to the first shuffle would run on those few cores.
Such scans are spread round-robin over the default parallelism first.  A
large delivery already scans as many partitions, so nothing is added there.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

# Positions of the fields the jobs read in each Parquet export.
API_POSITIONS = {"ip": 0, "time": 2, "api": 4, "params": 5, "code": 6}
CDN_POSITIONS = {"ip": 0, "time": 3, "status": 4, "url": 5, "bytes": 6, "ua": 8}


def read_log_lines(
    spark: SparkSession,
    path: str,
    min_partitions: int | None = None,
    fmt: str = "auto",
) -> DataFrame:
    """One row per line of a text log, as a single ``value`` string column.

    ``fmt`` is ``"text"`` for plain files, ``"parquet"`` for a table of lines
    with a ``value`` column, or ``"auto"`` to choose by the ``.parquet``
    suffix.  ``min_partitions`` is the least number of partitions to parse
    in (the default parallelism when not given); see :func:`spread`.
    """
    if fmt == "auto":
        fmt = "parquet" if path.rstrip("/").endswith(".parquet") else "text"
    if fmt == "parquet":
        lines = spark.read.parquet(path).select(F.col("value").cast("string"))
    else:
        lines = spark.read.text(path)
    return spread(lines, min_partitions)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread round-robin when its scan has fewer than ``min_partitions``.

    ``min_partitions`` defaults to the default parallelism of the session.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def decode_binary_columns(df: DataFrame) -> DataFrame:
    """Cast every binary column to a UTF-8 string, keeping names and order."""
    return df.select(
        *[
            F.col(f.name).cast("string").alias(f.name)
            if isinstance(f.dataType, BinaryType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_log_table(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """A Parquet log export with binary text columns read as UTF-8 strings.

    A scan with fewer than ``min_partitions`` partitions is spread first.
    """
    return decode_binary_columns(spread(spark.read.parquet(path), min_partitions))


def by_position(df: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Project columns by ordinal and give them the names of ``positions``."""
    names = df.columns
    return df.select(*[F.col(names[i]).alias(alias) for alias, i in positions.items()])


def position_name(df: DataFrame, position: int) -> str:
    """The name of the column at ``position``."""
    return df.columns[position]
