"""The app lookup: app id to display name.

The lookup is a small dimension table (one row per app id).  It is broadcast
only after its row count has been checked against a bound; a lookup beyond
the bound is joined by a regular shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def app_lookup(apps: DataFrame) -> DataFrame:
    """The lookup as ``_app_id``, ``_app_name``, by position: id first, name second."""
    cols = apps.columns
    return apps.select(
        F.col(cols[0]).alias("_app_id"), F.col(cols[1]).alias("_app_name")
    )


def with_app_name(
    df: DataFrame,
    app_id: Column,
    apps: DataFrame,
    out: str = "app_name",
    missing: Column | None = None,
) -> DataFrame:
    """Add ``out``: the display name of ``app_id``, exact and case-sensitive.

    An id the lookup lacks names itself; a null id gives ``missing`` (null by
    default).  The lookup must be unique on its id.
    """
    lookup = bounded_broadcast(app_lookup(apps))
    tagged = df.withColumn("_app_key", app_id)
    joined = tagged.join(lookup, tagged["_app_key"] == lookup["_app_id"], "left")
    name = F.when(
        F.col("_app_key").isNull(), missing if missing is not None else F.lit(None)
    ).otherwise(F.coalesce(F.col("_app_name"), F.col("_app_key")))
    return joined.withColumn(out, name.cast("string")).drop(
        "_app_key", "_app_id", "_app_name"
    )


def with_app_known(df: DataFrame, app_id: str, apps: DataFrame) -> DataFrame:
    """Add ``app_name`` (falling back to the id) and ``known`` for column ``app_id``."""
    lookup = bounded_broadcast(app_lookup(apps))
    joined = df.join(lookup, df[app_id] == lookup["_app_id"], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("_app_name"), F.col(app_id)).alias("app_name"),
        F.col("_app_id").isNotNull().alias("known"),
    )
