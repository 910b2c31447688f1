"""Rendering reach as report lines.

A report line is ``(LABEL,COUNT)``.  The label is the rendered key, so keys
that render alike are merged and their counts summed, as in the legacy
report.  Styles:

* ``markdown``: ``![](URL)  KEYWORD  APP`` with exactly two spaces;
* ``plain``: ``URL`` + ``KEYWORD`` + ``APP`` with no separator.

A missing part prints as ``null``, as string concatenation on the JVM does;
the text job's missing app therefore prints as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit("null"))


def report_label(style: str = "markdown") -> Column:
    """The label expression of a reach row."""
    if style == "markdown":
        return F.concat(
            F.lit("![]("), _text("url"), F.lit(")  "), _text("keyword"), F.lit("  "), _text("app_name")
        )
    if style == "plain":
        return F.concat(_text("url"), _text("keyword"), _text("app_name"))
    raise ValueError(f"unknown report style {style!r}")


def format_report(reach: DataFrame, style: str = "markdown") -> DataFrame:
    """One row per distinct label: ``label, count, line``."""
    summed = reach.groupBy(report_label(style).alias("label")).agg(
        F.sum("reach").cast("long").alias("count")
    )
    return summed.withColumn(
        "line",
        F.concat(F.lit("("), F.col("label"), F.lit(","), F.col("count").cast("string"), F.lit(")")),
    )
