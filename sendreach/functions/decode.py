"""Form decoding of query-string values.

A value is decoded once as ``application/x-www-form-urlencoded`` UTF-8:
``+`` becomes a space, ``%`` followed by two ASCII hex digits is one byte,
and the bytes are read as UTF-8 with invalid sequences replaced by U+FFFD.
Any other ``%`` is a bad escape and makes the result null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A percent sign that is not followed by two ASCII hex digits.
BAD_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"


def form_decode(raw: Column) -> Column:
    """Decoded text, or null when ``raw`` is null or holds a bad escape.

    Spark's decoder accepts a few escapes that are not two hex digits (a
    sign, or non-ASCII digits), so those are rejected up front.
    """
    return F.when(~raw.rlike(BAD_ESCAPE_PATTERN), F.try_url_decode(raw))


def repair_trailing_percent(raw: Column) -> Column:
    """Append ``25`` to a value that ends in ``%``, so ``100%`` decodes to itself."""
    return F.when(raw.endswith("%"), F.concat(raw, F.lit("25"))).otherwise(raw)


def has_bad_escape(raw: Column) -> Column:
    """True when a non-null value holds a bad escape."""
    return raw.isNotNull() & form_decode(raw).isNull()
