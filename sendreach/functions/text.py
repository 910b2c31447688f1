"""Keyword folding, so spelling variants of one search term add up.

Folding applies Unicode NFKC (which also maps full-width forms to their
ordinary width), lower-cases by Unicode rules, strips leading and trailing
white space and collapses each inner run of white space to one space.

Spark has no built-in Unicode normalization, so this one step is an
Arrow-batched pandas UDF.  It is meant for distinct keywords (one row per
keyword after aggregation), never for raw log rows.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold_one(text):
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


@pandas_udf(StringType())
def _fold_batch(texts: pd.Series) -> pd.Series:
    return texts.map(_fold_one, na_action="ignore")


def fold_keyword(keyword: Column) -> Column:
    """NFKC, lower-cased, trimmed keyword with white-space runs collapsed."""
    return _fold_batch(keyword)
