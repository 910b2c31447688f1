"""Pseudonyms for client addresses, so that logs can be analysed without showing who is who."""

from __future__ import annotations

import hashlib
import hmac
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pseudonym(address: Column, key: bytes) -> Column:
    """A keyed hash (HMAC-SHA256) of each address; null stays null.

    Equal texts have equal pseudonyms under one key.  Without the key, trying
    out all addresses recovers none.  The key travels inside the function, not
    as a literal, so it appears in no query plan or event log.
    """

    def keyed(text: str) -> str:
        return hmac.new(key, text.encode(), hashlib.sha256).hexdigest()

    @pandas_udf("string")
    def named(addresses: pd.Series) -> pd.Series:
        known = {a: keyed(a) for a in addresses.dropna().unique()}
        return addresses.map(known.get, na_action="ignore")

    return named(address)


def with_pseudonyms(log: DataFrame, key: bytes, position: int = 0) -> DataFrame:
    """``log`` with the addresses in the column at ``position`` replaced; all else stays in place."""
    name = log.columns[position]
    return log.withColumn(name, pseudonym(log[name], key))
