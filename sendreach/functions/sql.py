"""SQL functions over raw log columns.

``dateToLong(text)`` gives the epoch milliseconds of a log time text (read as
in :func:`sendreach.functions.times.log_time_seconds`) or null, and
``getKeyFromUrl(text)`` gives the form-decoded value of the ``q`` parameter
by the substring rule, or null.  Both are SQL functions whose bodies are
plain Spark SQL expressions, so they run inside whole-stage code generation
with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from .decode import BAD_ESCAPE_PATTERN
from .times import LOG_TIME_FORMAT, LOG_TIME_MAX_LENGTH, LOG_TIME_PATTERN

_HEAD = "substring_index(t, ' ', 1)"

DATE_TO_LONG_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION dateToLong(t STRING) RETURNS BIGINT
RETURN CASE
  WHEN {_HEAD} RLIKE '{LOG_TIME_PATTERN}' AND length({_HEAD}) <= {LOG_TIME_MAX_LENGTH}
  THEN unix_seconds(try_to_timestamp(concat({_HEAD}, ' +0000'), '{LOG_TIME_FORMAT}')) * 1000
END
"""

_START = "instr(t, 'q=')"
_REST = f"substr(t, {_START} + 2)"
_AMP = f"instr({_REST}, '&')"
_RAW = f"substr({_REST}, 1, {_AMP} - 1)"

GET_KEY_FROM_URL_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION getKeyFromUrl(t STRING) RETURNS STRING
RETURN CASE
  WHEN {_START} > 0 AND {_AMP} > 0 AND NOT ({_RAW} RLIKE '{BAD_ESCAPE_PATTERN}')
  THEN try_url_decode({_RAW})
END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``dateToLong`` and ``getKeyFromUrl`` as temporary SQL functions."""
    spark.sql(DATE_TO_LONG_SQL)
    spark.sql(GET_KEY_FROM_URL_SQL)
