"""Column expressions for log parsing: times, parameters, decoding, folding."""

from .decode import form_decode, has_bad_escape, repair_trailing_percent
from .params import anchored_param, substring_param
from .sql import register_sql_functions
from .text import fold_keyword
from .times import (
    day_number,
    log_time_seconds,
    seconds_to_day,
    seconds_to_ts,
    ts_to_seconds,
)

__all__ = [
    "anchored_param",
    "day_number",
    "fold_keyword",
    "form_decode",
    "has_bad_escape",
    "log_time_seconds",
    "register_sql_functions",
    "repair_trailing_percent",
    "seconds_to_day",
    "seconds_to_ts",
    "substring_param",
    "ts_to_seconds",
]
