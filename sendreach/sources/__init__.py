"""Log readers, report writers and the shared folder for stored outputs."""

from .logs import (
    API_POSITIONS,
    CDN_POSITIONS,
    by_position,
    decode_binary_columns,
    read_log_lines,
    read_log_table,
)
from .storage import (
    checkpoint_table,
    fresh_folder,
    job_folder,
    path_exists,
    shared_root,
    write_report,
)

__all__ = [
    "API_POSITIONS",
    "CDN_POSITIONS",
    "by_position",
    "checkpoint_table",
    "decode_binary_columns",
    "fresh_folder",
    "job_folder",
    "path_exists",
    "read_log_lines",
    "read_log_table",
    "shared_root",
    "write_report",
]
