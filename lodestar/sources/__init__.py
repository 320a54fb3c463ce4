"""Sources (Parquet, JDBC, in-memory frames) and warehouse storage."""

from lodestar.sources.tables import FrameSource, JdbcSource, ParquetSource, conform
from lodestar.sources.warehouse import Warehouse, Written, new_scratch_folder, scratch_root, written_once

__all__ = [
    "FrameSource",
    "JdbcSource",
    "ParquetSource",
    "Warehouse",
    "Written",
    "conform",
    "new_scratch_folder",
    "scratch_root",
    "written_once",
]
