"""Readers and writers: landing tables, CSV seeds, SQL reads and the model store."""

from ledgerlens.sources.landing import (
    CSV_TIMESTAMP_FORMAT,
    landing_path,
    load_seed,
    read_landing,
    register_landing,
)
from ledgerlens.sources.query import MonitoringError, read_database_query, read_query
from ledgerlens.sources.store import TableStore, default_store

__all__ = [
    "CSV_TIMESTAMP_FORMAT",
    "MonitoringError",
    "TableStore",
    "default_store",
    "landing_path",
    "load_seed",
    "read_database_query",
    "read_landing",
    "read_query",
    "register_landing",
]
