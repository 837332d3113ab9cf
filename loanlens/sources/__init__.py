"""Readers and writers for the credit tables."""

from loanlens.sources.tables import (
    APPLICATION_TABLES,
    HISTORY_TABLES,
    ALL_TABLES,
    Tables,
    read_table,
)

__all__ = ["APPLICATION_TABLES", "HISTORY_TABLES", "ALL_TABLES", "Tables", "read_table"]
