"""Declared schemas, table loading and the run-scoped table store."""

from shiftwise.sources.tables import SCHEMAS, read_table
from shiftwise.sources.store import TableStore

__all__ = ["SCHEMAS", "read_table", "TableStore"]
