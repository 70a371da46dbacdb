"""Readers of the input tables, CSV scans, stored tables and file exports."""

from demandcast.sources.tables import RetailTables
from demandcast.sources.store import TableStore

__all__ = ["RetailTables", "TableStore"]
