"""Readers and writers."""

from cobble.sources.tables import read_table

__all__ = ["read_table"]
