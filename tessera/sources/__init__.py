"""Readers for the stored tables and raw text inputs, and writers for reports."""

from tessera.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
