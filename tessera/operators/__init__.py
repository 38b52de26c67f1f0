"""Reusable DataFrame compositions used by several analyses."""
