"""Readers and writers for input tables, CSV files, snapshots and tables that support upserts."""
