"""Readers and writers for workbooks, staged tables, snapshots and upsert tables."""
