"""Readers and writers: declared table schemas, stored-page extraction,
CSV snapshots and result-table folders."""
