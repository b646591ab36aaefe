"""Readers and writers: landed tables, wide CSV snapshots, XLSX workbooks, FX payloads."""
