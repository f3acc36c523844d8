"""Readers and sinks: tables, landed CSV rows, JSON lines, file listings, catalog and history."""
