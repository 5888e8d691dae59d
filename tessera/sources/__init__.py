"""Readers and writers: declared-schema table scans, CSV/JSON/lake IO and
table sinks."""
