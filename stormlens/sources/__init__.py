"""Readers and writers: posts tables, raw JSON lines, partitioned sinks, JSON records."""
