"""Readers and writers: corpus tables, raw corpus text, stage tables and result files."""
