"""Preparing web-scale text for language-model training: scans, deduplication, filters, scoring and packing."""
