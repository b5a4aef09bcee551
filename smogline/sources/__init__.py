"""Scans of the raw tables, extraction from report pages, and file sinks."""
