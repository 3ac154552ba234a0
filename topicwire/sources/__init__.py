"""Readers and writers: named tables, landed feeds, article stores and CSV exports."""
