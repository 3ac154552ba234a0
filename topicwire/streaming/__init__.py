"""Structured Streaming ingestion of landed feed responses."""
