"""Operators that prepare a text corpus for training: filter, deduplicate, scan, tokenise and pack."""
