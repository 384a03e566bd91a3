"""Parsing and question answering for scanned documents."""
