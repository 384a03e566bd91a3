"""Batch and streaming readers for input tables and directories of binary files."""
