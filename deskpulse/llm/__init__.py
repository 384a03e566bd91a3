"""Operators that turn a raw corpus into training data for language models.

Each operator reads only its documented columns, so additional input columns cannot cause name collisions.
"""
