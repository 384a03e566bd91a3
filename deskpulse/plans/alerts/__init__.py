"""Operational alerts and their outbox."""
