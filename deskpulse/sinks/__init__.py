"""Output tables. Writes are idempotent, and previously written data is never modified or deleted."""
