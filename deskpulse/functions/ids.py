"""Deterministic surrogate keys that keep task retries and replayed loads idempotent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(namespace: str, natural_key: Column | str) -> Column:
    """Return a deterministic, name-based UUID.

    ``natural_key`` must identify the request or event, not its content, so that identical payloads get distinct ids.
    """
    digest = F.sha1(F.concat_ws(":", F.lit(namespace), natural_key))
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-5$3-8$4-$5"
    )
