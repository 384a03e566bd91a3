"""Unicode-aware text expressions."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace; the ideographic space U+3000 is the highest code point. Spark's trim removes only U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SENTENCE_BREAK = f"(?<=[.!?])[{WHITE_SPACE}]+"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column | str) -> Column:
    """Tokenise ``text`` into lowercase alphanumeric words, preserving their order."""
    normalised = F.lower(F.regexp_replace(text, r"[^\p{L}\p{N} ]+", " "))
    return F.array_remove(F.split(normalised, " "), "")


def count_shared_words(query_words: Column | str, text: Column | str) -> Column:
    """How many distinct words of the array ``wanted`` occur in ``text``."""
    return F.array_size(F.array_intersect(words(text), query_words))


def sentences(text: Column | str) -> Column:
    """Split ``text`` into sentences on whitespace that follows ``.``, ``!`` or ``?``."""
    return F.split(text, SENTENCE_BREAK)


def form_decode(text: Column | str) -> Column:
    """URL-decode ``+`` and ``%XX`` once. Invalid bytes become U+FFFD; a ``%`` without two hex digits is preserved."""
    escaped = F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    # The JVM replaces an encoded surrogate with a single U+FFFD, whereas Unicode recommends one per byte.
    return F.url_decode(F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))


def strict_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, or return null if they are invalid. A byte-order mark is preserved."""
    return F.try_validate_utf8(content.cast("string"))


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with its column value, without escaping or truncation."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(values[name])
    return F.concat(*parts)
