"""Typed access to JSON payloads.

Clients may omit a field, send JSON null or send an unexpected type, and the business rules treat each case differently.
``from_json`` maps all three to SQL null, so payloads are parsed as variants, which preserve the distinction.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum string length, in characters, that Spark's JSON parser accepts.
MAX_STRING_CHARS = 20_000_000
# JSON type names, keyed by the first three letters of the parsed value's Spark type.
_JSON_TYPE_BY_PREFIX = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def parse_object(text: Column) -> Column:
    """Parse ``text`` as a variant, or return null if it is not a strictly valid JSON object."""
    return F.when(
        F.btrim(text, F.lit(" \t\r\n")).startswith("{"), F.try_parse_json(text)
    )


def parse_failure_reason(
    text: Column | str, malformed_reason: str = "malformed"
) -> Column:
    """Classify a `parse_object` failure, separating oversized (possibly valid) payloads from malformed ones."""
    return F.when(F.length(text) > MAX_STRING_CHARS, "too_large").otherwise(
        malformed_reason
    )


def json_object(**members: Column) -> Column:
    """Serialise ``members`` as a JSON object, including null fields."""
    return F.to_json(
        F.struct(*(value.alias(name) for name, value in members.items())),
        {"ignoreNullFields": "false"},
    )


class Json:
    """A path accessor for a variant column, such as ``Json("parsed")["scores"][0]``. Field names are case-sensitive.

    Predicates never return null. Getters return null when the value is missing or has a different type.
    """

    def __init__(self, root: Column | str, path: str = "$"):
        self._root = root
        self._path = path

    def __getitem__(self, key: str | int) -> Json:
        return Json(self._root, f"{self._path}[{key!r}]")

    def _as(self, sql_type: str) -> Column:
        return F.try_variant_get(self._root, self._path, sql_type)

    @cached_property
    def _value(self) -> Column | str:
        return self._root if self._path == "$" else self._as("variant")

    def is_absent(self) -> Column:
        """Return whether the value is missing (JSON null counts as present). At the root, this means parsing failed."""
        return F.isnull(self._value)

    def is_null(self) -> Column:
        """Return whether the value is JSON null."""
        return F.is_variant_null(self._value)

    def is_string(self) -> Column:
        """Return whether the value is a string, including the empty string."""
        return F.schema_of_variant(self._value).eqNullSafe("STRING")

    def kind(self) -> Column:
        """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
        type_map = F.map_from_arrays(
            F.lit(list(_JSON_TYPE_BY_PREFIX)),
            F.lit(list(_JSON_TYPE_BY_PREFIX.values())),
        )
        return F.try_element_at(
            type_map, F.substring(F.schema_of_variant(self._value), 1, 3)
        )

    def text(self, default: str | None = None) -> Column:
        """Return strings unchanged, JSON null as SQL null and any other value as compact JSON.

        ``default`` applies only when the value is missing.
        """
        value = self._as("string")
        return (
            value
            if default is None
            else F.when(self.is_absent(), default).otherwise(value)
        )

    def string(self) -> Column:
        """Return the value if it is a string."""
        return F.when(self.is_string(), self._as("string"))

    def key(self) -> Column:
        """Return the value if it is a valid key, that is, a non-empty string."""
        return F.nullif(self.string(), F.lit(""))

    def number(self) -> Column:
        """Return the value as a double if it is a number. Numeric strings yield null, as ``to_json`` quotes them."""
        return F.to_json(self._value).try_cast("double")

    def elements(self) -> Column:
        """Return the value as an array of variants if it is an array."""
        return self._as("array<variant>")

    def members(self) -> Column:
        """Return the value as a map of variants if it is an object."""
        return self._as("map<string,variant>")
