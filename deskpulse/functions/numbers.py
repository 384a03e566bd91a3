"""Numeric expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.logic import all_of

_DECIMAL = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def is_finite(*values: Column | str) -> Column:
    """Return true if none of ``values`` is null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return all_of(F.abs(value) < math.inf for value in values)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null. A plain cast would accept ``NaN`` or `` 1d``."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & is_finite(value), value)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def approx_percentiles(
    value: Column | str, percentiles: Sequence[int], rank_error: float, name: str
) -> list[Column]:
    """Return aggregate columns that estimate ``percentiles`` (0-100) from a single sketch.

    ``name`` is the alias template, with a ``{}`` placeholder for the percentile. Merged sketches were measured at up to
    twice Spark's documented error, so this requests four times the accuracy.
    """
    estimates = F.percentile_approx(
        value,
        [percentile / 100 for percentile in percentiles],
        math.ceil(4 / rank_error),
    )
    return [
        estimates[index].alias(name.format(percentile))
        for index, percentile in enumerate(percentiles)
    ]
