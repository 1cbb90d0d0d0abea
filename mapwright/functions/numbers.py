"""Number parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    overlay,
    printf,
    repeat,
    replace,
    rint,
    rpad,
    sequence,
    substring_index,
    transform,
    when,
)

from mapwright.functions.arrays import first, let, let_all
from mapwright.functions.names import takes_name

# Matches a decimal number with an optional sign and exponent, but not NaN or infinity.
NUMBER_PATTERN = r"[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?+[0-9]++)?+"

COORDINATE_TYPE = "decimal(38,18)"

# Lengths and areas below this threshold are treated as floating-point noise.
EPSILON = 1e-6


@takes_name
def denoised(measure: Column) -> Column:
    """Return the measure, or 0 if it is null or below ``EPSILON``."""
    return when(measure >= EPSILON, measure).otherwise(0.0)


@takes_name
def to_decimal(text: Column) -> Column:
    """Parse a string as a decimal with scale 18, ignoring surrounding spaces.

    Returns null if the string is not a number or the value overflows.
    """
    # Check the magnitude as a double first so that extreme exponents never reach the decimal cast.
    magnitude = F.abs(text.try_cast("double"))
    return when(
        text.rlike(rf"\A *+{NUMBER_PATTERN} *+\z"),
        when(magnitude < 1e-20, lit("0"))
        .when(magnitude < 1e21, text)
        .try_cast(COORDINATE_TYPE),
    )


def format_decimal(value: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips, e.g. 8, 10000000, 0.00025."""
    magnitude = F.abs(value)
    return (
        when(value == 0, substring_index(value.cast("string"), ".", 1))
        .when(
            (magnitude < 1e15) & (value == rint(value)),
            value.cast("long").cast("string"),
        )
        .when((magnitude >= 1e-3) & (magnitude < 1e7), value.cast("string"))
        .when(
            value.isNotNull(),
            concat_ws("", when(value < 0, "-"), _expand_scientific_notation(magnitude)),
        )
    )


def _expand_scientific_notation(magnitude: Column) -> Column:
    """Return plain decimal notation for a positive number that Spark prints with an exponent."""
    candidates = transform(
        sequence(lit(0), lit(16)),
        lambda precision: printf(
            concat(lit("%."), precision.cast("string"), lit("E")), magnitude
        ),
    )
    first_match = first(
        F.filter(candidates, lambda text: text.cast("double") == magnitude)
    )
    # Spark's string cast gives the shortest representation in this range, but not always outside it.
    shortest = when(magnitude.between(1, 1e15), magnitude.cast("string")).otherwise(
        first_match
    )

    def expand(text: Column) -> Column:
        digits = replace(substring_index(text, "E", 1), lit("."))
        return let_all(
            [digits, substring_index(text, "E", -1).cast("int") + 1],
            insert_decimal_point,
        )

    def insert_decimal_point(digits: Column, point_pos: Column) -> Column:
        return (
            when(
                point_pos <= 0, concat(lit("0."), repeat(lit("0"), -point_pos), digits)
            )
            .when(point_pos >= length(digits), rpad(digits, point_pos, "0"))
            .otherwise(overlay(digits, lit("."), point_pos + 1, 0))
        )

    return let(shortest, expand)
