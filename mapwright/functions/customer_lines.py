"""Parse and validate raw lines of a customer file: first name, last name, email, lat, lon."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    when,
)

from mapwright.functions.names import takes_name

TEXT_FIELDS = ("first_name", "last_name", "email")
FIELDS = (*TEXT_FIELDS, "lat", "lon")

# Pattern for a valid email address.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

_CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


@takes_name
def raw_fields(line: Column) -> Column:
    """Split the line on every comma, ignoring quotes."""
    return split(line, ",", -1)


@takes_name
def field_count(line: Column) -> Column:
    """Return the number of raw fields, or 0 for an empty line."""
    return when(line == "", 0).otherwise(size(raw_fields(line)))


@takes_name
def raw_email(line: Column) -> Column:
    """Return the third raw field (the email), or null if it is missing."""
    return get(raw_fields(line), FIELDS.index("email"))


@takes_name
def is_valid(line: Column, expected_fields: Column | int = len(FIELDS)) -> Column:
    """Return whether the line has the expected field count and a valid email. Never null."""
    has_email = raw_email(line).rlike(rf"\A{EMAIL_PATTERN}\z")
    return ((field_count(line) == expected_fields) & has_email).eqNullSafe(True)


@takes_name
def csv_fields(line: Column) -> Column:
    """Split a strict CSV record into fields, keeping quotes; null on an unclosed or stray quote."""
    is_valid_csv = line.rlike(rf"\A(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z")
    return when(
        is_valid_csv,
        regexp_extract_all(concat(lit(","), line), lit(f",({_CSV_FIELD})")),
    )


def parse_csv_field(field: Column) -> Column:
    """Unquote and unescape a quoted field; return an unquoted field as is, or null if empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    content = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, content).when(field != "", field)
