"""Validate, deduplicate and parse the lines of customer files.

Input rows have ``feed``, ``line_no``, ``line`` and a ``period`` that numbers the files of a feed
consecutively. Line 1 is the file's header; supplying its text in a ``header`` column avoids a join
to look it up. Lines are always compared verbatim.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    explode_outer,
    floor,
    get,
    lag,
    lit,
    size,
    when,
)

from mapwright.functions import customer_lines as text
from mapwright.functions.geodesic import distance_from, make_geography, may_be_within
from mapwright.functions.numbers import to_decimal
from mapwright.operators.layers import with_columns_once
from mapwright.operators.skew import lookup_join

LINES_PER_BLOCK = 4096

# Line statuses counted by each report metric.
STATUSES_BY_METRIC = {
    "data_lines": ("invalid", "duplicate", "known", "new"),
    "valid_lines": ("known", "new"),
    "invalid_lines": ("invalid",),
    "duplicate_lines": ("duplicate",),
    "known_lines": ("known",),
    "final_lines": ("new",),
}


def with_status(
    lines_df: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Add a ``status`` column, set by the first matching rule.

    'header'; 'invalid' if the line has no e-mail address or its field count differs from the
    header's; 'duplicate' if it repeats an earlier line of the same file; 'known' if it appears in
    the previous file; otherwise 'new'.

    Duplicates are first detected within blocks of a file, and only the first occurrence in each
    block is compared across blocks. This avoids skew even if one line makes up a third of a feed.
    """
    line = col("line")
    period = col("period")
    is_header = col("line_no") == 1
    block_id = when(is_header, -1).otherwise(
        F.abs(floor(col("line_no") / lines_per_block))
    )
    dedup_window = Window.partitionBy("line", "feed", "_block").orderBy(
        "period", "line_no"
    )
    prev_period = lag("period").over(dedup_window)
    is_first_in_block = ~is_header & ~prev_period.eqNullSafe(period)
    status = (
        when(is_header, "header")
        .when(~text.is_valid(line, col("_width")), "invalid")
        .when(col("_block").isNotNull() | (prev_period == period), "duplicate")
        .when(prev_period == period - 1, "known")
        .otherwise("new")
    )
    return (
        _with_header_field_count(lines_df)
        .withColumn("_block", block_id)
        .withColumn("_block", when(~is_first_in_block, col("_block")))
        .select(*lines_df.drop("header").columns, status.alias("status"))
    )


def filter_new_lines(lines_df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Return only the lines that ``with_status`` marks 'new', using a single aggregation.

    ``predicate`` filters on the columns added by ``with_customer_columns``. It has the same value
    for all duplicates of a line, so it is applied before the shuffle.
    """
    data_df = _with_header_field_count(lines_df).filter(col("line_no") != 1)
    if predicate is not None:
        data_df = (
            with_customer_columns(data_df, col("line"))
            .filter(predicate)
            .select(*data_df.columns)
        )
    # Emit each line for its own period, if valid, and for the next period to mark it as known.
    is_own_period = col("_is_own")
    is_valid = text.is_valid("line", col("_width"))
    own_period_flags = when(is_valid, lit([False, True])).otherwise(lit([False]))
    return (
        data_df.withColumn("_is_own", explode_outer(own_period_flags))
        .groupBy(
            "line",
            "feed",
            (col("period") + (~is_own_period).cast("int")).alias("period"),
        )
        .agg(
            F.min("line_no").alias("line_no"), bool_and(is_own_period).alias("_is_own")
        )
        .filter(is_own_period)
        .drop("_is_own")
    )


def _with_header_field_count(lines_df: DataFrame) -> DataFrame:
    """Add the field count of each line's file header as ``_width``."""
    if "header" in lines_df.columns:
        return lines_df.withColumn("_width", text.field_count("header")).drop("header")
    headers_df = lines_df.filter(col("line_no") == 1)
    field_counts_df = headers_df.select(
        "feed", "period", text.field_count("line").alias("_width")
    )
    return lookup_join(lines_df, field_counts_df, ["feed", "period"], "left")


def with_typed_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Parse an array of raw ``fields`` into the five customer columns.

    ``is_typed`` is true if there are exactly five fields and each coordinate is null or numeric.
    """
    raw_fields = col("_fields")
    parsed_cols = {
        name: text.parse_csv_field(get(raw_fields, i))
        for i, name in enumerate(text.FIELDS)
    }
    parsed_df = with_columns_once(df, _fields=fields).withColumns(parsed_cols)
    typed_df = with_columns_once(
        parsed_df, _lat=to_decimal("lat"), _lon=to_decimal("lon")
    )
    is_typed = size(raw_fields).eqNullSafe(len(text.FIELDS))
    for name in ("lat", "lon"):
        is_typed &= col(name).isNull() | col(f"_{name}").isNotNull()
    return typed_df.withColumns(
        {"lat": col("_lat"), "lon": col("_lon"), "is_typed": is_typed}
    ).drop("_fields", "_lat", "_lon")


def with_customer_columns(df: DataFrame, line: Column) -> DataFrame:
    """Parse ``line`` into the customer columns, a ``position`` and an ``is_loadable`` flag."""
    lat, lon = col("lat"), col("lon")
    is_out_of_range = (~lat.between(-90, 90) | ~lon.between(-180, 180)).eqNullSafe(True)
    return (
        with_typed_fields(df, text.raw_fields(line))
        .withColumn("position", make_geography(lon, lat))
        .withColumn("is_loadable", col("is_typed") & ~is_out_of_range)
        .drop("is_typed")
    )


def with_new_customer_columns(status_df: DataFrame) -> DataFrame:
    """Add the customer columns for lines that ``with_status`` marks 'new'; no others are loadable."""
    return with_customer_columns(status_df, when(col("status") == "new", col("line")))


def rejects(parsed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rejected rows from ``with_new_customer_columns``, each with a ``reason``."""
    status = col("status")
    reason = when(status.isin("invalid", "duplicate"), status).when(
        (status == "new") & ~col("is_loadable"), "unloadable"
    )
    return parsed_df.filter(reason.isNotNull()).select(
        *keys, "line", reason.alias("reason")
    )


def count_lines_per_file(status_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Count each file's lines before and after cleaning, excluding headers."""
    return status_df.groupBy(*file_keys).agg(
        *(
            count_if(col("status").isin(*statuses)).alias(metric)
            for metric, statuses in STATUSES_BY_METRIC.items()
        )
    )


def radius_search(df: DataFrame, lon: float, lat: float, radius_m: float) -> DataFrame:
    """Return rows whose ``position`` is within ``radius_m`` metres of a point, with ``distance_m``."""
    positions_df = with_columns_once(df, position=col("position"))
    candidates_df = positions_df.filter(may_be_within("position", lon, lat, radius_m))
    distances_df = with_columns_once(
        candidates_df, distance_m=distance_from("position", lon, lat)
    )
    return distances_df.filter(col("distance_m") <= radius_m)
