"""Helpers for layers: DataFrames with a geometry column named ``geom``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline_outer, struct, when

from mapwright.functions import geometry as G
from mapwright.functions.wkt import from_wkt


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Predicate pushdown copies an ordinary derived column's whole expression into the filter.
    Generator output is never inlined, and a single-element array preserves the row count.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, array(values).alias("_once")).select(
        *passthrough_cols, inline_outer("_once")
    )


def parse_layer(
    df: DataFrame, srid: Column | int = 0, wkt_col: str = "wkt"
) -> DataFrame:
    """Parse a well-known text (WKT) column into ``geom``, which is null for malformed input."""
    return with_columns_once(df, geom=from_wkt(wkt_col, srid))


def filter_usable_geometries(
    layer: DataFrame, types: tuple[str, ...] | None = None
) -> DataFrame:
    """Return the rows that have a non-empty geometry of one of ``types``."""
    return layer.filter(G.is_usable("geom", types))


def nullify_unusable_geometries(
    layer: DataFrame, types: tuple[str, ...] | None = None
) -> DataFrame:
    """Set ``geom`` to null where it is empty or not one of ``types``, keeping all rows."""
    return layer.withColumn("geom", when(G.is_usable("geom", types), col("geom")))


def attributes(layer: DataFrame) -> list[str]:
    """Return the names of all non-geometry columns."""
    return [name for name in layer.columns if name != "geom"]


def update_where(df: DataFrame, condition: Column, **columns: Column) -> DataFrame:
    """Update columns where ``condition`` is true; rows where it is false or null are unchanged."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in columns.items()
        }
    )
