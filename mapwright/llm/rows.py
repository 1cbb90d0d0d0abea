"""Pass input columns through an operator in a struct to avoid column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def named(name: str) -> Column:
    """Return a column by its literal name, quoted so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a single struct named ``row``."""
    return struct(*map(named, df.columns)).alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row").getField(name).alias(name) for name in fields), *extra_cols
    )
