"""Declarative table constraints that report violations per row instead of failing a whole load."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    length,
    lit,
    struct,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions.projection import WGS84, is_projectable
from mapwright.operators.skew import salted_join
from mapwright.session import checkpoint

MAX_NAME_LENGTH = 255

# Maps each rule name to its violation condition. A null result is not a violation.
Rules = Mapping[str, Column]


class ConstraintError(ValueError):
    """Raised when rows violate a declared constraint."""


class LayerConstraints(NamedTuple):
    """Constraints on a layer: a unique, non-null key, a single 2D geometry type and one SRID."""

    key: str
    geometry_type: str
    srid: int
    geometry: str = "geom"

    def rules(self, geometry_col: str | None = None) -> Rules:
        """Return the row-level validation rules. A null or empty geometry is allowed."""
        col_name = geometry_col or self.geometry
        geom = col(col_name)
        return {
            "wrong_type": (geom["type"] != self.geometry_type) | G.has_z(col_name),
            "wrong_srid": geom.isNotNull() & ~geom["srid"].eqNullSafe(self.srid),
            "out_of_range": (geom["srid"] == WGS84) & ~is_projectable(col_name),
            "null_key": col(self.key).isNull(),
        }

    def require(self, incoming: DataFrame, existing: DataFrame | None = None) -> None:
        """Raise ``ConstraintError`` unless all ``incoming`` rows can be added to ``existing``."""
        checked = incoming.select(
            first_violated_rule(self.rules()).alias("rule"), self.key
        )
        if (
            violation := checked.filter(col("rule").isNotNull())
            .agg(F.min(struct("*")))
            .first()[0]
        ):
            raise ConstraintError(
                f"{violation[0]} in the row with {self.key} {violation[1]}: {self}"
            )
        keys = incoming.select(self.key)
        validate_primary_key(
            keys if existing is None else keys.union(existing.select(self.key)),
            self.key,
        )

    def judge(
        self, incoming: DataFrame, existing: DataFrame, order_col: str
    ) -> DataFrame:
        """Add each parsed row's rejection reason as ``refusal``, simulating row-by-row inserts.

        ``order_col`` names a unique column that defines the insertion order.
        """
        rules = {"unreadable": unreadable(), **self.rules()}
        checked = checkpoint(incoming.withColumn("refusal", first_violated_rule(rules)))
        accepted = (
            checked.filter(col("refusal").isNull())
            .groupBy(self.key)
            .agg(F.min(order_col).alias(order_col))
            .join(existing, self.key, "left_anti")
            .select(order_col, lit(True).alias("_wins"))
        )
        rejection_reason = coalesce(
            "refusal", when(col("_wins").isNull(), "duplicate_key")
        )
        return (
            checked.join(accepted, order_col, "left")
            .withColumn("refusal", rejection_reason)
            .drop("_wins")
        )


def unreadable() -> Column:
    """Return whether ``wkt`` is present but could not be parsed into a geometry."""
    return col("wkt").isNotNull() & col("geom").isNull()


def wrong_type(*allowed_types: str) -> Column:
    return ~col("geom.type").isin(*allowed_types)


def exceeds_max_length(column: str, max_length: int = MAX_NAME_LENGTH) -> Column:
    return length(column) > max_length


def first_violated_rule(rules: Rules) -> Column:
    """Return the name of the first rule that a row violates, or null."""
    return coalesce(*(when(condition, name) for name, condition in rules.items()))


def find_violations(df: DataFrame, row_id: str, rules: Rules) -> DataFrame:
    """Return one row per ``row_id`` and violated ``rule``."""
    violated_rules = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    return df.select(row_id, explode(violated_rules).alias("rule"))


def find_key_violations(df: DataFrame, row_id: str, key: str) -> DataFrame:
    """Return 'null_key' and 'duplicate_key' violations in the same schema as ``find_violations``.

    Every row that shares a key is reported as a duplicate.
    """
    non_null_keys = df.select(row_id, key).filter(col(key).isNotNull())
    duplicate_keys = non_null_keys.groupBy(key).count().filter(col("count") > 1)
    duplicate_rows = salted_join(non_null_keys, duplicate_keys, [key], "left_semi")
    null_key_rows = df.filter(col(key).isNull()).select(
        row_id, lit("null_key").alias("rule")
    )
    return null_key_rows.union(duplicate_rows.select(row_id, lit("duplicate_key")))


def validate_primary_key(df: DataFrame, key: str) -> None:
    """Raise ``ConstraintError`` unless ``key`` is unique and non-null."""
    counts = df.groupBy(key).count()
    violation = counts.filter(col(key).isNull() | (col("count") > 1)).first()
    if violation is not None:
        raise ConstraintError(
            f"{key} is no key: {violation[0]} occurs {violation[1]} time(s)."
        )
