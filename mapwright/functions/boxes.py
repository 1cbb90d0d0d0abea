"""Axis-aligned bounding boxes: ``struct<xmin, ymin, xmax, ymax>``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, hypot, least, lit


class Box(NamedTuple):
    """A bounding box with one Column expression per bound."""

    xmin: Column
    ymin: Column
    xmax: Column
    ymax: Column

    @classmethod
    def of(cls, box: Column | str) -> Box:
        """Unpack a box struct."""
        box = col(box) if isinstance(box, str) else box
        return cls(*(box[name] for name in cls._fields))

    def named(self) -> list[Column]:
        return [value.alias(name) for name, value in self._asdict().items()]

    def struct(self) -> Column:
        return F.struct(*self.named())

    def extent(self) -> Column:
        """Return the length of the longer side."""
        return greatest(self.xmax - self.xmin, self.ymax - self.ymin)

    def grown(self, margin: Column | float) -> Box:
        return Box(
            self.xmin - margin,
            self.ymin - margin,
            self.xmax + margin,
            self.ymax + margin,
        )

    def enclosing(self) -> Box:
        """Return aggregate expressions for the bounding box of a group of boxes."""
        return Box(
            F.min(self.xmin), F.min(self.ymin), F.max(self.xmax), F.max(self.ymax)
        )

    def overlap(self, other: Box) -> Box:
        """Return the intersection of two boxes, assuming they intersect."""
        return Box(
            greatest(self.xmin, other.xmin),
            greatest(self.ymin, other.ymin),
            least(self.xmax, other.xmax),
            least(self.ymax, other.ymax),
        )

    def meets(self, other: Box) -> Column:
        """Return whether the boxes intersect, including their boundaries."""
        return (
            (self.xmin <= other.xmax)
            & (other.xmin <= self.xmax)
            & (self.ymin <= other.ymax)
            & (other.ymin <= self.ymax)
        )

    def gap(self, other: Box) -> Column:
        """Return the minimum distance between the two boxes."""
        return hypot(
            greatest(other.xmin - self.xmax, self.xmin - other.xmax, lit(0.0)),
            greatest(other.ymin - self.ymax, self.ymin - other.ymax, lit(0.0)),
        )

    def farthest(self, x: Column, y: Column) -> Column:
        """Return the maximum distance from any point in this box to (x, y)."""
        return hypot(
            greatest(x - self.xmin, self.xmax - x),
            greatest(y - self.ymin, self.ymax - y),
        )
