"""Reference planar geometry operations, backed by the JTS library that ships with Spark."""

import math
from itertools import groupby, pairwise

from tests.support import text


class Planar:
    def __init__(self, spark):
        self._jts = spark.sparkContext._jvm.org.locationtech.jts
        self._reader = self._jts.io.WKTReader()
        self._robust = self._jts.operation.overlayng.OverlayNGRobust

    def read(self, wkt):
        return self._reader.read(text.write(text.read(wkt).flat()))

    def intersection(self, left, right):
        return self._robust.overlay(left, right, 1)

    def difference(self, left, right):
        return self._robust.overlay(left, right, 3)

    def symmetric_difference(self, left, right):
        return self._robust.overlay(left, right, 4)

    def meets_only_at_ends(self, lines):
        rule = self._jts.algorithm.BoundaryNodeRule.ENDPOINT_BOUNDARY_RULE
        return self._jts.operation.valid.IsSimpleOp(lines, rule).isSimple()

    def union(self, members):
        """Return the dissolved union of the given ``text.Shape`` members."""
        collection = text.write(text.Shape("GEOMETRYCOLLECTION", members).flat())
        return self._robust.union(self._reader.read(collection))

    def buffer(self, members, radius):
        """Buffer a shape by unioning it with a rectangle per edge and a sector per convex vertex."""
        polygons = [member for member in members if member[0] == "POLYGON"]
        for geom_type, parts in members:
            for index, part in enumerate(parts):
                for boundary in _to_closed_rings(geom_type, index, part):
                    polygons += [
                        ("POLYGON", [[*ring, ring[0]]])
                        for ring in _pieces(boundary, radius)
                    ]
        return self.union(polygons)


def signed_area(ring):
    x0, y0 = ring[0][:2]
    return (
        sum(
            (a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0)
            for a, b in pairwise(ring)
        )
        / 2
    )


def _to_closed_rings(geom_type, part_index, part):
    path = [vertex for vertex, _ in groupby(v[:2] for v in part)]
    if len(path) == 1:
        return [path]
    if geom_type == "POLYGON":
        return [
            path[1:] if (signed_area(path) > 0) == (part_index == 0) else path[:0:-1]
        ]
    if path[0] == path[-1]:
        return [path[1:], path[:0:-1]]
    return [path + path[-2:0:-1]]


def _pieces(ring, radius):
    def offset_point(point, angle):
        return point[0] + radius * math.cos(angle), point[1] + radius * math.sin(angle)

    if len(ring) == 1:
        yield [offset_point(ring[0], step * math.pi / 16) for step in range(32)]
        return
    for a, b, c in zip(ring, ring[1:] + ring, ring[2:] + ring):
        normal, next_normal = (
            math.atan2(p[0] - q[0], q[1] - p[1]) for p, q in ((a, b), (b, c))
        )
        yield [a, offset_point(a, normal), offset_point(b, normal), b]
        cross = (b[0] - a[0]) * (c[1] - b[1]) - (b[1] - a[1]) * (c[0] - b[0])
        turn_angle = (next_normal - normal) % math.tau
        if cross > 0 or (cross == 0 and abs(turn_angle - math.pi) < 1):
            num_chords = max(1, round(math.degrees(turn_angle) / 11.25))
            yield [
                b,
                *(
                    offset_point(b, normal + turn_angle * k / num_chords)
                    for k in range(num_chords)
                ),
                offset_point(b, next_normal),
            ]
