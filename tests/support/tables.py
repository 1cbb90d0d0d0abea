"""Load input tables as plain Python rows and compare results with expected rows."""

from collections import Counter
from functools import cache, cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mapwright.operators.layers import parse_layer
from mapwright.sources.tables import SCHEMAS
from tests.support import text

POINTS = ("POINT",)
LINES = ("LINESTRING", "MULTILINESTRING")
POLYGON_TYPES = ("POLYGON", "MULTIPOLYGON")


class Record(SimpleNamespace):
    """A table row, with geometry accessors for rows that have a ``wkt`` column."""

    __hash__ = object.__hash__

    @cached_property
    def shape(self):
        return text.read(self.wkt)

    @cached_property
    def geom(self):
        return self.planar.read(self.wkt)

    @cached_property
    def is_valid(self):
        return self.shape.type not in POLYGON_TYPES or self.geom.isValid()

    @cached_property
    def box(self):
        xs, ys = zip(*(vertex[:2] for vertex in self.shape.vertices))
        return min(xs), min(ys), max(xs), max(ys)

    @property
    def xy(self):
        return self.shape.vertices[0][:2]

    def is_usable(self, types=None):
        return bool(
            self.shape
            and self.shape.vertices
            and (not types or self.shape.type in types)
        )

    @cache
    def buffer(self, radius):
        return self.planar.buffer(self.shape.members, radius)

    def buffer_covers(self, point, radius):
        distance = self.geom.distance(point.geom)
        if 0.98 * radius < distance <= radius:
            return self.buffer(radius).distance(point.geom) < 1e-8
        return distance < radius


class Tables:
    def __init__(self, folder, planar):
        self.path, self.planar = str(folder), planar

    @cache
    def rows(self, name, **filters):
        rows = pq.read_table(f"{self.path}/{name}.parquet").to_pylist()
        return [
            Record(planar=self.planar, **row)
            for row in rows
            if filters.items() <= row.items()
        ]

    def buildings(self, year=2019):
        return [
            row
            for row in self.rows("buildings", map_year=year)
            if row.is_usable(POLYGON_TYPES)
        ]

    def pois(self, year=2019):
        return [
            row for row in self.rows("pois", map_year=year) if row.is_usable(POINTS)
        ]

    def features(self, layer):
        types = POLYGON_TYPES if layer == "land_use" else LINES
        return [
            row
            for row in self.rows("map_features", layer=layer)
            if row.is_usable(types)
        ]


def near(row, bbox_index, margin=0.0):
    """Return the records whose bounding box intersects the row's, expanded by ``margin``.

    ``bbox_index`` is the result of ``build_bbox_index``.
    """
    records, boxes = bbox_index
    low = np.array(row.box[:2]) - margin
    high = np.array(row.box[2:]) + margin
    intersects = ((boxes[:, :2] <= high) & (boxes[:, 2:] >= low)).all(axis=1)
    return [records[index] for index in np.flatnonzero(intersects)]


def build_bbox_index(records):
    return records, np.array([record.box for record in records]).reshape(-1, 4)


def find_nearby_pairs(left, right, margin=0.0):
    bbox_index = build_bbox_index(right)
    return [(row, other) for row in left for other in near(row, bbox_index, margin)]


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def write_table(folder, name, rows, part="part-0"):
    """Write tuples to a Parquet part file of an input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")


def create_geometry_df(spark, wkts, id_col="id", srid=0):
    """Create a geometry DataFrame from WKT strings, with IDs starting at 0."""
    table = pa.table(
        {
            id_col: pa.array(range(len(wkts)), pa.int64()),
            "wkt": pa.array(wkts, pa.string()),
        }
    )
    return parse_layer(spark.createDataFrame(table), srid).drop("wkt")


def tuples(frame):
    return list(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def count_rows_per_task(frame):
    """Return the row count of each non-empty partition, with AQE partition coalescing disabled."""
    conf = frame.sparkSession.conf
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    conf.set(coalesce_key, "false")
    try:
        return list(Counter(tuples(frame.selectExpr("spark_partition_id()"))).values())
    finally:
        conf.unset(coalesce_key)


def assert_rows_equal(frame, expected):
    """Assert that the rows match, including duplicates and ignoring order."""
    assert Counter(tuples(frame)) == Counter(map(tuple, expected))


def assert_rows_close_by_key(
    frame, expected, keys=1, tolerance=1e-6, ignore=lambda row: False
):
    """Assert that rows keyed by their first ``keys`` columns match, with a tolerance for floats."""
    rows = frame if isinstance(frame, list) else tuples(frame)
    assert len({row[:keys] for row in rows}) == len(rows)
    actual_by_key = {row[:keys]: row for row in rows if not ignore(row)}
    expected_by_key = {
        tuple(row[:keys]): tuple(row) for row in expected if not ignore(row)
    }
    assert actual_by_key.keys() == expected_by_key.keys()
    for key, row in expected_by_key.items():
        assert actual_by_key[key] == tuple(
            (
                pytest.approx(value, abs=tolerance, rel=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
