import math
from collections import Counter, defaultdict

import pytest

from mapwright.plans import railways
from tests.support import exact, text
from tests.support.expected_maps import intersecting_pairs
from tests.support.tables import assert_rows_close_by_key, components, tuples


def find_crossing_pairs(tables):
    pairs = intersecting_pairs(tables.features("railway"), tables.features("waterway"))
    return {(rail.gid, water.gid): (rail, water) for rail, water in pairs}


@pytest.mark.also_on("sf0.001")
def test_rail_water_crossings(spark, tables, planar):
    pairs, expected = find_crossing_pairs(tables), []
    for key, (rail, water) in pairs.items():
        points, shared_segments = exact.intersection(rail.shape, water.shape)
        xs, ys = zip(*points.union(*shared_segments))
        bbox = map(float, (min(xs), min(ys), max(xs), max(ys)))
        expected.append((*key, len(points), exact.length(shared_segments), *bbox))
    rows = tuples(railways.rail_water_crossings(spark, tables.path))
    assert_rows_close_by_key([row[:-1] for row in rows], expected, keys=2)
    for row in rows:
        assert planar.read(row[-1]).getLength() == pytest.approx(row[3])
        for vertex in text.read(row[-1]).vertices:
            point = planar.read(text.point(*vertex))
            assert all(line.geom.distance(point) < 1e-6 for line in pairs[row[:2]])


def test_overlay_union(spark, tables, planar):
    pairs = find_crossing_pairs(tables)
    rows = tuples(railways.overlay_union(spark, tables.path))
    assert sorted(row[:2] for row in rows) == sorted(pairs)
    lengths = {}
    for line in {line for pair in pairs.values() for line in pair}:
        segments = exact.segments(line.shape.runs)
        lengths[line] = exact.length(set(exact.pieces(segments, segments)))
    for *key, length, wkt in rows:
        (rail, water), union = pairs[tuple(key)], planar.read(wkt)
        shared_length = exact.length(exact.intersection(rail.shape, water.shape)[1])
        assert length == pytest.approx(lengths[rail] + lengths[water] - shared_length)
        assert union.getLength() == pytest.approx(length)
        assert text.read(wkt).type in ("LINESTRING", "MULTILINESTRING")
        assert planar.meets_only_at_ends(union)


def test_merge_lines(spark, tables):
    parts = {
        (row.gid, member): coords
        for row in tables.features("railway")
        for member, coords in enumerate(row.shape.flat().runs, 1)
        if len(set(coords)) > 1
    }
    keys_by_endpoint = defaultdict(list)
    parts_by_component = defaultdict(list)
    for key, coords in parts.items():
        keys_by_endpoint[coords[0]].append(key)
        keys_by_endpoint[coords[-1]].append(key)
    for key, component in components(
        parts, (keys for keys in keys_by_endpoint.values() if len(keys) == 2)
    ).items():
        parts_by_component[component].append(parts[key])

    rows = tuples(railways.merge_lines(spark, tables.path))
    assert sorted(row[:2] for row in rows) == sorted(parts_by_component)
    for gid, member, count, length, is_closed, wkt in rows:
        source_parts, (merged,) = parts_by_component[gid, member], text.read(wkt).runs
        edges = Counter(map(frozenset, exact.segments(source_parts)))
        assert Counter(map(frozenset, exact.segments([merged]))) == edges
        assert (count, is_closed) == (len(source_parts), merged[0] == merged[-1])
        assert math.isclose(length, exact.length(exact.segments(source_parts)))
