"""Tests on a sample town, drawing and feed that are small enough to verify by hand."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import lit

from mapwright.functions import geometry as G
from mapwright.functions.wkt import from_wkt
from mapwright.operators import overlay
from mapwright.plans import city_plan, customers, drawings, feeds
from mapwright.sources.map_layers import buildings
from tests.support import text
from tests.support.globe import CENTRE
from tests.support.odd_tables import HEADER
from tests.support.tables import (
    assert_rows_close_by_key,
    assert_rows_equal,
    tuples,
    write_table,
)

BUILDINGS = {
    "A": (8, 1.5, 10.5, 4),
    "B": (4, 5, 6, 7),
    "C": (3, 6, 5, 8),
    "D": (9, 8, 10, 9),
    "F": (1, 1, 2, 2),
}
ROADS = {"X": [(0, 4.5), (12, 4.5)], "Y": [(7.5, 0), (7.5, 10.5)]}


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("town")
    footprints = [
        (name, text.polygon([text.rectangle(*bbox)]))
        for name, bbox in BUILDINGS.items()
    ]
    roads = [(name, None, text.line(path)) for name, path in ROADS.items()]
    write_table(
        data_dir,
        "buildings",
        [(gid, 2019, "Toy", *row) for gid, row in enumerate(footprints, 1)],
    )
    write_table(
        data_dir,
        "map_features",
        [(gid, "road", "Toy", *row) for gid, row in enumerate(roads, 1)],
    )
    write_table(data_dir, "pois", [(1, 2019, "Toy", "K", None, text.point(6, 9.5))])
    return str(data_dir)


def test_road_length_and_building_areas(spark, town):
    assert_rows_equal(city_plan.total_road_length(spark, town), [(22.5,)])
    areas = sorted(tuples(city_plan.building_areas(spark, town)))
    assert [row[2:] for row in areas] == [
        ("A", 6.25),
        ("B", 4),
        ("C", 4),
        ("D", 1),
        ("F", 1),
    ]


def test_largest_buildings_breaks_ties_by_lowest_gid(spark, town):
    assert tuples(city_plan.largest_buildings(spark, town)) == [
        (1, "A", 10),
        (2, "B", 8),
    ]


def test_poi_distance_and_buildings_north_of_road(spark, town):
    distances_df = city_plan.building_poi_distance(spark, town, name="C")
    assert_rows_close_by_key(distances_df, [(3, 1, "Toy", math.sqrt(3.25))])
    north_df = city_plan.buildings_north_of_road(spark, town, road_name="X")
    assert_rows_equal(north_df.select("name"), ["B", "C", "D"])


def test_symmetric_difference_with_given_polygon(spark, town):
    site = from_wkt(lit(text.polygon([text.rectangle(4, 7, 6, 8)])))
    pairs_df = buildings(spark, town).filter("name = 'C'").withColumn("site", site)
    operation = overlay.symmetric_difference
    result_df = overlay.overlay_pairs(
        pairs_df, ["name"], "geom", "site", {"area": operation}, operation
    )
    assert_rows_equal(
        overlay.with_polygon_geometry(result_df).select("area", G.member_count("geom")),
        [(4, 2)],
    )


def test_shape_edit_run_is_idempotent(spark, tmp_path):
    plot_vertices = [
        (20, 20),
        (25, 25),
        (27, 24),
        (25, 22),
        (26, 21),
        (22, 19),
        (20.5, 19.5),
    ]
    wkt_by_name = {
        "bend": "CIRCULARSTRING(1 1,2 0,3 1)",
        "fence": text.line([(10, 17), (12, 13), (7, 15), (10, 17)]),
        "plot": text.line(plot_vertices),
        "masts": "MULTIPOINT(30 30 59,38 32 234)",
        "marker": f"GEOMETRYCOLLECTION({text.line([(1, 1), (3, 2)])},{text.point(4, 2)})",
    }
    write_table(
        tmp_path,
        "shapes",
        [(shape_id, 1, *row) for shape_id, row in enumerate(wkt_by_name.items())],
    )
    for _ in range(2):
        result_df = drawings.shape_edit_run(spark, str(tmp_path), str(tmp_path / "out"))
        assert_rows_close_by_key(result_df, [(1, 6, 180.895255771, 954.664523)])


def test_nearby_customers_uses_ellipsoidal_distance_at_radius_boundary(spark, tmp_path):
    # Synthetic customers located due north of the centre.
    near_line, boundary_line, far_line, existing_line = (
        f"{name},Lee,{name}@example.test,{lat},{CENTRE[0]}"
        for name, lat in (
            ("Ada", 41.5),
            ("Ben", 41.8498),
            ("Cy", 41.851),
            ("Fay", 41.4),
        )
    )
    lines_by_month = {
        date(2024, 10, 1): ["name", existing_line],
        date(2024, 11, 1): [
            HEADER,
            near_line,
            boundary_line,
            far_line,
            near_line,
            "Di,Lee,di@example,41,-75",
            "",
            existing_line,
        ],
    }
    rows = [
        ("shop", m, *line, None)
        for m, lines in lines_by_month.items()
        for line in enumerate(lines, 1)
    ]
    write_table(tmp_path, "feed_lines", rows)
    report_df = feeds.feed_load_report(spark, str(tmp_path)).filter(
        "month(feed_month) = 11"
    )
    assert report_df.first()[2:8] == (7, 4, 2, 1, 1, 3)
    distances_df = customers.geodesic_distance(spark, str(tmp_path)).select(
        "line_no", "distance_m"
    )
    assert_rows_close_by_key(
        distances_df, [(2, 11119.033), (3, 49970.261), (4, 50103.545)], tolerance=1e-3
    )
    nearby_df = customers.nearby_customers(spark, str(tmp_path))
    assert_rows_equal(nearby_df.select("first_name"), [("Ada",), ("Ben",)])
