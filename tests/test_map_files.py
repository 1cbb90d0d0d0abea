import math
import struct
from collections import Counter
from functools import cache, partial

from mapwright.functions.wkt import to_wkt
from mapwright.plans import map_files
from mapwright.sources.deliveries import read_source_files
from mapwright.sources.shapefiles import read_shapefiles
from mapwright.sources.store import Store
from tests.support import expected_maps, files, text
from tests.support.tables import LINES, Record, assert_rows_equal, write_table

CHANGE_LAYERS = [
    (year, name) for year in (2018, 2019) for name in ("buildings", "pois")
]
OTHER_LAYERS = ["land_use", "railways", "waterways", "street_nodes", "streets"]


@cache
def loaded_layers(tables):
    """Return the records of each successfully loaded layer, keyed by (area, year, layer)."""
    contents = {row.file_path: row.content for row in tables.rows("source_files")}
    layers = {}
    for stem in {path[:-4] for path in contents if path.startswith("maps/")}:
        records = files.read_layer(
            contents.get(f"{stem}.shp"), contents.get(f"{stem}.dbf"), tables.planar
        )
        _, area, year, name = stem.split("/")
        if records is not None:
            layers[area, int(year), name] = [
                Record(planar=tables.planar, gid=gid, srid=0, wkt=wkt, fields=fields)
                for gid, (wkt, fields) in enumerate(records, 1)
            ]
    return layers


def iter_complete_areas(tables, required_layers):
    """Return an (area, layer row getter) pair for each area that has all required layers."""
    layers = loaded_layers(tables)

    def get_rows(area, name, map_year=2019):
        return layers[area, map_year, name]

    areas = {
        area
        for area, _, _ in layers
        if all((area, *layer) in layers for layer in required_layers)
    }
    return [(area, partial(get_rows, area)) for area in areas]


def expected_area_counts(tables):
    for area, get_rows in iter_complete_areas(
        tables, CHANGE_LAYERS + [(2019, n) for n in OTHER_LAYERS]
    ):
        changed_buildings = expected_maps.find_changed_buildings(
            get_rows("buildings", 2018), get_rows("buildings")
        )
        change_counts = Counter(change for _, change in changed_buildings)
        stores = [
            row
            for row in get_rows("pois")
            if row.fields.get("type") == "Sporting Goods Store"
        ]
        line_layers = (
            [r for r in get_rows(name) if r.is_usable(LINES)]
            for name in ("railways", "waterways")
        )
        yield (
            area,
            change_counts["new"],
            change_counts["renovated"],
            len(
                expected_maps.find_new_points(get_rows("pois", 2018), get_rows("pois"))
            ),
            expected_maps.points_near_changes(get_rows).total(),
            sum(
                expected_maps.project_row(row) is not None
                for row in get_rows("streets")
            ),
            len(expected_maps.corridor_pairs(tables, get_rows("street_nodes"))),
            len(expected_maps.buffer_pairs(stores, get_rows("land_use"), 300)),
            len(expected_maps.intersecting_pairs(*line_layers)),
        )


def test_shapefile_ingest(spark, tables, tmp_path):
    records = [
        (layer, row) for layer, rows in loaded_layers(tables).items() for row in rows
    ]
    expected = [
        (*layer, row.gid, 0, row.wkt, "|".join(map("=".join, row.fields.items())))
        for layer, row in records
    ]
    assert_rows_equal(
        map_files.shapefile_ingest(spark, tables.path, str(tmp_path)), expected
    )
    nodes_df = (
        Store(spark, str(tmp_path))
        .table("street_nodes")
        .read()
        .select("node_id")
        .dropna()
    )
    assert_rows_equal(
        nodes_df,
        [
            (int(row.fields["node_id"]),)
            for _, row in records
            if "node_id" in row.fields
        ],
    )


def test_shapefile_change_report(spark, tables):
    counts = Counter(
        (area, point.fields.get("type"))
        for area, get_rows in iter_complete_areas(tables, CHANGE_LAYERS)
        for point in expected_maps.points_near_changes(get_rows).elements()
    )
    expected = [(*group, count) for group, count in counts.items()]
    assert_rows_equal(map_files.shapefile_change_report(spark, tables.path), expected)


def test_city_snapshot_run_and_restart(spark, tables, tmp_path):
    expected = list(expected_area_counts(tables))
    assert_rows_equal(
        map_files.city_snapshot_run(spark, tables.path, str(tmp_path)), expected
    )

    # Simulate interrupted writes by deleting the _SUCCESS markers.
    interrupted_tables = {"area_summary", "changed_buildings", "waterways"}
    for name in interrupted_tables:
        next((tmp_path / name).glob("*/_SUCCESS")).unlink()
    assert_rows_equal(
        map_files.city_snapshot_run(spark, tables.path, str(tmp_path)), expected
    )
    assert {
        path.parent.name for path in tmp_path.glob("*/00000002-full-*")
    } == interrupted_tables

    # A new input batch (empty here) starts a new run that reuses no output from the previous one.
    for name in ("source_files", "route_points"):
        write_table(tmp_path / "next", name, [])
    assert_rows_equal(
        map_files.city_snapshot_run(spark, str(tmp_path / "next"), str(tmp_path)), []
    )


def test_failed_layers_and_incomplete_areas_are_recorded(spark, built_tables, tmp_path):
    store = Store(spark, str(tmp_path))
    map_files.AreaMaps(
        store, read_source_files(spark, built_tables.path), list(map_files.LAYER_SPECS)
    )
    failed_layers = [
        ("no-dbf", 2019, "streets"),
        ("cut-shp", 2018, "buildings"),
        ("miscounted", 2019, "railways"),
    ]
    assert_rows_equal(
        store.table("failed_layers").read().select("area", "map_year", "layer"),
        failed_layers,
    )
    reasons = [
        (area, f"missing or failed: {year}/{layer}")
        for area, year, layer in failed_layers
    ]
    assert_rows_equal(store.table("incomplete_areas").read(), reasons)


def test_holes_are_assigned_to_shells_and_invalid_record_fails_layer(spark):
    def make_ring(low, high, clockwise):
        corners = text.rectangle(low, low, high, high)[:: -1 if clockwise else 1]
        return corners + corners[:1]

    outer_shell, outer_hole, inner_shell, inner_hole = (
        make_ring(n, 10 - n, n % 2 == 0) for n in range(4)
    )
    orphan_hole = make_ring(20, 21, False)
    shapes = [
        (5, [inner_hole, outer_shell, inner_shell, orphan_hole, outer_hole]),
        (0, []),
        (0, []),
        (5, [outer_shell]),
    ]
    # The second layer is intentionally invalid: its last ring is not closed.
    shapes_by_stem = {"good": shapes, "bad": [*shapes[:3], (5, [outer_shell[:-1]])]}
    rows = [
        (f"{stem}.shp", files.make_shp_bytes(layer_shapes))
        for stem, layer_shapes in shapes_by_stem.items()
    ]
    rows += [
        (f"{stem}.dbf", files.dbf(["NAME"], [["a"]] * 4, deleted={1}))
        for stem in shapes_by_stem
    ]
    layers_df, features_df = read_shapefiles(
        spark.createDataFrame(rows, ["file_path", "content"]), 2
    )

    def to_multipolygon_wkt(*polygons):
        return text.write(
            text.Shape("MULTIPOLYGON", [("POLYGON", rings) for rings in polygons])
        )

    expected = [
        to_multipolygon_wkt(
            [outer_shell, outer_hole], [inner_shell, inner_hole], [orphan_hole]
        ),
        None,
        to_multipolygon_wkt([outer_shell]),
    ]
    assert_rows_equal(features_df.select("gid", to_wkt("geom")), enumerate(expected, 1))
    assert_rows_equal(layers_df, [("good", None), ("bad", "a ring is not closed")])


def test_corrupt_shapefile_fails_only_its_own_layer(spark):
    line = (3, [[(0, 0), (1, 1)]])
    point = (1, [[(2, 3)]])

    def make_corrupt_shp(offset, value):
        content = bytearray(files.make_shp_bytes([line, point]))
        struct.pack_into("<I", content, 108 + offset, value)
        return bytes(content)

    # These files are intentionally corrupt, and each is named after its expected error message.
    corrupt_files = {
        "shape type 8 is not supported": make_corrupt_shp(0, 8),
        "a shape is cut off": make_corrupt_shp(40, 2**32 - 1),
        "a shape has vertices outside its runs": make_corrupt_shp(44, 1),
        "a shape has a run too short": files.make_shp_bytes([point, (3, [[(0, 0)]])]),
        "a coordinate is not a number": files.make_shp_bytes(
            [line, (1, [[(0, math.nan)]])]
        ),
    }
    dbf_bytes = files.dbf(["A", "B"], [["  a b ", "é"], [None, "?"]]).replace(
        b"?", b"\xff"
    )
    contents = {**corrupt_files, "sound": files.make_shp_bytes([line, point])}
    rows = [(f"{stem}.shp", content) for stem, content in contents.items()]
    rows += [(f"{stem}.dbf", dbf_bytes) for stem in contents]
    rows += [
        ("gone.shp", make_corrupt_shp(0, 8)),
        ("gone.dbf", files.dbf([], [[]] * 2, deleted={0, 1})),
    ]
    rows += [
        ("bare.shp", files.make_shp_bytes([(0, [])])),
        ("bare.dbf", files.dbf([], [[]])),
    ]
    layers_df, features_df = read_shapefiles(
        spark.createDataFrame(rows, ["file_path", "content"])
    )

    assert_rows_equal(
        layers_df,
        [
            *zip(corrupt_files, corrupt_files),
            ("sound", None),
            ("gone", None),
            ("bare", None),
        ],
    )
    fields_expr = "concat_ws('|', names, values) AS fields"
    assert_rows_equal(
        features_df.selectExpr("stem", "geom", fields_expr).withColumn(
            "geom", to_wkt("geom")
        ),
        [
            ("sound", "MULTILINESTRING((0 0,1 1))", "a|b|a b|é"),
            ("sound", "POINT(2 3)", "b|\ufffd"),
            ("bare", None, ""),
        ],
    )
