"""Tests for the side outputs that jobs persist: quarantine tables, logs and constrained layers."""

from collections import Counter

import pytest

from mapwright.operators.constraints import ConstraintError, LayerConstraints
from mapwright.plans import city_plan, customers, drawings, feeds, routes, streets
from mapwright.sources.store import Store
from tests.support import expected_feeds, expected_maps, globe
from tests.support.tables import (
    assert_rows_close_by_key,
    assert_rows_equal,
    create_geometry_df,
    tuples,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def stored(store, name, *columns):
    return store.table(name).read().select(*columns)


def test_final_lines(spark, built_tables, store):
    feeds.feed_line_status(spark, built_tables.path, store.folder)
    new_lines = [
        row[:4]
        for row in expected_feeds.classify_monthly_files(built_tables)
        if row[4] == "new"
    ]
    assert_rows_equal(stored(store, "final_lines", *feeds.LINE, "line"), new_lines)


def test_nearby_customers_are_reused_unless_refreshed(spark, built_tables, store):
    def search(**options):
        return tuples(
            customers.nearby_customers(
                spark, built_tables.path, store.folder, **options
            )
        )

    initial_rows = search()
    assert Counter(search(metres=1.0, refresh=False)) == Counter(initial_rows)
    assert 0 < len(search(metres=1.0)) < len(initial_rows)


def test_street_srids_and_quarantine(spark, built_tables, store):
    streets.streets_reprojected(spark, built_tables.path, store.folder)
    rows = built_tables.rows("streets")
    assert_rows_equal(
        stored(store, "street_srids", "*"), Counter(row.srid for row in rows).items()
    )
    rejected = [
        (row.gid, row.wkt) for row in rows if not expected_maps.project_row(row)
    ]
    assert_rows_equal(stored(store, "streets_quarantine", "gid", "wkt"), rejected)


def test_shapes_quarantine(spark, built_tables, store):
    drawings.mixed_shapes(spark, built_tables.path, store.folder)
    rejected = [
        (row.id, "unreadable" if is_unreadable else "name_too_long")
        for row in built_tables.rows("shapes")
        if (is_unreadable := row.wkt is not None and not row.shape)
        or len(row.name or "") > 255
    ]
    assert_rows_equal(stored(store, "shapes_quarantine", "id", "reason"), rejected)


def test_city_plan_quarantines_and_constraints(spark, built_tables, store):
    def get_rejection_reason(row, type_name):
        if row.wkt is not None and not row.shape:
            return "unreadable"
        if row.shape and (row.shape.type != type_name or row.shape.has_z):
            return "wrong_type"
        return "name_too_long" if len(row.name or "") > 255 else None

    city_plan.city_plan_load(spark, built_tables.path, store.folder)
    for name, type_name, rows in (
        ("buildings", "POLYGON", built_tables.rows("buildings", map_year=2019)),
        ("roads", "LINESTRING", built_tables.rows("map_features", layer="road")),
        ("poi", "POINT", built_tables.rows("pois", map_year=2019)),
    ):
        rejected = [
            (row.gid, row.wkt, reason)
            for row in rows
            if (reason := get_rejection_reason(row, type_name))
        ]
        assert_rows_equal(
            stored(store, f"{name}_quarantine", "id", "wkt", "reason"), rejected
        )
        assert store.table(name).declaration() == LayerConstraints(
            "id", type_name, 0, "geometry"
        )


def test_input_points_quarantine_and_updated_constraints(spark, built_tables, store):
    routes.input_points_reprojected(spark, built_tables.path, store.folder)
    rows = built_tables.rows("route_points")
    rejected = [
        (row.route_id, row.seq)
        for row in rows
        if not globe.is_valid_lon_lat(row.lon, row.lat)
    ]
    assert_rows_equal(
        stored(store, "input_points_quarantine", "route_id", "seq"), rejected
    )
    assert store.table("input_points").declaration() == LayerConstraints(
        "id", "POINT", 3068
    )


def test_constraints_are_enforced_on_subsequent_writes(spark, store):
    def create_batch(wkt, srid, key_expr="id + 1"):
        return create_geometry_df(spark, ["POINT(0 0)", wkt], srid=srid).selectExpr(
            f"{key_expr} AS id", "geom"
        )

    store.table("spots").replace(
        create_batch(None, 4326, "-id"),
        declaration=LayerConstraints("id", "POINT", 4326),
    )
    with pytest.raises(ConstraintError, match="out_of_range"):
        store.table("spots").append(create_batch("POINT(181 0)", 4326))
    rows_before = tuples(
        streets.reproject_table(store.table("spots")).select("id", "geom.srid")
    )
    for invalid_df, expected_error in (
        (create_batch("POINT(9 50)", 4326), "wrong_srid"),
        (create_batch("LINESTRING(0 0,1 1)", 3068), "wrong_type"),
        (create_batch("POINT(1 2 3)", 3068), "wrong_type"),
        (create_batch("POINT(1 2)", 3068, "nullif(id, 0)"), "null_key"),
        (create_batch("POINT(1 2)", 3068, "7L"), "is no key"),
    ):
        for write in (store.table("spots").append, store.table("spots").replace):
            with pytest.raises(ConstraintError, match=expected_error):
                write(invalid_df)
    with pytest.raises(ConstraintError, match="is no key"):
        store.table("spots").append(create_batch("POINT(1 2)", 3068, "id"))
    assert_rows_equal(stored(store, "spots", "id", "geom.srid"), rows_before)
    store.table("spots").append(create_batch("POINT EMPTY", 3068))
    assert_rows_equal(stored(store, "spots", "id"), [(-1,), (0,), (1,), (2,)])


def test_declared_layer_run(spark, tables, store):
    stored_ids, expected = set(), []
    for load_number, declared_srid in ((1, 4326), (2, 3068)):
        for row in sorted(tables.rows("street_nodes"), key=lambda row: row.gid):
            shape = row.shape
            point = row.xy if row.is_usable() else None
            violations = {
                "unreadable": row.wkt is not None and not shape,
                "wrong_type": shape and (shape.type != "POINT" or shape.has_z),
                "wrong_srid": shape
                and (4326 if row.srid == 0 else row.srid) != declared_srid,
                "out_of_range": point
                and load_number == 1
                and not globe.is_valid_lon_lat(*point),
                "null_key": row.node_id is None,
                "duplicate_key": row.node_id in stored_ids,
            }
            status = next(
                (name for name, is_violated in violations.items() if is_violated),
                "stored",
            )
            position = None, None
            if status == "stored":
                stored_ids.add(row.node_id)
                position = (
                    globe.project(*point)
                    if point and load_number == 1
                    else point or position
                )
            expected.append((load_number, row.gid, status, *position))
    assert_rows_close_by_key(
        streets.declared_layer_run(spark, tables.path, store.folder), expected, 2, 1e-3
    )
    assert_rows_equal(
        stored(store, "junctions", "node_id"), [(node_id,) for node_id in stored_ids]
    )
