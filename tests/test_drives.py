import math
import random
from collections import defaultdict, deque
from itertools import product

import pytest

from mapwright.operators import shortest_paths
from mapwright.plans import routes
from tests.support import exact, expected_maps, globe
from tests.support.tables import POINTS, assert_rows_close_by_key

pytestmark = pytest.mark.also_on("sf0.01")


def shortest_path_costs(start, edges):
    """Return the minimum cost to each reachable node, using queue-based Bellman-Ford."""
    adjacency = defaultdict(list)
    costs = {start: 0.0}
    queue = deque([start])
    for source, *edge in edges:
        adjacency[source].append(edge)
    while queue:
        source = queue.popleft()
        for target, cost in adjacency[source]:
            if costs[source] + cost < costs.get(target, math.inf):
                costs[target] = costs[source] + cost
                queue.append(target)
    return costs


def test_route_drive_times(spark, tables):
    nodes = [
        (row.node_id, parts[0][0])
        for row in tables.rows("street_nodes")
        if row.node_id is not None and (parts := expected_maps.project_row(row, POINTS))
    ]

    def find_nearest_node(waypoint):
        point = globe.project(waypoint.lon, waypoint.lat)
        distances = [(math.dist(point, coords), node) for node, coords in nodes]
        min_distance, _ = min(distances)
        return min(
            node for distance, node in distances if distance <= min_distance + 1e-6
        )

    edges = []
    for row in tables.rows("streets"):
        endpoints, parts = (row.ref_in_id, row.nref_in_id), expected_maps.project_row(
            row
        )
        for edge, speed_limit, excluded_direction in (
            (endpoints, row.fr_speed_l, "T"),
            (endpoints[::-1], row.to_speed_l, "F"),
        ):
            if parts and None not in endpoints and row.dir_travel != excluded_direction:
                speed = speed_limit if speed_limit and speed_limit > 0 else 30
                edges.append((*edge, 3.6 * exact.length(exact.segments(parts)) / speed))
    expected = []
    for route, waypoints in expected_maps.waypoints_by_route(tables).items():
        start = find_nearest_node(waypoints[0])
        goal = find_nearest_node(waypoints[-1])
        expected.append(
            (route, start, goal, shortest_path_costs(start, edges).get(goal))
        )
    assert_rows_close_by_key(
        routes.route_drive_times(spark, tables.path), expected, tolerance=1e-3
    )


@pytest.mark.parametrize("nodes_per_cell", [60, 1000])
def test_shortest_paths_are_independent_of_graph_partitioning(
    spark, monkeypatch, nodes_per_cell
):
    monkeypatch.setattr(shortest_paths, "TRIPS_PER_TASK", 30)
    rng = random.Random(0)
    points = list(product(range(12), repeat=2))
    edges = [
        (source, target, float(rng.randrange(9)))
        for (source, source_point), (target, target_point) in product(
            enumerate(points), repeat=2
        )
        if math.dist(source_point, target_point) <= 1 and rng.random() < 0.7
    ]
    edges += [(0, 1, 99.0), (500, 501, 1.0)]
    trips = [(rng.randrange(144), rng.randrange(144)) for _ in range(120)] * 2
    trips += [(500, 501), (501, 500), (0, 500), (900, 900), (900, 1)]
    result_df = shortest_paths.compute_shortest_path_costs(
        spark.createDataFrame(edges, ["source", "target", "cost"]),
        spark.createDataFrame(
            [(n, 99.0 * x, 99.0 * y) for n, (x, y) in enumerate(points[:-5])],
            ["node", "x", "y"],
        ),
        spark.createDataFrame([*trips, (None, None)], ["start", "goal"]),
        nodes_per_cell,
    )
    costs = {
        (start, goal): shortest_path_costs(start, edges).get(goal)
        for start, goal in trips
    }
    assert_rows_close_by_key(
        result_df,
        [(*trip, cost) for trip, cost in costs.items() if cost is not None],
        2,
    )
