"""Geographic positions, ``struct<lon, lat>``, and geodesic distances on the WGS 84 ellipsoid.

Distances use Vincenty's (1975) method. It fails to converge for nearly antipodal positions, where
the initial azimuth is found by bisection instead, following Karney (2013).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    atan,
    atan2,
    coalesce,
    cos,
    greatest,
    hypot,
    least,
    lit,
    radians,
    raise_error,
    sequence,
    signum,
    sqrt,
    struct,
    tan,
    try_divide,
    when,
)

from mapwright.functions import geometry as G
from mapwright.functions.arrays import let, let_all
from mapwright.functions.names import takes_name
from mapwright.functions.projection import WGS84, WGS84_ELLIPSOID, is_valid_lon_lat

GEOGRAPHY_TYPE = "struct<lon:double,lat:double>"

_FLATTENING = WGS84_ELLIPSOID.flattening
_ITERATIONS = 12
_BISECTIONS = 100
_SETTLED = 1e-13


def make_geography(lon: Column, lat: Column) -> Column:
    """Build a position from longitude and latitude in degrees; null if either is null."""
    position = struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"))
    return when(lon.isNotNull() & lat.isNotNull(), position)


@takes_name
def to_geography(point: Column) -> Column:
    """Convert a valid WGS 84 point to a position; raise an error for any other geometry."""
    lon, lat = G.point_x(point), G.point_y(point)
    is_valid = (
        (point["type"] == "POINT")
        & (point["srid"] == WGS84)
        & is_valid_lon_lat(lon, lat)
    )
    error = raise_error(f"Only a point in SRID {WGS84}, within range, is a position.")
    return when(is_valid, make_geography(lon, lat)).when(point.isNotNull(), error)


@takes_name
def may_be_within(position: Column, lon: float, lat: float, metres: float) -> Column:
    """Return a cheap bounding-box prefilter for positions within ``metres`` of a centre.

    The filter has no false negatives and few false positives.
    """
    min_radius = WGS84_ELLIPSOID.major * (1 - WGS84_ELLIPSOID.eccentricity_squared)
    lat_margin = math.degrees(metres / min_radius) * (1 + 1e-9)
    in_lat_range = position["lat"].between(lat - lat_margin, lat + lat_margin)
    if abs(lat) + lat_margin >= 90:
        return in_lat_range
    lon_margin = lat_margin / math.cos(math.radians(abs(lat) + lat_margin))
    return in_lat_range & (
        _longitude_difference(position["lon"], lit(lon)) <= lon_margin
    )


@takes_name
def distance_from(position: Column, lon: float, lat: float) -> Column:
    """Return the ``geodesic_distance`` from a fixed centre."""
    return geodesic_distance(position, make_geography(lit(lon), lit(lat)))


def geodesic_distance(left: Column, right: Column) -> Column:
    """Return the geodesic distance in metres between two positions; null if either is null."""

    def solve(dlon: Column, *lat_terms: Column) -> Column:
        arc = coalesce(
            _solve_by_iteration(dlon, *lat_terms), _solve_by_bisection(dlon, *lat_terms)
        )
        return when(dlon.isNotNull(), let(arc, _arc_length))

    # Swap and mirror so that the first position is the farther from the equator and south of it.
    left_lat, right_lat = left["lat"], right["lat"]
    lat1 = -greatest(F.abs(left_lat), F.abs(right_lat))
    lat2 = (
        -least(F.abs(left_lat), F.abs(right_lat)) * signum(left_lat) * signum(right_lat)
    )
    reduced_lats = [
        atan((1 - _FLATTENING) * tan(radians(angle))) for angle in (lat1, lat2)
    ]
    lat_terms = [func(angle) for angle in reduced_lats for func in (F.sin, cos)]
    return let_all(
        [radians(_longitude_difference(left["lon"], right["lon"])), *lat_terms], solve
    )


def _longitude_difference(lon: Column, other_lon: Column) -> Column:
    dlon = F.abs(lon - other_lon)
    return least(dlon, 360 - dlon)


def _make_arc(sigma: Column, sin_alpha: Column, cos_2sm: Column) -> Column:
    """Build an arc on the auxiliary sphere.

    ``sigma`` is its angular length, ``sin_alpha`` the sine of its azimuth at the equator, and
    ``cos_2sm`` the cosine of twice the angular distance from the equator to its midpoint.
    """
    return struct(
        sigma.alias("sigma"), sin_alpha.alias("sin_alpha"), cos_2sm.alias("middle")
    )


def _longitude_correction(arc: Column) -> Column:
    """Return an arc's longitude span on the auxiliary sphere minus its span on the ellipsoid."""
    sigma = arc["sigma"]
    sin_alpha = arc["sin_alpha"]
    cos_2sm = arc["middle"]
    cos2_alpha = 1 - sin_alpha * sin_alpha

    def compute_correction(c: Column) -> Column:
        periodic = (
            c * F.sin(sigma) * (cos_2sm + c * cos(sigma) * (2 * cos_2sm * cos_2sm - 1))
        )
        return (1 - c) * _FLATTENING * sin_alpha * (sigma + periodic)

    return let(
        _FLATTENING / 16 * cos2_alpha * (4 + _FLATTENING * (4 - 3 * cos2_alpha)),
        compute_correction,
    )


def _arc_length(arc: Column) -> Column:
    sigma = arc["sigma"]
    sin_alpha = arc["sin_alpha"]
    cos_2sm = arc["middle"]
    e2 = WGS84_ELLIPSOID.eccentricity_squared

    def evaluate_series(u2: Column) -> Column:
        a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
        b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
        sin, cos2_2sm = F.sin(sigma), cos_2sm * cos_2sm
        third_order = b / 6 * cos_2sm * (4 * sin * sin - 3) * (4 * cos2_2sm - 3)
        delta_sigma = (
            b
            * sin
            * (cos_2sm + b / 4 * (cos(sigma) * (2 * cos2_2sm - 1) - third_order))
        )
        return WGS84_ELLIPSOID.minor * a * (sigma - delta_sigma)

    return let((1 - sin_alpha * sin_alpha) * (e2 / (1 - e2)), evaluate_series)


def _solve_by_iteration(
    dlon: Column, sin1: Column, cos1: Column, sin2: Column, cos2: Column
) -> Column:
    """Find the arc between the positions by Vincenty's iteration; null if it does not converge."""

    def compute_arc(omega: Column) -> Column:
        def from_sigma(sin_sigma: Column, cos_sigma: Column) -> Column:
            def with_azimuth(sin_alpha: Column) -> Column:
                cos_2sm = cos_sigma - try_divide(
                    2 * sin1 * sin2, 1 - sin_alpha * sin_alpha
                )
                return _make_arc(
                    atan2(sin_sigma, cos_sigma), sin_alpha, coalesce(cos_2sm, lit(0.0))
                )

            sin_alpha = try_divide(cos1 * cos2 * F.sin(omega), sin_sigma)
            return let(coalesce(sin_alpha, lit(0.0)), with_azimuth)

        sin_sigma = hypot(cos2 * F.sin(omega), cos1 * sin2 - sin1 * cos2 * cos(omega))
        return let_all([sin_sigma, sin1 * sin2 + cos1 * cos2 * cos(omega)], from_sigma)

    def make_state(omega: Column, converged: Column, arc: Column) -> Column:
        return struct(
            omega.alias("omega"), converged.alias("settled"), arc.alias("arc")
        )

    def iterate(state: Column, _: Column) -> Column:
        def update(arc: Column) -> Column:
            return let(
                dlon + _longitude_correction(arc),
                lambda omega: make_state(
                    omega, F.abs(omega - state["omega"]) < _SETTLED, arc
                ),
            )

        return when(state["settled"], state).otherwise(
            let(compute_arc(state["omega"]), update)
        )

    null_double = lit(None).cast("double")
    return aggregate(
        sequence(lit(1), lit(_ITERATIONS)),
        make_state(
            dlon, null_double > 0, _make_arc(null_double, null_double, null_double)
        ),
        iterate,
        lambda state: when(
            state["settled"] & (state["omega"] <= math.pi), state["arc"]
        ),
    )


def _solve_by_bisection(
    dlon: Column, sin1: Column, cos1: Column, sin2: Column, cos2: Column
) -> Column:
    """Find the arc between the positions by bisection; longitude span is monotonic in azimuth."""
    # Clamp the start to just south of the equator to distinguish southbound from northbound arcs.
    clamped_sin1 = least(sin1, lit(-1e-15))

    def evaluate_midpoint(bounds: Column) -> Column:
        cos_azimuth = (bounds[0] + bounds[1]) / 2
        north1 = cos_azimuth * cos1
        sin_sq_diff = greatest((clamped_sin1 - sin2) * (clamped_sin1 + sin2), lit(0.0))

        def compute_arc_and_span(sin_alpha: Column, north2: Column) -> Column:
            sigma1 = atan2(clamped_sin1, north1)
            sigma2 = atan2(sin2, north2)
            omega = atan2(sin_alpha * sin2, north2) + atan2(
                -sin_alpha * clamped_sin1, north1
            )
            return let(
                _make_arc(sigma2 - sigma1, sin_alpha, cos(sigma1 + sigma2)),
                lambda arc: struct(
                    arc.alias("arc"), (omega - _longitude_correction(arc)).alias("span")
                ),
            )

        sin_azimuth = sqrt((1 - cos_azimuth) * (1 + cos_azimuth))
        return let_all(
            [sin_azimuth * cos1, sqrt(north1 * north1 + sin_sq_diff)],
            compute_arc_and_span,
        )

    def bisect(bounds: Column, _: Column) -> Column:
        mid = (bounds[0] + bounds[1]) / 2
        undershoots = evaluate_midpoint(bounds)["span"] < dlon
        return when(undershoots, array(bounds[0], mid)).otherwise(array(mid, bounds[1]))

    return aggregate(
        sequence(lit(1), lit(_BISECTIONS)),
        lit([-1.0, 1.0]).cast("array<double>"),
        bisect,
        lambda bounds: evaluate_midpoint(bounds)["arc"],
    )
