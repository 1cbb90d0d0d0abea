"""Projection from WGS 84 longitude and latitude to the Soldner Berlin grid (EPSG:3068).

Positions are converted to geocentric coordinates, transformed by the inverse datum shift, converted
to latitude and longitude on the Bessel ellipsoid, and projected with the Cassini-Soldner series
(Snyder, 1987).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    atan2,
    coalesce,
    cos,
    forall,
    hypot,
    lit,
    radians,
    raise_error,
    sqrt,
    tan,
    transform,
    when,
    zip_with,
)

from mapwright.functions import geometry as G
from mapwright.functions.arrays import let, let_all
from mapwright.functions.names import takes_name

UNLABELLED, WGS84, SOLDNER_BERLIN = 0, 4326, 3068


class Ellipsoid(NamedTuple):
    major: float
    flattening: float

    @property
    def minor(self) -> float:
        return self.major * (1 - self.flattening)

    @property
    def eccentricity_squared(self) -> float:
        return self.flattening * (2 - self.flattening)


WGS84_ELLIPSOID = Ellipsoid(6378137.0, 1 / 298.257223563)
BESSEL_1841 = Ellipsoid(6377397.155, 1 / 299.1528128)

# Helmert transformation parameters (position vector convention) from the grid's datum to WGS 84.
DATUM_SHIFT_METRES = (598.1, 73.7, 418.2)
DATUM_ROTATION_ARCSECONDS = (0.202, 0.045, -2.455)
DATUM_SCALE_PPM = 6.7

# The projection origin in degrees, and its grid coordinates in metres.
ORIGIN_LONGITUDE = 13.62720366666667
ORIGIN_LATITUDE = 52.41864827777778
FALSE_EASTING, FALSE_NORTHING = 40000.0, 10000.0


def is_valid_lon_lat(lon: Column, lat: Column) -> Column:
    """Check that longitude and latitude, in degrees, are within range. Never returns null."""
    return coalesce(lon.between(-180, 180) & lat.between(-90, 90), lit(False))


@takes_name
def assume_wgs84(geom: Column) -> Column:
    """Set the SRID to WGS 84 if the geometry's SRID is unspecified (0)."""
    return G.with_srid(
        geom, when(geom["srid"] == UNLABELLED, WGS84).otherwise(geom["srid"])
    )


@takes_name
def is_projectable(geom: Column) -> Column:
    """Check whether the geometry is valid input for ``to_grid``. Never returns null."""
    in_range = forall(
        geom["parts"],
        lambda part: is_valid_lon_lat(array_min(part["xs"]), array_min(part["ys"]))
        & is_valid_lon_lat(array_max(part["xs"]), array_max(part["ys"])),
    )
    srid = geom["srid"]
    return coalesce((srid == SOLDNER_BERLIN) | ((srid == WGS84) & in_range), lit(False))


@takes_name
def to_grid(geom: Column) -> Column:
    """Reproject a geometry from WGS 84 to the Soldner Berlin grid.

    Geometries already in Soldner Berlin are returned unchanged. Any other SRID raises an error.
    """

    def project_part(part: Column) -> Column:
        return let(
            zip_with(part["xs"], part["ys"], grid_position),
            lambda vertices: G.make_part(
                part["kind"], vertices["x"], vertices["y"], part["zs"]
            ),
        )

    def project_geometry(geometry: Column) -> Column:
        parts = transform(geometry["parts"], project_part)
        return (
            when(
                geometry["srid"] == WGS84,
                G.make_geometry(geometry["type"], parts, SOLDNER_BERLIN),
            )
            .when(geometry.isNull() | (geometry["srid"] == SOLDNER_BERLIN), geometry)
            .otherwise(
                raise_error(f"Only SRID {WGS84} can be projected to {SOLDNER_BERLIN}.")
            )
        )

    return let(geom, project_geometry)


def grid_position(lon: Column, lat: Column) -> Column:
    """Project a WGS 84 position at height 0 to an (x, y) struct of easting and northing."""
    return let_all(
        [radians(lon), radians(lat)],
        lambda lam, phi: let_all(
            _to_geocentric(lam, phi),
            lambda *xyz: let_all(_to_grid_datum(*xyz), _project_geocentric),
        ),
    )


def _normal_radius(ellipsoid: Ellipsoid, phi: Column) -> Column:
    return ellipsoid.major / sqrt(
        1 - ellipsoid.eccentricity_squared * F.sin(phi) * F.sin(phi)
    )


def _to_geocentric(lam: Column, phi: Column) -> list[Column]:
    radius = _normal_radius(WGS84_ELLIPSOID, phi)
    axis_distance = radius * cos(phi)
    z_scale = radius * (1 - WGS84_ELLIPSOID.eccentricity_squared)
    return [axis_distance * cos(lam), axis_distance * F.sin(lam), z_scale * F.sin(phi)]


def _to_grid_datum(*wgs84_xyz: Column) -> list[Column]:
    rx, ry, rz = (math.radians(angle / 3600) for angle in DATUM_ROTATION_ARCSECONDS)
    forward_matrix = (1 + DATUM_SCALE_PPM / 1e6) * np.array(
        [[1, -rz, ry], [rz, 1, -rx], [-ry, rx, 1]]
    )
    x, y, z = (value - shift for value, shift in zip(wgs84_xyz, DATUM_SHIFT_METRES))
    return [a * x + b * y + c * z for a, b, c in np.linalg.inv(forward_matrix).tolist()]


def _project_geocentric(x: Column, y: Column, z: Column) -> Column:
    """Project geocentric coordinates to the grid, using Bowring's formula for the latitude."""
    major = BESSEL_1841.major
    minor = BESSEL_1841.minor
    e2 = BESSEL_1841.eccentricity_squared
    axis_distance = hypot(x, y)
    phi = let(
        atan2(z * major, axis_distance * minor),
        lambda beta: atan2(
            z + e2 / (1 - e2) * minor * F.sin(beta) ** 3,
            axis_distance - e2 * major * cos(beta) ** 3,
        ),
    )
    sin_lam0 = math.sin(math.radians(ORIGIN_LONGITUDE))
    cos_lam0 = math.cos(math.radians(ORIGIN_LONGITUDE))
    delta_lam = atan2(y * cos_lam0 - x * sin_lam0, x * cos_lam0 + y * sin_lam0)
    return let(phi, lambda latitude: _cassini_soldner(delta_lam, latitude))


def _meridian_arc(phi: Column | float, sin=F.sin) -> Column | float:
    e2 = BESSEL_1841.eccentricity_squared
    return BESSEL_1841.major * (
        (1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256) * phi
        - (3 * e2 / 8 + 3 * e2**2 / 32 + 45 * e2**3 / 1024) * sin(2 * phi)
        + (15 * e2**2 / 256 + 45 * e2**3 / 1024) * sin(4 * phi)
        - (35 * e2**3 / 3072) * sin(6 * phi)
    )


def _cassini_soldner(delta_lam: Column, phi: Column) -> Column:
    e2 = BESSEL_1841.eccentricity_squared
    equator_northing = FALSE_NORTHING - _meridian_arc(
        math.radians(ORIGIN_LATITUDE), math.sin
    )

    def evaluate_series(
        a: Column, tan_phi: Column, c: Column, radius: Column
    ) -> Column:
        t, a2 = tan_phi * tan_phi, a * a
        x_series = a * (1 - t * a2 * (1 / 6 + (8 - t + 8 * c) * a2 / 120))
        y_series = tan_phi * a2 * (1 / 2 + (5 - t + 6 * c) * a2 / 24)
        return G.vertex(
            FALSE_EASTING + radius * x_series,
            equator_northing + _meridian_arc(phi) + radius * y_series,
        )

    cos_phi = cos(phi)
    terms = [delta_lam * cos_phi, tan(phi), e2 / (1 - e2) * cos_phi * cos_phi]
    return let_all([*terms, _normal_radius(BESSEL_1841, phi)], evaluate_series)
