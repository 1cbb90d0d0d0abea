"""Reference projection and geodesics, computed numerically without the library's series expansions."""

import math

import numpy as np

MAJOR, FLATTENING = 6378137.0, 1 / 298.257223563
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
CENTRE = (-75.67329768604034, 41.39988501005976)

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)


def _integrate(integrand, low, high):
    return (
        float(integrand((high - low) / 2 * _NODES + (high + low) / 2) @ _WEIGHTS)
        * (high - low)
        / 2
    )


def is_valid_lon_lat(lon, lat):
    return lon is not None and lat is not None and abs(lon) <= 180 and abs(lat) <= 90


def project(lon, lat):
    lam, phi = math.radians(lon), math.radians(lat)
    radius = MAJOR / math.sqrt(1 - ECCENTRICITY_SQUARED * math.sin(phi) ** 2)
    parallel_radius = radius * math.cos(phi)
    ecef = [
        parallel_radius * math.cos(lam),
        parallel_radius * math.sin(lam),
        radius * (1 - ECCENTRICITY_SQUARED) * math.sin(phi),
    ]
    rotation = np.radians(np.array([0.202, 0.045, -2.455]) / 3600)
    local = target = (np.array(ecef) - [598.1, 73.7, 418.2]) / (1 + 6.7e-6)
    for _ in range(2):
        local = target - np.cross(rotation, local)
    x, y, z = local.tolist()

    a = 6377397.155
    e2 = (2 - 1 / 299.1528128) / 299.1528128
    for _ in range(8):
        nu = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
        phi = math.atan2(z + e2 * nu * math.sin(phi), math.hypot(x, y))
    meridian_arc = _integrate(
        lambda p: a * (1 - e2) / (1 - e2 * np.sin(p) ** 2) ** 1.5,
        math.radians(52.41864827777778),
        phi,
    )
    delta_lon = math.remainder(
        math.atan2(y, x) - math.radians(13.62720366666667), math.tau
    )
    w = delta_lon * math.cos(phi)
    t = math.tan(phi) ** 2
    c = e2 * math.cos(phi) ** 2 / (1 - e2)
    return (
        40000 + nu * (w - t * w**3 / 6 - (8 - t + 8 * c) * t * w**5 / 120),
        10000
        + meridian_arc
        + nu * math.tan(phi) * (w**2 / 2 + (5 - t + 6 * c) * w**4 / 24),
    )


def solve_direct_geodesic(lon, lat, azimuth, angle):
    """Return the endpoint and length of a geodesic of ``angle`` radians on the auxiliary sphere."""
    beta = math.atan((1 - FLATTENING) * math.tan(math.radians(lat)))
    sin0 = math.sin(azimuth) * math.cos(beta)
    cos0 = math.hypot(math.cos(azimuth), math.sin(azimuth) * math.sin(beta))
    start = math.atan2(math.sin(beta), math.cos(azimuth) * math.cos(beta))
    end = start + angle

    def arc_scale(sigma):
        return np.sqrt(
            1
            + ECCENTRICITY_SQUARED
            / (1 - ECCENTRICITY_SQUARED)
            * cos0**2
            * np.sin(sigma) ** 2
        )

    def omega(sigma):
        return math.atan2(sin0 * math.sin(sigma), math.cos(sigma))

    lon_integral = _integrate(
        lambda s: (2 - FLATTENING) / (1 + (1 - FLATTENING) * arc_scale(s)), start, end
    )
    delta_lon = omega(end) - omega(start) - FLATTENING * sin0 * lon_integral
    cos_end_beta = math.hypot(cos0 * math.cos(end), sin0)
    return (
        math.remainder(lon + math.degrees(delta_lon), 360),
        math.degrees(math.atan2(cos0 * math.sin(end), (1 - FLATTENING) * cos_end_beta)),
        MAJOR * (1 - FLATTENING) * _integrate(arc_scale, start, end),
    )


def distance_from_centre(lon, lat):
    """Return the geodesic distance from ``CENTRE`` by iteratively refining a great-circle estimate."""

    def to_unit_vector(lon, lat):
        lam = math.radians(lon - CENTRE[0])
        phi = math.radians(lat)
        return np.array(
            [
                math.cos(phi) * math.cos(lam),
                math.cos(phi) * math.sin(lam),
                math.sin(phi),
            ]
        )

    up = to_unit_vector(*CENTRE)
    north = to_unit_vector(CENTRE[0], CENTRE[1] + 90)
    estimate = target = to_unit_vector(lon, lat)
    for _ in range(60):
        horizontal_norm = math.hypot(estimate[1], estimate @ north)
        *endpoint, metres = solve_direct_geodesic(
            *CENTRE,
            math.atan2(estimate[1], estimate @ north),
            math.atan2(horizontal_norm, estimate @ up),
        )
        residual = target - to_unit_vector(*endpoint)
        if np.abs(residual).max() < 1e-13:
            return metres
        estimate = estimate + residual
    raise ArithmeticError(f"{lon}, {lat} is too close to the centre's antipode.")
