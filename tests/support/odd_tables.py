"""Generate small input tables that cover many edge cases.

All names, addresses, malformed text and corrupt files here are synthetic test data.
"""

import math
import random
import warnings
import zipfile
from datetime import UTC, date, datetime, timedelta

from tests.support import files, globe, text
from tests.support.sketches import GeometryGenerator
from tests.support.tables import write_table

ORIGIN = (-310_000.0, -315_000.0)
START_TIME = datetime(2024, 9, 1, tzinfo=UTC)
TOWNS = ["Velmora", "Velmora", "velmora ", "Oskel", None]
POI_TYPES = ["Sporting Goods Store", "sporting goods store", "Cafe", "", None]
NAMES = [
    None,
    None,
    None,
    "Town Hall",
    "town hall",
    "",
    " Mill",
    "Émile",
    "😀",
    "x" * 256,
    "ż" * 255,
]
HEADER = "first_name,last_name,email,lat,lon"
INVALID_WKTS = [
    None,
    "",
    "n/a",
    "POLYGON EMPTY",
    "POINT EMPTY",
    "LINESTRING EMPTY",
    "POINT(NaN 1)",
    "LINESTRING(1 2)",
    "POLYGON((0 0,1 0,1 1,0 1))",
    "POLYGON((0 0,1 0,1 1",
    "MULTIPOINT(1 2,3 4)",
    "CIRCULARSTRING(0 0,1 1,2 0)",
]


def write_edge_case_tables(folder):
    tables = {
        "buildings": buildings(1),
        "sites": sites(buildings(1)),
        "pois": pois(2),
        "map_features": map_features(3),
        "streets": streets(4),
        "street_nodes": street_nodes(5),
        "route_points": route_points(),
        "shapes": shapes(),
        "feed_lines": feed_lines(),
        "source_files": source_files(),
        **generate_football_tables(),
    }
    for name, rows in tables.items():
        rows = random.Random(0).sample(rows, len(rows))
        write_table(folder, name, rows[::2], "part-0")
        write_table(folder, name, rows[1::2], "part-1")


def buildings(seed, count=140):
    gen = GeometryGenerator(seed, size=160, step=0.25, origin=ORIGIN)
    footprints = []
    for gid in range(count):
        # Cluster some buildings and spread the rest across the map.
        gen.size, gen.step = (24, 0.375) if gid % 3 == 0 else (150, 10.0)
        footprints.append(gen.choice(footprints) if gid % 11 == 10 else gen.members())
    footprints[1] = [[gen.blob(40, 40, 12, 200), gen.blob(40, 40, 4, 50)]]
    rows = []
    for gid, members in enumerate(footprints):
        town = gen.choice(TOWNS)
        name = gen.choice(NAMES)
        old_wkt = text.polygon(*members)
        moved_wkt = text.polygon(*gen.choice(footprints))
        new_wkt = gen.choice(
            [
                old_wkt,
                old_wkt.lower(),
                gen.redrawn(members),
                gen.redrawn(members),
                moved_wkt,
                gen.polygon(),
            ]
        )
        for year, wkt in ((2018, old_wkt), (2019, old_wkt if gid == 1 else new_wkt)):
            if gen.random() < 0.92:
                town = town if gen.random() < 0.9 else gen.choice(TOWNS)
                rows.append(
                    (
                        gid,
                        year,
                        town,
                        name,
                        wkt if gen.random() < 0.93 else gen.choice(INVALID_WKTS),
                    )
                )
    distant_gen = GeometryGenerator(seed, size=4, origin=(5e5, 5e5))
    rows += [
        (count + n, 2018, None, None, distant_gen.tangle()) for n in range(count // 10)
    ]
    return [
        *rows,
        (-1, 2019, "Oskel", None, "POLYGON Z((9e5 0 1,9e5 4 1,900003 0 2,9e5 0 1))"),
    ]


def sites(building_rows):
    gen = GeometryGenerator(9, size=24, step=0.375, origin=ORIGIN)
    nested_rings = [
        gen.place(text.rectangle(-side, -side, side, side)) for side in (9000, 40)
    ]
    same_building_sites = [(0, gen.polygon()) for _ in range(20)]
    building_sites = [
        (
            gid,
            gen.choice(
                [
                    wkt,
                    wkt,
                    gen.polygon(),
                    text.polygon(nested_rings),
                    text.polygon(nested_rings[:1]),
                ]
            ),
        )
        for gid, *_, wkt in building_rows
    ]
    edge_cases = [
        (None, gen.polygon()),
        (9999, gen.polygon()),
        *((3, wkt) for wkt in INVALID_WKTS),
    ]
    return [
        (site_id, *row)
        for site_id, row in enumerate(
            same_building_sites * 2 + building_sites + edge_cases
        )
    ]


def pois(seed, count=300):
    gen = GeometryGenerator(seed, origin=ORIGIN)
    rows = []
    for gid in range(count):
        gen.size, gen.step = gen.choice([(40, 50.0), (16, 100.0), (14, 30.0)])
        old_wkt = gen.point()
        reformatted_wkt = old_wkt.replace("POINT(", "point ( ").replace(")", ".00 7)")
        for year, wkt in (
            (2018, old_wkt),
            (2019, gen.choice([old_wkt, reformatted_wkt, gen.point(), gen.point()])),
        ):
            if gen.random() < 0.9:
                name = gen.choice(
                    [*NAMES, 'a "b", c', "two\nlines", "cr\rlf\r\n", "back\\", '""']
                )
                wkt = wkt if gen.random() < 0.95 else gen.choice(INVALID_WKTS)
                rows.append(
                    (gid, year, gen.choice(TOWNS), name, gen.choice(POI_TYPES), wkt)
                )
    return rows


def map_features(seed, count=24):
    gen = GeometryGenerator(seed, size=30, step=50.0, origin=ORIGIN)
    coarse_gen = GeometryGenerator(seed, size=8, step=100.0, origin=ORIGIN)
    loop_vertices = gen.place((n, 40 + n % 3) for n in range(count))
    layers = {
        "land_use": [gen.polygon() for _ in range(count)]
        + [text.polygon([gen.blob(10, 10, 9, 300), gen.blob(10, 10, 2, 40)])],
        "road": [gen.line() for _ in range(2 * count)]
        + [text.line(gen.place([(3, 3), (3, 3)]))],
        "railway": [coarse_gen.line() for _ in range(count)]
        + [
            text.line(gen.sample(pair, 2))
            for pair in zip(loop_vertices, loop_vertices[1:] + loop_vertices[:1])
        ],
        "waterway": [coarse_gen.line() for _ in range(count // 2)]
        + [text.line(gen.walk(150, 1))],
    }
    return [
        (
            gid,
            layer,
            gen.choice(TOWNS),
            gen.choice(["High Street", *NAMES]),
            gen.choice(["park", "Park", None]),
            wkt,
        )
        for layer, wkts in layers.items()
        for gid, wkt in enumerate([*wkts, *wkts[:3], *INVALID_WKTS])
    ]


def _random_geometry_with_srid(gen, generate_wkt):
    """Return a random SRID and a geometry whose units usually match it."""
    srid = gen.choice([0, 0, 0, 4326, 4326, 3068, None, 999001])
    in_metres = srid == 3068 or gen.random() < 0.05
    gen.origin, gen.step = (
        ((-291_500.0, -248_700.0), 75.0) if in_metres else ((9.0, 50.0), 2**-10)
    )
    return srid, generate_wkt() if gen.random() < 0.9 else gen.choice(INVALID_WKTS)


def streets(seed, count=120):
    gen, rows = GeometryGenerator(seed, size=12), []
    for gid in range(count):
        speed = gen.choice([30, 50, 100, None])
        category = gen.choice(
            [{30: "7", 50: "6", 100: "3", None: "8"}[speed]] * 6 + ["5", None]
        )
        end_node_ids = [gen.choice([None, *range(-3, 130)]) for _ in "ab"]
        link_attrs = (
            gen.choice([None, *range(150)]),
            gen.choice(NAMES),
            *end_node_ids,
            gen.choice(["1", "4", None]),
        )
        travel_attrs = (
            category,
            speed,
            gen.choice([0, speed]),
            gen.choice(["B", "F", None]),
        )
        rows.append(
            (
                gid,
                *link_attrs,
                *travel_attrs,
                gen.choice(TOWNS),
                *_random_geometry_with_srid(gen, gen.line),
            )
        )
    return rows


def street_nodes(seed, count=300):
    gen = GeometryGenerator(seed, size=14)
    return [
        (gid, gid // 2, None, *_random_geometry_with_srid(gen, gen.point))
        for gid in range(count)
    ]


def route_points():
    gen = GeometryGenerator(6, size=12, step=2**-10, origin=(9.0, 50.0))
    paths = [gen.walk(gen.randint(1, 7), gen.choice([0, 1, 3, 3])) for _ in range(25)]
    paths += [path + path[:1] for path in paths[:5]]
    paths += [
        [(9.0, 50.0), (None, 50.0), (math.nan, 50.0), (181.0, 0.0), (12.0, 53.0)],
        [(9.0, 90.5)],
    ]
    rows = [
        (
            route_id,
            (index - 2) * (3000 if route_id % 2 else 1),
            lon,
            lat,
            START_TIME + timedelta(hours=gen.randrange(99)),
        )
        for route_id, path in enumerate(paths)
        for index, (lon, lat) in enumerate(path)
    ]
    return rows + rows[::4]


def shapes():
    gen = GeometryGenerator(7, size=8, step=2.5, origin=(100.0, -20.0))
    uncommon_wkts = [
        "COMPOUNDCURVE((0 1,1 1),\n CIRCULARSTRING(1 1,2 0,3 1),(3 1,0 1))",
        "GEOMETRYCOLLECTION(LINESTRING(1 2,1 6),CIRCULARSTRING(4 6,6 4,4 2))",
        "geometrycollection( POINTZ(3 3 5),POINT Z (7 4 2.5e-4))",
        "MULTIPOINT((1 2),3 4)",
        "LINESTRING(0 0 1,8 0 2,8 8 3)",
    ]

    def generate_split_ring():
        ring = gen.star(*gen.corner())
        parts = [
            ring[:3],
            ring[2:5][::-1],
            ring[4:] + gen.choice([[], ring[:1], ring[2:3]]),
        ]
        return text.line(*gen.sample(parts, 3))

    def pick_edge_case():
        return gen.choice(INVALID_WKTS + uncommon_wkts)

    generators_by_name = {
        "fence": [gen.line, gen.polygon, gen.anything, pick_edge_case],
        "plot": [
            gen.line,
            generate_split_ring,
            generate_split_ring,
            gen.anything,
            pick_edge_case,
        ],
    }
    rows = []
    for drawing_id in [None, *range(24)]:
        for name in gen.choices(["fence", "plot"], k=4) + [
            gen.choice(["Plot", *NAMES])
        ]:
            rows.append(
                (
                    drawing_id,
                    name,
                    gen.choice(
                        generators_by_name.get(name, [gen.anything, pick_edge_case])
                    )(),
                )
            )
    rows += [(99, "emblem", wkt) for wkt in INVALID_WKTS + uncommon_wkts]
    return [(3 * index, *row) for index, row in enumerate(rows)]


def generate_customer_lines(seed, count):
    choice = random.Random(seed).choice
    names = ["Ada", "Ada", " Ben ", "", '""', '"Cy ""C"""', '"Di, Jr"', 'E"d', "Żo"]
    emails = ["ada@example.test"] * 3 + [
        "ADA@Example.test",
        "b+c@x.example",
        "b@example",
        "",
    ]
    lon, lat = globe.CENTRE
    coords = [
        f"{lat},{lon}",
        f"41.8498,{lon}",
        f"41.851,{lon}",
        " +4.15e1 ,-75.6",
        '"41.2",-75.9',
    ]
    coords += [
        "90,0",
        "0,180",
        "0,-180",
        "-35,110",
        ",",
        "41.4,",
        "NaN,1",
        "91,0",
        "1",
        "1,2,3",
    ]
    coords += [f"41.{n},-75.{9 - n}" for n in range(1, 8)] + [
        "41.1234567890123456785,-75.5"
    ]
    lines = [
        f"{choice(names)},Lee,{choice(emails)},{choice(coords)}" for _ in range(count)
    ]
    return [*lines, *lines[: count // 5], "", HEADER]


def feed_lines():
    november = date(2024, 11, 1)
    december = date(2024, 12, 1)
    january = date(2025, 1, 1)
    extra_column_lines = [f"{line},gold" for line in generate_customer_lines(3, 10)]
    lines_by_feed_month = {
        ("webshop", november): [HEADER, *generate_customer_lines(1, 150)],
        ("webshop", december): [
            HEADER,
            *generate_customer_lines(1, 80),
            *generate_customer_lines(2, 150),
        ],
        ("webshop", january): [HEADER, *generate_customer_lines(1, 150)],
        ("gap", november): [HEADER, *generate_customer_lines(3, 20)],
        ("gap", january): [HEADER, *generate_customer_lines(3, 20)],
        ("headless", november): [None, *generate_customer_lines(4, 20)],
        ("headless", december): [HEADER, *generate_customer_lines(4, 30)],
        ("wide", november): [f"{HEADER},tier", *extra_column_lines],
        ("bare", november): ["Ada,Lee,ada@example.test,41.4,-75.6"],
        ("bare", december): ["Ada,Lee,ada@example.test,41.4,-75.6"] * 2,
    }
    return [
        (
            feed,
            month,
            line_number,
            line,
            START_TIME + timedelta(minutes=7 * line_number),
        )
        for (feed, month), lines in lines_by_feed_month.items()
        for line_number, line in enumerate(lines, 1)
        if line is not None
    ]


def source_files():
    def make_csv(lines, line_ending="\n"):
        return line_ending.join([HEADER, *lines]).encode()

    new_csv = make_csv(generate_customer_lines(1, 120), "\r\n")
    old_csv = make_csv(generate_customer_lines(1, 40)) + b"\n"
    uncompressed_zip = files.make_zip_archive(
        ("a.csv", new_csv), compression=zipfile.ZIP_STORED
    )
    with warnings.catch_warnings(action="ignore"):
        duplicate_member_zip = files.make_zip_archive(
            ("a.csv", new_csv), ("a.csv", new_csv)
        )
    well_formed_lines = [
        '"Di, ""D""",,"",1e2, -200 ',
        " Ada ,Lee,nobody,,",
        " Ada ,Lee,nobody,,",
    ]
    feeds = {
        "plain": (
            files.make_zip_archive(
                ("note.txt", b"hi"), ("a.csv", b"\xef\xbb\xbf" + new_csv)
            ),
            old_csv,
        ),
        "first": (uncompressed_zip, b""),
        "bytes": (
            files.make_zip_archive(
                (
                    "a.csv",
                    make_csv(["\r", ""]) + b"\xff\xe2\x82,x,a@b.test,41.4,-75.6\n",
                )
            ),
            make_csv([]),
        ),
        "hollow": (
            files.make_zip_archive(("a.csv", b"")),
            make_csv(well_formed_lines, "\r\n"),
        ),
        "orphan": (uncompressed_zip, None),
        "late": (None, make_csv([*well_formed_lines, 'a"b,c,d,1,2'])),
        "cut": (uncompressed_zip[:-30], make_csv([*well_formed_lines, "a,b,c,1e20,2"])),
        "flipped": (
            uncompressed_zip.replace(b"Ada", b"Ida", 1),
            make_csv([*well_formed_lines, 'a,b,c,"",2']),
        ),
        "repeated": (duplicate_member_zip, make_csv([*well_formed_lines, "", ""])),
        "two": (
            files.make_zip_archive(("a.csv", new_csv), ("b.csv", old_csv)),
            make_csv([*well_formed_lines, 'a,b,"c,1,2']),
        ),
        "none": (files.make_zip_archive(("a.CSV", new_csv)), b"\n\na,b"),
    }
    contents = {}
    for feed, (archive, previous_csv) in feeds.items():
        contents |= {
            f"feeds/{feed}/customers_new.zip": archive,
            f"feeds/{feed}/customers_old.csv": previous_csv,
        }
    for seed, area in enumerate(["north", "south", "no-dbf", "cut-shp", "miscounted"]):
        contents |= {
            f"maps/{area}/{name}": data
            for name, data in _generate_area_files(10 + seed).items()
        }
    contents["maps/no-dbf/2019/streets.dbf"] = None
    contents["maps/cut-shp/2018/buildings.shp"] = contents[
        "maps/cut-shp/2018/buildings.shp"
    ][:-9]
    contents["maps/miscounted/2019/railways.dbf"] = files.dbf(["NAME"], [["lone"]])
    return [
        (path, START_TIME, data) for path, data in contents.items() if data is not None
    ]


def _generate_area_files(seed):
    layers = {}
    for year in (2018, 2019):
        layer_rows = [row for row in buildings(seed, 9) if row[1] == year]
        layers[f"{year}/buildings"] = ["NAME"], [
            ((row[3] or "")[:9], row[4]) for row in layer_rows
        ]
        layer_rows = [row for row in pois(seed, 40) if row[1] == year]
        layers[f"{year}/pois"] = ["NAME", "TYPE"], [
            (None, row[4], row[5]) for row in layer_rows
        ]
    for name, layer in (
        ("land_use", "land_use"),
        ("railways", "railway"),
        ("waterways", "waterway"),
    ):
        layer_rows = [row[4:] for row in map_features(seed, 6) if row[1] == layer]
        layers[f"2019/{name}"] = ["KIND" if name == "land_use" else "NAME"], layer_rows
    layers["2019/street_nodes"] = ["NODE_ID"], [
        (row[1], row[4]) for row in street_nodes(seed, 40)
    ]
    layers["2019/streets"] = (
        ["LINK_ID", "FR_SPEED_L"],
        [(r[1], r[7], r[12]) for r in streets(seed, 20)],
    )
    contents = {}
    for stem, (fields, rows) in layers.items():
        contents[f"{stem}.shp"] = files.shp(
            [None if row[-1] in INVALID_WKTS else row[-1] for row in rows]
        )
        contents[f"{stem}.dbf"] = files.dbf(
            fields, [row[:-1] for row in rows], deleted={2}
        )
    return contents


def generate_football_tables():
    choice = random.Random(8).choice
    coach = "Orvik Brenzavel"
    teams = [
        ("POL", "Reds", coach),
        ("GER", "Reds", coach),
        ("ESP", None, None),
        ("IDL", "Idle", ""),
    ]
    team_codes = ["POL", "POL", "GER", "GER", "ESP", "ger", "POL ", "XXX", None]
    stadiums = ["National Stadium, Velmora", "national stadium, velmora", "Quay", None]
    match_dates = [date(2012, 6, 8), date(2012, 6, 9), None]
    players = ["Mario Ek", "Marion", "mario", " Mario", "Mário", "Ula", None]
    return {
        "football_teams": teams,
        "football_matches": [
            (
                match_id,
                choice(match_dates),
                choice(stadiums),
                choice(team_codes),
                choice(team_codes),
            )
            for match_id in range(1000, 1060)
        ],
        "football_goals": [
            (
                choice([None, *range(990, 1050)]),
                choice(team_codes),
                choice(players),
                choice([None, -1, 0, 10, 11]),
            )
            for _ in range(400)
        ],
    }
