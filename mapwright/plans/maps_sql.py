"""DuckDB reference queries for some map and storage jobs. Tests compare job output against them."""

_NUMBER_PATTERN = r"([-+]?(?:\d+\.?\d*|\.\d+)(?:e[-+]?\d+)?)"
_POINT_PATTERN = rf"(?i)^\s*POINT\s*(Z?)\s*\(\s*{_NUMBER_PATTERN}\s+{_NUMBER_PATTERN}(?:\s+{_NUMBER_PATTERN})?\s*\)\s*$"

NEW_POIS = f"""
WITH matched AS (
    SELECT *, regexp_extract(wkt, '{_POINT_PATTERN}', ['tag', 'x', 'y', 'z']) AS m FROM pois
), placed AS (
    SELECT *,
           CASE WHEN m.tag = '' OR m.z <> '' THEN try_cast(m.x AS DOUBLE) END AS x,
           try_cast(m.y AS DOUBLE) AS y
    FROM matched
)
SELECT gid, town, name, poi_type, wkt
FROM placed p
WHERE map_year = 2019
  AND NOT EXISTS (FROM placed o WHERE o.map_year = 2018 AND o.x = p.x AND o.y = p.y)
"""

INPUT_POINTS = """
SELECT row_number() OVER (ORDER BY route_id, seq) AS id, route_id, seq, 4326 AS srid, x, y
FROM (SELECT DISTINCT route_id, seq, lon AS x, lat AS y FROM route_points)
WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90
"""

STREET_COMPONENTS = """
WITH RECURSIVE links AS (
    SELECT ref_in_id AS node, nref_in_id AS other FROM streets
    UNION
    SELECT nref_in_id, ref_in_id FROM streets
), reach AS (
    -- Only a node with no lower neighbour can be the lowest of its component.
    SELECT node, node AS origin FROM links WHERE node IS NOT NULL
    GROUP BY node HAVING coalesce(min(other) >= node, true)
    UNION
    SELECT other, origin FROM reach JOIN links USING (node) WHERE other > origin
)
SELECT node AS node_id, min(origin) AS component_id,
       count(*) OVER (PARTITION BY min(origin)) AS n_nodes
FROM reach
GROUP BY node
"""

CSV_EXPORT_ROUND_TRIP = "SELECT gid, map_year, town, name, poi_type, wkt FROM pois"

TABLE_WRITE_MODES = """
WITH kept (mode, outcome, map_year) AS (
    VALUES ('create', 'refused', 2018), ('if_absent', 'skipped', 2018),
           ('replace', 'replaced', 2019), ('append', 'appended', 2018), ('append', 'appended', 2019)
)
SELECT mode, outcome, map_year, poi_type, count(*) AS n_rows
FROM pois JOIN kept USING (map_year)
GROUP BY ALL
"""
