"""Input table schemas and readers.

Each table is a Parquet file or directory named ``NAME.parquet`` in a single data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapwright.sources.filesystem import Location, escape_glob

SCHEMAS = {
    "buildings": "gid bigint, map_year int, town string, name string, wkt string",
    "sites": "site_id bigint, building_gid bigint, wkt string",
    "pois": "gid bigint, map_year int, town string, name string, poi_type string, wkt string",
    "map_features": "gid bigint, layer string, town string, name string, kind string, wkt string",
    "streets": (
        "gid bigint, link_id bigint, st_name string, ref_in_id bigint, nref_in_id bigint, "
        "func_class string, speed_cat string, fr_speed_l int, to_speed_l int, dir_travel string, "
        "town string, srid int, wkt string"
    ),
    "street_nodes": "gid bigint, node_id bigint, town string, srid int, wkt string",
    "route_points": "route_id bigint, seq int, lon double, lat double, recorded_at timestamp",
    "shapes": "id bigint, drawing_id bigint, name string, wkt string",
    "feed_lines": "feed string, feed_month date, line_no bigint, line string, sent_at timestamp",
    "source_files": "file_path string, delivered_at timestamp, content binary",
    "football_teams": "id string, teamname string, coach string",
    "football_matches": "id bigint, mdate date, stadium string, team1 string, team2 string",
    "football_goals": "matchid bigint, teamid string, player string, gtime int",
}

# Typical size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 2**20


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name], spread)


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or directory, inferring the schema unless one is given.

    Set ``spread`` for expensive per-row work: a table too small to give every core a row group is
    repartitioned across all cores. Larger tables are never repartitioned.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(escape_glob(path))
    if spread:
        num_cores = spark.sparkContext.defaultParallelism
        num_files, total_bytes = Location(spark, path).extent()
        if num_files < num_cores and total_bytes < num_cores * ROW_GROUP_BYTES:
            return df.repartition(num_cores)
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Using a glob pattern lets the path refer to a single file as well as a directory.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}}}.parquet")
