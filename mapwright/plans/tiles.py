"""Split the current map into tiles, partitioned so that any area can be read independently."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from mapwright.functions.wkt import to_wkt
from mapwright.operators.map_tiles import TILE_KEY, split_into_tiles
from mapwright.session import checkpoint
from mapwright.sources.map_layers import buildings, features, pois
from mapwright.sources.store import PARQUET, Store, Table

TILE_SIZE_METRES = 1000.0
# Tiles along each side of a sheet, the square block of tiles stored in one partition directory.
TILES_PER_SHEET = 32
SHEET_KEYS = ["sheet_x", "sheet_y"]
TILE_PIECE_SCHEMA = (
    "layer string, gid bigint, tile_x bigint, tile_y bigint, size double, wkt string, "
    "sheet_x bigint, sheet_y bigint"
)


def map_tile_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    side: float = TILE_SIZE_METRES,
) -> DataFrame:
    """Clip all six layers of the current map to tiles, then save and return the pieces.

    A piece's ``size`` is its area, its length, or 1 for a point. Use ``read_tiles`` to read the
    saved pieces.
    """
    layers = {"building": buildings(spark, data_dir), "poi": pois(spark, data_dir)}
    layer_dfs = [df.withColumn("layer", lit(name)) for name, df in layers.items()]
    layer_dfs.append(features(spark, data_dir))
    combined_df = reduce(
        DataFrame.union, (df.select("layer", "gid", "geom") for df in layer_dfs)
    )
    pieces_df = split_into_tiles(combined_df, ["layer", "gid"], side).withColumn(
        "wkt", to_wkt("geom")
    )
    partition_cols = {
        sheet_key: _sheet_index(col(tile_key))
        for sheet_key, tile_key in zip(SHEET_KEYS, TILE_KEY)
    }
    # Sorting spreads a dense sheet across many files, each covering a narrow range of tiles.
    sorted_df = checkpoint(pieces_df.drop("geom").withColumns(partition_cols)).orderBy(
        *SHEET_KEYS, *TILE_KEY, "gid"
    )
    return _get_tile_table(Store(spark, output)).replace(sorted_df).drop(*SHEET_KEYS)


def read_tiles(
    spark: SparkSession, output: str, x_range: range, y_range: range
) -> DataFrame:
    """Read the saved pieces whose ``tile_x`` and ``tile_y`` fall in the given ranges.

    Partition pruning and predicate pushdown limit the scan to the matching sheets and row groups.
    """
    pieces_df = _get_tile_table(Store(spark, output)).read()
    for sheet_key, tile_key, tile_range in zip(
        SHEET_KEYS, TILE_KEY, (x_range, y_range)
    ):
        min_tile = lit(tile_range.start)
        max_tile = lit(tile_range.stop - 1)
        partition_filter = col(sheet_key).between(
            _sheet_index(min_tile), _sheet_index(max_tile)
        )
        pieces_df = pieces_df.filter(
            partition_filter & col(tile_key).between(min_tile, max_tile)
        )
    return pieces_df.drop(*SHEET_KEYS)


def _get_tile_table(store: Store) -> Table:
    return store.table(
        "map_tiles", TILE_PIECE_SCHEMA, PARQUET._replace(partition_by=SHEET_KEYS)
    )


def _sheet_index(tile_index: Column) -> Column:
    return floor(tile_index / TILES_PER_SHEET)


JOBS = (map_tile_run,)
