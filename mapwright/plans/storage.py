"""Storage jobs: CSV export and write modes for existing tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from mapwright.session import run_concurrently
from mapwright.sources.map_layers import NEW_YEAR, OLD_YEAR
from mapwright.sources.store import COMPRESSED_CSV, Store, Table, TableExistsError
from mapwright.sources.tables import SCHEMAS, read_table

WRITE_MODES = ("create", "if_absent", "replace", "append")


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None, table: str = "pois"
) -> DataFrame:
    """Export a table as compressed CSV with headers, then read it back and return the result."""
    csv_table = Store(spark, output).table(
        f"{table}_csv", SCHEMAS[table], COMPRESSED_CSV
    )
    return csv_table.replace(read_table(spark, data_dir, table, spread=True))


def write_table(table: Table, df: DataFrame, mode: str) -> str:
    """Write in one of ``WRITE_MODES``, returning a status instead of raising if the table exists."""
    if mode == "replace":
        table.replace(df)
        return "replaced"
    if mode == "append":
        table.append(df)
        return "appended"
    if mode == "if_absent":
        previous_paths = table.current_paths()
        table.create_if_absent(lambda: df)
        return "skipped" if table.current_paths() == previous_paths else "created"
    if mode != "create":
        raise ValueError(f"The mode must be one of {WRITE_MODES}, not {mode!r}.")
    try:
        table.create(df)
    except TableExistsError:
        return "refused"
    return "created"


def table_write_modes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the new POIs to a table of old POIs in each write mode and count the resulting rows."""
    store = Store(spark, output)
    pois_df = read_table(spark, data_dir, "pois")
    old_df, new_df = (
        pois_df.filter(col("map_year") == year) for year in (OLD_YEAR, NEW_YEAR)
    )

    def apply_write_mode(mode: str) -> DataFrame:
        table = store.table(f"pois_{mode}", SCHEMAS["pois"])
        table.replace(old_df)
        outcome = write_table(table, new_df, mode)
        return table.read().withColumns({"mode": lit(mode), "outcome": lit(outcome)})

    result_dfs = run_concurrently(
        spark, *(partial(apply_write_mode, mode) for mode in WRITE_MODES)
    )
    grouped = reduce(DataFrame.union, result_dfs).groupBy(
        "mode", "outcome", "map_year", "poi_type"
    )
    return grouped.agg(count("*").alias("n_rows"))


JOBS = (csv_export_round_trip, table_write_modes)
