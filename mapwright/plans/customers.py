"""Jobs over the loaded customers: proximity search, upserts, distinct counts and clustering."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    struct,
)

from mapwright.functions import customer_lines, geodesic
from mapwright.functions.numbers import COORDINATE_TYPE
from mapwright.operators.learning import fit_kmeans, nearest_centre
from mapwright.plans import feeds
from mapwright.session import checkpoint
from mapwright.sources.store import COMPRESSED_CSV, PARQUET, KeyedTable, Store
from mapwright.sources.tables import read_table

CURRENT_CUSTOMERS_SCHEMA = (
    "feed string, email_key string, first_name string, last_name string, "
    f"lat {COORDINATE_TYPE}, lon {COORDINATE_TYPE}, "
    "first_month date, last_month date, versions bigint, line_no bigint"
)

# Kilometres per degree around the search centre.
KM_PER_LON, KM_PER_LAT = 83.6, 111.1
CENTRE_TOLERANCE_KM = 0.4

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def nearby_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lon: float = feeds.CENTRE_LON,
    lat: float = feeds.CENTRE_LAT,
    metres: float = feeds.SEARCH_METRES,
    refresh: bool = True,
) -> DataFrame:
    """Store and export the names of the customers within ``metres`` of a centre.

    If ``refresh`` is false, a table stored by an earlier run is reused and exported unchanged.
    """
    store = Store(spark, output, resume=not refresh)
    find_nearby = partial(feeds.customers_within, spark, data_dir, lon, lat, metres)
    stored = store.save(
        "nearby_customers",
        lambda: find_nearby().select(*feeds.FILE_KEYS, *feeds.NAME_COLUMNS),
    )
    store.table("nearby_customers_csv", form=COMPRESSED_CSV).replace(stored)
    return stored


def geodesic_distance(
    spark: SparkSession,
    data_dir: str,
    lon: float = feeds.CENTRE_LON,
    lat: float = feeds.CENTRE_LAT,
) -> DataFrame:
    """Return each customer's spheroidal distance from a centre; null if the position is missing."""
    distance = geodesic.distance_from("position", lon, lat)
    return feeds.read_loadable_customers(spark, data_dir).select(
        *feeds.LINE, distance.alias("distance_m")
    )


def current_customers(store: Store) -> KeyedTable:
    """Return the table keyed by feed and email, with details from the latest month and line."""
    detail_cols = ["last_month", "line_no", *feeds.NAME_COLUMNS, "lat", "lon"]
    latest = F.max(struct(*detail_cols))
    merge_exprs = {name: latest[name] for name in detail_cols}
    merge_exprs |= {"first_month": F.min("first_month"), "versions": F.sum("versions")}
    return store.keyed_table(
        "current_customers",
        CURRENT_CUSTOMERS_SCHEMA,
        ["email_key", "feed"],
        merge_exprs,
    )


def upsert_monthly_customers(
    table: KeyedTable, customers: DataFrame, month: date
) -> None:
    """Upsert one month's customers into ``current_customers``, unless already applied.

    Only that month's rows are written, and months may arrive in any order.
    """
    updates = customers.filter(col("feed_month") == month).withColumns(
        {
            "email_key": lower("email"),
            "first_month": col("feed_month"),
            "last_month": col("feed_month"),
            "versions": lit(1),
        }
    )
    table.upsert(updates, revision=int(f"{month:%Y%m%d}"))


def customer_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one current row per feed and email by upserting each month in turn.

    The latest month is then replayed to simulate a duplicate delivery, which is a no-op.
    """
    store = Store(spark, output)
    loaded = feeds.read_loadable_customers(spark, data_dir).drop("position")
    # Partition by month so that each upsert also reads only its own rows.
    monthly_table = store.table(
        "monthly_customers", form=PARQUET._replace(partition_by=["feed_month"])
    )
    customers = monthly_table.replace(loaded)
    table = current_customers(store)
    months = feeds.collect_distinct_months(customers)
    for month in months + months[-1:]:
        upsert_monthly_customers(table, customers, month)
    return table.read().drop("line_no")


def approx_feed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines and estimate distinct emails per feed; a null feed is the grand total."""
    line = col("line")
    email = lower(customer_lines.raw_email(line))
    per_feed = checkpoint(
        read_table(spark, data_dir, "feed_lines")
        .filter((col("line_no") != 1) & customer_lines.is_valid(line))
        .groupBy("feed")
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg(email, SKETCH_BITS).alias("sketch"),
        )
    )
    overall = per_feed.agg(lit(None), F.sum("n_lines"), hll_union_agg("sketch"))
    return (
        per_feed.union(overall)
        .select("feed", "n_lines", hll_sketch_estimate("sketch").alias("n_customers"))
        .fillna(0)
    )


def customer_catchments(
    spark: SparkSession, data_dir: str, zones: int = 8
) -> DataFrame:
    """Cluster nearby customers into service zones with k-means, on a local planar projection."""
    nearby = feeds.customers_within(spark, data_dir)
    projected = checkpoint(
        nearby.select(
            *feeds.LINE,
            (KM_PER_LON * (col("position.lon") - feeds.CENTRE_LON)).alias("x_km"),
            (KM_PER_LAT * (col("position.lat") - feeds.CENTRE_LAT)).alias("y_km"),
        )
    )
    centres = fit_kmeans(projected, "x_km", "y_km", zones, CENTRE_TOLERANCE_KM)
    centre = nearest_centre("x_km", "y_km", centres)
    return projected.withColumn("centre", centre).selectExpr(
        *projected.columns,
        "centre.zone",
        "centre.x AS centre_x",
        "centre.y AS centre_y",
    )


JOBS = (
    nearby_customers,
    geodesic_distance,
    customer_upsert,
    approx_feed_customers,
    customer_catchments,
)
