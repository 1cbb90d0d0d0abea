"""Streaming jobs for customer feed lines and archives.

Individual lines are validated without waiting for their header: a valid line has five fields.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when, window

from mapwright.functions import customer_lines
from mapwright.operators import feed_cleaning
from mapwright.operators.skew import lookup_join
from mapwright.plans import feeds
from mapwright.plans.feed_files import archive_error_reason
from mapwright.session import checkpoint, run_concurrently
from mapwright.sources.store import Store
from mapwright.sources.tables import stream_table
from mapwright.sources.text_files import unpack_archives
from mapwright.streaming.runner import run_available_batches

_LINE_KEY_SCHEMA = f"{feeds.FILE_KEY_SCHEMA}, line_no bigint"
_COUNT_COLUMNS = ("valid_lines", "invalid_lines", "duplicate_lines")


def _read_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = stream_table(spark, data_dir, "feed_lines").filter(col("line_no") != 1)
    return lines_df.withColumn("is_valid", customer_lines.is_valid("line"))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, since streaming ``dropDuplicates`` would shuffle every row."""
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def stream_feed_cleaning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate each feed's valid lines and quarantine the invalid ones.

    A duplicate can arrive arbitrarily late, so the state store retains every distinct valid line.
    """
    store = Store(spark, output)
    lines_df = _read_line_stream(spark, data_dir)
    distinct_table = store.table("distinct_lines", "feed string, line string")
    quarantine_table = store.table("invalid_lines", f"{_LINE_KEY_SCHEMA}, line string")
    is_valid = col("is_valid")
    valid_df = lines_df.filter(is_valid).select("feed", "line", is_valid)
    deduplicated_df = valid_df.mapInArrow(
        _deduplicate_batches, valid_df.schema
    ).dropDuplicates()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        distinct_table.append(batch_df.filter(is_valid), tag=str(batch_id))
        quarantine_table.append(batch_df.filter(~is_valid), tag=str(batch_id))

    combined_df = lines_df.filter(~is_valid).unionByName(
        deduplicated_df, allowMissingColumns=True
    )
    run_available_batches(combined_df, store, "feed_cleaning", write_batch)
    return distinct_table.read()


def stream_nearby_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return valid, loadable lines within the search radius with their distance, keeping duplicates."""
    store = Store(spark, output)
    table = store.table(
        "nearby_lines",
        f"{_LINE_KEY_SCHEMA}, first_name string, last_name string, distance_m double",
    )
    valid_df = _read_line_stream(spark, data_dir).filter("is_valid")
    nearby_df = feeds.filter_near_centre(
        feed_cleaning.with_customer_columns(valid_df, col("line")).filter("is_loadable")
    )
    run_available_batches(
        nearby_df.select(*feeds.LINE, *feeds.NAME_COLUMNS, "distance_m"),
        store,
        "nearby_customers",
        lambda batch_df, batch_id: table.append(batch_df, tag=str(batch_id)),
    )
    return table.read()


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count valid and invalid lines per feed and UTC hour of ``sent_at``, including late arrivals."""
    store = Store(spark, output)
    is_valid = col("is_valid")
    table = store.keyed_table(
        "hourly_quality",
        "feed string, hour_start timestamp, valid_lines bigint, invalid_lines bigint",
        ["feed", "hour_start"],
    )
    counts_df = (
        _read_line_stream(spark, data_dir)
        .groupBy("feed", window("sent_at", "1 hour"))
        .agg(
            count_if(is_valid).alias("valid_lines"),
            count_if(~is_valid).alias("invalid_lines"),
        )
        .withColumn("hour_start", col("window.start"))
    )
    run_available_batches(counts_df, store, "feed_quality", table.upsert, mode="update")
    return table.read()


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract and validate each delivered archive once, and return its status and line counts."""
    store = Store(spark, output)
    line_schema = "file_path string, line_no bigint, line string"
    valid_table = store.table("archive_lines", line_schema)
    rejects_table = store.table("archive_rejects", f"{line_schema}, status string")
    summary_table = store.table(
        "archives",
        "file_path string, status string, "
        + ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        archives_df, lines_df = unpack_archives(batch_df)
        has_failed = archive_error_reason().isNotNull()
        status = col("status")
        failed_df = archives_df.filter(has_failed).select("file_path")
        loaded_lines_df = lookup_join(
            lines_df.drop("member"), failed_df, ["file_path"], "left_anti"
        )
        per_archive_feed_df = loaded_lines_df.withColumns(
            {"feed": col("file_path"), "period": lit(0)}
        )
        classified_df = checkpoint(feed_cleaning.with_status(per_archive_feed_df))
        counts_df = archives_df.join(
            feed_cleaning.count_lines_per_file(classified_df, ["file_path"]),
            "file_path",
            "left",
        )
        outputs = {
            valid_table: classified_df.filter(status == "new"),
            rejects_table: classified_df.filter(status.isin("invalid", "duplicate")),
            summary_table: counts_df.select(
                "file_path",
                when(has_failed, "failed").otherwise("loaded").alias("status"),
                *(
                    when(~has_failed, coalesce(name, lit(0))).alias(name)
                    for name in _COUNT_COLUMNS
                ),
            ),
        }
        run_concurrently(
            spark,
            *(
                partial(table.append, df, str(batch_id))
                for table, df in outputs.items()
            ),
        )

    files_df = stream_table(spark, data_dir, "source_files").filter(
        col("file_path").endswith(".zip")
    )
    run_available_batches(files_df, store, "archive_ingest", write_batch)
    return summary_table.read()


JOBS = (
    stream_feed_cleaning,
    stream_nearby_customers,
    stream_feed_quality,
    stream_archive_ingest,
)
