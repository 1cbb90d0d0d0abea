"""Jobs that ingest raw customer feeds: ZIP archives and CSV files in one folder per feed."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    min_by,
    regexp_extract,
    size,
    when,
)

from mapwright.functions import customer_lines as text
from mapwright.functions.numbers import COORDINATE_TYPE
from mapwright.operators import feed_cleaning
from mapwright.operators.skew import lookup_join
from mapwright.plans import feeds
from mapwright.session import checkpoint, run_concurrently
from mapwright.sources.deliveries import read_source_files, read_source_lines
from mapwright.sources.step_log import StepLog
from mapwright.sources.store import COMPRESSED_CSV, Format, Store
from mapwright.sources.text_files import unpack_archives

NEW_FILE = "customers_new.zip"
OLD_FILE = "customers_old.csv"

STRICT_SCHEMA = (
    "file_path string, first_name string, last_name string, email string, "
    f"lat {COORDINATE_TYPE}, lon {COORDINATE_TYPE}"
)


def archive_error_reason() -> Column:
    """Return why a row of ``Unpacked.archives`` is not a valid feed file, or null if it is."""
    member_count_error = when(
        col("csv_members") != 1, "the archive has not exactly one .csv member"
    )
    return coalesce("problem", member_count_error)


def zip_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the numbered lines of all archived CSV files, and quarantine unreadable archives."""
    unpacked = unpack_archives(read_source_files(spark, data_dir, ".zip"))
    unreadable = unpacked.archives.select("file_path", "problem").dropna()
    Store(spark, output).table("archive_quarantine").replace(unreadable)
    return unpacked.lines()


def line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV data line with its field count and the count expected from the header."""
    lines = checkpoint(read_source_lines(spark, data_dir, ".csv"))
    line = col("line")
    is_header = col("line_no") == 1
    headers = lines.filter(is_header).select(
        "file_path", text.field_count(line).alias("expected_fields")
    )
    return lookup_join(lines.filter(~is_header), headers, ["file_path"]).select(
        "file_path",
        "line_no",
        "line",
        text.field_count(line).alias("field_count"),
        "expected_fields",
        text.raw_email(line).alias("third_field"),
    )


def csv_load_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV files into five typed columns, rejecting any file with a malformed record."""
    store = Store(spark, output)
    lines = read_source_lines(spark, data_dir, ".csv").filter(col("line_no") != 1)
    fields = text.csv_fields("line")
    error_reason = (
        when(fields.isNull(), "an open or stray quote")
        .when(size(fields) != len(text.FIELDS), "not five fields")
        .otherwise("a coordinate that is no number")
    )
    records = feed_cleaning.with_typed_fields(lines, fields)
    records = checkpoint(
        records.withColumn("fault", when(~col("is_typed"), error_reason)).drop("line")
    )
    rejected_files = store.table("refused_files").replace(
        records.filter(~col("is_typed"))
        .groupBy("file_path")
        .agg(
            F.min("line_no").alias("line_no"),
            min_by("fault", "line_no").alias("reason"),
        )
    )
    accepted = lookup_join(
        records, rejected_files.select("file_path"), ["file_path"], "left_anti"
    )
    return store.table("customer_records", STRICT_SCHEMA).replace(accepted)


def read_feed_folders(
    spark: SparkSession, data_dir: str, log: StepLog
) -> tuple[DataFrame, DataFrame]:
    """Return the feeds whose files exist and are readable, and their lines. Log the failed feeds.

    The previous file is period 0 and the new file is period 1.
    """
    path = col("file_path")
    pattern = r"(?s)\Afeeds/([^/]+)/(.+)"
    reason = col("reason")
    feed = regexp_extract(path, pattern, 1).alias("feed")
    file_name = regexp_extract(path, pattern, 2)
    files = read_source_files(spark, data_dir).filter(path.rlike(pattern))

    missing_reasons = (
        when(~bool_or(file_name == required), f"{required} is missing")
        for required in (NEW_FILE, OLD_FILE)
    )
    file_count = count_if(file_name.isin(NEW_FILE, OLD_FILE)).alias("n_rows")
    folders = files.groupBy(feed).agg(
        file_count, coalesce(*missing_reasons).alias("reason")
    )
    log.record(folders, fetch=folders)

    fetched_feeds = folders.filter(reason.isNull()).select("feed")
    new_files = files.filter(path.endswith(NEW_FILE) & (file_name == NEW_FILE))
    with log.attempt("unzip", fetched_feeds):
        archives, new_lines = unpack_archives(new_files)
        archive_errors = archives.select(feed, archive_error_reason().alias("reason"))
        unzip_results = checkpoint(fetched_feeds.join(archive_errors, "feed"))
    line_counts = new_lines.groupBy(feed).agg((F.max("line_no") - 1).alias("n_rows"))
    log.record(unzip_results, unzip=unzip_results.join(line_counts, "feed", "left"))

    # The previous file is only compared by raw line text, so its lines need no validation.
    old_lines = read_source_lines(spark, data_dir, OLD_FILE).filter(
        file_name == OLD_FILE
    )
    old_lines, new_lines = (
        lines.select(feed, lit(period).alias("period"), "line_no", "line", "header")
        for period, lines in enumerate(
            (old_lines.withColumn("header", lit(None)), new_lines)
        )
    )
    valid_feeds = unzip_results.filter(reason.isNull()).select("feed")
    return valid_feeds, lookup_join(
        old_lines.union(new_lines), valid_feeds, ["feed"], "left_semi"
    )


def run_feeds(
    store: Store, data_dir: str, run_time: datetime, export_format: Format
) -> DataFrame:
    """Run the steps of ``customer_feed_run``, exporting nearby customers in ``export_format``."""
    spark, status = store.spark, col("status")
    with StepLog(store) as log:
        valid_feeds, lines = read_feed_folders(spark, data_dir, log)
        with log.attempt("validate", valid_feeds):
            classified = feed_cleaning.with_status(lines).filter(col("period") == 1)
            parsed = checkpoint(feed_cleaning.with_new_customer_columns(classified))
        valid_lines = parsed.filter(status.isin("known", "new"))
        new_lines = parsed.filter(status == "new")
        log.record(valid_feeds, validate=valid_lines, subtract=new_lines)

        table = store.table("customers", f"feed string, {feeds.CUSTOMER_SCHEMA}")
        rejects = feed_cleaning.rejects(parsed, ["feed", "line_no"])
        with log.attempt("load", valid_feeds):
            customers, _ = run_concurrently(
                spark,
                lambda: table.replace(parsed.filter("is_loadable")),
                lambda: store.table(feeds.rejects_table_name(run_time)).replace(
                    rejects
                ),
            )
        log.record(valid_feeds, load=customers)

        counts = valid_feeds.join(
            feed_cleaning.count_lines_per_file(parsed, ["feed"]), "feed", "left"
        ).fillna(0)
        with log.attempt("report", valid_feeds):
            report = feeds.save_report(store, counts, ["feed"], run_time)
        log.record(valid_feeds, report=report)

        nearby = feeds.filter_near_centre(customers).select("feed", *feeds.NAME_COLUMNS)
        with log.attempt("search", valid_feeds):
            nearby = store.table("nearby_customers").replace(nearby)
        log.record(valid_feeds, search=nearby)

        with log.attempt("export", valid_feeds):
            exported = store.table("nearby_customers_csv", form=export_format).replace(
                nearby
            )
        log.record(valid_feeds, export=exported)
    return nearby


def customer_feed_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = feeds.RUN_TIME,
) -> DataFrame:
    """Run the customer pipeline end to end, from source files to the nearby customers export.

    Each feed is unzipped, validated, deduplicated and filtered to lines absent from its previous
    file. The rejects, customers and report are overwritten, and each step is appended to 'step_log'
    when it ends. A failed feed does not block the others.
    """
    return run_feeds(Store(spark, output), data_dir, run_time, COMPRESSED_CSV)


def customer_feed_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a failure and rerun of ``customer_feed_run``, and return each feed's step log.

    The first run fails at the export step because of an invalid compression codec. The second run
    repeats every step and succeeds.
    """
    store = Store(spark, output)
    invalid_format = COMPRESSED_CSV._replace(
        write_options={"compression": "unavailable"}
    )
    with suppress(IllegalArgumentException):
        run_feeds(store, data_dir, feeds.RUN_TIME, invalid_format)
    customer_feed_run(spark, data_dir, store.folder)
    return StepLog(store).table.read().drop("reason", "logged_at")


JOBS = (zip_ingest, line_scan, csv_load_strict, customer_feed_run, customer_feed_log)
