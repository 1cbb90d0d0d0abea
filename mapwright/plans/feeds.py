"""Jobs that clean monthly customer feeds, load new customers and write load reports."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat_ws,
    count_if,
    expr,
    format_string,
    lit,
    year,
)

from mapwright.functions.customer_lines import FIELDS
from mapwright.functions.geodesic import GEOGRAPHY_TYPE, may_be_within
from mapwright.functions.numbers import COORDINATE_TYPE
from mapwright.operators import feed_cleaning
from mapwright.session import checkpoint, run_concurrently
from mapwright.sources.store import TEXT, Store
from mapwright.sources.tables import read_table

FILE_KEYS = ["feed", "feed_month"]
LINE = [*FILE_KEYS, "line_no"]
NAME_COLUMNS = ["first_name", "last_name"]

FILE_KEY_SCHEMA = "feed string, feed_month date"
CUSTOMER_SCHEMA = (
    "line_no bigint, first_name string, last_name string, email string, "
    f"lat {COORDINATE_TYPE}, lon {COORDINATE_TYPE}, position {GEOGRAPHY_TYPE}"
)

# The centre and radius of the search for nearby customers.
CENTRE_LON = -75.67329768604034
CENTRE_LAT = 41.39988501005976
SEARCH_METRES = 50000.0

# A fixed default keeps reruns deterministic; a scheduler passes the actual run time.
RUN_TIME = datetime(2024, 12, 2, 6, 30)
# strftime formats for the run date and timestamp in names and logs, and for the report name.
DATE_STAMP = "%m%d%Y"
TIME_STAMP = "%Y%m%d%H%M%S"
REPORT_NAME = "CUSTOMERS_LOAD_%m%d%Y.dat"


def classify_monthly_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` to each line, comparing it with the feed's previous calendar month."""
    return feed_cleaning.with_status(_with_period(lines)).drop("period")


def _with_period(lines: DataFrame) -> DataFrame:
    month_index = 12 * year("feed_month") + F.month("feed_month") - 1
    return lines.select(*LINE, "line", month_index.alias("period"))


def _read_classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_monthly_lines(read_table(spark, data_dir, "feed_lines"))


def read_loadable_customers(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Read customers from all months' new, loadable lines, optionally filtered by ``predicate``."""
    lines = feed_cleaning.filter_new_lines(
        _with_period(read_table(spark, data_dir, "feed_lines")), predicate
    )
    lines = lines.withColumn(
        "feed_month", expr("make_date(period div 12, period % 12 + 1, 1)")
    )
    parsed = feed_cleaning.with_customer_columns(lines, col("line"))
    return parsed.filter("is_loadable").select(*LINE, *FIELDS, "position")


def customers_within(
    spark: SparkSession,
    data_dir: str,
    lon: float = CENTRE_LON,
    lat: float = CENTRE_LAT,
    metres: float = SEARCH_METRES,
) -> DataFrame:
    """Return loadable customers within a radius, filtering out distant rows before the shuffle."""
    candidates = read_loadable_customers(
        spark, data_dir, may_be_within("position", lon, lat, metres)
    )
    return feed_cleaning.radius_search(candidates, lon, lat, metres)


def filter_near_centre(customers: DataFrame) -> DataFrame:
    """Return the customers within the search radius, with their ``distance_m``."""
    return feed_cleaning.radius_search(customers, CENTRE_LON, CENTRE_LAT, SEARCH_METRES)


def rejects_table_name(run_time: datetime) -> str:
    return f"rejects_{run_time:{DATE_STAMP}}"


def build_load_report(counts: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run timestamp, report name and report text to ``count_lines_per_file`` output."""
    report_text = format_string(
        "Lines received: %d\nLines after cleaning: %d", "data_lines", "final_lines"
    )
    return counts.withColumns(
        {
            "run_stamp": lit(run_time.strftime(TIME_STAMP)),
            "report_name": lit(run_time.strftime(REPORT_NAME)),
            "report_text": report_text,
        }
    )


def save_report(
    store: Store, counts: DataFrame, file_keys: Sequence[str], run_time: datetime
) -> DataFrame:
    """Write the counts as a table and as a dated text report with one section per file."""
    report = store.table("load_report").replace(build_load_report(counts, run_time))
    section = concat_ws("\n", concat_ws(" ", *file_keys), "report_text", lit(""))
    text_df = report.sortWithinPartitions(*file_keys).select(section.alias("value"))
    store.table(run_time.strftime(REPORT_NAME), form=TEXT).replace(text_df)
    return report


def feed_line_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Classify data lines as 'invalid', 'duplicate', 'known' or 'new', and write them by status."""
    classified = checkpoint(_read_classified_lines(spark, data_dir))
    status = col("status")
    outputs = {
        "valid_lines": classified.filter(status.isin("known", "new")),
        rejects_table_name(run_time): classified.filter(
            status.isin("invalid", "duplicate")
        ),
        "final_lines": classified.filter(status == "new"),
    }
    valid, rejected, _ = Store(spark, output).save_all(**outputs)
    return valid.union(rejected)


def clean_customer_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the customer table with all new, loadable records, and write the rejects."""
    store = Store(spark, output)
    parsed = checkpoint(
        feed_cleaning.with_new_customer_columns(_read_classified_lines(spark, data_dir))
    )
    table = store.table("customers", f"{FILE_KEY_SCHEMA}, {CUSTOMER_SCHEMA}")
    customers, _ = run_concurrently(
        spark,
        lambda: table.replace(parsed.filter("is_loadable")),
        lambda: store.table(rejects_table_name(run_time)).replace(
            feed_cleaning.rejects(parsed, LINE)
        ),
    )
    return customers.selectExpr(
        *LINE, *FIELDS, "position.lon AS geo_lon", "position.lat AS geo_lat"
    )


def feed_load_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Report each file's line counts before and after cleaning, with the run timestamp."""
    counts = feed_cleaning.count_lines_per_file(
        _read_classified_lines(spark, data_dir), FILE_KEYS
    )
    return save_report(Store(spark, output), counts, FILE_KEYS, run_time)


def collect_distinct_months(df: DataFrame) -> list[date]:
    """Return the distinct ``feed_month`` values in ascending order."""
    return sorted(
        row.feed_month for row in df.select("feed_month").distinct().collect()
    )


class MonthlyLoader:
    """Resumable loader that processes feed lines one month at a time, oldest first.

    Each output table gets one append per month, tagged with that month. Only missing appends are
    written, so the load can be interrupted at any point: a restart completes a partially written
    month and skips the completed ones.
    """

    def __init__(
        self, lines: DataFrame, store: Store, run_time: datetime = RUN_TIME
    ) -> None:
        self.lines, self.run_time = lines, run_time
        counts_schema = ", ".join(
            f"{name} bigint" for name in feed_cleaning.STATUSES_BY_METRIC
        )
        schemas = {
            "customers": CUSTOMER_SCHEMA,
            "rejects": "line_no bigint, line string, reason string",
            "nearby": "first_name string, last_name string",
            "reports": f"{counts_schema}, run_stamp string, report_name string, report_text string",
        }
        self.tables = {
            name: store.table(name, f"{FILE_KEY_SCHEMA}, {columns}")
            for name, columns in schemas.items()
        }

    def steps(self) -> Iterator[tuple[date, list[str]]]:
        """Run the pending steps, yielding the month and the output names written after each."""
        for month in collect_distinct_months(self.lines):
            tag, outputs = month.isoformat(), None
            for step in (("rejects", "customers"), ("reports", "nearby")):
                pending = [name for name in step if not self.tables[name].has(tag)]
                if pending:
                    outputs = outputs or self._outputs(month)
                    writes = (
                        partial(self.tables[name].append, outputs[name], tag)
                        for name in pending
                    )
                    run_concurrently(self.lines.sparkSession, *writes)
                    yield month, pending

    def run(self) -> list[tuple[date, list[str]]]:
        """Run all pending steps, and return the month and output names of each."""
        return list(self.steps())

    def stored_counts(self) -> DataFrame:
        """Return the row count per source file in each output table."""
        labelled_dfs = (
            table.read().select(*FILE_KEYS, lit(name).alias("output"))
            for name, table in self.tables.items()
        )
        counts = (count_if(col("output") == name).alias(name) for name in self.tables)
        return reduce(DataFrame.union, labelled_dfs).groupBy(*FILE_KEYS).agg(*counts)

    def _outputs(self, month: date) -> dict[str, DataFrame]:
        feed_month = col("feed_month")
        two_month_lines = self.lines.filter(
            feed_month.between(add_months(lit(month), -1), month)
        )
        classified = classify_monthly_lines(two_month_lines).filter(feed_month == month)
        parsed = checkpoint(feed_cleaning.with_new_customer_columns(classified))
        return {
            "rejects": feed_cleaning.rejects(parsed, LINE),
            "customers": parsed.filter("is_loadable"),
            "reports": build_load_report(
                feed_cleaning.count_lines_per_file(parsed, FILE_KEYS), self.run_time
            ),
            "nearby": filter_near_centre(parsed.filter("is_loadable")),
        }


def customer_feed_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a failure and restart of ``MonthlyLoader``, and return stored row counts per file.

    The load is interrupted after writing the latest month's customers but before its reports. It
    is then resumed, and finally rerun, which should be a no-op.
    """
    lines = read_table(spark, data_dir, "feed_lines")
    store = Store(spark, output)
    latest_month = lines.agg(F.max("feed_month")).first()[0]
    for month, written in MonthlyLoader(lines, store).steps():
        if month == latest_month and "customers" in written:
            break
    MonthlyLoader(lines, store).run()
    rerun_loader = MonthlyLoader(lines, store)
    rerun_loader.run()
    return rerun_loader.stored_counts()


JOBS = (feed_line_status, clean_customer_feed, feed_load_report, customer_feed_restart)
