import re
from itertools import product

import pytest

from mapwright.plans import feed_files
from mapwright.sources.deliveries import read_source_files, read_source_lines
from mapwright.sources.store import Store
from mapwright.sources.text_files import unpack_archives
from tests.support import expected_feeds as expected
from tests.support import files
from tests.support.tables import assert_rows_equal, tuples


def get_file_contents(tables, suffix=""):
    rows = tables.rows("source_files")
    return {
        row.file_path: row.content for row in rows if row.file_path.endswith(suffix)
    }


def index_by_line_number(lines):
    return dict(enumerate(lines, 1))


def archive_lines(tables):
    return [
        (path, member, line_no, line)
        for path, content in get_file_contents(tables, ".zip").items()
        for member, lines in (files.csv_members(content) or {}).items()
        for line_no, line in enumerate(lines, 1)
    ]


def get_pipeline_results(tables):
    """Return the expected nearby customers and failed feeds."""
    contents = get_file_contents(tables)
    nearby_customers = []
    failed_feeds = []
    for feed in {path.split("/")[1] for path in contents if path.startswith("feeds/")}:
        members = (
            files.csv_members(contents.get(f"feeds/{feed}/customers_new.zip", b""))
            or {}
        )
        old_csv = contents.get(f"feeds/{feed}/customers_old.csv")
        if old_csv is None or len(members) != 1:
            failed_feeds.append((feed,))
            continue
        lines = index_by_line_number(*members.values())
        for line_no, status in expected.classify_lines(
            lines, index_by_line_number(files.split_lines(old_csv))
        ).items():
            if status == "new" and expected.is_nearby(lines[line_no]):
                nearby_customers.append(
                    (feed, *expected.parse_customer(lines[line_no])[:2])
                )
    return nearby_customers, failed_feeds


def test_zip_ingest(spark, tables, tmp_path):
    assert_rows_equal(
        feed_files.zip_ingest(spark, tables.path, str(tmp_path)), archive_lines(tables)
    )
    archives = get_file_contents(tables, ".zip").items()
    unreadable_paths = [
        (path,) for path, content in archives if files.csv_members(content) is None
    ]
    quarantine_df = Store(spark, str(tmp_path)).table("archive_quarantine").read()
    assert_rows_equal(quarantine_df.select("file_path"), unreadable_paths)


def test_lines_do_not_depend_on_block_size(spark, built_tables):
    archives_df = read_source_files(spark, built_tables.path).filter(
        "file_path LIKE '%.zip'"
    )
    assert_rows_equal(
        unpack_archives(archives_df, block_bytes=2).lines(), archive_lines(built_tables)
    )


def test_line_scan(spark, tables):
    def count_fields(line):
        return len(line.split(",")) if line else 0

    expected_rows = []
    for path, content in get_file_contents(tables, ".csv").items():
        lines = files.split_lines(content)
        for line_no, line in enumerate(lines[1:], 2):
            third_field = [*line.split(","), None, None][2]
            expected_rows.append(
                (
                    path,
                    line_no,
                    line,
                    count_fields(line),
                    count_fields(lines[0]),
                    third_field,
                )
            )
    assert_rows_equal(feed_files.line_scan(spark, tables.path), expected_rows)


def test_csv_load_strict(spark, tables, tmp_path):
    def parse_record(line):
        fields = re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', line)
        unquoted = [
            f[1:-1].replace('""', "") if re.fullmatch('".*"', f) else f for f in fields
        ]
        return None if '"' in "".join(unquoted) else expected.parse_fields(fields)

    expected_rows, rejected_files = [], []
    for path, content in get_file_contents(tables, ".csv").items():
        records = [parse_record(line) for line in files.split_lines(content)[1:]]
        if None in records:
            rejected_files.append((path, records.index(None) + 2))
        else:
            expected_rows += [(path, *values) for values in records]
    assert_rows_equal(
        feed_files.csv_load_strict(spark, tables.path, str(tmp_path)), expected_rows
    )
    assert_rows_equal(
        Store(spark, str(tmp_path)).table("refused_files").read().drop("reason"),
        rejected_files,
    )


def test_customer_feed_run(spark, tables, tmp_path):
    nearby_customers, failed_feeds = get_pipeline_results(tables)
    assert_rows_equal(
        feed_files.customer_feed_run(spark, tables.path, str(tmp_path)),
        nearby_customers,
    )
    log_df = Store(spark, str(tmp_path)).table("step_log").read()
    assert_rows_equal(log_df.filter("status = 'failed'").select("feed"), failed_feeds)


def test_customer_feed_log_persists_after_failed_run(spark, tables, tmp_path):
    contents = get_file_contents(tables)
    expected_rows = []
    for feed in {path.split("/")[1] for path in contents if path.startswith("feeds/")}:
        new_zip, old_csv = (
            contents.get(f"feeds/{feed}/customers_{suffix}")
            for suffix in ("new.zip", "old.csv")
        )
        members = files.csv_members(new_zip or b"") or {}
        step_counts = (
            {"fetch": None}
            if None in (new_zip, old_csv)
            else {"fetch": 2, "unzip": None}
        )
        if step_counts["fetch"] and len(members) == 1:
            lines = index_by_line_number(*members.values())
            statuses = expected.classify_lines(
                lines, index_by_line_number(files.split_lines(old_csv))
            )
            new_lines = [
                lines[line_no]
                for line_no, status in statuses.items()
                if status == "new"
            ]
            step_counts |= {
                "unzip": len(statuses),
                "validate": sum(
                    status in ("known", "new") for status in statuses.values()
                ),
                "subtract": len(new_lines),
                "load": sum(
                    expected.parse_customer(line) is not None for line in new_lines
                ),
                "report": 1,
                **dict.fromkeys(
                    ["search", "export"], sum(map(expected.is_nearby, new_lines))
                ),
            }
        for run_no, (step, count) in product((1, 2), step_counts.items()):
            count = None if (run_no, step) == (1, "export") else count
            expected_rows.append(
                (run_no, feed, step, "failed" if count is None else "done", count)
            )
    assert_rows_equal(
        feed_files.customer_feed_log(spark, tables.path, str(tmp_path)), expected_rows
    )

    log_entries = (
        Store(spark, str(tmp_path))
        .table("step_log")
        .read()
        .orderBy("logged_at")
        .collect()
    )
    assert all(
        bool(entry.reason) == (entry.status == "failed") for entry in log_entries
    )
    assert [entry.run_no for entry in log_entries] == sorted(
        entry.run_no for entry in log_entries
    )
    assert (log_entries[0].step, log_entries[-1].step) == ("fetch", "export")


@pytest.fixture
def inbox(built_tables, tmp_path):
    """Write the contents of the source_files table to a directory and return its path."""
    input_dir = tmp_path / "in box+1"
    for path, content in get_file_contents(built_tables).items():
        (input_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / path).write_bytes(content)
    return str(input_dir)


def test_line_numbers_are_continuous_across_file_splits(spark, built_tables, inbox):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    expected_rows = tuples(read_source_lines(spark, built_tables.path, ".csv"))
    assert_rows_equal(read_source_lines(session, inbox, ".csv"), expected_rows)


def test_customer_feed_run_is_idempotent_on_directory_input(
    spark, built_tables, inbox, tmp_path
):
    (nearby_customers, _), output_dir, row_counts = (
        get_pipeline_results(built_tables),
        str(tmp_path / "out"),
        [],
    )
    for _ in range(2):
        assert_rows_equal(
            feed_files.customer_feed_run(spark, inbox, output_dir), nearby_customers
        )
        table_names = "customers", "rejects_12022024", "load_report", "nearby_customers"
        row_counts.append(
            [
                Store(spark, output_dir).table(name).read().count()
                for name in table_names
            ]
        )
    assert row_counts[0] == row_counts[1]
