from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from mapwright import cli
from mapwright.operators.constraints import validate_primary_key
from mapwright.session import new_scratch_dir, get_shared_dir
from mapwright.sources.store import COMPRESSED_CSV, Store, Table, TableExistsError
from tests.support.tables import assert_rows_equal


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out [1]"))


def test_failed_write_preserves_previous_version(spark, store):
    table = store.table("numbers", "id bigint NOT NULL")
    table.create(spark.range(3))
    with pytest.raises(Exception, match="id must not be null"):
        table.replace(spark.range(100).selectExpr("nullif(id, 99) AS id"))
    assert_rows_equal(store.table("numbers").read(), [(0,), (1,), (2,)])
    assert_rows_equal(
        table.replace(table.read().withColumn("id", col("id") * 2)), [(0,), (2,), (4,)]
    )
    with pytest.raises(TableExistsError):
        table.create(spark.range(1))


def test_tagged_append_is_idempotent_after_compaction(spark, store):
    table = store.table("numbers", "id bigint")
    assert_rows_equal(table.read(), [])
    for tag in ("1", "1", "11"):
        table.append(spark.range(1), tag)
        table.compact()
    assert_rows_equal(table.read(), [(0,), (0,)])
    assert len(table.current_paths()) == 1


def test_auto_compaction_preserves_appended_and_upserted_rows(spark, store):
    table = store.table("numbers", "id bigint")
    keyed_table = store.keyed_table("last", "key int, id bigint", ["key"])
    for batch_id in range(30):
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        table.append(batch_df, str(batch_id))
        keyed_table.upsert(batch_df.withColumn("key", lit(batch_id % 4)), batch_id)
    assert_rows_equal(table.read(), [(batch_id,) for batch_id in range(30)])
    assert_rows_equal(keyed_table.read(), [(0, 28), (1, 29), (2, 26), (3, 27)])
    assert_rows_equal(
        keyed_table.read(among=spark.sql("VALUES (0), (2), (2)").toDF("key")),
        [(0, 28), (2, 26)],
    )
    assert len(table.current_paths()) == len(keyed_table.current_paths()) == 6


def test_append_rejects_schema_mismatch(spark, store):
    store.table("numbers").create(spark.range(1))
    with pytest.raises(AnalysisException):
        store.table("numbers").append(spark.range(1).toDF("other"))


def test_upsert_keeps_highest_revision_per_key(spark, store):
    table = store.keyed_table("totals", "name string, total int", ["name"])
    for revision, rows in (
        (2, "('a', 20), (NULL, 2)"),
        (1, "('a', 10), ('b', 1), (NULL, 1)"),
        (2, "('a', 0)"),
    ):
        table.upsert(spark.sql(f"VALUES {rows}").toDF("name", "total"), revision)
        table.compact()
    assert_rows_equal(table.read(), [("a", 20), ("b", 1), (None, 2)])


def test_csv_round_trips_edge_case_strings(spark, store):
    values = [
        None,
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        " a ",
        "\n",
        "\r",
        "a\r\nb",
        "#",
        "\ufeff",
        "\0",
    ]
    values += ["null", "first", "\t", "ż😀", 'a"', '"a', "x" * 10_000]
    rows = [(first, second) for first in values for second in values]
    table = store.table("texts", "first string, second string", COMPRESSED_CSV)
    assert_rows_equal(
        table.replace(spark.createDataFrame(rows, "first string, second string")), rows
    )


@pytest.mark.parametrize("key", ["id % 2", "nullif(id, 1)"])
def test_primary_key_must_be_unique_and_non_null(spark, key):
    with pytest.raises(ValueError, match="id is no key"):
        validate_primary_key(spark.range(3).selectExpr(f"{key} AS id"), "id")


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_dir(spark, "work")
    second = new_scratch_dir(spark, "work")
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_passes_options_and_writes_result(spark, built_tables, tmp_path):
    cli.main(
        [
            "match_by_id",
            built_tables.path,
            "--match-id",
            "1010",
            "--result",
            str(tmp_path),
        ]
    )
    assert_rows_equal(Table(spark, str(tmp_path)).read().select("id"), [(1010,)])
