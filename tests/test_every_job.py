"""Tests for invariants shared by all jobs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from mapwright.cli import find_jobs
from mapwright.session import checkpoint
from mapwright.sources.store import Store
from mapwright.sources.tables import SCHEMAS
from tests.support.tables import tuples, write_table

EMPTY_INPUT_TOTALS = {
    "total_road_length": [(None,)],
    "stores_near_land_use": [(0,)],
    "arc_free_buffer_area": [(0, None)],
    "approx_feed_customers": [(None, 0, 0)],
}


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    """Run every job on empty tables and return futures of the result rows, keyed by job name.

    The jobs spend most of their time waiting, so they run concurrently.
    """
    input_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(input_dir, name, [])

    def run_job(job):
        return tuples(job(spark, str(input_dir)))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, job) for name, job in find_jobs().items()}


@pytest.mark.parametrize("name", find_jobs())
def test_job_handles_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result() == EMPTY_INPUT_TOTALS.get(name, [])


@pytest.mark.parametrize("how", ["checkpoint", "store", "return"])
def test_cross_join_in_any_step_fails_plan_check(spark, how):
    cross_joined_df = spark.range(3).crossJoin(spark.range(3).toDF("other"))
    actions = {
        "checkpoint": checkpoint,
        "store": Store(spark).table("pairs").replace,
        "return": tuples,
    }
    with pytest.raises(AssertionError, match="A plan holds"):
        actions[how](cross_joined_df)
