"""Check the physical plans of Spark actions and writes, including checkpoints."""

import re

from pyspark.sql.classic.dataframe import DataFrame

# Cartesian and nested loop joins, and row-at-a-time Python UDFs.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython"
)
ACTIONS = ("checkpoint", "collect", "count", "isEmpty", "toArrow")


def assert_scalable_plan(df):
    """Assert that the plan contains no unscalable operator and return the DataFrame."""
    # Omit fields so that even a plan with many geometry expressions prints quickly.
    plan = (
        df._jdf.queryExecution().sparkPlan().treeString(False, False, 0, False, False)
    )
    match = UNSCALABLE_OPERATOR_PATTERN.search(plan)
    assert not match, f"A plan holds a {match[0]}."
    return df


def install_plan_checks(monkeypatch):
    """Patch DataFrame actions and writes to fail on plans with unscalable operators."""

    def with_plan_check(action):
        return lambda df, *args, **kwargs: action(
            assert_scalable_plan(df), *args, **kwargs
        )

    for name in ACTIONS:
        monkeypatch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
    )


def get_physical_plan(df):
    """Return the physical plan as a string, including shuffle exchanges."""
    return df._jdf.queryExecution().executedPlan().toString()
