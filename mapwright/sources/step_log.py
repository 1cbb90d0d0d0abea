"""Audit log of each feed's progress, persisted after every step so it survives a failed run."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, when

from mapwright.sources.store import Store

log = logging.getLogger(__name__)

STEP_LOG_SCHEMA = (
    "run_no int, feed string, step string, status string, n_rows bigint, reason string, "
    "logged_at timestamp"
)


class StepLog:
    """Context manager that appends one run to the 'step_log' table under the next ``run_no``.

    Each entry is either 'done', with a row count, or 'failed', with a reason. A step's entries are
    submitted when it ends and written asynchronously while the next step starts.
    """

    def __init__(self, store: Store) -> None:
        self.table = store.table("step_log", STEP_LOG_SCHEMA)
        self.run_no = 1 + max(
            (int(tag.split("-")[0]) for tag in self.table.tags()), default=0
        )
        self._writer = ThreadPoolExecutor(1)
        self._writes: list[Future] = []

    def __enter__(self) -> StepLog:
        return self

    def __exit__(self, *_: object) -> None:
        self._writer.shutdown()
        for future in self._writes:
            future.result()

    def record(self, feeds_df: DataFrame, **steps: DataFrame) -> None:
        """Log the given steps for every feed in ``feeds_df``.

        Each step is a DataFrame with a ``feed`` column. A non-null ``reason`` marks the step as
        failed for that feed. Otherwise, each row adds ``n_rows`` to the feed's total, or 1 if that
        column is absent.
        """

        def build_step_counts(step: str, step_df: DataFrame) -> DataFrame:
            count_expr = "n_rows" if "n_rows" in step_df.columns else "1 AS n_rows"
            reason_expr = (
                "reason" if "reason" in step_df.columns else "string(NULL) AS reason"
            )
            zero_counts_df = feeds_df.selectExpr("feed", "0", "NULL")
            counts_df = step_df.selectExpr("feed", count_expr, reason_expr).union(
                zero_counts_df
            )
            return counts_df.withColumn("step", lit(step))

        reason = F.min("reason")
        entries_df = (
            reduce(
                DataFrame.union, (build_step_counts(*item) for item in steps.items())
            )
            .groupBy("feed", "step")
            .agg(
                when(reason.isNull(), "done").otherwise("failed").alias("status"),
                when(reason.isNull(), F.sum("n_rows")).alias("n_rows"),
                reason.alias("reason"),
            )
            .withColumns({"run_no": lit(self.run_no), "logged_at": current_timestamp()})
        )
        log.info("Run %d: %s ended.", self.run_no, " and ".join(steps))
        append_entries = partial(
            self.table.append, entries_df, "-".join([str(self.run_no), *steps])
        )
        self._writes.append(
            self._writer.submit(
                inheritable_thread_target(self.table.spark)(append_entries)
            )
        )

    @contextmanager
    def attempt(self, step: str, feeds_df: DataFrame) -> Iterator[None]:
        """If the block raises, log ``step`` as failed for all of ``feeds_df`` and re-raise."""
        try:
            yield
        except Exception as error:
            reason = f"{type(error).__name__}: {error}".splitlines()[0]
            self.record(
                feeds_df, **{step: feeds_df.select("feed", lit(reason).alias("reason"))}
            )
            raise
