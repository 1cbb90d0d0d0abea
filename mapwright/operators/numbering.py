"""Assign consecutive row numbers across a DataFrame without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from mapwright.session import checkpoint


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str = "id", start: int = 1
) -> DataFrame:
    """Prepend a column ``name`` of consecutive row numbers from ``start``, ordered by ``order``.

    Rows are range-partitioned and numbered within each partition. Offsets are derived from the
    partition counts, so only one row per partition is collected and broadcast. ``order`` should be
    unique, which also keeps the partitions balanced.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), "_number": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_number"), F.count("*")).collect()
    )
    start_ids = accumulate((count for _, _, count in partition_stats), initial=start)
    offsets = pa.table(
        {
            "_range": pa.array(
                [partition_id for partition_id, _, _ in partition_stats], pa.int32()
            ),
            "_shift": pa.array(
                [
                    start_id - min_id
                    for (_, min_id, _), start_id in zip(partition_stats, start_ids)
                ],
                pa.int64(),
            ),
        }
    )
    return sorted_df.join(
        broadcast(rows.sparkSession.createDataFrame(offsets)), "_range"
    ).select((col("_number") + col("_shift")).alias(name), *rows.columns)
