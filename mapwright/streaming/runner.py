"""Run a streaming query until all available input has been processed."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mapwright.sources.store import Store

# Without a watermark, state is never evicted, so it must not be limited by the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SETTINGS_LOCK = threading.Lock()


def run_available_batches(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call ``write_batch`` with each pending micro-batch and its ID, checkpointing to the store."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is only committed for a fully consumed batch, so materialize it even if all writes are skipped.
        batch_df.persist().count()
        try:
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.folder}/progress/{checkpoint_name}")
        .trigger(availableNow=True)
    )
    with _temporary_defaults(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
        query = writer.start()
    query.awaitTermination()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    with _SETTINGS_LOCK:
        missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
