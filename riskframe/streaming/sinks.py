"""Exactly-once sinks for streams.

With a trigger ``interval`` such as ``"1 minute"``, a query keeps running. Without one, it processes
all available data and stops, which suits scheduled jobs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskframe.sources.upserts import UpsertTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_stream(
    stream: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log hides files from uncommitted batches."""
    return _create_stream_writer(stream, path, interval).format("parquet").start(path)


def upsert_stream(
    stream: DataFrame, table: UpsertTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate. Replaying a micro-batch is idempotent.

    Late rows are never dropped, so the state grows without bound. It is therefore kept on disk in
    RocksDB rather than on the executor heap, unless the session already configures a state store.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, f"batch-{batch_id}"):
            # A replayed batch must still be evaluated so that Spark commits the aggregation state.
            batch_df.write.format("noop").mode("append").save()

    with _use_rocksdb_state_store(stream.sparkSession):
        return (
            _create_stream_writer(stream, table.path, interval)
            .outputMode("update")
            .foreachBatch(upsert_batch)
            .start()
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset RocksDB settings. Queries copy the session config when they start."""
    unset_keys = [key for key in ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _create_stream_writer(
    stream: DataFrame, path: str, interval: str | None
) -> DataStreamWriter:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return stream.writeStream.option(
        "checkpointLocation", f"{path}.checkpoint"
    ).trigger(**trigger)
