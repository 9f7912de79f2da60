"""Matrix operations on Arrow batches, to vectorize wide aggregations that SQL would compute column by column."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_FETCHED_PARTIAL_SUMS = 200_000
MAX_GATHERED_VALUES = 2**22


def as_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length double arrays to a matrix; null becomes NaN."""
    return pc.list_flatten(arrays).to_numpy(zero_copy_only=False).reshape(-1, width)


def group_into_lists(
    values: pa.Array, parent_indices: np.ndarray, size: int
) -> pa.Array:
    """Group values into ``size`` lists. The values must already be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(size + 1)).astype(np.int32), values
    )


def sum_over_batches(
    df: DataFrame,
    summand: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    partitions: int | None = None,
) -> np.ndarray:
    """Apply ``summand`` to each Arrow batch and sum the resulting arrays of the given ``shape``.

    Each task sums its own batches, and a shuffle merges the partial sums element-wise. The shuffle is
    skipped if ``partitions`` is given and the partial sums are small enough to collect on the driver.
    """
    size = math.prod(shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(summand, batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch([indices, total[indices]], ["cell", "value"])

    sums_df = df.mapInArrow(sum_partition, "cell bigint, value double")
    if partitions is None or partitions * size > MAX_FETCHED_PARTIAL_SUMS:
        sums_df = sums_df.groupBy("cell").sum("value")
    indices, values = (column.to_numpy() for column in sums_df.toArrow().columns)
    return np.bincount(indices, values, minlength=size).reshape(shape)


def sum_dense(
    df: DataFrame,
    summand: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    partitions: int,
    max_fetched: float = math.inf,
) -> np.ndarray:
    """Like :func:`sum_over_batches`, but for repeated aggregations over a known number of ``partitions``.

    Each task's partial sum is serialized as one binary value. Tree aggregation merges them with bounded
    fan-in until at most ``max_fetched`` remain for the driver to collect.
    """

    def sum_per_partition(
        batch_fn: Callable[[pa.RecordBatch], np.ndarray], input_df: DataFrame
    ) -> DataFrame:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"total": [sum(map(batch_fn, batches), np.zeros(shape)).tobytes()]}
            )

        return input_df.mapInArrow(sum_partition, "total binary")

    def merge(totals: Iterable[bytes | pa.Buffer]) -> np.ndarray:
        return sum(
            (np.frombuffer(total).reshape(shape) for total in totals), np.zeros(shape)
        )

    def merge_batch(batch: pa.RecordBatch) -> np.ndarray:
        return merge(total.as_buffer() for total in batch["total"])

    sums_df, fan_in = sum_per_partition(summand, df), max(
        2, MAX_GATHERED_VALUES // math.prod(shape)
    )
    while partitions > max(1, min(fan_in, max_fetched)):
        partitions = math.ceil(partitions / fan_in)
        keyed_df = sums_df.selectExpr(
            "total", f"spark_partition_id() % {partitions} AS receiver"
        )
        sums_df = sum_per_partition(
            merge_batch, keyed_df.repartitionById(partitions, "receiver")
        )
    # Unlike Arrow batches, collected rows are compressed in transit, so zero entries add little overhead.
    return merge(row.total for row in sums_df.collect())
