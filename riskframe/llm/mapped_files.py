"""Build large read-only objects on executors and share them with all tasks without collecting them to the driver.

Each object is written to the shared directory, fetched once per executor through ``SparkFiles``, and memory-mapped.
Its arrays therefore use no private worker memory, and all workers on a machine share one copy.
"""

from __future__ import annotations

import mmap
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame

from riskframe.runtime import generate_shared_path, register_pickle_by_value
from riskframe.sources import filesystem

register_pickle_by_value(__name__)

_ALIGNMENT = 64


@dataclass
class SharedObjects:
    """An iterable, for use within a task, of the objects stored in the distributed files listed in ``names``."""

    names: list[str]

    def __iter__(self) -> Iterator[object]:
        return iter(self._objects)

    @cached_property
    def _objects(self) -> list[object]:
        return [_load_memory_mapped(SparkFiles.get(name)) for name in self.names]


def build_and_share(
    df: DataFrame, num_partitions: int, build: Callable[[pa.Table], object]
) -> SharedObjects:
    """Hash-partition the rows, build one object per non-empty partition, and distribute the objects to executors."""
    spark = df.sparkSession
    output_dir = generate_shared_path(df.sparkSession, "shared")
    serialized_df = df.repartition(num_partitions, *df.columns).mapInArrow(
        partial(_serialize, build), "content binary"
    )
    # The text writer preserves each value's raw bytes.
    serialized_df.selectExpr("STRING(content)").write.text(
        output_dir, compression="none"
    )
    part_files = (
        name
        for name in filesystem.list_names(spark, output_dir)
        if name.startswith("part-")
    )
    names = [
        name for name in part_files if filesystem.size(spark, f"{output_dir}/{name}")
    ]
    for name in names:
        spark.sparkContext.addFile(f"{output_dir}/{name}")
    return SharedObjects(names)


def _serialize(
    build: Callable[[pa.Table], object], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build the object and serialize it as a pickle followed by its out-of-band buffers at aligned offsets."""
    if batch_list := list(batches):
        buffers = []
        pickled = cloudpickle.dumps(
            build(pa.Table.from_batches(batch_list)),
            protocol=5,
            buffer_callback=buffers.append,
        )
        parts = [buffer.raw() for buffer in buffers]
        parts.insert(0, pickle.dumps((pickled, list(map(len, parts)))))
        padded = (
            chunk for part in parts for chunk in (part, bytes(-len(part) % _ALIGNMENT))
        )
        yield pa.record_batch({"content": [b"".join(padded)]})


def _load_memory_mapped(path: str) -> object:
    with open(path, "rb") as file:
        (pickled, sizes), offset = pickle.load(file), file.tell()
        content = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        buffers = []
    for size in sizes:
        offset += -offset % _ALIGNMENT + size
        buffers.append(content[offset - size : offset])
    return pickle.loads(pickled, buffers=buffers)
