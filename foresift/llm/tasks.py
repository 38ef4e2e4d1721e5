"""Utilities for bounding memory use and caching models in Python tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from foresift.llm.arrays import lengths_to_offsets, chunk_ranges, run_offsets

CHUNK_BYTES = 1 << 21
TALLY_ROWS = 1 << 20

Built = TypeVar("Built")


def _value_offsets(values: pa.Array) -> np.ndarray:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return lengths_to_offsets(lengths.to_numpy())


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of at most ``size`` bytes in ``column``. An oversized row gets its own chunk."""
    for batch in batches:
        for start, end in chunk_ranges(_value_offsets(batch[column]), size):
            yield batch[start:end]


def chunk_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    column: str,
    size: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Like :func:`chunks`, but keep rows with equal keys together. Rows must be sorted by the numeric ``keys``."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        group_offsets = run_offsets(*(rows[key].to_numpy() for key in keys))
        *complete_ranges, last_range = chunk_ranges(
            _value_offsets(rows[column])[group_offsets], size
        )
        yield from (
            rows[group_offsets[start] : group_offsets[end]]
            for start, end in complete_ranges
        )
        pending = [rows[group_offsets[last_range[0]] :]]
    yield from pending


def partial_sum_by_key(
    parts: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Compute map-side partial sums of the non-key columns by ``keys`` in a bounded buffer, to reduce shuffle size."""

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        measures = [name for name in tables[0].column_names if name not in keys]
        grouped = pa.concat_tables(tables).group_by(list(keys), use_threads=False)
        totals = grouped.aggregate([(name, "sum") for name in measures])
        return totals.rename_columns({f"{name}_sum": name for name in measures}).select(
            tables[0].column_names
        )

    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(map(len, buffer)) > TALLY_ROWS:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > TALLY_ROWS // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        buffer = [sum_by_key(buffer)]
        yield from buffer.pop().to_batches()
    # The worker outlives the task, and Arrow's memory pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Built], *arguments
) -> Callable[[], Built]:
    """Return a getter for tasks that calls ``build(*arguments)`` once per Python worker and caches the result.

    The arguments are broadcast, so their size must be bounded. The result is cached for the lifetime of the broadcast.
    """
    cache_bc = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> Built:
        cache = cache_bc.value
        if "built" not in cache:
            cache["built"] = build(*cache["arguments"])
        return cache["built"]

    return get_or_build
