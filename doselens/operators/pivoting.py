"""Pivot long-format readings to one dense array per key, scaling to tens of thousands of columns.

Spark's built-in ``pivot`` creates a column per position, and ``collect_list`` would shuffle and sort
every cell. Instead, each task pre-aggregates its readings into arrays of sums per key. The shuffle
then moves arrays rather than cells, and repeated readings of a key are combined map-side.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doselens.operators.frames import fits_one_task
from doselens.session import task_cells

# Approximate memory footprint of one reading during grouping, in dense matrix cells.
_CELLS_PER_READING = 8

# Both steps stream their input. Larger chunks of readings or cells would use more memory for no benefit.
_MAX_READINGS_PER_CHUNK = 200_000

# Vectors are shuffled in short segments to bound the size of each Arrow batch.
_SEGMENT_WIDTH = 64

Batches = Iterable[pa.RecordBatch]


def pivot_mean_vectors(
    readings: DataFrame, keys: Sequence[str], width_expr: str, filler: float | None
) -> DataFrame:
    """Pivot (keys, position, value) readings to one ``vector`` per key, holding the mean value at each position.

    Args:
        readings: Long-format cells, possibly with duplicates. Only the value may be null.
        keys: The columns that identify a vector.
        width_expr: SQL expression over the keys that gives the vector's length.
        filler: Fill value for positions with no value; ``n_filled`` counts those positions.
    """
    keys = list(keys)
    limit = _get_chunk_size(readings)
    readings = readings.select(*keys, "position", "value")
    key_schema = readings.schema[: len(keys)].toNullable().toDDL()
    schema = (
        f"{key_schema}, positions array<int>, sums array<double>, counts array<int>"
    )
    segments = readings.mapInArrow(partial(_pack_readings, keys, limit), schema)
    sorted_segments = (
        segments.repartition(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_width", F.expr(width_expr))
    )
    schema = f"{key_schema}, vector array<double>, n_filled bigint"
    return sorted_segments.mapInArrow(
        partial(_merge_segments, keys, filler, limit), schema
    )


def join_readings(
    readings: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join readings to a staged lookup table. If that needs a shuffle, pack them into arrays per key first."""
    keys, limit = list(keys), _get_chunk_size(readings)
    if fits_one_task(lookup):
        return readings.join(F.broadcast(lookup), keys)
    value_cols = [name for name in readings.columns if name not in keys]
    schema = readings.select(
        *keys, *(F.array(name).alias(name) for name in value_cols)
    ).schema.toNullable()

    def collect_by_key(batches: Batches) -> Batches:
        for chunk in _coalesce_batches(batches, limit):
            grouped = chunk.group_by(keys, use_threads=False).aggregate(
                [(name, "list") for name in value_cols]
            )
            yield from grouped.rename_columns([*keys, *value_cols]).to_batches()

    joined = readings.mapInArrow(collect_by_key, schema).join(
        lookup.hint("shuffle_hash"), keys
    )
    return joined.select(*lookup.columns, F.inline(F.arrays_zip(*value_cols)))


def _get_chunk_size(readings: DataFrame) -> int:
    return max(
        1,
        min(
            _MAX_READINGS_PER_CHUNK,
            task_cells(readings.sparkSession) // _CELLS_PER_READING,
        ),
    )


def _pack_readings(keys: list[str], limit: int, batches: Batches) -> Batches:
    """Sum readings by cell in chunks of about ``limit`` rows, and pack the cells into segments per key."""
    return map(partial(_build_segments, keys), _coalesce_batches(batches, limit))


def _build_segments(keys: list[str], readings: pa.Table) -> pa.RecordBatch:
    """Aggregate readings into segments by sorting integer codes, as a hash table would take many times the input's memory.

    The sort is stable, so each cell's readings are summed in arrival order.
    """
    codes = _dictionary_encode(readings.select(keys).combine_chunks().to_batches()[0])
    positions = readings["position"].to_numpy()
    order = np.lexsort([positions, *codes])
    codes = codes[:, order]
    positions = positions[order]
    values = readings["value"].take(order)
    is_cell_start = _find_key_boundaries([*codes, positions])
    cell_idx = is_cell_start.cumsum() - 1
    segment_starts = np.flatnonzero(
        _find_key_boundaries([*codes, positions // _SEGMENT_WIDTH])
    )
    cell_arrays = {
        "positions": positions[is_cell_start],
        "sums": np.bincount(cell_idx, values.fill_null(0).to_numpy()),
        "counts": np.bincount(cell_idx, values.is_valid().to_numpy()).astype(np.int32),
    }
    offsets = np.append(cell_idx[segment_starts], cell_idx[-1] + 1)
    key_arrays = {
        key: readings[key].take(order[segment_starts]).combine_chunks() for key in keys
    }
    return pa.record_batch(
        key_arrays
        | {
            name: pa.ListArray.from_arrays(offsets, items)
            for name, items in cell_arrays.items()
        }
    )


def _merge_segments(
    keys: list[str], filler: float | None, limit: int, batches: Batches
) -> Batches:
    """Merge key-sorted segments into mean vectors. A batch's last key is buffered, as it may continue in the next."""
    pending_key = pending_totals = None
    for segments in _split_batches(batches, limit):
        key_batch = segments.select([*keys, "_width"])
        if pending_key is not None:
            key_batch = pa.concat_batches([pending_key, key_batch])
        is_key_start = _find_key_boundaries(_dictionary_encode(key_batch))
        key_batch = key_batch.filter(is_key_start)

        # All vectors are stored contiguously in one flat array of sums and one of counts.
        offsets = _get_vector_offsets(key_batch)
        segment_offsets = offsets[is_key_start.cumsum()[-len(segments) :] - 1]
        positions = segments["positions"]
        cell_idx = (
            segment_offsets[positions.value_parent_indices()]
            + positions.flatten().to_numpy()
        )
        totals = np.array(
            [
                np.bincount(cell_idx, segments[name].flatten(), offsets[-1])
                for name in ("sums", "counts")
            ]
        )
        if pending_totals is not None:
            totals[:, : offsets[1]] += pending_totals

        yield _build_mean_batch(key_batch[:-1], totals[:, : offsets[-2]], filler)
        pending_key = key_batch[-1:]
        pending_totals = totals[:, offsets[-2] :]
    if pending_key is not None:
        yield _build_mean_batch(pending_key, pending_totals, filler)


def _build_mean_batch(
    key_batch: pa.RecordBatch, totals: np.ndarray, filler: float | None
) -> pa.RecordBatch:
    (sums, counts), offsets = totals, _get_vector_offsets(key_batch)
    means = pa.array(sums / np.maximum(counts, 1), mask=counts == 0)
    vectors = pa.ListArray.from_arrays(
        offsets, means if filler is None else means.fill_null(filler)
    )
    n_filled = np.diff(np.searchsorted(np.flatnonzero(counts == 0), offsets))
    return (
        key_batch.drop_columns("_width")
        .append_column("vector", vectors)
        .append_column("n_filled", pa.array(n_filled))
    )


def _get_vector_offsets(key_batch: pa.RecordBatch) -> np.ndarray:
    return np.append(0, key_batch["_width"].to_numpy().cumsum())


def _dictionary_encode(key_batch: pa.RecordBatch) -> np.ndarray:
    """Return each value's dictionary code in an array of shape (columns, rows)."""
    return np.array(
        [column.dictionary_encode().indices for column in key_batch.columns]
    )


def _find_key_boundaries(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask that marks the first row and every row that differs from the previous one."""
    return np.append(
        True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )


def _coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _split_batches(batches: Batches, max_cells: int) -> Batches:
    for batch in batches:
        rows_per_slice = max(
            1, max_cells // int(batch["_width"].to_numpy().max(initial=1))
        )
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, batch.num_rows, rows_per_slice)
        )
