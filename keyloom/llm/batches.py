"""Helpers for applying vectorized functions to Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maps a batch to output columns keyed by name. An optional "row" entry holds each output row's input row index.
BatchFunction = Callable[[pa.RecordBatch], Mapping[str, Any]]
Batches = Iterable[pa.RecordBatch]


def map_text_batches(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    *,
    keep: Sequence[str] = ("doc",),
    slice_bytes: int = 2**19,
) -> DataFrame:
    """Apply ``batch_fn`` to about ``slice_bytes`` of ``text`` at a time; return the ``keep`` and ``schema`` columns."""
    return _map_in_arrow(
        df, partial(_slice_by_bytes, limit=slice_bytes), batch_fn, schema, keep
    )


def make_text_udf(
    batch_fn: Callable[[pa.Array], np.ndarray], slice_bytes: int
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps text to doubles, processing about ``slice_bytes`` at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        slices = _slice_by_bytes([pa.record_batch({"text": texts})], slice_bytes)
        return pa.array(
            np.concatenate([[], *(batch_fn(batch["text"]) for batch in slices)])
        )

    return F.arrow_udf(apply_to_slices, "double")


def map_row_batches(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    *,
    keep: Sequence[str],
    slice_rows: int,
) -> DataFrame:
    """Apply ``batch_fn`` to up to ``slice_rows`` rows at a time; return the ``keep`` and ``schema`` columns."""
    return _map_in_arrow(
        df, partial(_slice_by_rows, limit=slice_rows), batch_fn, schema, keep
    )


def map_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    batch_fn: BatchFunction,
    schema: str,
    *,
    order: Sequence[str] = (),
    keep: Sequence[str] = (),
    slice_rows: int,
) -> DataFrame:
    """Like ``map_row_batches``, but slices hold complete groups by integer ``keys``, sorted by keys and ``order``.

    Unlike ``applyInArrow``, one call processes thousands of small groups. The caller must limit group size.
    """
    partitioned_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return _map_in_arrow(
        partitioned_df,
        partial(_slice_by_groups, keys=keys, limit=slice_rows),
        batch_fn,
        schema,
        keep,
    )


def group_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each group. The keys must be sorted."""
    is_group_start = np.ones(len(keys[0]), bool)
    is_group_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_group_start


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each element's zero-based position in its run."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def _map_in_arrow(
    df: DataFrame,
    slice_fn: Callable[[Batches], Batches],
    batch_fn: BatchFunction,
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    computed_schema = StructType.fromDDL(schema)
    output_schema = StructType(
        [df.schema[name] for name in keep] + computed_schema.fields
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_fn(batches):
            columns = batch_fn(batch)
            passthrough = [
                batch[name].take(columns["row"]) if "row" in columns else batch[name]
                for name in keep
            ]
            output = pa.record_batch(
                passthrough + [columns[name] for name in computed_schema.names],
                schema=arrow_schema,
            )
            if output.num_rows:
                yield output

    return df.mapInArrow(process_batches, output_schema)


def _slice_by_bytes(batches: Batches, limit: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        byte_offsets = counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, stop in pairwise(
            [*np.flatnonzero(group_start_mask(byte_offsets // limit)), batch.num_rows]
        ):
            yield batch.slice(start, stop - start)


def _slice_by_rows(batches: Batches, limit: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, limit):
            yield batch.slice(start, limit)


def _slice_by_groups(
    batches: Batches, keys: Sequence[str], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, rows_since_flush = [], 0
    for batch in _slice_by_rows(batches, limit):
        buffer.append(batch)
        rows_since_flush += batch.num_rows
        if rows_since_flush >= limit:
            combined = pa.concat_batches(buffer)
            last_group_start = np.flatnonzero(
                group_start_mask(*[combined[key].to_numpy() for key in keys])
            )[-1]
            buffer = [combined.slice(last_group_start)]
            rows_since_flush = 0
            if last_group_start:
                yield combined.slice(0, last_group_start)
    if buffer:
        yield pa.concat_batches(buffer)
