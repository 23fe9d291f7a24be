"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.corpus import stored, unused_column_name
from keyloom.sources.parquet import create_local_dataframe, write_parquet

# monotonically_increasing_id() stores the row index in this many low bits, with the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded, invertible permutation of ``0 .. size - 1`` that needs no lookup table.

    The Feistel network operates on two digits whose radices are near the square root of ``size``. Its domain
    is slightly larger than ``size``, so cycle walking maps out-of-range values back into range.
    """

    size: int
    seed: int = 0
    rounds: int = 8

    def forward(self, row_number: Column) -> Column:
        """Map a row number to its permuted position."""
        return self._walk(row_number, self._encipher)

    def backward(self, position: Column) -> Column:
        """Map a permuted position back to its row number."""
        return self._walk(position, self._decipher)

    @property
    def _radices(self) -> tuple[int, int]:
        high = isqrt(self.size) + 1
        return high, max(1, -(-self.size // high))

    def _walk(self, value: Column, step: Callable[[Column], Column]) -> Column:
        high, low = self._radices
        # Cycle walking never revisits a value, so the number of out-of-range values bounds the number of steps.
        iterations = F.array_repeat(F.lit(0), high * low - self.size)

        def step_if_out_of_range(acc: Column, _: Column) -> Column:
            return F.when(acc < self.size, acc).otherwise(step(acc))

        initial = step(value.cast("long"))
        return F.aggregate(
            F.when(initial < self.size, F.array()).otherwise(iterations),
            initial,
            step_if_out_of_range,
        )

    def _encipher(self, value: Column) -> Column:
        high, low = self._radices

        def apply_round(state: Column, round_number: Column) -> Column:
            left = _integer_divide(state, low)
            right = state % low
            return right * high + (left + self._noise(round_number, right)) % high

        return F.aggregate(F.sequence(F.lit(1), F.lit(self.rounds)), value, apply_round)

    def _decipher(self, value: Column) -> Column:
        high, low = self._radices

        def invert_round(state: Column, round_number: Column) -> Column:
            right = _integer_divide(state, high)
            mixed = state % high
            return F.pmod(mixed - self._noise(round_number, right), high) * low + right

        return F.aggregate(
            F.sequence(F.lit(self.rounds), F.lit(1)), value, invert_round
        )

    def _noise(self, round_number: Column, digit: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), round_number, digit),
            self._radices[0],
        )


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str], seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows are numbered from 0 in ``order_by`` order, nulls first. Row ``n`` maps to position
    ``p = FeistelPermutation(row_count, seed).forward(n)``, which is slot ``p // num_shards`` of shard
    ``p % num_shards``. Shard sizes therefore differ by at most one row, slots are contiguous, and the result is
    independent of input partitioning. Tied and duplicate rows get distinct positions. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered, row_count = _add_global_row_number(df, order_by)
    position_col = unused_column_name(numbered, "position")
    permuted = numbered.withColumn(
        position_col, FeistelPermutation(row_count, seed).forward(F.col("row_number"))
    )
    columns = {
        "shard": (F.col(position_col) % num_shards).cast("int"),
        "slot": _integer_divide(F.col(position_col), num_shards),
    }
    return permuted.withColumns(columns).drop(position_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one directory per shard, in slot order by file name and within each file. Multiple tasks can write a shard."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_parquet(sorted_df, path, partition_by=["shard"])


def _add_global_row_number(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return ``df`` with a global ``row_number``, and the row count. Each task processes only one range partition."""
    source_col = unused_column_name(df, "source")
    id_col = unused_column_name(df, "local")
    # Use the source partition ID as the last sort key to spread a hot key across range partitions.
    partitioned = (
        df.withColumn(source_col, F.spark_partition_id())
        .repartitionByRange(*order_by, source_col)
        .drop(source_col)
    )
    indexed = stored(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            id_col, F.monotonically_increasing_id()
        )
    ).rows
    partition_id = F.shiftright(indexed[id_col], _ROW_BITS)
    # Collect only one row per shuffle partition, then broadcast the resulting offsets.
    sizes = sorted(indexed.groupBy(partition_id).count().collect())
    starts = [0, *accumulate(size for _, size in sizes)]
    offset_rows = [
        (partition, start - (partition << _ROW_BITS))
        for (partition, _), start in zip(sizes, starts)
    ]
    offsets = create_local_dataframe(
        df.sparkSession, offset_rows, "part long, shift long"
    )
    joined = indexed.join(F.broadcast(offsets), partition_id == offsets["part"])
    numbered = joined.withColumn("row_number", indexed[id_col] + offsets["shift"])
    return numbered.drop(offsets["part"], offsets["shift"], indexed[id_col]), starts[-1]


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
