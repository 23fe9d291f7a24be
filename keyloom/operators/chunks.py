"""Apply any number of metadata records, such as rules and routes, in bounded chunks.

Each record is compiled into query expressions, so records are streamed and each query is limited to
one chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import TypeVar

from pyspark.sql import DataFrame, Row

from keyloom.sources.scratch import ScratchTable

CHUNK_RECORDS = 250

Item = TypeVar("Item")
Rows = TypeVar("Rows", bound=DataFrame | None)


def chunks(items: Iterable[Item]) -> Iterator[list[Item]]:
    """Yield lists of at most ``CHUNK_RECORDS`` items."""
    iterator = iter(items)
    while chunk := list(islice(iterator, CHUNK_RECORDS)):
        yield chunk


def fetch_chunks(df: DataFrame) -> Iterator[list[Row]]:
    """Stream rows in chunks, holding only one partition on the driver at a time."""
    return chunks(df.toLocalIterator())


def apply_chunks(
    df: Rows,
    item_chunks: Iterable[list[Item]],
    apply_chunk: Callable[[Rows, list[Item]], Rows],
) -> Rows:
    """Apply chunks sequentially, materializing each intermediate result. The final result stays lazy."""
    checkpoint = None
    for index, chunk in enumerate(item_chunks):
        if index:
            checkpoint = checkpoint.advance(df) if checkpoint else ScratchTable(df)
            df = checkpoint.rows
        df = apply_chunk(df, chunk)
    return df
