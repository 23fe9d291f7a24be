"""Small test corpora and shared edge-case settings for the text operators."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "start",
    "length",
    "anchor",
    "spans",
    "count",
    "kept",
    "digest",
    "word",
    "bits",
    "fingerprint",
    "key",
    "mask",
    "score",
    "toxic",
    "ids",
    "part",
    "shift",
    "n_words",
    "_key_0",
    "_local_0",
    "_position_0",
)

# Disable automatic broadcast joins and partition coalescing so query plans match those of a large input.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that collide with the operators' own."""
    return make_df(spark, DOCUMENTS_SCHEMA, records).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(data_dir / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def generate_overlapping_texts(
    seed: int, count: int, alphabet: list[str], separator: str
) -> list[tuple[int, str]]:
    """Generate texts from slices of a few passages, so that duplicate spans overlap and nest."""
    rng = random.Random(seed)
    passages = [rng.choices(alphabet, k=40) for _ in range(3)]

    def sample_fragment() -> list[str]:
        start = rng.randrange(30)
        return rng.choice(passages)[start : start + rng.randrange(25)] + rng.choices(
            alphabet, k=3
        )

    ids = rng.sample(range(-50, 1000), count)
    return [
        (
            doc_id,
            separator.join(
                sum((sample_fragment() for _ in range(rng.randrange(4))), [])
            ),
        )
        for doc_id in ids
    ]


def sha256(value: str | bytes) -> str:
    """Return the SHA-256 hex digest of ``value``."""
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
