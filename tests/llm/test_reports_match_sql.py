"""Tests that corpus reports with a DuckDB reference query match its columns, types and rows."""

import pytest

from keyloom.llm import queries, queries_sql
from tests.support import SampleDataset


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "repeated_passages", "benchmark_overlaps"]
)
def test_report_matches_reference_sql(spark, data_root, name):
    sample = SampleDataset(data_root / "sf0.01")
    for table in ("documents", "benchmark"):
        sample.database.read_parquet(f"{sample.path}/{table}.parquet").create_view(
            table
        )
    sample.assert_same(
        getattr(queries, name)(spark, sample.path), getattr(queries_sql, name.upper())
    )
