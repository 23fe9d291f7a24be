"""Helpers for building test data and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.sources import schemas
from keyloom.sources.warehouse import Warehouse

DAY = date(2024, 3, 10)
NOON = datetime(2024, 3, 10, 12)
OPEN_END_DATE = date(9999, 12, 31)

RowValues = Iterable[tuple | Mapping]


def make_arrow_table(schema: str, values: RowValues) -> pa.Table:
    """Build an Arrow table from complete tuples or from mappings, whose missing columns default to null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in values
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, values: RowValues) -> DataFrame:
    """Build a multi-partition DataFrame from the given rows."""
    return spark.createDataFrame(make_arrow_table(schema, values), schema)


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of row tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*[column.to_pylist() for column in table.columns]))


def row_multiset(*values: tuple) -> Counter:
    """Build a multiset of expected rows for order-independent comparison."""
    return Counter(values)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final executed plan if an action has run on this DataFrame instance."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_document(*pairs: tuple) -> str:
    """Serialize key/value pairs as a JSON document."""
    return json.dumps({"valueList": make_kv_pairs(*pairs)}, ensure_ascii=False)


def make_kv_pairs(*pairs: tuple) -> list[dict]:
    """Convert tuples to the key/value entries used in documents and messages."""
    return [{"key": key, "value": value} for key, value in pairs]


def term(
    field: str,
    operator: str,
    value: str,
    *,
    grp: int = 1,
    num: int = 1,
    link: str = "and",
) -> dict:
    """Build one predicate term of a row rule."""
    operand = (
        {"where_type": 2, "func_nm": field}
        if "(" in field
        else {"where_type": 1, "fld_nm": field}
    )
    return {
        "grp": grp,
        "num": num,
        "predicate": link,
        **operand,
        "equal_type": operator,
        "val": value,
    }


class SampleDataset:
    """A directory of Parquet tables, each registered as a DuckDB view of the same name."""

    def __init__(self, data_dir: Path) -> None:
        self.path = str(data_dir)
        self.database = duckdb.connect()
        for table_name in schemas.SCHEMAS_BY_TABLE:
            table_path = data_dir / f"{table_name}.parquet"
            if table_path.exists():
                self.database.read_parquet(
                    str(table_path / "*.parquet" if table_path.is_dir() else table_path)
                ).create_view(table_name)

    def rows(self, sql: str) -> Counter:
        """Run a query and return its rows as a multiset."""
        return Counter(self.database.sql(sql).fetchall())

    def records(self, sql: str) -> list[dict]:
        """Run a query and return its rows as dicts keyed by column name."""
        result = self.database.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    def assert_same(self, df: DataFrame, sql: str) -> None:
        """Assert that a DataFrame has the same columns, types and rows as a reference query."""
        expected = self.database.sql(sql)
        assert sorted(expected.columns) == sorted(df.columns)
        expected = expected.select(*map(duckdb.ColumnExpression, df.columns))
        actual = self.database.from_arrow(df.toArrow())
        assert actual.types == expected.types
        assert Counter(actual.fetchall()) == Counter(expected.fetchall())


class WarehouseFixture:
    """A test warehouse whose input tables are populated one Parquet file at a time."""

    def __init__(self, spark: SparkSession, base_dir: Path) -> None:
        self.spark, self.folder = spark, base_dir / "data"
        self.path = str(self.folder)
        self.state_path = str(base_dir / "state")
        self.folder.mkdir()

    @property
    def warehouse(self) -> Warehouse:
        """Return a new Warehouse instance, as if opened by a separate application."""
        return Warehouse(self.spark, self.path, self.state_path)

    def add(
        self, table_name: str, values: RowValues, schema: str | None = None
    ) -> None:
        """Append a Parquet part file to an input table."""
        table_dir = self.folder / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(schema or schemas.SCHEMAS_BY_TABLE[table_name], values),
            part_path,
        )

    def deliver(self, table_name: str, values: RowValues) -> None:
        """Write an input table as a single Parquet file, overwriting the previous one."""
        pq.write_table(
            make_arrow_table(schemas.SCHEMAS_BY_TABLE[table_name], values),
            self.folder / f"{table_name}.parquet",
        )
