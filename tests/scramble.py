"""Generate a synthetic, deliberately corrupted copy of a sample warehouse for fuzz testing.

Rows are duplicated, and values are set to null, copied from other rows or replaced with edge cases.
Only the few invariants that the jobs rely on are preserved.
"""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from keyloom.sources import schemas

EDGE_CASE_STRINGS = [
    "",
    " ",
    "-1",
    "007",
    "||",
    "a|",
    "😀",
    "～",
    "é",
    "a\x00b",
    "x\ny",
    '"',
    "\\",
    "%",
    "[",
    "[{}]",
]
EDGE_CASES_BY_TYPE = {
    str: [*EDGE_CASE_STRINGS, " stg", "stg_shop.products "],
    int: [0, -1, 1, 2, 3, 32767],
    Decimal: [Decimal("0.00"), Decimal("-0.50"), Decimal("999999999999.99")],
    date: [
        date(1582, 10, 10),
        date(1899, 12, 31),
        date(2024, 3, 9),
        date(2024, 3, 10),
        date(9999, 12, 31),
    ],
    datetime: [
        datetime(1800, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2023, 11, 5, 1, 30, 0, 999999),
    ],
}

NON_NULL_COLUMNS = {
    "sdv_shop_order_lines": ("ssn",),
    "hub_keys": ("bk", "hub_nm", "src_stm_id", "upd_dttm"),
    "sdv_crm_persons": ("act_dt", "ssn"),
    "person_hist": ("person_id",),
    "prm_src_stm": ("src_stm_id",),
    "column_catalog": ("table_schema", "table_name", "column_name", "data_type"),
    "request_history": ("request_history_gid",),
    "role_members": ("member", "roleid", "rolname"),
}
ARRIVAL_ORDER_COLUMNS = {
    "sdv_crm_persons": "row_no",
    "stg_s2t_rdv": "row_no",
    "log_dwh": "log_id",
}
UNIQUE_KEYS = {
    "prm_src_stm": ("src_stm_id",),
    "column_catalog": ("table_schema", "table_name", "column_name"),
}


def write_fuzzed_tables(source_dir: Path, target_dir: Path) -> None:
    """Write a fuzzed copy of each source table as three Parquet files."""
    rng = random.Random(1)
    for table_name in schemas.SCHEMAS_BY_TABLE:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        records = _assign_ids(
            table_name, _corrupt_records(table_name, table.to_pylist(), rng)
        )
        rng.shuffle(records)
        table_dir = target_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(records[part::3], table.schema),
                table_dir / f"{part}.parquet",
            )


def _corrupt_records(
    table_name: str, source_records: list[dict], rng: random.Random
) -> list[dict]:
    def corrupt_value(column: str, value: object) -> object:
        draw = rng.random()
        if draw < 0.07 and column not in NON_NULL_COLUMNS.get(table_name, ()):
            return None
        if draw < 0.14:
            return rng.choice([*source_records[:4], rng.choice(source_records)])[column]
        return (
            rng.choice(EDGE_CASES_BY_TYPE.get(type(value), [None]))
            if draw < 0.19 and column != "ssn"
            else value
        )

    # Preserve staging table names and registrations so that the merge passes validation.
    protected_columns = {"stg_s2t_rdv": ("schema_stg", "table_name_stg")}.get(
        table_name, ()
    )
    records = [
        {
            column: (
                value if column in protected_columns else corrupt_value(column, value)
            )
            for column, value in record.items()
        }
        for record in source_records
        + rng.choices(source_records, k=len(source_records))
    ]
    if table_name == "prm_src_stm":
        return [
            {**record, "src_stm_id": -index, "nm": None}
            for index, record in enumerate(records)
        ] + source_records
    return records


def _assign_ids(table_name: str, records: list[dict]) -> list[dict]:
    if table_name in ARRIVAL_ORDER_COLUMNS:
        return [
            {**record, ARRIVAL_ORDER_COLUMNS[table_name]: index}
            for index, record in enumerate(records)
        ]
    if table_name in UNIQUE_KEYS:
        return list(
            {
                tuple(record[column] for column in UNIQUE_KEYS[table_name]): record
                for record in records
            }.values()
        )
    if table_name == "request_history":
        records_by_gid = {record["request_history_gid"]: record for record in records}
        return [records_by_gid[record["request_history_gid"]] for record in records]
    return records
