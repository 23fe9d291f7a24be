"""Tests for ingesting, conforming, keying and profiling staging data."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keyloom.errors import Refused
from keyloom.jobs import staging
from keyloom.operators import hub_audit, relational, sessions
from keyloom.operators.conform import TableSpec, FieldSpec
from tests.support import NOON, row_multiset, make_df, rows

EXTRACT_DECLARATION = TableSpec(
    (
        FieldSpec("id", "int"),
        FieldSpec("note"),
        FieldSpec("amount", "decimal(6,2)"),
        FieldSpec("day", "date"),
    )
)
HEADER = "id,note,amount,day\n"


def violations(table, *columns):
    return rows(
        table.quarantined().select(*columns, F.inline("violations")),
        *columns,
        "violation",
        "column_name",
    )


@pytest.fixture
def ingest(tables, tmp_path):
    def write_and_ingest(csv_by_session, only=None):
        for session, csv_text in csv_by_session.items():
            partition_dir = tmp_path / "delivery" / f"ssn={session}"
            partition_dir.mkdir(parents=True, exist_ok=True)
            (partition_dir / "extract.csv").write_bytes(csv_text.encode())
        return staging.ingest_extracts(
            tables.warehouse,
            "notes",
            str(tmp_path / "delivery"),
            EXTRACT_DECLARATION,
            only,
        )

    return write_and_ingest


def test_ingest_preserves_quoted_text_and_distinguishes_null_from_empty(ingest):
    notes = [
        None,
        "",
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "\r\n",
        "back\\slash\\",
        "#1 Ключ😀",
    ]
    notes.append("x" * 100_000)
    fields = [
        "" if note is None else '"' + note.replace('"', '""') + '"' for note in notes
    ]
    table = ingest(
        {7: HEADER + "".join(f"1,{field},0.50,2024-03-10\n" for field in fields)}
    )
    assert rows(table.accepted(), "ssn", *EXTRACT_DECLARATION.names) == row_multiset(
        *[(7, 1, note, Decimal("0.50"), date(2024, 3, 10)) for note in notes]
    )


def test_ingest_accepts_lf_and_crlf_line_endings(ingest):
    csv_text = HEADER + '1,"two\nlines",,2024-03-10\n2,"",,\n3,"a\rb",,\n'
    table = ingest({1: csv_text, 2: csv_text.replace("\n", "\r\n")})
    expected = [(1, "two\nlines", date(2024, 3, 10)), (2, "", None), (3, "a\rb", None)]
    assert rows(table.accepted(), "id", "note", "day") == row_multiset(*expected * 2)


def test_malformed_records_are_quarantined_and_counted(tables, ingest):
    # Synthetic data: one valid record, followed by records with one violation each.
    records = [
        "1,good,,",
        "n/a,text,,",
        "3,huge,10000,",
        "4,year,,2024",
        "5,short",
        "6,long,,,",
    ]
    table = ingest({1: HEADER + "\n".join(records)})
    assert violations(table, "note") == row_multiset(
        ("text", "wrong_type", "id"),
        ("huge", "wrong_type", "amount"),
        ("year", "wrong_type", "day"),
        ("short", "wrong_field_count", "*"),
        ("long", "wrong_field_count", "*"),
    )
    assert rows(
        tables.warehouse.log.read().where("step_nm = 'copy_rows'"), "ins_qty", "rej_qty"
    ) == row_multiset((1, 5))


def test_reloading_session_replaces_accepted_and_quarantined_rows(ingest):
    ingest({1: HEADER + "1,a,,\n", 2: HEADER + "2,a,,\nx,a,,\n", 3: HEADER + "3,a,,\n"})
    table = ingest({2: HEADER + "4,a,,\n", 3: HEADER}, only=[2, 3])
    assert rows(table.read(), "ssn", "id", "verdict") == row_multiset(
        (1, 1, "accepted"), (2, 4, "accepted")
    )
    with pytest.raises(Refused, match="No extract"):
        ingest({}, only=[9])


def test_ingest_fails_on_header_mismatch(ingest):
    with pytest.raises(Exception, match="header"):
        ingest({1: "note,id,amount,day\na,1,,\n"})


def test_conforming_applies_types_and_defaults_and_reports_every_violation(
    spark, tables
):
    fields = (
        FieldSpec("no", "bigint"),
        FieldSpec("name", required=True, max_length=2),
        FieldSpec("flag", "int", default=0),
    )
    records = [
        ("1", "😀😀"),
        ("2", None),
        ("3", None),
        ("4", "a  "),
        ("5", "a  "),
        ("6", "b"),
    ]
    table = staging.write_conformed_table(
        tables.warehouse,
        "names",
        make_df(spark, "no string, name string", records),
        TableSpec(fields, (("name",),)),
    )
    assert rows(table.accepted(), "no", "name", "flag") == row_multiset(
        (1, "😀😀", 0), (6, "b", 0)
    )
    assert violations(table, "no") == row_multiset(
        *[(record_id, "not_null", "name") for record_id in (2, 3)],
        *[
            (record_id, *violation)
            for record_id in (4, 5)
            for violation in [("too_long", "name"), ("not_unique", "*")]
        ],
    )


def test_keyed_staging_preserves_business_columns_and_earlier_sessions(spark, tables):
    for session in (1, 2):
        source_df = make_df(
            spark,
            "ssn bigint, id int, ref string, note string",
            [(session, 1, None, "kept")],
        )
        keyed_df = staging.write_keyed_staging(
            tables.warehouse, "twin", source_df, ["id"], ["ref"]
        )
    assert rows(keyed_df, "ssn", "note", "bk_pk") == row_multiset(
        (1, "kept", "1"), (2, "kept", "1")
    )
    assert list(rows(keyed_df, "gk_pk", "gk_ref").values()) == [2]


def test_finds_ambiguous_keys_caused_by_delimiters_or_nulls(spark):
    key_parts = [
        ("a|", "b"),
        ("a", "|b"),
        ("a", None),
        ("a", ""),
        ("a", ""),
        ("a", "b"),
        (None, None),
        (None, ""),
    ]
    df = make_df(
        spark, "x string, y string, gk string", [(*row, None) for row in key_parts]
    )
    assert rows(hub_audit.find_ambiguous_keys(df, ["x", "y"], "gk")) == row_multiset(
        ("a|||b", 2, 2, 0), ("a||", 2, 3, 0)
    )


def test_flag_last_in_group_flags_exactly_one_row_on_ties(spark):
    df = make_df(
        spark,
        "key int, at int",
        [(None, 2)] * 20 + [(None, None), (None, 1), (1, None)],
    )
    assert rows(relational.flag_last_in_group(df, ["key"], ["at"])) == {
        (None, 2, True): 1,
        (None, 2, False): 19,
        (None, 1, False): 1,
        (None, None, False): 1,
        (1, None, True): 1,
    }


def test_concat_ordered_sorts_values_and_keeps_duplicates(spark):
    records = [
        (1, None, "a"),
        (1, 2, "b"),
        (1, 2, "B"),
        (1, 2, "b"),
        (1, 1, ""),
        (1, 1, None),
        (2, 1, None),
    ]
    df = make_df(spark, "key int, at int, text string", records)
    concatenated_df = relational.concat_ordered(df, ["key"], ["at"], "text", "/")
    assert rows(concatenated_df) == row_multiset((1, "/B/b/b/a", 5), (2, None, 0))


def test_union_counts_is_callable_as_sql_table_function(spark):
    records = [
        ("ann", 60, 1),
        ("bob", 60, 1),
        ("bob", 30, 1),
        ("cy", 20, 0),
        (None, None, 1),
    ]
    persons_df = make_df(spark, "name string, age int, gender int", records)
    counts_df = relational.union_counts(
        persons_df, ["name"], [F.col("age") > 50, F.col("gender") == 1]
    )
    relational.register_table_function("name_counts", counts_df)
    assert rows(spark.sql("SELECT * FROM name_counts()")) == row_multiset(
        ("ann", 1), ("bob", 1), ("bob", 2), (None, 1)
    )


def test_summary_counts_duplicates_and_nulls_per_session(spark):
    records = [
        (1, 7, "g", "b"),
        (1, 7, "g", "b"),
        (1, 7, None, "B"),
        (1, None, None, None),
        (2, 7, "g", ""),
    ]
    null_records = [(None, None, None, None)] * 2
    df = make_df(
        spark, "ssn bigint, id int, gk string, sku string", [*records, *null_records]
    )
    summary_df = sessions.summarize_sessions(df, "id", "gk", ["sku"])
    assert summary_df.columns == [
        "ssn",
        "row_qty",
        "distinct_row_qty",
        "no_gk_qty",
        "entity_qty",
        "max_sku",
        "is_latest",
    ]
    assert rows(summary_df) == row_multiset(
        (1, 4, 3, 2, 1, "b", False),
        (2, 1, 1, 0, 1, "", True),
        (None, 2, 1, 2, 0, None, None),
    )


def test_summary_distinguishes_rows_with_similar_string_representations(spark):
    strings = [
        None,
        "",
        ",",
        "null",
        "-1",
        "0:",
        "a",
        "aa",
        "a,",
        ",a",
        "1:a",
        "a,1:a",
        "A",
        "a ",
    ]
    # Both instants are 01:30 in New York because daylight saving time ends that night.
    dst_timestamps = [datetime(2024, 11, 3, hour, 30, tzinfo=UTC) for hour in (5, 6)]
    records = [
        *[{"gk": gk, "note": note} for gk in strings for note in strings],
        *[
            {"id": 1, "qty": 11},
            {"id": 11, "qty": 1},
            {"id": 1},
            {"qty": 1},
            {"qty": -1},
        ],
        *[
            {"at": NOON},
            {"at": NOON.replace(microsecond=1)},
            *[{"zoned": timestamp} for timestamp in dst_timestamps],
        ],
        *[
            {"tags": ["a, b"]},
            {"tags": ["a", "b"]},
            {"share": 0.0},
            {"share": float("nan")},
        ],
    ]
    base_schema = (
        "ssn bigint, id int, qty int, gk string, note string, at timestamp_ntz"
    )
    df = make_df(
        spark,
        f"{base_schema}, zoned timestamp, tags array<string>, share double",
        [*records * 2, {"share": -0.0}],
    )
    summary_df = sessions.summarize_sessions(df, "id", "gk")
    assert rows(summary_df, "row_qty", "distinct_row_qty") == row_multiset(
        (2 * len(records) + 1, len(records))
    )


def test_summary_compares_strings_by_bytes_or_collation(spark):
    # Synthetic data containing invalid UTF-8 bytes.
    records = [(1, b"\xfe", "a"), (1, b"\xff", "a"), (2, b"x", "a"), (2, b"x", "A")]
    df = make_df(spark, "ssn bigint, id binary, gk string", records)
    typed_df = df.select(
        "ssn", F.col("id").cast("string"), F.collate("gk", "UTF8_LCASE").alias("gk")
    )
    assert rows(
        sessions.summarize_sessions(typed_df, "id", "gk"), "ssn", "distinct_row_qty"
    ) == row_multiset((1, 2), (2, 1))


def test_empty_table_has_no_latest_session(spark):
    empty_df = make_df(spark, "ssn bigint, id int, gk string", [])
    assert not rows(sessions.select_latest_session(empty_df)) + rows(
        sessions.summarize_sessions(empty_df, "id", "gk")
    )
