"""Tests for business keys, surrogate keys and hash diffs."""

import hashlib
import uuid
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from keyloom.functions.keys import business_key, composite_key, hash_diff, surrogate_key
from tests.support import row_multiset, make_df, rows


def test_business_key_casts_value_to_string(spark):
    schema = "n bigint, s string, d date, m decimal(6,2), b boolean, t timestamp_ntz"
    values = [
        (
            -7,
            " Ключ ",
            date(2024, 2, 9),
            Decimal("0.50"),
            True,
            datetime(2024, 3, 10, 2, 30),
        ),
        (None,) * 6,
    ]
    df = make_df(spark, schema, values)
    assert rows(df.select(*map(business_key, df.columns))) == row_multiset(
        ("-7", " Ключ ", "2024-02-09", "0.50", "true", "2024-03-10 02:30:00"),
        ("-1",) * 6,
    )


def test_composite_key_sorts_by_column_name_and_treats_null_as_empty(spark):
    df = make_df(
        spark,
        "a int, b string",
        [(1, "x"), (None, "x"), (1, None), (None, ""), (None, None)],
    )
    keys_df = df.select(
        composite_key(["b", "a"]), composite_key(["b", "a"], keep_order=True)
    )
    assert rows(keys_df) == row_multiset(
        ("1||x", "x||1"), ("||x", "x||"), ("1||", "||1"), ("||", "||"), ("-1", "-1")
    )


def test_column_name_is_not_parsed_as_sql(spark):
    df = make_df(spark, "a int", [(1,)]).toDF("a.b`c) + (1")
    assert rows(df.select(business_key("a.b`c) + (1"))) == row_multiset(("1",))


def test_surrogate_key_is_md5_formatted_as_uuid(spark):
    keys = ["", "-1", "Ключ"]
    surrogate_keys_df = make_df(spark, "bk string", zip(keys)).select(
        surrogate_key(F.col("bk"))
    )
    assert rows(surrogate_keys_df) == row_multiset(
        *[(str(uuid.UUID(hashlib.md5(key.encode()).hexdigest())),) for key in keys]
    )


def test_hash_diff_uses_no_separator_and_encodes_null_as_minus_one(spark):
    df = make_df(
        spark,
        "a string, b string",
        [("ab", "c"), ("a", "bc"), (None, "x"), ("-1", "x"), ("", "x")],
    )
    assert rows(df.select(hash_diff(["a", "b"]))) == {
        ("900150983cd24fb0d6963f7d28e17f72",): 2,
        ("2364203e2ad923ed3e6f20b5160f077d",): 2,
        (hashlib.md5(b"x").hexdigest(),): 1,
    }
