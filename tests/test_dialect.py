"""Tests that stored predicates either preserve their PostgreSQL semantics or are rejected."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keyloom.plans.conditions import check_conditions
from tests.support import make_df

ROWS = [
    (1, "X-12", 3, Decimal("1.50"), 2.5, date(2024, 3, 10)),
    (2, "x-13\n", -3, Decimal("2.49"), 3.5, date(2023, 1, 1)),
    (3, "", 0, Decimal("-2.50"), 0.0, None),
    (4, None, 2, Decimal("10.40"), None, None),
    (5, "it's a\\b/2::${x}", None, None, None, None),
]

SUPPORTED_PREDICATES = {
    "amount::numeric > 10.2": [4],
    "amount::numeric(4,1) = 2.5": [2],
    "'10.25'::numeric between 10.2 and amount": [4],
    "amount::int8 = 2": [1, 2],
    "CAST(amount AS integer) = -3": [3],
    "ratio::int4 in (2, 4)": [1, 2],
    "round(ratio) = 2": [1],
    "qty/2 = 1": [1, 4],
    "qty::int4/2 = -1": [2],
    "-qty/2*2 + 1 = -1": [1, 4],
    "qty/2.0 = 1.5": [1],
    "qty::numeric/2 = 1.5": [1],
    "(qty + 1)/length(code) = 1": [1],
    "amount/qty > 0": [1, 4],
    "qty::double precision/2 > 1": [1],
    "concat(code, 'x') = 'x'": [3, 4],
    "concat(code, qty) = '2'": [4],
    "code || qty + 1 = 'X-124'": [1],
    "qty::varchar in ('3', '2')": [1, 4],
    "code::character varying(1) = 'X'": [1],
    "code ~ 'X-1[0-9]'": [1],
    "code ~* '^x-[[:digit:]]+$'": [1],
    "code ~ '3.$'": [2],
    "code !~ '\\yX'": [2, 3, 5],
    "code ~~* 'x%'": [1, 2],
    "right(code, -2) = '12' and left(code, -3) = 'X'": [1],
    "substring(code from 0 for 2) = 'X' or substr(code, -1) = ''": [1, 3],
    "ltrim(code, 'X-') = '12' and trim(both 'X2' from code) = '-1'": [1],
    "strpos(code, '-') = position('-' in code) and code is distinct from ''": [1, 2, 5],
    "code = 'it''s a\\b/2::${x}'": [5],
    "case when qty > 0 then qty else 9 end / 2 = 4": [2, 3, 5],
    "extract(year from day) = 2024 and day + 1 > date '2024-03-10'": [1],
    'not ("qty" notnull or code is null)': [5],
}

UNSUPPORTED_PREDICATES = [
    "qty ^ 2 = 9",
    "log(qty) > 0",
    "regexp_replace(code, '-', '') = ''",
    "extract(dow from day) = 0",
    "ratio::text = '2.5'",
    "code::jsonb is null",
    "code ~ code",
    "code ~ '\\mX'",
    "substring(code from 'X.') = 'X-'",
    "qty = 1 -- or more",
    "qty = 1) or (1 = 1",
    "code = 'open",
]


@pytest.fixture
def table(spark):
    return make_df(
        spark,
        "id int, code string, qty int, amount decimal(14,2), ratio double, day date",
        ROWS,
    )


def test_supported_predicates_match_postgresql_semantics(table):
    conditions = check_conditions(table, SUPPORTED_PREDICATES)
    assert conditions.faults == {}
    matches_df = table.agg(
        *[
            F.sort_array(F.collect_list(F.when(conditions.usable[sql], table.id)))
            for sql in SUPPORTED_PREDICATES
        ]
    )
    assert dict(zip(SUPPORTED_PREDICATES, matches_df.first())) == SUPPORTED_PREDICATES


def test_unsupported_predicates_are_rejected(table):
    assert set(check_conditions(table, UNSUPPORTED_PREDICATES).faults) == set(
        UNSUPPORTED_PREDICATES
    )
