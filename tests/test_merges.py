"""Tests for SCD Type 2 merges of snapshots into generic dimensions and the mappings table."""

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest

from keyloom.errors import ConcurrentWriteError, Refused
from keyloom.jobs.history_merge import catch_up_history, compact_history, merge_history
from keyloom.jobs.mapping_sync import (
    MAPPINGS,
    STAGE,
    UNREGISTERED_SOURCE_MESSAGE,
    sync_mappings,
    build_sync_report,
)
from keyloom.jobs.release import release
from keyloom.operators import scd2
from keyloom.operators.history import find_interval_violations
from keyloom.queries.history import scd2_catch_up
from keyloom.queries.shop import table
from keyloom.sources.journal import Journal
from keyloom.sources.versioned import VersionedTable
from tests.support import DAY, OPEN_END_DATE, row_multiset, make_df, rows

JANUARY = date(2024, 1, 1)
JANUARY_END = date(2024, 1, 31)
EVE = date(2024, 3, 9)
DIMENSION = scd2.Dimension(
    keys=("key",), tracked=("value",), order="row_no", flag="apply_f"
)
HISTORY_SCHEMA = "key string, value string, eff_dt date, end_dt date"
SNAPSHOT_SCHEMA = "key string, value string, apply_f int, row_no int"

# Key -> (initial versions, staged values and apply flags, expected versions).
CASES = {
    "new": ([], [("x", 0)], [("x", DAY, OPEN_END_DATE)]),
    "same": (
        [("x", JANUARY, OPEN_END_DATE)],
        [("x", 0)],
        [("x", JANUARY, OPEN_END_DATE)],
    ),
    "changed": (
        [("x", None, None)],
        [("y", 0)],
        [("x", None, EVE), ("y", DAY, OPEN_END_DATE)],
    ),
    "same day": ([("x", DAY, OPEN_END_DATE)], [("y", 0)], [("y", DAY, OPEN_END_DATE)]),
    "vanished": ([("x", JANUARY, DAY)] * 2, [], [("x", JANUARY, EVE)] * 2),
    "applied": (
        [("x", JANUARY, OPEN_END_DATE)],
        [("y", 1), ("z", None)],
        [("x", JANUARY, OPEN_END_DATE)],
    ),
    "returned": (
        [("x", JANUARY, JANUARY_END)],
        [("x", 0)],
        [("x", JANUARY, JANUARY_END), ("x", DAY, OPEN_END_DATE)],
    ),
    "staged twice": ([], [("x", 0), ("y", 0), ("z", 1)], [("y", DAY, OPEN_END_DATE)]),
    "to minus one": (
        [(None, JANUARY, OPEN_END_DATE)],
        [("-1", 0)],
        [(None, JANUARY, EVE), ("-1", DAY, OPEN_END_DATE)],
    ),
    "one of two differs": (
        [("x", JANUARY, OPEN_END_DATE), (None, JANUARY, OPEN_END_DATE)],
        [("x", 0)],
        [("x", JANUARY, EVE), (None, JANUARY, EVE), ("x", DAY, OPEN_END_DATE)],
    ),
    "inverted": ([("x", DAY, JANUARY)], [], []),
}
INITIAL_VERSIONS = [
    (key, *version) for key, (versions, _, _) in CASES.items() for version in versions
]
STAGED_ROWS = [
    (key, *row, row_no)
    for key, (_, staged, _) in CASES.items()
    for row_no, row in enumerate(staged)
]
EXPECTED_VERSIONS = [
    (key, *version) for key, (_, _, versions) in CASES.items() for version in versions
]


def counts(run):
    (step,) = (step for step in run.steps if step.step_nm == "write_versions")
    return step.ins_qty, step.upd_qty, step.del_qty


@pytest.fixture
def things(tables):
    tables.add("things", INITIAL_VERSIONS, HISTORY_SCHEMA)
    return tables


def test_merge_applies_all_change_types_and_is_idempotent(spark, things):
    snapshot_df = make_df(
        spark, SNAPSHOT_SCHEMA, [*STAGED_ROWS, (None, "keyless", 0, 0)]
    )
    for expected_counts in [(3, 4, 2), (0, 0, 0)]:
        assert (
            counts(
                merge_history(things.warehouse, "things", snapshot_df, DIMENSION, DAY)
            )
            == expected_counts
        )
        assert rows(things.warehouse.history("things").read()) == row_multiset(
            *EXPECTED_VERSIONS
        )
    assert things.warehouse.history("things").live_versions() == ["version=1"]
    assert rows(
        things.warehouse.versioned("things_rejected").read(), "value"
    ) == row_multiset(("keyless",))


def test_merge_without_changes_purges_inverted_intervals(spark, tables):
    tables.add(
        "things",
        [row for row in INITIAL_VERSIONS if row[0] in ("same", "inverted")],
        HISTORY_SCHEMA,
    )
    run = merge_history(
        tables.warehouse,
        "things",
        make_df(spark, SNAPSHOT_SCHEMA, [("same", "x", 0, 0)]),
        DIMENSION,
        DAY,
    )
    assert (counts(run), rows(tables.warehouse.history("things").read(), "key")) == (
        (0, 0, 0),
        row_multiset(("same",)),
    )


@pytest.mark.parametrize(
    ("staged", "dimension", "day", "reason"),
    [
        ([(None, "x", 0, 0)], DIMENSION, DAY, "empty"),
        (STAGED_ROWS, replace(DIMENSION, order=None), DAY, "repeats a key"),
        (STAGED_ROWS, DIMENSION, EVE, "start after"),
    ],
)
def test_rejected_merge_preserves_history_and_logs_reason(
    spark, things, staged, dimension, day, reason
):
    with pytest.raises(Refused, match=reason):
        merge_history(
            things.warehouse,
            "things",
            make_df(spark, SNAPSHOT_SCHEMA, staged),
            dimension,
            day,
            refuse_backdated=True,
        )
    assert rows(things.warehouse.history("things").read()) == row_multiset(
        *INITIAL_VERSIONS
    )
    assert (
        things.warehouse.log.read()
        .where(f"log_tp = 3 AND contains(err, '{reason}')")
        .count()
        == 1
    )


def test_hash_diff_misses_change_detected_by_column_comparison(spark):
    current_df = make_df(spark, HISTORY_SCHEMA, INITIAL_VERSIONS)
    snapshot_df = make_df(spark, SNAPSHOT_SCHEMA, STAGED_ROWS)
    hash_changes_df = scd2.classify_changes(
        current_df, snapshot_df, replace(DIMENSION, by_hash=True)
    )
    assert rows(
        hash_changes_df.where("key = 'to minus one'"), "change_tp"
    ) == row_multiset(("unchanged",))
    assert rows(
        scd2.find_hash_diff_misses(current_df, snapshot_df, DIMENSION),
        "key",
        "changed_columns",
    ) == row_multiset(("to minus one", "value"))


def test_compaction_is_idempotent(things):
    columns = ("key", "value", "eff_dt", "end_dt")
    compacted_rows = rows(compact_history(things.warehouse, "things"), *columns)
    assert compacted_rows["vanished", "x", JANUARY, DAY] == 1
    assert rows(compact_history(things.warehouse, "things"), *columns) == compacted_rows
    assert rows(things.warehouse.history("things").read()) == compacted_rows


def test_merge_creates_missing_history_table(spark, tables):
    for day, value in [(JANUARY, "x"), (DAY, "y")]:
        merge_history(
            tables.warehouse,
            "fresh",
            make_df(spark, SNAPSHOT_SCHEMA, [("a", value, 0, 0)]),
            DIMENSION,
            day,
        )
    assert rows(tables.warehouse.history("fresh").read()) == row_multiset(
        ("a", "x", JANUARY, EVE), ("a", "y", DAY, OPEN_END_DATE)
    )


def test_catch_up_introduces_no_overlapping_intervals(spark, any_sample):
    def find_keys_with_overlaps(history_df):
        typed_df = history_df.withColumns(
            {name: history_df[name].cast("date") for name in ("eff_dt", "end_dt")}
        )
        return set(
            rows(
                find_interval_violations(typed_df, ["person_id"]).where(
                    "overlap_qty > 0"
                ),
                "person_id",
            )
        )

    before_df = table(spark, any_sample.path, "person_hist")
    after_df = scd2_catch_up(spark, any_sample.path)
    assert after_df.count() > before_df.count() and find_keys_with_overlaps(
        after_df
    ) <= find_keys_with_overlaps(before_df)


def expected_scd2_merge(history, snapshot, day):
    """Return the expected SCD2 versions after merging a ``{key: value}`` snapshot."""

    def is_current(start, end):
        return (start or date.min) <= day <= (end or date.max)

    current = [
        (key, value) for key, value, start, end in history if is_current(start, end)
    ]
    keys_to_close = {
        key for key, value in current if key not in snapshot or snapshot[key] != value
    }
    keys_to_insert = [
        key for key in snapshot if key in keys_to_close or key not in dict(current)
    ]
    merged = [
        (
            key,
            value,
            start,
            (
                day - timedelta(1)
                if key in keys_to_close and is_current(start, end)
                else end
            ),
        )
        for key, value, start, end in history
    ]
    merged += [(key, snapshot[key], day, OPEN_END_DATE) for key in keys_to_insert]
    return [row for row in merged if (row[2] or date.min) <= (row[3] or date.max)]


def test_sequential_same_day_and_backdated_merges_match_reference(spark, things):
    rng, expected = random.Random(3), INITIAL_VERSIONS
    for offset in (0, 1, 1, 5, 2, -50, 6):
        day = DAY + timedelta(offset)
        snapshot = {
            key: rng.choice(["x", "y", None]) for key in rng.sample(sorted(CASES), 8)
        }
        staged_df = make_df(
            spark, SNAPSHOT_SCHEMA, [(*row, 0, 0) for row in snapshot.items()]
        )
        merge_history(things.warehouse, "things", staged_df, DIMENSION, day)
        expected = expected_scd2_merge(expected, snapshot, day)
        assert rows(things.warehouse.history("things").read()) == row_multiset(
            *expected
        )


def test_catch_up_applies_each_snapshot_once_after_interruption(
    spark, things, monkeypatch
):
    weekly_snapshots = [
        {"same": "x", "new": None, None: "keyless"},
        {"same": "y"},
        {"same": "y", "new": None, None: "too"},
    ]
    staged, expected = [], INITIAL_VERSIONS
    for ssn, snapshot in enumerate(weekly_snapshots):
        staged += [
            (*row, 0, 0, ssn, DAY + timedelta(weeks=ssn)) for row in snapshot.items()
        ]
        valid_snapshot = {key: value for key, value in snapshot.items() if key}
        expected = expected_scd2_merge(
            expected, valid_snapshot, DAY + timedelta(weeks=ssn)
        )
    snapshots_df = make_df(
        spark, f"{SNAPSHOT_SCHEMA}, ssn bigint, act_dt date", staged[::-1]
    )
    original_add = Journal.add

    def fail_on_second_entry(journal, *entries):
        if entries[0][0] == 1:
            raise InterruptedError
        original_add(journal, *entries)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "add", fail_on_second_entry)
        catch_up_history(things.warehouse, "things", snapshots_df, DIMENSION, "act_dt")
    for expected_count in (2, 0):
        run = catch_up_history(
            things.warehouse, "things", snapshots_df, DIMENSION, "act_dt"
        )
        assert (
            sum(step.step_nm == "take_snapshot" for step in run.steps) == expected_count
        )
        assert rows(things.warehouse.history("things").read()) == row_multiset(
            *expected
        )
    for ssn in (0, 2):
        assert rows(
            things.warehouse.versioned(f"things_rejected_{ssn}").read(), "value"
        ) == row_multiset((weekly_snapshots[ssn][None],))


def test_incremental_merge_does_not_read_or_rewrite_expired_versions(spark, things):
    merge_history(
        things.warehouse,
        "things",
        make_df(spark, SNAPSHOT_SCHEMA, STAGED_ROWS),
        DIMENSION,
        DAY,
    )
    history = things.warehouse.history("things")
    next_day = DAY + timedelta(1)
    revision_df = history.revise(next_day).rows
    assert rows(revision_df) == row_multiset(
        *[row for row in EXPECTED_VERSIONS if row[3] >= DAY]
    )
    archived_files = set(history.read().inputFiles()) - set(revision_df.inputFiles())
    merge_history(
        things.warehouse,
        "things",
        make_df(spark, SNAPSHOT_SCHEMA, [("same", "z", 0, 0)]),
        DIMENSION,
        next_day,
    )
    files, (superseded_version,) = (
        set(history.read().inputFiles()),
        history.superseded(),
    )
    assert archived_files and archived_files < files
    assert not any(superseded_version in file for file in files)


def test_stale_revision_does_not_overwrite_concurrent_merge(spark, things):
    stale_revision = things.warehouse.history("things").revise(DAY, whole=True)
    merge_history(
        things.warehouse,
        "things",
        make_df(spark, SNAPSHOT_SCHEMA, STAGED_ROWS),
        DIMENSION,
        DAY,
    )
    with pytest.raises(ConcurrentWriteError):
        stale_revision.replace(stale_revision.rows)
    assert rows(things.warehouse.history("things").read()) == row_multiset(
        *EXPECTED_VERSIONS
    )


def make_mapping(table, column, comment, schema="stg_shop", **columns):
    names = {
        "column_name_stg": column,
        "table_name_rdv": "s_or_order",
        "column_name_rdv": column,
    }
    return {
        "schema_stg": schema,
        "table_name_stg": table,
        **names,
        "column_comment_stg": comment,
        **columns,
    }


def make_staging_rows(*mappings):
    return [
        {"apply_f": 0, "row_no": row_no, **row} for row_no, row in enumerate(mappings)
    ]


OPEN_VALIDITY_RANGE = {"eff_dt": JANUARY, "end_dt": OPEN_END_DATE}
MAPPING_HISTORY = [
    make_mapping("orders", "changed", "old", src_stm_id=77, **OPEN_VALIDITY_RANGE),
    make_mapping("orders", "same", "old", src_stm_id=10, **OPEN_VALIDITY_RANGE),
    make_mapping("items", "vanished", "old", src_stm_id=11, **OPEN_VALIDITY_RANGE),
    make_mapping(
        "persons", "elsewhere", "old", "stg_crm", src_stm_id=20, **OPEN_VALIDITY_RANGE
    ),
]
MAPPING_CHANGES = [
    make_mapping("orders", "changed", "new"),
    make_mapping("orders", "same", "old"),
    make_mapping("items", "added", "new"),
]
UNCHANGED_MAPPINGS = [
    ("same", 10, JANUARY, OPEN_END_DATE),
    ("elsewhere", 20, JANUARY, OPEN_END_DATE),
]
UPDATED_MAPPINGS = [("changed", 77, JANUARY, EVE), ("changed", 77, DAY, OPEN_END_DATE)]
EXPECTED_MAPPINGS = row_multiset(
    *UNCHANGED_MAPPINGS,
    *UPDATED_MAPPINGS,
    ("vanished", 11, JANUARY, EVE),
    ("added", 11, DAY, OPEN_END_DATE),
)


@pytest.fixture
def shop(tables):
    registry = [(1, None, "shop"), (10, 1, "orders"), (11, 1, "items")]
    tables.add(
        "prm_src_stm", registry, "src_stm_id bigint, prn_src_stm_id bigint, nm string"
    )
    tables.add(MAPPINGS, MAPPING_HISTORY)
    return tables


def versions(shop):
    return rows(
        shop.warehouse.history(MAPPINGS).read(),
        "column_name_stg",
        "src_stm_id",
        "eff_dt",
        "end_dt",
    )


def applied(shop):
    return set(
        rows(
            shop.warehouse.versioned(STAGE).read().where("apply_f = 1"),
            "column_name_stg",
        )
    )


def test_sync_merges_staged_schema_and_marks_rows_applied(shop):
    shop.add(STAGE, make_staging_rows(*MAPPING_CHANGES))
    for expected_counts in [(1, 1, 1), (0, 0, 0)]:
        assert counts(sync_mappings(shop.warehouse, day=DAY)) == expected_counts
        assert (versions(shop), applied(shop)) == (
            EXPECTED_MAPPINGS,
            {("changed",), ("added",)},
        )


@pytest.mark.parametrize("as_release", [False, True])
def test_sync_merges_each_batch_without_stale_apply_flags(shop, as_release):
    second_batch = [
        make_mapping("orders", "changed", "newer"),
        make_mapping("items", "added", "new"),
        make_mapping("items", "more", "new"),
    ]
    cases = [
        (MAPPING_CHANGES, (1, 1, 1), {"changed", "added"}),
        (second_batch, (1, 1, 1), {"changed", "more"}),
        (second_batch, (0, 0, 0), {"changed", "more"}),
        (MAPPING_CHANGES, (1, 1, 1), {"changed", "same"}),
    ]
    shop.add("prm_s2t_rdv_rule", [])
    for offset, (batch, expected_counts, expected_applied) in enumerate(cases):
        shop.deliver(STAGE, make_staging_rows(*batch))
        day = DAY + timedelta(offset)
        run = (
            release(shop.warehouse, str(day), [], day=day)
            if as_release
            else sync_mappings(shop.warehouse, day=day)
        )
        assert (counts(run), applied(shop)) == (
            expected_counts,
            set(zip(expected_applied)),
        )
        current_df = (
            shop.warehouse.history(MAPPINGS)
            .read()
            .where(f"schema_stg = 'stg_shop' AND end_dt >= '{day}'")
        )
        columns = ("column_name_stg", "column_comment_stg")
        assert rows(current_df, *columns) == row_multiset(
            *[tuple(map(row.get, columns)) for row in batch]
        )


def test_scoped_sync_preserves_other_tables_and_their_flags(shop):
    shop.add(
        STAGE,
        make_staging_rows(
            *MAPPING_CHANGES, make_mapping("unregistered", "added", "new")
        ),
    )
    sync_mappings(shop.warehouse, "stg_shop.orders", day=DAY)
    assert versions(shop) == row_multiset(
        *UNCHANGED_MAPPINGS, *UPDATED_MAPPINGS, ("vanished", 11, JANUARY, OPEN_END_DATE)
    )
    assert applied(shop) == {("changed",)}
    sync_mappings(shop.warehouse, "stg_shop.items", day=DAY)
    assert (versions(shop), applied(shop)) == (
        EXPECTED_MAPPINGS,
        {("changed",), ("added",)},
    )


@pytest.mark.parametrize(
    ("staged", "scope", "reason"),
    [
        (
            [*MAPPING_CHANGES, make_mapping("persons", "a", "new", "stg_crm")],
            None,
            "Too many sources",
        ),
        (
            [*MAPPING_CHANGES, make_mapping("orders", "a", "new", None)],
            None,
            "Too many sources",
        ),
        ([make_mapping("orders", "a", "new", None)], None, "Source is null"),
        ([], None, "Source is null"),
        (
            [*MAPPING_CHANGES, make_mapping("unregistered", "a", "new")],
            None,
            UNREGISTERED_SOURCE_MESSAGE,
        ),
        (
            MAPPING_CHANGES,
            "orders",
            "The scope 'orders' is not of the form schema.table",
        ),
    ],
)
def test_rejected_sync_changes_nothing_and_logs_reason(shop, staged, scope, reason):
    shop.add(STAGE, make_staging_rows(*staged))
    initial_versions = versions(shop)
    with pytest.raises(Refused):
        sync_mappings(shop.warehouse, scope, day=DAY)
    assert (versions(shop), applied(shop)) == (initial_versions, set())
    assert rows(build_sync_report(shop.warehouse.log.read())) == row_multiset(
        (None, 0, 0, 0, 3, reason)
    )


def test_rows_are_not_marked_applied_when_publish_fails(shop, monkeypatch):
    shop.add(STAGE, make_staging_rows(*MAPPING_CHANGES))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(VersionedTable, "publish", None)
        sync_mappings(shop.warehouse, day=DAY)
    assert not applied(shop)
    sync_mappings(shop.warehouse, day=DAY)
    assert versions(shop) == EXPECTED_MAPPINGS
