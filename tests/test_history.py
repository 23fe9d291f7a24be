"""Tests for querying and building SCD2 history against a brute-force daily reference on random, dirty data."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby

import pytest

from keyloom.operators import history
from tests.support import OPEN_END_DATE, row_multiset, make_df, rows

DAYS = [date(2024, 2, 1) + timedelta(days=offset) for offset in range(70)]
ONE_DAY = timedelta(days=1)


def generate_random_versions():
    rng = random.Random(1)

    def generate_version():
        start = rng.choice(DAYS)
        end = start + timedelta(days=rng.choice([-3, -1, 0, 1, 2, 5, 31, 32, 40, 1100]))
        bounds = rng.choices(
            [(start, end), (None, end), (start, None), (start, OPEN_END_DATE)],
            [20, 1, 1, 1],
        )[0]
        return (
            rng.choice([0] * 10 + list(range(30))),
            rng.choice(["a", "A", None]),
            *bounds,
        )

    versions = [generate_version() for _ in range(200)]
    return versions + versions[:10]


VERSIONS = generate_random_versions()


def get_versions_as_of(day):
    return [row for row in VERSIONS if (row[2] or day) <= day <= (row[3] or day)]


@pytest.fixture
def versions(spark):
    return make_df(spark, "key int, value string, eff_dt date, end_dt date", VERSIONS)


def test_as_of_days(versions):
    assert rows(history.as_of_days(versions, DAYS)) == Counter(
        (day, *row) for day in DAYS for row in get_versions_as_of(day)
    )


def test_count_active_keys_by_day(versions):
    states = {
        (day, value, key)
        for day in DAYS[5:50]
        for key, value, _, _ in get_versions_as_of(day)
    }
    expected = row_multiset(
        *[
            (*group, count)
            for group, count in Counter(state[:2] for state in states).items()
        ]
    )
    assert (
        rows(
            history.count_active_keys_by_day(
                versions, ["key"], ["value"], DAYS[5], DAYS[49]
            )
        )
        == expected
    )


def test_diff_snapshots(versions):
    before, after = (
        {row[:2] for row in get_versions_as_of(day)} for day in (DAYS[10], DAYS[40])
    )
    removed = [
        (*state, "before", "changed" if state[0] in dict(after) else "gone")
        for state in before - after
    ]
    added = [
        (*state, "after", "changed" if state[0] in dict(before) else "new")
        for state in after - before
    ]
    assert rows(
        history.diff_snapshots(versions, ["key"], ["value"], DAYS[10], DAYS[40])
    ) == row_multiset(*removed, *added)


def test_merged_versions_preserve_coverage_and_are_never_adjacent(versions):
    merged = history.merge_adjacent_versions(versions, ["key", "value"]).collect()
    for day in DAYS:
        active_versions = [row[:2] for row in merged if row.eff_dt <= day <= row.end_dt]
        assert Counter(active_versions) == Counter(
            {row[:2] for row in get_versions_as_of(day)}
        )
    interval_ends = {(*row[:2], row.end_dt) for row in merged}
    assert not any((*row[:2], row.eff_dt - ONE_DAY) in interval_ends for row in merged)
    inverted = [row for row in VERSIONS if None not in row[2:] and row[2] > row[3]]
    assert sum(row.version_qty for row in merged) == len(VERSIONS) - len(inverted)


def test_interval_violations_are_counted_by_type(spark):
    intervals = {
        1: [(0, 4), (0, 4), (2, 3), (5, 6), (10, 12), (9, 8)],
        2: [(0, 4), (5, 9)],
    }
    records = [
        (key, DAYS[start], DAYS[end])
        for key in intervals
        for start, end in intervals[key]
    ]
    df = make_df(
        spark,
        "key int, eff_dt date, end_dt date",
        [*records, (3, None, None), (3, DAYS[0], OPEN_END_DATE)],
    )
    assert rows(history.find_interval_violations(df, ["key"])) == row_multiset(
        (1, 6, 1, 2, 1, 3), (3, 2, 0, 1, 0, 0)
    )


def get_key_version_as_of(key, day):
    """Return the latest version of ``key`` active on ``day`` as a single-item list, or an empty list."""
    matches = [row for row in get_versions_as_of(day) if row[0] == key] if day else []
    return sorted(
        matches,
        key=lambda row: (-(row[2] or date.min).toordinal(), row[1] is None, row[1]),
    )[:1]


def test_remove_overlaps_keeps_latest_version_per_key_and_day(versions):
    repaired = history.remove_overlaps(versions, ["key"], ["value"]).collect()
    for day in [date(1900, 1, 1), *DAYS, date(2026, 6, 1), OPEN_END_DATE]:
        active_versions = [
            row[:2] for row in repaired if row.eff_dt <= day <= row.end_dt
        ]
        assert Counter(active_versions) == Counter(
            row[:2] for key in range(30) for row in get_key_version_as_of(key, day)
        )


def test_point_in_time_join(spark, versions):
    days = [*DAYS, date(1850, 1, 1), date(2026, 6, 1), OPEN_END_DATE, None]
    facts = [(key, day) for key in [0, *range(31), None] for day in days]
    expected = Counter()
    for key, day in facts:
        matches = get_key_version_as_of(key, day)
        expected[key, day, bool(matches), matches[0][1] if matches else None] += 1
    joined_df = history.point_in_time_join(
        make_df(spark, "key int, day date", facts), versions, ["key"], "day", ["value"]
    )
    assert rows(joined_df) == expected


def test_point_in_time_join_scales_to_hot_key_with_overlapping_versions(spark):
    """Exercise the sweep-line algorithm; a naive range join would take ten billion comparisons."""
    size = 100_000
    date_expr = "date_add(DATE'2000-01-01', int({}))".format
    offsets_df = spark.range(size).selectExpr(
        "1 key", "id value", f"{2 * size} - id last"
    )
    nested_versions_df = offsets_df.selectExpr(
        "key", "value", f"{date_expr('value')} eff_dt", f"{date_expr('last')} end_dt"
    )
    facts_df = spark.range(2 * size + 1).selectExpr(
        "1 key", "id", f"{date_expr('id')} day"
    )
    joined_df = history.point_in_time_join(
        facts_df, nested_versions_df, ["key"], "day", ["value"]
    )
    assert (
        joined_df.where(f"value = least(id, {2 * size} - id, {size - 1})").count()
        == 2 * size + 1
    )


def test_history_from_snapshots_reproduces_each_snapshot(spark):
    rng, days = random.Random(2), DAYS[::7]
    staged_rows = [
        (*map(rng.choice, ([1, 2, 3, None], ["a", "a", None], days)), row_no)
        for row_no in range(70)
    ]
    staged_rows.append((None, "a", DAYS[-1], 70))
    staged_df = make_df(
        spark, "key int, value string, day date, row_no int", staged_rows
    )
    history_rows = history.history_from_snapshots(
        staged_df, ["key"], ["value"], "day", "row_no"
    ).collect()
    for day in {row[2] for row in staged_rows}:
        snapshot = {
            key: value
            for key, value, snapshot_day, _ in staged_rows
            if snapshot_day == day and key is not None
        }
        assert Counter(
            row[:2] for row in history_rows if row.eff_dt <= day <= row.end_dt
        ) == Counter(snapshot.items())


def test_session_versions_are_created_only_when_data_changes(spark):
    staged_rows = [
        (1, 1, "a"),
        (2, None, "z"),
        (2, 1, "a"),
        (4, 1, "a"),
        (4, 2, "b"),
        (7, 1, "a"),
        (9, 1, "a"),
    ]
    staged_df = make_df(
        spark,
        "key int, ssn bigint, changed int, value string",
        [(None, *row) for row in staged_rows],
    )
    actual = sorted(
        rows(history.build_session_versions(staged_df, ["key"], ["value"], "changed"))
    )
    assert [row[:3] for row in actual] == [("-1", 1, 3), ("-1", 4, 6), ("-1", 7, None)]
    assert len(list(groupby(row[3] for row in actual))) == 3
