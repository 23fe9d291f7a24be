"""Tests for byte- and word-level repeat detection against brute-force sliding-window references."""

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from keyloom.llm import queries
from keyloom.llm.interval_tree import find_maximal_repeats
from keyloom.llm.substring_dedup import SubstringDedup, find_repeated_runs
from keyloom.llm.suffix_dedup import SuffixDedup
from keyloom.llm.texts import PolynomialHasher, TextBatch
from tests.llm.support import (
    CLUSTER_LIKE_CONF,
    documents,
    generate_overlapping_texts,
    read_rows,
    sha256,
)
from tests.support import row_multiset, rows, settings

SHORT_TEXTS = st.lists(
    st.lists(st.sampled_from([b"a", b"b", b"\0"]), max_size=14), max_size=5
)


def without_earlier_bytes(values, width):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(values), key=lambda row: (row[0] is not None, row[0])
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        deduped = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            len(data) - len(deduped),
            len(re.findall(b"x+", removal_mask)),
            deduped,
        )
    return [results[row] for row in values]


def expected_repeat_positions(texts, width):
    windows_per_text = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in texts
    ]
    counts = Counter(window for windows in windows_per_text for window in windows)
    return [
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(width)
        }
        for windows in windows_per_text
    ]


def without_repeated_words(values, width):
    words_by_row = {row: (row[1] or "").encode().split() for row in values}
    results = {
        row: (
            row[0],
            len(words),
            len(repeat_positions),
            b" ".join(
                w for i, w in enumerate(words) if i not in repeat_positions
            ).decode(),
        )
        for (row, words), repeat_positions in zip(
            words_by_row.items(),
            expected_repeat_positions(words_by_row.values(), width),
        )
    }
    return [results[row] for row in values]


def expected_maximal_repeats(values, min_length):
    occurrences_by_substring = defaultdict(list)
    for document in set(values):
        data = (document[1] or "").encode()
        for start in range(len(data)):
            for end in range(start + min_length, len(data) + 1):
                left = data[:start][-1:] or document
                right = data[end : end + 1] or document
                occurrences_by_substring[data[start:end]].append(
                    ((document[0], start), left, right)
                )
    return Counter(
        frozenset((len(starts), len(substring), *location) for location in starts)
        for substring, occurrences in occurrences_by_substring.items()
        for starts, left_contexts, right_contexts in [zip(*occurrences)]
        if len(set(left_contexts)) > 1 and len(set(right_contexts)) > 1
    )


def group_occurrences(occurrences_df):
    groups = defaultdict(list)
    for repeat_id, *occurrence in occurrences_df.collect():
        groups[repeat_id].append(tuple(occurrence))
    assert all(len(members) == members[0][0] for members in groups.values())
    return Counter(map(frozenset, groups.values()))


@trials(deadline=None, database=None, max_examples=300)
@given(SHORT_TEXTS, st.integers(1, 4))
def test_interval_scan_finds_all_maximal_repeats_and_occurrences(
    char_lists, min_length
):
    values = [b"".join(chars) for chars in char_lists]
    occurrences_by_substring = defaultdict(list)
    batch = TextBatch.of(pa.array(values, pa.binary()))
    for text_index, text in enumerate(values):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                left = text[max(start - 1, 0) : start] or text_index
                right = text[end : end + 1] or text_index
                occurrences_by_substring[text[start:end]].append(
                    (batch.bounds[text_index] + start, left, right)
                )
    candidates = [
        zip(*occurrences) for occurrences in occurrences_by_substring.values()
    ]
    expected = [
        (len(substring), list(starts))
        for substring, (starts, left_contexts, right_contexts) in zip(
            occurrences_by_substring, candidates
        )
        if len(set(left_contexts)) > 1 and len(set(right_contexts)) > 1
    ]
    repeats = find_maximal_repeats(batch, min_length, PolynomialHasher())
    actual = [
        (length, sorted(repeats.positions[repeats.group == i]))
        for i, length in enumerate(repeats.lengths)
    ]
    assert sorted(actual) == sorted(expected)


@trials(deadline=None, database=None, max_examples=300)
@given(SHORT_TEXTS, st.integers(1, 6))
def test_block_anchors_find_every_repeated_run(word_lists, min_words):
    batch = TextBatch.of(
        pa.array([b" ".join(words) for words in word_lists], pa.binary())
    )
    actual = [set() for _ in word_lists]
    for text_index, start, end in zip(
        *find_repeated_runs(batch, min_words, PolynomialHasher())
    ):
        actual[text_index].update(range(start, end))
    assert actual == expected_repeat_positions(word_lists, min_words)


@pytest.mark.parametrize("bucket_rows", [3, 2048])
def test_removes_repeated_bytes_from_edge_case_and_overlapping_texts(
    spark, bucket_rows
):
    values = generate_overlapping_texts(1, 80, ["a", "b", "c", "é", "\0"], "")
    values += [(2000, None), (2001, ""), (2002, "xy" * 100_000), (None, values[0][1])]
    values += [*[(2003, "0123456789abcdef")] * 2, (2004, "klm" * 5), (2005, "z" * 13)]
    with settings(spark, CLUSTER_LIKE_CONF):
        result = SuffixDedup(12, bucket_rows=bucket_rows).remove_repeats(
            documents(spark, values)
        )
        assert rows(result) == Counter(without_earlier_bytes(values, 12))


@pytest.mark.parametrize("bucket_rows", [3, 2048])
def test_removes_repeated_words_from_edge_case_and_overlapping_texts(
    spark, bucket_rows
):
    values = generate_overlapping_texts(
        2, 80, ["a", "A", "b.", "é", "long-word", "\xa0"], " "
    )
    values += [
        (2000, None),
        (2001, " "),
        (2002, "x y " * 50_000),
        (None, values[1][1].replace(" ", "\r\n")),
    ]
    values += [
        *[(2003, "1 2 3 4 5 6 7 8 9")] * 2,
        (2004, "k l m n o p q r"),
        (2004, "k l m n o p q s"),
    ]
    with settings(spark, CLUSTER_LIKE_CONF):
        result = SubstringDedup(7, bucket_rows=bucket_rows).remove_repeats(
            documents(spark, values)
        )
        assert rows(result) == Counter(without_repeated_words(values, 7))


@pytest.mark.parametrize("bucket_rows", [1, 2048])
def test_repeat_group_includes_all_occurrences_across_excerpts(spark, bucket_rows):
    passage = sha256("one") + sha256("two")
    other_passage = sha256("three")
    values = [
        (1, f"<{passage}>"),
        (2, f"(({passage})){other_passage}"),
        (3, f"{other_passage}-{passage}"),
        (4, f"<{passage}]"),
    ]
    groups = defaultdict(set)
    for repeat_id, *occurrence in rows(
        SuffixDedup(12, bucket_rows=bucket_rows).repeat_groups(documents(spark, values))
    ):
        groups[repeat_id].add(tuple(occurrence))
    assert {
        (4, 128, 1, 1),
        (4, 128, 2, 2),
        (4, 128, 3, 65),
        (4, 128, 4, 1),
    } in groups.values()
    assert {(2, 64, 2, 132), (2, 64, 3, 0)} in groups.values()
    for members in groups.values():
        (substring,) = {
            dict(values)[doc_id][start : start + length]
            for _, length, doc_id, start in members
        }
        assert sum(text.count(substring) for _, text in values) == len(members)


def test_repeat_groups_match_maximal_repeats_on_edge_case_and_nested_texts(spark):
    values = generate_overlapping_texts(3, 30, ["a", "b", "c", "é", "\0"], "")
    longest_text = max((text for _, text in values), key=len)
    values += [
        (2000, None),
        (2001, ""),
        (2002, "xy" * 15),
        (None, longest_text),
        *[(2003, longest_text)] * 2,
    ]
    with settings(spark, CLUSTER_LIKE_CONF):
        assert group_occurrences(
            SuffixDedup(12).repeat_groups(documents(spark, values))
        ) == expected_maximal_repeats(values, 12)


def test_repeat_containing_passage_from_skewed_bucket_is_not_split(spark):
    passage = "0123456789abcdef"
    values = [
        (doc_id, sha256(f"{doc_id}")[:3] + passage + f"{doc_id:04b}")
        for doc_id in range(16)
    ]
    values += [
        (100, f"(left {passage} right)"),
        (101, f"[left {passage} right]"),
        (102, values[0][1]),
    ]
    actual = group_occurrences(
        SuffixDedup(12, bucket_rows=4).repeat_groups(
            documents(spark, values), branch_leaves=4
        )
    )
    assert frozenset({(2, 27, 100, 1), (2, 27, 101, 1)}) in actual
    assert actual == expected_maximal_repeats(values, 12)


def test_empty_input_and_null_text(spark):
    assert not rows(SuffixDedup().repeat_groups(documents(spark, [])))
    assert not rows(SuffixDedup().remove_repeats(documents(spark, [])))
    assert not rows(SubstringDedup().remove_repeats(documents(spark, [])))
    assert rows(
        SubstringDedup().remove_repeats(documents(spark, [(1, None)]))
    ) == row_multiset((1, 0, 0, ""))


@pytest.mark.parametrize(
    ("query", "model", "width"),
    [
        (queries.repeated_bytes, without_earlier_bytes, 100),
        (queries.repeated_passages, without_repeated_words, 35),
    ],
)
def test_query_matches_brute_force_on_sample_corpus(
    spark, data_root, query, model, width
):
    expected = model(
        read_rows(data_root / "sf0.01", "documents", "doc_id", "text"), width
    )
    assert any(0 < row[2] < row[1] for row in expected)
    assert rows(query(spark, str(data_root / "sf0.01"))) == Counter(
        (*row[:-1], sha256(row[-1])) for row in expected
    )
