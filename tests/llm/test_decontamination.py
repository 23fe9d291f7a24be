"""Tests for the prefix-filtered decontamination join against a brute-force sliding-window search."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyloom.llm.decontamination import Decontaminator
from tests.llm.support import CLUSTER_LIKE_CONF, documents, generate_overlapping_texts
from tests.support import make_df, rows, settings

BENCHMARK_SCHEMA = "item_id long, text string"
TEXTS = generate_overlapping_texts(
    4, 90, ["a", "B", "b,", "c-d", "É", "é", "7", "f", "g"], " "
)
BENCHMARK = TEXTS[:12] + [
    (1, None),
    (2, "?!"),
    (3, "Lonely"),
    (3, "Lonely"),
    (4, "two_words"),
    (None, "has no id"),
]
CORPUS = TEXTS[12:] + [
    (2000, None),
    (2001, ""),
    (None, "LONELY."),
    *[(2002, "two words lonely two")] * 2,
]
CORPUS += [
    (2002, "words"),
    (2003, "it has no id"),
    (2004, "other " * 20_000 + "two\nwords"),
]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_overlap(doc_id, text, decontaminator):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    starts_by_window = {
        tuple(words[start : start + decontaminator.window_words]): []
        for start in range(len(words))
    }
    for start in range(len(words)):
        starts_by_window[
            tuple(words[start : start + decontaminator.window_words])
        ].append(start)
    for item_id, item_words in [
        (item_id, tokenize(item_text))
        for item_id, item_text in BENCHMARK
        if tokenize(item_text)
    ]:
        size = min(len(item_words), decontaminator.window_words)
        max_mismatches = min(
            decontaminator.mismatches, max(size // decontaminator.shingle_words - 1, 0)
        )
        for item_start in range(len(item_words) - size + 1):
            for window, starts in starts_by_window.items():
                if (
                    len(window) >= size
                    and sum(
                        a != b
                        for a, b in zip(
                            item_words[item_start : item_start + size], window
                        )
                    )
                    <= max_mismatches
                ):
                    hit_positions.update(
                        start + offset for start in starts for offset in range(size)
                    )
                    item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(item_ids - {None})),
    )


@pytest.mark.parametrize(
    "search",
    [
        Decontaminator(6),
        Decontaminator(6, filter_bits=10),
        Decontaminator(8, shingle_words=2, mismatches=2),
    ],
    ids=["exact", "small-filter", "mismatches"],
)
def test_overlaps_match_brute_force_on_edge_case_rows(spark, search):
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, BENCHMARK).withColumn(
        "window", F.lit("extra")
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        actual = search.overlaps(documents(spark, CORPUS), benchmark_df).collect()
    expected = Counter(expected_overlap(*row, search) for row in CORPUS)
    assert (
        Counter(
            (row.doc_id, row.n_words, tuple(row.hit_words), tuple(row.item_ids))
            for row in actual
        )
        == expected
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = documents(spark, CORPUS)
    decontaminator = Decontaminator(6)
    clean_df = decontaminator.drop_contaminated(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, BENCHMARK)
    )
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text") == Counter(
        row for row in CORPUS if not expected_overlap(*row, decontaminator)[2]
    )


def test_empty_corpus_or_benchmark(spark):
    assert (
        not Decontaminator()
        .overlaps(documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, BENCHMARK))
        .collect()
    )
    overlaps_df = Decontaminator().overlaps(
        documents(spark, [(1, "some words")]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert overlaps_df.collect() == [(1, 2, [], [])]
