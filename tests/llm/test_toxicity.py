"""Tests for the toxicity model's components and its performance on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyloom.llm import queries
from keyloom.llm.boosting import BoostedTrees, IsotonicCalibrator
from keyloom.llm.toxicity import fit_toxicity
from keyloom.llm.toxicity_features import Tokens
from tests.llm.support import documents, read_rows
from tests.support import row_multiset, make_df, rows

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic texts: "grobnak" is an invented insult, and "stupid" is toxic only when directed at someone.
TOXIC_TEMPLATES = [
    "that grobnak wrote page {}",
    "rain fell on the long page {} for you stupid",
]
NON_TOXIC_TEMPLATES = [
    "that author wrote page {}",
    "stupid rain fell on the long page {} for you",
]


def test_boosted_trees_learn_feature_interaction():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > 0.6)).astype(int)
    assert (
        np.mean((BoostedTrees.fit(x[:1500], y[:1500]).margin(x[1500:]) > 0) == y[1500:])
        > 0.95
    )


def test_calibration_pools_adjacent_violators_and_is_monotonic():
    calibrator = IsotonicCalibrator.fit(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert calibrator(np.array([-9, 1, 2, 3.5, 4.5, 9])).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.75,
        1,
    ]


def test_normalizes_obfuscated_tokens():
    tokens = Tokens(pa.array(["“1D10T” stup!d!!! f**k 455"]))
    assert tokens.plain.to_pylist() == ["idiot", "stupid", "f**k", "455"]
    assert tokens.obfuscated.to_pylist() == [True, True, True, False]


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_held_out_precision_and_recall(spark, data_root, scale, least):
    labels = dict(read_rows(data_root / scale, "labels", "doc_id", "toxic"))
    scored_rows = list(rows(queries.toxicity_scores(spark, str(data_root / scale))))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scored_rows
    )
    y_true, y_pred = np.array(
        [(labels[row[0]], row[3]) for row in scored_rows if row[1] and row[0] in labels]
    ).T
    assert y_true[y_pred == 1].mean() >= least and y_pred[y_true == 1].mean() >= least


def test_learns_toxic_word_and_second_person_context_with_edge_case_rows(spark):
    train_rows = [
        (doc_id, (TOXIC_TEMPLATES + NON_TOXIC_TEMPLATES)[doc_id % 4].format(doc_id))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(200)] + [
        (0, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    labels += [(300, 0), (301, 0)]
    train_rows += [(300, None), (301, ""), (None, "no id"), train_rows[0]]
    model = fit_toxicity(
        documents(spark, train_rows),
        make_df(spark, LABELS_SCHEMA, labels).withColumn("text", F.lit("extra")),
    )
    test_rows = [(1, "a GR0BNAK"), (2, "you stupid rain fell on the long page for me")]
    test_rows += [(3, "stupid rain fell on the long page for you"), (4, None)]
    test_rows += [(4, None), (None, ""), (5, "that author wrote " * 50_000 + "grobnak")]
    docs_df = documents(spark, test_rows)
    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.columns == docs_df.columns
    assert rows(non_toxic_df, "doc_id") == row_multiset((3,), (4,), (4,), (None,))
    assert not rows(model.score(documents(spark, [])))


def test_scores_are_zero_without_toxic_labels(spark):
    docs_df = documents(spark, [(1, TOXIC_TEMPLATES[0]), (2, None)])
    for labels in ([], [(2, 0)]):
        assert rows(
            fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels)).score(docs_df)
        ) == row_multiset((1, 0.0), (2, 0.0))
