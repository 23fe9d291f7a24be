"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import map_text_batches, make_text_udf
from keyloom.llm.boosting import BoostedTrees, IsotonicCalibrator
from keyloom.llm.corpus import stored, text_or_empty
from keyloom.llm.toxicity_features import Lexicon, Tokens, dense_features

_SLICE_BYTES = 2**21
_COUNT_COLUMNS = ("uses", "toxic_uses", "toxic_texts")

# Term weights use a lower confidence bound. The z-score is high to account for multiple comparisons across terms.
_WILSON_Z_SCORE = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Scores documents by text only. Null texts are treated as empty; a model trained without toxic examples scores all 0."""

    lexicon: Lexicon
    ensembles: list[BoostedTrees]
    calibration: IsotonicCalibrator

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score`` (toxicity probability), in a single scan with no shuffle.

        Long texts are not truncated. Identical texts get the same score regardless of ID, including null IDs.
        Other columns are ignored, and empty input gives empty output.
        """
        return docs.select("doc_id", self._score_of(docs).alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows that score below ``threshold``, without a shuffle."""
        return docs.where(self._score_of(docs) < threshold)

    def _score_of(self, docs: DataFrame) -> Column:
        return make_text_udf(self._scores, _SLICE_BYTES)(
            F.make_valid_utf8(text_or_empty(docs))
        )

    def _scores(self, texts: pa.Array) -> np.ndarray:
        x = dense_features(Tokens(texts), self.lexicon, np.full(len(texts), -1))
        margins = [trees.margin(x) for trees in self.ensembles] or [np.zeros(len(x))]
        return self.calibration(np.mean(margins, axis=0))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_terms: int = 20_000,
    folds: int = 5,
) -> ToxicityModel:
    """Fit a lexicon, boosted trees and a calibrator from ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_rows`` labelled documents are sampled by a hash of their ID. Only their features and up to
    ``max_terms`` terms are collected to the driver. Null labels and IDs are ignored. Texts are deduplicated, and
    count as toxic if any copy is labelled toxic. Lexicon features and calibration margins are computed
    out-of-fold to prevent target leakage between stages.
    """
    with stored(
        _build_training_set(docs, labels, max_rows, folds), prior=F.avg("toxic")
    ) as examples:
        lexicon = _fit_lexicon(
            examples.rows, examples.metrics["prior"] or 0.0, max_terms, folds
        )
        featurize = partial(_extract_features, lexicon)
        keep_cols = ["order", "fold", "toxic"]
        features = map_text_batches(
            examples.rows,
            featurize,
            "x array<double>",
            keep=keep_cols,
            slice_bytes=_SLICE_BYTES,
        )
        sample = features.orderBy("order").limit(max_rows).toArrow()
    y = sample["toxic"].to_numpy()
    fold_ids = sample["fold"].to_numpy()
    x = np.array(sample["x"].to_pylist())
    margins = np.zeros(len(y))
    ensembles = []
    for holdout_fold in np.unique(fold_ids):
        ensembles.append(
            BoostedTrees.fit(x[fold_ids != holdout_fold], y[fold_ids != holdout_fold])
        )
        margins[fold_ids == holdout_fold] = ensembles[-1].margin(
            x[fold_ids == holdout_fold]
        )
    return ToxicityModel(lexicon, ensembles, IsotonicCalibrator.fit(margins, y))


def _build_training_set(
    docs: DataFrame, labels: DataFrame, max_rows: int, folds: int
) -> DataFrame:
    valid_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled = docs.select("doc_id", text_or_empty(docs).alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled.groupBy(F.make_valid_utf8("text").alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    return deduplicated.withColumn("order", F.xxhash64("text")).withColumn(
        "fold", F.pmod("order", folds)
    )


def _fit_lexicon(
    examples: DataFrame, prior: float, max_terms: int, folds: int
) -> Lexicon:
    """Select terms significantly more frequent in toxic texts. Weight ``i`` holds out fold ``i``; the last uses all folds."""
    schema = "term string, fold long, uses long, toxic_uses long, toxic_texts long"
    partial_counts = map_text_batches(
        examples, _count_terms, schema, keep=[], slice_bytes=_SLICE_BYTES
    )

    def compute_weight(holdout_fold: int) -> Column:
        uses, toxic_uses, toxic_texts = (
            F.sum(F.when(F.col("fold") != holdout_fold, F.col(name)))
            for name in _COUNT_COLUMNS
        )
        lower_bound = _wilson_lower_bound(toxic_uses, uses)
        return F.when(
            (toxic_texts > 1) & (lower_bound > prior),
            (lower_bound - prior) / (1 - prior),
        ).otherwise(0.0)

    term_weights = partial_counts.groupBy("term").agg(
        F.array(*map(compute_weight, range(folds + 1))).alias("weights")
    )
    max_weight = F.array_max("weights")
    terms = (
        term_weights.where(max_weight > 0)
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    return Lexicon(
        terms["term"].combine_chunks(),
        np.array(terms["weights"].to_pylist()).reshape(-1, folds + 1),
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _WILSON_Z_SCORE * F.sqrt(
        successes * (trials - successes) / trials + _WILSON_Z_SCORE**2 / 4
    )
    return (successes + _WILSON_Z_SCORE**2 / 2 - margin) / (trials + _WILSON_Z_SCORE**2)


def _count_terms(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Count each term in the batch by fold. Within a text, a stem counts once per distinct word with that stem."""
    tokens = Tokens(batch["text"])
    forms = tokens.terms()
    terms = pa.concat_arrays(forms).dictionary_encode()
    codes = (
        terms.indices.fill_null(-1).to_numpy().reshape(len(forms), -1).astype(np.int64)
    )
    pairs = codes[:, tokens.spelling] * batch.num_rows + tokens.row
    pairs = pairs[:, np.unique(pairs[0], return_index=True)[1]]
    pairs, counts = np.unique(pairs[pairs >= 0], return_counts=True)
    term_idx, row_idx = np.divmod(pairs, batch.num_rows)
    toxic = batch["toxic"].to_numpy()[row_idx]
    stats = pa.table(
        [term_idx, batch["fold"].take(row_idx), counts, counts * toxic, toxic],
        names=["term", "fold", *_COUNT_COLUMNS],
    )
    totals = stats.group_by(["term", "fold"], use_threads=False).aggregate(
        [(name, "sum") for name in _COUNT_COLUMNS]
    )
    columns = {
        name.removesuffix("_sum"): totals[name].combine_chunks()
        for name in totals.column_names
    }
    return {**columns, "term": terms.dictionary.take(columns["term"])}


def _extract_features(lexicon: Lexicon, batch: pa.RecordBatch) -> dict[str, list]:
    return {
        "x": dense_features(
            Tokens(batch["text"]), lexicon, batch["fold"].to_numpy()
        ).tolist()
    }
