"""Connected components for similarity graphs of any size and depth."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import map_group_batches
from keyloom.llm.corpus import stored
from keyloom.sources.scratch import ScratchTable


def connected_components(links: DataFrame, slice_rows: int = 500_000) -> ScratchTable:
    """Return each non-root ``node`` with ``parent`` set to its root, the smallest node in its component.

    ``links`` is an edge list with long columns ``node`` and ``parent``, where ``parent < node``. Each
    iteration merges connected nodes within batches of ``slice_rows`` edges, then applies pointer jumping
    to halve long paths. Edges are partitioned by their larger endpoint, which has at most one parent per
    batch of the previous iteration, so a huge component is never collected into a single task.
    """
    forest = _contract(links.withColumn("before", F.col("parent")), slice_rows)
    while forest.metrics["moved"]:
        grandparents_df = forest.rows.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        with forest, stored(grandparents_df) as grandparents:
            compressed_df = forest.rows.join(
                grandparents.rows, "parent", "left"
            ).select(
                "node",
                F.coalesce("grandparent", "parent").alias("parent"),
                F.col("parent").alias("before"),
            )
            next_forest = _contract(compressed_df, slice_rows)
        forest = next_forest
    return forest


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return component labels (each component's smallest node) after adding edges ``left[i]``-``right[i]``."""
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _contract(links: DataFrame, slice_rows: int) -> ScratchTable:
    stars_df = map_group_batches(
        links,
        ["node"],
        _contract_to_stars,
        "node long, parent long, moved boolean",
        slice_rows=slice_rows,
    )
    return stored(stars_df, moved=F.count_if("moved"))


def _contract_to_stars(links: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Contract each component to a star rooted at its smallest node, and flag nodes whose parent changed."""
    nodes, endpoints = np.unique(
        np.concatenate((links["node"], links["parent"])), return_inverse=True
    )
    children, parents = endpoints.reshape(2, -1)
    roots = nodes[merge_labels(np.arange(len(nodes)), children, parents)]
    parent_changed = np.zeros(len(nodes), bool)
    parent_changed[children[roots[children] != links["before"].to_numpy()]] = True
    is_non_root = roots != nodes
    return {
        "node": nodes[is_non_root],
        "parent": roots[is_non_root],
        "moved": parent_changed[is_non_root],
    }
