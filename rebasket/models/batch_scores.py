"""Vectorized tree inference on Arrow batches. Avoids the vector objects that MLlib builds and converts per row."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


class Tree(NamedTuple):
    """A decision tree as per-node arrays: feature index, split threshold, right child index and weighted prediction.

    The left child is at ``right + 1``. A leaf has a NaN threshold and is its own right child, so traversal stays there.
    """

    inputs: np.ndarray
    bounds: np.ndarray
    right: np.ndarray
    values: np.ndarray
    depth: int


def _parse_tree(debug_string: str, weight: float) -> Tree:
    """Parse a tree's debug string. MLlib only exposes nodes to Python as text, in pre-order and at full precision."""
    lines = (
        line.strip(" )").split()
        for line in debug_string.splitlines()[1:]
        if "Else" not in line
    )
    nodes = [()]

    def parse_node(node_id: int) -> int:
        tokens = next(lines)
        if tokens[0] == "Predict:":
            nodes[node_id] = 0, np.nan, node_id, weight * float(tokens[1])
            return 0
        right = len(nodes)
        nodes[node_id] = int(tokens[2]), float(tokens[4]), right, 0.0
        nodes.extend([(), ()])
        return 1 + max(parse_node(right + 1), parse_node(right))

    depth = parse_node(0)
    return Tree(*map(np.array, zip(*nodes)), depth)


def extract_trees(model: GBTClassificationModel) -> list[Tree]:
    return [
        _parse_tree(tree.toDebugString, weight)
        for tree, weight in zip(model.trees, model.treeWeights)
    ]


def prune_unused_inputs(
    trees: Sequence[Tree], names: Sequence[str]
) -> tuple[list[Tree], tuple[str, ...]]:
    """Drop features that no tree reads, and return the reindexed trees and the remaining feature names."""
    used = np.unique(np.concatenate([tree.inputs for tree in trees]))
    return [
        tree._replace(inputs=used.searchsorted(tree.inputs)) for tree in trees
    ], tuple(names[i] for i in used)


def _staged_log_odds(trees: Sequence[Tree], rows: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield the rows' log odds after each tree. MLlib defines them as twice the weighted sum of tree predictions."""
    features = rows.values.to_numpy()
    offsets = rows.offsets.to_numpy()[:-1].astype(np.intp)
    margins = np.zeros(len(rows))
    # Indices are always in bounds; this mode is only used because it is faster.
    take = partial(np.ndarray.take, mode="wrap")
    for tree in trees:
        node_ids = 0
        for _ in range(tree.depth):
            goes_left = take(features, offsets + take(tree.inputs, node_ids)) <= take(
                tree.bounds, node_ids
            )
            node_ids = take(tree.right, node_ids) + goes_left
        margins += take(tree.values, node_ids)
        yield 2 * margins


def predict_probability(trees: Sequence[Tree], features: Column) -> Column:
    """Return the probability of label 1 for each row's feature array."""

    @arrow_udf("double")
    def predict_batch(rows: pa.Array) -> pa.Array:
        *_, log_odds = _staged_log_odds(trees, rows)
        return pa.array(1 / (1 + np.exp(-log_odds)))

    return predict_batch(features)


def staged_log_losses(trees: Sequence[Tree], features: Column, label: Column) -> Column:
    """Return an array of each row's log loss (natural log) after each boosting iteration."""

    @arrow_udf("array<double>")
    def compute_losses(rows: pa.Array, labels: pa.Array) -> pa.Array:
        signs = 1 - 2 * labels.to_numpy()
        losses = np.column_stack(
            [
                np.logaddexp(0, signs * log_odds)
                for log_odds in _staged_log_odds(trees, rows)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * len(trees), losses.ravel()
        )

    return compute_losses(features, label)
