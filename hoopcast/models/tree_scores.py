"""Vectorised batch inference for fitted MLlib tree ensembles.

MLlib scores one row at a time and deserialises the model in every task. Broadcasting the nodes as
a few arrays gives the same probabilities in a fraction of the time.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from hoopcast.sources.storage import Folder, scratch_scope

TreeModel = RandomForestClassificationModel | GBTClassificationModel

# Up to this depth a row's path fits in one byte, and evaluating every node beats per-row traversal.
TOP_LEVELS = 8
# Number of steps `_walk` takes before dropping rows that have reached a leaf from the active set.
STEPS_PER_SWEEP = 4


class _TreeNodes(NamedTuple):
    """The nodes of all trees as flat arrays. `question` indexes each node's split among the distinct
    `feature <= threshold` conditions. `children` holds (right, left) pairs; rows that satisfy the
    condition go left. Both children of a leaf point to the leaf itself."""

    roots: np.ndarray
    depths: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    question: np.ndarray
    children: np.ndarray
    value: np.ndarray


def build_tree_scorer(
    spark: SparkSession, classifier: TreeModel
) -> Callable[..., Column]:
    """Build a UDF that takes one column per feature and returns the win probability."""
    boosted = isinstance(classifier, GBTClassificationModel)
    # Broadcast a plain tuple, since this package's classes may not be importable on executors.
    broadcast_nodes = spark.sparkContext.broadcast(
        tuple(_extract_nodes(spark, classifier, boosted))
    )

    @arrow_udf("double")
    def predict_win_probability(*inputs: pa.Array) -> pa.Array:
        scores = _sum_leaf_values(_TreeNodes(*broadcast_nodes.value), inputs)
        return pa.array(
            1 / (1 + np.exp(-2 * scores)) if boosted else scores[:, 1] / scores.sum(1)
        )

    return predict_win_probability


def build_depth_scorer(
    spark: SparkSession, forest: RandomForestClassificationModel, depths: Sequence[int]
) -> Callable[..., Column]:
    """Build a UDF that returns an array of win probabilities, truncating the forest at each depth."""
    nodes = _extract_nodes(spark, forest, boosted=False)
    values = np.stack([_node_values_at_depth(nodes, depth) for depth in depths], axis=1)
    broadcast_nodes = spark.sparkContext.broadcast(tuple(nodes._replace(value=values)))

    @arrow_udf("array<double>")
    def predict_win_probabilities(*inputs: pa.Array) -> pa.Array:
        scores = _sum_leaf_values(_TreeNodes(*broadcast_nodes.value), inputs)
        probabilities = scores[:, :, 1] / scores.sum(2)
        offsets = np.arange(
            0, probabilities.size + 1, probabilities.shape[1], dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, probabilities.ravel())

    return predict_win_probabilities


def _node_values_at_depth(nodes: _TreeNodes, depth: int) -> np.ndarray:
    """Return the value predicted at each node when the forest is truncated to `depth`.

    Sibling leaves that predict the same class are merged, matching MLlib's pruning.
    """
    is_leaf = nodes.children[:, 0] == np.arange(len(nodes.children))
    splits_by_level, level = [], nodes.roots
    while len(level := level[~is_leaf[level]]):
        splits_by_level.append(level)
        level = nodes.children[level].ravel()
    for level in splits_by_level[depth:]:
        is_leaf[level] = True
    majority_class = nodes.value.argmax(1)
    for level in reversed(splits_by_level[:depth]):
        right, left = nodes.children[level].T
        is_leaf[level] = (
            is_leaf[right]
            & is_leaf[left]
            & (majority_class[right] == majority_class[left])
        )

    value = nodes.value.copy()
    for level in splits_by_level:
        pruned = level[is_leaf[level]]
        value[nodes.children[pruned]] = value[pruned, None]
    return value


def _sum_leaf_values(nodes: _TreeNodes, inputs: Sequence[pa.Array]) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    columns = np.stack([column.to_numpy(zero_copy_only=False) for column in inputs])
    split_masks = np.stack(
        [
            np.packbits(columns[idx] <= threshold)
            for idx, threshold in zip(nodes.feature, nodes.threshold)
        ]
    )
    scores = np.zeros((columns.shape[1], *nodes.value.shape[1:]))
    for root, depth in zip(nodes.roots, nodes.depths):
        level, positions = _traverse_top_levels(
            nodes, root, min(depth, TOP_LEVELS), split_masks
        )
        positions = positions[: len(scores)]
        if depth <= TOP_LEVELS:
            scores += _gather(nodes.value[level], positions)
        else:
            scores += _gather(
                nodes.value, _walk(nodes, _gather(level, positions), columns)
            )
    return scores


def _traverse_top_levels(
    nodes: _TreeNodes, root: int, depth: int, split_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tree's nodes at `depth`, and each row's position among those nodes.

    Sets of rows are stored as packed bitmasks, like the per-condition results in `split_masks`.
    """
    level = np.array([root])
    node_masks = np.full_like(split_masks[:1], 255)
    positions = np.zeros(8 * split_masks.shape[1], np.uint8)
    for _ in range(depth):
        left_masks = node_masks & _gather(split_masks, nodes.question[level])
        positions += np.unpackbits(np.bitwise_or.reduce(left_masks)) * np.uint8(
            len(level)
        )
        node_masks = np.concatenate([node_masks ^ left_masks, left_masks])
        level = nodes.children[level].T.ravel()
    return level, positions


def _walk(nodes: _TreeNodes, node_ids: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the leaf that each row reaches, starting from its node in `node_ids`."""
    leaves = node_ids.copy()
    rows = np.arange(len(node_ids))
    offsets = nodes.feature * len(node_ids)
    while len(rows):
        for _ in range(STEPS_PER_SWEEP):
            split_ids = _gather(nodes.question, node_ids)
            values = _gather(columns.ravel(), _gather(offsets, split_ids) + rows)
            goes_left = values <= _gather(nodes.threshold, split_ids)
            previous_ids = node_ids
            node_ids = _gather(nodes.children.ravel(), 2 * node_ids + goes_left)
        leaves[rows] = node_ids
        active = np.flatnonzero(node_ids != previous_ids)
        rows = _gather(rows, active)
        node_ids = _gather(node_ids, active)
    return leaves


def _gather(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    # Indices are always in bounds; "wrap" is used because it is the fastest mode.
    return values.take(places, axis=0, mode="wrap")


def _extract_nodes(
    spark: SparkSession, classifier: TreeModel, boosted: bool
) -> _TreeNodes:
    """Save the model and read its nodes back, since the Python API doesn't expose them."""
    with scratch_scope():
        model_dir = Folder.scratch(spark) / "trees"
        classifier.save(model_dir.path)
        nodes_df = spark.read.parquet((model_dir / "data").path).selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "greatest(nodeData.split.featureIndex, 0L) AS feature",
            "nvl(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "nodeData.prediction",
            "nodeData.impurityStats[0] AS losses",
            "nvl(get(nodeData.impurityStats, 1), 0) AS wins",
        )
        table = nodes_df.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    tree, node_id, left, right, feature, threshold, prediction, losses, wins = (
        column.to_numpy() for column in table.columns
    )
    roots = np.flatnonzero(node_id == 0)
    is_leaf = left < 0
    children = roots[tree] + np.where(is_leaf, node_id, [right, left])
    depths, level = np.zeros_like(roots), roots
    while len(level := level[~is_leaf[level]]):
        depths[np.unique(tree[level])] += 1
        level = children[:, level].ravel()
    if boosted:
        value = prediction * np.array(classifier.treeWeights)[tree]
    else:
        value = np.column_stack([losses, wins]) / np.maximum(losses + wins, 1)[:, None]
    thresholds, threshold_ids = np.unique(threshold, return_inverse=True)
    split_keys, split_ids = np.unique(
        feature * len(thresholds) + threshold_ids, return_inverse=True
    )
    feature = split_keys // len(thresholds)
    threshold = thresholds[split_keys % len(thresholds)]
    return _TreeNodes(
        roots, depths, feature, threshold, split_ids, children.T.copy(), value
    )
