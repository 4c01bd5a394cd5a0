"""Gradient-boosted trees for feature matrices too large for ``GBTClassifier``, which caches several objects per row.

The algorithm and the resulting model type match MLlib's: the first tree is fitted to labels of -1 and 1, later trees
to the gradient of the logistic loss, with rows subsampled per tree and features per node. Here Spark caches the rows
in blocks that use a few bits per feature. Each tree level is one job that aggregates the block histograms for all
model variants at once. Histograms are built only for the smaller of two sibling nodes; the other sibling's are
derived by subtraction from the parent's.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import islice
from operator import add, attrgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, shiftrightunsigned, xxhash64

from rebasket.features.matrix import as_number
from rebasket.sources import folders
from rebasket.sources.scratch import create_scratch_folder, create_small_table

_N_BINS = 32
# As in MLlib, only the bin edges are computed from a sample. Every row is binned and used for training.
_BIN_SAMPLE_ROWS = 50_000
_ROWS_PER_CHUNK = 10_000
_CHUNKS_PER_BLOCK = 25
_ROWS_PER_TASK = 4_000_000
_WORD_BITS = 16
# With at least this many rows, one joint histogram of two features is faster to build than two separate ones.
_JOINT_HISTOGRAM_MIN_ROWS = 3_000
# Number of task histograms merged by each reducer in treeReduce.
_FAN_IN = 32
# Targets are quantized to integer multiples of this step, so the trees do not depend on how rows are partitioned.
_TARGET_STEP = 2.0**-20
# Within a block, the low bits of each quantized target sum hold the row count.
_COUNT_BITS = (_ROWS_PER_CHUNK * _CHUNKS_PER_BLOCK).bit_length()

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class _PackedBins:
    """Bin indices by feature and row, bit-packed because every pass copies them out of Spark's cache.

    Row indices are always in bounds. The ``wrap`` mode is used only because it makes NumPy's ``take`` faster.
    """

    def __init__(self, bins: np.ndarray):
        bit_widths = [int(max_bin).bit_length() for max_bin in bins.max(axis=1)]
        self.places = [()] * len(bins)
        self.words = []
        used_bits = [0] * len(bins)
        for column in sorted(
            range(len(bins)), key=bit_widths.__getitem__, reverse=True
        ):
            word = next(
                i
                for i, n_bits in enumerate(used_bits)
                if n_bits + bit_widths[column] <= _WORD_BITS
            )
            if word == len(self.words):
                self.words.append(np.zeros(bins.shape[1], np.uint16))
            self.words[word] |= bins[column].astype(np.uint16) << used_bits[word]
            self.places[column] = word, used_bits[word], (1 << bit_widths[column]) - 1
            used_bits[word] += bit_widths[column]

    def at_most(self, column: int, max_bin: int, rows: np.ndarray) -> np.ndarray:
        word, shift, mask = self.places[column]
        return (
            self.words[word].take(rows, mode="wrap") & mask << shift
            <= min(max_bin, mask) << shift
        )

    def select(self, columns: Sequence[int], rows: np.ndarray) -> list[np.ndarray]:
        bit_fields = [self.places[column] for column in columns]
        row_words = {
            word: self.words[word].take(rows, mode="wrap")
            for word in {word for word, _, _ in bit_fields}
        }
        return [row_words[word] >> shift & mask for word, shift, mask in bit_fields]


# A block of rows: packed bins, labels as -1 and 1, key hashes, and the current margins of each fit.
_Block = tuple[_PackedBins, np.ndarray, np.ndarray, np.ndarray]


@dataclass
class _Node:
    """A tree node. While it can still be split, ``tried`` holds its sampled candidate features.

    ``tallied`` holds the features whose histograms the next pass builds for this node.
    """

    count: float = 0.0
    total: float = 0.0
    tried: Sequence[int] = ()
    tallied: Sequence[int] = ()
    input: int = -1
    last_left_bin: int = 0
    gain: float = -1.0
    children: Sequence["_Node | None"] = ()

    @property
    def value(self) -> float:
        return self.total / max(self.count, 1)


# Sibling nodes, the features they need histograms for, and the parent's histograms of those (None for a root).
_NodeGroup = tuple[Sequence[_Node], list[int], np.ndarray | None]


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the edges of roughly equal-frequency bins, placed midway between distinct values."""
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= _N_BINS:
        return midpoints
    steps = np.arange(1, _N_BINS)
    quantile_indices = (np.cumsum(counts) - counts / 2)[1:].searchsorted(
        steps * counts.sum() / _N_BINS, "right"
    )
    edge_indices = np.maximum.accumulate(quantile_indices - steps) + steps
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def _assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index; NaN goes in the last bin. With so few edges, counting beats binary search."""
    return len(edges) - (np.ascontiguousarray(values) <= edges[:, None]).view(
        np.uint8
    ).sum(axis=0, dtype=np.uint8)


def _build_binned_blocks(
    df: DataFrame, n_rows: int, bin_edges: list[np.ndarray], n_fits: int
) -> RDD:
    """Bin the rows into blocks, partitioned evenly across the cores since every pass waits for its slowest task."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(i, _ROWS_PER_CHUNK)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_CHUNK)
        ):
            *features, labels, hashes = (
                rows["numbers"].flatten().to_numpy().reshape(len(rows), -1).T
            )
            if not np.isin(labels, (0, 1)).all():
                raise ValueError("every label must be 0 or 1")
            chunk = np.vstack(
                [*map(_assign_bins, features, bin_edges), labels.astype(np.uint8)]
            )
            yield pa.record_batch(
                {
                    "piece": [chunk.tobytes()],
                    "hashes": [hashes.astype(np.uint32).tobytes()],
                }
            )

    def merge_chunks(partition: Iterator) -> Iterator[_Block]:
        while chunks := list(islice(partition, _CHUNKS_PER_BLOCK)):
            table = np.hstack(
                [
                    np.frombuffer(row.piece, np.uint8).reshape(len(bin_edges) + 1, -1)
                    for row in chunks
                ]
            )
            hashes = np.concatenate(
                [np.frombuffer(row.hashes, np.uint32) for row in chunks]
            )
            margins = np.zeros((n_fits, len(hashes)), np.float32)
            yield _PackedBins(table[:-1]), 2 * table[-1].astype(
                np.int8
            ) - 1, hashes, margins

    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(n_rows / (n_cores * _ROWS_PER_TASK))
    # Spark's Arrow writer has overhead per column per row, so a single array column transfers several times faster.
    row_array = array(
        *df.drop("_hash").columns, col("_hash").bitwiseAND(2**32 - 1).cast("double")
    )
    df = df.select(row_array.alias("numbers"))
    return (
        df.mapInArrow(bin_batches, "piece binary, hashes binary")
        .repartition(n_tasks)
        .rdd.mapPartitions(merge_chunks)
    )


def _route_rows_to_leaves(
    node: _Node, bins: _PackedBins, rows: np.ndarray
) -> Iterator[tuple[_Node, np.ndarray]]:
    """Yield each leaf, from left to right, with the subset of ``rows`` routed to it."""
    if node.children:
        left_mask = bins.at_most(node.input, node.last_left_bin, rows)
        for child, mask in zip(node.children, (left_mask, ~left_mask)):
            if child:
                yield from _route_rows_to_leaves(
                    child, bins, rows.take(mask.nonzero()[0], mode="wrap")
                )
    else:
        yield node, rows


def _prune_inactive_branches(node: _Node) -> _Node | None:
    """Copy a tree, replacing each branch that needs no histograms with ``None``."""
    children = [_prune_inactive_branches(child) for child in node.children]
    return replace(node, children=children) if node.tallied or any(children) else None


def _fill_histograms(
    columns: list[np.ndarray], weights: np.ndarray, histograms: Iterator[np.ndarray]
) -> None:
    """For each binned column, fill the next array in ``histograms`` with the sum of row weights per bin."""
    n_paired = len(columns) // 2 * 2 if len(weights) >= _JOINT_HISTOGRAM_MIN_ROWS else 0
    for i in range(0, n_paired, 2):
        joint = np.zeros((_N_BINS, _N_BINS), np.int64)
        np.add.at(joint.ravel(), columns[i] * _N_BINS + columns[i + 1], weights)
        joint.sum(axis=1, out=next(histograms))
        joint.sum(axis=0, out=next(histograms))
    for column in columns[n_paired:]:
        np.add.at(next(histograms), column, weights)


def _compute_histograms(
    active_trees: list[tuple], n_histograms: int, is_first_tree: bool, block: _Block
) -> np.ndarray:
    """Return the sampled row count and target sum per bin, for each ``tallied`` feature of each node."""
    bins, labels, hashes, margins = block
    histograms = np.zeros((n_histograms, _N_BINS), np.int64)
    histogram_iter = iter(histograms)
    sample_rows = cache(
        lambda multiplier, fraction: np.flatnonzero(
            hashes * multiplier < int(fraction * 2**32)
        )
    )
    for fit_id, root, multiplier, subsampling_rate in active_trees:
        targets = labels if is_first_tree else 2 * (labels - np.tanh(margins[fit_id]))
        quantized_targets = np.rint(targets / np.float32(_TARGET_STEP))
        for leaf, rows in _route_rows_to_leaves(
            root, bins, sample_rows(multiplier, subsampling_rate)
        ):
            packed_stats = (
                quantized_targets.take(rows, mode="wrap").astype(np.int64)
                << _COUNT_BITS
                | 1
            )
            _fill_histograms(
                bins.select(leaf.tallied, rows), packed_stats, histogram_iter
            )
    return np.stack(
        [histograms & (1 << _COUNT_BITS) - 1, histograms >> _COUNT_BITS], axis=-1
    )


def _split_node(node: _Node, histograms: np.ndarray, min_leaf_rows: float) -> None:
    """Apply the split that reduces variance most, if any does so with at least ``min_leaf_rows`` in each child."""
    candidates, node.tried = node.tried, ()
    left_stats = np.cumsum(histograms, axis=1)
    counts, totals = np.moveaxis(
        np.stack([left_stats, left_stats[:, -1:] - left_stats]) * (1, _TARGET_STEP),
        -1,
        0,
    )
    node.count, node.total = counts.item(0, 0, -1), totals.item(0, 0, -1)
    means = totals / np.maximum(counts, 1)
    gains = (
        (means[0] - means[1]) ** 2
        * counts.prod(axis=0)
        * (counts.min(axis=0) >= min_leaf_rows)
    )
    best = divmod(int(gains.argmax()), _N_BINS)
    if gains[best] > 0:
        node.input, node.last_left_bin, node.gain = (
            candidates[best[0]],
            best[1],
            gains.item(best) / node.count**2,
        )
        node.children = [
            _Node(counts.item(side, *best), totals.item(side, *best)) for side in (0, 1)
        ]


def _grow_trees(
    blocks: RDD, n_rows: int, fits: dict[int, tuple[list[int], dict]], tree_id: int
) -> dict[int, _Node]:
    """Grow tree ``tree_id`` of each fit. Only histograms, bounded in size by the settings, reach the driver."""
    rngs = {
        fit_id: np.random.default_rng([params["seed"] % 2**64, tree_id])
        for fit_id, (_, params) in fits.items()
    }
    multipliers = {
        fit_id: rng.integers(2**32, dtype=np.uint32) | np.uint32(1)
        for fit_id, rng in rngs.items()
    }

    def sample_features(fit_id: int) -> list[int]:
        columns, params = fits[fit_id]
        n_sampled = math.ceil(float(params["featureSubsetStrategy"]) * len(columns))
        return [
            columns[i]
            for i in sorted(rngs[fit_id].permutation(len(columns))[:n_sampled])
        ]

    def expand_node(
        fit_id: int, node: _Node, columns: list[int], histograms: np.ndarray, depth: int
    ) -> _NodeGroup | None:
        """Split a node if possible, and return its children as a group if either can be split further."""
        _, params = fits[fit_id]
        min_leaf_rows = (
            params["minWeightFractionPerNode"] * n_rows
            if params["maxDepth"]
            else math.inf
        )
        _split_node(
            node, histograms[list(map(columns.index, node.tried))], min_leaf_rows
        )
        for child in node.children if depth < params["maxDepth"] else ():
            # A child with too few rows for two leaves still advances the RNG, but needs no histograms.
            sampled_features = sample_features(fit_id)
            child.tried = sampled_features if child.count >= 2 * min_leaf_rows else ()
        candidates = sorted(
            {column for child in node.children for column in child.tried}
        )
        if not candidates:
            return None
        # Deeper nodes may sample any feature.
        required_columns = columns if depth + 1 < params["maxDepth"] else candidates
        min(node.children, key=attrgetter("count")).tallied = required_columns
        return (
            node.children,
            required_columns,
            histograms[list(map(columns.index, required_columns))],
        )

    roots = {
        fit_id: _Node(tried=sample_features(fit_id), tallied=columns)
        for fit_id, (columns, _) in fits.items()
    }
    level, depth = {
        fit_id: [([root], root.tallied, None)] for fit_id, root in roots.items()
    }, 0
    reduce_depth = max(math.ceil(math.log(blocks.getNumPartitions(), _FAN_IN)), 1)
    while level:
        active_trees = [
            (
                i,
                _prune_inactive_branches(roots[i]),
                multipliers[i],
                fits[i][1]["subsamplingRate"],
            )
            for i in level
        ]
        offsets = np.cumsum(
            [len(columns) for groups in level.values() for _, columns, _ in groups]
        )
        totals = blocks.map(
            partial(_compute_histograms, active_trees, offsets[-1], tree_id == 0)
        ).treeReduce(add, reduce_depth)
        group_histograms, next_level, depth = (
            iter(np.split(totals, offsets)),
            {},
            depth + 1,
        )
        for fit_id, groups in level.items():
            for (siblings, columns, parent_histograms), computed_histograms in zip(
                groups, group_histograms
            ):
                for node in siblings:
                    histograms = (
                        computed_histograms
                        if node.tallied
                        else parent_histograms - computed_histograms
                    )
                    node.tallied = ()
                    if node.tried and (
                        child_group := expand_node(
                            fit_id, node, columns, histograms, depth
                        )
                    ):
                        next_level.setdefault(fit_id, []).append(child_group)
        level = next_level
    return roots


def _add_trees(weighted_trees: list[tuple[int, _Node, float]], block: _Block) -> _Block:
    bins, labels, hashes, margins = block
    margins = margins.copy()
    for fit_id, root, weight in weighted_trees:
        for leaf, rows in _route_rows_to_leaves(root, bins, np.arange(len(labels))):
            margins[fit_id][rows] += weight * leaf.value
    return bins, labels, hashes, margins


def _tree_weight(params: dict, tree_id: int) -> float:
    return float(params["stepSize"]) if tree_id else 1.0


def _find_equivalent_fits(
    fits: dict[int, tuple[list[int], dict]], tree_id: int
) -> dict[int, int]:
    """Map each fit to the first fit with the same tree ``tree_id``. Trees 0 and 1 ignore the learning rate."""
    ignored = dict.fromkeys(["maxIter", "stepSize"] if tree_id < 2 else ["maxIter"])
    first_ids = {}
    return {
        i: first_ids.setdefault(repr((columns, params | ignored)), i)
        for i, (columns, params) in fits.items()
    }


def _to_mllib_model(
    spark: SparkSession,
    roots: list[_Node],
    columns: list[int],
    params: dict,
    bin_edges: list[np.ndarray],
) -> GBTClassificationModel:
    """Convert the trees to an MLlib model by writing them in MLlib's persistence format and loading the result."""

    def flatten_tree(node: _Node, node_id: int) -> list[tuple]:
        """List the nodes in pre-order. Splits need no sums of squares, so none are kept and impurities are unknown."""
        stats = (
            node_id,
            node.value,
            -1.0,
            [node.count, node.total, math.nan],
            int(node.count),
            node.gain,
        )
        if not node.children:
            return [(*stats, -1, -1, (-1, [], -1))]
        left = flatten_tree(node.children[0], node_id + 1)
        right = flatten_tree(node.children[1], node_id + 1 + len(left))
        split = (
            columns.index(node.input),
            [bin_edges[node.input][node.last_left_bin]],
            -1,
        )
        return [(*stats, node_id + 1, node_id + 1 + len(left), split), *left, *right]

    def build_metadata(class_name: str, param_map: dict, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        param_maps = {
            "paramMap": param_map,
            "defaultParamMap": {"impurity": "variance"},
        }
        return json.dumps(
            header | {"uid": uuid.uuid4().hex} | param_maps | extra_fields
        )

    path = create_scratch_folder(spark)
    metadata = build_metadata(
        "classification.GBTClassificationModel",
        params,
        numFeatures=len(columns),
        numTrees=len(roots),
    )
    folders.write_text(spark, f"{path}/metadata/part-00000", metadata)
    build_tree_metadata = partial(
        build_metadata,
        "regression.DecisionTreeRegressionModel",
        {"maxDepth": params["maxDepth"]},
    )
    trees = [
        (tree_id, build_tree_metadata(), _tree_weight(params, tree_id))
        for tree_id in range(len(roots))
    ]
    nodes = [
        (tree_id, node)
        for tree_id, root in enumerate(roots)
        for node in flatten_tree(root, 0)
    ]
    create_small_table(
        spark, trees, "treeID int, metadata string, weights double"
    ).write.parquet(f"{path}/treesMetadata")
    create_small_table(spark, nodes, _NODE_SCHEMA).write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)


def fit_binned(
    train_df: DataFrame, n_rows: int, variants: Sequence[tuple[Sequence[str], dict]]
) -> list[GBTClassificationModel]:
    """Fit one model predicting ``label`` for each pair of feature names and ``GBTClassifier`` parameters.

    Rows are sampled by a hash of their keys, so a model depends on neither the partitioning and row order nor the
    other variants, and a block recomputed after executor loss is identical to the original.
    """
    feature_names = list(
        dict.fromkeys(name for features, _ in variants for name in features)
    )
    fits = [
        ([feature_names.index(name) for name in features], params)
        for features, params in variants
    ]
    key_hash = xxhash64("order_id", "product_id").alias("_hash")
    numeric_df = train_df.select(
        *(as_number(name).alias(name) for name in (*feature_names, "label")), key_hash
    )
    sample = numeric_df.filter(
        shiftrightunsigned("_hash", 32) < _BIN_SAMPLE_ROWS / n_rows * 2**32
    ).toArrow()
    bin_edges = [_compute_bin_edges(sample[name].to_numpy()) for name in feature_names]

    trees = [[] for _ in fits]
    blocks = _build_binned_blocks(numeric_df, n_rows, bin_edges, len(fits))
    cached_rdds = []
    try:
        for tree_id in range(max(params["maxIter"] for _, params in fits)):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            active_fits = {
                fit_id: fit
                for fit_id, fit in enumerate(fits)
                if tree_id < fit[1]["maxIter"]
            }
            canonical_ids = _find_equivalent_fits(active_fits, tree_id)
            unique_roots = _grow_trees(
                blocks, n_rows, {i: fits[i] for i in canonical_ids.values()}, tree_id
            )
            roots = {
                fit_id: unique_roots[canonical_id]
                for fit_id, canonical_id in canonical_ids.items()
            }
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            for fit_id, root in roots.items():
                trees[fit_id].append(root)
            weighted_trees = [
                (fit_id, root, _tree_weight(fits[fit_id][1], tree_id))
                for fit_id, root in roots.items()
            ]
            blocks = blocks.map(partial(_add_trees, weighted_trees))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return [
        _to_mllib_model(train_df.sparkSession, roots, *fit, bin_edges)
        for roots, fit in zip(trees, fits)
    ]
