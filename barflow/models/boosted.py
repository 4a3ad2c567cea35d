"""Gradient-boosted regression trees on full windows: one ensemble per horizon, saved as a Spark ML pipeline.

Spark ML's built-in trees keep a copy of every window, which duplicates each row thirty times, plus another copy per
horizon. These trees are trained on the output of ``build_labelled_segments``, which stores each row once. Each tree
level is one Spark job that aggregates the training residuals into fixed-size histograms, from which splits are chosen.

A single window is also a valid segment, so the output of ``build_labelled_windows`` works for fitting and testing too.
"""

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col

from barflow.models.arrays import ddl_to_arrow_schema, sum_partition_arrays
from barflow.settings import ALL_FEATURES, FORECAST_COLUMNS, TARGETS
from barflow.sources.schemas import double_columns_ddl

KIND = "trees"

# Candidate values for the hyperparameter search.
BOOSTING_GRID = {
    "trees": (8, 16, 32),
    "max_depth": (2, 3, 4),
    "learning_rate": (0.05, 0.25),
}

# As in Spark ML, bin edges are quantiles of a sample of about ``_EDGE_WINDOWS`` windows. Training uses all windows.
_BINS = 32
_EDGE_WINDOWS = 10_000

_WIDTH = len(ALL_FEATURES)
_HORIZONS = len(TARGETS)
_BLOCK_ROWS, _SLAB_ROWS = 1 << 16, 1 << 19
# The bin codes and residuals of this many windows fit in the CPU cache.
_CHUNK_WINDOWS = 8192
# Below this many windows, the larger joint histograms of ``_sums_by_pair`` are not worth their cost.
_LEAST_PAIRED_WINDOWS = 2048
# Cached residuals are refreshed after this many trees, so each pass only applies the trees added since then.
_TREES_PER_RENEWAL = 8
_LEAST_WINDOWS_PER_TASK = 1 << 14
_MOST_WINDOWS_PER_TASK = 1 << 22
_TASKS_PER_MERGE = 32
# Relative tolerance for tied gains. Smaller differences are only due to floating-point summation order.
_TIE = 1e-10

_SCORED = (
    f"symbol string, date date, side string, {double_columns_ddl(TARGETS)}, labels array<double>, "
    "target_mean array<double>, target_scale array<double>, outputs array<double>, model int"
)

# A leaf value, or [place, threshold, left subtree, right subtree], where ``place`` is an index into the flattened
# window. Values up to and including the threshold go left.
Tree = float | list
# A horizon and the path from the root of its tree, with one (place, threshold, is_left) entry per split.
_Node = tuple[int, tuple[tuple[int, float, bool], ...]]
# Maps (place, threshold) to a mask of the windows whose value at that index is at most the threshold.
_SplitPredicate = Callable[[int, float], np.ndarray]


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Every tree after the first fits the residuals and is shrunk by ``learning_rate``."""

    trees: int = 16
    max_depth: int = 3
    learning_rate: float = 0.25
    # Adjacent windows overlap, so smaller leaves would overfit to individual jumps in individual symbols.
    min_leaf_windows: int = 50

    def __post_init__(self):
        if (
            min(self.trees, self.max_depth, self.min_leaf_windows) < 1
            or not 0 < self.learning_rate <= 1
        ):
            raise ValueError(
                f"{self} needs positive sizes and a learning rate above 0 and at most 1."
            )


@dataclass(frozen=True, kw_only=True)
class WarmStartBoosting(BoostingParams):
    """Parameters for resuming from ``start``, a model with fewer trees but the same other settings and training data."""

    start: PipelineModel


class BoostedTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that adds the scaled ``FORECAST_COLUMNS`` to windows with a ``features`` vector column."""

    ensembles = Param(
        Params._dummy(), "ensembles", "each horizon's list of trees, as JSON"
    )

    def trees(self) -> list[list[Tree]]:
        return json.loads(self.getOrDefault(self.ensembles))

    def outputs(self, inputs: Column) -> Column:
        """Return an array column of scaled forecasts, given an array column of window values."""
        ensembles = self.trees()

        @arrow_udf("array<double>")
        def predict(inputs: pa.Array) -> pa.Array:
            values = _flatten_to_numpy(inputs).reshape(len(inputs), -1)
            return _to_list_array(
                _outputs(
                    ensembles,
                    lambda place, threshold: values[:, place] <= threshold,
                    len(values),
                )
            )

        # Mark the UDF as nondeterministic so a downstream filter on the forecasts does not evaluate it twice.
        return predict.asNondeterministic()(inputs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn(
            "_outputs", self.outputs(vector_to_array(col("features")))
        )
        return scored_df.withColumns(
            {name: col("_outputs")[i] for i, name in enumerate(FORECAST_COLUMNS)}
        ).drop("_outputs")


def build_boosting_grid(
    axes: Mapping[str, Sequence] = BOOSTING_GRID,
) -> list[BoostingParams]:
    """Return ``BoostingParams`` for every combination of the field values in ``axes``."""
    return [
        BoostingParams(**dict(zip(axes, values, strict=True)))
        for values in product(*axes.values())
    ]


def fit_trees(segments: DataFrame, params: BoostingParams) -> PipelineModel:
    """Fit the ensembles for all horizons together on every training window of a ``TrainingSet``."""
    train = segments.filter("side = 'train'")
    window_count_expr = f"(size(labels) div {_HORIZONS})"
    num_windows, seq_len = train.selectExpr(
        f"sum({window_count_expr})",
        f"max(size(inputs) div {_WIDTH} - {window_count_expr} + 1)",
    ).first()
    if not num_windows:
        raise ValueError("There are no training windows.")
    bins = _find_bins(train, num_windows, seq_len)
    num_cores = train.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(num_windows // _LEAST_WINDOWS_PER_TASK, num_cores),
        num_windows // _MOST_WINDOWS_PER_TASK,
    )
    ensembles = (
        _get_ensembles(params.start)
        if isinstance(params, WarmStartBoosting)
        else [[] for _ in TARGETS]
    )
    root_histograms = None
    with _persisted(
        _bin_features(train, bins)
        .rdd.coalesce(num_partitions)
        .mapPartitions(partial(_concat_blocks, bins))
    ) as binned_rdd:
        for first_tree in range(len(ensembles[0]), params.trees, _TREES_PER_RENEWAL):
            residuals_rdd, new_ensembles = binned_rdd.map(
                partial(_update_residuals, bins, ensembles)
            ), [[] for _ in TARGETS]
            with (
                _persisted(residuals_rdd) if first_tree else nullcontext(binned_rdd)
            ) as cached_rdd:
                compute_histograms = partial(
                    _error_sums, cached_rdd, bins, new_ensembles
                )
                root_histograms = root_histograms or list(
                    compute_histograms([(horizon, ()) for horizon in range(_HORIZONS)])
                )
                for tree_index in range(
                    first_tree, min(first_tree + _TREES_PER_RENEWAL, params.trees)
                ):
                    learning_rate = params.learning_rate if tree_index else 1.0
                    trees, root_histograms = _grow_next_trees(
                        root_histograms, compute_histograms, bins, params, learning_rate
                    )
                    for ensemble, tree in zip(new_ensembles, trees, strict=True):
                        ensemble.append(tree)
            ensembles = [
                old_trees + new_trees
                for old_trees, new_trees in zip(ensembles, new_ensembles, strict=True)
            ]
    return _build_pipeline(ensembles)


def score_windows(pipeline: PipelineModel, segments: DataFrame) -> DataFrame:
    """Return the labelled windows of ``segments``, with the model's scaled ``outputs`` in place of their inputs."""
    return score_windows_by_model([pipeline], segments).drop("model")


def score_windows_by_model(
    pipelines: Sequence[PipelineModel], segments: DataFrame
) -> DataFrame:
    """Run ``score_windows`` for several pipelines in one pass. ``model`` is the zero-based pipeline index."""
    models = list(map(_get_ensembles, pipelines))
    schema = ddl_to_arrow_schema(_SCORED)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            metadata = block.stretches.select(
                ["symbol", "side", "target_mean", "target_scale"]
            ).take(block.owners)
            columns = dict(zip(metadata.schema.names, metadata.columns, strict=True))
            columns |= zip(
                TARGETS,
                _flatten_to_numpy(block.stretches["returns"])
                .reshape(-1, _HORIZONS)[block.usable]
                .T,
            )
            columns["date"] = block.stretches["dates"].flatten().filter(block.usable)
            columns["labels"] = _to_list_array(block.labels)
            for model_index, ensembles in enumerate(models):
                columns["outputs"] = _to_list_array(
                    _outputs(ensembles, block.goes_left, block.span)[block.starts]
                )
                columns["model"] = np.full(len(block.starts), model_index, np.int32)
                yield pa.RecordBatch.from_pydict(columns, schema)

    return segments.mapInArrow(score_batches, _SCORED)


def compute_staged_losses(
    pipeline: PipelineModel, segments: DataFrame, side: str
) -> np.ndarray:
    """Compute the mean squared error on the ``side`` split after each tree in one pass, with a column per horizon."""
    ensembles = _get_ensembles(pipeline)
    shape = len(ensembles[0]) + 1, _HORIZONS

    def compute_sse_and_count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(shape)
        for block in _iter_blocks(batches):
            sums[-1] += len(block.starts)
            for horizon, residuals in enumerate(block.labels.T):
                for tree_index, tree in enumerate(ensembles[horizon]):
                    residuals = (
                        residuals
                        - _predict([tree], block.goes_left, block.span)[block.starts]
                    )
                    sums[tree_index, horizon] += np.square(residuals).sum()
        return sums

    sums = sum_partition_arrays(
        segments.filter(col("side") == side).select("inputs", "labels"),
        compute_sse_and_count,
        shape,
    )
    return sums[:-1] / sums[-1]


def truncate_ensembles(
    spark: SparkSession, pipeline: PipelineModel, trees: int
) -> PipelineModel:
    """Keep the first ``trees`` trees per ensemble. This equals a shorter fit, as boosting never revises earlier trees."""
    return _build_pipeline([ensemble[:trees] for ensemble in _get_ensembles(pipeline)])


def _build_pipeline(ensembles: list[list[Tree]]) -> PipelineModel:
    stage = BoostedTrees()
    stage.set(stage.ensembles, json.dumps(ensembles))
    return PipelineModel([stage])


def _get_ensembles(pipeline: PipelineModel) -> list[list[Tree]]:
    return pipeline.stages[0].trees()


def _flatten_to_numpy(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy(zero_copy_only=False)


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]).cast(
        pa.list_(pa.float64())
    )


def _outputs(
    ensembles: list[list[Tree]], goes_left: _SplitPredicate, windows: int
) -> np.ndarray:
    return np.column_stack([_predict(trees, goes_left, windows) for trees in ensembles])


def _predict(trees: list[Tree], goes_left: _SplitPredicate, windows: int) -> np.ndarray:
    def get_leaf_indices(tree: Tree, leaves: list[float]) -> np.ndarray:
        if not isinstance(tree, list):
            leaves.append(tree)
            return np.min_scalar_type(len(leaves)).type(len(leaves) - 1)
        left, right = (get_leaf_indices(subtree, leaves) for subtree in tree[2:])
        # Arithmetic on uint8 indices is much faster than conditionally selecting doubles.
        return right - goes_left(*tree[:2]).view(np.uint8) * (right - left)

    predictions = np.zeros(windows)
    for tree in trees:
        leaf_indices = get_leaf_indices(tree, leaf_values := [])
        predictions += np.take(leaf_values, leaf_indices)
    return predictions


class _Block:
    """A batch of concatenated segments. Each window is identified by its start row, which is less than ``span``.

    ``usable`` masks out windows with a non-finite value or label. For the remaining windows, ``starts``, ``labels``
    and ``owners`` hold the start row, labels and segment index.
    """

    def __init__(self, segments: pa.RecordBatch):
        rows = _flatten_to_numpy(segments["inputs"]).reshape(-1, _WIDTH)
        labels = _flatten_to_numpy(segments["labels"])
        labels = labels.reshape(-1, _HORIZONS)
        overlap = (len(rows) - len(labels)) // len(segments)
        segment_indices = np.repeat(
            np.arange(len(segments)),
            segments["labels"].value_lengths().to_numpy() // _HORIZONS,
        )
        starts = np.arange(len(labels)) + overlap * segment_indices
        invalid_cumsum = np.cumulative_sum(
            ~np.isfinite(rows).all(axis=1), include_initial=True
        )
        self.usable = (
            invalid_cumsum[starts + overlap + 1] == invalid_cumsum[starts]
        ) & np.isfinite(labels).all(axis=1)
        self.starts, self.labels, self.owners = (
            starts[self.usable],
            labels[self.usable],
            segment_indices[self.usable],
        )
        self.stretches = segments
        self.features = np.ascontiguousarray(rows.T)
        self.span = len(rows) - overlap

    def goes_left(self, place: int, threshold: float) -> np.ndarray:
        row, feature = divmod(place, _WIDTH)
        return self.features[feature, row : row + self.span] <= threshold


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in filter(len, batches):
        step = max(
            1, _BLOCK_ROWS * _WIDTH * len(batch) // len(batch["inputs"].flatten())
        )
        yield from (
            _Block(batch.slice(offset, step)) for offset in range(0, len(batch), step)
        )


class _Bins(NamedTuple):
    """Sorted ``edges`` per feature, ending in infinity, and the index of each bin's upper edge per window position."""

    edges: list[np.ndarray]
    # Indexed by window row, feature and bin.
    ends: np.ndarray

    def threshold(self, place: int, number: int) -> float:
        row, feature = divmod(place, _WIDTH)
        return float(self.edges[feature][self.ends[row, feature, number]])


def _find_bins(train: DataFrame, windows: int, seq_len: int) -> _Bins:
    fraction = min(1.0, _EDGE_WINDOWS / windows)

    def sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            # Sample at even intervals from each segment's phase, so the result does not depend on partitioning.
            positions = np.arange(len(block.owners)) - np.searchsorted(
                block.owners, block.owners
            )
            sampled_starts = block.starts[
                (
                    positions * fraction
                    + block.stretches["phase"].to_numpy()[block.owners]
                )
                % 1
                < fraction
            ]
            if len(sampled_starts):
                values = block.features[
                    :, (sampled_starts[:, None] + np.arange(seq_len)).ravel()
                ]
                yield pa.record_batch(
                    {"feature": np.arange(_WIDTH), "drawn": _to_list_array(values)}
                )

    def compute_feature_edges(group: pa.Table) -> pa.Table:
        values = _flatten_to_numpy(group["drawn"].combine_chunks()).reshape(-1, seq_len)
        # When sampling, differences between window rows are mostly noise, so the rows are pooled.
        edges = (
            [_compute_bin_edges(values)] * seq_len
            if fraction < 1
            else list(map(_compute_bin_edges, values.T))
        )
        return pa.table(
            {
                "feature": group["feature"][:1],
                "edges": pa.array([edges], pa.list_(pa.list_(pa.float64()))),
            }
        )

    phase_expr = "pmod(xxhash64(symbol, float(labels[0])), 1000003) / 1000003D as phase"
    sample_df = train.selectExpr("inputs", "labels", phase_expr).mapInArrow(
        sample_windows, "feature bigint, drawn array<double>"
    )
    edges_by_feature = dict(
        sample_df.groupBy("feature")
        .applyInArrow(
            compute_feature_edges, "feature bigint, edges array<array<double>>"
        )
        .collect()
    )
    padded_edges = np.full((_WIDTH, seq_len, _BINS), np.inf)
    for feature, edges_by_row in edges_by_feature.items():
        for row, edges in enumerate(edges_by_row):
            padded_edges[feature, row, : len(edges)] = edges
    edges, ends = zip(
        *(
            np.unique(feature_edges, return_inverse=True)
            for feature_edges in padded_edges
        ),
        strict=True,
    )
    return _Bins(
        list(edges),
        np.stack(ends, axis=1).astype(np.min_scalar_type(max(map(len, edges)))),
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return approximately equal-frequency bin edges, placed at midpoints between adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    cum_counts = counts.cumsum()
    steps = np.arange(1, _BINS)
    nearest_indices = np.searchsorted(
        (cum_counts[:-1] + cum_counts[1:]) / 2, steps * cum_counts[-1] / _BINS, "right"
    )
    increasing_indices = np.maximum.accumulate(nearest_indices - steps) + steps
    return midpoints[increasing_indices[increasing_indices < len(midpoints)]]


def _bin_features(train: DataFrame, bins: _Bins) -> DataFrame:
    """Encode each block as one row of bin codes (edges below each value) and labels (NaN where no window starts)."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            codes = np.array(list(map(np.searchsorted, bins.edges, block.features)))
            codes = np.minimum(codes, bins.ends[0, :, -1:]).astype(bins.ends.dtype)
            labels = np.full((_HORIZONS, block.features.shape[1]), np.nan)
            labels[:, block.starts] = block.labels.T
            yield pa.record_batch(
                {"codes": [codes.tobytes()], "labels": [labels.tobytes()]}
            )

    return train.select("inputs", "labels").mapInArrow(
        encode_batches, "codes binary, labels binary"
    )


class _BinnedBatch(NamedTuple):
    """Concatenated ``_bin_features`` blocks, with bin ``codes`` per feature and residual ``errors`` per horizon."""

    codes: np.ndarray
    errors: np.ndarray

    def goes_left(self, bins: _Bins, place: int, threshold: float) -> np.ndarray:
        row, feature = divmod(place, _WIDTH)
        return self.codes[feature, row : row + self.errors.shape[1]] <= int(
            bins.edges[feature].searchsorted(threshold)
        )


def _concat_blocks(bins: _Bins, blocks: Iterator[Row]) -> Iterator[_BinnedBatch]:
    for first_block in blocks:
        buffered, size = [first_block], len(first_block.codes)
        while size < _SLAB_ROWS * _WIDTH and (block := next(blocks, None)):
            buffered.append(block)
            size += len(block.codes)
        codes = np.hstack(
            [
                np.frombuffer(block.codes, bins.ends.dtype).reshape(_WIDTH, -1)
                for block in buffered
            ]
        )
        labels = np.hstack(
            [np.frombuffer(block.labels).reshape(_HORIZONS, -1) for block in buffered]
        )
        yield _BinnedBatch(codes, labels[:, : codes.shape[1] - len(bins.ends) + 1])


def _update_residuals(
    bins: _Bins, ensembles: list[list[Tree]], slab: _BinnedBatch
) -> _BinnedBatch:
    outputs = [
        _predict(trees, partial(slab.goes_left, bins), slab.errors.shape[1])
        for trees in ensembles
    ]
    return _BinnedBatch(slab.codes, slab.errors - outputs)


@contextmanager
def _persisted(slabs: RDD) -> Iterator[RDD]:
    try:
        yield slabs.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        slabs.unpersist()


def _error_sums(
    slabs: RDD, bins: _Bins, ensembles: list[list[Tree]], nodes: list[_Node]
) -> np.ndarray:
    """Compute cumulative histograms of the residuals after ``ensembles``, indexed by node, window position and bin.

    The real part holds the residual sum and the imaginary part the window count, so one addition updates both.
    """

    def aggregate_partition(partition: Iterator[_BinnedBatch]) -> Iterator[np.ndarray]:
        histograms = np.zeros((len(nodes), *bins.ends.shape), complex)
        for batch in partition:
            for total, histogram in zip(
                histograms,
                _compute_node_histograms(
                    _update_residuals(bins, ensembles, batch), bins, nodes
                ),
                strict=True,
            ):
                total += histogram
        yield histograms.reshape(len(nodes), -1, _BINS)

    depth = max(1, math.ceil(math.log(slabs.getNumPartitions(), _TASKS_PER_MERGE)))
    histograms_rdd = slabs.mapPartitions(aggregate_partition)
    return (
        histograms_rdd.treeReduce(np.add, depth)
        if depth > 1
        else histograms_rdd.reduce(np.add)
    )


def _compute_node_histograms(
    slab: _BinnedBatch, bins: _Bins, nodes: list[_Node]
) -> Iterator[np.ndarray]:
    seq_len = len(bins.ends)
    num_codes = max(map(len, bins.edges))
    valid_mask = ~np.isnan(slab.errors[0])
    pair_codes = (
        slab.codes[::2] * np.uint16(num_codes) + slab.codes[1::2]
        if num_codes <= _BINS
        else None
    )
    for horizon, path in nodes:
        split_masks = (
            slab.goes_left(bins, *split) == is_left for *split, is_left in path
        )
        starts = np.flatnonzero(reduce(np.logical_and, split_masks, valid_mask))
        weights = slab.errors[horizon].take(starts) + 1j
        if pair_codes is None or len(starts) < _LEAST_PAIRED_WINDOWS:
            histograms = [
                _compute_feature_histogram(codes, starts, weights, seq_len, num_codes)
                for codes in slab.codes
            ]
        else:
            histograms = [
                histogram
                for codes in pair_codes
                for histogram in _sums_by_pair(
                    codes, starts, weights, seq_len, num_codes
                )
            ]
        yield np.take_along_axis(
            np.stack(histograms, axis=1).cumsum(axis=2), bins.ends, axis=2
        )


def _compute_feature_histogram(
    codes: np.ndarray,
    starts: np.ndarray,
    weights: np.ndarray,
    seq_len: int,
    num_codes: int,
) -> np.ndarray:
    """Sum the ``weights`` of the windows at ``starts`` by window row and bin code for a single feature."""
    histogram = np.zeros(seq_len * num_codes, complex)
    flat_indices = sliding_window_view(codes, seq_len)[starts] + num_codes * np.arange(
        seq_len
    )
    np.add.at(histogram, flat_indices.ravel(), weights.repeat(seq_len))
    return histogram.reshape(seq_len, num_codes)


def _sums_by_pair(
    codes: np.ndarray,
    starts: np.ndarray,
    weights: np.ndarray,
    seq_len: int,
    num_codes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute two feature histograms as the marginals of their joint histogram, halving the number of additions."""
    joint_histogram = np.zeros((seq_len, num_codes, num_codes), complex)
    for offset in range(0, len(starts), _CHUNK_WINDOWS):
        chunk = slice(offset, offset + _CHUNK_WINDOWS)
        for row, row_histogram in enumerate(joint_histogram.reshape(seq_len, -1)):
            np.add.at(
                row_histogram,
                codes[row:].take(starts[chunk]).astype(np.intp),
                weights[chunk],
            )
    return joint_histogram.sum(axis=2), joint_histogram.sum(axis=1)


def _grow_next_trees(
    root_histograms: Sequence[np.ndarray],
    compute_histograms: Callable[[list[_Node]], np.ndarray],
    bins: _Bins,
    params: BoostingParams,
    learning_rate: float,
) -> tuple[Sequence[Tree], Sequence[np.ndarray]]:
    """Grow one tree per horizon from the root ``_error_sums``, and return the trees and the updated root histograms."""
    histograms = {(horizon, ()): root for horizon, root in enumerate(root_histograms)}
    splits = {}
    level_nodes = list(histograms)
    for _ in range(params.max_depth):
        smaller_children = []
        for horizon, path in level_nodes:
            if best_split := _find_best_split(
                histograms[horizon, path], params.min_leaf_windows
            ):
                counts = histograms[horizon, path].imag
                split = splits[horizon, path] = best_split[0], bins.threshold(
                    *best_split
                )
                smaller_children.append(
                    (
                        horizon,
                        (
                            *path,
                            (*split, bool(2 * counts[best_split] <= counts[0, -1])),
                        ),
                    )
                )
        if not smaller_children:
            break
        level_nodes = []
        # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
        for (horizon, path), child_histogram in zip(
            smaller_children, compute_histograms(smaller_children), strict=True
        ):
            *split, is_left = path[-1]
            sibling_path = (*path[:-1], (*split, not is_left))
            histograms[horizon, path], histograms[horizon, sibling_path] = (
                child_histogram,
                histograms.pop((horizon, path[:-1])) - child_histogram,
            )
            level_nodes += [(horizon, path), (horizon, sibling_path)]

    def build_subtree(horizon: int, path: tuple) -> tuple[Tree, np.ndarray]:
        if split := splits.get((horizon, path)):
            subtrees, residual_histograms = zip(
                *(
                    build_subtree(horizon, (*path, (*split, is_left)))
                    for is_left in (True, False)
                ),
                strict=True,
            )
            return [*split, *subtrees], sum(residual_histograms)
        histogram = histograms[horizon, path]
        leaf_value = float(
            learning_rate * histogram[0, -1].real / max(histogram[0, -1].imag, 1)
        )
        return leaf_value, histogram - leaf_value * histogram.imag

    return tuple(
        zip(*(build_subtree(horizon, ()) for horizon in range(_HORIZONS)), strict=True)
    )


def _find_best_split(
    histogram: np.ndarray, min_leaf_windows: int
) -> tuple[int, int] | None:
    """Return the first (window position, bin) split that most reduces a node's squared error, or None if none does."""
    left = histogram
    right = histogram[:, -1:] - histogram
    candidates = np.flatnonzero(np.minimum(left.imag, right.imag) >= min_leaf_windows)
    left = left.take(candidates)
    right = right.take(candidates)
    gains = (
        (left.real / left.imag - right.real / right.imag) ** 2 * left.imag * right.imag
    )
    if not gains.max(initial=0) > 0:
        return None
    return divmod(int(candidates[np.argmax(gains >= gains.max() * (1 - _TIE))]), _BINS)
