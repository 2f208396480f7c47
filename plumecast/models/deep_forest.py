"""A random forest of unbounded depth, stored in DataFrames.

A fully grown tree has a leaf for nearly every row, so such a forest is larger than its training data. Spark ML
assembles its forests in driver memory and cannot train it. Following Panda et al., "PLANET" (VLDB 2009), this module
splits large nodes level by level with aggregations and joins. Once a node is small enough, a single task grows its
entire subtree. Prediction routes rows in the same way.

Trees are nearly identical close to their roots, so they are grouped into bundles. A row is shuffled to a node once
per bundle rather than once per tree, packed with the other rows routed to that node.

A node's size determines only whether its split is computed locally or distributed, never the result. Both paths use
the same quantile bin edges, gain formula and tie-breaking, and labels are rounded to binary fixed-point values so
that their sums are exact.

Each node stores its mean label, so one forest can also predict at any smaller depth limit.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumecast.functions.sql import with_columns, aliased_columns, over, aggregate_by
from plumecast.models.ensembles import UNLIMITED_DEPTH
from plumecast.operators.distributions import count_values
from plumecast.operators.features import FEATURES
from plumecast.operators.series import add_running_totals
from plumecast.operators.skew import join_lookup, partition_by
from plumecast.settings import ROW_KEY, SEED
from plumecast.sources.files import Location, materialize
from plumecast.sources.store import Workspace

MAX_TASK_ROWS = 100_000
BINS = 128
LABEL_GRID = 1 << 20
JOINS_PER_LINEAGE = 6

# Number of cells that a task processes per batch, sized to fit in the CPU cache.
CELLS_AT_ONCE = 1 << 15

# Up to this size, sorting a node's rows is cheaper than scanning all bins.
MAX_SORTED_ROWS = 2 * BINS

# Number of trees per bundle. A bundle is identified by the index of its first tree.
TREES_PER_TASK = 10
BUNDLE = f"tree - tree % {TREES_PER_TASK}"
BUNDLES_PER_TASK = 5

# Row limit per prediction task. Prediction needs far less memory per row than training.
MAX_TASK_VISITORS = 500_000

# Poisson(1) CDF scaled by a prime, used to draw the number of times a row appears in a tree's bootstrap sample.
PRIME = (1 << 31) - 1
DRAWS_AT_MOST = tuple(
    int(PRIME * p)
    for p in accumulate(math.exp(-1) / math.factorial(k) for k in range(10))
)

# Node 1 is a tree's root, and node n has the children 2n and 2n + 1.
NODE = ["tree", "node"]
SUBTREE_SCHEMA = """tree INT, node BIGINT, feature ARRAY<INT>, threshold ARRAY<DOUBLE>, left_child ARRAY<INT>,
    mean ARRAY<DOUBLE>, gains ARRAY<DOUBLE>"""
TOP_TYPE = "ARRAY<STRUCT<tree: INT, node: BIGINT, feature: INT, threshold: DOUBLE>>"
CELL_SCHEMA = (
    "tree INT, node BIGINT, feature INT, bin INT, n BIGINT, w DOUBLE, s DOUBLE"
)
PARCEL_SCHEMA = (
    "block INT, bundle INT, node BIGINT, n BIGINT, records BINARY, senders BINARY"
)
SHAPE_FILE = "forest.json"

# A bundle's upper trees: maps (tree, node) to (feature, threshold) for each large node. A leaf has no feature.
type Top = Mapping[tuple[int, int], tuple[int | None, float | None]]


def _gain(left_sums: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each split's reduction in squared error. Sums pack the weight (real) and weighted label (imaginary)."""
    weight = left_sums.real.copy()
    total_weight = totals.real.copy()
    gain = left_sums.imag - weight * (totals.imag / total_weight)
    gain *= gain
    weight *= total_weight - weight
    gain /= np.maximum(weight, 1, out=weight)
    gain *= total_weight
    return gain


def _histograms(
    columns: np.ndarray, sums: np.ndarray, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and sum for each feature, node and bin. Rows must be ordered by node."""
    offsets = np.repeat(np.arange(len(sizes)) * BINS, sizes)
    shape = (len(columns), len(sizes), BINS)
    counts = np.zeros(shape, np.int64)
    bin_sums = np.zeros(shape, complex)
    for feature, column in enumerate(columns):
        cells = offsets + column
        np.add.at(counts[feature].ravel(), cells, 1)
        np.add.at(bin_sums[feature].ravel(), cells, sums)
    return counts, bin_sums


def _best_splits_by_histogram(
    columns: np.ndarray,
    sums: np.ndarray,
    sizes: np.ndarray,
    totals: np.ndarray,
    min_leaf: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the gain, column index and threshold of each node's best split.

    Ties are broken by the fewest rows in the left child, then by column order.
    """
    counts, bin_sums = _histograms(columns, sums, sizes)
    n_left = counts.cumsum(axis=2)
    nodes = np.arange(len(sizes))
    gains = _gain(bin_sums.cumsum(axis=2), totals[:, None])
    gains *= (n_left >= min_leaf) & (n_left <= sizes[:, None] - min_leaf)
    split_bins = gains.argmax(axis=2)
    split_idx = (np.arange(len(columns))[:, None], nodes, split_bins)
    gain = gains[split_idx].max(axis=0)
    best_col = np.where(gains[split_idx] == gain, n_left[split_idx], len(sums)).argmin(
        axis=0
    )
    left_bin = split_bins[best_col, nodes]
    right_bin = (
        n_left[best_col, nodes] > n_left[best_col, nodes, left_bin][:, None]
    ).argmax(axis=1)
    return gain, best_col, (left_bin + right_bin) / 2


def _best_splits_by_sorting(
    columns: np.ndarray,
    sums: np.ndarray,
    sizes: np.ndarray,
    totals: np.ndarray,
    min_leaf: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the same splits as ``_best_splits_by_histogram`` by sorting, for small nodes with mostly empty bins."""
    starts = np.cumsum(sizes) - sizes
    row_bits = len(sums).bit_length()
    node_idx = np.repeat(np.arange(len(sizes)), sizes)
    row_idx = np.arange(len(sums))
    # Pack node, bin and row into one integer key, so that a single sort orders all nodes at once.
    keys = columns.astype(
        np.promote_types(np.uint32, np.min_scalar_type(len(sizes) * BINS << row_bits))
    )
    keys <<= row_bits
    keys |= (node_idx * BINS << row_bits | row_idx).astype(keys.dtype)
    keys.sort(axis=1)
    left_sums = sums.take(keys & (1 << row_bits) - 1).cumsum(axis=1)
    left_sums -= (np.cumsum(totals) - totals)[node_idx]
    gains = _gain(left_sums, totals[node_idx])
    keys >>= row_bits
    gains[:, :-1] *= keys[:, :-1] != keys[:, 1:]

    n_left = row_idx - starts[node_idx] + 1
    split_gains = gains.max(axis=0) * (
        np.minimum(n_left, sizes[node_idx] - n_left) >= min_leaf
    )
    gain = np.maximum.reduceat(split_gains, starts)
    split_idx = np.minimum.reduceat(
        np.where(split_gains == gain[node_idx], row_idx, len(sums)), starts
    )
    best_col = gains[:, split_idx].argmax(axis=0)
    return (
        gain,
        best_col,
        (keys[best_col, split_idx] % BINS + keys[best_col, split_idx + 1] % BINS) / 2,
    )


def _iter_node_batches(
    node_mask: np.ndarray, rows: np.ndarray, sizes: np.ndarray, n_features: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the selected nodes in cache-sized batches of (node indices, row indices)."""
    nodes = np.flatnonzero(node_mask)
    selected_rows = rows[np.repeat(node_mask, sizes)]
    offsets = np.append(0, np.cumsum(sizes[nodes]))
    batch_ids = (
        np.cumsum(np.minimum(sizes[nodes], MAX_SORTED_ROWS))
        * n_features
        // CELLS_AT_ONCE
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(nodes)]
    ):
        yield nodes[start:end], selected_rows[offsets[start] : offsets[end]]


def grow_subtree(
    x: np.ndarray,
    y: np.ndarray,
    weight: np.ndarray,
    levels: int,
    min_leaf: int,
    tie_order: np.ndarray,
) -> dict[str, np.ndarray]:
    """Grow a least-squares regression tree level by level from the binned features ``x``.

    In the returned node arrays, leaves have feature -1 and siblings are adjacent.
    """
    columns = np.ascontiguousarray(x.T[tie_order], np.uint8)
    sums = weight + 1j * (weight * y)
    # Row indices for the current level, ordered by node.
    rows = np.arange(len(y))
    sizes = np.array([len(y)])
    built_levels = []
    gains = np.zeros(len(columns))
    n_nodes = 0
    min_leaf = max(min_leaf, 1)
    while len(sizes):
        totals = np.add.reduceat(sums[rows], np.cumsum(sizes) - sizes)
        gain = np.zeros(len(sizes))
        best_col = np.zeros(len(sizes), np.intp)
        threshold = np.zeros(len(sizes))
        can_split = (sizes >= 2 * min_leaf) & (len(built_levels) < levels)
        is_small = sizes <= MAX_SORTED_ROWS
        for find_splits, node_mask in (
            (_best_splits_by_histogram, can_split & ~is_small),
            (_best_splits_by_sorting, can_split & is_small),
        ):
            for nodes, row_idx in _iter_node_batches(
                node_mask, rows, sizes, len(columns)
            ):
                splits = find_splits(
                    columns.take(row_idx, axis=1),
                    sums[row_idx],
                    sizes[nodes],
                    totals[nodes],
                    min_leaf,
                )
                gain[nodes], best_col[nodes], threshold[nodes] = splits

        is_split = gain > 0
        first_child = 2 * (np.cumsum(is_split) - 1)
        n_nodes += len(sizes)
        feature = np.where(is_split, tie_order[best_col], -1)
        mean = totals.imag / totals.real
        built_levels.append(
            (feature, threshold * is_split, (n_nodes + first_child) * is_split, mean)
        )
        gains += np.bincount(tie_order[best_col], gain, len(gains))

        rows = rows[np.repeat(is_split, sizes)]
        parent = np.repeat(np.flatnonzero(is_split), sizes[is_split])
        child = first_child[parent] + (
            columns.take(best_col[parent] * len(y) + rows) > threshold[parent]
        )
        sizes = np.bincount(child)
        rows = rows[
            np.argsort(child.astype(np.min_scalar_type(len(sizes))), kind="stable")
        ]

    feature, threshold, left_child, mean = map(
        np.concatenate, zip(*built_levels, strict=True)
    )
    feature = feature.astype(np.int32)
    left_child = left_child.astype(np.int32)
    return {
        "feature": feature,
        "threshold": threshold,
        "left_child": left_child,
        "mean": mean,
        "gains": gains,
    }


def _feature_matrix(rows: pa.Table) -> np.ndarray:
    return rows["x"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _node_depth(node: int) -> int:
    return node.bit_length() - 1


def _quantile_bin_edges(train: DataFrame, features: Sequence[str]) -> list[list[float]]:
    """Return the upper edges of each feature's exact quantile bins."""
    cum_counts = count_values(
        train, [], {feature: feature for feature in features}
    ).cumulative()
    is_edge = f"n_so_far < n_total AND n_so_far * {BINS} DIV n_total > (n_so_far - n) * {BINS} DIV n_total"
    cuts = dict(
        aggregate_by(
            cum_counts.where(is_edge),
            ["variable"],
            cuts="sort_array(collect_list(value))",
        ).collect()
    )
    return [cuts.get(variable, []) for variable in range(len(features))]


def _with_bins(
    rows: DataFrame, features: Sequence[str], cuts: Sequence[Sequence[float]]
) -> DataFrame:
    @F.arrow_udf("ARRAY<TINYINT>")
    def bin_features(*columns: pa.Array) -> pa.Array:
        x = np.column_stack(
            [np.searchsorted(edges, column) for edges, column in zip(cuts, columns)]
        ).astype(np.int8)
        return pa.ListArray.from_arrays(
            np.arange(len(x) + 1, dtype=np.int32) * len(cuts), x.ravel()
        )

    return rows.withColumn("x", bin_features(*features))


@dataclass(frozen=True)
class _Blocks:
    """Binned rows, packed into ``count`` blocks of records that each fit in a task."""

    table: DataFrame
    count: int
    record: np.dtype

    @classmethod
    def of(cls, rows: DataFrame, n_rows: int, n_features: int, **fields: type) -> Self:
        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                block = pa.Table.from_batches(batches)
                records = np.rec.fromarrays(
                    [
                        _feature_matrix(block),
                        *(block[name].to_numpy() for name in fields),
                    ],
                    dtype,
                )
                yield pa.record_batch({"records": [records.tobytes()]})

        n_blocks = n_rows // MAX_TASK_ROWS + 1
        dtype = np.dtype([("x", np.int8, (n_features,)), *fields.items()])
        packed = (
            rows.select(*dtype.names)
            .repartition(n_blocks)
            .mapInArrow(pack_partition, "records BINARY")
        )
        return cls(
            materialize(with_columns(packed, block="spark_partition_id()")),
            n_blocks,
            dtype,
        )

    def meet(
        self,
        upper_trees: DataFrame,
        work: Callable[..., Iterable[dict]],
        output_schema: str,
    ) -> DataFrame:
        """Cross join blocks with bundles and return the output of ``work(block, records, trees, top)`` per pair."""

        def process_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pair in (pair for batch in batches for pair in batch.to_pylist()):
                top = {
                    (split["tree"], split["node"]): (
                        split["feature"],
                        split["threshold"],
                    )
                    for split in pair["top"]
                }
                for result in work(
                    pair["block"],
                    np.frombuffer(pair["records"], dtype),
                    pair["trees"],
                    top,
                ):
                    yield pa.record_batch(result, arrow_schema)

        dtype = self.record
        arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))
        blocks = self.table.repartitionById(self.count, "block").hint(
            "shuffle_replicate_nl"
        )
        return blocks.crossJoin(upper_trees).mapInArrow(process_pairs, output_schema)


def _build_upper_trees(
    spark: SparkSession, n_trees: int, levels: Sequence[DataFrame]
) -> DataFrame:
    """Return one row per bundle, with its tree indices in ``trees`` and their large nodes in ``top``."""
    bundles = spark.range(0, n_trees, TREES_PER_TASK, 1).select(
        *aliased_columns(bundle="int(id)", top=f"array()::{TOP_TYPE}")
    )
    for n_joins, splits in enumerate(levels, 1):
        level = aggregate_by(
            with_columns(splits, bundle=BUNDLE),
            ["bundle"],
            level="collect_list(struct(tree, node, feature, threshold))",
        )
        bundles = bundles.join(level, "bundle", "left").select(
            "bundle", *aliased_columns(top="nvl2(level, concat(top, level), top)")
        )
        if n_joins % JOINS_PER_LINEAGE == 0:
            bundles = materialize(bundles)
    n_partitions = math.ceil(n_trees / TREES_PER_TASK / BUNDLES_PER_TASK)
    upper_trees = with_columns(
        bundles,
        trees=f"sequence(bundle, least(bundle + {TREES_PER_TASK}, {n_trees}) - 1)",
    )
    return upper_trees.repartitionById(
        n_partitions, F.expr(f"int(bundle DIV {TREES_PER_TASK})")
    )


def _bootstrap_weights(hashes: np.ndarray, tree: int) -> np.ndarray:
    return np.searchsorted(
        DRAWS_AT_MOST, ((hashes & PRIME) + tree * (hashes >> 32 & PRIME)) % PRIME
    ).astype(float)


def _route_rows(
    x: np.ndarray, rows: np.ndarray, top: Top, tree: int, node: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Route rows through an upper tree, yielding (node, row indices) for each leaf or subtree root reached."""
    feature, threshold = top.get((tree, node), (None, None))
    if not len(rows):
        return
    if feature is None:
        yield node, rows
    else:
        right_mask = x[:, feature][rows] > threshold
        yield from _route_rows(x, rows.compress(~right_mask), top, tree, 2 * node)
        yield from _route_rows(x, rows.compress(right_mask), top, tree, 2 * node + 1)


def _pack_node_records(
    block: int, records: np.ndarray, trees: Sequence[int], top: Top
) -> Iterator[dict]:
    """Serialize the records routed to each node, with a ``senders`` bitmask of the trees that route each one there.

    Training rows, which have a ``draw`` field, are routed only for the trees that sampled them, and only to nodes
    that still need a subtree.
    """
    is_training = "draw" in records.dtype.names
    rows_by_node = {}
    for tree in trees:
        rows = (
            np.flatnonzero(_bootstrap_weights(records["draw"], tree) > 0)
            if is_training
            else np.arange(len(records))
        )
        for node, node_rows in _route_rows(records["x"], rows, top, tree):
            if not (is_training and (tree, node) in top):
                rows_by_node.setdefault(node, []).append((tree, node_rows))
    for node, rows_by_tree in rows_by_node.items():
        senders = np.zeros(len(records), np.uint16)
        for tree, node_rows in rows_by_tree:
            senders[node_rows] |= 1 << tree % TREES_PER_TASK
        row_idx = np.flatnonzero(senders)
        metadata = {
            "block": [block],
            "bundle": [trees[0]],
            "node": [node],
            "n": [len(row_idx)],
        }
        yield {
            **metadata,
            "records": [records.take(row_idx).tobytes()],
            "senders": [senders[row_idx].tobytes()],
        }


def _unpack_node_records(
    node_records: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    records, senders = (
        b"".join(node_records[name].to_pylist()) for name in ("records", "senders")
    )
    return np.frombuffer(records, dtype), np.frombuffer(senders, np.uint16)


def _row_indices_for_tree(tree: int, senders: np.ndarray) -> np.ndarray:
    return np.flatnonzero(senders & (1 << tree % TREES_PER_TASK) > 0)


def _split_large_nodes(
    blocks: _Blocks, upper_trees: DataFrame, depth: int, min_leaf: int, may_split: bool
) -> DataFrame:
    """Compute the mean label and best split of each large node at this depth. Leaves have a null feature."""

    def build_histograms(
        _: int, records: np.ndarray, trees: Sequence[int], top: Top
    ) -> Iterator[dict]:
        columns = np.ascontiguousarray(records["x"].T)
        labels = 1 + 1j * records["label"]
        for tree in trees:
            weights = _bootstrap_weights(records["draw"], tree)
            for node, rows in _route_rows(
                columns.T, np.flatnonzero(weights > 0), top, tree
            ):
                if _node_depth(node) == depth and (tree, node) in top:
                    counts, sums = _histograms(
                        columns.take(rows, axis=1),
                        weights[rows] * labels[rows],
                        [len(rows)],
                    )
                    feature, _, bin_no = nonempty = np.nonzero(counts)
                    node_keys = {
                        "tree": np.full(len(feature), tree),
                        "node": np.full(len(feature), node),
                    }
                    totals = {
                        "n": counts[nonempty],
                        "w": sums.real[nonempty],
                        "s": sums.imag[nonempty],
                    }
                    yield {**node_keys, "feature": feature, "bin": bin_no, **totals}

    (n_features,), partial_histograms = blocks.record["x"].shape, blocks.meet(
        upper_trees, build_histograms, CELL_SCHEMA
    )
    histograms = aggregate_by(
        partial_histograms,
        [*NODE, "feature", "bin"],
        n="sum(n)",
        w="sum(w)",
        s="sum(s)",
    )
    cumulative = add_running_totals(
        histograms, [*NODE, "feature"], ["bin"], {"n": "n", "w": "w", "s": "s"}
    )
    left_residual = "(s_so_far - w_so_far * (s_total / w_total))"
    gain = f"{left_residual} * {left_residual} / (w_so_far * (w_total - w_so_far)) * w_total"
    scored = with_columns(
        cumulative,
        gain=f"if({may_split} AND least(n_so_far, n_total - n_so_far) >= {min_leaf}, {gain}, 0D)",
    )
    order_by = f"gain DESC, n_so_far, pmod(feature + tree, {n_features})"
    best_splits = with_columns(
        scored, place=f"row_number() {over(NODE, order_by)}"
    ).where("place = 1")
    split_cols = aliased_columns(
        feature="if(gain > 0, feature, NULL)",
        threshold="(double(bin) + following) / 2",
        node_mean="s_total / w_total",
    )
    size_cols = aliased_columns(child_sizes="array(n_so_far, n_total - n_so_far)")
    return best_splits.where(f"n_total > {MAX_TASK_ROWS}").select(
        *NODE, "gain", *split_cols, *size_cols
    )


def _large_children(splits: DataFrame) -> DataFrame:
    children = splits.where("feature IS NOT NULL").selectExpr(
        *NODE, "posexplode(child_sizes) AS (side, n)"
    )
    return children.where(f"n > {MAX_TASK_ROWS}").selectExpr(
        "tree", "2 * node + side AS node"
    )


def _finish_nodes(
    node_records: DataFrame,
    dtype: np.dtype,
    n_partitions: int,
    max_depth: int,
    min_leaf: int,
) -> DataFrame:
    def grow_node_subtrees(group: pa.Table) -> pa.Table:
        bundle = group["bundle"][0].as_py()
        node = group["node"][0].as_py()
        subtrees = []
        records, senders = _unpack_node_records(group, dtype)
        for tree in range(bundle, bundle + TREES_PER_TASK):
            if len(rows := records.take(_row_indices_for_tree(tree, senders))):
                sample = (
                    rows["x"],
                    rows["label"],
                    _bootstrap_weights(rows["draw"], tree),
                )
                tie_order = np.roll(np.arange(rows["x"].shape[1]), tree)
                subtree = grow_subtree(
                    *sample, max_depth - _node_depth(node), min_leaf, tie_order
                )
                subtrees.append({"tree": tree, "node": node, **subtree})
        return pa.Table.from_pylist(subtrees, arrow_schema)

    arrow_schema = to_arrow_schema(StructType.fromDDL(SUBTREE_SCHEMA))
    keys = ["bundle", "node"]
    return (
        partition_by(node_records, keys, n_partitions)
        .groupBy(*keys)
        .applyInArrow(grow_node_subtrees, SUBTREE_SCHEMA)
    )


def _predict_subtrees(
    node_records: DataFrame,
    dtype: np.dtype,
    subtrees: DataFrame,
    n_partitions: int,
    n_salts: int,
    outputs: Mapping[int, str],
) -> DataFrame:
    """Sum the predictions of each node's subtrees per row. A node may receive far more rows than it was trained on,
    so its rows are salted into ``n_salts`` groups.
    """

    def predict_group(group: pa.Table, trees: pa.Table) -> pa.Table:
        records, senders = _unpack_node_records(group, dtype)
        x = np.ascontiguousarray(records["x"])
        n_votes = np.zeros(len(records), np.int64)
        votes = {name: np.zeros(len(records)) for name in outputs.values()}
        for i, (tree, node) in enumerate(
            zip(trees["tree"].to_pylist(), trees["node"].to_pylist())
        ):
            fields = ("feature", "threshold", "left_child", "mean")
            feature, threshold, left_child, mean = (
                trees[field][i].values.to_numpy() for field in fields
            )
            # Leaves point to themselves, so every traversal step can be applied to all rows.
            next_left = np.where(feature < 0, np.arange(len(feature)), left_child)
            split_bin = np.where(feature < 0, BINS - 1, threshold).astype(np.int8)
            column = np.maximum(feature, 0)
            rows = _row_indices_for_tree(tree, senders)
            curr = np.zeros(len(rows), np.intp)
            offsets = rows * x.shape[1]
            curr_depth = _node_depth(node)
            n_votes[rows] += 1
            for depth, name in sorted(outputs.items()):
                while curr_depth < depth:
                    prev = curr
                    curr = next_left.take(curr) + (
                        x.take(offsets + column.take(curr)) > split_bin.take(curr)
                    )
                    curr_depth = depth if np.array_equal(prev, curr) else curr_depth + 1
                votes[name][rows] += (
                    trees[name][i].as_py() if depth < _node_depth(node) else mean[curr]
                )
        return pa.table(
            {
                "row_id": np.ascontiguousarray(records["row_id"]),
                "n_votes": n_votes,
                **votes,
            }
        )

    def group_with_salt(rows: DataFrame, salt_expr: str) -> GroupedData:
        keys = ["bundle", "node", "portion"]
        return (
            with_columns(rows, portion=salt_expr)
            .repartition(n_partitions * n_salts, *keys)
            .groupBy(*keys)
        )

    salted_records = group_with_salt(node_records, f"block % {n_salts}")
    replicated_subtrees = group_with_salt(
        with_columns(subtrees, bundle=BUNDLE), f"explode(sequence(0, {n_salts - 1}))"
    )
    output_fields = [
        "row_id BIGINT",
        "n_votes BIGINT",
        *(f"{name} DOUBLE" for name in outputs.values()),
    ]
    return salted_records.cogroup(replicated_subtrees).applyInArrow(
        predict_group, ", ".join(output_fields)
    )


@dataclass(frozen=True)
class DeepForest:
    """A random forest stored as one DataFrame of large-node splits per level, plus the subtrees below them."""

    levels: Sequence[DataFrame]
    subtrees: DataFrame
    features: Sequence[str]
    n_trees: int
    cuts: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        n_trees: int,
        max_depth: int,
        min_leaf: int,
        features: Sequence[str] = FEATURES,
    ) -> Self:
        spark = train.sparkSession
        n_rows = train.count()
        cuts = _quantile_bin_edges(train, features)
        levels = []
        row_hash = f"xxhash64({', '.join(ROW_KEY)}, {SEED})"
        training_cols = aliased_columns(
            label=f"rint(label * {LABEL_GRID}) / {LABEL_GRID}", draw=row_hash
        )
        binned = _with_bins(train, features, cuts).select("x", *training_cols)
        blocks = _Blocks.of(
            binned, n_rows, len(features), label=np.float64, draw=np.int64
        )
        large_nodes = spark.range(n_trees if n_rows > MAX_TASK_ROWS else 0).selectExpr(
            "int(id) AS tree", "1L AS node"
        )
        while not large_nodes.isEmpty():
            upper_trees = _build_upper_trees(
                spark,
                n_trees,
                [
                    *levels,
                    with_columns(
                        large_nodes, feature="int(NULL)", threshold="double(NULL)"
                    ),
                ],
            )
            splits = _split_large_nodes(
                blocks,
                upper_trees,
                len(levels),
                min_leaf,
                may_split=len(levels) < max_depth,
            )
            levels.append(materialize(splits))
            large_nodes = _large_children(levels[-1])
        node_records = blocks.meet(
            _build_upper_trees(spark, n_trees, levels),
            _pack_node_records,
            PARCEL_SCHEMA,
        )
        n_partitions = blocks.count * math.ceil(n_trees / TREES_PER_TASK)
        subtrees = _finish_nodes(
            node_records, blocks.record, n_partitions, max_depth, min_leaf
        )
        return cls(levels, materialize(subtrees), features, n_trees, cuts)

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.predict_at_depths(rows, {UNLIMITED_DEPTH: "prediction"})

    def predict_at_depths(
        self, rows: DataFrame, outputs: Mapping[int, str]
    ) -> DataFrame:
        """Add one prediction column per depth limit. ``outputs`` maps each depth to its column name."""
        binned = _with_bins(rows, self.features, self.cuts)
        indexed = materialize(
            with_columns(binned, row_id="monotonically_increasing_id()")
        )
        n_rows, n_salts = indexed.count(), 1
        blocks = _Blocks.of(indexed, n_rows, len(self.features), row_id=np.int64)
        node_records = blocks.meet(
            _build_upper_trees(rows.sparkSession, self.n_trees, self.levels),
            _pack_node_records,
            PARCEL_SCHEMA,
        )
        if n_rows > MAX_TASK_VISITORS:
            max_node_rows = (
                aggregate_by(node_records, ["bundle", "node"], n="sum(n)")
                .selectExpr("max(n)")
                .first()[0]
            )
            n_salts = math.ceil(max_node_rows / MAX_TASK_VISITORS)
        n_partitions = self.subtrees.count() // TREES_PER_TASK + 1
        votes = _predict_subtrees(
            node_records,
            blocks.record,
            self._below_tops(outputs),
            n_partitions,
            n_salts,
            outputs,
        )
        predictions = aggregate_by(
            votes,
            ["row_id"],
            **{name: f"sum({name}) / sum(n_votes)" for name in outputs.values()},
        )
        return indexed.drop("x").join(predictions, "row_id").drop("row_id")

    def _below_tops(self, outputs: Mapping[int, str]) -> DataFrame:
        """Return all subtrees, including large leaves as single-node subtrees.

        A subtree rooted below a requested depth also gets the mean of its ancestor at that depth.
        """
        subtrees = self.subtrees.drop("gains")
        leaf_cols = aliased_columns(
            feature="array(-1)",
            threshold="array(0D)",
            left_child="array(0)",
            mean="array(node_mean)",
        )
        for splits in self.levels:
            subtrees = subtrees.unionByName(
                splits.where("feature IS NULL").select(*NODE, *leaf_cols)
            )
        for depth, name in outputs.items():
            if depth < len(self.levels):
                means = self.levels[depth].select(
                    "tree", *aliased_columns(ancestor="node", **{name: "node_mean"})
                )
                with_ancestor = with_columns(
                    subtrees,
                    ancestor=f"shiftright(node, greatest(length(bin(node)) - {depth + 1}, 0))",
                )
                subtrees = join_lookup(
                    with_ancestor, means, ["tree", "ancestor"], "left"
                ).drop("ancestor")
        return subtrees

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total reduction in squared error."""
        gains = self.subtrees.selectExpr("posexplode(gains) AS (feature, gain)")
        for splits in self.levels:
            gains = gains.unionByName(
                splits.where("feature IS NOT NULL").select("feature", "gain")
            )
        gain_by_feature = dict(
            aggregate_by(gains, ["feature"], gain="sum(gain)").collect()
        )
        total_gain = sum(gain_by_feature.values()) or 1.0
        return {
            name: gain_by_feature.get(i, 0.0) / total_gain
            for i, name in enumerate(self.features)
        }

    def save(self, folder: Workspace) -> None:
        folder.replace(
            subtrees=self.subtrees,
            **{f"level_{i}": splits for i, splits in enumerate(self.levels)},
        )
        metadata = json.dumps({"n_trees": self.n_trees, "cuts": self.cuts})
        Location(folder.spark, folder.root).create_text(SHAPE_FILE, metadata)

    @classmethod
    def load(cls, folder: Workspace, features: Sequence[str]) -> Self:
        tables = (folder.table(f"level_{i}") for i in range(UNLIMITED_DEPTH + 1))
        levels = [table.read() for table in tables if table.exists()]
        subtrees = folder.table("subtrees").read()
        return cls(
            levels,
            subtrees,
            features,
            **json.loads(Location(folder.spark, folder.root).read_text(SHAPE_FILE)),
        )
