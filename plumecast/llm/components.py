"""Connected components of a graph stored as a DataFrame of edges."""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumecast.llm.corpus import stored
from plumecast.operators.skew import join_lookup

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``leader``, the smallest node in its component.

    Leaders have no row of their own. In each iteration, every task contracts its partition of the edges to stars, and
    every node is then pointed at its leader's leader. Edges are partitioned by their larger endpoint, so the centre of
    a huge star causes no skew. Iteration stops when only stars remain.
    """
    src, dst = edges.columns
    pointers = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("leader")
    )
    pointers = stored(pointers.filter("node != leader").distinct())
    while True:
        n_partitions = max(1, ceil(pointers.count() / edges_per_task))
        stars = stored(
            pointers.repartition(n_partitions, "node").mapInArrow(
                _contract_edges, pointers.schema
            )
        )
        min_leaders = stored(
            stars.groupBy("node").agg(
                F.min("leader").alias("next"), F.count("*").alias("n_leaders")
            )
        )
        joined = join_lookup(
            stars,
            min_leaders.select(F.col("node").alias("leader"), "next"),
            ["leader"],
            "left",
        )
        if (
            min_leaders.filter("n_leaders > 1").isEmpty()
            and joined.filter("next IS NOT NULL").isEmpty()
        ):
            return stars
        pointers = stored(
            joined.select(
                "node", F.coalesce("next", "leader").alias("leader")
            ).distinct()
        )


def find_local_roots(nodes: pa.Array, src: np.ndarray, dst: np.ndarray) -> pa.Array:
    """Return the smallest node in each entry's component. ``src`` and ``dst`` give edges as indices into ``nodes``."""
    unique_nodes = pc.unique(nodes).sort()
    ranks = pc.index_in(nodes, unique_nodes).to_numpy()
    parents = np.arange(len(unique_nodes))
    src = ranks[src]
    dst = ranks[dst]
    while len(src):
        np.minimum.at(
            parents, np.maximum(src, dst), np.minimum(src, dst).astype(parents.dtype)
        )
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        unmerged = parents[src] != parents[dst]
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
    return unique_nodes.take(parents[ranks])


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        nodes = pa.concat_arrays(edges.columns)
        positions = np.arange(len(edges))
        stars = pa.table(
            {
                "node": nodes,
                "leader": find_local_roots(nodes, positions, positions + len(edges)),
            }
        )
        stars = stars.filter(pc.field("node") != pc.field("leader"))
        yield from stars.group_by(stars.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
