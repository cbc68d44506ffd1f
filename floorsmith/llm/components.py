"""Distributed connected components for arbitrarily large graphs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.llm.arrays import rebatch_by_group
from floorsmith.llm.frames import CheckpointStore, skew_join

MAX_LOCAL_EDGES = 1 << 20


def connected_components(edges: DataFrame, store: CheckpointStore) -> DataFrame:
    """Return ``id`` and ``root``, the smallest id in its component, for every non-root node.

    Each row of ``edges`` is an undirected edge between ``id`` and ``root``. Each iteration
    contracts edges within a partition into stars, then applies pointer jumping to halve long
    paths. Edges are never grouped by root, so a large component does not cause partition skew.
    """
    while True:
        local_stars = _contract_edges(edges.select("id", "root"))
        stars = store.compact(
            _contract_edges(local_stars.repartition("id").sortWithinPartitions("id"))
        )
        root_markers = stars.select(
            F.col("root").alias("id"), F.lit(None).alias("root")
        )
        unconverged = store.compact(
            stars.unionByName(root_markers)
            .groupBy("id")
            .agg(
                F.min("root").alias("parent"),
                (F.min("root") < F.max("root")).alias("torn"),
                F.bool_or(F.col("root").isNull()).alias("followed"),
            )
            .filter(F.col("parent").isNotNull() & (F.col("torn") | F.col("followed")))
            .select(F.col("id").alias("root"), "parent")
        )
        if unconverged.count() == 0:
            return store.compact(stars.distinct())
        edges = skew_join(stars, unconverged, ["root"], "id", "left").select(
            "id", F.coalesce("parent", "root").alias("root")
        )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["id"], MAX_LOCAL_EDGES):
            endpoints = np.concatenate(
                [batch["id"].to_numpy(), batch["root"].to_numpy()]
            )
            ids, node_idx = np.unique(endpoints, return_inverse=True)
            roots = ids[local_connected_components(len(ids), *np.split(node_idx, 2))]
            yield pa.record_batch(
                {"id": ids[ids != roots], "root": roots[ids != roots]}
            )

    return edges.mapInArrow(contract_partition, "id bigint, root bigint")
