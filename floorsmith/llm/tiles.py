"""Tiled pairwise comparison within groups, without materializing pairs or collecting large groups.

A large group is hash-partitioned into blocks, and a *tile* co-locates two blocks in one task. The
task compares them as a matrix and returns one row per matched member, so its output is never larger
than its input. A small group fits in a single tile.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.llm.arrays import lengths_to_offsets, group_offsets, rebatch_by_group
from floorsmith.llm.components import local_connected_components
from floorsmith.llm.frames import CheckpointStore, skew_join

# Target load per block. A typical row has load 1; a very wide row counts as several.
BLOCK_LOAD = 256
_TILE_KEY = ["group", "low", "high"]

# Takes a batch of tiles and returns a comparator. Given two slices of that batch, the comparator
# returns a boolean matrix marking the pairs of rows that match.
ComparatorFactory = Callable[[pa.RecordBatch], Callable[[slice, slice], np.ndarray]]


def required_blocks(load: Column) -> Column:
    """Return the number of blocks needed for the given total load."""
    return F.ceil(load / BLOCK_LOAD)


def count_edges(
    members: DataFrame, make_comparator: ComparatorFactory, store: CheckpointStore
) -> DataFrame:
    """Compare all pairs of rows within each group and count each member's matches.

    ``members`` has ``group``, ``id``, ``copies`` (the number of rows the member represents) and any
    columns the comparator reads. Returns one row per tile and matched member, with ``id``, ``root``
    (a member of the same component) and ``links`` (the total copies of its neighbors in that tile).
    """
    block_counts = members.groupBy("group").agg(
        required_blocks(F.count("*")).alias("blocks")
    )
    large_groups = store.compact(block_counts.filter(F.col("blocks") > 1))
    with_blocks = skew_join(
        members.withColumn("load", F.lit(1)), large_groups, ["group"], "id", "left"
    )
    return _compare_within_groups(
        with_blocks,
        make_comparator,
        F.lit(True),
        F.coalesce("blocks", F.lit(1)),
        F.lit(0),
    )


def spanning_edges(
    members: DataFrame, make_comparator: ComparatorFactory, store: CheckpointStore
) -> DataFrame:
    """Return edges (``id``, ``root``) giving the same components as comparing all pairs per group.

    ``members`` is a checkpointed DataFrame with ``group``, ``id``, ``load``, the group's
    ``total_load`` and ``leader``, and any columns the comparator reads. A large group is first
    compared with its leader. Members that match the leader are already connected, so only the
    unmatched ones are then compared with the rest of the group. A huge group of near-duplicates
    therefore takes linear time, with no loss of connectivity.
    """
    members = members.withColumn("copies", F.lit(1))
    n_blocks = required_blocks(F.col("total_load"))
    is_active = (n_blocks == 1) | (F.col("id") == F.col("leader"))
    passive_blocks = F.when(n_blocks > 1, n_blocks).otherwise(0)
    first_pass = store.compact(
        _compare_within_groups(
            members, make_comparator, is_active, F.lit(1), passive_blocks
        )
    )

    passive_members = members.filter(~is_active)
    unmatched = passive_members.join(first_pass, ["group", "id"], "anti")
    unmatched_loads = store.compact(unmatched.select("group", "id", "load"))
    if unmatched_loads.count() == 0:
        return first_pass
    unmatched_blocks = store.compact(
        unmatched_loads.groupBy("group").agg(
            required_blocks(F.sum("load")).alias("blocks")
        )
    )
    flagged = skew_join(passive_members, unmatched_blocks, ["group"], "id").join(
        unmatched_loads.select("group", "id", F.lit(True).alias("stray")),
        ["group", "id"],
        "left",
    )
    second_pass = _compare_within_groups(
        flagged, make_comparator, F.col("stray").isNotNull(), F.col("blocks"), n_blocks
    )
    return first_pass.unionByName(store.compact(second_pass))


def _compare_within_groups(
    members: DataFrame,
    make_comparator: ComparatorFactory,
    is_active: Column,
    active_blocks: Column,
    passive_blocks: Column,
) -> DataFrame:
    """Compare each group's active rows with each other and with its remaining (passive) rows."""
    row_hash = F.xxhash64("group", "id")
    block = F.when(is_active, F.pmod(row_hash, active_blocks)).otherwise(
        active_blocks + F.pmod(row_hash, F.greatest(passive_blocks, F.lit(1)))
    )
    n_partners = F.when(is_active, active_blocks + passive_blocks).otherwise(
        active_blocks
    )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEY):
            tile_starts = group_offsets(batch, _TILE_KEY)[:-1]
            chunk_ids = (
                lengths_to_offsets(batch["load"].to_numpy())[tile_starts] // BLOCK_LOAD
            )
            chunk_starts = tile_starts[np.diff(chunk_ids, prepend=-1) > 0].tolist()
            for start, end in pairwise([*chunk_starts, batch.num_rows]):
                yield _find_tile_edges(batch[start:end], make_comparator)

    return (
        members.withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner", "blocks", "total_load", "leader", "stray")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
        .mapInArrow(find_edges, "group bigint, id bigint, root bigint, links bigint")
    )


def _find_tile_edges(
    rows: pa.RecordBatch, make_comparator: ComparatorFactory
) -> pa.RecordBatch:
    group, ids, copies, block, low, high = (
        rows[name].to_numpy()
        for name in ("group", "id", "copies", "block", "low", "high")
    )
    compare = make_comparator(rows)
    pairs = [np.empty((0, 2), np.int64)]
    for start, end in pairwise(group_offsets(rows, _TILE_KEY).tolist()):
        if block[start] != block[end - 1]:
            boundary = start + int(np.searchsorted(block[start:end], high[start]))
            adjacency = compare(slice(start, boundary), slice(boundary, end))
            pairs.append(np.argwhere(adjacency) + (start, boundary))
        elif low[start] == high[start] and end - start > 1:
            pairs.append(
                np.argwhere(compare(slice(start, end), slice(start, end))) + start
            )
    src, dst = np.concatenate(pairs).T
    src, dst = src[src < dst], dst[src < dst]
    edge_counts = np.zeros(len(ids), np.int64)
    np.add.at(edge_counts, src, copies[dst].astype(np.int64))
    np.add.at(edge_counts, dst, copies[src].astype(np.int64))
    roots = ids[local_connected_components(len(ids), src, dst)]
    result = pa.record_batch(
        {"group": group, "id": ids, "root": roots, "links": edge_counts}
    )
    return result.filter(edge_counts > 0)
