"""Sharding by balanced label propagation (Ugander and Backstrom, 2013), in DataFrame operations.

Documents with edges are initially hash-partitioned into shards. Each pass proposes moving them to
the shard containing most of their neighbours, subject to a quota for each pair of shards. Shards
over capacity then evict documents, starting with those that have the fewest neighbours in the
shard. Evicted and isolated documents are used to fill the remaining capacity.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorsmith.llm.frames import (
    CheckpointStore,
    broadcast_if_fits,
    skew_join,
    with_offset,
    workspace,
)
from floorsmith.plans.materialize import checkpoint, repartition_across_cores


@dataclass(frozen=True)
class ShardSettings:
    """``slack`` is the fraction by which a shard may exceed its capacity during label propagation.

    Propagation stops when a pass in each direction allows no moves, or after ``max_passes``. In
    both cases, all documents are assigned and the shards are balanced.
    """

    shards: int
    max_passes: int = 12
    slack: float = 0.1
    seed: int = 0


def equal_value_edges(df: DataFrame, column: str) -> DataFrame:
    """Return edges (``doc_id``, ``neighbour``) from each row to the lowest id with the same value.

    Emits one edge per group member rather than one per pair. Nulls never match. ``df`` is scanned
    twice, so pass a materialized DataFrame of digests rather than full texts.
    """
    values = df.select("doc_id", F.col(column).alias("value")).dropna()
    min_ids = (
        values.groupBy("value")
        .agg(F.min("doc_id").alias("neighbour"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    edges = skew_join(
        values,
        checkpoint(repartition_across_cores(min_ids)),
        ["value"],
        "doc_id",
        row_bytes=128,
    )
    return edges.filter(F.col("doc_id") != F.col("neighbour")).select(
        "doc_id", "neighbour"
    )


def assign_shards(
    documents: DataFrame,
    edges: DataFrame,
    settings: ShardSettings,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    ``edges`` has ``doc_id`` and ``neighbour``. Without ``weight``, the shards' row counts differ
    by at most one; with it, each shard is within one document of its share of the total weight.
    All columns of ``documents`` are shuffled, so drop the text first. Existing ``shard`` and
    ``slot`` columns are replaced. The result is deterministic given the ids, edges and seed.

    A null or negative weight counts as 0. Duplicate edges, self-loops and edges with a null or
    unknown endpoint are ignored. Rows with the same id move together, and rows with a null id are
    isolated. A connected component larger than a shard is split. Empty input returns no rows.
    """
    load = F.lit(1) if weight is None else F.greatest(weight, F.lit(0))
    with workspace(documents.sparkSession) as store:
        rows = store(
            documents.select(
                F.struct("*").alias("row"),
                F.col("doc_id").alias("id"),
                load.cast("bigint").alias("load"),
                F.xxhash64(F.lit(settings.seed), "doc_id", load).alias("draw"),
            )
        )
        total_load = rows.agg(F.sum("load")).first()[0] or 0
        labels = _propagate_labels(
            rows, edges, total_load / settings.shards, settings, store
        )
        labelled_rows = store(rows.join(broadcast_if_fits(labels), "id", "left"))
        assignments = store.compact(
            _rebalance_shards(labelled_rows, total_load, settings.shards, store)
        )
        passthrough_columns = [
            name for name in documents.columns if name.lower() not in ("shard", "slot")
        ]
        return checkpoint(
            with_offset(assignments, ["shard"], F.lit(1)).select(
                *[F.col("row")[name].alias(name) for name in passthrough_columns],
                F.col("shard").cast("int"),
                F.col("offset").alias("slot"),
            )
        )


def _propagate_labels(
    rows: DataFrame,
    input_edges: DataFrame,
    capacity: float,
    settings: ShardSettings,
    store: CheckpointStore,
) -> DataFrame:
    """Return ``id``, ``shard`` and ``loose`` (negated in-shard degree) for documents with edges."""
    endpoints = F.col("doc_id"), F.col("neighbour")
    edge_structs = [
        F.struct(a.alias("id"), b.alias("neighbour"))
        for a, b in (endpoints, endpoints[::-1])
    ]
    symmetric_edges = input_edges.filter(endpoints[0] != endpoints[1]).select(
        F.inline(F.array(*edge_structs))
    )
    edges = store.compact(symmetric_edges.distinct())
    initial_shard = F.pmod(
        F.xxhash64(F.lit(settings.seed), "id"), F.lit(settings.shards)
    )
    labels = store.compact(
        rows.groupBy("id")
        .agg(F.sum("load").alias("load"))
        .join(edges.select("id").distinct(), "id")
        .withColumn("shard", initial_shard)
    )
    proposals = store.compact(_propose_moves(labels, edges))
    idle_passes = 0
    for pass_index in range(settings.max_passes):
        # Alternate between moving towards lower and higher ids so neighbours don't swap shards.
        target_column = "towards_higher" if pass_index % 2 else "towards_lower"
        move_requests = proposals.select(
            "id", "load", "shard", F.col(target_column).alias("target")
        )
        quotas = store.compact(
            _compute_move_quotas(move_requests, capacity * (1 + settings.slack))
        )
        total_quota = quotas.agg(F.sum("quota")).first()[0] or 0
        idle_passes = 0 if total_quota else idle_passes + 1
        if idle_passes == 2:
            break
        if idle_passes == 0:
            sample_hash = F.pmod(
                F.xxhash64(F.lit(settings.seed), F.lit(pass_index), "id"),
                F.lit(1 << 30),
            )
            is_accepted = sample_hash / (1 << 30) * F.col("wanted") < F.col("quota")
            new_shard = (
                F.when(is_accepted, F.col("target"))
                .otherwise(F.col("shard"))
                .alias("shard")
            )
            with_quotas = skew_join(
                move_requests, quotas, ["shard", "target"], "id", "left"
            )
            proposals = store.compact(
                _propose_moves(
                    store(with_quotas.select("id", "load", new_shard)), edges
                )
            )
    return proposals.select("id", "shard", (-F.col("at_home")).alias("loose"))


def _propose_moves(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each document's in-shard neighbour count (``at_home``) and any target shards with more.

    ``towards_lower`` is the best such shard containing a neighbour with a lower id, and
    ``towards_higher`` is the best containing a neighbour with a higher id.
    """
    neighbours = labels.select(
        F.col("id").alias("neighbour"), F.col("shard").alias("candidate")
    )
    neighbour_counts = (
        skew_join(edges, neighbours, ["neighbour"], "id")
        .groupBy("id", "candidate")
        .agg(
            F.count("*").alias("votes"),
            F.bool_or(F.col("neighbour") < F.col("id")).alias("lower"),
            F.bool_or(F.col("neighbour") > F.col("id")).alias("higher"),
        )
    )
    in_shard_count = F.max(
        F.when(F.col("candidate") == F.col("shard"), F.col("votes")).otherwise(0)
    )

    def select_best_shard(direction: str) -> Column:
        sort_key = F.struct("votes", F.xxhash64("id", "candidate"), "candidate")
        best = F.max(F.when(F.col(direction), sort_key))
        return F.when(best.votes > in_shard_count, best.candidate).alias(
            f"towards_{direction}"
        )

    return (
        labels.join(neighbour_counts, "id", "left")
        .groupBy("id", "load", "shard")
        .agg(
            in_shard_count.alias("at_home"),
            select_best_shard("lower"),
            select_best_shard("higher"),
        )
    )


def _compute_move_quotas(move_requests: DataFrame, capacity: float) -> DataFrame:
    """Return the requested load (``wanted``) and ``quota`` for each (``shard``, ``target``) pair.

    Opposing moves are swapped and need no capacity. The rest share the target's free capacity.
    """
    pair_loads = move_requests.groupBy("shard", "target").agg(
        F.sum("load").alias("wanted")
    )
    reverse_loads = pair_loads.toDF("target", "shard", "returning")
    shard_loads = pair_loads.groupBy(F.col("shard").alias("target")).agg(
        F.sum("wanted").alias("held")
    )
    swapped_load = F.least("wanted", F.coalesce("returning", F.lit(0)))
    pending_load = F.col("wanted") - swapped_load
    free_capacity = F.greatest(capacity - F.coalesce("held", F.lit(0)), F.lit(0.0))
    total_pending_load = F.sum(pending_load).over(Window.partitionBy("target"))
    acceptance_rate = F.least(F.try_divide(free_capacity, total_pending_load), F.lit(1))
    return (
        pair_loads.filter(F.col("target").isNotNull())
        .join(reverse_loads, ["shard", "target"], "left")
        .join(shard_loads, "target", "left")
        .select(
            "shard",
            "target",
            "wanted",
            (swapped_load + pending_load * acceptance_rate).alias("quota"),
        )
    )


def _rebalance_shards(
    labelled_rows: DataFrame, total_load: int, num_shards: int, store: CheckpointStore
) -> DataFrame:
    """Evict rows from overloaded shards, then fill free capacity with evicted and unassigned rows."""
    base_capacity, remainder = divmod(total_load, num_shards)
    capacity = base_capacity + (F.col("shard") < remainder).cast("bigint")
    assigned = labelled_rows.filter(F.col("shard").isNotNull())
    ranked = with_offset(assigned, ["shard"], F.col("load"), tiers=["loose"])
    flagged = store.compact(
        ranked.withColumn("fits", F.col("offset") + F.col("load") <= capacity)
    )
    shard_loads = dict(
        flagged.filter("fits").groupBy("shard").agg(F.sum("load")).collect()
    )
    free_capacities = [
        base_capacity + (shard < remainder) - shard_loads.get(shard, 0)
        for shard in range(num_shards)
    ]

    columns = ["row", "load", "draw"]
    unassigned = labelled_rows.filter(F.col("shard").isNull()).select(columns)
    overflow = flagged.filter("not fits").select(columns)
    pending_rows = with_offset(unassigned.union(overflow), [], F.col("load"))
    midpoint = F.col("offset") + F.shiftright("load", 1)
    shard = _bisect_right(list(accumulate(free_capacities[:-1])), midpoint).alias(
        "shard"
    )
    return (
        flagged.filter("fits")
        .select(*columns, "shard")
        .union(pending_rows.select(*columns, shard))
    )


def _bisect_right(bounds: list[int], value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``value`` using binary search."""
    bounds_array = F.lit(bounds).cast("array<bigint>")
    strides = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length() + 1))])

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
