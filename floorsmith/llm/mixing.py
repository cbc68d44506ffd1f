"""Mix sources according to target weights, where a document may belong to several sources.

Documents are aggregated by *pattern*, the set of sources they belong to. A minimum-cost flow then
allocates each pattern's words to its sources' quotas. The marginal cost increases with a pattern's
usage, so shared documents are allocated where they reduce repetition the most.
Finally, each pattern's documents are sorted in a seeded order that repeats every epoch, and each
source is assigned a contiguous range of that sequence.
"""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.llm.components import connected_components
from floorsmith.llm.frames import CheckpointStore, skew_join, with_offset, workspace
from floorsmith.llm.selection import row_hash
from floorsmith.plans.materialize import checkpoint
from floorsmith.plans.ordering import with_rank

_COST_STEPS_PER_EPOCH = 8
_ALLOCATIONS_SCHEMA = "pattern bigint, stretches array<struct<source: string, until: bigint>>, words bigint"


@dataclass(frozen=True)
class MixSettings:
    """``budget`` is a multiple of the total word count; ``max_epochs`` caps copies per document."""

    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def cyclic_source_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = documents.select("source").distinct()
    with_sort_keys = sources.withColumns(
        {"last": F.isnull("source"), "name": F.nvl("source", F.lit(""))}
    )
    cycle_index = (F.col("rank") % len(weight_cycle)).cast("int")
    weight = F.get(F.lit([float(value) for value in weight_cycle]), cycle_index)
    return with_rank(with_sort_keys, ["last", "name"], "rank").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    sources: Column,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Compute how many times each document is sampled, and for which sources.

    ``sources`` is the array of a document's source names, ``weights`` has ``source`` and
    ``weight``, and ``size`` defaults to the word count of the full text. The budget is split across
    sources by weight. Each target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed. Documents are never split, so a source deviates from its target by less
    than one document per pattern, unless overlapping sources together exceed the available words.

    Returns two DataFrames. The first has ``doc_id``, ``row_hash``, ``size``, ``sources`` and
    ``drawn_for`` (one source per sampled copy) for every input row. The second has ``source``,
    ``source_size`` and ``target``. Both are deterministic given the rows and the seed.

    Null is treated as a regular source and is assigned to rows whose array is null or empty.
    Sources without a positive weight are not sampled. Null and empty texts have size 0 and are
    sampled like adjacent rows in the seeded order. Duplicate rows and rows with a null id count as
    separate documents. Empty input returns no rows.
    """
    if size is None:
        size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    non_empty_sources = F.when(F.size(sources) > 0, sources.cast("array<string>"))
    normalized_sources = F.sort_array(
        F.array_distinct(F.nvl(non_empty_sources, F.array(F.lit(None).cast("string"))))
    )
    with workspace(documents.sparkSession) as store:
        rows = store(
            documents.select(
                "doc_id",
                row_hash(),
                F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
                normalized_sources.alias("sources"),
            ).withColumns(
                {
                    "pattern": _key(F.col("sources")),
                    "draw": F.xxhash64(F.lit(settings.seed), "row_hash"),
                }
            )
        )
        memberships = store.compact(
            rows.groupBy("pattern", "sources")
            .agg(F.sum("size").alias("words"))
            .select("*", F.explode("sources").alias("source"))
            .withColumns(
                {"id": _key(F.array("source")), "root": _key(F.slice("sources", 1, 1))}
            )
        )
        targets = _compute_source_targets(memberships, weights, settings, store)
        allocations = store.compact(
            _solve_allocations(memberships, targets, settings.max_epochs, store)
        )
        max_allocation_bytes = (
            allocations.agg(F.max(F.octet_length(F.to_json("stretches")))).first()[0]
            or 0
        )
        rows_with_offsets = with_offset(rows, ["pattern"], F.col("size"))
        joined = skew_join(
            rows_with_offsets,
            allocations,
            ["pattern"],
            "draw",
            row_bytes=64 + 2 * max_allocation_bytes,
        )
        sampled_sources = _sampled_sources(settings.max_epochs).alias("drawn_for")
        return (
            checkpoint(
                joined.select("doc_id", "row_hash", "size", "sources", sampled_sources)
            ),
            checkpoint(targets.select("source", "source_size", "target")),
        )


def _key(names: Column) -> Column:
    """Hash an array of names to a 64-bit key, treating null as a distinct name."""
    return F.xxhash64(F.to_json(names))


def _compute_source_targets(
    memberships: DataFrame,
    weights: DataFrame,
    settings: MixSettings,
    store: CheckpointStore,
) -> DataFrame:
    """Compute targets by weighted water-filling until the budget is used or all sources are capped."""
    valid_weights = (
        weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
        .groupBy(_key(F.array(F.col("source").cast("string"))).alias("id"))
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = store.compact(
        memberships.groupBy("id", "source")
        .agg(
            F.sum("words").alias("source_size"),
            F.sum(F.when(F.col("id") == F.col("root"), F.col("words"))).alias(
                "counted_once"
            ),
        )
        .join(valid_weights, "id", "left")
        .fillna(0, ["weight", "counted_once"])
    )
    max_target = F.col("source_size") * float(settings.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_target
        remaining_budget = F.sum("counted_once") * settings.budget - F.sum(
            is_capped.cast("int") * max_target
        )
        budget_ratio = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        )
        next_words_per_weight = budget_ratio.first()[0]
        if (
            next_words_per_weight is None
            or next_words_per_weight <= words_per_weight * (1 + 1e-12)
        ):
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, max_target)
            )
        words_per_weight = next_words_per_weight


def _solve_allocations(
    memberships: DataFrame, targets: DataFrame, max_epochs: int, store: CheckpointStore
) -> DataFrame:
    """Solve one flow problem per connected component of sources that share documents."""
    overlaps = memberships.filter(F.col("id") != F.col("root"))
    quotas = targets.select("id", F.round("target").cast("bigint").alias("quota"))
    if overlaps.isEmpty():
        quotas = quotas.withColumn("network", F.col("id"))
    else:
        quotas = quotas.join(connected_components(overlaps, store), "id", "left")
        quotas = quotas.select("id", "quota", F.coalesce("root", "id").alias("network"))

    def solve_network(edges: pa.Table) -> pa.Table:
        word_counts = {}
        pattern_sources = defaultdict(list)
        source_quotas = {}
        for edge in edges.sort_by(
            [("pattern", "ascending"), ("id", "ascending")]
        ).to_pylist():
            word_counts[edge["pattern"]], source_quotas[edge["source"]] = (
                edge["words"],
                edge["quota"],
            )
            pattern_sources[edge["pattern"]].append(edge["source"])
        flows = min_cost_max_flow(
            word_counts, pattern_sources, source_quotas, max_epochs
        )
        range_type = pa.struct([("source", pa.string()), ("until", pa.int64())])
        source_ranges = [
            list(zip(flow, accumulate(flow.values()))) for flow in flows.values()
        ]
        columns = [
            list(flows),
            pa.array(source_ranges, pa.list_(range_type)),
            list(word_counts.values()),
        ]
        return pa.table(columns, ["pattern", "stretches", "words"])

    edges = memberships.select("id", "pattern", "source", "words").join(quotas, "id")
    return edges.groupBy("network").applyInArrow(solve_network, _ALLOCATIONS_SCHEMA)


def min_cost_max_flow(
    word_counts: Mapping[int, int],
    pattern_sources: Mapping[int, Sequence[Hashable]],
    quotas: Mapping[Hashable, int],
    max_epochs: int,
) -> dict[int, dict[Hashable, int]]:
    """Return the word count allocated from each pattern to each source in a min-cost max flow.

    Only the supply edge of each pattern has a cost, so successive shortest paths reduces to
    processing the cost steps in ascending order and augmenting the flow as far as possible at each.
    """
    flows = {
        pattern: dict.fromkeys(pattern_sources[pattern], 0) for pattern in word_counts
    }
    source_patterns = defaultdict(list)
    for pattern in word_counts:
        for source in pattern_sources[pattern]:
            source_patterns[source].append(pattern)
    remaining_quotas = dict(quotas)

    def find_augmenting_path(start_pattern: int) -> list[tuple[int, Hashable, int]]:
        """Return edges (pattern, source, +1 or -1) from an under-quota source back to the pattern."""
        paths = {
            source: [(start_pattern, source, 1)]
            for source in pattern_sources[start_pattern]
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if remaining_quotas[source] > 0:
                return paths[source]
            for pattern in (p for p in source_patterns[source] if flows[p][source] > 0):
                for next_source in (
                    s for s in pattern_sources[pattern] if s not in paths
                ):
                    paths[next_source] = [
                        (pattern, next_source, 1),
                        (pattern, source, -1),
                        *paths[source],
                    ]
                    queue.append(next_source)
        return []

    for step in range(1, max_epochs * _COST_STEPS_PER_EPOCH + 1):
        for start_pattern, size in word_counts.items():
            residual_capacity = size * step // _COST_STEPS_PER_EPOCH - sum(
                flows[start_pattern].values()
            )
            while residual_capacity > 0 and (
                path := find_augmenting_path(start_pattern)
            ):
                receiving_source = path[0][1]
                reverse_capacities = [
                    flows[pattern][source] for pattern, source, sign in path if sign < 0
                ]
                bottleneck = min(
                    residual_capacity,
                    remaining_quotas[receiving_source],
                    *reverse_capacities,
                )
                for pattern, source, sign in path:
                    flows[pattern][source] += sign * bottleneck
                remaining_quotas[receiving_source] -= bottleneck
                residual_capacity -= bottleneck
    return flows


def _sampled_sources(max_epochs: int) -> Column:
    """Return the sources whose ranges contain the document's midpoint, in epoch order."""

    def find_range(epoch: Column) -> Column:
        midpoint = epoch * F.col("words") + F.col("offset") + F.shiftright("size", 1)
        return F.get(
            F.filter("stretches", lambda source_range: midpoint < source_range.until), 0
        )

    epoch_ranges = F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), find_range)
    return F.array_compact(epoch_ranges).source
