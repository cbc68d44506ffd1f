"""Tests for sharding: balanced shards, contiguous slots and a low edge cut ratio."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from floorsmith.llm.sharding import ShardSettings, assign_shards, equal_value_edges
from floorsmith.plans.materialize import create_local_dataframe
from tests.llm.corpus import create_documents_df, table
from tests.support import to_sorted_rows

LINKS_SCHEMA = "doc_id bigint, neighbour bigint"


def group_by_shard(sharded_df):
    rows_by_shard = defaultdict(list)
    for row in sharded_df.collect():
        rows_by_shard[row.shard].append(row)
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return rows_by_shard


def compute_edge_cut_ratio(sharded_df, edges):
    shard_by_doc_id = dict(sharded_df.select("doc_id", "shard").collect())
    return sum(
        shard_by_doc_id[src] != shard_by_doc_id[dst] for src, dst in edges
    ) / len(edges)


def test_community_graph_has_lower_edge_cut_than_hash_partitioning(spark):
    rng = random.Random(0)
    edges = [
        (n, n // 20 * 20 + rng.randrange(20)) for n in range(400) for _ in range(5)
    ]
    docs_df = create_documents_df(spark, [(doc_id, "") for doc_id in range(402)])
    sharded_df = assign_shards(
        docs_df,
        create_local_dataframe(spark, edges, LINKS_SCHEMA),
        ShardSettings(4, max_passes=6),
    )
    assert sorted(map(len, group_by_shard(sharded_df).values())) == [100, 100, 101, 101]
    assert compute_edge_cut_ratio(sharded_df, edges) < 0.25


def test_duplicates_are_colocated_up_to_shard_capacity(spark, request):
    texts = ["hot"] * 100 + [f"pair {i // 2}" for i in range(40)] + [None] * 160
    docs_df = create_documents_df(spark, enumerate(texts))
    edges_df = equal_value_edges(docs_df, "text")
    assert edges_df.count() == 99 + 20
    sharded_df = assign_shards(docs_df, edges_df, ShardSettings(5))
    assert [len(rows) for rows in group_by_shard(sharded_df).values()] == [60] * 5
    assert (
        compute_edge_cut_ratio(
            sharded_df, to_sorted_rows(edges_df.filter("neighbour > 0"))
        )
        <= 0.15
    )
    assert (
        compute_edge_cut_ratio(
            sharded_df, to_sorted_rows(edges_df.filter("neighbour = 0"))
        )
        <= 0.55
    )

    request.getfixturevalue("everything_is_large")
    assert to_sorted_rows(
        assign_shards(docs_df.repartition(7), edges_df, ShardSettings(5))
    ) == to_sorted_rows(sharded_df)


def test_small_groups_are_colocated_when_large_group_fills_their_initial_shard(spark):
    settings = ShardSettings(20)
    docs_df = spark.range(9000).toDF("doc_id")
    hash_shard = F.pmod(
        F.xxhash64(F.lit(settings.seed), "doc_id"), F.lit(settings.shards)
    )
    initial_shards = dict(docs_df.select("doc_id", hash_shard).collect())
    hot_shard_docs = [
        doc_id
        for doc_id in range(3000, 6000)
        if initial_shards[doc_id] == initial_shards[0]
    ]
    other_shard_docs = [
        doc_id
        for doc_id in range(6000, 9000)
        if initial_shards[doc_id] != initial_shards[0]
    ]
    pairs = list(zip(other_shard_docs, hot_shard_docs[:10]))
    edges_df = create_local_dataframe(
        spark, [(doc_id, 0) for doc_id in range(1, 3000)] + pairs, LINKS_SCHEMA
    )
    sharded_df = assign_shards(docs_df, edges_df, settings)
    assert [len(rows) for rows in group_by_shard(sharded_df).values()] == [450] * 20
    assert compute_edge_cut_ratio(sharded_df, pairs) <= 0.1


def test_shard_weights_are_balanced_with_invalid_or_duplicate_rows_and_edges(spark):
    rows = [(doc_id, doc_id % 9) for doc_id in range(200)]
    rows += [(None, 4), (3, 3), (300, None), (1, -2)]
    docs_df = table(spark, rows, "doc_id bigint, bytes int").withColumn(
        "Shard", F.lit("old")
    )
    edges_df = create_local_dataframe(
        spark, [(1, 2), (2, 1), (3, 3), (4, None), (5, 999), (3, 8)], LINKS_SCHEMA
    )
    sharded_df = assign_shards(
        docs_df, edges_df, ShardSettings(7), weight=F.col("bytes")
    )
    assert sharded_df.columns == [*docs_df.columns[:-1], "shard", "slot"]
    assert to_sorted_rows(sharded_df.select("doc_id", "bytes")) == to_sorted_rows(rows)
    loads = [
        sum(max(row.bytes or 0, 0) for row in rows)
        for rows in group_by_shard(sharded_df).values()
    ]
    assert len(loads) == 7 and all(abs(load - sum(loads) / 7) <= 8 for load in loads)


def test_fewer_documents_than_shards(spark):
    empty_edges_df = create_local_dataframe(spark, [], LINKS_SCHEMA)
    assert (
        assign_shards(
            create_documents_df(spark, []), empty_edges_df, ShardSettings(3)
        ).count()
        == 0
    )
    sharded_df = assign_shards(
        create_documents_df(spark, [(1, "a"), (2, "b")]),
        empty_edges_df,
        ShardSettings(40),
    )
    assert [len(rows) for rows in group_by_shard(sharded_df).values()] == [1, 1]
