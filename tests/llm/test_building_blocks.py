"""Tests for word hashing, joins, offsets, the Bloom filter and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floorsmith.llm.bloom import build_filter, possible_hits
from floorsmith.llm.components import connected_components
from floorsmith.llm.frames import skew_join, with_offset, workspace
from floorsmith.llm.words import split_words
from floorsmith.plans.materialize import create_local_dataframe, get_shared_folder
from floorsmith.sources.storage import Storage
from tests.llm.corpus import find_connected_components, tokenize_words
from tests.support import to_sorted_rows


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbé\x00 \n\x0b\u00a0", max_size=60),
        min_size=2,
        max_size=8,
    )
)
def test_word_hashes_are_consistent_and_collision_free(texts):
    words = split_words(pa.array(texts, pa.string())[1:])
    expected = [tokenize_words(text) for text in texts[1:]]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    pairs = set(zip(sum(expected, []), words.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_salted_join_matches_unsalted_join(spark, everything_is_large):
    skewed_df = spark.range(300).withColumn(
        "key", F.greatest(F.col("id") - 200, F.lit(0))
    )
    lookup_df = create_local_dataframe(
        spark, [(0, "a"), (0, "b"), (7, "c")], "key bigint, value string"
    )
    joined_df = skew_join(skewed_df, lookup_df, ["key"], "id", "left")
    assert to_sorted_rows(joined_df) == to_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )


def test_offsets_are_contiguous_per_group_and_ordered_by_tier(spark):
    input_df = spark.range(3000).selectExpr(
        "id % 2 AS group",
        "id % 3 AS tier",
        "id % 5 + 1 AS size",
        "xxhash64(id % 2000) AS draw",
    )
    offsets_df = with_offset(input_df, ["group"], F.col("size"), ["tier"]).toPandas()
    for _, group in offsets_df.sort_values("offset").groupby("group"):
        assert (group["size"].cumsum() - group["size"]).tolist() == group[
            "offset"
        ].tolist()
        assert group["tier"].is_monotonic_increasing


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(0, 5000, numPartitions=4).select(
        F.xxhash64("id").alias("hash")
    )
    blocks = build_filter(hashes_df).value
    assert len(possible_hits(blocks, hashes_df.toArrow()["hash"].to_numpy())) == 5000
    absent_keys = np.random.default_rng(0).integers(-(2**62), 2**62, 100_000)
    assert len(possible_hits(blocks, absent_keys)) < 100


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-500, 500), 1000)
    edges = list(zip(chain, chain[1:])) + [(2000, leaf) for leaf in range(1500, 2001)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = create_local_dataframe(
        spark, edges, "id bigint, root bigint"
    ).repartition(7)
    with workspace(spark) as materialize:
        actual = to_sorted_rows(connected_components(edges_df, materialize))
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_workspace_limits_arrow_batch_size_and_cleans_up_on_exit(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    spark = spark.newSession()
    texts_df = spark.range(0, 1000, numPartitions=1).select(
        F.repeat(F.lit("x"), 10_000).alias("text")
    )
    sizes_df = texts_df.mapInArrow(get_batch_sizes, "bytes bigint")
    initial_entries = Storage(spark).names(get_shared_folder(spark))
    with workspace(spark) as materialize:
        assert max(to_sorted_rows(materialize(sizes_df))) < (3 << 20,)
    assert sizes_df.count() == 1
    assert Storage(spark).names(get_shared_folder(spark)) == initial_entries
