"""Tests for source mixing: targets, flow optimality against brute force, and seeded sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from floorsmith.llm.mixing import (
    MixSettings,
    min_cost_max_flow,
    plan_mix,
    cyclic_source_weights,
)
from floorsmith.llm.selection import select_documents
from floorsmith.plans.materialize import create_local_dataframe
from tests.llm.corpus import table
from tests.support import assert_same_rows, to_sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


def sum_draws_by_source(draws_df):
    totals = Counter()
    for row in draws_df.collect():
        assert len(row.drawn_for) <= 2 and set(row.drawn_for) <= set(row.sources)
        for source in row.drawn_for:
            totals[source] += row.size
    return totals


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources_df = table(
        spark, [(None,), ("b",), ("é",), ("Z",), ("",), ("b",)], "source string"
    )
    expected = [("", 3.0), ("Z", 1.0), ("b", 2.0), ("é", 3.0), (None, 1.0)]
    assert_same_rows(cyclic_source_weights(sources_df, (3, 1, 2)), expected)


def test_mix_redistributes_excess_quota_and_is_deterministic(spark, request):
    # Of 6,000 words, source a's target of 3,000 is capped at 400; null's resulting 3,733 at 2,400.
    counts = {"a": 20, "b": 260, None: 120}
    rows = [
        (n, "word " * 10, source)
        for source, count in counts.items()
        for n in range(count - 2)
    ]
    rows += [(None, "word\t" * 10, source) for source in counts] * 2 + [
        (1, None, "b"),
        (2, "", "c"),
    ]
    docs_df = table(spark, rows, "doc_id bigint, text string, source string")
    weights_df = create_local_dataframe(
        spark, [("a", 3.0), ("b", 1.0), (None, 2.0), ("c", 5.0)], WEIGHTS_SCHEMA
    )
    draws_df, targets = plan_mix(
        docs_df, F.array("source"), weights_df, MixSettings(1.5)
    )
    expected = [
        ("a", 200, 400.0),
        ("b", 2600, 3200.0),
        (None, 1200, 2400.0),
        ("c", 0, 0.0),
    ]
    assert_same_rows(targets, expected)
    assert draws_df.count() == len(rows)
    assert sum_draws_by_source(draws_df) == {"a": 400, "b": 3200, None: 2400}

    mixed_df = select_documents(docs_df, draws_df, F.sum(F.size("drawn_for")))
    assert (
        mixed_df.columns == docs_df.columns
        and mixed_df.filter("text != ''").count() == 600
    )

    other_seed_df, _ = plan_mix(
        docs_df, F.array("source"), weights_df, MixSettings(1.5, seed=1)
    )
    request.getfixturevalue("everything_is_large")
    rerun_df, _ = plan_mix(
        docs_df.repartition(5), F.array("source"), weights_df, MixSettings(1.5)
    )
    assert (
        to_sorted_rows(rerun_df)
        == to_sorted_rows(draws_df)
        != to_sorted_rows(other_seed_df)
    )


def test_shared_documents_are_assigned_to_avoid_oversampling(spark):
    patterns = (
        [["web"]] * 100 + [["web", "news", "web"]] * 80 + [["news"]] * 20 + [None, []]
    )
    rows = [(doc_id, "a b c d e", sources) for doc_id, sources in enumerate(patterns)]
    docs_df = table(spark, rows, "doc_id bigint, text string, lists array<string>")
    weights_df = create_local_dataframe(
        spark, [("web", 1.0), ("news", 1.0)], WEIGHTS_SCHEMA
    )
    draws_df, _ = plan_mix(
        docs_df, F.col("lists"), weights_df, MixSettings(budget=200 / 202)
    )
    assert sum_draws_by_source(draws_df) == {"web": 500, "news": 500}
    expected = [["web"]] * 100 + [["news"]] * 100 + [[], []]
    assert [
        drawn_for
        for _, drawn_for in to_sorted_rows(draws_df.select("doc_id", "drawn_for"))
    ] == expected


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    members = {pattern: rng.sample("abc", rng.randint(1, 2)) for pattern in range(3)}
    quotas = {source: rng.randrange(14) for source in "abc"}

    def compute_objective(flows):
        outflows = [sum(flow.values()) for flow in flows]
        inflows = sum(map(Counter, flows), Counter())
        is_feasible = max(outflows) <= 8 and all(
            inflows[source] <= quotas[source] for source in quotas
        )
        return is_feasible, sum(outflows), -sum(outflow**2 for outflow in outflows)

    def is_routable(outflows):
        for mask in product([False, True], repeat=3):
            reachable = {
                source
                for pattern in members
                if mask[pattern]
                for source in members[pattern]
            }
            if sum(
                outflow for outflow, selected in zip(outflows, mask) if selected
            ) > sum(map(quotas.get, reachable)):
                return False
        return True

    routable = filter(is_routable, product(range(9), repeat=3))
    optimum = max(
        (True, sum(outflows), -sum(outflow**2 for outflow in outflows))
        for outflows in routable
    )
    assert (
        compute_objective(
            min_cost_max_flow(dict.fromkeys(members, 8), members, quotas, 1).values()
        )
        == optimum
    )
