"""Test operators against brute-force results, with low thresholds to exercise their large-data paths."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptally.operators import absorption, similarity
from shoptally.operators.absorption import compute_absorption_probabilities
from shoptally.operators.components import connected_components
from shoptally.operators.cooccurrence import find_top_cooccurring_items
from shoptally.operators.counting import sum_trailing_views
from shoptally.operators.dimensions import with_catalog_value_asof
from shoptally.operators.hierarchy import find_ancestors
from shoptally.operators.itemsets import find_frequent_itemsets
from shoptally.operators.joins import join_lookup, tiled_pairs
from shoptally.operators.ordered import (
    OrderedGroups,
    has_hot_group,
    next_value,
    running_max,
    running_min,
    running_sum,
)
from shoptally.operators.pagerank import page_rank
from shoptally.operators.ranking import top_n_per_group
from shoptally.operators.similarity import find_similar_sets
from shoptally.operators.sketches import aggregate_sketches
from tests import brute_force
from tests.comparing import assert_same_rows, sort_rows, to_sorted_tuples
from tests.shops import at, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_memberships(groups: dict) -> list[tuple]:
    """Build (group, member) rows, including some duplicates."""
    rows = [(group, member) for group, members in groups.items() for member in members]
    return rows + rows[::5]


@pytest.mark.parametrize("sliced", [True, False])
def test_ordered_groups_compute_running_aggregates_and_next_value(
    spark, settings, sliced
):
    settings(
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.shoptally.hotGroupRows": "20" if sliced else "9999",
        }
    )
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, None, "a", f"{n % 30}"]),
            n,
            rng.choice([None, rng.randrange(99)]),
        )
        for n in range(400)
    ]
    rows += [("nulls", n, None) for n in range(120)]
    expected = []
    for key, group in itertools.groupby(sort_rows(rows), lambda row: row[0]):
        group = list(group)
        for index, row in enumerate(group):
            seen = [value for _, _, value in group[: index + 1] if value is not None]
            lead_value = group[index + 1][2] if index + 1 < len(group) else None
            expected.append(
                (
                    *row,
                    *(agg_fn(seen) if seen else None for agg_fn in (sum, max, min)),
                    lead_value,
                )
            )

    df = make_df(spark, rows, "key string, position int, value int")
    value = F.col("value")
    assert has_hot_group(df, ["key"]) == sliced
    result = OrderedGroups(df, ["key"], ["position"], sized_by=df).with_columns(
        total=running_sum(value),
        largest=running_max(value),
        smallest=running_min(value),
        following=next_value(value),
    )
    assert to_sorted_tuples(result) == sort_rows(expected)


def test_hot_group_of_identical_rows_is_split_across_partitions(spark):
    df = spark.range(0, 4000, numPartitions=8).select(
        F.lit("hot").alias("key"), F.lit(0).alias("time")
    )
    numbered = OrderedGroups(df, ["key"], ["time"], sized_by=df).with_columns(
        number=running_sum(F.lit(1))
    )
    rows = numbered.select("number", F.spark_partition_id()).collect()
    assert sorted(number for number, _ in rows) == list(range(1, 4001))
    assert max(Counter(partition_id for _, partition_id in rows).values()) <= 2000


@pytest.mark.parametrize("n", [2, 1001])
def test_top_n_per_group(spark, n):
    rows = [("big", value) for value in range(1100)] + [(None, 5)]
    result = top_n_per_group(
        make_df(spark, rows, "key string, value int"), ["key"], [F.desc("value")], n
    )
    assert to_sorted_tuples(result) == sort_rows(
        [(None, 5, 1), *(("big", 1100 - rank, rank) for rank in range(1, n + 1))]
    )


def test_lookup_join_matches_null_keys_only_to_null_keys(spark):
    df = make_df(spark, [(None,), ("",), ("null",)], "key string")
    lookup_df = make_df(spark, [(None, 1), ("null", 2)], "key string, value int")
    assert to_sorted_tuples(join_lookup(df, lookup_df, ["key"])) == [
        ("", None),
        ("null", 2),
        (None, 1),
    ]


def test_tiled_pairs_emits_each_pair_once(spark):
    members = [("large", n, 11) for n in range(11)] + [("single", 0, 1)]
    pairs = tiled_pairs(
        make_df(spark, members, "key string, n int, size int"), ["key"], "size", side=3
    )
    expected = [("large", a, b) for a in range(11) for b in range(11)] + [
        ("single", 0, 0)
    ]
    assert to_sorted_tuples(pairs.select("key", "a.n", "b.n")) == expected


def test_tiled_pairs_emits_each_unordered_pair_once(spark):
    members = make_df(
        spark, [("large", n, 11) for n in range(11)], "key string, n int, size int"
    )
    pairs = tiled_pairs(members, ["key"], "size", side=3, unordered=True).select(
        "a.n", "b.n"
    )
    assert sort_rows(map(sorted, pairs.collect())) == list(
        itertools.combinations(range(11), 2)
    )


def test_catalog_asof_join_with_hot_key_on_both_sides(spark):
    rng = random.Random(6)
    products = ["hot"] * 9 + ["quiet"]
    edits = [
        (
            n,
            rng.choice(products),
            at(hours=rng.randrange(900)),
            rng.choice([None, *"abc"]),
        )
        for n in range(600)
    ]
    events = [
        (n, rng.choice([*products, "unlisted", None]), at(hours=rng.randrange(-9, 909)))
        for n in range(3000)
    ]
    events.append((3000, "hot", None))

    def get_value_asof(product, time):
        candidates = [
            (start, n, value)
            for n, key, start, value in edits
            if key == product and time and start <= time
        ]
        return max(candidates, default=[None])[-1]

    versions = make_df(
        spark,
        edits,
        "version_id bigint, product_id string, valid_from timestamp, category_id string",
    )
    result = with_catalog_value_asof(
        make_df(spark, events, "n int, product_id string, event_time timestamp"),
        versions,
        "category_id",
        "listed",
    )
    assert to_sorted_tuples(result) == [
        (n, product, time, get_value_asof(product, time)) for n, product, time in events
    ]


def test_sum_trailing_views(spark):
    counts = [("a", 1, 1), ("a", 2, 10), ("a", 4, 100), ("a", 9, 1000), (None, -1, 7)]
    expected = Counter()
    for (key, period, views), offset in itertools.product(counts, range(3)):
        expected[key, period + offset] += views
    result = sum_trailing_views(
        make_df(spark, counts, "key string, period int, view_count bigint"),
        ["key"],
        "period",
        3,
    )
    assert to_sorted_tuples(result) == sort_rows(
        (*key, views) for key, views in expected.items()
    )


@pytest.mark.parametrize(
    ("large_groups", "copies"), [(0, 1), (1, 1), (6, 1), (90, 1), (4, 40)]
)
def test_find_top_cooccurring_items(spark, large_groups, copies):
    rng = random.Random(large_groups)
    items = [f"{n}" for n in range(150)]
    groups = {
        f"small {n}": rng.sample(items[:80], rng.randrange(1, 5)) for n in range(100)
    }
    large_itemsets = [
        rng.sample(items, rng.randrange(9, 100)) for _ in range(large_groups)
    ]
    groups |= {
        f"large {n}": members for n, members in enumerate(large_itemsets * copies)
    }
    cooccurrences = defaultdict(Counter)
    for members in groups.values():
        for item, other_item in itertools.permutations(members, 2):
            cooccurrences[item][other_item] += 1
    expected = [
        (item, other_item, count, rank)
        for item, counts in cooccurrences.items()
        for rank, (other_item, count) in enumerate(
            sorted(counts.items(), key=lambda p: (-p[1], p[0]))[:3], 1
        )
    ]
    result = find_top_cooccurring_items(
        make_df(spark, make_memberships(groups), "group string, item string"),
        3,
        giant_size=8,
    )
    assert to_sorted_tuples(result) == sort_rows(expected)


@pytest.mark.parametrize("threshold", [Fraction(2, 5), Fraction(9, 10)])
def test_find_similar_sets(spark, threshold):
    rng = random.Random(2)
    sets = {}
    for cluster in range(25):
        pool = rng.sample(range(1, 300), rng.choice([4, 6, 9, 20, 70]))
        for variant in range(6):
            sets[f"{cluster}.{variant}"] = {
                0,
                *rng.sample(pool, rng.randrange(len(pool) // 2, len(pool) + 1)),
            }
    expected = brute_force.find_similar_pairs(sets, threshold, min_size=5)
    result = find_similar_sets(
        make_df(spark, make_memberships(sets), "set_id string, member int"),
        threshold,
        min_size=5,
    )
    assert expected
    assert_same_rows(to_sorted_tuples(result), sort_rows(expected))


def test_small_sets_sharing_only_high_frequency_members_are_not_candidates(
    spark, monkeypatch
):
    pair_counts = []

    def spy_tiled_pairs(*args, **kwargs):
        pairs = tiled_pairs(*args, **kwargs)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(similarity, "tiled_pairs", spy_tiled_pairs)
    sets = {f"{n}": {-1, -2, *range(10 * n, 10 * n + 3 + n % 5)} for n in range(500)}
    sets["twin"] = sets["0"]
    result = find_similar_sets(
        make_df(spark, make_memberships(sets), "set_id string, member int"),
        Fraction(2, 5),
        min_size=5,
    )
    assert to_sorted_tuples(result) == [("0", "twin", 1.0)]
    assert pair_counts[0] < 20


def test_two_stage_sketch_merge_is_lossless(spark):
    df = spark.range(0, 600, numPartitions=6).select(
        F.nullif(F.col("id") % 2, F.lit(0)).alias("key"), "id"
    )
    merged = aggregate_sketches(
        df,
        ["key"],
        F.theta_sketch_agg(F.col("id") % 250),
        F.theta_union_agg,
        tasks_per_merge=2,
    )
    assert to_sorted_tuples(
        merged.withColumn("sketch", F.theta_sketch_estimate("sketch"))
    ) == [(1, 300, 125), (None, 300, 125)]


def test_find_frequent_itemsets(spark):
    rng = random.Random(3)
    baskets = {n: rng.sample("abcdefgh", rng.randrange(1, 6)) for n in range(60)} | {
        60: "abcdefghijkl"
    }
    counts = Counter(
        items
        for basket in baskets.values()
        for size in range(1, len(basket) + 1)
        for items in itertools.combinations(sorted(basket), size)
    )
    expected = {
        items: (count, count / 61)
        for items, count in counts.items()
        if count * 20 >= 61
    }
    result = find_frequent_itemsets(
        make_df(spark, make_memberships(baskets), "basket int, item string"),
        Fraction(1, 20),
    )
    assert {
        tuple(items): (count, support) for items, count, support in result.collect()
    } == expected
    assert max(map(len, expected)) >= 4


def test_find_ancestors_with_deep_chains_cycles_and_orphans(spark):
    parents = {n: n - 1 for n in range(1, 40)} | {
        0: None,
        50: 51,
        51: 52,
        52: 50,
        53: 52,
        60: 60,
        70: 99,
    }
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    assert to_sorted_tuples(
        find_ancestors(make_df(spark, parents.items(), "node int, parent int"))
    ) == sort_rows(expected)


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(-500, 500), 1000)
    edges = [*zip(chain, chain[1:]), *((1000, 1000 + n) for n in range(500))]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, edges, "a bigint, b bigint"), 100
    ).collect():
        nodes_by_component[component].add(node)
    expected = [group for group in brute_force.components(edges) if len(group) > 1]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize(("iterations", "partitions"), [(1, "4"), (7, "4"), (2, "12")])
def test_page_rank_with_hub_dangling_and_unreachable_nodes(
    spark, settings, iterations, partitions
):
    settings({"spark.sql.shuffle.partitions": partitions})
    rng = random.Random(5)
    edges = {
        (f"{rng.randrange(30)}", f"{rng.randrange(10, 50)}"): rng.randrange(1, 9)
        for _ in range(80)
    }
    edges |= {("hub", f"{n}"): 1 for n in range(5, 45)}
    rows = [(*edge, weight) for edge, weight in edges.items()]
    edges_df = make_df(spark, rows, "source string, target string, weight int")
    result = page_rank(edges_df, iterations, 0.85, links_per_piece=6)
    assert_same_rows(
        to_sorted_tuples(result),
        sort_rows(brute_force.page_rank(edges, iterations).items()),
    )


@pytest.mark.parametrize("states_per_block", [100, 4])
def test_compute_absorption_probabilities(spark, states_per_block):
    transitions = [
        # A random walk exits this two-state cycle about once in a million steps, with success probability 1/4.
        *(
            ("a", "b", 4_000_000, False),
            ("b", "a", 4_000_000, False),
            ("b", None, 1, True),
            ("b", None, 3, False),
        ),
        *(
            ("c", "c", 5, False),
            ("c", "a", 1, False),
            ("c", "e", 1, False),
            ("d", None, 9, True),
        ),
        *(("e", "f", 1, False), ("f", "e", 1, False), ("f", None, 1, False)),
        *(("g", "d", 1, False), ("g", "c", 1, False)),
    ]
    df = make_df(
        spark,
        transitions,
        "state string, next_state string, weight bigint, wins boolean",
    )
    probabilities = {
        row.state: row.chance
        for row in compute_absorption_probabilities(df, states_per_block).collect()
    }
    expected = {"a": 0.25, "b": 0.25, "c": 0.125, "d": 1, "e": 0, "f": 0, "g": 0.5625}
    assert np.allclose(
        [probabilities[state] for state in expected],
        list(expected.values()),
        rtol=1e-8,
        atol=0,
    )


def test_absorption_converges_in_under_30_passes_for_long_walks_across_blocks(
    spark, monkeypatch
):
    rng, num_states = np.random.default_rng(7), 4096
    targets = rng.integers(num_states, size=(num_states, 33))
    is_success = rng.random(num_states) < 0.3
    transitions = [
        (state, target, 3, False)
        for state in range(num_states)
        for target in targets[state].tolist()
    ]
    transitions += [
        (state, None, 1, bool(is_success[state])) for state in range(num_states)
    ]
    expected = np.zeros(num_states)
    for _ in range(3500):
        expected = 0.99 * expected[targets].mean(axis=1) + 0.01 * is_success

    solver_calls = []
    solver = absorption._block_solver
    monkeypatch.setattr(
        absorption, "_block_solver", lambda: solver_calls.append(1) or solver()
    )
    result = compute_absorption_probabilities(
        make_df(
            spark, transitions, "state int, next_state int, weight bigint, wins boolean"
        )
    )
    assert np.allclose(
        [row[2] for row in to_sorted_tuples(result)], expected, rtol=1e-9, atol=0
    )
    assert len(solver_calls) < 30
