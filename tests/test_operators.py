"""Tests that compare the generic operators with brute-force results on worst-case inputs."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from almanark.operators import links as link_steps
from almanark.operators import ranking
from almanark.operators.bloom import build_bloom_filter, probe_bloom_filter
from almanark.operators.components import connected_components
from almanark.operators.joins import find_new_keys, join_salted
from almanark.operators.links import (
    find_terminal_nodes,
    find_reachable_nodes,
    sum_over_descendants,
)
from almanark.operators.moments import compute_moments, pairwise_correlations
from almanark.operators.neighbours import nearest_neighbours
from almanark.sources.literals import create_literal_df
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def skewed():
    """Return skewed rows with a hot key, a null key and a rare key. About a third are tied on one value."""
    rng = random.Random(5)
    groups = ["hot"] * 1500 + [None] * 300 + ["tiny"] * 3
    values = (
        100.0 if rng.random() < 1 / 3 else float(rng.randint(-300, 300)) for _ in groups
    )
    return [
        (index, *pair, rng.randint(1, 9))
        for index, pair in enumerate(zip(groups, values))
    ]


def create_skewed_df(spark, rows):
    return create_literal_df(
        spark, rows, "id int, team string, value double, weight long"
    )


@pytest.mark.parametrize("slice_rows", [60, 10_000])
@pytest.mark.parametrize("weight", [None, "weight"])
def test_weight_below_is_exact_with_and_without_slicing(
    spark, skewed, slice_rows, weight
):
    expected = []
    for index, team, value, _ in skewed:
        group_rows = [
            (row[2], row[3] if weight else 1) for row in skewed if row[1] == team
        ]
        expected.append(
            (
                index,
                sum(w for v, w in group_rows if v < value),
                sum(w for _, w in group_rows),
            )
        )
    ranked_df = ranking.with_weight_below(
        create_skewed_df(spark, skewed), ["team"], "value", weight, slice_rows
    )
    assert collect_sorted_rows(ranked_df, "id", "below", "total") == expected


def test_quantiles_of_a_sliced_group_are_exact(spark, skewed):
    ranked_df = ranking.with_weight_below(
        create_skewed_df(spark, skewed), ["team"], "value", slice_rows=60
    )
    probabilities = {"low": 0.0, "p13": 0.13, "p50": 0.5, "p99": 0.99, "high": 1.0}
    for team, *actual in collect_sorted_rows(
        ranked_df.groupBy("team").agg(*ranking.exact_quantiles("value", probabilities))
    ):
        values = [row[2] for row in skewed if row[1] == team]
        assert actual == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


@pytest.fixture(scope="module")
def links():
    """Return a node-to-target mapping with a long chain, a cycle with a tail, a self-loop, a hub and random edges."""
    rng = random.Random(2)
    chain = {f"chain{n}": f"chain{n + 1}" for n in range(37)}
    cycle = {f"loop{n}": f"loop{n + 1 if n < 12 else 6}" for n in range(13)}
    hub = {f"spoke{n}": "chain30" for n in range(50)}
    random_edges = {f"any{n}": f"any{rng.randrange(70)}" for n in range(60)}
    return {
        **chain,
        **cycle,
        "self": "self",
        "into self": "self",
        **hub,
        **random_edges,
    }


def walk(links, start):
    visited = [start]
    while visited[-1] in links and links[visited[-1]] not in visited:
        visited.append(links[visited[-1]])
    return visited


def test_reachable_nodes_match_brute_force_traversal(spark, links):
    expected = [
        (start, node, hops)
        for start in links
        for hops, node in enumerate(walk(links, start))
        if hops
    ]
    result_df = find_reachable_nodes(
        create_literal_df(spark, links.items(), "node string, target string")
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_terminal_nodes_match_brute_force_traversal(spark, links):
    paths = [walk(links, start) for start in links]
    expected = [
        (path[0], path[-1], len(path) - 1) for path in paths if path[-1] not in links
    ]
    assert collect_sorted_rows(
        find_terminal_nodes(
            create_literal_df(spark, links.items(), "node string, target string")
        )
    ) == sorted(expected)


def test_descendant_sums_match_brute_force_traversal(spark, links):
    expected = Counter(node for start in links for node in walk(links, start))
    edges_df = create_literal_df(spark, links.items(), "node string, target string")
    assert collect_sorted_rows(
        sum_over_descendants(edges_df.select("node", lit(1).alias("n")), edges_df, [])
    ) == sorted(expected.items())


def test_deep_chain_is_summed_without_materializing_transitive_closure(
    spark, monkeypatch
):
    materialized_dfs = []
    original_materialize = link_steps.materialize
    monkeypatch.setattr(
        link_steps,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    chain_df = spark.range(2000, numPartitions=1).selectExpr(
        "id AS node", "id + 1 AS target"
    )
    sums_df = sum_over_descendants(
        chain_df.select("node", lit(1).alias("n")), chain_df, []
    )
    assert collect_sorted_rows(sums_df) == [
        (node, min(node + 1, 2000)) for node in range(2001)
    ]
    assert max(df.count() for df in materialized_dfs) <= 2001


def test_salted_join_handles_hot_null_and_unmatched_keys(spark, skewed):
    lookup_df = create_literal_df(
        spark, [("hot", 1), (None, 2), ("absent", 3)], "team string, code int"
    )
    joined_df = join_salted(
        create_skewed_df(spark, skewed), lookup_df, ["team"], ["id"], "left"
    )
    assert collect_sorted_rows(joined_df, "id", "code") == [
        (row[0], {"hot": 1, None: 2}.get(row[1])) for row in skewed
    ]


def test_connected_components_of_chain_star_cycle_and_isolated_nodes(spark):
    chain = [(n, n + 1) for n in range(299)]
    star = [(300, n) for n in range(300, 400)]
    edges = [*chain, *star, (400, 401), (401, 402), (402, 400)]
    nodes_df = spark.range(405).toDF("node")
    components_df = connected_components(
        nodes_df, create_literal_df(spark, edges, "node long, other long")
    )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(summary_df) == [
        (0, 299, 300),
        (300, 399, 100),
        (400, 402, 3),
        (403, 403, 1),
        (404, 404, 1),
    ]


def generate_point_cloud(shape):
    rng = np.random.default_rng(4)
    cloud = rng.normal(size=(3000, 4))
    return {
        "cloud with outliers": np.vstack([cloud, 1000 * cloud[:5]]),
        "grid full of ties": rng.integers(0, 5, (1200, 4)).astype(float),
        "a third in one place": np.vstack([cloud[:600], np.zeros((300, 4))]),
        "line": np.outer(np.arange(400.0) ** 2, [1, 0, 0, 0]),
        "fewer than asked for": cloud[:4],
        "alone": cloud[:1],
    }[shape]


def compute_brute_force_neighbours(points, k):
    distances = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    indices = np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(points) - 1)]
    return indices, np.take_along_axis(distances, indices, axis=1)


def run_nearest_neighbours(spark, points, **options):
    rows = [(f"{index:05}", point.tolist()) for index, point in enumerate(points)]
    return collect_sorted_rows(
        nearest_neighbours(
            create_literal_df(spark, rows, "id string, point array<double>"),
            5,
            **options,
        )
    )


@pytest.mark.parametrize(
    "shape",
    [
        "cloud with outliers",
        "grid full of ties",
        "a third in one place",
        "line",
        "fewer than asked for",
        "alone",
    ],
)
def test_nearest_neighbours_match_brute_force(spark, shape):
    points = generate_point_cloud(shape)
    indices, distances = compute_brute_force_neighbours(points, 5)
    actual = run_nearest_neighbours(spark, points)
    assert [int(row[2]) for row in actual] == indices.ravel().tolist()
    assert [row[3] for row in actual] == pytest.approx(distances.ravel())


def test_approximate_neighbours_stay_within_approximation_factor(spark):
    points = generate_point_cloud("cloud with outliers")
    kth_distances = compute_brute_force_neighbours(points, 5)[1][:, -1:]
    distances = np.reshape(
        [
            row[3]
            for row in run_nearest_neighbours(spark, points, slack=1.5, cell_points=40)
        ],
        (-1, 5),
    )
    assert (distances <= 1.5 * kth_distances).all()
    assert 0.9 < (distances <= kth_distances).mean() < 1


def test_approximate_neighbours_do_not_depend_on_parallelism(spark, monkeypatch):
    results = []
    for cores in (1, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        results.append(
            run_nearest_neighbours(
                spark, generate_point_cloud("cloud with outliers"), slack=1.5
            )
        )
    assert results[0] == results[1]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr(
        "sha2(string(id), 256) AS key", "id % 2 = 0 AS known"
    )
    blocks_df = build_bloom_filter(keys_df.filter("known"), "key")
    probed_df = probe_bloom_filter(keys_df, "key", blocks_df, "maybe")
    positive_rates = dict(
        collect_sorted_rows(
            probed_df.groupBy("known").agg(avg(col("maybe").cast("int")))
        )
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.005
    assert blocks_df.count() * 64 < 2 * 20_000


@pytest.mark.parametrize("batch_rows", [None, 4, 10**9])
def test_new_keys_are_the_same_with_and_without_prefiltering(spark, batch_rows):
    batch_df = create_literal_df(
        spark, [(-1, 8), (-1, 7), (5, 7), (5, 7)], "id long, day int"
    )
    assert collect_sorted_rows(
        find_new_keys(batch_df, spark.range(1000), "id", "day", batch_rows)
    ) == [(-1, 7)]


def test_correlations_of_an_odd_number_of_columns(spark):
    rows = [(1.0, 2.0, 0.1), (2.0, 4.0, 0.1), (3.0, 6.0, 0.1), (9.0, None, None)]
    result_df = pairwise_correlations(
        create_literal_df(spark, rows, "c double, b double, a double"), ["c", "b", "a"]
    )
    assert collect_sorted_rows(result_df) == [
        ("a", "b", 3, None),
        ("a", "c", 3, None),
        ("b", "c", 3, pytest.approx(1.0)),
    ]


def test_moments_do_not_overflow_on_large_values(spark):
    moments = compute_moments(
        create_literal_df(
            spark, [(1e300, 4.0), (3e300, 2.0), (None, 9.0)], "a double, b double"
        ),
        ["a", "b"],
    )
    np.testing.assert_allclose(
        [moments.mean, moments.deviation], [[2e300, 3], [1e300, 1]]
    )
    np.testing.assert_allclose(moments.correlation, [[1, -1], [-1, 1]])


@pytest.mark.parametrize("constant", [0.1, 99.7])
def test_constant_column_has_zero_variance_across_partitions(spark, constant):
    df = spark.range(88, numPartitions=8).select(
        col("id").cast("double"), lit(constant).alias("flat")
    )
    assert compute_moments(df, ["id", "flat"]).deviation[1] == 0
    assert collect_sorted_rows(pairwise_correlations(df, ["id", "flat"])) == [
        ("flat", "id", 88, None)
    ]
