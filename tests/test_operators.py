"""Tests comparing generic operators to brute force, with low thresholds to cover all code paths."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import desc

from orderloom.operators.baskets import Baskets
from orderloom.operators.clustering import cluster
from orderloom.operators.combine import create_literal_df
from orderloom.operators.components import connected_components
from orderloom.operators.joins import (
    many_to_many_join,
    lookup_join,
    semi_join,
    prefiltered_semi_join,
    anti_join,
)
from orderloom.operators.nearest import with_nearest_site
from orderloom.operators.quantiles import Quantile, exact_quantiles
from orderloom.operators.ranking import with_row_number, with_running_totals
from orderloom.operators.skew import find_skewed_keys
from tests.compare import (
    assert_rows_equal,
    assert_frames_equal,
    get_physical_plan,
    to_sorted_rows,
)


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_lookup_semi_and_anti_joins_are_null_safe(spark):
    df = create_literal_df(spark, [("a",), ("a",), ("",), (None,)], "id string")
    lookup_df = create_literal_df(spark, [("a", 1), (None, 2)], "id string, value int")
    assert_rows_equal(
        lookup_join(df, lookup_df, "id"), [("a", 1), ("a", 1), ("", None), (None, 2)]
    )
    assert_rows_equal(semi_join(df, lookup_df, "id"), [("a",), ("a",), (None,)])
    assert_rows_equal(anti_join(df, lookup_df, "id"), [("",)])


def test_prefiltered_semi_join_reduces_shuffled_rows(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr("orderloom.operators.joins._BITMAP_WORDS", 64)
    df = spark.range(9_000).selectExpr("string(nullifzero(id div 2)) AS key")
    keys_df = spark.range(0, 9_000, 100).selectExpr("string(nullifzero(id)) AS key")
    result_df = prefiltered_semi_join(df, keys_df, "key")
    assert_frames_equal(result_df, semi_join(df, keys_df, "key"))
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", get_physical_plan(result_df)
    )
    assert 90 < max(map(float, shuffle_row_counts)) < 900


def test_skewed_keys_are_detected_by_sampling(spark, nothing_is_small):
    keys_df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    [(key, count)] = to_sorted_rows(find_skewed_keys(keys_df, "key", 10_000))
    assert (key, count) == (-1, pytest.approx(30_000, rel=0.25))
    assert find_skewed_keys(keys_df, "key", 90_000) is None


@pytest.mark.parametrize("limit", [1, 7, 30, 1_000])
def test_many_to_many_join_matches_left_join(spark, dice, nothing_is_small, limit):
    def make_join_input(keys, value_column):
        rows = [(dice.choice(keys), dice.randrange(3)) for _ in range(90)]
        return create_literal_df(spark, rows, f"key string, {value_column} int")

    left_df = make_join_input(["hot", "hot", None, "", *"abcd"], "x")
    right_df = make_join_input(["hot"] * 8 + [None, *"cdefgh"], "y")
    assert_frames_equal(
        many_to_many_join(left_df, right_df, "key", limit),
        left_df.join(right_df, "key", "left"),
    )


def test_running_totals_accumulate_across_range_partitions(spark, dice, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected = []
    for group, size in {"large": 200, "single": 1, None: 30}.items():
        amounts = [dice.randint(-5, 9) for _ in range(size)]
        for step, total in enumerate(accumulate(amounts)):
            expected.append(
                (group, -step, amounts[step], total, sum(amounts), step + 1)
            )
    dice.shuffle(expected)
    df = create_literal_df(
        spark, [row[:3] for row in expected], "team string, step int, n bigint"
    )
    totals_df = with_running_totals(df, [desc("step")], ["n"], ["team"])
    assert_rows_equal(
        with_row_number(totals_df, "number", [desc("step")], ["team"]), expected
    )


@pytest.mark.parametrize("limit", [1, 20, 1_000])
def test_quantiles_are_exact(spark, dice, nothing_is_small, limit):
    sizes = {"one": 1, "two": 2, "even": 40, "odd": 91, None: 25}
    groups = {
        key: [dice.randint(-9, 9) / 4 for _ in range(size)]
        for key, size in sizes.items()
    }
    values = [(key, value, value**2) for key in groups for value in groups[key]]
    df = create_literal_df(spark, values, "key string, x double, y double")
    quantiles = {
        "middle": Quantile("x", 0.5),
        "top": Quantile("x", 1),
        "high": Quantile("y", 0.9),
    }
    actual = {
        key: stats
        for key, *stats in to_sorted_rows(exact_quantiles(df, "key", quantiles, limit))
    }
    assert actual == {
        key: pytest.approx(
            [len(x), np.median(x), max(x), np.quantile(np.square(x), 0.9)]
        )
        for key, x in groups.items()
    }


def find_connected_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(map(sorted, components))


@pytest.mark.parametrize("last_edges", [0, 30, 1_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, dice, last_edges):
    edges = [(f"chain{n:02d}", f"chain{n + 1:02d}") for n in range(40)]
    edges += [("hub", f"spoke{n}") for n in range(50)] * 2 + [("loop", "loop")]
    edges += [(str(dice.randrange(80)), str(dice.randrange(80))) for _ in range(45)]
    edges_df = create_literal_df(spark, edges, "a string, b string")
    nodes_by_component = defaultdict(list)
    for node, component in to_sorted_rows(connected_components(edges_df, last_edges)):
        nodes_by_component[component].append(node)
    assert sorted(
        map(sorted, nodes_by_component.values())
    ) == find_connected_components(edges)


@pytest.mark.parametrize("small_basket", [1, 20, 256])
def test_repeated_pairs_are_exact_for_baskets_of_any_size(spark, dice, small_basket):
    sizes = [110, 60, 45, 30, 1] + [dice.randint(2, 6) for _ in range(60)]
    basket_items = [sorted(dice.sample(range(300), size)) for size in sizes]
    item_rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    df = create_literal_df(spark, item_rows + item_rows[::3], "basket int, item int")
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(items, 2)
    )
    repeated_pairs = [pair for pair in pair_counts if pair_counts[pair] > 1]

    baskets = Baskets.of(df, "basket", "item", small_basket)
    assert baskets.count == len(sizes)
    assert_rows_equal(
        baskets.repeated_pairs(),
        [(*pair, pair_counts[pair]) for pair in repeated_pairs],
    )
    assert find_connected_components(
        to_sorted_rows(baskets.spanning_pairs())
    ) == find_connected_components(repeated_pairs)


def test_large_basket_avoids_pair_explosion(spark):
    large_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_df = create_literal_df(
        spark, [(1, 5), (1, 6), (1, -1)], "basket bigint, item bigint"
    )
    assert_rows_equal(
        Baskets.of(large_df.union(small_df), "basket", "item").repeated_pairs(),
        [(5, 6, 2)],
    )


def haversine_km(point_a, point_b):
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*point_a, *point_b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term)))
    )


@pytest.mark.parametrize("sites_per_cube", [2, 32])
def test_nearest_site_matches_brute_force_worldwide(spark, dice, sites_per_cube):
    def generate_points(count):
        city_points = [
            (dice.gauss(-23, 0.2), dice.gauss(-46, 0.2)) for _ in range(count)
        ]
        return city_points + [
            (dice.uniform(-90, 90), dice.uniform(-180, 180)) for _ in range(count)
        ]

    positions = [
        *generate_points(80),
        (0.0, 179.9),
        (89.9, 10.0),
        (5.0, 1.0),
        (5.0, -1.0),
    ]
    sites = [
        (f"s{n:03d}", *position) for n, position in enumerate(positions + positions[:9])
    ]
    points = [
        *generate_points(60),
        *positions[:5],
        (0.0, -179.9),
        (90.0, -170.0),
        (5.0, 0.0),
    ]
    result_df = with_nearest_site(
        create_literal_df(spark, points, "lat double, lng double"),
        create_literal_df(spark, sites, "site_id string, lat double, lng double"),
        sites_per_cube,
    )
    expected = {
        p: min((haversine_km(p, coords), site) for site, *coords in sites)
        for p in points
    }
    assert {
        (lat, lng): (km, site) for lat, lng, site, km in to_sorted_rows(result_df)
    } == {
        point: (pytest.approx(km, abs=0, rel=1e-9), site)
        for point, (km, site) in expected.items()
    }


@pytest.mark.parametrize("distinct", [1, 3, 8, 120])
def test_clustering_converges_with_no_empty_clusters(spark, dice, distinct):
    positions = [(dice.gauss(0, 5), dice.gauss(0, 5)) for _ in range(distinct)]
    weighted_points = [
        (*position, dice.choice([1, 2, 500])) for position in positions * 2
    ]
    points_df = create_literal_df(
        spark, weighted_points, "lat double, lng double, weight bigint"
    )
    assignments = np.array(
        to_sorted_rows(cluster(points_df, "weight", k=8, tolerance=0.005))
    )
    coords = assignments[:, :2]
    weights = assignments[:, 2]
    site_ids = assignments[:, 3]
    centroids = assignments[:, 4:]

    assert set(site_ids) == set(range(min(8, distinct)))
    distances = np.linalg.norm(coords[:, None] - centroids[None], axis=2)
    assert distances.diagonal() == pytest.approx(distances.min(axis=1))
    for mask in (site_ids == site_id for site_id in set(site_ids)):
        assert (
            math.dist(np.average(coords[mask], 0, weights[mask]), centroids[mask][0])
            <= 0.005
        )
