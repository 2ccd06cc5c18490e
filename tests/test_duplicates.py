"""Test connected components and proximity clustering against brute-force implementations."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedmill.functions.geo import EARTH_RADIUS_METRES
from feedmill.operators.components import connected_components
from feedmill.operators.proximity import cluster_by_proximity
from feedmill.plans.places.queries import business_ranking, duplicate_place_clusters
from feedmill.plans.places.sql import LATEST_RECORDS
from feedmill.running import pinned
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_rows,
    run_sql,
    write_inputs,
)

DEGREES_PER_METRE = np.degrees(1 / EARTH_RADIUS_METRES)


def find_component_min_ids(nodes, edges) -> dict:
    """Map each node to the smallest node ID in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def cluster_brute_force(points, singleton_ids=()) -> list[tuple]:
    ids, kinds, lat, lng = zip(*points)
    lat = np.radians(lat)[:, None]
    lng = np.radians(lng)[:, None]
    kinds = np.array(kinds)[:, None]
    lng_term = np.cos(lat) * np.cos(lat.T) * np.sin((lng - lng.T) / 2) ** 2
    haversine = np.minimum(np.sin((lat - lat.T) / 2) ** 2 + lng_term, 1)
    adjacency = (2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(haversine)) <= 100) & (
        kinds == kinds.T
    )
    edges = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(np.triu(adjacency)))]
    cluster_by_node = find_component_min_ids([*ids, *singleton_ids], edges)
    sizes = Counter(cluster_by_node.values())
    return [
        (node, cluster, sizes[cluster]) for node, cluster in cluster_by_node.items()
    ]


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(500)] + [(1000, n) for n in range(1000, 1300)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    actual = collect_rows(
        connected_components(make_df(spark, "a int, b int", [*edges, (9999, 9999)]))
    )
    expected = find_component_min_ids(
        {9999, *(node for edge in edges for node in edge)}, edges
    )
    assert len(actual) == len(expected)
    assert len({label for _, label in actual}) == len(set(expected.values()))
    assert find_component_min_ids(expected, actual) == expected


def test_materialize_keeps_size_estimates_bounded_across_iterations(spark, capsys):
    df = spark.range(10)
    for _ in range(5):
        df = pinned(df.join(df.select("id"), "id"))
    df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)\)", capsys.readouterr().out)


def scattered(draw: random.Random) -> list[tuple]:
    """Generate sparse points and pairs near the distance threshold.

    Includes points across the antimeridian and around the North Pole.
    """
    points = []
    for _ in range(250):
        north, east = (draw.uniform(-900, 900) * DEGREES_PER_METRE for _ in range(2))
        points.append((draw.choice("ab"), 45 + north, 7 + east))
        points.append(("date line", north, (east + 360) % 360 - 180))
        points.append(("pole", 90 - abs(north), draw.uniform(-180, 180)))
    for n in range(60):
        lat = draw.uniform(-80, 80)
        lng = draw.uniform(-180, 180)
        distance = 100 + draw.choice([-0.001, 0.001])
        points += [
            (f"pair {n}", lat, lng),
            (f"pair {n}", lat + distance * DEGREES_PER_METRE, lng),
        ]
    return points


def crowded(draw: random.Random) -> list[tuple]:
    """Generate dense groups of points whose bounding boxes are within the distance threshold.

    At most a few pairs of points from different groups are actually within the threshold.
    """
    points = [("heap", 1.0, 1.0)] * 200
    for kind, distance in (("apart", 100.05), ("barely linked", 99.999)):
        for _ in range(400):
            position = draw.uniform(0, 80)
            offset = draw.choice([0, distance])
            north = (position + offset) / 2**0.5
            east = (position - offset) / 2**0.5
            points.append(
                (kind, north * DEGREES_PER_METRE, 30 + east * DEGREES_PER_METRE)
            )
    return points


@pytest.mark.parametrize("layout", [scattered, crowded])
def test_proximity_clusters_match_brute_force(spark, layout):
    points = [(n, *point) for n, point in enumerate(layout(random.Random(2)))]
    points_df = make_df(
        spark, "id int, kind string, latitude double, longitude double", points
    )
    expected = cluster_brute_force(points)
    assert 1 < len({cluster for _, cluster, _ in expected}) < len(points)
    assert_rows_equal(cluster_by_proximity(points_df, 100), expected)


def test_duplicate_place_clusters_match_brute_force(spark, data_dir):
    listings_sql = (
        f"SELECT place_id, title, location.lat, location.lng FROM ({LATEST_RECORDS})"
    )
    points, singleton_ids = [], []
    for place_id, title, lat, lng in run_sql(listings_sql, data_dir).fetchall():
        normalized_title = "".join((title or "").lower().split())
        if (
            normalized_title
            and None not in (lat, lng)
            and abs(lat) <= 90
            and abs(lng) <= 180
        ):
            points.append((place_id, normalized_title, lat, lng))
        else:
            singleton_ids.append(place_id)
    expected = cluster_brute_force(points, singleton_ids)
    assert any(size > 1 for _, _, size in expected)
    assert_rows_equal(duplicate_place_clusters(spark, data_dir), expected)


def test_business_ranking_deduplicates_to_most_reviewed_rated_listing(spark, tmp_path):
    listings = [("a", "Cafe", 5.0, 1), ("b", "CAFE ", 4.0, 90), ("c", "Bar", 4.5, 7)]
    records = [
        dict(zip(["place_id", "title", "total_score", "reviews_count"], listing))
        | {"location": {"lat": 1.0, "lng": 2.0}}
        for listing in [*listings, ("d", None, None, None), ("e", "bar", None, 50)]
    ]
    ranked_df = business_ranking(spark, write_inputs(tmp_path, {"places_raw": records}))
    assert_rows_equal(
        ranked_df.select("place_id", "rating", "listings", "rank_in_type"),
        [("c", 4.5, 2, 1), ("b", 4.0, 2, 2), ("d", None, 1, None)],
    )
