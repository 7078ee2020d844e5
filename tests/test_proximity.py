import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadledger.operators import proximity
from roadledger.operators.components import connected_components
from roadledger.operators.proximity import (
    ProximityThreshold,
    cluster_nearby_events,
    find_nearby_pairs,
)
from tests.building import make_df
from tests.comparing import assert_same_rows

EVENT_COLUMNS = {"id": "int", "lat": "float", "lon": "float", "minute": "bigint"}
PROXIMITY_THRESHOLD = ProximityThreshold(metres=100, minutes=10)
DEGREES_PER_METRE = 180 / math.pi / 6_371_000


def find_reference_components(edges):
    neighbours = {}
    for a, b in edges:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    components = set()
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        components.add(frozenset(component))
    return components


def collect_components(labels_df):
    components = {}
    for node, label in labels_df.collect():
        components.setdefault(label, []).append(node)
    assert all(len(set(nodes)) == len(nodes) for nodes in components.values())
    return set(map(frozenset, components.values()))


def find_pairs_brute_force(events, threshold):
    def to_unit_vector(lat, lon):
        lat = math.radians(np.float32(lat))
        lon = math.radians(np.float32(lon))
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    points = [
        (event_id, to_unit_vector(lat, lon), minute)
        for event_id, lat, lon, minute in events
    ]
    all_pairs = (
        (a, b, abs(t - u), 2 * 6_371_000 * math.asin(min(1, math.dist(p, q) / 2)))
        for (a, p, t), (b, q, u) in itertools.combinations(points, 2)
    )
    return [
        pair
        for pair in all_pairs
        if pair[2] <= threshold.minutes and pair[3] <= threshold.metres
    ]


def generate_event_clusters(seed):
    """Generate event clusters in a city, across the date line, around the North Pole and on the equator."""
    rng, coordinates = random.Random(seed), []
    for _ in range(150):
        north, east = (rng.uniform(-350, 350) * DEGREES_PER_METRE for _ in range(2))
        coordinates += [
            (48.85 + north, 2.35 + east),
            (10 + north, (east + 360) % 360 - 180),
            (north, east),
        ]
        coordinates.append((90 - abs(north), rng.uniform(-180, 180)))
    coordinates += coordinates[:20]
    return [
        (event_id, lat, lon, rng.randrange(-30, 30))
        for event_id, (lat, lon) in enumerate(coordinates)
    ]


def test_connected_components_handles_chains_stars_and_self_loops(
    spark, as_on_a_cluster
):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    edges = [*chain, *star, *star, (2000, 2000), (3001, 3000)]
    assert collect_components(
        connected_components(make_df(spark, {"a": "int", "b": "int"}, edges))
    ) == find_reference_components(edges)


@pytest.mark.parametrize(
    "reach", [PROXIMITY_THRESHOLD, ProximityThreshold(metres=30, minutes=0)]
)
def test_nearby_pairs_match_brute_force(spark, reach):
    events = generate_event_clusters(seed=0)
    actual = sorted(
        find_nearby_pairs(make_df(spark, EVENT_COLUMNS, events), "id", reach).collect()
    )
    expected = find_pairs_brute_force(events, reach)
    assert expected and [row[:3] for row in actual] == [pair[:3] for pair in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [pair[3] for pair in expected], abs=1e-6
    )


def test_hot_cells_are_tiled_without_missing_or_duplicate_pairs(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(proximity, "HOT_PAIRING_ROWS", 100)
    events = [(event_id, 45.0, 5.0, event_id // 400) for event_id in range(800)]
    pairs_df = find_nearby_pairs(
        make_df(spark, EVENT_COLUMNS, events), "id", PROXIMITY_THRESHOLD
    )
    assert (
        pairs_df.count()
        == pairs_df.select("id", "other_id").distinct().count()
        == 800 * 799 // 2
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_clusters_match_brute_force(spark, seed):
    events = generate_event_clusters(seed)
    expected = find_reference_components(
        pair[:2] for pair in find_pairs_brute_force(events, PROXIMITY_THRESHOLD)
    )
    assert (
        collect_components(
            cluster_nearby_events(
                make_df(spark, EVENT_COLUMNS, events), "id", PROXIMITY_THRESHOLD
            )
        )
        == expected
    )


@pytest.mark.parametrize(("gap_metres", "n_groups"), [(99, 1), (101, 2)])
def test_dense_events_are_clustered_without_enumerating_pairs(
    spark, gap_metres, n_groups
):
    """Cluster two diagonal lines of 100,000 events each; a pairwise comparison would need 20 billion pairs."""
    position = (F.col("id") % 100_000) / 100_000 * 40
    offset = F.when(F.col("id") < 100_000, 0.0).otherwise(float(gap_metres))
    lat, lon = (
        (position + sign * offset) / math.sqrt(2) * DEGREES_PER_METRE + 0.01
        for sign in (1, -1)
    )
    events_df = spark.range(200_000).select(
        "id", lat.alias("lat"), lon.alias("lon"), (F.col("id") % 5).alias("minute")
    )
    sizes_df = (
        cluster_nearby_events(events_df, "id", PROXIMITY_THRESHOLD)
        .groupBy("group")
        .count()
        .select("count")
    )
    assert_same_rows(sizes_df, [(200_000 // n_groups,)] * n_groups)
