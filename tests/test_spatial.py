"""Check neighbours, events and components against brute force on dense and edge-case data."""

import math
from itertools import combinations
from random import Random

import pytest

from airledger.analytics.events import group_into_events
from airledger.operators import proximity
from airledger.operators.graph import connected_components
from airledger.operators.neighbours import find_nearest_neighbours
from airledger.schemas import LOCATION
from airledger.session import scratch
from tests.builders import timestamp_at, make_df, location
from tests.compare import assert_same_rows, values

KM_PER_DEGREE = 6371 * math.pi / 180
HOURLY_SCHEMA = {
    "location_id": "string",
    "hour_start": "timestamp",
    "avg_aqi": "double",
}


def haversine(point_a, point_b):
    lat_term, lng_term = (
        math.sin(math.radians(b - a) / 2) ** 2 for a, b in zip(point_a, point_b)
    )
    cos_product = math.cos(math.radians(point_a[0])) * math.cos(
        math.radians(point_b[0])
    )
    return 2 * 6371 * math.asin(math.sqrt(min(1, lat_term + cos_product * lng_term)))


def generate_sites(rng):
    """Generate clusters of varying density, plus duplicate, polar and antimeridian coordinates."""

    def make_cluster(latitude, longitude, degrees, size):
        longitudes = (longitude + rng.gauss(0, degrees) for _ in range(size))
        return [
            (latitude - rng.random() * degrees, (lng + 180) % 360 - 180)
            for lng in longitudes
        ]

    points = (
        make_cluster(42, 21, 1e-7, 40)
        + make_cluster(42, 21, 1e-3, 80)
        + make_cluster(42, 21, 0.1, 80)
    )
    points += (
        make_cluster(-10, 180, 0.03, 30)
        + [(42.01, 21.01)] * 12
        + [(0.0, 0.0), (-0.0, -0.0)]
    )
    points += [(90 - rng.random() / 20, rng.uniform(-180, 180)) for _ in range(20)] + [
        (-60, 5)
    ]
    rng.shuffle(points)
    return {f"s{i}": point for i, point in enumerate(points)}


def make_stations_df(spark, sites):
    rows = (
        location(name, latitude=lat, longitude=lng)
        for name, (lat, lng) in sites.items()
    )
    return make_df(spark, LOCATION, rows)


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node |= dict.fromkeys(
                component_by_node[dst], component_by_node[src]
            )
    return component_by_node


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(("radius_km", "count"), [(10, 3), (0.5, 1), (25000, 6)])
def test_nearest_neighbours_match_brute_force(spark, radius_km, count):
    sites = generate_sites(Random(1))
    expected = []
    for name, point in sites.items():
        neighbours = sorted(
            (haversine(point, sites[other]), other) for other in sites if other != name
        )
        expected += [
            {
                "location_id": name,
                "row_no": rank,
                "neighbour_id": other,
                "distance_km": distance,
            }
            for rank, (distance, other) in enumerate(neighbours[:count], 1)
            if distance <= radius_km
        ]
    invalid_sites = {
        "n": (90.001, 0),
        "e": (-10, 181),
        "nan": (math.nan, 21),
        "none": (42, None),
    }
    actual_df = find_nearest_neighbours(
        make_stations_df(spark, sites | invalid_sites), radius_km, count
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("points_compared", [32, 2])
def test_events_match_brute_force(spark, monkeypatch, points_compared):
    monkeypatch.setattr(proximity, "POINTS_COMPARED", points_compared)
    rng = Random(2)
    sites = generate_sites(rng)
    cells = [
        (hour, name) for hour in (0, 1, 2, 5) for name in sites if rng.random() < 0.6
    ]
    cells += [(0, "unregistered"), (1, "unregistered"), (1, "also unregistered")]

    def are_adjacent(left, right):
        if left[0] != right[0]:
            return left[1] == right[1] and abs(left[0] - right[0]) == 1
        return {left[1], right[1]} <= sites.keys() and haversine(
            sites[left[1]], sites[right[1]]
        ) <= 2

    events = find_connected_components(
        cells, (pair for pair in combinations(cells, 2) if are_adjacent(*pair))
    )
    expected = [
        {
            "location_id": name,
            "hour_start": timestamp_at(3600 * hour),
            "event_start": timestamp_at(3600 * min(event)[0]),
            "event_location_id": min(event)[1],
            "event_cells": len(event),
            "event_stations": len({station for _, station in event}),
        }
        for (hour, name), event in events.items()
    ]
    hourly = [row | {"avg_aqi": 101} for row in expected]
    below_threshold = {"hour_start": timestamp_at(3600 * 3), "avg_aqi": 100.9}
    hourly += [{"location_id": name} | below_threshold for name in sites]
    actual_df = group_into_events(
        make_df(spark, HOURLY_SCHEMA, hourly), make_stations_df(spark, sites), 2
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(("gap_km", "sizes"), [(1.9999, {600}), (2.0001, {300})])
@pytest.mark.parametrize("most_halvings", [40, 0])
def test_clusters_merge_into_one_event_only_if_closest_stations_are_within_radius(
    spark, monkeypatch, most_halvings, gap_km, sizes
):
    monkeypatch.setattr(proximity, "_MOST_HALVINGS", most_halvings)
    south = {f"south{i}": (-i * 1e-5, 9.0) for i in range(300)}
    north = {f"north{i}": (gap_km / KM_PER_DEGREE + i * 1e-5, 9.0) for i in range(300)}
    hourly = [
        {"location_id": name, "hour_start": timestamp_at(0), "avg_aqi": 150}
        for name in south | north
    ]
    events_df = group_into_events(
        make_df(spark, HOURLY_SCHEMA, hourly), make_stations_df(spark, south | north), 2
    )
    assert set(values(events_df, "event_cells")) == sizes


def test_connected_components_of_long_chain_star_and_random_graph(spark):
    rng = Random(4)
    edges = [(i, i + 1) for i in range(1000)] + [(2000, 2001 + i) for i in range(300)]
    edges += [rng.sample(range(3000, 3400), 2) for _ in range(220)]
    edges_df = make_df(
        spark,
        {"one": "int", "other": "int"},
        ({"one": a, "other": b} for a, b in edges),
    )
    with scratch(spark) as store:
        labels = dict(
            values(connected_components(edges_df, store), "node", "component")
        )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert labels.keys() == expected.keys()
    for node, component in expected.items():
        assert labels[node] in component
        assert labels[node] == labels[min(component)]
