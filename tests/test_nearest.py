"""Test the nearest earlier neighbour search against a brute-force pairwise comparison."""

import math
import random

import pytest

from propmart.functions.geo import EARTH_RADIUS_M
from propmart.operators.nearest import Reach, find_nearest_earlier
from tests.support import create_df, collect_sorted, work_done

SCHEMA = "kind INT, id INT, longitude DOUBLE, latitude DOUBLE, day INT, value INT"


def to_unit_vector(longitude, latitude):
    lon = math.radians(longitude)
    lat = math.radians(latitude)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


@pytest.fixture(scope="module")
def points():
    """Generate point clusters 0 to about 1 km wide, including at the antimeridian and the poles."""
    rng = random.Random(2)

    def jitter(longitude, latitude, spread):
        shifted_lon = longitude + rng.uniform(-spread, spread)
        return (shifted_lon + 180) % 360 - 180, latitude + rng.uniform(-spread, spread)

    locations = [
        jitter(2.3, 48.8, spread)
        for spread in (0, 4e-6, 1e-4, 0.008)
        for _ in range(90)
    ]
    locations += [
        jitter(longitude, 0, 0.005) for longitude in (0, 180) for _ in range(50)
    ]
    locations += [
        (rng.uniform(-180, 180), pole * rng.uniform(89.97, 90))
        for pole in (1, -1) * 110
    ]
    return [
        (
            rng.randrange(5) // 4,
            point_id,
            *coords,
            rng.randrange(-30, 30) * 8 // 3,
            -point_id,
        )
        for point_id, coords in enumerate(locations)
    ]


@pytest.fixture(scope="module")
def expected(points):
    rows = []
    for kind, point_id, longitude, latitude, day, _ in points:
        vector = to_unit_vector(longitude, latitude)
        candidates = []
        for other_kind, other_id, *coords, other_day, value in points:
            angle = 2 * math.asin(
                min(math.dist(vector, to_unit_vector(*coords)) / 2, 1)
            )
            distance_m = math.floor(EARTH_RADIUS_M * angle + 0.5)
            if other_kind == kind and 1 <= day - other_day <= 80 and distance_m <= 500:
                candidates.append((distance_m, -other_day, other_id, value))
        for rank, (distance_m, _, other_id, value) in enumerate(
            sorted(candidates)[:3], 1
        ):
            rows.append((point_id, rank, other_id, distance_m, value))
    return rows


@pytest.mark.parametrize("crowd_size", [0, 5, 1000])
def test_iterative_and_direct_search_match_brute_force(
    spark, points, expected, crowd_size
):
    neighbours_df = find_nearest_earlier(
        create_df(spark, SCHEMA, points), ["kind"], Reach(500, 80), 3, crowd_size
    )
    assert collect_sorted(neighbours_df) == expected


def test_tasks_are_balanced_by_candidate_pair_count(small_tasks):
    clustered_points = [(0, n, float(n // 40), 45.0, n % 40, n) for n in range(2000)]
    with work_done(small_tasks) as metrics:
        neighbours_df = find_nearest_earlier(
            create_df(small_tasks, SCHEMA, clustered_points),
            ["kind"],
            Reach(500, 80),
            3,
        )
        rows = collect_sorted(neighbours_df)
    assert metrics["largest_task"] <= len(clustered_points)
    assert rows == [
        (n, k, n - k, 0, n - k) for n in range(2000) for k in (1, 2, 3) if k <= n % 40
    ]
