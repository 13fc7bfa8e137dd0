"""Test approximate aggregations against exact results."""

import math
from collections import Counter, defaultdict

import pytest

from propmart.plans.estimates import queries, sketches
from propmart.sources.dataset import read_flat_rows
from tests.awkward import RELEASES
from tests.support import query_records, collect_sorted


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = query_records("clean_rows", data_dir)
    rows_by_area = defaultdict(list, {("national", ""): rows})
    for row in rows:
        if row["code_departement"]:
            rows_by_area["departement", row["code_departement"]].append(row)

    actual = collect_sorted(queries.approx_distinct_kpis(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*area, len(group)) for area, group in rows_by_area.items()
    )
    for level, code, _, *estimates in actual:
        for column, estimate in zip(("id_mutation", "id_parcelle"), estimates):
            exact_count = len(
                {row[column] for row in rows_by_area[level, code]} - {None}
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_incremental_release_sketches_match_full_computation(
    spark, awkward_dir, namespace
):
    flat_df = read_flat_rows(spark, awkward_dir)
    for release in [*RELEASES, RELEASES[0]]:
        sketches.write_release_sketches(
            flat_df.filter(flat_df.date_publication == release), namespace
        )
    expected_df = queries.approx_distinct_kpis(spark, awkward_dir)
    assert collect_sorted(
        sketches.estimate_distinct_counts(namespace)
    ) == collect_sorted(expected_df)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    prices = defaultdict(list)
    for sale in query_records("placed_sales", data_dir):
        if sale["date_mutation"] and sale["valeur_fonciere"] is not None:
            for department in (sale["code_departement"], None):
                for year in (sale["date_mutation"].year, None):
                    prices[department, year].append(float(sale["valeur_fonciere"]))

    actual = collect_sorted(queries.approx_price_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in prices.items()
    }
    for department, year, count, *estimates in actual:
        sorted_prices = sorted(prices[department, year])
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                sorted_prices[min_rank - 1] <= estimate <= sorted_prices[max_rank - 1]
            )


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    rows = query_records("clean_rows", data_dir)
    expected = []
    for column in sketches.KEY_COLUMNS:
        counts = Counter(row[column] for row in rows if row[column] is not None)
        non_null_count = counts.total()
        expected += [
            (column, key, n, non_null_count)
            for key, n in counts.items()
            if 100 * n >= non_null_count
        ]
    assert collect_sorted(queries.approx_heavy_keys(spark, data_dir)) == sorted(
        expected
    )


def test_finds_heavy_hitter_in_mostly_null_column(spark):
    flat_df = spark.range(200_000, numPartitions=6).selectExpr(
        "id AS row_order",
        "current_date() AS date_publication",
        'CASE WHEN id % 2000 = 0 THEN "l\'un" WHEN id % 20 = 0 THEN string(id) END AS lot1_numero',
    )
    result_df = sketches.find_heavy_hitters(flat_df, ["lot1_numero"])
    assert collect_sorted(result_df) == [("lot1_numero", "l'un", 100, 10_000)]
