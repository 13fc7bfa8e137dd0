"""Test the ML models against holdout sales and brute-force reference solutions."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from propmart.plans.market.queries import repeat_sales_index
from propmart.plans.models import forecast, positions, queries, rooms, valuation
from propmart.plans.models.queries import HOLDOUT_START
from propmart.sources.dataset import read_stored_model
from tests.support import (
    assert_same_rows,
    create_df,
    query_records,
    collect_sorted,
    write_data_folder,
)


def get_holdout_sales(sales):
    return [
        sale for sale in sales if (sale["date_mutation"] or date.min) >= HOLDOUT_START
    ]


def test_valuation_beats_median_m2_price_baseline(spark, medium_dir):
    sales = query_records("home_sales", medium_dir)
    median_m2_price = median(
        s["m2_price"] for s in sales if (s["date_mutation"] or date.max) < HOLDOUT_START
    )
    baseline = median(
        abs(math.log(median_m2_price / sale["m2_price"]))
        for sale in get_holdout_sales(sales)
    )
    predictions = collect_sorted(queries.home_valuation(spark, medium_dir))
    error = median(
        abs(math.log(value / float(price))) for _, price, value in predictions
    )
    assert error <= 0.6 * baseline


def test_valuation_covers_all_holdout_sales_without_target_leakage(
    spark, awkward_dir, namespace
):
    predictions = collect_sorted(
        queries.home_valuation(spark, awkward_dir).drop("valeur_fonciere")
    )
    holdout_sales = get_holdout_sales(query_records("home_sales", awkward_dir))
    assert [sale_id for sale_id, _ in predictions] == sorted(
        sale["id_mutation"] for sale in holdout_sales
    )
    assert all(0 < value < math.inf for _, value in predictions)

    model = read_stored_model(spark, awkward_dir)
    masked_price = f"if(date_mutation >= '{HOLDOUT_START}' AND valeur_fonciere > 0, 7, valeur_fonciere)"
    model.sales = model.sales.withColumn("valeur_fonciere", F.expr(masked_price))
    valuation.train_valuation(model, HOLDOUT_START, namespace)
    rescored_df = valuation.predict_home_values(model, HOLDOUT_START, namespace).drop(
        "valeur_fonciere"
    )
    assert_same_rows(collect_sorted(rescored_df), predictions)


@pytest.mark.parametrize("before", [date(1900, 1, 1), date(2017, 1, 20)])
def test_valuation_handles_little_or_no_training_data(
    spark, awkward_dir, namespace, before
):
    model = read_stored_model(spark, awkward_dir)
    valuation.train_valuation(model, before, namespace)
    predictions = valuation.predict_home_values(model, before, namespace).collect()
    assert predictions and all(
        0 < row.predicted_value < math.inf for row in predictions
    )


def market(folder, sales):
    """Write a data folder of synthetic 60 m2 flats from (id, commune, date, price) tuples."""
    communes = {commune for _, commune, _, _ in sales}
    home = {"code_type_local": "2", "surface_reelle_bati": 60}
    columns = ("id_mutation", "id_parcelle", "date_mutation", "valeur_fonciere")
    return write_data_folder(
        folder,
        rel_mutation=[
            dict(zip(columns, (*sale, Decimal(round(price))))) for *sale, price in sales
        ],
        rel_bien=[
            home | {"id_bien": n, "id_mutation": sale[0]}
            for n, sale in enumerate(sales)
        ],
        rel_parcelle=[
            {"id_parcelle": commune, "code_commune": commune} for commune in communes
        ],
        rel_commune=[
            {"code_commune": commune, "code_departement": "01"} for commune in communes
        ],
    )


def test_valuation_stays_accurate_for_commune_far_below_national_prices(
    spark, tmp_path
):
    rng = random.Random(1)
    base_prices = {"town": 300_000, "hamlet": 6_000}
    communes = enumerate(rng.choices(list(base_prices), [9, 1], k=1000))
    sales = [
        (
            f"S{n}",
            commune,
            date(2017 + n % 4, 6, 1),
            base_prices[commune] * rng.lognormvariate(0, 0.05),
        )
        for n, commune in communes
    ]
    predictions = collect_sorted(queries.home_valuation(spark, market(tmp_path, sales)))
    assert all(0.7 < value / float(price) < 1.4 for _, price, value in predictions)


def test_room_imputation_beats_median_baseline(spark, medium_dir):
    homes = queries.impute_rooms(spark, medium_dir).collect()
    median_rooms = median(home.known_rooms for home in homes if home.is_training)
    holdout_homes = [
        home for home in homes if home.known_rooms and not home.is_training
    ]
    error = fmean(
        abs(home.predicted_rooms - home.known_rooms) for home in holdout_homes
    )
    assert error <= 0.5 * fmean(
        abs(median_rooms - home.known_rooms) for home in holdout_homes
    )


@pytest.mark.parametrize("before", [date(1900, 1, 1), HOLDOUT_START])
def test_every_home_gets_at_least_one_room(spark, awkward_dir, before):
    model = read_stored_model(spark, awkward_dir)
    sale_dates = dict(model.sales.select("id_mutation", "date_mutation").collect())
    expected = {}
    for home in model.properties.collect():
        if home.code_type_local in ("1", "2") and (home.surface_reelle_bati or 0) > 0:
            known_rooms = home.nombre_pieces_principales or None
            is_before_cutoff = (sale_dates.get(home.id_mutation) or date.max) < before
            expected[home.id_bien] = (
                known_rooms,
                bool(known_rooms and is_before_cutoff),
            )

    actual = rooms.impute_rooms(model, before).collect()
    assert {
        home.id_bien: (home.known_rooms, home.is_training) for home in actual
    } == expected
    assert all(home.predicted_rooms >= 1 for home in actual)
    assert all(
        home.filled_rooms == (home.known_rooms or home.predicted_rooms)
        for home in actual
    )


def test_segments_are_compact_clusters_ordered_by_price(spark, medium_dir):
    communes = collect_sorted(queries.commune_market_segments(spark, medium_dir))
    profiles = [
        tuple(row.values()) for row in query_records("commune_profiles", medium_dir)
    ]
    assert_same_rows([row[:-1] for row in communes], profiles)

    features = np.array([[*np.log(row[1:4]), row[4]] for row in communes])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[-1] for row in communes])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((features - centroids[segments]) ** 2).sum() <= 0.45 * (features**2).sum()
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])


@pytest.mark.parametrize("stray_year", [None, 2005, 1990, 1])
def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir, stray_year):
    model = read_stored_model(spark, medium_dir)
    if stray_year:
        misdated_df = model.sales.join(model.parcels, "id_parcelle", "left_semi").limit(
            1
        )
        misdated_df = misdated_df.withColumn(
            "date_mutation", F.expr(f"make_date({stray_year}, 6, 1)")
        )
        model.sales = model.sales.unionByName(misdated_df)
    forecasts = forecast.forecast_sales(model, HOLDOUT_START.year).collect()
    error = sum((row.forecast_sales - row.actual_sales) ** 2 for row in forecasts)
    assert error <= 0.8 * sum(
        (row.last_year_sales - row.actual_sales) ** 2 for row in forecasts
    )


@pytest.mark.parametrize("year", [2018, 2020, 2050])
def test_forecast_covers_every_month_without_data_leakage(spark, awkward_dir, year):
    counts = Counter(
        (
            sale["code_departement"],
            sale["date_mutation"].year,
            sale["date_mutation"].month,
        )
        for sale in query_records("placed_sales", awkward_dir)
        if sale["date_mutation"]
    )
    model = read_stored_model(spark, awkward_dir)
    forecasts = collect_sorted(forecast.forecast_sales(model, year))
    assert all(0 <= row[2] < math.inf for row in forecasts)
    assert [(*row[:2], *row[3:]) for row in forecasts] == [
        (
            department,
            month,
            counts[department, year, month],
            counts[department, year - 1, month],
        )
        for department in sorted({key[0] for key in counts if key[1] < year})
        for month in range(1, 13)
    ]
    model.sales = model.sales.where(F.year("date_mutation") < year)
    history_only_forecasts = collect_sorted(forecast.forecast_sales(model, year))
    assert_same_rows(
        [row[:3] for row in history_only_forecasts], [row[:3] for row in forecasts]
    )


@pytest.mark.parametrize("data", ["awkward_dir", "small_dir", "medium_dir"])
def test_repeat_sales_index_matches_least_squares_fit(request, spark, data):
    def to_quarter(day):
        return day.year, (day.month + 2) // 3

    data_dir = request.getfixturevalue(data)
    expected = []
    resales = [
        sale
        for sale in query_records("home_histories", data_dir)
        if sale["previous_id"]
    ]
    for property_type in "12":
        pairs = [
            (
                to_quarter(sale["previous_date"]),
                to_quarter(sale["date_mutation"]),
                ratio,
            )
            for sale in resales
            if sale["code_type_local"] == property_type
            and 0.25 <= (ratio := sale["valeur_fonciere"] / sale["previous_price"]) <= 4
            and to_quarter(sale["previous_date"]) != to_quarter(sale["date_mutation"])
        ]
        connected = {min(pairs)[0]} if pairs else set()
        for _ in range(40):
            connected |= {
                q for pair in pairs if connected & set(pair[:2]) for q in pair[:2]
            }
        quarters, pairs = sorted(connected), [
            pair for pair in pairs if pair[0] in connected
        ]
        if pairs:
            design = np.array(
                [[(q == b) - (q == a) for q in quarters] for a, b, _ in pairs]
            )
            coefs = np.linalg.lstsq(
                design[:, 1:], [math.log(pair[2]) for pair in pairs]
            )[0]
            index = zip(quarters, np.abs(design).sum(axis=0).tolist(), [0, *coefs])
            expected += [
                (property_type, *q, count, 100 * math.exp(coef))
                for q, count, coef in index
            ]
    assert_same_rows(collect_sorted(repeat_sales_index(spark, data_dir)), expected)


def test_injected_non_market_sales_are_classified_by_cause(spark, tmp_path):
    # Synthetic market with two price levels. Each sale is (price factor, home count, cause).
    anomalies = {
        "token": (1 / 300_000, 1, "token_price"),
        "gift": (0, 1, "token_price"),
        "family": (0.3, 1, "family_transfer"),
        "cents": (100, 1, "typing_error"),
        "building": (12, 12, "portfolio_deal"),
    }
    rng = random.Random(4)
    cases = anomalies | {
        f"S{n}": (rng.lognormvariate(0, 0.15), 1, None) for n in range(400)
    }
    base_prices = {"dear": 300_000, "cheap": 60_000}
    sales, homes = [], []
    for sale_id, (factor, count, cause) in cases.items():
        commune = "dear" if cause else rng.choice(list(base_prices))
        price = Decimal(round(base_prices[commune] * factor))
        sales.append(
            {"id_mutation": sale_id, "id_parcelle": commune, "valeur_fonciere": price}
        )
        homes += [
            {"id_mutation": sale_id, "code_type_local": "2", "surface_reelle_bati": 60}
        ] * count
    data_dir = write_data_folder(
        tmp_path,
        rel_mutation=sales,
        rel_bien=[home | {"id_bien": home_id} for home_id, home in enumerate(homes)],
        rel_parcelle=[
            {"id_parcelle": commune, "code_commune": commune} for commune in base_prices
        ],
        rel_commune=[
            {"code_commune": commune, "code_departement": "01"}
            for commune in base_prices
        ],
    )
    causes_df = queries.non_market_sale_scores(spark, data_dir).select(
        "id_mutation", "likely_cause"
    )
    assert dict(causes_df.collect()) == {
        sale_id: cause for sale_id, (*_, cause) in cases.items()
    }


@pytest.mark.parametrize("volume", [300, 30_000])
def test_round_prices_in_high_volume_commune_cause_no_false_positives(
    spark, tmp_path, volume
):
    rng = random.Random(2)
    days = [date(2019, 1, 1) + timedelta(n) for n in range(60)]
    prices = (round(300_000 * rng.lognormvariate(0, 0.15), -4) for _ in range(volume))
    sales = [
        (f"S{n}", "city", rng.choice(days), price) for n, price in enumerate(prices)
    ]
    sales += [(f"alike{n}", "city", days[0], 301_000) for n in range(4)]
    portfolio = [(f"bulk{n}", "city", days[1], 5 * 300_000) for n in range(5)]
    scored_df = queries.non_market_sale_scores(
        spark, market(tmp_path, sales + portfolio)
    )
    flagged_df = scored_df.where("likely_cause IS NOT NULL").select(
        "id_mutation", "likely_cause"
    )
    assert dict(flagged_df.collect()) == {
        sale[0]: "portfolio_deal" for sale in portfolio
    }


def test_non_market_scores_agree_with_manual_reviews(spark, medium_dir):
    reviews_df = spark.read.parquet(f"{medium_dir}/sale_reviews.parquet").where(
        "verdict IS NOT NULL"
    )
    labelled_df = queries.non_market_sale_scores(spark, medium_dir).join(
        reviews_df, "id_mutation"
    )
    confusion = Counter(
        collect_sorted(
            labelled_df.selectExpr("verdict != 'market'", "likely_cause IS NOT NULL")
        )
    )
    assert confusion[True, True] >= 1.5 * max(
        confusion[False, True], confusion[True, False]
    ), confusion


def test_coordinate_imputation_beats_commune_centroid_baseline(spark, medium_dir):
    parcels_df = read_stored_model(spark, medium_dir).parcels.select(
        "id_parcelle", "code_commune"
    )
    imputed_df = queries.locate_parcels(spark, medium_dir).join(
        parcels_df, "id_parcelle"
    )
    located = imputed_df.where("is_located").toPandas()
    located = located.groupby("code_commune").filter(lambda group: len(group) >= 20)
    centroids = located.groupby("code_commune")[["longitude", "latitude"]].transform(
        "mean"
    )

    def compute_median_error(longitude, latitude):
        dx = (longitude - located.longitude) * np.cos(np.radians(located.latitude))
        return np.hypot(dx, latitude - located.latitude).median()

    baseline = compute_median_error(centroids.longitude, centroids.latitude)
    assert (
        compute_median_error(located.estimated_longitude, located.estimated_latitude)
        <= 0.15 * baseline
    )


def test_coordinate_estimate_uses_only_other_parcels_in_same_commune(strained):
    rows = [("A1", "A", 1.0, 1.0), ("A2", "A", 2.0, 2.0), ("B1", "B", 5.0, 5.0)]
    rows += [("B2", "B", 5.0, 95.0), ("C1", "C", None, 3.0)]
    rows += [(f"B3{n}", "B", None, None) for n in range(20)]
    schema = (
        "id_parcelle STRING, code_commune STRING, longitude DOUBLE, latitude DOUBLE"
    )
    actual = collect_sorted(
        positions.impute_parcel_coordinates(create_df(strained, schema, rows))
    )
    assert [row[1:] for row in actual] == [
        (True, 2, 2, 1, 1),
        (True, 1, 1, 2, 2),
        (True, None, None, 5, 5),
        *[(False, 5, 5, 5, 5)] * 21,
        (False, None, None, None, None),
    ]


def test_non_market_scores_are_probabilities_for_every_sale(spark, awkward_dir):
    scores = collect_sorted(queries.non_market_sale_scores(spark, awkward_dir))
    assert len(scores) == read_stored_model(spark, awkward_dir).sales.count()
    for *_, family, token, portfolio, typo, overall, _ in scores:
        assert min(family, token, portfolio, typo) >= 0 and overall <= 1
        assert overall == pytest.approx(family + token + portfolio + typo)


@pytest.mark.parametrize(
    "query",
    [
        queries.home_valuation,
        queries.impute_rooms,
        queries.commune_market_segments,
        queries.forecast_sales_volume,
        queries.non_market_sale_scores,
        queries.locate_parcels,
        repeat_sales_index,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
