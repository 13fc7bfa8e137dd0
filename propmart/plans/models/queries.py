"""Run the models on a data directory. Sales from 2020 onward are held out for testing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from propmart.plans.models import (
    forecast,
    non_market,
    positions,
    rooms,
    segments,
    valuation,
)
from propmart.sources.dataset import read_stored_model
from propmart.sources.namespace import Namespace

HOLDOUT_START = date(2020, 1, 1)


def home_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a valuation model, then predict values for the holdout home sales."""
    model = read_stored_model(spark, data_dir)
    store = Namespace.temporary(spark, "valuation")
    valuation.train_valuation(model, HOLDOUT_START, store)
    return valuation.predict_home_values(model, HOLDOUT_START, store)


def impute_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return room counts for houses and flats, imputing missing values."""
    return rooms.impute_rooms(read_stored_model(spark, data_dir), HOLDOUT_START)


def commune_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communes into six segments by price, sales volume, home size and share of flats."""
    return segments.market_segments(read_stored_model(spark, data_dir))


def forecast_sales_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly sales per department for the holdout year, alongside actuals and history."""
    return forecast.forecast_sales(
        read_stored_model(spark, data_dir), HOLDOUT_START.year
    )


def non_market_sale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sale as a possible family transfer, token price, portfolio deal or typing error."""
    return non_market.non_market_scores(read_stored_model(spark, data_dir))


def locate_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcel coordinates, imputing missing or invalid ones from neighbouring parcels."""
    return positions.impute_parcel_coordinates(
        read_stored_model(spark, data_dir).parcels
    )
