"""Market statistics queries over the relational tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from propmart.plans.market import maps, prices, resales, trends
from propmart.sources.dataset import read_stored_model


def m2_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of the price per square metre by commune, year and home type."""
    return prices.m2_price_quartiles(read_stored_model(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find home sales whose price per square metre is an outlier in their local market."""
    return prices.price_outliers(read_stored_model(spark, data_dir))


def clipped_mean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per square metre by department and home type, excluding outliers."""
    return prices.clipped_mean_prices(read_stored_model(spark, data_dir))


def value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sales into price percentiles, with the cumulative share of total value for each."""
    return prices.value_concentration(read_stored_model(spark, data_dir))


def land_price_by_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price of bare land by department and main land use."""
    return prices.land_price_by_use(read_stored_model(spark, data_dir))


def price_area_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log price on log built area by department and home type."""
    return prices.price_area_regression(read_stored_model(spark, data_dir))


def rolling_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 12-month sales and mean prices per department, with year-over-year ratios."""
    return trends.rolling_market_trend(read_stored_model(spark, data_dir))


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each resale of a home with its previous sale."""
    return resales.repeat_sale_pairs(read_stored_model(spark, data_dir))


def resale_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of homes still held after each year of ownership."""
    return resales.resale_survival(read_stored_model(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly repeat-sales price index for houses and flats."""
    return resales.repeat_sales_index(read_stored_model(spark, data_dir))


def price_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and prices per grid cell at three zoom levels."""
    return maps.price_map_tiles(read_stored_model(spark, data_dir))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each home sale's five nearest sales of the same type in the preceding year."""
    return maps.comparable_sales(read_stored_model(spark, data_dir))
