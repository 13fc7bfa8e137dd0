"""Test the stored dashboard and the yearly extract."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from propmart.plans.dashboard import queries, reports
from propmart.plans.dashboard.sales import RelationalSales
from propmart.plans.star import extract
from propmart.sources.dataset import read_stored_model
from propmart.sources.namespace import IncompleteNamespace
from tests.support import get_final_plan, collect_sorted, write_data_folder


def test_equal_means_tie_despite_floating_point_error(spark, tmp_path):
    prices = {
        "A": ["0.10"] * 3,
        "B": ["0.10"],
        "C": ["0.10", "0.10", "0.11"],
        "D": ["-0.01", "0"],
    }
    data_dir = write_data_folder(
        tmp_path,
        rel_mutation=[
            {
                "id_mutation": f"{code}{n}",
                "id_parcelle": code,
                "valeur_fonciere": Decimal(price),
            }
            for code, department_prices in prices.items()
            for n, price in enumerate(department_prices)
        ],
        rel_parcelle=[{"id_parcelle": code, "code_commune": code} for code in prices],
        rel_commune=[
            {"code_commune": code, "code_departement": code} for code in prices
        ],
    )
    source = RelationalSales(read_stored_model(spark, data_dir))
    ranking = collect_sorted(reports.top_departments_by_value(source, by="mean"))
    assert [row[1] for row in ranking] == ["C", "A", "B", "D"]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_final_plan(queries.monthly_price_trend(spark, small_dir))
    assert "PushedFilters: [IsNotNull(date_mutation)]" in plan
    assert (
        "ReadSchema: struct<date_mutation:date,valeur_fonciere:decimal(15,2)>" in plan
    )


def test_republish_year_overwrites_only_that_partition(spark, namespace, tmp_path):
    def build_model(name, sale_years):
        sales = [
            {
                "id_mutation": sale_id,
                "id_parcelle": "P",
                "date_mutation": year and date(year, 6, 1),
            }
            for sale_id, year in sale_years.items()
        ]
        return read_stored_model(
            spark, write_data_folder(tmp_path / name, rel_mutation=sales)
        )

    def list_2018_files():
        return sorted(Path(namespace.path(extract.EXTRACT_TABLE)).glob("annee=2018/*"))

    extract.publish_all_years(
        build_model("old", dict(a=2018, b=2019, c=2020, d=None)), namespace
    )
    original_files = list_2018_files()
    revised_model = build_model("new", dict(e=2018, f=2019, g=None))
    for year in (2019, 2019, 2020, None):
        extract.republish_year(revised_model, namespace, year)

    extract_df = extract.read_extract(namespace).select("id_mutation", "annee")
    assert collect_sorted(extract_df) == [("a", 2018), ("f", 2019), ("g", None)]
    assert list_2018_files() == original_files


def test_year_filter_is_pushed_down_to_file_scan(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_final_plan(
        extract.get_sales_for_year(read_stored_model(session, small_dir), 2019)
    )
    assert "GreaterThanOrEqual(date_mutation,2019-01-01)" in plan
    assert "LessThanOrEqual(date_mutation,2019-12-31)" in plan


def test_failed_republish_blocks_extract_until_year_is_retried(
    spark, small_dir, namespace
):
    model = read_stored_model(spark, small_dir)
    failing_model = read_stored_model(spark, small_dir)
    extract.publish_all_years(model, namespace)
    error_expr = F.raise_error(F.concat(F.lit("made up at "), "id_mutation")).cast(
        "string"
    )
    failing_model.sales = model.sales.withColumn("nature_mutation", error_expr)
    with pytest.raises(PySparkException, match="made up"):
        extract.republish_year(failing_model, namespace, 2019)
    with pytest.raises(IncompleteNamespace):
        extract.read_extract(namespace)
    with pytest.raises(IncompleteNamespace):
        extract.republish_year(model, namespace, 2018)
    extract.republish_year(model, namespace, 2019)
    assert extract.read_extract(namespace).count() == model.sales.count()
