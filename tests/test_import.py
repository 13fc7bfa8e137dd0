"""Test the invariants of the import job on synthetic dirty data."""

import csv
import re

import pytest
from pyspark.sql import functions as F
from propmart.model import Model
from propmart.plans.ingest import queries
from propmart.plans.ingest.load import (
    MALFORMED_RECORDS_TABLE,
    SourceFormat,
    import_flat,
)
from propmart.plans.ingest.recovery import import_until
from propmart.schema import REQUIRED_COLUMNS, SOURCE_COLUMNS, TABLES
from propmart.sources.dataset import read_flat_rows, read_stored_tables
from propmart.sources.namespace import Namespace, rebuild_tables
from tests.support import collect_sorted


def content(namespace):
    model = Model.stored_in(namespace)
    return {name: collect_sorted(model.read(spec)) for name, spec in TABLES.items()}


@pytest.fixture(scope="module")
def flat(spark, awkward_dir):
    return read_flat_rows(spark, awkward_dir)


@pytest.fixture(scope="module")
def undisturbed(spark, flat, tmp_path_factory):
    target = Namespace(spark, str(tmp_path_factory.mktemp("model")))
    import_flat(flat, target)
    return content(target)


def test_primary_key_uniqueness_and_referential_integrity(undisturbed):
    tables = {
        name: [dict(zip(TABLES[name].kinds, row)) for row in rows]
        for name, rows in undisturbed.items()
    }
    for name, spec in TABLES.items():
        keys = [tuple(row[column] for column in spec.key) for row in tables[name]]
        assert keys and len(set(keys)) == len(keys)
        for column, parent in spec.parents.items():
            parent_keys = {row[column] for row in tables[parent]} | {None}
            assert {row[column] for row in tables[name]} <= parent_keys


def test_import_is_unaffected_by_later_duplicates_and_partitioning(
    flat, undisturbed, namespace
):
    duplicates_df = flat.withColumn("row_order", 10**9 - F.col("row_order"))
    import_flat(duplicates_df.union(flat).repartition(7), namespace)
    assert content(namespace) == undisturbed


def test_csv_import_with_many_splits_matches_baseline(
    spark, flat, undisturbed, tmp_path
):
    columns = sorted(SOURCE_COLUMNS)
    with open(tmp_path / "sales.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [columns, *flat.orderBy("row_order").select(columns).collect()]
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    target = Namespace(session, str(tmp_path / "model"))
    report = import_flat(str(tmp_path / "sales.csv"), target)
    assert (report.input_rows, report.input_columns) == (flat.count(), 39)
    assert content(target) == undisturbed


def test_handles_multiline_fields_day_first_dates_and_malformed_record(
    spark, flat, undisturbed, tmp_path
):
    rows = [
        row.asDict()
        for row in flat.orderBy("row_order").select(*SOURCE_COLUMNS).collect()
    ]

    def swap_date_format(match):
        parts = reversed(re.split("[-/]", match[0]))
        return ("/" if "-" in match[0] else "-").join(parts)

    for row in rows:
        row["date_mutation"] = re.sub(
            r"\d+([-/]\d+){2}", swap_date_format, row["date_mutation"] or ""
        )
        row["adresse_nom_voie"] = f"\n{row['adresse_nom_voie'] or ''}\n"
    malformed_row = ["SHIFTED", *["1"] * len(SOURCE_COLUMNS)]
    with open(tmp_path / "sales.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [SOURCE_COLUMNS, malformed_row, *(row.values() for row in rows)]
        )

    target = Namespace(spark, str(tmp_path / "model"))
    source_format = SourceFormat("dd/MM/yyyy", True)
    report = import_flat(str(tmp_path / "sales.csv"), target, layout=source_format)
    assert (report.input_rows, report.malformed_records) == (len(rows) + 1, 1)
    assert collect_sorted(target.read(MALFORMED_RECORDS_TABLE)) == [
        (1, ",".join(malformed_row), "too_wide")
    ]
    assert content(target) == undisturbed


def test_lot_columns_are_optional(flat, undisturbed, namespace):
    import_flat(flat.select("row_order", *REQUIRED_COLUMNS), namespace)
    assert content(namespace) == undisturbed | {"lot": [], "lot_bien": []}


@pytest.mark.parametrize(
    "dropped", ["valeur_fonciere", "lot2_surface_carrez", "numero_volume"]
)
def test_rejects_source_missing_required_column(flat, namespace, dropped):
    with pytest.raises(ValueError, match=dropped):
        import_flat(flat.drop(dropped), namespace)
