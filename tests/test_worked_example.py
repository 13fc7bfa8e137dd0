"""Trace nine synthetic flat rows through all sixteen tables and check hand-computed results."""

from decimal import Decimal

import pytest

from propmart.model import Model
from propmart.plans.dashboard.reports import kpi_overview
from propmart.plans.ingest.load import QUARANTINE_TABLE, import_flat
from propmart.sources.dataset import read_flat_rows
from propmart.sources.namespace import Namespace
from tests.support import collect_sorted, write_data_folder

DEED_COLUMNS = (
    "id_mutation date_mutation valeur_fonciere code_departement code_commune id_parcelle "
    "adresse_numero adresse_code_voie adresse_nom_voie"
).split()
PREMISES_COLUMNS = (
    "code_type_local surface_reelle_bati nombre_pieces_principales code_nature_culture "
    "surface_terrain lot1_numero lot1_surface_carrez lot2_numero lot2_surface_carrez"
).split()
ROWS = [
    ("M1|2024-01-15|200 000,50|01|01001|P1|1|0010|RUE A", "2|50|2|||2|48,5|10|9"),
    ("M1|2024-01-15|200 000,50|01|01001|P1|1|0010|RUE A", "3||0"),
    ("M2|2024-04-02|300000|2A|2A004|P2|5|0010|RUE B", "1|90.9|4|S|400"),
    ("M2|2024-04-02|300000|2A|2A004|P2|5|0010|RUE B", "1|90.9|4|J|600"),
    ("M2|2024-04-02|300000|2A|2A004|P3", "|||S|50"),
    ("M3||-|01|01001|P1|3|0010|RUE A", "2|30|1,5|||10|29"),
    ("M4|2024-02-30|90000|01|01001|P4", "2|20|1|||7"),
    ("M5|2024-04-02|100000| 01|01002|P5", "|||S|70"),
    ("M6|2024-05-01|50000||99001|P6", "1|60|3|S|10"),
]


@pytest.fixture(scope="module")
def relational(spark, tmp_path_factory):
    return Namespace(spark, str(tmp_path_factory.mktemp("relational")))


@pytest.fixture(scope="module")
def report(spark, relational, tmp_path_factory):
    rows = [
        {"row_order": row_order}
        | dict(zip(DEED_COLUMNS, deed.split("|")))
        | dict(zip(PREMISES_COLUMNS, premises.split("|")))
        for row_order, (deed, premises) in enumerate(ROWS, start=1)
    ]
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("data"), mutation_rows=reversed(rows)
    )
    return import_flat(read_flat_rows(spark, data_dir), relational)


@pytest.fixture(scope="module")
def model(report, relational):
    return Model.stored_in(relational)


def test_report_counts_inserted_and_skipped_rows(report):
    assert (report.input_rows, report.input_columns) == (9, 39)
    assert {
        name: (inserted, skipped) for name, inserted, skipped in report.tables.collect()
    } == {
        "departement": (2, 1),
        "commune": (3, 1),
        "voie": (1, 0),
        "parcelle": (5, 1),
        "ref_nature_culture": (2, 0),
        "parcelle_nature_culture": (4, 1),
        "ref_type_local": (3, 0),
        "lot": (3, 0),
        "mutation": (4, 2),
        "bien": (6, 2),
        "lot_bien": (5, 1),
    }


def test_rejections_cascade_from_parents_to_children(report, relational):
    assert collect_sorted(relational.read(QUARANTINE_TABLE).drop("raw_values")) == [
        ("bien", "6", "", "unknown_parent"),
        ("bien", "8", "", "unknown_parent"),
        ("commune", "99001", "", "missing_value"),
        ("departement", " 01", "", "duplicate_key"),
        ("lot_bien", "6", "7", "unknown_parent"),
        ("mutation", "M4", "", "invalid_value"),
        ("mutation", "M6", "", "unknown_parent"),
        ("parcelle", "P6", "", "unknown_parent"),
        ("parcelle_nature_culture", "P6", "S", "unknown_parent"),
    ]


def test_quarantine_preserves_raw_values(report, relational):
    assert (
        "2024-02-30"
        in relational.read(QUARANTINE_TABLE).filter("raw_key = 'M4'").first().raw_values
    )


def test_deduplication_keeps_first_row_per_key(model):
    assert collect_sorted(model.streets) == [("0010", "RUE A", "01001")]
    assert model.parcels.filter("id_parcelle = 'P2'").first().surface_terrain == 400
    assert model.sales.filter("id_mutation = 'M2'").first().id_parcelle == "P2"


def test_lot_deduplication_orders_by_slot_before_row_order(model):
    areas = dict(model.lots.select("lot_numero", "surface_carrez").collect())
    assert areas == {"2": Decimal("48.5"), "7": None, "10": 29}


def test_rejected_properties_leave_gaps_in_surrogate_keys(model):
    assert collect_sorted(model.properties) == [
        (1, "2", 50, 2, "M1"),
        (2, "3", None, 0, "M1"),
        (3, "1", 90, 4, "M2"),
        (4, None, None, None, "M2"),
        (5, "2", 30, None, "M3"),
        (7, None, None, None, "M5"),
    ]


def test_each_lot_is_linked_to_all_properties_in_same_sale(model):
    assert collect_sorted(model.property_lots) == [
        (1, "10"),
        (1, "2"),
        (2, "10"),
        (2, "2"),
        (5, "10"),
    ]
