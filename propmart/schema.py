"""Schemas for the flat source file and the eleven tables it is normalised into.

Column and table names are those of the French land register: a *mutation* is a sale, a *bien* a
property, a *parcelle* a parcel, a *voie* a street, a *nature de culture* a land use, a *type de
local* a type of premises, and the *valeur foncière* is the price.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    VarcharType,
)

from propmart.operators.constraints import TableSpec, storage_schema

AMOUNT_TYPE = DecimalType(15, 2)
COORDINATE_TYPE = DecimalType(15, 10)

LOT_SLOTS = 5
LOT_PATTERNS = {"lot_numero": "lot{}_numero", "surface_carrez": "lot{}_surface_carrez"}
LOT_NUMBER_COLUMNS = tuple(f"lot{slot}_numero" for slot in range(1, LOT_SLOTS + 1))
LOT_AREA_COLUMNS = tuple(
    f"lot{slot}_surface_carrez" for slot in range(1, LOT_SLOTS + 1)
)
LOT_TYPES: dict[str, DataType] = {
    name: dtype
    for number_col, area_col in zip(LOT_NUMBER_COLUMNS, LOT_AREA_COLUMNS)
    for name, dtype in ((number_col, VarcharType(20)), (area_col, AMOUNT_TYPE))
}

# Source columns in their usual file order, mapped to their target data types.
SOURCE_TYPES: dict[str, DataType] = {
    "id_mutation": VarcharType(50),
    "date_mutation": DateType(),
    "numero_disposition": IntegerType(),
    "nature_mutation": VarcharType(100),
    "valeur_fonciere": AMOUNT_TYPE,
    "adresse_numero": VarcharType(10),
    "adresse_suffixe": VarcharType(10),
    "adresse_nom_voie": VarcharType(150),
    "adresse_code_voie": VarcharType(10),
    "code_postal": VarcharType(10),
    "code_commune": VarcharType(10),
    "nom_commune": VarcharType(100),
    "code_departement": VarcharType(3),
    "ancien_code_commune": VarcharType(10),
    "ancien_nom_commune": VarcharType(100),
    "id_parcelle": VarcharType(50),
    "ancien_id_parcelle": VarcharType(50),
    "numero_volume": IntegerType(),
    **LOT_TYPES,
    "code_type_local": VarcharType(5),
    "type_local": VarcharType(100),
    "surface_reelle_bati": IntegerType(),
    "nombre_pieces_principales": IntegerType(),
    "code_nature_culture": VarcharType(10),
    "nature_culture": VarcharType(100),
    "code_nature_culture_speciale": VarcharType(10),
    "nature_culture_speciale": VarcharType(100),
    "surface_terrain": AMOUNT_TYPE,
    "longitude": COORDINATE_TYPE,
    "latitude": COORDINATE_TYPE,
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)

# Lot slots are optional, but each lot number column in a file requires the columns mapped to it.
LOT_DEPENDENT_COLUMNS = {
    number_col: (area_col, "numero_volume")
    for number_col, area_col in zip(LOT_NUMBER_COLUMNS, LOT_AREA_COLUMNS)
}
REQUIRED_COLUMNS = tuple(
    name for name in SOURCE_COLUMNS if name not in LOT_TYPES and name != "numero_volume"
)

# A flat row holds its position in the file, its release date and the source columns.
METADATA_TYPES: dict[str, DataType] = {
    "row_order": LongType(),
    "date_publication": DateType(),
}
FLAT_SCHEMA = storage_schema(
    METADATA_TYPES | dict.fromkeys(SOURCE_COLUMNS, StringType())
)


def get_source_types(*columns: str) -> dict[str, DataType]:
    """Return the data types of the given source columns, preserving argument order."""
    return {name: SOURCE_TYPES[name] for name in columns}


DEPARTMENTS = TableSpec(
    "departement",
    get_source_types("code_departement"),
    key=("code_departement",),
)
COMMUNES = TableSpec(
    "commune",
    get_source_types(
        "code_commune",
        "nom_commune",
        "code_postal",
        "ancien_code_commune",
        "ancien_nom_commune",
        "code_departement",
    ),
    key=("code_commune",),
    required=("code_departement",),
    parents={"code_departement": DEPARTMENTS.name},
)
STREETS = TableSpec(
    "voie",
    get_source_types("adresse_code_voie", "adresse_nom_voie", "code_commune"),
    key=("adresse_code_voie",),
    required=("code_commune",),
    parents={"code_commune": COMMUNES.name},
)
PARCELS = TableSpec(
    "parcelle",
    get_source_types(
        "id_parcelle",
        "ancien_id_parcelle",
        "surface_terrain",
        "longitude",
        "latitude",
        "code_commune",
    ),
    key=("id_parcelle",),
    required=("code_commune",),
    parents={"code_commune": COMMUNES.name},
)
LAND_USES = TableSpec(
    "ref_nature_culture",
    get_source_types(
        "code_nature_culture",
        "nature_culture",
        "code_nature_culture_speciale",
        "nature_culture_speciale",
    ),
    key=("code_nature_culture",),
)
PARCEL_LAND_USES = TableSpec(
    "parcelle_nature_culture",
    get_source_types("id_parcelle", "code_nature_culture")
    | {"surface_nature_culture": AMOUNT_TYPE},
    key=("id_parcelle", "code_nature_culture"),
    parents={"id_parcelle": PARCELS.name, "code_nature_culture": LAND_USES.name},
)
PROPERTY_TYPES = TableSpec(
    "ref_type_local",
    get_source_types("code_type_local", "type_local"),
    key=("code_type_local",),
)
LOTS = TableSpec(
    "lot",
    {
        "lot_numero": VarcharType(20),
        "numero_volume": IntegerType(),
        "surface_carrez": AMOUNT_TYPE,
    },
    key=("lot_numero",),
)
SALES = TableSpec(
    "mutation",
    get_source_types(
        "id_mutation",
        "date_mutation",
        "numero_disposition",
        "nature_mutation",
        "valeur_fonciere",
        "id_parcelle",
        "adresse_numero",
        "adresse_suffixe",
        "adresse_code_voie",
    ),
    key=("id_mutation",),
    required=("id_parcelle",),
    parents={"id_parcelle": PARCELS.name, "adresse_code_voie": STREETS.name},
)
PROPERTIES = TableSpec(
    "bien",
    {"id_bien": LongType()}
    | get_source_types(
        "code_type_local",
        "surface_reelle_bati",
        "nombre_pieces_principales",
        "id_mutation",
    ),
    key=("id_bien",),
    required=("id_mutation",),
    parents={"id_mutation": SALES.name, "code_type_local": PROPERTY_TYPES.name},
)
PROPERTY_LOTS = TableSpec(
    "lot_bien",
    {"id_bien": LongType(), "lot_numero": VarcharType(20)},
    key=("id_bien", "lot_numero"),
    parents={"id_bien": PROPERTIES.name, "lot_numero": LOTS.name},
)

# Lookup tables, which normally stay small because they hold codes rather than sales or parcels.
CODE_TABLES = {
    spec.name
    for spec in (DEPARTMENTS, COMMUNES, STREETS, LAND_USES, PROPERTY_TYPES, LOTS)
}

# Table specs by name, in dependency order (parent tables first).
TABLES = {
    spec.name: spec
    for spec in (
        DEPARTMENTS,
        COMMUNES,
        STREETS,
        PARCELS,
        LAND_USES,
        PARCEL_LAND_USES,
        PROPERTY_TYPES,
        LOTS,
        SALES,
        PROPERTIES,
        PROPERTY_LOTS,
    )
}
