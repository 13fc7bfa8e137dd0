"""Normalise the flat file into the eleven tables of the relational model.

Most tables follow the same steps. The flat rows are deduplicated to the first row per raw key,
giving the table's *candidates*. These are cleaned, then validated for types, required values,
foreign keys and uniqueness of the cleaned key, in that order. A later row with the same raw key
never fills in or replaces a candidate, even a rejected one.

A key is *lost* if all its candidates are rejected, and the rejection cascades to its child rows.
Parents come from the same rows as their children, so every other key that a child references
exists. Foreign keys are therefore checked against the few lost keys, not the many accepted ones.

Flat rows need only ``row_order`` and the source columns.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import CancelledError, Future
from dataclasses import dataclass, replace
from functools import cache, partial
from threading import Event
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart import schema
from propmart.concurrency import job_pool
from propmart.functions.cleaning import ISO_DATE, FormattedDate
from propmart.operators.cleaning import drop_null_keys
from propmart.operators.constraints import (
    MISSING_VALUE,
    UNKNOWN_PARENT,
    MissingKeys,
    CheckedTable,
    TableSpec,
    check_values,
    settle_key,
)
from propmart.operators.dedup import dedup_keep_first, distinct_rows
from propmart.operators.joins import many_to_many_join
from propmart.operators.keys import add_sequential_ids
from propmart.operators.reshape import unpivot_slots
from propmart.plans.flat import select_raw_columns
from propmart.sources.scratch import stage, stage_split

_FILE_ORDER = ("row_order",)
# All entries in the first lot slot sort before those in the second, and so on.
_SLOT_ORDER = ("slot", "row_order")


@dataclass(frozen=True)
class LoadedTable(CheckedTable):
    """A validated table, with the first candidate for each of its ``lost`` keys.

    ``unsettled`` holds the rows before the key uniqueness check, if the table needs one.
    """

    lost: DataFrame
    unsettled: DataFrame | None = None

    @classmethod
    def of(cls, spec: TableSpec, rows: DataFrame) -> Self:
        """Create a table from validated ``rows`` in which ``leads`` flags one row per key."""
        return cls(spec, rows, rows.filter("leads AND reason IS NOT NULL"))


def departments(flat: DataFrame) -> LoadedTable:
    """Load the distinct department codes. Codes that clean to null are dropped, not rejected."""
    spec = schema.DEPARTMENTS
    codes = drop_null_keys(
        check_values(_select_distinct_labels(flat, spec), spec, {}), spec.key
    )
    return LoadedTable.of(spec, settle_key(codes, spec.key, _FILE_ORDER))


def communes(flat: DataFrame) -> LoadedTable:
    """Load the first row per commune, which must have a department code."""
    # Departments are derived from this same column, so the foreign key check is unnecessary.
    spec = replace(schema.COMMUNES, parents={})
    return _load_first_rows(_select_distinct_labels(flat, spec), spec)


def streets(flat: DataFrame, communes: LoadedTable) -> LoadedTable:
    """Load the first row per street code. Communes that use the same code share that row."""
    spec = schema.STREETS
    return _load_first_rows(_select_distinct_labels(flat, spec), spec, communes)


def parcels(flat: DataFrame, communes: LoadedTable) -> LoadedTable:
    """Load the first row per parcel. The area comes from that row, not a sum over land uses."""
    spec = schema.PARCELS
    return _load_first_rows(
        _select_raw_rows(flat, spec.key, spec.kinds), spec, communes
    )


def land_uses(flat: DataFrame) -> LoadedTable:
    """Load the first row per land-use code."""
    return _load_first_rows(
        _select_distinct_labels(flat, schema.LAND_USES), schema.LAND_USES
    )


def parcel_land_uses(
    flat: DataFrame, parcels: LoadedTable, land_uses: LoadedTable
) -> LoadedTable:
    """Load the first row per parcel and land use, with the area under that use."""
    spec = schema.PARCEL_LAND_USES
    rows = _select_raw_rows(flat, spec.key, [*spec.key, "surface_terrain"])
    rows = rows.withColumnRenamed("surface_terrain", "surface_nature_culture")
    return _load_first_rows(rows, spec, parcels, land_uses)


def property_types(flat: DataFrame) -> LoadedTable:
    """Load the first label per property type."""
    return _load_first_rows(
        _select_distinct_labels(flat, schema.PROPERTY_TYPES), schema.PROPERTY_TYPES
    )


def lots(flat: DataFrame) -> LoadedTable:
    """Unpivot the five lot slots and load the first entry per lot number, across all buildings."""
    rows = select_raw_columns(flat, "numero_volume", *schema.LOT_TYPES)
    entries = unpivot_slots(rows, ["row_order", "numero_volume"], schema.LOT_PATTERNS)
    return _load_first_rows(entries, schema.LOTS, order=_SLOT_ORDER)


def sales(
    flat: DataFrame,
    parcels: LoadedTable,
    streets: LoadedTable,
    date_format: str = ISO_DATE,
) -> LoadedTable:
    """Load the first row per sale, keeping only its first parcel, disposition and price."""
    spec = schema.SALES
    if date_format != ISO_DATE:
        spec = replace(
            spec, kinds=spec.kinds | {"date_mutation": FormattedDate(date_format)}
        )
    return _load_first_rows(
        _select_raw_rows(flat, spec.key, spec.kinds), spec, parcels, streets
    )


def numbered_premises(flat: DataFrame) -> DataFrame:
    """Deduplicate each sale's raw premises and assign ``id_bien`` in order of first appearance.

    Bare land counts as premises with null attributes.
    """
    attribute_cols = [name for name in schema.PROPERTIES.kinds if name != "id_bien"]
    rows = _select_raw_rows(flat, ["id_mutation"], attribute_cols)
    return add_sequential_ids(distinct_rows(rows, "row_order"), _FILE_ORDER, "id_bien")


def properties(
    premises: DataFrame, sales: LoadedTable, property_types: LoadedTable
) -> LoadedTable:
    """Validate the output of ``numbered_premises``. Rejected rows leave gaps in the ids."""
    candidates = premises.selectExpr("*", "id_mutation AS raw_sale", "true AS leads")
    rows = check_values(
        candidates, schema.PROPERTIES, _get_parent_keys(sales, property_types)
    )
    return LoadedTable.of(schema.PROPERTIES, rows)


def sale_lots(flat: DataFrame) -> DataFrame:
    """Return the first lot entry per raw sale id and raw lot number."""
    rows = _select_raw_rows(
        flat, ["id_mutation"], ["id_mutation", *schema.LOT_NUMBER_COLUMNS]
    )
    patterns = {"lot_numero": schema.LOT_PATTERNS["lot_numero"]}
    entries = unpivot_slots(rows, ["id_mutation", "row_order"], patterns)
    return stage(dedup_keep_first(entries, ["id_mutation", "lot_numero"], _SLOT_ORDER))


def property_lots(
    sale_lots: DataFrame, properties: LoadedTable, lots: LoadedTable
) -> LoadedTable:
    """Build the bridge table linking every property of a sale to each of its ``sale_lots``.

    A link's validity follows from that of its property and lot. Lots are therefore validated once
    per sale, and the far more numerous links are never shuffled.
    """
    link_spec = schema.PROPERTY_LOTS
    lot_spec = TableSpec(
        link_spec.name,
        {"lot_numero": link_spec.kinds["lot_numero"]},
        key=("lot_numero",),
        parents={"lot_numero": link_spec.parents["lot_numero"]},
    )
    validated_lots = check_values(sale_lots, lot_spec, _get_parent_keys(lots))
    validated_lots = settle_key(
        validated_lots, ["id_mutation", "lot_numero"], _SLOT_ORDER
    )

    sale_properties = properties.rows.selectExpr(
        "raw_sale AS id_mutation", "id_bien", "reason IS NULL AS owner_accepted"
    )
    links = many_to_many_join(
        sale_properties, validated_lots, ["id_mutation"]
    ).selectExpr(
        "id_bien",
        "lot_numero",
        "leads",
        "struct(id_bien, raw.lot_numero) AS raw",
        f"if(owner_accepted OR reason = '{MISSING_VALUE}', reason, '{UNKNOWN_PARENT}') AS reason",
    )
    return LoadedTable.of(link_spec, links)


@dataclass(frozen=True)
class TableBuilder:
    """A table's build steps: ``build`` takes the result of ``prepare``, then validated ``parents``.

    ``prepare`` preprocesses the flat rows and can run before the parent tables are ready.
    """

    build: Callable[..., LoadedTable]
    parents: tuple[str, ...] = ()
    prepare: Callable[[DataFrame], DataFrame] = lambda flat: flat


# Keyed by table name, in dependency order.
TABLE_BUILDERS = {
    "departement": TableBuilder(departments),
    "commune": TableBuilder(communes),
    "voie": TableBuilder(streets, ("commune",)),
    "parcelle": TableBuilder(parcels, ("commune",)),
    "ref_nature_culture": TableBuilder(land_uses),
    "parcelle_nature_culture": TableBuilder(
        parcel_land_uses, ("parcelle", "ref_nature_culture")
    ),
    "ref_type_local": TableBuilder(property_types),
    "lot": TableBuilder(lots),
    "mutation": TableBuilder(sales, ("parcelle", "voie")),
    "bien": TableBuilder(properties, ("mutation", "ref_type_local"), numbered_premises),
    "lot_bien": TableBuilder(property_lots, ("bien", "lot"), sale_lots),
}


def normalize(
    flat: DataFrame,
    tables: Sequence[str] = tuple(TABLE_BUILDERS),
    date_format: str = ISO_DATE,
) -> Iterator[LoadedTable]:
    """Validate, materialise and yield ``tables``, which must be listed after their parents.

    Tables are built concurrently, each as soon as its parents are complete.
    """
    cancelled = Event()
    sale_builder = replace(
        TABLE_BUILDERS["mutation"], build=partial(sales, date_format=date_format)
    )
    builders = TABLE_BUILDERS | {"mutation": sale_builder}

    def build_table(builder: TableBuilder, parent_futures: list[Future]) -> LoadedTable:
        prepared = builder.prepare(flat)
        parents = [future.result() for future in parent_futures]
        if cancelled.is_set():
            raise CancelledError
        return _materialize_table(builder.build(prepared, *parents))

    with job_pool(flat.sparkSession, len(tables)) as submit:
        jobs: dict[str, Future] = {}
        for name in tables:
            builder = builders[name]
            jobs[name] = submit(
                build_table, builder, [jobs[parent] for parent in builder.parents]
            )
        try:
            yield from (job.result() for job in jobs.values())
        finally:
            cancelled.set()


def validate_table(flat: DataFrame, table_name: str) -> LoadedTable:
    """Validate a single table, evaluating its ancestors only as needed to resolve their keys."""

    @cache
    def build_table(name: str) -> LoadedTable:
        builder = TABLE_BUILDERS[name]
        return builder.build(builder.prepare(flat), *map(build_table, builder.parents))

    return build_table(table_name)


def _select_raw_rows(
    flat: DataFrame, key: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Select raw ``columns`` from rows with a non-empty key. The filter can be pushed down."""
    return select_raw_columns(
        flat.filter(" AND ".join(f"{name} != ''" for name in key)), *columns
    )


def _select_distinct_labels(flat: DataFrame, spec: TableSpec) -> DataFrame:
    """Select a code table's distinct rows, few enough to hash instead of sorting the flat file."""
    return distinct_rows(_select_raw_rows(flat, spec.key, spec.kinds), "row_order")


def _load_first_rows(
    rows: DataFrame,
    spec: TableSpec,
    *parents: LoadedTable,
    order: Sequence[str] = _FILE_ORDER,
) -> LoadedTable:
    candidates = dedup_keep_first(rows, spec.key, order)
    checked = check_values(candidates, spec, _get_parent_keys(*parents))
    # After deduplication, even a hot key has only one row per raw variant.
    return replace(
        LoadedTable.of(spec, settle_key(checked, spec.key, order)), unsettled=checked
    )


def _get_parent_keys(*tables: LoadedTable) -> dict[str, MissingKeys]:
    return {table.spec.name: MissingKeys(table.lost) for table in tables}


def _materialize_table(table: LoadedTable) -> LoadedTable:
    """Materialise ``table`` once as Parquet, storing potentially invalid rows separately.

    Rejects and lost keys can then be read without scanning the accepted rows. With accurate size
    statistics, Spark broadcasts the lost keys if they are few, so foreign key checks on child
    tables need no shuffle.
    """
    spec, key = table.spec, list(table.spec.key)
    if spec.name in schema.CODE_TABLES:
        return LoadedTable.of(spec, stage(table.rows))
    if table.unsettled is None:
        rows = table.rows.withColumn(
            "raw", F.expr("CASE WHEN reason IS NOT NULL THEN raw END")
        )
        flagged, valid = stage_split(rows, "reason IS NOT NULL")
    else:
        # Raw keys are distinct, so only a key that cleaning has changed can collide with another.
        # Only those few rows and the rows they collide with are shuffled a second time.
        key_changed = " OR ".join(f"raw.{column} != {column}" for column in key)
        flagged, valid = stage_split(
            table.unsettled, f"reason IS NOT NULL OR {key_changed}"
        )
        keys_to_recheck = flagged.filter(key_changed).select(*key)
        colliding_rows = valid.join(keys_to_recheck, key, "left_semi")
        flagged = stage(
            settle_key(flagged.unionByName(colliding_rows), key, _FILE_ORDER)
        )
        valid = valid.join(keys_to_recheck, key, "left_anti").withColumn(
            "leads", F.lit(True)
        )
    # A literal null reason lets Spark prune this side of the union when filtering for rejects.
    valid = valid.withColumn("reason", F.expr("string(NULL)"))
    return replace(LoadedTable.of(spec, flagged), rows=flagged.unionByName(valid))
