"""One query per table operator, each run against the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from propmart.operators import (
    cleaning,
    constraints,
    dates,
    dedup,
    joins,
    keys,
    ordered,
    reshape,
)
from propmart.plans.flat import (
    select_clean_columns,
    select_keyed_rows,
    select_raw_columns,
)
from propmart.schema import (
    LOT_TYPES,
    LOT_PATTERNS,
    LOT_SLOTS,
    PARCELS,
    SALES,
    SOURCE_TYPES,
    STREETS,
    get_source_types,
)
from propmart.sources import csv_files, namespace
from propmart.sources.dataset import (
    read_flat_rows,
    read_stored_model,
    read_stored_tables,
)
from propmart.sources.namespace import Namespace
from propmart.sources.scratch import materialize, create_scratch_folder


def flat_file_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the flat file through CSV, numbering its rows in file order."""
    path = f"{create_scratch_folder(spark, 'export')}/flat"
    csv_files.write_csv(
        read_flat_rows(spark, data_dir).drop("date_publication"), path, "row_order"
    )
    return csv_files.scan_csv(spark, path, multi_line=True).selectExpr(
        "row_order", *SOURCE_TYPES
    )


def copied_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored tables to a new namespace and return the row count of each copy."""
    tables = read_stored_tables(spark, data_dir)
    target = Namespace.temporary(spark, "copy")
    return reshape.row_counts(namespace.rebuild_tables(tables, target))


def sale_insert_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each flat row against the sales constraints, using the stored parent tables."""
    model = read_stored_model(spark, data_dir)
    df = select_raw_columns(read_flat_rows(spark, data_dir), *SALES.kinds)
    parents = {PARCELS.name: model.parcels, STREETS.name: model.streets}
    load_result = constraints.load_with_rejects(df, SALES, parents, ["row_order"])
    return load_result.rows.selectExpr("row_order", *SALES.kinds, "reason")


def sales_with_appended_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append typed prices from the flat rows to a copy of the stored sales, by column name."""
    target = Namespace.temporary(spark, "prices")
    insert_columns = ["valeur_fonciere", "id_mutation"]
    target.write("prices", read_stored_model(spark, data_dir).sales)
    df = select_clean_columns(read_flat_rows(spark, data_dir), *insert_columns)
    namespace.insert_select(df, target, "prices", insert_columns)
    return target.read("prices", SALES.schema)


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat rows with empty strings converted to null."""
    return cleaning.blank_to_null(read_flat_rows(spark, data_dir))


def sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, date and price of each stored sale with English column names."""
    column_mapping = {
        "id_mutation": "sale_id",
        "date_mutation": "sale_date",
        "valeur_fonciere": "price",
    }
    return cleaning.project_rename(
        read_stored_model(spark, data_dir).sales, column_mapping
    )


def rows_with_parcel_and_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat rows that have both a parcel ID and a land use code."""
    key_columns = ["id_parcelle", "code_nature_culture"]
    return cleaning.drop_null_keys(
        select_raw_columns(read_flat_rows(spark, data_dir), *key_columns), key_columns
    )


def cleaned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and truncate the sale ID, street name and department of each flat row."""
    column_types = get_source_types(
        "id_mutation", "adresse_nom_voie", "code_departement"
    )
    df = read_flat_rows(spark, data_dir).select("row_order", *column_types)
    return cleaning.clean_text_columns(
        df, {name: dtype.length for name, dtype in column_types.items()}
    )


def cleaned_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price, land area and coordinates of each flat row as decimals."""
    column_types = get_source_types(
        "valeur_fonciere", "surface_terrain", "longitude", "latitude"
    )
    df = read_flat_rows(spark, data_dir).select("row_order", *column_types)
    return cleaning.clean_decimal_columns(df, column_types)


def cleaned_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the disposition number, built area and room count of each flat row as integers."""
    columns = ["numero_disposition", "surface_reelle_bati", "nombre_pieces_principales"]
    df = read_flat_rows(spark, data_dir).select("row_order", *columns)
    return cleaning.clean_integer_columns(df, columns)


def typed_sale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each flat row's sale columns to their schema types and list the invalid columns."""
    df = read_flat_rows(spark, data_dir).select("row_order", *SALES.kinds)
    return cleaning.coerce_to_schema(df, SALES.kinds, invalid="invalid_columns")


def missing_key_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flat row's sale and parcel IDs, with a reject reason if either is null."""
    required_columns = ["id_mutation", "id_parcelle"]
    df = select_clean_columns(read_flat_rows(spark, data_dir), *required_columns)
    return constraints.enforce_not_null(df, required_columns)


def repeated_commune_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flat row's commune, with a reject reason for duplicates after the first row."""
    df = select_keyed_rows(read_flat_rows(spark, data_dir), ["code_commune"])
    return constraints.enforce_primary_key(df, ["code_commune"], ["row_order"])


def unknown_parcel_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flat row's parcel, with a reject reason if it is not in the stored model."""
    df = select_clean_columns(read_flat_rows(spark, data_dir), "id_parcelle")
    parcels = read_stored_model(spark, data_dir).parcels
    return constraints.enforce_foreign_key(df, parcels, ["id_parcelle"])


def sale_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commune and department of each stored sale with a matching parcel and commune."""
    model = read_stored_model(spark, data_dir)
    parents = [(model.parcels, "id_parcelle"), (model.communes, "code_commune")]
    joined_df = joins.join_hierarchy(model.sales, parents)
    return joined_df.select(
        "id_mutation", "id_parcelle", "code_commune", "code_departement"
    )


def sale_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the stored sales to their street names."""
    model = read_stored_model(spark, data_dir)
    sales = model.sales.select("adresse_code_voie", "id_mutation")
    return joins.lookup_left(
        sales, model.streets, ["adresse_code_voie"], ["adresse_nom_voie"]
    )


def sale_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the stored sales to their properties, keeping one row for a sale with none."""
    model = read_stored_model(spark, data_dir)
    sales = model.sales.select("id_mutation", "valeur_fonciere")
    return joins.left_join_children(sales, model.properties, ["id_mutation"])


def sale_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lots of each stored sale by joining through its properties."""
    model = read_stored_model(spark, data_dir)
    properties = model.properties.select("id_bien", "id_mutation")
    return joins.bridge_pairs(properties, model.property_lots, ["id_bien"])


def property_lot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lots of each stored property."""
    model = read_stored_model(spark, data_dir)
    properties = model.properties.select("id_bien")
    return joins.count_children(properties, model.property_lots, "id_bien", "lot_count")


def department_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw department codes in the flat file."""
    df = select_raw_columns(read_flat_rows(spark, data_dir), "code_departement")
    return dedup.distinct_values(df, "code_departement")


def first_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the flat rows by raw sale ID, keeping the first row's raw date and price."""
    columns = ["id_mutation", "date_mutation", "valeur_fonciere"]
    df = select_raw_columns(read_flat_rows(spark, data_dir), *columns)
    return dedup.dedup_keep_first(df, ["id_mutation"], ["row_order"])


def distinct_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's distinct raw premises, with the position of their first occurrence."""
    columns = [
        "id_mutation",
        "code_type_local",
        "surface_reelle_bati",
        "nombre_pieces_principales",
    ]
    return dedup.distinct_rows(
        select_raw_columns(read_flat_rows(spark, data_dir), *columns), "row_order"
    )


def property_lot_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the first five lot numbers of each stored property into columns."""
    property_lots = read_stored_model(spark, data_dir).property_lots
    ranked_df = dedup.top_per_group(
        property_lots, ["id_bien"], ["lot_numero"], LOT_SLOTS, "rank"
    )
    return reshape.pivot_ranked(
        ranked_df, "id_bien", "rank", {"lot_numero": "lot{}_numero"}
    )


def flat_file_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and source columns in the flat file."""
    return reshape.table_shape(
        read_flat_rows(spark, data_dir).selectExpr(*SOURCE_TYPES)
    )


def ranked_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the lots of each stored property lexicographically by lot number."""
    property_lots = read_stored_model(spark, data_dir).property_lots
    return ordered.rank_in_group(property_lots, ["id_bien"], ["lot_numero"], "lot_rank")


def numbered_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to the flat rows in file order, starting at 1."""
    df = select_raw_columns(read_flat_rows(spark, data_dir), "id_mutation")
    return keys.add_sequential_ids(df, ["row_order"], "line")


def keyed_parcel_land_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an integer surrogate key to the stored parcel land uses."""
    land_uses = read_stored_model(spark, data_dir).parcel_land_uses
    return keys.add_surrogate_keys(
        land_uses, ["id_parcelle", "code_nature_culture"], "id_usage"
    )


def all_sold_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sale-parcel pairs from the stored sales and flat rows, keeping duplicates."""
    return reshape.union_all(_get_sale_parcel_pairs(spark, data_dir))


def distinct_sold_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sale-parcel pairs from the stored sales and flat rows, removing duplicates."""
    return reshape.union_distinct(_get_sale_parcel_pairs(spark, data_dir))


def raw_lot_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each flat row into one row per populated lot slot, with its raw number and area."""
    df = select_raw_columns(read_flat_rows(spark, data_dir), *LOT_TYPES)
    return reshape.unpivot_slots(df, ["row_order"], LOT_PATTERNS)


def sale_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored sale with its yyyyMMdd date key."""
    sales = read_stored_model(spark, data_dir).sales.select(
        "id_mutation", "date_mutation"
    )
    return dates.add_date_key(sales, "date_mutation")


def sale_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored sale with its year, quarter and month."""
    sales = read_stored_model(spark, data_dir).sales.select(
        "id_mutation", "date_mutation"
    )
    return dates.add_date_parts(sales, "date_mutation")


def _get_sale_parcel_pairs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    key_columns = ["id_mutation", "id_parcelle"]
    source_df = select_clean_columns(read_flat_rows(spark, data_dir), *key_columns)
    return [
        read_stored_model(spark, data_dir).sales.select(*key_columns),
        source_df.select(*key_columns),
    ]
