"""Track changes between releases.

Window partitions in this module hold one row per release, so their size does not depend on the
number of rows in a sale, commune or quarter.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propmart.operators.cleaning import drop_null_keys
from propmart.operators.dates import add_date_parts
from propmart.operators.dedup import dedup_keep_first
from propmart.operators.joins import balanced_join
from propmart.plans.flat import select_rows_by_key, select_first_rows, select_keyed_rows
from propmart.sources.namespace import Namespace
from propmart.sources.scratch import materialize, stage

NAME_HISTORY_TABLE = "commune_name_history"


def sale_revisions(flat: DataFrame) -> DataFrame:
    """Return sale versions whose date, price, nature or parcels differ from the previous one."""
    # Few sales are republished, so filter to those first to reduce the work below.
    republished = stage(
        select_keyed_rows(flat, ["id_mutation"])
        .groupBy("id_mutation")
        .agg(F.expr("min(date_publication) < max(date_publication) AS came_again"))
        .filter("came_again")
    )
    filter_republished = partial(
        balanced_join, right=republished, on=["id_mutation"], how="left_semi"
    )
    tracked_columns = (
        "date_mutation",
        "valeur_fonciere",
        "nature_mutation",
        "id_parcelle",
    )
    rows = materialize(
        select_rows_by_key(flat, ["id_mutation"], filter_republished, *tracked_columns)
    )

    version_key = ["id_mutation", "date_publication"]
    deed_expr = "struct(date_mutation AS date, valeur_fonciere AS value, nature_mutation AS nature)"
    sale_window = Window.partitionBy("id_mutation").orderBy("date_publication")
    version_pairs = (
        rows.groupBy(*version_key)
        .agg(
            F.expr(f"min_by({deed_expr}, row_order) AS deed"),
            F.expr("count(DISTINCT id_parcelle) AS parcels"),
        )
        .withColumn(
            "old",
            F.lag(F.struct("date_publication", "deed", "parcels")).over(sale_window),
        )
        .selectExpr("*", "old.date_publication AS previous_publication")
        .filter("old IS NOT NULL")
    )

    # A parcel counts as retained if it also appears in the sale's previous version.
    parcel_window = Window.partitionBy("id_mutation", "id_parcelle").orderBy(
        "date_publication"
    )
    retained_counts = (
        drop_null_keys(rows, ["id_parcelle"])
        .select(*version_key, "id_parcelle")
        .distinct()
        .withColumn(
            "previous_publication", F.lag("date_publication").over(parcel_window)
        )
        .groupBy(*version_key, "previous_publication")
        .agg(F.expr("count(*) AS kept"))
    )
    return (
        version_pairs.join(
            retained_counts, [*version_key, "previous_publication"], "left"
        )
        .fillna({"kept": 0})
        .filter("deed != old.deed OR parcels > kept OR old.parcels > kept")
        .selectExpr(
            *version_key,
            "previous_publication",
            "old.deed.date AS old_date",
            "deed.date AS new_date",
            "old.deed.value AS old_value",
            "deed.value AS new_value",
            "old.deed.nature AS old_nature",
            "deed.nature AS new_nature",
            "parcels - kept AS parcels_added",
            "old.parcels - kept AS parcels_removed",
        )
    )


def write_commune_name_history(flat: DataFrame, target: Namespace) -> DataFrame:
    """Write and return the SCD Type 2 history of commune names.

    A commune's name in a release is its most frequent name in that release. ``valid_to`` is
    exclusive, and null for the current name.
    """
    version_key = ["code_commune", "date_publication"]
    rows = select_keyed_rows(flat, ["code_commune", "nom_commune"])
    name_counts = rows.groupBy(*version_key, "nom_commune").count()
    top_names = dedup_keep_first(
        name_counts, version_key, [F.desc("count"), "nom_commune"]
    )
    commune_window = Window.partitionBy("code_commune").orderBy("date_publication")
    periods = (
        top_names.withColumn("former_name", F.lag("nom_commune").over(commune_window))
        .filter("former_name IS DISTINCT FROM nom_commune")
        .select(
            "code_commune",
            "nom_commune",
            F.col("date_publication").alias("valid_from"),
            F.lead("date_publication").over(commune_window).alias("valid_to"),
            F.row_number().over(commune_window).alias("version_no"),
        )
    )
    return target.write(NAME_HISTORY_TABLE, periods)


def publication_lag(flat: DataFrame) -> DataFrame:
    """Return new sales, mean publication lag and cumulative share per quarter and release."""
    sales = select_first_rows(
        flat, ["id_mutation"], ["date_publication", "row_order"], "date_mutation"
    )
    release_stats = (
        add_date_parts(drop_null_keys(sales, ["date_mutation"]), "date_mutation")
        .groupBy("annee", "trimestre", "date_publication")
        .agg(
            F.expr("count(*) AS new_sales"),
            F.expr("avg(datediff(date_publication, date_mutation)) AS mean_lag_days"),
        )
    )
    quarter_window = Window.partitionBy("annee", "trimestre")
    cumulative_sales = F.sum("new_sales").over(
        quarter_window.orderBy("date_publication")
    )
    return release_stats.withColumn(
        "known_share", cumulative_sales / F.sum("new_sales").over(quarter_window)
    )
