"""End-to-end pipeline: flat file to relational model to star schema to department ranking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propmart.functions.prices import MEAN_VALUE, SALE_COUNT, TOTAL_VALUE
from propmart.operators.joins import balanced_join
from propmart.plans.ingest.load import SourceFormat, import_flat
from propmart.plans.star.build import FACT, LOCATION, Star, build_star
from propmart.sources.namespace import Namespace


def load_and_rank(
    source: DataFrame | str,
    relational: Namespace,
    star: Namespace,
    layout: SourceFormat = SourceFormat(),
) -> DataFrame:
    """Import ``source``, rebuild the star schema and return its ``department_ranking``.

    Each stage reads the previous stage's output and overwrites its own, so the pipeline is safe to
    rerun after a failure.
    """
    import_flat(source, relational, layout=layout)
    return department_ranking(build_star(relational, star))


def department_ranking(star: Star) -> DataFrame:
    """Rank all departments by total price, with their sale, property and fact row counts."""
    sales = (
        star[FACT]
        .groupBy("id_mutation", "valeur_fonciere")
        .agg(
            F.expr("min(id_localisation) AS id_localisation"),
            F.expr("count(DISTINCT id_bien) AS properties"),
            F.expr("count(*) AS fact_rows"),
        )
    )
    locations = star[LOCATION].select("id_localisation", "code_departement")
    departments = (
        balanced_join(sales, locations, ["id_localisation"])
        .groupBy("code_departement")
        .agg(
            F.expr(SALE_COUNT),
            F.expr("sum(properties) AS property_count"),
            F.expr("sum(fact_rows) AS fact_rows"),
            F.expr(TOTAL_VALUE),
            F.expr(MEAN_VALUE),
        )
    )
    rank_window = Window.orderBy(F.desc("total_value"), "code_departement")
    return departments.withColumn("value_rank", F.row_number().over(rank_window))
