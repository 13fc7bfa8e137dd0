"""Sales data sources for the dashboard, backed by the relational model or the star schema."""

from abc import ABC, abstractmethod
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.concurrency import run_concurrently
from propmart.model import Model
from propmart.operators.joins import balanced_join, lookup_left
from propmart.plans.star.build import FACT, LOCATION, PROPERTY, TIME, Star
from propmart.sources.scratch import stage

_PARCEL_COLUMNS = ("longitude", "latitude", "code_commune")
_COMMUNE_COLUMNS = ("nom_commune", "code_departement")
PLACE_COLUMNS = _PARCEL_COLUMNS + _COMMUNE_COLUMNS


class SaleSource(ABC):
    """Interface that exposes one row per sale, regardless of the underlying tables."""

    @property
    @abstractmethod
    def sales(self) -> DataFrame:
        """``id_mutation``, ``date_mutation``, ``nature_mutation`` and ``valeur_fonciere``."""

    @property
    @abstractmethod
    def located_sales(self) -> DataFrame:
        """``sales`` enriched with ``PLACE_COLUMNS``, which are null where unknown."""

    @property
    @abstractmethod
    def properties(self) -> DataFrame:
        """``id_mutation``, ``code_type_local`` and ``surface_reelle_bati`` of every property."""

    @property
    @abstractmethod
    def type_labels(self) -> DataFrame:
        """Lookup table from ``code_type_local`` to ``type_local``."""

    @property
    def placed_sales(self) -> DataFrame:
        """``located_sales`` filtered to rows with a known parcel and commune."""
        return self.located_sales.filter("code_departement IS NOT NULL")


class RelationalSales(SaleSource):
    """Sales read directly from the relational tables; the cheapest option for a single report."""

    def __init__(self, model: Model):
        self._model = model

    @property
    def sales(self) -> DataFrame:
        return self._model.sales

    @cached_property
    def located_sales(self) -> DataFrame:
        joined = lookup_left(
            self.sales, self._model.parcels, ["id_parcelle"], _PARCEL_COLUMNS
        )
        return lookup_left(
            joined, self._model.communes, ["code_commune"], _COMMUNE_COLUMNS
        )

    @property
    def properties(self) -> DataFrame:
        return self._model.properties

    @property
    def type_labels(self) -> DataFrame:
        return self._model.property_types


class StarSales(SaleSource):
    """Sales read from the star schema, aggregated to sale grain once and shared by all reports.

    With ``grain="fact"`` each fact row counts as a sale, as it does for a tool that aggregates the
    fact table directly.
    """

    def __init__(self, star: Star, grain: Literal["sale", "fact"] = "sale"):
        fact = star[FACT]
        if grain == "fact":
            fact = fact.withColumn("id_mutation", F.col("id_fait").cast("string"))

        # All locations of a sale share the same parcel, so any of them works as the join key.
        sales = fact.groupBy(
            "id_mutation", "id_temps", "nature_mutation", "valeur_fonciere"
        ).agg(F.expr("min(id_localisation) AS id_localisation"))
        sales = lookup_left(sales, star[TIME], ["id_temps"], ["date_mutation"])
        sales = lookup_left(sales, star[LOCATION], ["id_localisation"], PLACE_COLUMNS)

        sale_by_property = fact.select("id_bien", "id_mutation").distinct()
        properties = balanced_join(
            star[PROPERTY], sale_by_property, ["id_bien"], "left"
        ).select("id_mutation", "code_type_local", "type_local", "surface_reelle_bati")
        self._tables = run_concurrently(
            fact.sparkSession,
            {"sales": lambda: stage(sales), "properties": lambda: stage(properties)},
        )

    @property
    def sales(self) -> DataFrame:
        return self._tables["sales"]

    @property
    def located_sales(self) -> DataFrame:
        return self._tables["sales"]

    @property
    def properties(self) -> DataFrame:
        return self._tables["properties"]

    @property
    def type_labels(self) -> DataFrame:
        return self.properties.select("code_type_local", "type_local").distinct()
