"""The relational model as a set of DataFrames, independent of the storage backend."""

from collections.abc import Callable
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from propmart import schema
from propmart.operators.constraints import TableSpec
from propmart.sources.namespace import Namespace


def _lazy_table(spec: TableSpec) -> cached_property:
    return cached_property(lambda model: model.read(spec))


class Model:
    """The relational tables, each loaded lazily through ``read`` on first access."""

    departments = _lazy_table(schema.DEPARTMENTS)
    communes = _lazy_table(schema.COMMUNES)
    streets = _lazy_table(schema.STREETS)
    parcels = _lazy_table(schema.PARCELS)
    land_uses = _lazy_table(schema.LAND_USES)
    parcel_land_uses = _lazy_table(schema.PARCEL_LAND_USES)
    property_types = _lazy_table(schema.PROPERTY_TYPES)
    lots = _lazy_table(schema.LOTS)
    sales = _lazy_table(schema.SALES)
    properties = _lazy_table(schema.PROPERTIES)
    property_lots = _lazy_table(schema.PROPERTY_LOTS)

    def __init__(self, read: Callable[[TableSpec], DataFrame]):
        self.read = read

    @classmethod
    def stored_in(cls, namespace: Namespace) -> Self:
        """Open the model that a completed import wrote to ``namespace``."""
        namespace.require_complete()
        return cls(lambda spec: namespace.read(spec.name, spec.schema))
