"""Entity specs: how a delivered record becomes a row of its entity's table.

One generic ingest serves every entity; a spec names the entity, its id field,
the table columns with their conversions, and the column (if any) that takes
the arrival stamp. Adding an entity means adding a spec.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.functions.payload import (
    as_flag,
    as_text,
    as_utc_timestamp,
    as_whole_number,
    field,
    fields_with_number_text,
    scalar_text,
    type_of_schema,
)

TEXT = "text"
TIMESTAMP = "timestamp"
FLAG = "flag"
WHOLE = "whole"

CONVERTERS = {TEXT: as_text, TIMESTAMP: as_utc_timestamp, FLAG: as_flag, WHOLE: as_whole_number}


@dataclass(frozen=True)
class EntitySpec:
    entity: str
    id_field: str
    # (column, kind) in table order, stamp column excluded
    fields: tuple[tuple[str, str], ...]
    # table column that receives the arrival stamp, and its position
    stamp_column: str | None = None
    stamp_position: int = 0

    def table_columns(self) -> list[str]:
        cols = [name for name, _ in self.fields]
        if self.stamp_column:
            cols.insert(self.stamp_position, self.stamp_column)
        return cols

    def converted(self) -> list[tuple[str, Column, Column]]:
        """(column, value, ok) for each table field: the converted-value and
        verdict columns that :func:`with_field_columns` adds."""
        return [(name, F.col(f"_c_{name}"), F.col(f"_k_{name}")) for name, _ in self.fields]

    def table_ok(self) -> Column:
        result = F.col("is_object")
        for _, _, ok in self.converted():
            result = result & ok
        return result

    def rejected_fields(self) -> Column:
        """Names of the fields whose value the table cannot take."""
        return F.array_compact(
            F.array(*[F.when(~ok, F.lit(name)) for name, _, ok in self.converted()])
        )

    def record_id(self) -> Column:
        v, _, t = field_columns(self.id_field)
        return scalar_text(v, t)

    def row(self, stamp: Column) -> list[Column]:
        cols = [value.alias(name) for name, value, _ in self.converted()]
        if self.stamp_column:
            cols.insert(self.stamp_position, stamp.alias(self.stamp_column))
        return cols


EVENTS = EntitySpec(
    "events",
    "eventId",
    (("eventId", TEXT), ("eventTime", TIMESTAMP), ("resourceId", TEXT), ("userId", TEXT),
     ("countryCode", TEXT)),
    stamp_column="eventProcessingTime",
    stamp_position=2,
)
RESOURCES = EntitySpec(
    "resources",
    "resourceId",
    (("resourceId", TEXT), ("resourceName", TEXT), ("categoryId", TEXT), ("providerId", TEXT),
     ("promotion", FLAG)),
    stamp_column="createdAt",
    stamp_position=5,
)
USERS = EntitySpec(
    "users",
    "userId",
    (("userId", TEXT), ("name", TEXT), ("email", TEXT), ("age", WHOLE)),
)
CATEGORIES = EntitySpec(
    "categories",
    "categoryId",
    (("categoryId", TEXT), ("categoryName", TEXT)),
)

SPECS = {spec.entity: spec for spec in (EVENTS, RESOURCES, USERS, CATEGORIES)}


def by_entity(entity: Column, build, default=None) -> Column:
    """CASE over the entity column, building one expression per spec."""
    expr = None
    for name, spec in SPECS.items():
        value = build(spec)
        expr = F.when(entity == name, value) if expr is None else expr.when(entity == name, value)
    return expr.otherwise(default) if default is not None else expr


def field_names() -> list[str]:
    """Every top-level field any spec reads."""
    names = {spec.id_field for spec in SPECS.values()}
    for spec in SPECS.values():
        names.update(name for name, _ in spec.fields)
    return sorted(names)


def field_kinds() -> dict[str, str]:
    """Field name -> conversion; a field shared by entities converts the same way."""
    kinds: dict[str, str] = {}
    for spec in SPECS.values():
        for name, kind in spec.fields:
            if kinds.setdefault(name, kind) != kind:
                raise ValueError(f"field {name} converts differently across entities")
    return kinds


def field_columns(name: str) -> tuple[Column, Column, Column]:
    """(variant value, schema text, JSON type) columns of a field."""
    return F.col(f"_v_{name}"), F.col(f"_s_{name}"), F.col(f"_t_{name}")


def _with_number_text(df: DataFrame) -> DataFrame:
    """Replace numbers in text fields by strings with their JSON text. Only
    payloads that have such a number are parsed a second time."""
    names = [name for name, kind in field_kinds().items() if kind == TEXT]
    is_number = {name: F.coalesce(F.col(f"_t_{name}") == "number", F.lit(False)) for name in names}
    reread = df.withColumn("_texts", F.when(F.greatest(*is_number.values()), fields_with_number_text("payload")))
    return reread.withColumns(
        {f"_v_{n}": F.when(is_number[n], field(F.col("_texts"), n)).otherwise(F.col(f"_v_{n}")) for n in names}
    ).drop("_texts")


def with_field_columns(df: DataFrame) -> DataFrame:
    """Adds, for every field the specs read, its variant value, schema text,
    JSON type, converted value and verdict, each computed once per row from
    the ``fields`` map; the per-entity checks then only combine columns."""
    values = [field(F.col("fields"), n).alias(f"_v_{n}") for n in field_names()]
    with_values = df.select("*", *values)
    schemas = [F.schema_of_variant(F.col(f"_v_{n}")).alias(f"_s_{n}") for n in field_names()]
    with_schemas = with_values.select("*", *schemas)
    types = [
        type_of_schema(F.col(f"_s_{n}"), F.col(f"_v_{n}")).alias(f"_t_{n}") for n in field_names()
    ]
    with_types = _with_number_text(with_schemas.select("*", *types))
    converted = []
    for name, kind in field_kinds().items():
        value, ok = CONVERTERS[kind](*field_columns(name))
        converted += [value.alias(f"_c_{name}"), ok.alias(f"_k_{name}")]
    return with_types.select("*", *converted)



def helper_columns() -> list[str]:
    """The per-field variant, schema and type columns: needed to judge a
    delivery, not afterwards."""
    return [f"_{k}_{n}" for n in field_names() for k in "vst"]
