"""Schemas of the lake tables and the entity contracts of the warehouse.

Column names are the business's data contract and are kept as they are
(Spanish entity names, English field names).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Product element of an order, as stored in the lake.
PRODUCT_ELEMENT = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)
PRODUCTS = T.ArrayType(PRODUCT_ELEMENT)

# Lake schemas of the six entity tables, in stored column order.
LAKE_DDL = {
    "usuarios": "email string, tenant_id string, nombre string, created_at string",
    "productos": "product_id string, tenant_id string, description string, name string, price double",
    "peliculas": (
        "movie_id string, tenant_id string, created_at string, descripcion string, "
        "genero string, release_date string, titulo string"
    ),
    "horarios": (
        "schedule_id string, movie_id string, tenant_id string, available_seats bigint, "
        "function_date string"
    ),
    "reservas": (
        "reservation_id string, email string, tenant_id string, function_date string, "
        "movie_title string, schedule_id string, seats bigint"
    ),
    "ordenes": (
        "order_id string, email string, tenant_id string, created_at string, total_price double, "
        "products array<struct<product_id:string,name:string,price:double>>"
    ),
}

TAGGED_ITEMS_DDL = "table_name string, segment int, item string"

ENTITIES = ("usuarios", "productos", "peliculas", "horarios", "reservas", "ordenes")


def lake_schema(entity: str) -> T.StructType:
    return T.StructType.fromDDL(LAKE_DDL[entity])


# Field kinds of an entity contract.
TEXT = "text"
INTEGER = "integer"
NUMBER = "number"
TIME = "time"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    required: bool = True


@dataclass(frozen=True)
class Contract:
    """What a valid row of an entity looks like, and where it is loaded.

    ``fields`` are in load order, which is the column order of the target
    table.  ``children`` names an array column whose elements become rows of
    ``child_table`` as ``(parent key, element child_key)`` pairs.
    """

    entity: str
    table: str
    fields: tuple[Field, ...]
    children: str | None = None
    child_table: str | None = None
    child_key: str | None = None
    parent_key: str | None = None
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def key(self) -> str:
        """The lake table's first column, used to identify rejected rows."""
        return lake_schema(self.entity).fieldNames()[0]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


USUARIOS = Contract(
    "usuarios",
    "Usuarios",
    (Field("email", TEXT), Field("tenant_id", TEXT), Field("nombre", TEXT), Field("created_at", TIME)),
)
PRODUCTOS = Contract(
    "productos",
    "Productos",
    (
        Field("product_id", TEXT),
        Field("tenant_id", TEXT),
        Field("description", TEXT),
        Field("name", TEXT),
        Field("price", NUMBER),
    ),
)
PELICULAS = Contract(
    "peliculas",
    "Peliculas",
    (
        Field("movie_id", TEXT),
        Field("tenant_id", TEXT),
        Field("created_at", TIME, required=False),
        Field("descripcion", TEXT, required=False),
        Field("genero", TEXT),
        Field("release_date", TIME),
        Field("titulo", TEXT),
    ),
)
HORARIOS = Contract(
    "horarios",
    "Horarios",
    (
        Field("schedule_id", TEXT),
        Field("movie_id", TEXT),
        Field("tenant_id", TEXT),
        Field("available_seats", INTEGER),
        Field("function_date", TIME),
    ),
)
RESERVAS = Contract(
    "reservas",
    "Reservas",
    (
        Field("reservation_id", TEXT),
        Field("email", TEXT),
        Field("tenant_id", TEXT),
        Field("function_date", TIME, required=False),
        Field("movie_title", TEXT, required=False),
        Field("schedule_id", TEXT),
        Field("seats", INTEGER),
    ),
)
ORDENES = Contract(
    "ordenes",
    "Ordenes",
    (
        Field("order_id", TEXT),
        Field("email", TEXT),
        Field("tenant_id", TEXT),
        Field("created_at", TIME, required=False),
        Field("total_price", NUMBER),
    ),
    children="products",
    child_table="OrdenesProductos",
    child_key="product_id",
    parent_key="order_id",
)

CONTRACTS = {c.entity: c for c in (USUARIOS, PRODUCTOS, PELICULAS, HORARIOS, RESERVAS, ORDENES)}

# Warehouse tables in load order; the bridge table follows its parent.
TARGET_TABLES = ("Usuarios", "Productos", "Peliculas", "Horarios", "Reservas", "Ordenes", "OrdenesProductos")
