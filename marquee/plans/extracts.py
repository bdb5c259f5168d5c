"""Extracts: projections of the lake tables into the column order loads expect.

An extract keeps every row and every value as stored (no filter, no
trimming, times stay text); only the order's nested products are
serialised to JSON text.  ``as_text`` turns an extract into the all-text
form in which stored results travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.nested import parse_json_objects, to_json_text
from marquee.operators.split import split_children
from marquee.schemas import PRODUCT_ELEMENT
from marquee.sources.tables import read_table

# Column order of each entity's extract.
EXTRACT_COLUMNS = {
    "ordenes": ("order_id", "tenant_id", "email", "total_price", "created_at", "products"),
    "horarios": ("schedule_id", "movie_id", "tenant_id", "function_date", "available_seats"),
    "peliculas": ("movie_id", "titulo", "tenant_id", "genero", "release_date", "created_at", "descripcion"),
    "productos": ("product_id", "name", "description", "price", "tenant_id"),
    "reservas": ("reservation_id", "tenant_id", "email", "function_date", "movie_title", "schedule_id", "seats"),
    "usuarios": ("email", "tenant_id", "nombre", "created_at"),
}

# Extract name of each entity.
EXTRACT_NAMES = {
    "usuarios": "extract_users",
    "productos": "extract_products",
    "peliculas": "extract_movies",
    "horarios": "extract_showings",
    "reservas": "extract_reservations",
    "ordenes": "extract_orders",
}


def extract(df: DataFrame, entity: str) -> DataFrame:
    """The entity's extract: its columns in extract order, nested ones as JSON text."""
    cols = []
    for name in EXTRACT_COLUMNS[entity]:
        if isinstance(df.schema[name].dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(to_json_text(name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text, as a stored result carries it."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def nested_to_json(orders: DataFrame) -> DataFrame:
    """Each order's id with its products array as JSON text."""
    return orders.select("order_id", to_json_text("products").alias("products"))


def parse_json_column(text_orders: DataFrame) -> DataFrame:
    """Each order's id with its products JSON text parsed back into an array."""
    return text_orders.select("order_id", parse_json_objects("products", PRODUCT_ELEMENT).alias("products"))


# Jobs over a folder of lake tables.


def _extract_job(entity: str):
    def job(spark, folder: str) -> DataFrame:
        return extract(read_table(spark, folder, entity), entity)

    job.__name__ = f"run_{EXTRACT_NAMES[entity]}"
    job.__doc__ = f"The {entity} extract over the lake table."
    return job


run_extract_users = _extract_job("usuarios")
run_extract_products = _extract_job("productos")
run_extract_movies = _extract_job("peliculas")
run_extract_showings = _extract_job("horarios")
run_extract_reservations = _extract_job("reservas")
run_extract_orders = _extract_job("ordenes")


def run_nested_to_json(spark, folder: str) -> DataFrame:
    return nested_to_json(read_table(spark, folder, "ordenes"))


def run_parse_json_column(spark, folder: str) -> DataFrame:
    """Parses the products text of the all-text order extract."""
    text_orders = as_text(extract(read_table(spark, folder, "ordenes"), "ordenes"))
    return parse_json_column(text_orders)


def run_split_parent_child(spark, folder: str) -> DataFrame:
    return split_children(read_table(spark, folder, "ordenes"), "order_id", "products")


EXTRACT_USERS_SQL = "SELECT email, tenant_id, nombre, created_at FROM usuarios"
EXTRACT_PRODUCTS_SQL = "SELECT product_id, name, description, price, tenant_id FROM productos"
EXTRACT_MOVIES_SQL = (
    "SELECT movie_id, titulo, tenant_id, genero, release_date, created_at, descripcion FROM peliculas"
)
EXTRACT_SHOWINGS_SQL = "SELECT schedule_id, movie_id, tenant_id, function_date, available_seats FROM horarios"
EXTRACT_RESERVATIONS_SQL = (
    "SELECT reservation_id, tenant_id, email, function_date, movie_title, schedule_id, seats FROM reservas"
)
SPLIT_PARENT_CHILD_SQL = """
SELECT o.order_id, p.product_id, p.name, p.price
FROM ordenes o, UNNEST(o.products) AS t(p)
WHERE p IS NOT NULL
"""
# The parse gives back the stored array; an array holding a null element
# has no all-object JSON form and parses to null.  Elements are unnamed rows
# (product_id, name, price).
PARSE_JSON_COLUMN_SQL = """
SELECT order_id,
       CASE WHEN NOT coalesce(list_bool_or(list_transform(products, lambda e: e IS NULL)), false)
            THEN list_transform(products, lambda e: row(e.product_id, e.name, e.price)) END AS products
FROM ordenes
"""
