"""Jobs over tagged source items: scan, decode, and reports straight from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.operators.tagged import decode_typed, plain_json
from marquee.plans.reports import best_selling_products, product_sales
from marquee.schemas import ENTITIES, lake_schema
from marquee.sources.tables import read_table
from marquee.sources.tagged import scan_items


def decode_entity(items: DataFrame, entity: str, stage: str = "prod") -> DataFrame:
    """One entity's items of a stage decoded into its lake columns."""
    return decode_typed(scan_items(items, stage, [entity]), lake_schema(entity))


def decode_all(items: DataFrame) -> DataFrame:
    """Every item as plain JSON text, with its source table and segment."""
    return items.select("table_name", "segment", plain_json("item").alias("value"))


def tagged_best_sellers(items: DataFrame, stage: str = "prod") -> DataFrame:
    """Best-selling products computed from a stage's tagged orders and catalog."""
    orders = decode_entity(items, "ordenes", stage)
    catalog = decode_entity(items, "productos", stage)
    return best_selling_products(product_sales(orders), catalog)


# Jobs over a folder of lake tables.


def run_scan_typed_items(spark, folder: str, stage: str = "prod", entities=ENTITIES) -> DataFrame:
    return scan_items(read_table(spark, folder, "tagged_items"), stage, entities)


def run_decode_typed_items(spark, folder: str, stage: str = "prod") -> DataFrame:
    return decode_entity(read_table(spark, folder, "tagged_items"), "ordenes", stage)


def run_decode_typed_reservations(spark, folder: str, stage: str = "prod") -> DataFrame:
    return decode_entity(read_table(spark, folder, "tagged_items"), "reservas", stage)


def run_decode_dynamic_items(spark, folder: str) -> DataFrame:
    return decode_all(read_table(spark, folder, "tagged_items"))


def run_tagged_to_best_sellers(spark, folder: str, stage: str = "prod") -> DataFrame:
    return tagged_best_sellers(read_table(spark, folder, "tagged_items"), stage)


SCAN_TYPED_ITEMS_SQL = """
SELECT table_name, segment, item FROM tagged_items
WHERE table_name IN ('usuarios-prod', 'productos-prod', 'peliculas-prod',
                     'horarios-prod', 'reservas-prod', 'ordenes-prod')
"""

# Typed decoding of reservation items, stated with DuckDB's JSON functions.
DECODE_TYPED_RESERVATIONS_SQL = """
SELECT json_extract_string(item, '$.reservation_id.S') AS reservation_id,
       json_extract_string(item, '$.email.S') AS email,
       json_extract_string(item, '$.tenant_id.S') AS tenant_id,
       json_extract_string(item, '$.function_date.S') AS function_date,
       json_extract_string(item, '$.movie_title.S') AS movie_title,
       json_extract_string(item, '$.schedule_id.S') AS schedule_id,
       CASE WHEN TRY_CAST(json_extract_string(item, '$.seats.N') AS DECIMAL(38,10))
                 = floor(TRY_CAST(json_extract_string(item, '$.seats.N') AS DECIMAL(38,10)))
            THEN TRY_CAST(TRY_CAST(json_extract_string(item, '$.seats.N') AS DECIMAL(38,10)) AS BIGINT)
       END AS seats
FROM tagged_items WHERE table_name = 'reservas-prod'
"""

# Typed decoding of order items, stated with DuckDB's JSON functions;
# elements are unnamed rows (product_id, name, price).
DECODE_TYPED_ITEMS_SQL = """
SELECT json_extract_string(item, '$.order_id.S') AS order_id,
       json_extract_string(item, '$.email.S') AS email,
       json_extract_string(item, '$.tenant_id.S') AS tenant_id,
       json_extract_string(item, '$.created_at.S') AS created_at,
       TRY_CAST(json_extract_string(item, '$.total_price.N') AS DOUBLE) AS total_price,
       list_transform(CAST(json_extract(item, '$.products.L') AS JSON[]), lambda e:
         CASE WHEN json_type(e, '$.M') = 'OBJECT' THEN row(
           json_extract_string(e, '$.M.product_id.S'),
           json_extract_string(e, '$.M.name.S'),
           TRY_CAST(json_extract_string(e, '$.M.price.N') AS DOUBLE)) END) AS products
FROM tagged_items WHERE table_name = 'ordenes-prod'
"""
