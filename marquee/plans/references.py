"""How the lake's tables refer to each other, and which products go together in orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.schemas import ENTITIES
from marquee.sources.tables import read_table

#: Each reference by its child column, with the parent table and column it points to.
REFERENCES = {
    "reservas.schedule_id": ("horarios", "schedule_id"),
    "horarios.movie_id": ("peliculas", "movie_id"),
    "ordenes.products": ("productos", "product_id"),
    "ordenes.email": ("usuarios", "email"),
    "reservas.email": ("usuarios", "email"),
}


def broken_references(lake: dict[str, DataFrame]) -> DataFrame:
    """One row per reference, with its child rows by what they lead to.

    Children and parents are put below each other and counted per value and
    tenant, so neither side multiplies the other and a value that very many
    rows share collapses before the shuffle.  Whether another tenant has the
    value then shows among the few rows of that value, one for each tenant.
    """
    parts = []
    for reference, (parent, key) in REFERENCES.items():
        table, column = reference.split(".")
        value = F.explode("products.product_id") if column == "products" else F.col(column)
        sides = [(lake[table].select("tenant_id", value.alias("value")), 1, 0), (lake[parent].select("tenant_id", F.col(key).alias("value")), 0, 1)]
        # A reference between empty tables has a row of zeros.
        sides.append((lake[table].sparkSession.range(1).selectExpr("CAST(NULL AS STRING) AS tenant_id", "CAST(NULL AS STRING) AS value"), 0, 0))
        parts += [rows.select(F.lit(reference).alias("reference"), "value", "tenant_id", F.lit(a).alias("child"), F.lit(b).alias("parent")) for rows, a, b in sides]
    counts = reduce(DataFrame.unionByName, parts).groupBy("reference", "value", "tenant_id").agg(F.sum("child").alias("n"), F.sum("parent").alias("parents"))
    anywhere = F.max("parents").over(Window.partitionBy("reference", "value"))
    kind = (
        F.when(F.col("value").isNull(), "no_value")
        .when(F.col("tenant_id").isNotNull() & (F.col("parents") > 0), "found")
        .when(F.col("anywhere") > 0, "other_tenant")
        .otherwise("missing")
    )
    classed = counts.withColumn("anywhere", anywhere).withColumn("kind", kind)
    of = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    kinds = [of(F.col("kind") == k).alias(k) for k in ("no_value", "found", "other_tenant", "missing")]
    return classed.groupBy("reference").agg(F.sum("n").alias("total"), *kinds, of((F.col("kind") == "found") & (F.col("parents") > 1)).alias("ambiguous"))


def _reference_sql(reference: str) -> str:
    table, column = reference.split(".")
    parent, key = REFERENCES[reference]
    children = f"SELECT tenant_id, UNNEST(products).product_id AS v FROM {table}" if column == "products" else f"SELECT tenant_id, {column} AS v FROM {table}"
    return f"""
SELECT '{reference}' AS reference, count(*) AS total, count(*) FILTER (WHERE v IS NULL) AS no_value, count(*) FILTER (WHERE own > 0) AS found,
       count(*) FILTER (WHERE v IS NOT NULL AND own = 0 AND every > 0) AS other_tenant,
       count(*) FILTER (WHERE v IS NOT NULL AND every = 0) AS missing, count(*) FILTER (WHERE own > 1) AS ambiguous
FROM (
  SELECT c.v, coalesce(p.n, 0) AS own, coalesce(q.n, 0) AS every FROM ({children}) c
  LEFT JOIN (SELECT {key} AS k, tenant_id, count(*) AS n FROM {parent} GROUP BY ALL) p ON p.k = c.v AND p.tenant_id = c.tenant_id
  LEFT JOIN (SELECT {key} AS k, count(*) AS n FROM {parent} GROUP BY ALL) q ON q.k = c.v)"""


BROKEN_REFERENCES_SQL = "\nUNION ALL".join(map(_reference_sql, REFERENCES))

#: Products of an order that are paired with each other in one piece of work.
BLOCK_PRODUCTS = 128


def _pairs(left: str, right: str) -> Column:
    """Every (smaller, larger) pair of different ids between two sorted arrays; an array paired with itself gives each pair once."""
    after = lambda a: F.transform(F.filter(right, lambda b: b > a), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))
    return F.explode(F.flatten(F.transform(left, after)))


def products_bought_together(orders: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of a tenant's products that some order holds, with how often and how far above chance.

    An order's products are sorted and cut into blocks.  Usual orders are one
    block.  The pairs of blocks of larger ones are dealt out to all tasks
    before any pair of products is made.
    """
    held = F.array_sort(F.array_distinct(F.filter("products.product_id", lambda p: p.isNotNull())))
    baskets = orders.select("tenant_id", held.alias("held")).where(F.size("held") > 0)
    usual = baskets.where(F.size("held") <= block).select("tenant_id", _pairs("held", "held").alias("pair"))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("held") - 1) / block).cast("int")), lambda k: F.slice("held", k * block + 1, block))
    large = baskets.where(F.size("held") > block).select("tenant_id", blocks.alias("blocks"))
    large = large.select("tenant_id", "blocks", F.posexplode("blocks").alias("place", "low"))
    large = large.select("tenant_id", "low", F.explode(F.expr("slice(blocks, place + 1, size(blocks))")).alias("high"))
    large = large.repartition(F.xxhash64("low", "high")).select("tenant_id", _pairs("low", "high").alias("pair"))
    together = usual.union(large).groupBy("tenant_id", "pair.product_a", "pair.product_b").agg(F.count("*").alias("orders_together"))

    single = baskets.select("tenant_id", F.explode("held").alias("product")).groupBy("tenant_id", "product").agg(F.count("*").alias("n"))
    with_products = baskets.groupBy("tenant_id").agg(F.count("*").alias("n"))
    # Orders without a tenant are a tenant's of their own, so keys are compared with nulls equal.
    for side, (name, counts) in {"product_a": ("orders_a", single), "product_b": ("orders_b", single), None: ("all_orders", with_products)}.items():
        counts = counts.withColumnsRenamed({"tenant_id": "_tenant", "product": "_product", "n": name})
        same = F.col("tenant_id").eqNullSafe(F.col("_tenant"))
        together = together.join(counts, same & (F.col(side) == F.col("_product")) if side else same).drop("_tenant", "_product")
    double = lambda c: F.col(c).cast("double")
    lift = double("orders_together") * double("all_orders") / (double("orders_a") * double("orders_b"))
    return together.select("tenant_id", "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT row_number() OVER () AS n, tenant_id, products FROM ordenes),
e AS (SELECT DISTINCT n, tenant_id, p FROM (SELECT n, tenant_id, UNNEST(products).product_id AS p FROM o) WHERE p IS NOT NULL),
s AS (SELECT tenant_id, p, count(*) AS held FROM e GROUP BY tenant_id, p),
t AS (SELECT tenant_id, count(DISTINCT n) AS orders FROM e GROUP BY tenant_id),
b AS (SELECT x.tenant_id, x.p AS a, y.p AS b, count(*) AS together FROM e x JOIN e y ON x.n = y.n AND x.p < y.p GROUP BY ALL)
SELECT b.tenant_id, b.a, b.b, b.together, sa.held, sb.held, CAST(b.together AS DOUBLE) * t.orders / (CAST(sa.held AS DOUBLE) * sb.held)
FROM b JOIN s sa ON sa.tenant_id IS NOT DISTINCT FROM b.tenant_id AND sa.p = b.a
JOIN s sb ON sb.tenant_id IS NOT DISTINCT FROM b.tenant_id AND sb.p = b.b JOIN t ON t.tenant_id IS NOT DISTINCT FROM b.tenant_id
"""


def run_broken_references(spark: SparkSession, folder: str) -> DataFrame:
    return broken_references({e: read_table(spark, folder, e) for e in ENTITIES})


def run_products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together(read_table(spark, folder, "ordenes"))
