"""What customers do across tables: their profiles, and the showings that their orders go with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.money import money_total
from marquee.functions.time_text import duckdb_time_text, parse_time_text
from marquee.sources.tables import read_tables


def plain_key(name: str) -> Column:
    """A tenant or email as people mean it: without spaces around it and in lower case."""
    return F.lower(F.trim(name))


def customer_profiles(users: DataFrame, orders: DataFrame, reservations: DataFrame) -> DataFrame:
    """One row per customer of a tenant found in any of the tables.

    The tables' rows are put below each other, not joined, so those of one
    table never multiply another's, and one aggregate combines them all.  A
    busy account collapses before the shuffle.
    """
    none = {"signup": "CAST(NULL AS TIMESTAMP_NTZ)", "ordered": "CAST(NULL AS TIMESTAMP_NTZ)", "total_price": "CAST(NULL AS DOUBLE)", "seats": "0L",
            "signups": "0L", "orders": "0L", "total_reservations": "0L"}
    key = [plain_key("tenant_id").alias("tenant"), plain_key("email").alias("email")]

    def facts(rows: DataFrame, **known: Column) -> DataFrame:
        return rows.select(*key, *[known.get(name, F.expr(default)).alias(name) for name, default in none.items()])

    one = F.lit(1).cast("long")
    together = (
        facts(users, signups=one, signup=parse_time_text("created_at"))
        .unionByName(facts(orders, orders=one, ordered=parse_time_text("created_at"), total_price=F.col("total_price")))
        .unionByName(facts(reservations, total_reservations=F.col("reservation_id").isNotNull().cast("long"), seats=F.coalesce("seats", F.lit(0))))
    )
    return together.groupBy("tenant", "email").agg(
        F.sum("signups").alias("signups"),
        F.min("signup").alias("first_signup"),
        F.sum("orders").alias("orders"),
        money_total("total_price").alias("total_revenue"),
        F.max("ordered").alias("last_order"),
        F.sum("total_reservations").alias("total_reservations"),
        F.sum("seats").alias("reserved_seats"),
    )


CUSTOMER_PROFILES_SQL = f"""
WITH u AS (
  SELECT lower(trim(tenant_id, ' ')) AS tenant, lower(trim(email, ' ')) AS email, count(*) AS signups, min({duckdb_time_text("created_at")}) AS first_signup
  FROM usuarios GROUP BY 1, 2
), o AS (
  SELECT lower(trim(tenant_id, ' ')) AS tenant, lower(trim(email, ' ')) AS email, count(*) AS orders,
         CAST(sum(CAST(total_price AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue, max({duckdb_time_text("created_at")}) AS last_order
  FROM ordenes GROUP BY 1, 2
), r AS (
  SELECT lower(trim(tenant_id, ' ')) AS tenant, lower(trim(email, ' ')) AS email, count(reservation_id) AS total_reservations, sum(seats) AS reserved_seats
  FROM reservas GROUP BY 1, 2
), k AS (SELECT tenant, email FROM u UNION SELECT tenant, email FROM o UNION SELECT tenant, email FROM r)
SELECT k.tenant, k.email, CAST(coalesce(signups, 0) AS BIGINT), first_signup, CAST(coalesce(orders, 0) AS BIGINT), total_revenue, last_order,
       CAST(coalesce(total_reservations, 0) AS BIGINT), CAST(coalesce(reserved_seats, 0) AS BIGINT)
FROM k LEFT JOIN u ON k.tenant IS NOT DISTINCT FROM u.tenant AND k.email IS NOT DISTINCT FROM u.email
LEFT JOIN o ON k.tenant IS NOT DISTINCT FROM o.tenant AND k.email IS NOT DISTINCT FROM o.email
LEFT JOIN r ON k.tenant IS NOT DISTINCT FROM r.tenant AND k.email IS NOT DISTINCT FROM r.email
"""


def order_revenue_by_showing(orders: DataFrame, reservations: DataFrame) -> DataFrame:
    """Orders and revenue per tenant and showing, each order credited to the showing its customer attends next.

    That is the customer's reserved showing with the earliest time not before
    the order, of several at that time the smallest id.  Orders without one are
    left out, as are rows without a readable time.

    Orders and showings of a customer are sorted together by time, one day at a
    time, so an account with very many rows is spread over its days.  Orders
    with no showing left on their day take the first one of a later day, found
    among one row for each of the customer's days.
    """
    customer = ["tenant_id", "email"]
    day = F.to_date("time").alias("day")

    def timed(rows: DataFrame, time: str, *columns) -> DataFrame:
        known = rows.select(*customer, parse_time_text(time).alias("time"), *columns)
        return known.where("time IS NOT NULL AND tenant_id IS NOT NULL AND email IS NOT NULL")

    visits = timed(reservations.where("schedule_id IS NOT NULL"), "function_date", "schedule_id")
    visits = visits.groupBy(*customer, "time").agg(F.min("schedule_id").alias("schedule_id"))
    visits = visits.select(*customer, day, "time", F.struct("time", "schedule_id").alias("showing"), F.lit(None).cast("double").alias("total_price"), F.lit(False).alias("is_order"))
    bought = timed(orders, "created_at", "total_price")
    bought = bought.select(*customer, day, "time", F.lit(None).cast(visits.schema["showing"].dataType).alias("showing"), "total_price", F.lit(True).alias("is_order"))
    events = visits.unionByName(bought)

    # Latest first, so that a running minimum is the next showing; rows of one time see each other.
    onward = Window.partitionBy(*customer, "day").orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy(*customer).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*customer, "day").agg(F.min("showing").alias("first")).select(*customer, "day", F.min("first").over(later).alias("later"))
    placed = events.withColumn("next", F.min("showing").over(onward)).where("is_order").join(days, [*customer, "day"])
    placed = placed.withColumn("next", F.coalesce("next", "later")).where("next IS NOT NULL")
    return placed.groupBy("tenant_id", F.col("next.schedule_id").alias("schedule_id")).agg(
        F.count("*").alias("orders"),
        F.count_if(F.to_date("next.time") == F.col("day")).alias("same_day_orders"),
        money_total("total_price").alias("total_revenue"),
    )


ORDER_REVENUE_BY_SHOWING_SQL = f"""
WITH o AS (
  SELECT row_number() OVER () AS n, tenant_id, email, total_price, {duckdb_time_text("created_at")} AS made FROM ordenes
), r AS (
  SELECT DISTINCT tenant_id, email, schedule_id, {duckdb_time_text("function_date")} AS shown FROM reservas WHERE schedule_id IS NOT NULL
), m AS (
  SELECT o.n, o.tenant_id, o.total_price, o.made, r.shown, r.schedule_id, row_number() OVER (PARTITION BY o.n ORDER BY r.shown, r.schedule_id) AS place
  FROM o JOIN r ON o.email = r.email AND o.tenant_id = r.tenant_id AND r.shown >= o.made
)
SELECT tenant_id, schedule_id, count(*) AS orders, count(*) FILTER (WHERE CAST(made AS DATE) = CAST(shown AS DATE)) AS same_day_orders,
       CAST(sum(CAST(total_price AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
FROM m WHERE place = 1 GROUP BY tenant_id, schedule_id
"""


def run_customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return customer_profiles(*read_tables(spark, folder, "usuarios", "ordenes", "reservas"))


def run_order_revenue_by_showing(spark: SparkSession, folder: str) -> DataFrame:
    return order_revenue_by_showing(*read_tables(spark, folder, "ordenes", "reservas"))
