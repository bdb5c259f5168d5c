"""The business reports over the raw lake tables.

Reports read the lake as stored: any column may be null, times stay text,
and ids are not unique.  Joins are inner equi-joins on exact text, so null
keys never match and repeated keys multiply rows, as the reports define.
Joins on the tenant are opt-in (``scoped=True``): by default the reports
join on ids alone, so an id shared by tenants mixes their rows.

Each report has a DuckDB statement beside it that states the same result
over tables registered under their lake names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.money import as_double, money, money_total, unfit
from marquee.functions.time_text import duckdb_time_text, parse_time_text
from marquee.plans.definitions import (
    BEST_SELLING_PRODUCTS,
    ORDER_DETAILS,
    PRODUCT_SALES,
    RESERVATIONS_WITH_MOVIES,
    SHOWING_AVAILABILITY,
    USER_PURCHASE_HISTORY,
    reservation_revenue,
)
from marquee.sources.tables import read_table, read_tables


def _elements(orders: DataFrame, *fields: str) -> DataFrame:
    """One row per element of each order's products, null elements included.

    Only the listed element fields are read: zipping the per-field arrays
    lets the Parquet scan prune the other leaves of the nested column.
    Null and empty arrays give no rows.
    """
    parts = [F.col(f"products.{f}").alias(f) for f in fields]
    zipped = F.arrays_zip(*parts)
    return orders.withColumn("_p", F.explode(zipped))


def order_details(orders: DataFrame) -> DataFrame:
    """One row per purchased element, with the order's header fields repeated."""
    return orders.sparkSession.sql(ORDER_DETAILS.sql(), ordenes=orders)


def product_sales(orders: DataFrame) -> DataFrame:
    """Units sold and revenue per element product id and order tenant.

    Each element is one unit.  Revenue is the exact sum of the prices paid
    inside the orders (not the catalog price).  The aggregate is partial
    on the map side, so a hot product or tenant collapses before the
    shuffle.
    """
    return orders.sparkSession.sql(PRODUCT_SALES, ordenes=orders)


def best_selling_products(sales: DataFrame, catalog: DataFrame, scoped: bool = False) -> DataFrame:
    """Product sales named from the catalog, by catalog tenant then units sold.

    ``sales`` is the output of :func:`product_sales`.  The catalog's tenant
    is reported.  With ``scoped`` a sale meets only its own tenant's
    catalog.  The catalog is small per tenant, so the planner broadcasts it
    when its measured size allows and shuffles otherwise.
    """
    return sales.sparkSession.sql(BEST_SELLING_PRODUCTS.sql(scoped), ventas=sales, productos=catalog)


def reservations_with_movies(
    reservations: DataFrame, showings: DataFrame, movies: DataFrame, scoped: bool = False
) -> DataFrame:
    """Reservations with the title of their showing's movie; their own ``movie_title`` is ignored."""
    sql = RESERVATIONS_WITH_MOVIES.sql(scoped)
    return reservations.sparkSession.sql(sql, reservas=reservations, horarios=showings, peliculas=movies)


def user_purchase_history(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders of known users, matched on email and tenant together.

    One account (a box office) may hold a large share of all orders.  The
    join is left to adaptive execution: a side measured small enough is
    broadcast; otherwise the sort-merge join's skewed partitions are split
    and the matching user rows replicated to each split.
    """
    return users.sparkSession.sql(USER_PURCHASE_HISTORY.sql(), usuarios=users, ordenes=orders)


def showing_availability(showings: DataFrame, movies: DataFrame, scoped: bool = False) -> DataFrame:
    """Showings with their movie's title and the seats listed as available.

    Reservations are not subtracted; zero and negative values stay.
    """
    return showings.sparkSession.sql(SHOWING_AVAILABILITY.sql(scoped), horarios=showings, peliculas=movies)


def tenant_reservation_revenue(reservations: DataFrame, orders: DataFrame, fan_out: bool = True) -> DataFrame:
    """Reservation count and order revenue per tenant.

    With ``fan_out`` (the report's definition) every reservation-order pair
    of the same user and tenant counts: a user with 2 reservations and 3
    orders counts 6 reservations and each order's total twice.  Without it,
    each row of a user who both reserved and ordered counts once.

    The pairs are never formed.  Each side is first reduced to one row per
    user and tenant, which also collapses hot keys such as a box-office
    account on the map side; the pair counts follow by multiplication.
    """
    return orders.sparkSession.sql(reservation_revenue(fan_out), reservas=reservations, ordenes=orders)


# Jobs over a folder of lake tables.


def run_order_details(spark, folder: str) -> DataFrame:
    return order_details(read_table(spark, folder, "ordenes"))


def run_product_sales(spark, folder: str) -> DataFrame:
    return product_sales(read_table(spark, folder, "ordenes"))


def run_best_selling_products(spark, folder: str) -> DataFrame:
    orders, catalog = read_tables(spark, folder, "ordenes", "productos")
    return best_selling_products(product_sales(orders), catalog)


def run_best_selling_products_scoped(spark, folder: str) -> DataFrame:
    orders, catalog = read_tables(spark, folder, "ordenes", "productos")
    return best_selling_products(product_sales(orders), catalog, scoped=True)


def run_reservations_with_movies(spark, folder: str) -> DataFrame:
    return reservations_with_movies(*read_tables(spark, folder, "reservas", "horarios", "peliculas"))


def run_reservations_with_movies_scoped(spark, folder: str) -> DataFrame:
    return reservations_with_movies(*read_tables(spark, folder, "reservas", "horarios", "peliculas"), scoped=True)


def run_user_purchase_history(spark, folder: str) -> DataFrame:
    return user_purchase_history(*read_tables(spark, folder, "usuarios", "ordenes"))


def run_showing_availability(spark, folder: str) -> DataFrame:
    return showing_availability(*read_tables(spark, folder, "horarios", "peliculas"))


def run_showing_availability_scoped(spark, folder: str) -> DataFrame:
    return showing_availability(*read_tables(spark, folder, "horarios", "peliculas"), scoped=True)


def run_tenant_reservation_revenue(spark, folder: str) -> DataFrame:
    return tenant_reservation_revenue(*read_tables(spark, folder, "reservas", "ordenes"))


def run_tenant_reservation_revenue_unfanned(spark, folder: str) -> DataFrame:
    return tenant_reservation_revenue(*read_tables(spark, folder, "reservas", "ordenes"), fan_out=False)


# Further reports of the same business.


def daily_tenant_sales(orders: DataFrame) -> DataFrame:
    """Orders, units and exact revenue per tenant and order day.

    The day comes from the parsed order time; orders whose time is missing
    or unparseable fall under a null day, so every order is counted.
    """
    units = F.when(F.col("products").isNotNull(), F.size("products")).otherwise(F.lit(0))
    return (
        orders.select("tenant_id", F.to_date(parse_time_text("created_at")).alias("order_day"), "total_price", units.alias("_units"))
        .groupBy("tenant_id", "order_day")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("_units").alias("units"),
            money_total("total_price").alias("revenue"),
        )
    )


def showing_occupancy(showings: DataFrame, reservations: DataFrame) -> DataFrame:
    """Seats reserved on each showing against the seats it lists, within its tenant.

    Reservations are reduced to one row per (showing, tenant) before the
    join, so a popular showing never fans out; showings without
    reservations report zero.
    """
    booked = reservations.groupBy("schedule_id", "tenant_id").agg(
        F.count(F.lit(1)).alias("reservations"), F.sum("seats").alias("reserved_seats")
    )
    return showings.join(booked, ["schedule_id", "tenant_id"], "left").select(
        "schedule_id",
        "tenant_id",
        "movie_id",
        "available_seats",
        F.coalesce("reservations", F.lit(0)).alias("reservations"),
        F.coalesce("reserved_seats", F.lit(0)).alias("reserved_seats"),
    )


def guest_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders and exact revenue per tenant of emails that match no user of that tenant."""
    known = users.select("email", "tenant_id")
    guests = orders.join(known, ["email", "tenant_id"], "left_anti")
    return guests.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("guest_orders"), money_total("total_price").alias("guest_revenue")
    )


SHOWING_OCCUPANCY_SQL = """
WITH booked AS (
  SELECT schedule_id, tenant_id, count(*) AS reservations, sum(seats) AS reserved_seats
  FROM reservas GROUP BY schedule_id, tenant_id
)
SELECT h.schedule_id, h.tenant_id, h.movie_id, h.available_seats,
       CAST(coalesce(b.reservations, 0) AS BIGINT) AS reservations,
       CAST(coalesce(b.reserved_seats, 0) AS BIGINT) AS reserved_seats
FROM horarios h LEFT JOIN booked b ON h.schedule_id = b.schedule_id AND h.tenant_id = b.tenant_id
"""

GUEST_ORDERS_SQL = """
SELECT o.tenant_id, CAST(count(*) AS BIGINT) AS guest_orders,
       CAST(sum(CAST(o.total_price AS DECIMAL(38,6))) AS DOUBLE) AS guest_revenue
FROM ordenes o
WHERE NOT EXISTS (SELECT 1 FROM usuarios u WHERE u.email = o.email AND u.tenant_id = o.tenant_id)
GROUP BY o.tenant_id
"""


def run_daily_tenant_sales(spark, folder: str) -> DataFrame:
    return daily_tenant_sales(read_table(spark, folder, "ordenes"))


def run_showing_occupancy(spark, folder: str) -> DataFrame:
    return showing_occupancy(*read_tables(spark, folder, "horarios", "reservas"))


def run_guest_orders(spark, folder: str) -> DataFrame:
    return guest_orders(*read_tables(spark, folder, "ordenes", "usuarios"))


DAILY_TENANT_SALES_SQL = f"""
WITH p AS (
  SELECT tenant_id, total_price, coalesce(len(products), 0) AS units,
         CAST({duckdb_time_text("created_at")} AS DATE) AS order_day
  FROM ordenes
)
SELECT tenant_id, order_day, CAST(count(*) AS BIGINT) AS orders, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(CAST(total_price AS DECIMAL(38,6))) AS DOUBLE) AS revenue
FROM p GROUP BY tenant_id, order_day
"""


def tenant_price_drift(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Prices paid inside orders against the price the tenant's catalog lists.

    One row per (order tenant, product id) that the tenant's own catalog
    lists: ``units`` sold, ``priced_units`` (elements with a price),
    ``paid_revenue`` (exact sum of prices paid), ``list_price`` (the lowest
    price the catalog lists for it; a product may be listed more than once),
    ``list_revenue`` (priced units at that price), ``drift`` (paid minus list
    revenue: negative for discounts, positive for surcharges), and the units
    paid below the lowest and above the highest listing.

    Elements are first reduced to one row per (tenant, product, price paid),
    which collapses a hot product on the map side; the catalog is reduced to
    one row per (product, tenant), so the join never fans out.
    """
    paid = (
        _elements(orders, "product_id", "price")
        .select("tenant_id", F.col("_p.product_id").alias("product_id"), F.col("_p.price").alias("price"))
        .where(F.col("product_id").isNotNull())
        .groupBy("tenant_id", "product_id", "price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    listed = (
        catalog.where(F.col("price").isNotNull())
        .groupBy("product_id", "tenant_id")
        .agg(F.min("price").alias("list_price"), F.max("price").alias("_high"))
    )
    priced = F.col("price").isNotNull()
    fits = ~unfit(F.col("price")) & ~unfit(F.col("list_price"))
    joined = paid.join(listed, ["product_id", "tenant_id"])
    out = joined.groupBy("tenant_id", "product_id", "list_price").agg(
        F.sum("n").alias("units"),
        F.sum(F.when(priced, F.col("n")).otherwise(0)).alias("priced_units"),
        F.coalesce(F.sum(money(F.col("price")) * F.col("n")), F.lit(0)).alias("_paid"),
        F.coalesce(F.sum(F.col("price") * F.col("n")), F.lit(0.0)).alias("_paid_float"),
        F.count_if(priced & ~fits).alias("_unfit"),
        F.sum(F.when(F.col("price") < F.col("list_price"), F.col("n")).otherwise(0)).alias("units_below_list"),
        F.sum(F.when(F.col("price") > F.col("_high"), F.col("n")).otherwise(0)).alias("units_above_list"),
    )
    exact = F.col("_unfit") == 0
    list_exact = money(F.col("list_price")) * F.col("priced_units")
    paid_revenue = F.when(exact, as_double(F.col("_paid"))).otherwise(F.col("_paid_float"))
    list_revenue = F.when(exact, as_double(list_exact)).otherwise(F.col("list_price") * F.col("priced_units"))
    drift = F.when(exact, as_double(F.col("_paid") - list_exact)).otherwise(paid_revenue - list_revenue)
    return out.select(
        "tenant_id",
        "product_id",
        "units",
        "priced_units",
        paid_revenue.alias("paid_revenue"),
        "list_price",
        list_revenue.alias("list_revenue"),
        drift.alias("drift"),
        "units_below_list",
        "units_above_list",
    )


TENANT_PRICE_DRIFT_SQL = """
WITH paid AS (
  SELECT o.tenant_id, e.product_id, e.price FROM ordenes o, UNNEST(o.products) AS t(e)
  WHERE e.product_id IS NOT NULL
), listed AS (
  SELECT product_id, tenant_id, min(price) AS list_price, max(price) AS high
  FROM productos WHERE price IS NOT NULL GROUP BY product_id, tenant_id
)
SELECT p.tenant_id, p.product_id, CAST(count(*) AS BIGINT) AS units, CAST(count(p.price) AS BIGINT) AS priced_units,
       CAST(coalesce(sum(CAST(p.price AS DECIMAL(38,6))), 0) AS DOUBLE) AS paid_revenue, l.list_price,
       CAST(CAST(l.list_price AS DECIMAL(38,6)) * count(p.price) AS DOUBLE) AS list_revenue,
       CAST(coalesce(sum(CAST(p.price AS DECIMAL(38,6))), 0) - CAST(l.list_price AS DECIMAL(38,6)) * count(p.price) AS DOUBLE) AS drift,
       CAST(count(*) FILTER (WHERE p.price < l.list_price) AS BIGINT) AS units_below_list,
       CAST(count(*) FILTER (WHERE p.price > l.high) AS BIGINT) AS units_above_list
FROM paid p JOIN listed l ON p.product_id = l.product_id AND p.tenant_id = l.tenant_id
GROUP BY p.tenant_id, p.product_id, l.list_price
"""


def monthly_best_sellers(orders: DataFrame) -> DataFrame:
    """Units and revenue per product, tenant and order month, ranked within the month.

    The month comes from the parsed order time (first day of the month);
    orders without a parseable time fall under a null month.  ``sales_rank``
    is 1 for the product with the most units in its tenant and month; equal
    units share a rank.  Every sold product is kept, so a top-k report is a
    filter on the rank.  The ranking window runs over the aggregated rows,
    one per product in a tenant's month, never over raw elements.
    """
    month = F.trunc(F.to_date(parse_time_text("created_at")), "month")
    sales = (
        _elements(orders, "product_id", "price")
        .select("tenant_id", month.alias("order_month"), "_p")
        .groupBy("tenant_id", "order_month", F.col("_p.product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("units"), money_total("_p.price").alias("revenue"))
    )
    ranking = Window.partitionBy("tenant_id", "order_month").orderBy(F.desc("units"))
    return sales.withColumn("sales_rank", F.rank().over(ranking))


MONTHLY_BEST_SELLERS_SQL = f"""
WITH e AS (
  SELECT o.tenant_id, CAST(date_trunc('month', CAST({duckdb_time_text("o.created_at")} AS DATE)) AS DATE) AS order_month,
         t.p.product_id AS product_id, t.p.price AS price
  FROM ordenes o, UNNEST(o.products) AS t(p)
), s AS (
  SELECT tenant_id, order_month, product_id, CAST(count(*) AS BIGINT) AS units,
         CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS revenue
  FROM e GROUP BY tenant_id, order_month, product_id
)
SELECT *, CAST(rank() OVER (PARTITION BY tenant_id, order_month ORDER BY units DESC) AS INTEGER) AS sales_rank FROM s
"""


def run_tenant_price_drift(spark, folder: str) -> DataFrame:
    return tenant_price_drift(*read_tables(spark, folder, "ordenes", "productos"))


def run_monthly_best_sellers(spark, folder: str) -> DataFrame:
    return monthly_best_sellers(read_table(spark, folder, "ordenes"))
