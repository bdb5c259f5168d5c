"""What lies ahead, judged by what was sold: movies for each customer and units of each product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.time_text import duckdb_time_text, parse_time_text
from marquee.plans.customers import plain_key
from marquee.sources.tables import read_table, read_tables

#: Movies of one set of bookings that a task pairs with all others of the set.
MOVIES_PER_BLOCK = 256
#: Highest counts of a movie that are looked at for a first bound; for larger sets of bookings all counts are added up.
COUNTS_KEPT = 100


def recommended_movies(reservations: DataFrame, showings: DataFrame, movies: DataFrame, top: int = 10, from_day: str = "2024-12-01") -> DataFrame:
    """The best movies for each customer among those still shown that they have not booked.

    A movie's score is the number of customers who booked both it and a movie
    of the customer, added up over the customer's movies.  Ties go to the
    smallest id, and movies without a score are left out.

    Customers with the same bookings get the same movies, so all is worked out
    once for each different set of bookings, which is named by its first
    customer.  :func:`_contenders` finds the movies that can be among a set's
    best, and only those are scored.
    """
    tenant = plain_key("tenant_id").alias("tenant")
    catalog = movies.select(tenant, "movie_id").where("movie_id IS NOT NULL").distinct()
    shown = showings.select(tenant, "schedule_id", "movie_id", (parse_time_text("function_date") >= F.lit(from_day).cast("timestamp_ntz")).alias("ahead"))
    shown = shown.join(catalog, ["tenant", "movie_id"])
    ahead = shown.groupBy("tenant", "movie_id").agg(F.coalesce(F.bool_or("ahead"), F.lit(False)).alias("ahead"))

    booked = reservations.select(tenant, plain_key("email").alias("email"), "schedule_id").distinct()
    booked = booked.join(shown.select("tenant", "schedule_id", "movie_id").distinct(), ["tenant", "schedule_id"]).select("tenant", "email", "movie_id").distinct()
    customers = booked.join(ahead, ["tenant", "movie_id"]).groupBy("tenant", "email").agg(F.sort_array(F.collect_list(F.struct("movie_id", "ahead"))).alias("held"))
    # No email is a space, so that one stands for a missing email.
    sets = customers.groupBy("tenant", "held").agg(F.count("*").alias("customers"), F.coalesce(F.min("email"), F.lit(" ")).alias("like"))

    # Of a set with very many movies, each task pairs a block of them with all others.
    blocks = sets.withColumn("block", F.explode(F.expr(f"sequence(0, (size(held) - 1) div {MOVIES_PER_BLOCK})"))).repartition("tenant", "like", "block")
    part = F.expr(f"slice(held.movie_id, block * {MOVIES_PER_BLOCK} + 1, {MOVIES_PER_BLOCK})")
    pairs = blocks.select("tenant", "customers", "held", F.explode(part).alias("movie"))
    pairs = pairs.select("tenant", "movie", "customers", F.explode(F.filter("held", lambda m: m["ahead"])["movie_id"]).alias("movie_id"))
    together = pairs.where("movie <> movie_id").groupBy("tenant", "movie", "movie_id").agg(F.sum("customers").alias("both"))

    each = sets.select("tenant", "like", F.size("held").alias("size"), F.explode("held.movie_id").alias("movie"))
    scores = _contenders(each, together, top).join(each, ["tenant", "like"]).join(together, ["tenant", "movie", "movie_id"])
    scores = scores.groupBy("tenant", "like", "movie_id").agg(F.sum("both").alias("score"))
    best = Window.partitionBy("tenant", "like").orderBy(F.desc("score"), "movie_id")
    ranked = scores.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    ranked = ranked.join(sets.select("tenant", "like", "held"), ["tenant", "like"])
    return customers.join(ranked, ["tenant", "held"]).select("tenant", "email", "rank", "movie_id", "score")


def _contenders(each: DataFrame, together: DataFrame, top: int) -> DataFrame:
    """Movies (``tenant``, ``like``, ``movie_id``) that can be among the ``top`` of a set of bookings; none of those is missed.

    One movie of the set alone gives ``top`` others a score of at least
    ``floor``, so whatever is among the best has its share of that from one of
    the set's movies.  Only counts of that many binary digits or more are
    added up.  All others are at most ``below``, which bounds what a sum lacks.
    """
    digits = F.length(F.bin("both")).alias("digits")
    highest = F.slice(F.sort_array(F.collect_list("both"), asc=False), 1, top + COUNTS_KEPT).alias("highest")
    known = each.join(together.groupBy("tenant", "movie").agg(highest), ["tenant", "movie"])
    # Movies of the set itself can take up to size - 1 of the first places.
    known = known.select("tenant", "like", "size", "movie", F.get("highest", F.col("size") + (top - 2)).alias("sure"), F.length(F.bin(F.get("highest", F.lit(0)))).alias("most"))
    floor = F.coalesce(F.max("sure").over(Window.partitionBy("tenant", "like")), F.lit(0))
    known = known.withColumn("floor", floor).withColumn("least", F.expr("length(bin(floor div size))")).where("least <= most")
    known = known.select("tenant", "like", "size", "movie", F.expr("shiftleft(1L, least - 1) - 1").alias("below"), F.explode(F.sequence("least", "most")).alias("digits"))

    sums = known.join(together.select("*", digits), ["tenant", "movie", "digits"]).groupBy("tenant", "like", "movie_id", "size", "below")
    sums = sums.agg(F.sum("both").alias("sum"), F.count("*").alias("added")).join(each.withColumnRenamed("movie", "movie_id").drop("size"), ["tenant", "like", "movie_id"], "left_anti")
    ordered = Window.partitionBy("tenant", "like").orderBy(F.desc("sum")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    reached = F.coalesce(F.nth_value("sum", top).over(ordered), F.lit(0))
    return sums.withColumn("reached", reached).where("sum + (size - added) * below >= reached").select("tenant", "like", "movie_id")


RECOMMEND_MOVIES_SQL = f"""
WITH p AS (SELECT DISTINCT lower(trim(tenant_id, ' ')) AS t, movie_id AS m FROM peliculas),
h AS (SELECT lower(trim(tenant_id, ' ')) AS t, schedule_id AS s, movie_id AS m, {duckdb_time_text("function_date")} AS at FROM horarios),
b AS (
  SELECT DISTINCT h.t, lower(trim(r.email, ' ')) AS e, h.m FROM reservas r
  JOIN h ON h.t = lower(trim(r.tenant_id, ' ')) AND h.s = r.schedule_id JOIN p ON p.t = h.t AND p.m = h.m
), c AS (SELECT DISTINCT p.t, p.m FROM p JOIN h ON h.t = p.t AND h.m = p.m WHERE h.at >= TIMESTAMP '2024-12-01'),
w AS (SELECT x.t, x.m AS a, y.m AS b, count(*) AS n FROM b x JOIN b y ON x.t = y.t AND x.e = y.e AND x.m <> y.m JOIN c ON c.t = y.t AND c.m = y.m GROUP BY ALL),
s AS (SELECT b.t, b.e, w.b AS m, sum(w.n) AS score FROM b JOIN w ON w.t = b.t AND w.a = b.m ANTI JOIN b o ON o.t = b.t AND o.e = b.e AND o.m = w.b GROUP BY ALL)
SELECT t, e, row_number() OVER (PARTITION BY t, e ORDER BY score DESC, m) AS place, m, CAST(score AS BIGINT) FROM s QUALIFY place <= 10
"""

#: Weeks before the first forecast day that a forecast is the average of.
WEEKS_AVERAGED = 8


def product_unit_forecasts(orders: DataFrame, start: date = date(2024, 12, 2), weeks: int = WEEKS_AVERAGED) -> DataFrame:
    """Units of each product that a tenant should sell in each of the four weeks from ``start``, beside those it sold.

    The forecast is the product's weekly average over the last weeks before
    ``start``.  Products without a sale before ``start`` have no row; units
    without a product id or a readable time do not count.  One aggregate
    counts all periods, so a product that sells very often collapses before
    the shuffle.
    """
    sold = orders.select("tenant_id", F.datediff(parse_time_text("created_at"), F.lit(start)).alias("day"), F.explode("products.product_id").alias("product_id"))
    sold = sold.where("day IS NOT NULL AND product_id IS NOT NULL")
    in_week = [F.count_if(F.floor(F.col("day") / 7) == k).alias(f"week_{k}") for k in range(4)]
    recent = F.count_if(F.col("day").between(-7 * weeks, -1)).alias("recent")
    counts = sold.groupBy("tenant_id", "product_id").agg(F.count_if(F.col("day") < 0).alias("before"), recent, *in_week).where("before > 0")
    return counts.select("tenant_id", "product_id", F.col("recent") / F.lit(float(weeks)), F.posexplode(F.array(*[f"week_{k}" for k in range(4)]))).toDF(
        "tenant_id", "product_id", "forecast", "place", "units").select("tenant_id", "product_id", (F.col("place") + 1).cast("long").alias("week"), "forecast", "units")


PRODUCT_UNIT_FORECASTS_SQL = f"""
WITH u AS (
  SELECT tenant_id, {duckdb_time_text("created_at")} AS sold, UNNEST(products).product_id AS product_id FROM ordenes
), k AS (SELECT tenant_id, product_id, count(*) FILTER (WHERE sold >= TIMESTAMP '2024-12-02' - INTERVAL {7 * WEEKS_AVERAGED} DAYS) / {WEEKS_AVERAGED}.0::DOUBLE AS forecast
  FROM u WHERE sold < TIMESTAMP '2024-12-02' AND product_id IS NOT NULL GROUP BY ALL)
SELECT k.tenant_id, k.product_id, w.week, k.forecast, count(u.sold) FROM k CROSS JOIN range(1, 5) w(week)
LEFT JOIN u ON u.tenant_id IS NOT DISTINCT FROM k.tenant_id AND u.product_id = k.product_id
  AND u.sold >= TIMESTAMP '2024-12-02' + to_days(CAST(7 * (w.week - 1) AS INTEGER)) AND u.sold < TIMESTAMP '2024-12-02' + to_days(CAST(7 * w.week AS INTEGER))
GROUP BY ALL
"""


def run_recommend_movies(spark: SparkSession, folder: str) -> DataFrame:
    return recommended_movies(*read_tables(spark, folder, "reservas", "horarios", "peliculas"))


def run_forecast_product_units(spark: SparkSession, folder: str) -> DataFrame:
    return product_unit_forecasts(read_table(spark, folder, "ordenes"))
