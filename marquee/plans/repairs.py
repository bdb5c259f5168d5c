"""Reservations whose showing is unknown, led back to the showing they were made for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.time_text import duckdb_time_text, parse_time_text
from marquee.plans.customers import plain_key
from marquee.session import work_dir
from marquee.sources.tables import read_tables

#: What a booked title may have after the movie's own: a last part in parentheses, such as " (doblada)".
TITLE_SUFFIX = r" \([^()]*\)\z"


def repaired_reservations(reservations: DataFrame, showings: DataFrame, movies: DataFrame) -> DataFrame:
    """All reservations, with a new ``schedule_id`` where exactly one showing fits a broken one.

    A reservation is broken when its tenant has no showing with its id.  A
    showing of the tenant fits when it starts in the same minute and, where a
    title was booked, shows a movie of that title.  Two more columns describe
    broken reservations: ``booked_schedule_id``, the id as booked, and
    ``candidates``, the number of showings that fit, which is null for the others.

    Showings are looked up once for each different tenant, minute and title,
    however many reservations share them.
    """
    minute = F.date_trunc("minute", parse_time_text("function_date")).cast("timestamp_ntz").alias("minute")
    shown = showings.select(plain_key("tenant_id").alias("tenant"), "schedule_id", "movie_id", minute).where("schedule_id IS NOT NULL")
    titles = movies.select(plain_key("tenant_id").alias("tenant"), "movie_id", F.lower("titulo").alias("title")).where("title IS NOT NULL").distinct()
    slots = shown.where("minute IS NOT NULL")
    titled = slots.join(titles, ["tenant", "movie_id"]).select("tenant", "minute", "title", "schedule_id")
    slots = slots.select("tenant", "minute", F.lit(None).cast("string").alias("title"), "schedule_id").union(titled)

    known = shown.select(F.col("tenant").alias("_tenant"), F.col("schedule_id").alias("_schedule")).distinct()
    booked = reservations.withColumns({"_of": plain_key("tenant_id"), "_minute": minute, "_title": F.lower("movie_title")})
    booked = booked.join(known, (F.col("_of") == F.col("_tenant")) & (F.col("schedule_id") == F.col("_schedule")), "left")
    booked = booked.withColumn("_broken", F.col("_schedule").isNull()).drop("_tenant", "_schedule")

    wanted = booked.where("_broken AND _minute IS NOT NULL").select(F.col("_of").alias("tenant"), F.col("_minute").alias("minute"), "_title").distinct()
    forms = F.array_distinct(F.array("_title", F.regexp_replace("_title", TITLE_SUFFIX, "")))
    wanted = wanted.withColumn("form", F.explode(forms))
    fits = wanted.alias("w").join(slots.alias("s"), F.expr("w.tenant = s.tenant AND w.minute = s.minute AND w.form <=> s.title"))
    fits = fits.groupBy(F.col("w.tenant").alias("f_tenant"), F.col("w.minute").alias("f_minute"), F.col("_title").alias("f_title")).agg(
        F.count_distinct("schedule_id").alias("f_count"), F.min("schedule_id").alias("f_schedule"))

    placed = booked.join(fits, F.expr("_broken AND _of = f_tenant AND _minute = f_minute AND _title <=> f_title"), "left")
    new = F.when(F.col("f_count") == 1, F.col("f_schedule"))
    columns = [F.coalesce(new, "schedule_id").alias(c) if c == "schedule_id" else F.col(c) for c in reservations.columns]
    return placed.select(
        *columns, F.when(F.col("_broken"), F.col("schedule_id")).alias("booked_schedule_id"), F.when(F.col("_broken"), F.coalesce("f_count", F.lit(0))).alias("candidates"))


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per broken reservation: its id as booked, how many showings fit, and the new id if one does."""
    return repaired.where("candidates IS NOT NULL").select(
        "reservation_id", "tenant_id", F.col("booked_schedule_id").alias("schedule_id"), "candidates",
        F.when(F.col("candidates") == 1, F.col("schedule_id")).alias("new_schedule_id"))


REPAIR_RESERVATIONS_SQL = f"""
WITH h AS (
  SELECT DISTINCT lower(trim(tenant_id, ' ')) AS t, schedule_id AS s, movie_id AS m, date_trunc('minute', {duckdb_time_text("function_date")}) AS at FROM horarios
), p AS (SELECT DISTINCT lower(trim(tenant_id, ' ')) AS t, movie_id AS m, lower(titulo) AS title FROM peliculas),
r AS (
  SELECT row_number() OVER () AS n, *, lower(trim(tenant_id, ' ')) AS t, date_trunc('minute', {duckdb_time_text("function_date")}) AS at, lower(movie_title) AS title FROM reservas
), b AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.t = r.t AND h.s = r.schedule_id)),
c AS (
  SELECT b.n, count(DISTINCT h.s) AS found, min(h.s) AS s FROM b JOIN h ON h.t = b.t AND h.at = b.at LEFT JOIN p ON p.t = h.t AND p.m = h.m
  WHERE b.title IS NULL OR p.title = b.title OR p.title = regexp_replace(b.title, ' \\([^()]*\\)$', '')
  GROUP BY b.n
)
SELECT reservation_id, tenant_id, schedule_id, coalesce(found, 0), CASE WHEN found = 1 THEN s END FROM b LEFT JOIN c USING (n)
"""


def run_repair_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the repaired table of all reservations and reports the broken ones."""
    path = f"{work_dir(spark, 'repairs')}/reservas.parquet"
    repaired_reservations(*read_tables(spark, folder, "reservas", "horarios", "peliculas")).write.parquet(path)
    return repair_report(spark.read.parquet(path))
