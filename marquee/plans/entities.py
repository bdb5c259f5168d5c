"""Entity jobs: validate each lake table against its contract and type it.

Strict jobs take a table as a whole: when any row (for orders, any order
or product element) fails, the job outputs nothing.  Lenient jobs keep the
valid rows and set the others aside with their reasons.  Orders split into
headers (``Ordenes``) and bridge rows (``OrdenesProductos``), one per
product element, carrying the order's id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.time_text import duckdb_time_text, parse_time_text
from marquee.operators.validate import ERRORS, lenient, quarantine_rows, strict
from marquee.schemas import CONTRACTS, ENTITIES, LAKE_DDL, ORDENES, Contract
from marquee.sources.tables import read_table


def _nothing(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def strict_rows(df: DataFrame, contract: Contract) -> DataFrame:
    """Typed rows when the whole table passes, else no rows."""
    checked = strict(df, contract)
    rows = checked.valid()
    return rows if checked.passes() else _nothing(rows)


def strict_children(orders: DataFrame, contract: Contract = ORDENES) -> DataFrame:
    """Bridge rows when every order and element passes, else no rows."""
    checked = strict(orders, contract)
    rows = checked.valid_children()
    return rows if checked.passes() else _nothing(rows)


def validation_summary(lake: dict[str, DataFrame]) -> DataFrame:
    """Per lake table: rows checked, rows failing the contract, and whether it passes."""
    parts = [
        strict(df, CONTRACTS[name])
        .rows.agg(
            F.count(F.lit(1)).alias("rows_checked"),
            F.count_if(F.size(ERRORS) > 0).alias("rows_invalid"),
        )
        .select(F.lit(name).alias("table_name"), "rows_checked", "rows_invalid")
        for name, df in lake.items()
    ]
    summary = reduce(DataFrame.unionByName, parts)
    return summary.withColumn("passed", F.col("rows_invalid") == 0)


def quarantine(lake: dict[str, DataFrame]) -> DataFrame:
    """Every lake row failing its contract, with the failed fields and the row as JSON."""
    parts = [quarantine_rows(lenient(df, CONTRACTS[name]), name) for name, df in lake.items()]
    return reduce(DataFrame.unionByName, parts)


def error_counts(rejected: DataFrame) -> DataFrame:
    """Failing rows per (table, field); a row failing two fields counts for each."""
    return (
        rejected.select("table_name", F.explode("errors").alias("field"))
        .groupBy("table_name", "field")
        .agg(F.count(F.lit(1)).alias("error_rows"))
    )


# Lake columns that hold time text.
TIME_COLUMNS = {
    "usuarios": ("created_at",),
    "peliculas": ("created_at", "release_date"),
    "horarios": ("function_date",),
    "reservas": ("function_date",),
    "ordenes": ("created_at",),
}


def distinct_time_texts(lake: dict[str, DataFrame]) -> DataFrame:
    """Each distinct non-null time text of the lake, parsed or marked invalid.

    Texts are made distinct before parsing, so each is parsed once; the
    distinct runs as a partial aggregate on each side of the shuffle.
    """
    texts = [
        lake[name].select(F.col(c).alias("raw")) for name, cols in TIME_COLUMNS.items() if name in lake for c in cols
    ]
    raw = reduce(DataFrame.unionByName, texts).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", parse_time_text("raw").alias("parsed")).withColumn("valid", F.col("parsed").isNotNull())


def lake_tables(spark, folder: str, names=ENTITIES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


# Jobs over a folder of lake tables.


def _loaded(spark, folder: str, table: str, load: str, entity: str) -> DataFrame:
    """Load one entity into a fresh warehouse; the rows that the table then holds."""
    from marquee.plans import loads

    wh, lake = loads.fresh_warehouse(spark), lake_tables(spark, folder, [entity])
    checked = strict(lake[entity], CONTRACTS[entity])
    wh.create(table, (checked.valid() if table == CONTRACTS[entity].table else checked.valid_children()).schema)
    getattr(loads, load)(spark, lake, wh, [entity])
    return wh.read(table)


def _strict_job(entity: str, name: str):
    def job(spark, folder: str) -> DataFrame:
        return _loaded(spark, folder, CONTRACTS[entity].table, "load_strict", entity)

    job.__name__ = f"run_{name}"
    job.__doc__ = f"Loads {entity} when the whole table passes its contract, else nothing; the table's rows."
    return job


run_etl_users = _strict_job("usuarios", "etl_users")
run_etl_products = _strict_job("productos", "etl_products")
run_etl_movies = _strict_job("peliculas", "etl_movies")
run_etl_showings = _strict_job("horarios", "etl_showings")
run_etl_reservations = _strict_job("reservas", "etl_reservations")
run_etl_orders = _strict_job("ordenes", "etl_orders")


def run_etl_order_products(spark, folder: str) -> DataFrame:
    return _loaded(spark, folder, ORDENES.child_table, "load_strict", "ordenes")


def run_etl_orders_lenient(spark, folder: str) -> DataFrame:
    return _loaded(spark, folder, ORDENES.table, "load_lenient", "ordenes")


def run_etl_order_products_lenient(spark, folder: str) -> DataFrame:
    return _loaded(spark, folder, ORDENES.child_table, "load_lenient", "ordenes")


def run_validate_strict(spark, folder: str) -> DataFrame:
    return validation_summary(lake_tables(spark, folder))


def run_validate_lenient(spark, folder: str) -> DataFrame:
    """Writes the failing rows to a warehouse's quarantine table and returns them."""
    from marquee.plans import loads

    wh = loads.fresh_warehouse(spark)
    wh.append(loads.QUARANTINE, quarantine(lake_tables(spark, folder)))
    return wh.read(loads.QUARANTINE)


def run_validation_error_report(spark, folder: str) -> DataFrame:
    return error_counts(quarantine(lake_tables(spark, folder)))


def run_coerce_time_text(spark, folder: str) -> DataFrame:
    return distinct_time_texts(lake_tables(spark, folder, tuple(TIME_COLUMNS)))


# DuckDB statement of the time-text rule, as an independent statement of it.
COERCE_TIME_TEXT_SQL = f"""
WITH texts AS (
  SELECT created_at AS raw FROM usuarios UNION ALL
  SELECT created_at FROM peliculas UNION ALL
  SELECT release_date FROM peliculas UNION ALL
  SELECT function_date FROM horarios UNION ALL
  SELECT function_date FROM reservas UNION ALL
  SELECT created_at FROM ordenes
), d AS (SELECT DISTINCT raw FROM texts WHERE raw IS NOT NULL)
SELECT raw, parsed, parsed IS NOT NULL AS valid FROM (SELECT raw, {duckdb_time_text("raw")} AS parsed FROM d)
"""


# DuckDB statements of the entity rules, as independent statements of them.
# Each is written from the contract: typed value and failure test per field.

def duckdb_field_checks(contract: Contract) -> tuple[list[str], dict[str, str]]:
    """(typed select items, failure test per field) of a contract, in DuckDB."""
    items, fails = [], {}
    for f in contract.fields:
        typed = duckdb_time_text(f.name) if f.kind == "time" else f.name
        items.append(f"{typed} AS {f.name}")
        fails[f.name] = f"({typed}) IS NULL" if f.required else f"({f.name} IS NOT NULL AND ({typed}) IS NULL)"
    if contract.children:
        c, k = contract.children, contract.child_key
        fails[c] = f"({c} IS NULL OR len(list_filter({c}, lambda e: e IS NULL OR e.{k} IS NULL)) > 0)"
    return items, fails


def duckdb_checked(contract: Contract) -> str:
    """Typed rows of a lake table with a ``bad`` flag."""
    items, fails = duckdb_field_checks(contract)
    kids = f", {contract.children}" if contract.children else ""
    return f"SELECT {', '.join(items)}{kids}, ({' OR '.join(fails.values())}) AS bad FROM {contract.entity}"


def duckdb_strict(contract: Contract) -> str:
    return (
        f"WITH t AS ({duckdb_checked(contract)})\n"
        f"SELECT {', '.join(contract.columns)} FROM t WHERE NOT EXISTS (SELECT 1 FROM t WHERE bad)"
    )


ETL_USERS_SQL = duckdb_strict(CONTRACTS["usuarios"])
ETL_PRODUCTS_SQL = duckdb_strict(CONTRACTS["productos"])
ETL_MOVIES_SQL = duckdb_strict(CONTRACTS["peliculas"])
ETL_SHOWINGS_SQL = duckdb_strict(CONTRACTS["horarios"])
ETL_RESERVATIONS_SQL = duckdb_strict(CONTRACTS["reservas"])
ETL_ORDERS_SQL = duckdb_strict(ORDENES)
ETL_ORDERS_LENIENT_SQL = f"WITH t AS ({duckdb_checked(ORDENES)})\nSELECT {', '.join(ORDENES.columns)} FROM t WHERE NOT bad"
ETL_ORDER_PRODUCTS_SQL = (
    f"WITH t AS ({duckdb_checked(ORDENES)})\n"
    "SELECT t.order_id, e.product_id FROM t, UNNEST(t.products) AS u(e) WHERE NOT EXISTS (SELECT 1 FROM t WHERE bad)"
)
ETL_ORDER_PRODUCTS_LENIENT_SQL = (
    f"WITH t AS ({duckdb_checked(ORDENES)})\n"
    "SELECT t.order_id, e.product_id FROM t, UNNEST(t.products) AS u(e) WHERE NOT bad"
)
VALIDATE_STRICT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_checked, count(*) FILTER (WHERE bad) AS rows_invalid, "
    f"count(*) FILTER (WHERE bad) = 0 AS passed FROM ({duckdb_checked(c)})"
    for name, c in CONTRACTS.items()
)
VALIDATION_ERROR_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{field}' AS field, count(*) AS error_rows FROM {name} WHERE {test} HAVING count(*) > 0"
    for name, c in CONTRACTS.items()
    for field, test in duckdb_field_checks(c)[1].items()
)


def _duckdb_rejected(entity: str) -> str:
    c = CONTRACTS[entity]
    _, fails = duckdb_field_checks(c)
    names = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in sorted(fails.items()))
    return (
        f"SELECT '{entity}' AS table_name, CAST({LAKE_DDL[entity].split()[0]} AS VARCHAR) AS row_key, "
        f"list_sort(list_filter([{names}], lambda x: x IS NOT NULL)) AS errors, to_json(r) AS row_json "
        f"FROM {entity} r WHERE {' OR '.join(fails.values())}"
    )


# Quarantine rows; row_json is JSON text whose format is free, so it is
# compared after parsing.
VALIDATE_LENIENT_SQL = "\nUNION ALL\n".join(_duckdb_rejected(e) for e in CONTRACTS)
