"""Contract validation against a plain-Python statement of the same rules.

The rules are restated here row by row, without Spark, and applied to the
odd test tables (nulls, repeated rows, unparseable times, broken arrays).
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import Row

from marquee.operators.validate import check, lenient, strict
from marquee.plans import entities as E
from marquee.schemas import CONTRACTS, LAKE_DDL, ORDENES, TIME, USUARIOS
from tests.conftest import assert_same_rows, data_folder

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(?:Z|[+-]\d{2}:\d{2})?)?\Z", re.ASCII)


def parse_time(text):
    if text is None:
        return None
    m = ISO.match(text)
    if m:
        y, mo, d, h, mi, s, f = m.groups()
        try:
            return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((f or "0").ljust(6, "0")))
        except ValueError:
            return None
    if re.fullmatch(r"\d+", text, re.ASCII):
        try:
            return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(text))
        except OverflowError:
            return None
    return None


def errors_of(row: Row, contract) -> list[str]:
    failed = []
    for f in contract.fields:
        value = row[f.name]
        if f.kind == TIME:
            parsed = parse_time(value)
            bad = parsed is None and (f.required or value is not None)
        else:
            bad = f.required and value is None
        if bad:
            failed.append(f.name)
    if contract.children:
        kids = row[contract.children]
        if kids is None or any(e is None or e[contract.child_key] is None for e in kids):
            failed.append(contract.children)
    return sorted(failed)


@pytest.mark.parametrize("entity", sorted(CONTRACTS))
def test_errors_match_plain_rules(spark, entity):
    df = spark.read.parquet(f"{data_folder('odd')}/{entity}.parquet")
    contract = CONTRACTS[entity]
    want = Counter(tuple(errors_of(r, contract)) for r in df.collect())
    got = Counter(tuple(r._errors) for r in check(df, contract).select("_errors").collect())
    assert got == want


def test_time_rule_matches_plain_rule(spark):
    folder = data_folder("odd")
    got = {r.raw: r.parsed for r in E.run_coerce_time_text(spark, folder).collect()}
    assert got and all(parse_time(raw) == parsed for raw, parsed in got.items())


def test_summary_and_quarantine_agree(spark):
    lake = E.lake_tables(spark, data_folder("odd"))
    summary = {r.table_name: (r.rows_checked, r.rows_invalid, r.passed) for r in E.validation_summary(lake).collect()}
    rejected = Counter(r.table_name for r in E.quarantine(lake).select("table_name").collect())
    for name, (checked, invalid, passed) in summary.items():
        assert checked == lake[name].count()
        assert invalid == rejected.get(name, 0)
        assert passed == (invalid == 0)
    report = {(r.table_name, r.field): r.error_rows for r in E.error_counts(E.quarantine(lake)).collect()}
    assert sum(report.values()) >= sum(rejected.values())


def test_strict_table_is_all_or_nothing(spark):
    # Made-up users for the test; the second has an unparseable sign-up time.
    good = spark.createDataFrame([("a@x", "T1", "Ana ", "2024-01-01")], LAKE_DDL["usuarios"])
    bad = good.unionByName(spark.createDataFrame([("b@x", "T1", "Bea", "01/02/2024")], LAKE_DDL["usuarios"]))
    assert [tuple(r) for r in E.strict_rows(good, USUARIOS).collect()] == [("a@x", "T1", "Ana ", dt.datetime(2024, 1, 1))]
    assert E.strict_rows(bad, USUARIOS).count() == 0
    assert strict(bad, USUARIOS).passes() is False
    assert lenient(bad, USUARIOS).valid().count() == 1


def test_optional_time_present_but_unparseable_fails(spark):
    df = spark.createDataFrame(
        [("O1", "a", "T1", None, 1.0, []), ("O2", "a", "T1", "ayer", 1.0, []), ("O3", "a", "T1", "", 1.0, [])],
        LAKE_DDL["ordenes"],
    )
    errors = {r.order_id: r._errors for r in check(df, ORDENES).collect()}
    assert errors == {"O1": [], "O2": ["created_at"], "O3": ["created_at"]}


def test_orders_with_broken_elements(spark):
    # Made-up orders for the test: null array, null element, element without id.
    df = spark.createDataFrame(
        [
            ("O1", "a", "T1", None, 1.0, [("P1", "x", 1.0)]),
            ("O2", "a", "T1", None, 1.0, None),
            ("O3", "a", "T1", None, 1.0, [None]),
            ("O4", "a", "T1", None, None, [(None, "x", 1.0)]),
        ],
        LAKE_DDL["ordenes"],
    )
    checked = lenient(df, ORDENES)
    assert [r.order_id for r in checked.valid().collect()] == ["O1"]
    assert [tuple(r) for r in checked.valid_children().collect()] == [("O1", "P1")]
    errors = {r.order_id: r._errors for r in checked.invalid().collect()}
    assert errors == {"O2": ["products"], "O3": ["products"], "O4": ["products", "total_price"]}


def test_text_input_coerces_like_typed_input(spark):
    text = spark.createDataFrame(
        [("S1", "M1", "T1", " 3 ", "2024-03-01"), ("S2", "M1", "T1", "3.0", "2024-03-01"), ("S3", "M1", "T1", "3.5", "2024-03-01")],
        "schedule_id string, movie_id string, tenant_id string, available_seats string, function_date string",
    )
    rows = {r.schedule_id: (r.available_seats, r._errors) for r in check(text, CONTRACTS["horarios"]).collect()}
    assert rows == {"S1": (3, []), "S2": (3, []), "S3": (None, ["available_seats"])}


STATEMENTS = [
    (E.run_etl_users, E.ETL_USERS_SQL),
    (E.run_etl_products, E.ETL_PRODUCTS_SQL),
    (E.run_etl_movies, E.ETL_MOVIES_SQL),
    (E.run_etl_showings, E.ETL_SHOWINGS_SQL),
    (E.run_etl_reservations, E.ETL_RESERVATIONS_SQL),
    (E.run_etl_orders, E.ETL_ORDERS_SQL),
    (E.run_etl_order_products, E.ETL_ORDER_PRODUCTS_SQL),
    (E.run_etl_orders_lenient, E.ETL_ORDERS_LENIENT_SQL),
    (E.run_etl_order_products_lenient, E.ETL_ORDER_PRODUCTS_LENIENT_SQL),
    (E.run_validate_strict, E.VALIDATE_STRICT_SQL),
    (E.run_validation_error_report, E.VALIDATION_ERROR_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", STATEMENTS, ids=[j.__name__ for j, _ in STATEMENTS])
def test_entity_job_matches_sql(spark, lake, job, sql):
    folder, con = lake
    assert_same_rows(job(spark, folder), con.execute(sql).fetchall())


def test_quarantine_matches_sql(spark, lake):
    """validate_lenient against its DuckDB statement; row JSON compared parsed."""
    import json

    def norm(rows):
        return Counter((t, k, tuple(e), json.dumps(json.loads(j), sort_keys=True)) for t, k, e, j in rows)

    folder, con = lake
    assert norm(E.run_validate_lenient(spark, folder).collect()) == norm(con.execute(E.VALIDATE_LENIENT_SQL).fetchall())
