"""Validation of rows against an entity contract.

A contract (see :mod:`marquee.schemas`) lists each field's kind and whether
it is required.  Checking a DataFrame adds, in one narrow projection:

* the typed value of every field (text unchanged, integers and numbers
  coerced, time text parsed to ``timestamp_ntz``);
* ``_errors``: the sorted names of the fields that failed.  A required
  field fails when its value is absent or null; any field fails when its
  stored value is present but cannot be coerced, even an optional one.

Inputs may be the typed lake tables or all-text results: text columns are
coerced with the same rules, so both paths give the same rows.

Strict use (:func:`strict`) takes a table as a whole: it passes only when
no row fails.  Lenient use (:func:`lenient`) keeps the valid rows and sets
the others aside with their reasons.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.numbers import integer_from_text, number_from_text
from marquee.functions.time_text import parse_time_text
from marquee.operators.nested import parse_json_objects, to_json_text
from marquee.schemas import INTEGER, NUMBER, PRODUCT_ELEMENT, TEXT, TIME, Contract

ERRORS = "_errors"


def _typed(df: DataFrame, name: str, kind: str) -> tuple[Column, Column]:
    """(stored value, typed value) of one field; an absent column is null."""
    if name not in df.columns:
        return F.lit(None), F.lit(None).cast(_spark_type(kind))
    stored = F.col(name)
    dtype = df.schema[name].dataType
    text = isinstance(dtype, T.StringType)
    if kind == TEXT:
        return stored, stored if text else stored.cast("string")
    if kind == INTEGER:
        return stored, integer_from_text(stored) if text else stored.try_cast("bigint")
    if kind == NUMBER:
        return stored, number_from_text(stored) if text else stored.try_cast("double")
    if kind == TIME:
        return stored, parse_time_text(stored if text else stored.cast("string"))
    raise ValueError(f"unknown field kind {kind}")


def _spark_type(kind: str) -> str:
    return {TEXT: "string", INTEGER: "bigint", NUMBER: "double", TIME: "timestamp_ntz"}[kind]


def _children(df: DataFrame, contract: Contract) -> Column:
    """The child array, parsed from JSON text when it arrives as text."""
    name = contract.children
    if name not in df.columns:
        return F.lit(None).cast(T.ArrayType(PRODUCT_ELEMENT))
    if isinstance(df.schema[name].dataType, T.StringType):
        return parse_json_objects(F.col(name), PRODUCT_ELEMENT)
    return F.col(name)


def check(df: DataFrame, contract: Contract, keep_raw: bool = False) -> DataFrame:
    """Typed contract columns plus the ``_errors`` list of failed field names.

    With ``keep_raw`` the stored row is kept as ``_raw`` (a struct of the
    input columns) for quarantine output.  For a parent with children, the
    child array is kept (typed) under its own name; a null array, a null
    element or an element without its key all fail the children field.
    """
    typed = {}
    failed = {}
    for f in contract.fields:
        stored, value = _typed(df, f.name, f.kind)
        typed[f.name] = value
        missing = value.isNull()
        failed[f.name] = missing if f.required else (stored.isNotNull() & missing)
    cols = [typed[f.name].alias(f.name) for f in contract.fields]
    if contract.children:
        kids = _children(df, contract)
        key = contract.child_key
        failed[contract.children] = kids.isNull() | F.exists(kids, lambda e: e.isNull() | e[key].isNull())
        cols.append(kids.alias(contract.children))
    errors = F.array_compact(F.array(*[F.when(failed[n], F.lit(n)) for n in sorted(failed)]))
    cols.append(errors.alias(ERRORS))
    if keep_raw:
        cols.append(F.struct(*[F.col(c) for c in df.columns]).alias("_raw"))
    return df.select(*cols)


def is_valid() -> Column:
    return F.size(F.col(ERRORS)) == 0


@dataclass
class Checked:
    """A checked table: typed rows with their errors, and the contract."""

    rows: DataFrame
    contract: Contract

    def valid(self) -> DataFrame:
        """Typed parent rows that pass, in contract column order."""
        return self.rows.where(is_valid()).select(*self.contract.columns)

    def invalid(self) -> DataFrame:
        return self.rows.where(~is_valid())

    def valid_children(self) -> DataFrame:
        """(parent key, child key) rows of the passing parents, one per element."""
        c = self.contract
        return (
            self.rows.where(is_valid())
            .select(c.parent_key, F.explode(c.children).alias("_child"))
            .select(c.parent_key, F.col(f"_child.{c.child_key}").alias(c.child_key))
        )

    def passes(self) -> bool:
        """Whether no row fails; stops at the first failing row found."""
        return self.invalid().isEmpty()


def strict(df: DataFrame, contract: Contract) -> Checked:
    return Checked(check(df, contract), contract)


def lenient(df: DataFrame, contract: Contract) -> Checked:
    return Checked(check(df, contract, keep_raw=True), contract)


def quarantine_rows(checked: Checked, table_name: str) -> DataFrame:
    """Rejected rows: table name, the row's first stored column, reasons, and the row as JSON."""
    key = checked.contract.key
    return checked.invalid().select(
        F.lit(table_name).alias("table_name"),
        F.col(f"_raw.{key}").cast("string").alias("row_key"),
        F.col(ERRORS).alias("errors"),
        to_json_text("_raw").alias("row_json"),
    )
