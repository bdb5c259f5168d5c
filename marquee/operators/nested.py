"""Nested columns to JSON text and back.

Results and relational loads carry an order's products as JSON text.
Serialising keeps every element as an object with explicit null members;
parsing is strict about shape, since a loader assigns into elements by
member name: anything but an array of objects whose members have the
declared kinds becomes null, so validation can reject that row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Variant kinds (as schema_of_variant names them) accepted for each declared type.
INTEGRAL_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_KINDS = INTEGRAL_KINDS + ("FLOAT", "DOUBLE")


def to_json_text(col: Column | str) -> Column:
    """JSON text of a nested value; null members are written, null stays null."""
    col = F.col(col) if isinstance(col, str) else col
    return F.to_json(col, {"ignoreNullFields": "false"})


def _kind_fits(kind: Column, data_type: T.DataType) -> Column:
    """A member's variant kind fits its declared type (absent and null always do)."""
    absent = kind.isNull() | (kind == "VOID")
    if isinstance(data_type, T.StringType):
        return absent | (kind == "STRING")
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return absent | kind.isin(*INTEGRAL_KINDS)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return absent | kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL(")
    if isinstance(data_type, T.BooleanType):
        return absent | (kind == "BOOLEAN")
    raise TypeError(f"unsupported member type {data_type}")


def parse_json_objects(text: Column | str, element: T.StructType) -> Column:
    """Array of ``element`` structs parsed from JSON text.

    Empty text, ``[]`` and ``{}`` give an empty array.  A JSON array whose
    every element is an object with members of the declared kinds gives
    its elements in order, missing members null.  Null text, malformed
    text and any other JSON value give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.try_parse_json(text)
    items = F.try_variant_get(parsed, "$", "array<variant>")

    def well_formed(e: Column) -> Column:
        ok = F.schema_of_variant(e).startswith("OBJECT<")
        for f in element.fields:
            ok = ok & _kind_fits(F.schema_of_variant(F.variant_get(e, f"$.{f.name}", "variant")), f.dataType)
        return ok

    def convert(e: Column) -> Column:
        return F.struct(
            *[F.try_variant_get(e, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in element.fields]
        )

    empty = F.array().cast(T.ArrayType(element))
    return (
        F.when(text == "", empty)
        .when(F.schema_of_variant(parsed) == "OBJECT<>", empty)
        .when(F.forall(items, well_formed), F.transform(items, convert))
    )
