"""Decoding of type-tagged items into plain values.

A source item is a JSON object from attribute name to a tagged value, a
one-member object whose member name is the type tag:

* ``S`` text; ``N`` a number written as text; ``BOOL`` a boolean;
* ``NULL`` null, whatever its payload;
* ``M`` an object of tagged values; ``L`` a list of tagged values;
* other tags (``SS``, ``NS``, ``B``, ...) are kept as they are, still wrapped.

Two decoders:

* :func:`decode_typed` knows the target columns.  It derives the tagged
  JSON schema from the target ``StructType``, parses with ``from_json``
  and unwraps with column expressions, so it runs in generated code.
  Attributes not in the target are dropped; missing ones give null.
* :func:`plain_json` knows nothing of the shape.  It rewrites each
  item to plain JSON text in Arrow batches on the executors, keeping
  every attribute; mixed lists and attribute names that look like tags
  are fine.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Target types whose values arrive under the N tag.
_NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)
_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def tagged_type(dt: T.DataType) -> T.DataType:
    """The JSON shape under which a value of type ``dt`` arrives tagged."""
    if isinstance(dt, T.StringType):
        return T.StructType([T.StructField("S", T.StringType())])
    if isinstance(dt, _NUMERIC):
        return T.StructType([T.StructField("N", T.StringType())])
    if isinstance(dt, T.BooleanType):
        return T.StructType([T.StructField("BOOL", T.BooleanType())])
    if isinstance(dt, T.StructType):
        inner = T.StructType([T.StructField(f.name, tagged_type(f.dataType)) for f in dt.fields])
        return T.StructType([T.StructField("M", inner)])
    if isinstance(dt, T.ArrayType):
        return T.StructType([T.StructField("L", T.ArrayType(tagged_type(dt.elementType)))])
    raise TypeError(f"no tagged form for {dt}")


def _whole_number(text: Column) -> Column:
    """Integer of number text, exponent forms included, when it has no fraction."""
    exact = text.try_cast("decimal(38,18)")
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def untag(col: Column, dt: T.DataType) -> Column:
    """Plain value of type ``dt`` from its parsed tagged form."""
    if isinstance(dt, T.StringType):
        return col["S"]
    if isinstance(dt, _INTEGRAL):
        return _whole_number(col["N"]).cast(dt)
    if isinstance(dt, _NUMERIC):
        return col["N"].try_cast(dt)
    if isinstance(dt, T.BooleanType):
        return col["BOOL"]
    if isinstance(dt, T.StructType):
        inner = col["M"]
        return F.when(inner.isNotNull(), F.struct(*[untag(inner[f.name], f.dataType).alias(f.name) for f in dt.fields]))
    if isinstance(dt, T.ArrayType):
        return F.transform(col["L"], lambda e: untag(e, dt.elementType))
    raise TypeError(f"no tagged form for {dt}")


def decode_typed(items: DataFrame, target: T.StructType, item_col: str = "item") -> DataFrame:
    """Typed target columns decoded from tagged items, one row per item."""
    tagged = T.StructType([T.StructField(f.name, tagged_type(f.dataType)) for f in target.fields])
    parsed = items.select(F.from_json(F.col(item_col), tagged).alias("_t"))
    return parsed.select(*[untag(F.col("_t")[f.name], f.dataType).alias(f.name) for f in target.fields])


def plain_value(value):
    """Plain JSON value of one tagged value (a small per-value helper)."""
    if not isinstance(value, dict) or len(value) != 1:
        return value
    ((tag, payload),) = value.items()
    if tag == "S" or tag == "BOOL":
        return payload
    if tag == "N":
        return float(payload) if any(c in payload for c in ".eE") else int(payload)
    if tag == "NULL":
        return None
    if tag == "M":
        return {k: plain_value(v) for k, v in payload.items()}
    if tag == "L":
        return [plain_value(v) for v in payload]
    return value


def plain_item(text: str | None) -> str | None:
    """Plain JSON text of a tagged item; null when it cannot be decoded."""
    if text is None:
        return None
    try:
        item = json.loads(text)
        if not isinstance(item, dict):
            return None
        plain = json.dumps({k: plain_value(v) for k, v in item.items()}, ensure_ascii=False, allow_nan=False)
        plain.encode("utf-8")  # fails on half a surrogate pair, which no text file can hold
        return plain
    except (ValueError, TypeError, AttributeError):
        return None


@F.pandas_udf(T.StringType())
def _plain_items(items: pd.Series) -> pd.Series:
    return items.map(plain_item, na_action="ignore")


def plain_json(item: Column | str) -> Column:
    """Column of plain JSON text for each tagged item (null if undecodable)."""
    return _plain_items(F.col(item) if isinstance(item, str) else item)


# The per-value helpers run on executors; ship them with the task so that
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
