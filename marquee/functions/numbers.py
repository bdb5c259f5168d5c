"""Coercion of number text, for results that carry every value as text.

Integers accept optional surrounding spaces, a sign, and an all-zero
fraction (``' 3 '``, ``'-1'``, ``'3.0'``); they reject other fractions,
exponents, empty text and values beyond 64 bits.  Numbers accept decimal
and exponent forms, ``nan`` and ``inf``/``infinity`` (any case, optional
sign); they reject suffixes such as ``1.5d`` or ``2f``, hexadecimal and
empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^\s*[+-]?\d+(\.0+)?\s*$"
NUMBER_PATTERN = r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"


def integer_from_text(text: Column) -> Column:
    """``bigint`` of an integer text, or null when it is not accepted."""
    digits = F.regexp_extract(text, r"^\s*([+-]?\d+)(?:\.0+)?\s*\z", 1)
    return F.when(text.rlike(INTEGER_PATTERN), digits.try_cast("bigint"))


# Spark's cast reads "nan" but not "+nan" or "-nan"; a sign on NaN means nothing.
SIGNED_NAN_PATTERN = r"^\s*[+-]?(?i:nan)\s*$"


def number_from_text(text: Column) -> Column:
    """``double`` of a number text, or null when it is not accepted."""
    value = F.when(text.rlike(SIGNED_NAN_PATTERN), F.lit(float("nan"))).otherwise(F.trim(text).try_cast("double"))
    return F.when(text.rlike(NUMBER_PATTERN), value)
