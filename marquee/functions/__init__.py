"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from marquee.functions.money import as_double, money, money_total
from marquee.functions.numbers import integer_from_text, number_from_text
from marquee.functions.time_text import parse_time_text

__all__ = ["parse_time_text", "integer_from_text", "number_from_text", "money", "money_total", "as_double"]
