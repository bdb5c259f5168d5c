"""Exact sums of money.

Prices and totals are stored as doubles, so a floating-point sum would
depend on the order rows reach the aggregate.  Amounts are therefore summed
as whole numbers: those below a million in whole cents as cents, all others
as a whole part and units of 1e-18.  Such sums can be weighted and added up
again, and the total is rounded once, at the end, to a double.

A total that meets a value of 25 digits or more, NaN or an infinity is the plain
floating-point sum instead, as a SQL engine summing doubles gives it (NaN
stays NaN), rather than failing the job or dropping the row.

The rule is written as SQL text, which DataFrame jobs and views share.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six decimal places hold any price written in cents or mills exactly.
MONEY = "decimal(28,6)"


def money(col: Column) -> Column:
    """The value as a money decimal; null when it is null or no such decimal holds it."""
    return col.try_cast(MONEY)


def unfit(col: Column) -> Column:
    """Whether a present value is one that no money decimal holds."""
    return col.isNotNull() & money(col).isNull()


def money_sums(amount: str) -> dict[str, str]:
    """SQL aggregates, by name, from which the total of an amount follows; ``amount`` is a double in SQL."""
    in_cents = f"(abs({amount}) < 1e6D AND rint({amount} * 100) / 100 = {amount})"
    fine = f"try_cast({amount} AS DECIMAL(38,18))"
    return {
        "cents": f"sum(CASE WHEN {in_cents} THEN CAST(rint({amount} * 100) AS BIGINT) END)",
        "whole": f"sum(CASE WHEN NOT {in_cents} THEN coalesce(try_cast(floor({fine}) AS DECIMAL(25,0)), try_cast({amount} AS DECIMAL(25,0))) END)",
        "units": f"sum(CASE WHEN NOT {in_cents} THEN CAST(CAST(pmod({fine}, 1BD) AS DECIMAL(18,18)) * 1000000000000000000BD AS DECIMAL(19,0)) END)",
        "floating": f"sum({amount})",
        "priced": f"count({amount})",
        "beyond": f"count_if(NOT {in_cents} AND try_cast({amount} AS DECIMAL(25,0)) IS NULL)",
    }


def total_of(sums: dict[str, str]) -> str:
    """SQL of the total, a double, from SQL of the sums that :func:`money_sums` names; null when nothing was summed."""
    cents = f"coalesce({sums['cents']}, 0)"
    units = f"(coalesce({sums['units']}, 0BD) + CAST({cents} % 100 AS DECIMAL(3,0)) * 10000000000000000BD)"
    whole = f"(coalesce({sums['whole']}, 0BD) + {cents} div 100 + {units} div 1000000000000000000BD)"
    rest = f"CAST(CAST({units} % 1000000000000000000BD AS DECIMAL(19,0)) * 0.000000000000000001BD AS DECIMAL(19,18))"
    # Beside a whole part of more than 18 digits, decimals do not show in a double.
    exact = f"coalesce(CAST(try_cast({whole} AS DECIMAL(18,0)) + {rest} AS DOUBLE), CAST({whole} AS DOUBLE))"
    return f"CASE WHEN {sums['beyond']} > 0 THEN {sums['floating']} WHEN {sums['priced']} > 0 THEN {exact} END"


def weighted(sums: dict[str, str], weight: str) -> dict[str, str]:
    """SQL aggregates that add up sums of groups, each as often as its integer ``weight`` says; columns are named as the sums."""
    times = {name: f"CAST({weight} AS DECIMAL(15,0)) * {name}" for name in ("cents", "whole", "units")}
    times |= {name: f"{weight} * {name}" for name in ("floating", "priced", "beyond")}
    return {name: f"sum({times[name]})" for name in sums}


def money_total_sql(amount: str) -> str:
    """SQL of the total of a column of doubles, exact but for its one rounding to a double."""
    return total_of(money_sums(amount))


def money_total(amount: str) -> Column:
    """The same total as a column expression; ``amount`` names a column or field."""
    return F.expr(money_total_sql(amount))


def as_double(col: Column) -> Column:
    return col.cast("double")
