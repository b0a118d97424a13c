"""Shared column expressions: bands, seasons, money and text formatting.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
MONEY_SUM = T.DecimalType(28, 4)
MONEY_2DP = T.DecimalType(28, 2)

# Customer age bands, inclusive; everything else (under 18, over 50, unknown) is '50+'.
AGE_BANDS = ["18-25", "26-35", "36-50", "50+"]

# Seasons by month of the order date, in display order.
SEASONS = ["Winter", "Spring", "Summer", "Autumn"]


def age_band(age: Column) -> Column:
    """'18-25', '26-35', '36-50', else '50+' (null and under-18 ages included)."""
    return (F.when(age.between(18, 25), F.lit("18-25"))
            .when(age.between(26, 35), F.lit("26-35"))
            .when(age.between(36, 50), F.lit("36-50"))
            .otherwise(F.lit("50+")))


def season(order_date: Column) -> Column:
    """Winter Dec-Feb, Spring Mar-May, Summer Jun-Aug, Autumn Sep-Nov."""
    m = F.month(order_date)
    return (F.when(m.isin(12, 1, 2), F.lit("Winter"))
            .when(m.isin(3, 4, 5), F.lit("Spring"))
            .when(m.isin(6, 7, 8), F.lit("Summer"))
            .otherwise(F.lit("Autumn")))


def season_order(season_col: Column) -> Column:
    """Sort key that puts seasons in calendar display order."""
    return F.array_position(F.array(*[F.lit(s) for s in SEASONS]), season_col)


def money_sum(col: Column) -> Column:
    """Sum of a money column as decimal(28,4), 0 over no rows."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def month_text(order_date: Column) -> Column:
    return F.date_format(order_date, "yyyy-MM")


def is_active(is_deleted: Column) -> Column:
    """A dataset counts as active unless its deleted flag is true (null is active)."""
    return ~F.coalesce(is_deleted, F.lit(False))
