"""Money, calendar and text expressions.

Money is computed in exact decimals, never doubles: a price is ``decimal(10,2)`` and a line
value ``price * quantity`` stays decimal; report sums are returned as ``decimal(38,2)``.
Timestamps are zone-free (``timestamp_ntz``) end to end, so results never depend on the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_value(price: str | Column = "price", quantity: str | Column = "quantity") -> Column:
    """Exact ``price * quantity``; NULL when either is NULL."""
    return _c(price) * _c(quantity)


def as_money(col: str | Column) -> Column:
    """Report money column type."""
    return _c(col).cast(MONEY_TYPE)


def month_start(ts: str | Column) -> Column:
    """Midnight of the first day of the month of a zone-free timestamp, still zone-free."""
    return F.trunc(F.to_date(_c(ts)), "month").cast("timestamp_ntz")


def date_sk(d: str | Column) -> Column:
    """Calendar key ``yyyymmdd`` as int, e.g. 20240229."""
    d = F.to_date(_c(d))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: str | Column) -> Column:
    """ISO weekday: Monday 1 to Sunday 7."""
    return (F.weekday(F.to_date(_c(d))) + 1).cast("int")


def plain_id_text(col: str | Column) -> Column:
    """A numeric id written as plain decimal text, the form business keys take."""
    return _c(col).cast("bigint").cast("string")


def normal_email(col: str | Column) -> Column:
    """Email normal form: surrounding white space removed, lower case; NULL stays NULL."""
    return F.lower(F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", ""))


def title_first_letter(col: str | Column) -> Column:
    """Trim, then upper-case the first letter and lower-case the rest ('outdoor ' -> 'Outdoor')."""
    t = F.trim(_c(col))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def timestamp_ntz(value: str | _dt.datetime) -> Column:
    """A zone-free timestamp literal."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value: str | _dt.date) -> Column:
    return F.lit(str(value)).cast("date")
