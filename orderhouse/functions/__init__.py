"""Column expressions shared by the plans. All are built-in Spark expressions (codegen'd)."""

from orderhouse.functions.columns import (
    as_money,
    date_sk,
    iso_weekday,
    line_value,
    month_start,
    normal_email,
    plain_id_text,
    timestamp_ntz,
    date_lit,
    title_first_letter,
)

__all__ = [
    "as_money",
    "date_lit",
    "date_sk",
    "iso_weekday",
    "line_value",
    "month_start",
    "normal_email",
    "plain_id_text",
    "timestamp_ntz",
    "title_first_letter",
]
