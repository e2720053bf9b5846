"""What the columns of tables hold: missing, repeated, padded and over-long values, and their range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Types whose values are equal exactly when their texts are, so that they can be counted as they are.
EXACT = (T.IntegralType, T.DecimalType, T.DateType, T.TimestampNTZType, T.BooleanType)
PADDED = r"\A[ \t\r\n]|[ \t\r\n]\z"


def value_text(value: Column, kind: T.DataType) -> Column:
    """A value as text, different for different values; timestamps always show six decimals."""
    if isinstance(kind, T.ArrayType):
        return F.to_json(value)
    text = value.cast("string")
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        return F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
    return text


def _summary(name: str, table: DataFrame) -> DataFrame:
    """One row per column with all that a single pass without a shuffle of values can tell."""
    def column(field: T.StructField) -> Column:
        value, kind = F.col(f"`{field.name}`"), field.dataType
        text, ranked = isinstance(kind, T.StringType), not isinstance(kind, T.ArrayType)
        none = F.lit(None).cast("string")
        return F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"), F.count_if(value.isNull()).alias("nulls"),
            (value_text(F.min(value), kind) if ranked else none).alias("min_value"),
            (value_text(F.max(value), kind) if ranked else none).alias("max_value"),
            (F.max(F.char_length(value)) if text else F.lit(None)).cast("int").alias("longest"),
            (F.count_if(F.regexp_like(value, F.lit(PADDED))) if text else F.lit(None)).cast("bigint").alias("padded"))

    return table.agg(F.array(*map(column, table.schema.fields)).alias("_columns")).select(F.inline("_columns"))


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    """For each column, how many rows hold each non-null value."""
    same_type: dict[str, list[DataFrame]] = {}
    names = [(name, field.name) for name, table in tables.items() for field in table.schema.fields]
    for name, table in tables.items():
        cells: dict[str, list[Column]] = {}
        for field in table.schema.fields:
            value, exact = F.col(f"`{field.name}`"), isinstance(field.dataType, EXACT)
            cells.setdefault(field.dataType.simpleString() if exact else "string", []).append(F.struct(
                F.lit(names.index((name, field.name))).alias("_column"),
                (value if exact else value_text(value, field.dataType)).alias("value")))
        for kind, columns in cells.items():
            same_type.setdefault(kind, []).append(table.select(F.inline(F.array(*columns))).where("value is not null"))
    counts = reduce(DataFrame.unionByName, (
        reduce(DataFrame.unionByName, values).groupBy("_column", "value").agg(F.count(F.lit(1)).alias("_rows")).select("_column", "_rows")
        for values in same_type.values()))
    name = F.array(*(F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name")) for t, c in names))
    return counts.groupBy("_column").agg(F.count(F.lit(1)).alias("distinct_values"), F.max("_rows").alias("top_count")).select(
        name[F.col("_column")].alias("_name"), "distinct_values", "top_count").select("_name.*", "distinct_values", "top_count")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: row_count, nulls, distinct_values, top_count (rows with the commonest
    value), min_value, max_value, longest and padded.

    Distinct values are counted exactly. They are first counted one by one, where each task adds up its own
    rows before the shuffle, so a value that fills half a table costs no more than a rare one. Columns of each
    type are counted by themselves: a task then holds fewer values at once, and numbers and times take less room than texts.
    """
    summaries = reduce(DataFrame.unionByName, (_summary(*t) for t in tables.items()))
    column = ["table_name", "column_name"]
    return summaries.join(_counts(tables), column, "left").select(
        *column, "row_count", "nulls", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("distinct_values", "top_count")),
        "min_value", "max_value", "longest", "padded")
