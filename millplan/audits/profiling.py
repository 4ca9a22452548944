"""Basic table profiling: column completeness and a preview of the last rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from millplan.functions.quantities import nan_to_null


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its data type, row count and non-null count, computed in a single pass."""

    def profile_column(column_no: int, field: StructField) -> Column:
        column = df[column_no - 1]
        normalized = (
            nan_to_null(column)
            if isinstance(field.dataType, (DoubleType, FloatType))
            else column
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(column_no).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(normalized).alias("non_null_count"),
        )

    profiles = F.array(
        *(
            profile_column(column_no, field)
            for column_no, field in enumerate(df.schema, 1)
        )
    )
    return df.agg(profiles.alias("columns")).select(F.inline("columns"))


def get_last_rows(df: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return the last ``count`` rows in ascending order, numbered from 1. Each task emits at most that many rows."""
    tail = df.orderBy(*map(F.desc, order_by)).limit(count)
    return tail.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )
