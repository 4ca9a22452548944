"""Column helpers for decimal quantities.

Quantities stay decimals until they are reported, because a balance of exactly zero counts as covered
and floating-point error could flip that result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

QUANTITY_TYPE = DecimalType(18, 3)
TOTAL_TYPE = DecimalType(38, 3)


def or_zero(quantity: Column | str) -> Column:
    """Replace null quantities with 0."""
    return F.zeroifnull(quantity)


def total(quantity: Column | str) -> Column:
    """Sum a quantity over a group, returning 0 if there are no non-null values."""
    return or_zero(F.sum(quantity))


def floor_at_zero(quantity: Column) -> Column:
    """Clamp negative quantities to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(quantity < 0, 0).otherwise(quantity)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.when(~F.isnan(value), value)


def is_valid_size(size: Column) -> Column:
    """Check whether a measured size is finite and positive."""
    return (size > 0) & (size < float("inf"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type used for reported results."""
    return _cast_decimals(df, "double")


def widen_decimals(df: DataFrame) -> DataFrame:
    """Cast every decimal column to ``TOTAL_TYPE`` so that all versions of a stored table share a schema."""
    return _cast_decimals(df, TOTAL_TYPE.simpleString())


def _cast_decimals(df: DataFrame, target_type: str) -> DataFrame:
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        df.withColumns(
            {
                name: F.expr(f"CAST(`{name}` AS {target_type})")
                for name in decimal_columns
            }
        )
        if decimal_columns
        else df
    )


def to_thousandths(quantity: Column) -> Column:
    """Encode a quantity as a string of integer thousandths, which Python can parse quickly and sum exactly."""
    return F.translate(quantity.cast(TOTAL_TYPE).cast("string"), ".", "")


def from_thousandths(thousandths: Column) -> Column:
    """Decode the output of :func:`to_thousandths` back to a decimal quantity."""
    return F.concat(thousandths, F.lit(f"e-{TOTAL_TYPE.scale}")).cast(TOTAL_TYPE)
