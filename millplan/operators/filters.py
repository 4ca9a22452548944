"""Row filters shared across operators."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Threshold(NamedTuple):
    """A lower bound on a quantity. If ``inclusive``, a quantity equal to ``bound`` also passes."""

    bound: float | Decimal
    inclusive: bool


def meets_threshold(quantity: Column, threshold: Threshold) -> Column:
    """Return whether a decimal quantity meets the threshold, using exact decimal comparison. Nulls propagate."""
    bound = F.lit(Decimal(str(threshold.bound)))
    return quantity >= bound if threshold.inclusive else quantity > bound


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this is pushed down to the file scan."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
