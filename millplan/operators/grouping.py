"""Grouping operations that Spark has no built-in for. Map-side partial aggregation keeps hot keys from causing skew."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.operators.joins import union_by_name

GRAND_TOTAL = "all"


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Return the row with the minimum ``order_by`` value for each key."""
    return _select_row_per_key(df, keys, F.min_by, order_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Return the row with the maximum ``order_by`` value for each key."""
    return _select_row_per_key(df, keys, F.max_by, order_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[..., Column], order_by: Column
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    selected = df.groupBy(*keys).agg(agg_fn(values, order_by).alias("_picked"))
    return selected.select(*keys, "_picked.*").select(*df.columns)


def aggregate_with_subtotals(
    df: DataFrame, grains: Mapping[str, Sequence[str]], aggregations: Sequence[Column]
) -> DataFrame:
    """Aggregate by the columns of each named ``grain``, plus a grand total with grain ``all``.

    Unlike grouping sets, this returns the grand total even for empty input. It does so by adding one
    all-null row, which the aggregations must ignore.
    """
    group_columns = list(
        dict.fromkeys(name for names in grains.values() for name in names)
    )
    exploded = df.withColumn("grain", F.explode(F.lit([*grains, GRAND_TOTAL])))
    for name in group_columns:
        grains_with_column = [grain for grain, names in grains.items() if name in names]
        exploded = exploded.withColumn(
            name, F.when(F.col("grain").isin(grains_with_column), F.col(name))
        )
    placeholder_row = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(GRAND_TOTAL).alias("grain")
    )
    return (
        union_by_name(exploded, placeholder_row)
        .groupBy("grain", *group_columns)
        .agg(*aggregations)
    )
