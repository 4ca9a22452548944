"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.session import parallelism

MAX_SALTS = 256


def join_aggregated(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a DataFrame that was just aggregated by the join keys.

    A plain join would run in the same stage as the aggregation, where adaptive query execution (AQE)
    cannot split a skewed partition. Rebalancing the smaller side moves the join to a separate stage.
    """
    return df.join(aggregated_df.hint("rebalance"), list(keys), how)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the exports, so neither side is collected on the driver.

    IDs compress so well that Spark mistakes millions of them for a small table, and a loop would
    broadcast them on every iteration.
    """
    return df.hint("merge")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join that treats null keys as equal."""
    right_key_names = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_key_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_key_names), conditions, how).drop(
        *right_key_names.values()
    )


def salted_null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a :func:`null_safe_join` where both sides may have many rows with a null last key.

    These rows match many-to-many, a row explosion that AQE cannot predict from the input size. They are
    therefore salted by a hash of ``salt_columns`` on the left and replicated for every salt on the right.
    """
    is_null = F.isnull(keys[-1])
    num_salts = min(parallelism(left.sparkSession), MAX_SALTS)
    salted_df = left.withColumn(
        "_salt",
        F.when(is_null, F.pmod(F.hash(*salt_columns), F.lit(num_salts))).otherwise(0),
    )
    replicated_df = right.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_null, num_salts - 1).otherwise(0))),
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
