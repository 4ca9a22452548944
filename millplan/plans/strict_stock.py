"""Quarantine materials with multiple stock rows, which would otherwise duplicate their demand in the join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.job import InputError
from millplan.operators.demand import pending_demand
from millplan.operators.filters import filter_not_null
from millplan.operators.supply import available_stock
from millplan.sources.exports import Exports
from millplan.storage.scratch import run_concurrently, save_table


def find_ambiguous_materials(stock_df: DataFrame) -> DataFrame:
    """Return materials with more than one strip stock row, with the count in ``stock_rows``."""
    strip_stock_df = filter_not_null(available_stock(stock_df), "material_id")
    return (
        strip_stock_df.groupBy("material_id")
        .agg(F.count("*").alias("stock_rows"))
        .filter(F.col("stock_rows") > 1)
    )


def quarantine_ambiguous_materials(
    exports: Exports, quarantine_path: str, fail: bool = False
) -> Exports:
    """Write the stock and demand of ambiguous materials to quarantine, and return the exports without them.

    If ``fail`` is set and any exist, raise an :class:`InputError` listing all of them instead.
    """
    ambiguous_df = save_table(
        find_ambiguous_materials(exports.stock), quarantine_path, "materials"
    )
    if fail and (count := ambiguous_df.count()):
        material_ids = ", ".join(
            str(row.material_id)
            for row in ambiguous_df.orderBy("material_id").toLocalIterator()
        )
        raise InputError(
            f"{count} materials have several stock rows: {material_ids}. See {quarantine_path}/materials."
        )

    def filter_ambiguous(df: DataFrame) -> DataFrame:
        return df.join(ambiguous_df, "material_id", "left_semi")

    run_concurrently(
        ambiguous_df.sparkSession,
        lambda: save_table(
            filter_ambiguous(available_stock(exports.stock)), quarantine_path, "stock"
        ),
        lambda: save_table(
            pending_demand(filter_ambiguous(exports.components)),
            quarantine_path,
            "demand",
        ),
    )
    return exports.without(ambiguous_df)
