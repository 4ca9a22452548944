"""Greedy allocation that skips orders exceeding the balance, so smaller later orders can still be served.

Each decision depends on all earlier ones for the same material, so tasks process the sorted orders sequentially.
A material that is too large for one task is split into slices, whose starting balances are computed first.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millplan.functions.quantities import (
    TOTAL_TYPE,
    from_thousandths,
    or_zero,
    to_thousandths,
    total,
)
from millplan.operators.balance import compute_opening_balances
from millplan.operators.demand import ORDER_PRIORITY, order_needs
from millplan.operators.joins import join_aggregated
from millplan.operators.sequence import UNSLICED, Slicing
from millplan.session import register_pickle_by_value
from millplan.sources.exports import Exports
from millplan.storage.scratch import IterationResults, materialize

register_pickle_by_value(__name__)

_SLICE_KEY = ["material_id", "slice_no"]


def allocate_skipping_short(exports: Exports) -> DataFrame:
    """Return the ``served`` flag and the resulting ``balance_after`` for each order and material."""
    demand = join_aggregated(
        order_needs(exports.components, exports.schedules),
        compute_opening_balances(exports.stock, exports.receipts),
        ["material_id"],
    ).select(
        "order_id",
        "material_id",
        "sequenced_at",
        "pending_qty",
        or_zero("opening_balance").alias("opening"),
    )

    slicing = Slicing(["material_id"], ORDER_PRIORITY)
    if exports.has_hot_material:
        demand = materialize(demand)
        slicing = Slicing.fit(demand, slicing.keys, slicing.order)

    if slicing.slice_no is None:
        demand = demand.withColumns(
            {"slice_no": F.lit(UNSLICED), "start": F.col("opening")}
        )
    else:
        demand = demand.withColumn("slice_no", slicing.slice_no)
        start_balances = _compute_slice_start_balances(
            materialize(demand.where(slicing.is_cut))
        )
        demand = demand.join(
            F.broadcast(start_balances), _SLICE_KEY, "left"
        ).withColumn("start", F.coalesce("start", "opening"))
    return _allocate_slices(demand).select(
        "order_id",
        "material_id",
        "sequenced_at",
        "pending_qty",
        "served",
        "balance_after",
    )


def _compute_slice_start_balances(demand: DataFrame) -> DataFrame:
    """Compute the starting balance of each slice. The broadcast DataFrames have at most one row per slice.

    Orders that exceed the current balance can never be served. Each iteration assumes that all others are
    served, which holds up to the first overdrawn slice. Only that slice has to be allocated row by row, and
    the next iteration resumes from its closing balance.
    """
    frontier = demand.select(
        "material_id", F.lit(-1).alias("done"), F.col("opening").alias("balance")
    ).distinct()
    cumulative_window = Window.partitionBy("material_id").orderBy("slice_no")
    start_balances = IterationResults()
    while True:
        resolved = start_balances.add(
            demand.join(F.broadcast(frontier), "material_id")
            .where(F.col("slice_no") > F.col("done"))
            .groupBy(*_SLICE_KEY, "balance")
            .agg(
                total(
                    F.when(
                        F.col("pending_qty") <= F.col("balance"), F.col("pending_qty")
                    )
                ).alias("claim")
            )
            .withColumn(
                "start",
                (
                    F.col("balance")
                    - F.sum("claim").over(cumulative_window)
                    + F.col("claim")
                ).cast(TOTAL_TYPE),
            )
            .where(F.col("start") >= F.least("balance", F.lit(0)))
            .drop("balance")
        )
        overdrawn = resolved.where(F.col("claim") > F.greatest("start", F.lit(0)))
        if overdrawn.isEmpty():
            return start_balances.read().drop("claim")
        allocated = _allocate_slices(
            demand.join(F.broadcast(overdrawn), _SLICE_KEY)
        ).groupBy("material_id")
        frontier = allocated.agg(
            F.max("slice_no").alias("done"), F.min("balance_after").alias("balance")
        )


def _allocate_slices(demand: DataFrame) -> DataFrame:
    sorted_demand = demand.repartition(*_SLICE_KEY).sortWithinPartitions(
        *_SLICE_KEY, *map(F.asc_nulls_last, ORDER_PRIORITY)
    )
    scaled_columns = [
        to_thousandths(F.col(name)).alias(f"{name}_digits")
        for name in ("pending_qty", "start")
    ]
    rows = sorted_demand.select(
        *_SLICE_KEY, *ORDER_PRIORITY, "pending_qty", *scaled_columns
    )
    allocated = rows.mapInArrow(
        _allocate_batches,
        f"{rows.schema.toDDL()}, served boolean, balance_digits string",
    )
    return allocated.withColumn(
        "balance_after", from_thousandths(F.col("balance_digits"))
    )


def _allocate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_key, balance = None, 0
    for batch in batches:
        served, balances = [], []
        pdf = batch.select(
            [*_SLICE_KEY, "pending_qty_digits", "start_digits"]
        ).to_pandas()
        for *key, quantity, start_balance in pdf.itertuples(index=False, name=None):
            if key != current_key:
                current_key, balance = key, int(start_balance)
            served.append(int(quantity) <= balance)
            if served[-1]:
                balance -= int(quantity)
            balances.append(str(balance))
        flagged_batch = batch.append_column("served", pa.array(served, pa.bool_()))
        yield flagged_batch.append_column(
            "balance_digits", pa.array(balances, pa.string())
        )
