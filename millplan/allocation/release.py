"""Order release with all-or-nothing strip allocation.

The result is equivalent to processing orders sequentially, where a decision on one material frees or consumes
others. To distribute the work, each pass decides every order whose outcome does not depend on an undecided
order. Once progress slows, the remaining orders are split into groups that share no contended material.
Each group is streamed in priority order through a single task, which keeps only one running total per material.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from millplan.functions.quantities import to_thousandths
from millplan.operators.balance import compute_opening_balances
from millplan.operators.demand import ORDER_PRIORITY, order_needs
from millplan.operators.filters import filter_not_null
from millplan.operators.graph import connected_components
from millplan.operators.joins import join_aggregated
from millplan.operators.sequence import Slicing, running_sum
from millplan.session import parallelism, register_pickle_by_value
from millplan.sources.exports import Exports
from millplan.storage.scratch import IterationResults, materialize

register_pickle_by_value(__name__)

# Keep iterating while each pass resolves at least this fraction of the undecided demand rows.
MIN_PROGRESS_RATIO = 0.1
DECISIONS_PER_BATCH = 10_000

_DEMAND_COLUMNS = [
    "order_id",
    "material_id",
    "sequenced_at",
    "pending_qty",
    "available",
]


def release_complete_orders(exports: Exports) -> DataFrame:
    """Return whether each order that needs strip is ``released`` and, if not, its ``blocking_material_id``."""
    keys = ["material_id"]
    balances = compute_opening_balances(exports.stock, exports.receipts).where(
        F.col("stock_rows") > 0
    )
    demand = join_aggregated(
        order_needs(exports.components, exports.schedules), balances, keys, "inner"
    )
    demand = materialize(
        demand.withColumnRenamed("opening_balance", "available").select(
            *_DEMAND_COLUMNS
        )
    )
    slicing = (
        Slicing.fit(demand, keys, ORDER_PRIORITY)
        if exports.has_hot_material
        else Slicing(keys, ORDER_PRIORITY)
    )

    is_blocking = ~F.col("released") & (F.col("pending_qty") > F.col("available"))
    return (
        _apply_releases(
            demand.join(_compute_release_decisions(demand, slicing), "order_id"),
            slicing,
        )
        .groupBy("order_id", "sequenced_at", "released")
        .agg(
            F.min(F.when(is_blocking, F.col("material_id"))).alias(
                "blocking_material_id"
            )
        )
    )


def _compute_release_decisions(demand: DataFrame, slicing: Slicing) -> DataFrame:
    decisions = IterationResults()
    undecided = _apply_releases(
        demand.withColumn("released", F.lit(None).cast("boolean")), slicing
    )
    num_undecided = demand.count()
    should_continue = True
    while should_continue:
        not_rejected = demand.join(
            decisions.add(_decide_by_bounds(undecided)), "order_id", "left"
        ).where("released IS NOT FALSE")
        undecided = materialize(
            _apply_releases(not_rejected, slicing).where(F.isnull("released"))
        )
        demand = undecided.select(*_DEMAND_COLUMNS)
        prev_undecided = num_undecided
        num_undecided = undecided.count()
        should_continue = 0 < num_undecided <= (1 - MIN_PROGRESS_RATIO) * prev_undecided
    if num_undecided:
        group_decisions = decisions.add(
            release_orders_by_group(find_contention_groups(undecided))
        )
        # Orders outside every group need no contended material, so the bounds check decides them.
        decisions.add(
            _decide_by_bounds(undecided.join(group_decisions, "order_id", "left_anti"))
        )
    return decisions.read()


def find_contention_groups(undecided: DataFrame) -> DataFrame:
    """Return demand for contended materials, with a ``group`` per connected component of materials linked by orders."""
    keys = ["material_id"]
    contended_materials = (
        undecided.where(F.col("claimed") > F.col("available")).select(*keys).distinct()
    )
    demand = materialize(
        join_aggregated(undecided, contended_materials, keys, "left_semi").select(
            *_DEMAND_COLUMNS
        )
    )
    min_material_ids = demand.groupBy("order_id").agg(
        F.min("material_id").alias("target")
    )
    edges = (
        join_aggregated(demand, min_material_ids, ["order_id"])
        .select(F.col("material_id").alias("source"), "target")
        .distinct()
    )
    return join_aggregated(
        demand, connected_components(materialize(edges)).toDF(*keys, "group"), keys
    )


def release_orders_by_group(demand: DataFrame) -> DataFrame:
    """Return whether each order is ``released``, processing each ``group`` sequentially in priority order."""
    qty_columns = [
        to_thousandths(F.col(name)).alias(name) for name in ("pending_qty", "available")
    ]
    schema = demand.select("order_id", F.lit(True).alias("released")).schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decisions = _allocate_sequentially(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(decisions, DECISIONS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    partitioned = demand.repartition(parallelism(demand.sparkSession), "group")
    sorted_demand = partitioned.sortWithinPartitions(
        "group", *map(F.asc_nulls_last, ORDER_PRIORITY)
    )
    return sorted_demand.select(
        "group", "order_id", "material_id", *qty_columns
    ).mapInArrow(process_partition, schema)


def _apply_releases(demand: DataFrame, slicing: Slicing) -> DataFrame:
    """Subtract cumulative released demand from ``available`` and add cumulative undecided demand as ``claimed``."""
    quantity = F.col("pending_qty")
    released = F.col("released")
    scan_exprs = {
        "taken": running_sum(F.when(released, quantity)),
        "claimed": running_sum(F.when(released.isNull(), quantity)),
    }
    return (
        slicing.scan(demand, scan_exprs)
        .withColumn("available", F.col("available") - F.col("taken"))
        .drop("taken")
    )


def _decide_by_bounds(undecided: DataFrame) -> DataFrame:
    """Release orders that fit even if all earlier undecided orders run; reject those that fail even if none do."""
    never_fits = F.bool_or(F.col("pending_qty") > F.col("available"))
    always_fits = F.bool_and(F.col("claimed") <= F.col("available"))
    orders = undecided.groupBy("order_id").agg(
        F.when(never_fits, False).when(always_fits, True).alias("released")
    )
    return filter_not_null(orders, "released")


def _allocate_sequentially(demand_rows: Iterator[tuple]) -> Iterator[tuple]:
    for _, group_rows in groupby(demand_rows, itemgetter(0)):
        allocated = defaultdict(int)
        for order_id, order_rows in groupby(group_rows, itemgetter(1)):
            new_totals = [
                (material, allocated[material] + int(required), int(available))
                for _, _, material, required, available in order_rows
            ]
            released = all(total <= available for _, total, available in new_totals)
            if released:
                allocated.update((material, total) for material, total, _ in new_totals)
            yield order_id, released
