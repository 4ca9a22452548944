"""Allocate limited production capacity to maximize the number of orders with all their strip covered.

The problem is NP-hard, so it is approximated with a price-based heuristic. Each order splits a value of 1 evenly
across its gaps. For each price in a decreasing series, every material selects the quantity that maximizes value
minus cost. The increments between those quantities are then allocated greedily by value per unit until capacity
runs out. Allocations that unblock no order are reclaimed for the next pass. Finally, a branch-and-bound search
over the cheapest blocked orders allocates the remaining capacity.
"""

from collections import defaultdict
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millplan.functions.quantities import TOTAL_TYPE, or_zero, total
from millplan.operators.balance import compute_opening_balances
from millplan.operators.demand import ORDER_PRIORITY, order_needs
from millplan.operators.joins import join_aggregated, union_by_name
from millplan.operators.netting import with_cumulative_demand
from millplan.operators.sequence import running_sum, scan
from millplan.sources.exports import Exports
from millplan.storage.scratch import materialize

NUM_PRICES = 32
# Keep iterating while each pass increases the number of unblocked orders by more than this fraction.
MIN_GAIN = 0.005
# Limits for the final search: the number of input gaps and the number of order evaluations.
MAX_SEARCH_GAPS = 256
MAX_SEARCH_STEPS = 1_000_000

Quantities = dict[int | str, Decimal]


def strip_gaps(exports: Exports) -> DataFrame:
    """Return the ``gap`` per order and stocked strip: the production needed to cover it and all earlier orders."""
    demand = order_needs(exports.components, exports.schedules)
    balances = compute_opening_balances(exports.stock, exports.receipts).filter(
        F.col("stock_rows") > 0
    )
    demand_with_balances = join_aggregated(demand, balances, ["material_id"], "inner")
    cumulative = with_cumulative_demand(
        demand_with_balances, order=ORDER_PRIORITY, maybe_hot=exports.has_hot_material
    )
    gap = (F.col("cumulative_demand") - F.col("opening_balance")).cast(TOTAL_TYPE)
    return cumulative.select("order_id", "material_id", gap.alias("gap")).filter(
        F.col("gap") > 0
    )


def ration_capacity(
    gaps: DataFrame, capacity_share: float, maybe_hot: bool = True
) -> DataFrame:
    """Choose a ``produce_qty`` per material with gaps to unblock many orders within a share of the total shortage.

    An order is unblocked if none of its gaps exceeds the quantity produced. Production never exceeds what the
    unblocked orders need. ``short_orders`` counts the orders with a gap in the material, and ``freed_orders``
    counts how many of those are unblocked.
    """
    if not 0 <= capacity_share <= 1:
        raise ValueError(
            f"The capacity must be a share from 0 to 1, not {capacity_share}."
        )
    gaps = materialize(gaps)
    total_shortage = (
        gaps.groupBy("material_id")
        .agg(F.max("gap").alias("gap"))
        .agg(total("gap"))
        .first()[0]
    )
    capacity = (total_shortage * Decimal(str(capacity_share))).quantize(
        total_shortage, ROUND_FLOOR
    )

    plan = _consolidate_allocations(
        gaps, gaps.limit(0).withColumnRenamed("gap", "produce_qty")
    )
    num_unblocked = 0
    remaining_capacity = capacity
    remaining_gaps = _get_remaining_gaps(gaps, plan, remaining_capacity)
    while (num_gaps := remaining_gaps.count()) > MAX_SEARCH_GAPS:
        plan = _consolidate_allocations(
            gaps,
            union_by_name(
                plan,
                _allocate_greedily(
                    remaining_gaps, num_gaps, remaining_capacity, maybe_hot
                ),
            ),
        )
        prev_unblocked = num_unblocked
        produced_qty, num_unblocked = plan.agg(
            total("produce_qty"), total("freed_orders")
        ).first()
        remaining_capacity = capacity - produced_qty
        remaining_gaps = _get_remaining_gaps(gaps, plan, remaining_capacity)
        if num_unblocked <= prev_unblocked * (1 + MIN_GAIN):
            break
    return _consolidate_allocations(
        gaps,
        union_by_name(plan, _allocate_by_search(remaining_gaps, remaining_capacity)),
    )


def _consolidate_allocations(gaps: DataFrame, allocations: DataFrame) -> DataFrame:
    """Sum ``produce_qty`` per material, reclaim any quantity that unblocks no order, and materialize the result."""
    allocated_totals = allocations.groupBy("material_id").agg(
        F.sum("produce_qty").alias("offered")
    )
    unmet_gaps = join_aggregated(gaps, allocated_totals, ["material_id"]).filter(
        F.col("gap") > or_zero("offered")
    )
    blocked_orders = unmet_gaps.groupBy("order_id").agg(F.count("*").alias("unmet"))
    plan = (
        join_aggregated(gaps, blocked_orders, ["order_id"])
        .groupBy("material_id")
        .agg(
            F.max("gap").alias("to_produce_qty"),
            F.count("*").alias("short_orders"),
            or_zero(F.max(F.when(F.isnull("unmet"), F.col("gap")))).alias(
                "produce_qty"
            ),
            F.count_if(F.isnull("unmet")).alias("freed_orders"),
        )
    )
    return materialize(plan)


def _get_remaining_gaps(
    gaps: DataFrame, plan: DataFrame, remaining_capacity: Decimal
) -> DataFrame:
    """Return the unmet gaps of orders that can still be unblocked, with each order's gap count and total ``cost``."""
    remainder = (F.col("gap") - F.col("produce_qty")).alias("gap")
    unmet_gaps = (
        gaps.join(plan, "material_id")
        .select("order_id", "material_id", remainder)
        .filter(F.col("gap") > 0)
    )
    order_costs = unmet_gaps.groupBy("order_id").agg(
        F.count("*").alias("gaps"), F.sum("gap").alias("cost")
    )
    return materialize(
        join_aggregated(
            unmet_gaps,
            order_costs.filter(F.col("cost") <= remaining_capacity),
            ["order_id"],
            "inner",
        )
    )


def _allocate_greedily(
    remaining_gaps: DataFrame,
    num_gaps: int,
    remaining_capacity: Decimal,
    maybe_hot: bool,
) -> DataFrame:
    """Return the ``produce_qty`` increments with the highest value per unit, up to the remaining capacity."""
    value, gap = F.col("worth"), F.col("gap")
    value_curves = scan(
        remaining_gaps,
        ["material_id"],
        ["gap", "order_id"],
        {"worth": running_sum(1 / F.col("gaps"))},
        maybe_hot,
    )
    # Start at a price at which the remaining capacity costs more than the total value of all orders.
    prices = [
        num_gaps / float(remaining_capacity) * (4 * num_gaps) ** (-i / (NUM_PRICES - 1))
        for i in range(NUM_PRICES - 1)
    ]
    priced = value_curves.withColumn("price", F.explode(F.lit([*prices, 0.0])))
    net_value = value - F.col("price") * gap.cast("double")
    candidates = priced.filter(net_value > 0).groupBy("material_id", "price")
    best_quantities = candidates.agg(
        F.max_by(gap, net_value).alias("gap"), F.max_by(value, net_value).alias("worth")
    )

    by_gap = Window.partitionBy("material_id").orderBy("gap")
    qty_delta, value_delta = (
        column - or_zero(F.lag(column).over(by_gap)) for column in (gap, value)
    )
    increments = best_quantities.select(
        "material_id", "gap", qty_delta.alias("step"), value_delta.alias("gain")
    ).filter(F.col("step") > 0)
    unit_value_desc = -F.col("gain") / F.col("step").cast("double")
    ranked = scan(
        increments,
        [],
        [unit_value_desc, "material_id", "gap"],
        {"spent": running_sum("step")},
    )
    capped_qty = F.least("step", F.col("step") + remaining_capacity - F.col("spent"))
    return ranked.select("material_id", capped_qty.alias("produce_qty")).filter(
        F.col("produce_qty") > 0
    )


def _allocate_by_search(
    remaining_gaps: DataFrame, remaining_capacity: Decimal
) -> DataFrame:
    """Search the cheapest blocked orders on the driver for the ``produce_qty`` that unblocks the most of them."""
    cheapest_rows = remaining_gaps.orderBy("cost", "order_id").take(MAX_SEARCH_GAPS)
    gaps_by_order = defaultdict(dict)
    for row in cheapest_rows:
        gaps_by_order[row.order_id, row.gaps][row.material_id] = row.gap
    quantities = find_best_quantities(
        [
            gaps
            for (_, num_gaps), gaps in gaps_by_order.items()
            if len(gaps) == num_gaps
        ],
        remaining_capacity,
    )
    schema = remaining_gaps.select(
        "material_id", F.col("gap").alias("produce_qty")
    ).schema
    return remaining_gaps.sparkSession.createDataFrame(list(quantities.items()), schema)


def find_best_quantities(
    orders: list[Quantities], capacity: Decimal, step_budget: int = MAX_SEARCH_STEPS
) -> Quantities:
    """Run branch and bound over a few orders, cheapest first. The result is optimal unless ``step_budget`` runs out."""
    best_quantities = {}
    max_unblocked = 0
    stack = [({}, capacity, orders, 0)]
    while stack and step_budget > 0:
        quantities, remaining_capacity, undecided, num_unblocked = stack.pop()
        step_budget -= len(undecided)
        costs = [
            sum(
                max(gap - quantities.get(material, 0), 0)
                for material, gap in order.items()
            )
            for order in undecided
        ]
        num_unblocked += costs.count(0)
        if num_unblocked > max_unblocked:
            best_quantities = quantities
            max_unblocked = num_unblocked
        feasible = sorted(
            (cost, index)
            for index, cost in enumerate(costs)
            if 0 < cost <= remaining_capacity
        )
        if num_unblocked + len(feasible) > max_unblocked:
            order, *other_orders = (undecided[index] for _, index in feasible)
            new_quantities = quantities | {
                material: max(gap, quantities.get(material, 0))
                for material, gap in order.items()
            }
            stack += [
                (quantities, remaining_capacity, other_orders, num_unblocked),
                (
                    new_quantities,
                    remaining_capacity - feasible[0][0],
                    other_orders,
                    num_unblocked + 1,
                ),
            ]
    return best_quantities
