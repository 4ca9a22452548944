"""Material demand of production orders, and the dates it is needed.

``scope`` lists the columns that identify independent sets of exports, such as a plant and a run.
Rows from different scopes are never joined or aggregated together.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.functions.quantities import floor_at_zero, total
from millplan.operators.filters import Threshold, meets_threshold, filter_not_null
from millplan.operators.joins import (
    null_safe_join,
    salted_null_safe_join,
    join_aggregated,
)

DEMAND_KEY = ("order_id", "material_id", "description")
ORDER_PRIORITY = ("sequenced_at", "order_id")

# Scrap and second-quality by-products are listed as components with less than one unit.
PRODUCTIVE_THRESHOLD = Threshold(1, inclusive=True)
# A single unit may be a placeholder, so stricter rules exclude it too. The most lenient accepts any positive quantity.
ABOVE_NOMINAL_THRESHOLD = Threshold(1, inclusive=False)
POSITIVE_THRESHOLD = Threshold(0, inclusive=False)


@cache
def is_productive(threshold: Threshold = PRODUCTIVE_THRESHOLD) -> Column:
    """Return whether a component line is actual demand rather than a by-product."""
    return meets_threshold(F.col("required_qty"), threshold)


@cache
def signed_pending() -> Column:
    """Return a line's pending quantity: negative if over-withdrawn, null if the withdrawn quantity is null."""
    return F.col("required_qty") - F.col("withdrawn_qty")


@cache
def line_pending() -> Column:
    """Return a line's pending quantity floored at zero, so that an over-withdrawal never offsets another line."""
    return floor_at_zero(signed_pending())


def filter_material_lines(components: DataFrame) -> DataFrame:
    """Keep productive lines with a non-null ``material_id``."""
    return filter_not_null(components, "material_id").filter(is_productive())


def filter_demand_lines(
    components: DataFrame, threshold: Threshold = PRODUCTIVE_THRESHOLD
) -> DataFrame:
    """Keep productive lines with a non-null order, material and description."""
    return filter_not_null(components, *DEMAND_KEY).filter(is_productive(threshold))


def filter_open_lines(components: DataFrame) -> DataFrame:
    """Keep demand lines with a positive pending quantity."""
    return filter_demand_lines(components).filter(
        meets_threshold(signed_pending(), POSITIVE_THRESHOLD)
    )


def _sum_lines(
    lines: DataFrame, measure: Column, alias: str, scope: Sequence[str]
) -> DataFrame:
    return lines.groupBy(*scope, *DEMAND_KEY).agg(total(measure).alias(alias))


def gross_demand(
    components: DataFrame,
    scope: Sequence[str] = (),
    threshold: Threshold = PRODUCTIVE_THRESHOLD,
) -> DataFrame:
    """Sum ``required_qty`` per order, material and description, ignoring withdrawals."""
    return _sum_lines(
        filter_demand_lines(components, threshold),
        F.col("required_qty"),
        "required_qty",
        scope,
    )


def signed_demand(components: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum ``pending_qty`` per order, material and description, keeping zero and negative totals."""
    return _sum_lines(
        filter_demand_lines(components), signed_pending(), "pending_qty", scope
    )


def pending_demand(components: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum the positive ``pending_qty`` of open lines per order, material and description."""
    return _sum_lines(
        filter_open_lines(components), signed_pending(), "pending_qty", scope
    )


def sum_pending_by(components: DataFrame, *keys: str) -> DataFrame:
    """Sum ``pending_qty`` by coarser keys, directly from the lines to avoid shuffling descriptions."""
    return (
        filter_open_lines(components)
        .groupBy(*keys)
        .agg(F.sum(signed_pending()).alias("pending_qty"))
    )


def spellings(components: DataFrame) -> DataFrame:
    """Return each material's distinct description count, most frequent description and count of lines using another."""
    return (
        filter_not_null(components, "material_id", "description")
        .groupBy("material_id", "description")
        .agg(F.count("*").alias("lines"))
        .groupBy("material_id")
        .agg(
            F.count("*").alias("spellings"),
            F.min_by("description", F.struct(-F.col("lines"), "description")).alias(
                "usual_description"
            ),
            (F.sum("lines") - F.max("lines")).alias("other_lines"),
        )
    )


def order_dates(schedules: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each order's earliest slot on any machine, regardless of quantity. This sets the order's priority."""
    return (
        filter_not_null(schedules, "order_id")
        .groupBy(*scope, "order_id")
        .agg(_min_sequenced_at())
    )


def machine_order_dates(schedules: DataFrame) -> DataFrame:
    """Return the earliest dated slot per machine and order."""
    return (
        filter_not_null(schedules, "order_id", "sequenced_at")
        .groupBy("machine", "order_id")
        .agg(_min_sequenced_at())
    )


def _min_sequenced_at() -> Column:
    return F.min("sequenced_at").alias("sequenced_at")


def sum_scheduled_by_slot(schedules: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum ``scheduled_qty`` per order and slot time, across machines."""
    dated_slots = filter_not_null(schedules, "order_id", "sequenced_at")
    return dated_slots.groupBy(*scope, "order_id", "sequenced_at").agg(
        total("scheduled_qty").alias("scheduled_qty")
    )


def find_significant_slots(
    schedules: DataFrame,
    scope: Sequence[str] = (),
    threshold: Threshold = ABOVE_NOMINAL_THRESHOLD,
) -> DataFrame:
    """Return the slots where an order's total ``scheduled_qty`` meets the threshold, by default more than one unit."""
    return sum_scheduled_by_slot(schedules, scope).filter(
        meets_threshold(F.col("scheduled_qty"), threshold)
    )


def with_order_dates(
    demand: DataFrame, schedules: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``sequenced_at``, the order's earliest slot, or null if the order has none."""
    return join_aggregated(demand, order_dates(schedules, scope), [*scope, "order_id"])


def order_needs(components: DataFrame, schedules: DataFrame) -> DataFrame:
    """Sum ``pending_qty`` per order and material across all descriptions, and add the order's date."""
    return with_order_dates(
        sum_pending_by(components, "order_id", "material_id"), schedules
    )


def dated_demand(
    components: DataFrame, schedules: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the gross demand of lines above one unit, dated by the order's earliest slot above one unit."""
    demand = gross_demand(components, scope, ABOVE_NOMINAL_THRESHOLD)
    return with_order_dates(
        demand, find_significant_slots(schedules, scope, ABOVE_NOMINAL_THRESHOLD), scope
    )


def with_machine_slots(
    components: DataFrame, schedules: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join each line to every slot with the same order and machine. Unmatched lines get a null date."""
    join_keys = [*scope, "machine", "order_id"]
    slots = schedules.select(*join_keys, "sequenced_at")
    return salted_null_safe_join(
        components, slots, join_keys, ["material_id", "item_no", "required_qty"], "left"
    )


def expand_lines_by_slot(
    components: DataFrame, schedules: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Repeat each line with a positive ``required_qty`` for every dated slot with the same order and machine."""
    positive_lines = components.filter(is_productive(POSITIVE_THRESHOLD))
    return filter_not_null(
        with_machine_slots(positive_lines, schedules, scope), "sequenced_at"
    )


def count_slots_per_line(
    components: DataFrame, schedules: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each line from :func:`expand_lines_by_slot` once, with its number of matching ``slots``."""
    join_keys = [*scope, "machine", "order_id"]
    slot_counts = (
        filter_not_null(schedules, "sequenced_at")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("slots"))
    )
    return null_safe_join(
        components.filter(is_productive(POSITIVE_THRESHOLD)),
        slot_counts.hint("rebalance"),
        join_keys,
    )
