"""Backtest a plan's coverage statuses against the actual outcomes in later component changes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.changes.merging import LINE_KEY
from millplan.functions.quantities import total
from millplan.operators.demand import (
    filter_material_lines,
    filter_open_lines,
    order_dates,
    signed_pending,
)
from millplan.operators.filters import filter_not_null
from millplan.operators.grouping import last_per_key
from millplan.operators.joins import join_aggregated, union_by_name
from millplan.operators.netting import coverage_status
from millplan.plans.rules import with_inbound
from millplan.sources.exports import Exports

_DEMAND_KEY = ("order_id", "material_id")


def verdict_outcomes(
    exports: Exports, changes: DataFrame, first_day: date, days: int
) -> DataFrame:
    """Return the planned ``status`` of each order and material, and its ``outcome`` at the end of its planned day.

    The outcome is ``waiting`` if ``remaining_qty`` is positive, else ``served`` if any of its lines was fully
    withdrawn, else ``vanished`` (e.g. after a deletion or material swap). It is ``unobserved`` if the order is undated
    or planned outside the ``days`` that the changes cover. Arrival time and duplicate delivery of changes are ignored.
    """
    is_observed = F.datediff("sequenced_at", F.lit(first_day)).between(0, days - 1)
    as_of_lines = get_lines_as_of_planned_day(
        exports.components, changes, order_dates(exports.schedules).filter(is_observed)
    )
    combined = union_by_name(
        with_inbound(exports).select(*_DEMAND_KEY, "sequenced_at", "projected_balance"),
        filter_open_lines(exports.components).select(
            *_DEMAND_KEY, signed_pending().alias("pending_qty")
        ),
        filter_open_lines(as_of_lines).select(
            *_DEMAND_KEY, signed_pending().alias("remaining_qty")
        ),
        filter_material_lines(as_of_lines)
        .filter(signed_pending() <= 0)
        .select(*_DEMAND_KEY, F.lit(True).alias("is_served")),
    )
    demand = combined.groupBy(*_DEMAND_KEY).agg(
        F.min("sequenced_at").alias("sequenced_at"),
        coverage_status(F.min("projected_balance")).alias("status"),
        total("pending_qty").alias("pending_qty"),
        total("remaining_qty").alias("remaining_qty"),
        F.bool_or("is_served").alias("is_served"),
    )
    outcomes = {
        "remaining_qty": F.when(is_observed, F.col("remaining_qty")),
        "outcome": _classify_outcome(is_observed),
    }
    return (
        demand.filter(F.col("pending_qty") > 0).withColumns(outcomes).drop("is_served")
    )


def get_lines_as_of_planned_day(
    components: DataFrame, changes: DataFrame, planned_dates: DataFrame
) -> DataFrame:
    """Return the lines of dated orders, applying each line's latest change on or before the day of ``sequenced_at``."""
    dated_changes = join_aggregated(
        filter_not_null(changes, *LINE_KEY), planned_dates, ["order_id"], "inner"
    )
    effective_changes = dated_changes.filter(
        F.datediff("changed_at", "sequenced_at") <= 0
    )
    latest_changes = last_per_key(
        effective_changes, LINE_KEY, F.struct("changed_at", "change_id")
    )
    unchanged = join_aggregated(
        join_aggregated(components, planned_dates, ["order_id"], "left_semi"),
        latest_changes,
        LINE_KEY,
        "left_anti",
    )
    return unchanged.unionByName(
        latest_changes.filter(~F.col("removed")).select(*components.columns)
    )


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Count rows per status and outcome."""
    return outcomes.groupBy("status", "outcome").agg(F.count("*").alias("row_count"))


def _classify_outcome(is_observed: Column) -> Column:
    observed_outcome = (
        F.when(F.col("remaining_qty") > 0, "waiting")
        .when(F.col("is_served"), "served")
        .otherwise("vanished")
    )
    return F.when(is_observed, observed_outcome).otherwise("unobserved")
