"""Reports on how plans and schedules change between consecutive runs of a plant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.functions.quantities import total
from millplan.operators.balance import build_ledger
from millplan.operators.demand import order_dates
from millplan.operators.filters import filter_not_null
from millplan.operators.joins import join_aggregated, union_by_name
from millplan.operators.netting import is_short
from millplan.operators.sequence import (
    lead,
    has_hot_key,
    with_row_number,
    lag,
    row_number,
    scan,
)
from millplan.sources.exports import Exports
from millplan.sources.folders import FOLDER_KEY

_SIDES = ("old", "new")


def _with_adjacent_runs(runs: DataFrame, has_hot_plant: bool) -> DataFrame:
    run_at = F.col("run_at")
    window_exprs = {
        "run_no": row_number(),
        "run_before": lag(run_at),
        "run_after": lead(run_at),
    }
    return scan(runs, ["plant_id"], [run_at], window_exprs, has_hot_plant)


def _expand_to_run_pairs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Emit each row as the new ``side`` of the (previous, current) run pair and the old side of (current, next)."""

    def build_pair(side: str, old_run_col: str, new_run_col: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(old_run_col).alias("previous_run_at"),
            F.col(new_run_col).alias("run_at"),
        )

    pairs = F.inline(
        F.array(
            build_pair("new", "run_before", "run_at"),
            build_pair("old", "run_at", "run_after"),
        )
    )
    joined = join_aggregated(
        df, _with_adjacent_runs(runs, has_hot_key(runs, ["plant_id"])), FOLDER_KEY
    )
    return filter_not_null(
        joined.select(*df.drop("run_at").columns, pairs), "run_at", "previous_run_at"
    )


def _value_for_side(side: str, value: Column | str) -> Column:
    return F.when(
        F.col("side") == side, F.col(value) if isinstance(value, str) else value
    )


def diff_consecutive_runs(plans: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the order and material pairs whose state or quantity changed since the plant's previous run.

    ``runs`` lists all planned folders, so that runs with an empty plan are also compared.
    """
    demands = plans.groupBy(*FOLDER_KEY, "order_id", "material_id").agg(
        F.when(F.bool_or(is_short()), "short").otherwise("covered").alias("state"),
        F.sum("pending_qty").alias("qty"),
    )
    return (
        _expand_to_run_pairs(demands, runs)
        .groupBy(*FOLDER_KEY, "order_id", "material_id", "previous_run_at")
        .agg(
            *(
                F.coalesce(
                    F.max(_value_for_side(side, "state")), F.lit("absent")
                ).alias(f"{side}_state")
                for side in _SIDES
            ),
            *(
                total(_value_for_side(side, "qty")).alias(f"{side}_qty")
                for side in _SIDES
            ),
        )
        .filter(
            (F.col("old_state") != F.col("new_state"))
            | (F.col("old_qty") != F.col("new_qty"))
        )
    )


def balance_changes(exports: Exports, runs: DataFrame) -> DataFrame:
    """Reconcile each material's ``old_balance`` and ``new_balance`` between consecutive runs.

    The difference is split into five effects: the changes in stock, in open supply, and in the pending demand of
    new, closed and running orders. An order is new or closed if the other run has no component line for it, for
    any material.
    """

    def delta(amount: Column) -> Column:
        return total(_value_for_side("new", amount)) - total(
            _value_for_side("old", amount)
        )

    def order_effect(kind: str) -> Column:
        return (-delta(F.when(F.col("kind") == kind, F.col("pending_qty")))).alias(
            f"{kind}_order_effect"
        )

    order_keys = [*FOLDER_KEY, "order_id"]
    orders = _expand_to_run_pairs(
        filter_not_null(exports.components, "order_id").select(*order_keys).distinct(),
        runs,
    )
    kind = (
        F.when(F.count("*") == 2, "running")
        .when(F.max("side") == "new", "new")
        .otherwise("closed")
    )
    demand = _expand_to_run_pairs(
        build_ledger(exports.components, scope=order_keys), runs
    )
    entries = union_by_name(
        join_aggregated(
            demand, orders.groupBy(*order_keys).agg(kind.alias("kind")), order_keys
        ),
        _expand_to_run_pairs(
            build_ledger(
                stock=exports.stock, receipts=exports.receipts, scope=FOLDER_KEY
            ),
            runs,
        ),
    )
    balance = F.col("on_hand_qty") + F.col("inbound_qty") - F.col("pending_qty")
    return entries.groupBy(*FOLDER_KEY, "material_id", "previous_run_at").agg(
        total(_value_for_side("old", balance)).alias("old_balance"),
        delta(F.col("on_hand_qty")).alias("stock_effect"),
        delta(F.col("inbound_qty")).alias("inbound_effect"),
        *map(order_effect, ("new", "closed", "running")),
        total(_value_for_side("new", balance)).alias("new_balance"),
    )


def find_shortage_periods(plans: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the periods of consecutive runs in which a material is short, per plant."""
    has_hot_plant = has_hot_key(runs, ["plant_id"])
    shortages = (
        plans.filter(is_short())
        .groupBy(*FOLDER_KEY, "material_id")
        .agg(F.min("projected_balance").alias("balance"))
    )
    joined = join_aggregated(
        shortages, _with_adjacent_runs(runs, has_hot_plant), FOLDER_KEY
    )
    numbered = with_row_number(
        joined, "short_no", ["run_no"], ["plant_id", "material_id"], has_hot_plant
    )
    period_id = (F.col("run_no") - F.col("short_no")).alias("spell")
    return (
        numbered.groupBy("plant_id", "material_id", period_id)
        .agg(
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
            F.count("*").alias("run_count"),
            F.min("balance").alias("lowest_balance"),
            F.bool_or(F.isnull("run_after")).alias("still_short"),
        )
        .drop("spell")
    )


def schedule_slippage(schedules: DataFrame) -> DataFrame:
    """Return how often and how far each order's planned date moved across its plant's runs."""
    dates = order_dates(filter_not_null(schedules, "sequenced_at"), FOLDER_KEY)
    planned_at = F.col("sequenced_at")
    previous_planned_at = F.col("planned_before")
    return (
        scan(
            dates,
            ["plant_id", "order_id"],
            ["run_at"],
            {"planned_before": lag(planned_at)},
        )
        .groupBy("plant_id", "order_id")
        .agg(
            F.count("*").alias("run_count"),
            F.min_by(planned_at, "run_at").alias("first_planned_at"),
            F.max_by(planned_at, "run_at").alias("last_planned_at"),
            F.count_if(planned_at > previous_planned_at).alias("times_later"),
            F.count_if(planned_at < previous_planned_at).alias("times_earlier"),
        )
        .filter(F.col("run_count") > 1)
        .withColumn("slip_days", F.datediff("last_planned_at", "first_planned_at"))
    )
