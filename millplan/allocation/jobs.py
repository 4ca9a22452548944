"""Jobs for supply allocation, order sequencing and coil cut planning."""

from pyspark.sql import DataFrame, SparkSession

from millplan.allocation import (
    actions,
    coil_cuts,
    pegging,
    rationing,
    release,
    resequencing,
    skip_short,
    substitutes,
    transfers,
)
from millplan.job import job
from millplan.operators.balance import material_balance
from millplan.plans.folder_runs import read_folders
from millplan.sources.tables import SourceTables
from millplan.storage.scratch import resolve_output_folder, save_table


@job
def supply_pegging(spark: SparkSession, source: str) -> DataFrame:
    """Peg each production order to the stock or supply orders that cover it, in FIFO order."""
    return pegging.peg_supply(SourceTables(spark, source).exports())


@job
def order_promise_dates(spark: SparkSession, source: str) -> DataFrame:
    """Compute each order's promise date from its planned start and the due dates of its pegged strip."""
    tables = SourceTables(spark, source)
    return actions.compute_promise_dates(tables.exports(), tables.master)


@job
def supply_order_actions(
    spark: SparkSession, source: str, slack_days: int = 14
) -> DataFrame:
    """Recommend whether to expedite, keep, defer or cancel each open supply order."""
    return actions.recommend_supply_actions(
        SourceTables(spark, source).exports(), slack_days
    )


@job
def plan_slitting_orders(
    spark: SparkSession, source: str, lot_qty: int = 500, lead_days: int = 7
) -> DataFrame:
    """Convert strip shortages into weekly production orders using each material's lot size and lead time."""
    tables = SourceTables(spark, source)
    return actions.slitting_orders(tables.exports(), tables.master, lot_qty, lead_days)


@job
def plan_skip_short(spark: SparkSession, source: str) -> DataFrame:
    """Allocate supply, skipping orders that cannot be fully covered so that later, smaller orders can still run."""
    return skip_short.allocate_skipping_short(SourceTables(spark, source).exports())


@job
def release_complete_orders(spark: SparkSession, source: str) -> DataFrame:
    """Determine which orders can be released under all-or-nothing strip allocation."""
    return release.release_complete_orders(SourceTables(spark, source).exports())


@job
def substitute_strip(
    spark: SparkSession, source: str, max_thickness_ratio: float = 1.15
) -> DataFrame:
    """For each strip shortage, suggest a surplus strip with the same die and an equal or slightly greater thickness."""
    tables = SourceTables(spark, source)
    balances = material_balance(tables.components, tables.stock, tables.receipts)
    return substitutes.suggest_substitutes(balances, tables.stock, max_thickness_ratio)


@job
def resequence_orders(
    spark: SparkSession, source: str, period_hours: int = 48, max_wait_days: int = 14
) -> DataFrame:
    """Resequence each machine's schedule to reduce die changeovers and orders waiting for strip."""
    tables = SourceTables(spark, source)
    readiness = resequencing.compute_strip_readiness(tables.exports(), tables.master)
    return resequencing.resequence(
        tables.schedules, readiness, period_hours, max_wait_days
    )


@job
def plan_coil_cuts(
    spark: SparkSession,
    source: str,
    edge_trim_mm: float = 10,
    max_trim_share: float = 0.1,
) -> DataFrame:
    """Combine strip shortages of the same thickness into cutting layouts for the available coils in stock."""
    tables = SourceTables(spark, source)
    balances = material_balance(tables.components, tables.stock, tables.receipts)
    pieces = coil_cuts.get_cutting_pieces(
        balances, tables.components, tables.stock, tables.master
    )
    return coil_cuts.plan_cuts(pieces, edge_trim_mm, max_trim_share)


@job
def plan_plant_transfers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cover each plant's shortages with surplus strip from other plants, based on their latest valid exports.

    The ``plant_runs`` table records the run used for each plant, or null if the plant has no valid run.
    """
    tables = SourceTables(spark, source)
    _, validation_results, exports = read_folders(tables.files, tables.manifest)
    runs = save_table(
        transfers.get_latest_valid_runs(validation_results),
        resolve_output_folder(spark, output),
        "plant_runs",
    )
    return transfers.plan_transfers(transfers.compute_plant_balances(exports, runs))


@job
def ration_slitter_capacity(
    spark: SparkSession, source: str, capacity_share: float = 0.2
) -> DataFrame:
    """Allocate slitter capacity, given as a share of the total strip shortage, to unblock the most orders."""
    exports = SourceTables(spark, source).exports()
    return rationing.ration_capacity(
        rationing.strip_gaps(exports), capacity_share, exports.has_hot_material
    )
