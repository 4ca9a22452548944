"""Plan inter-plant transfers that cover shortages with surplus strip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.audits.folders import VALID_STATUS
from millplan.functions.quantities import or_zero
from millplan.operators.balance import build_ledger, aggregate_ledger
from millplan.operators.filters import filter_not_null
from millplan.operators.sequence import lead, latest, running_sum, scan
from millplan.sources.exports import Exports
from millplan.sources.folders import FOLDER_KEY


def get_latest_valid_runs(validation_results: DataFrame) -> DataFrame:
    """Return the ``run_at`` of each plant's latest valid folder, or null if it has none."""
    return validation_results.groupBy("plant_id").agg(
        F.max(F.when(F.col("verdict") == VALID_STATUS, F.col("run_at"))).alias("run_at")
    )


def compute_plant_balances(exports: Exports, runs: DataFrame) -> DataFrame:
    """Compute each plant's material balances for the given run. The exports must be scoped by folder."""
    ledger = build_ledger(
        exports.components, exports.stock, exports.receipts, FOLDER_KEY
    )
    return aggregate_ledger(
        ledger.join(runs, list(FOLDER_KEY), "left_semi"), ["plant_id"]
    )


def plan_transfers(balances: DataFrame) -> DataFrame:
    """Return the ``qty`` of each material to transfer between plants. A null source means it must be produced.

    Only surplus stock that is on hand can be transferred. The largest shortage is filled first, from the
    largest surplus, with ties broken by smallest plant id. Shortages and surpluses each get a running total,
    and every interval between consecutive totals is one transfer, which avoids a cross join of plants.
    """
    is_shortage = F.col("is_need")
    plant_id = F.col("plant_id")
    quantity = F.when(is_shortage, F.col("to_produce_qty")).otherwise(
        F.least("surplus_qty", "on_hand_qty")
    )
    flagged = balances.withColumn("is_need", F.col("to_produce_qty") > 0)
    quantities = flagged.select(
        "material_id", plant_id, is_shortage, quantity.alias("qty")
    ).filter(F.col("qty") > 0)
    running_totals = scan(
        quantities,
        ["material_id", "is_need"],
        [-F.col("qty"), plant_id],
        {"end": running_sum("qty")},
    )
    interval_columns = {
        "to_plant_id": latest(F.when(is_shortage, plant_id)),
        "from_plant_id": latest(F.when(~is_shortage, plant_id)),
        "start": lead(F.col("end")),
    }
    intervals = scan(
        running_totals, ["material_id"], [-F.col("end")], interval_columns
    ).select(
        "material_id",
        "to_plant_id",
        "from_plant_id",
        (F.col("end") - or_zero("start")).alias("qty"),
    )
    return filter_not_null(intervals, "to_plant_id").filter(F.col("qty") > 0)
