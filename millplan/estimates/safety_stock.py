"""Safety stock and reorder points for strips, based on weekly demand variability."""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.functions.quantities import or_zero
from millplan.operators.balance import build_ledger, aggregate_ledger
from millplan.operators.supply import drop_known_non_strip, get_supply_terms
from millplan.sources.exports import Exports


def compute_safety_stock(
    lines: DataFrame,
    exports: Exports,
    master: DataFrame,
    weeks: int,
    lead_weeks: float,
    service_level: float,
) -> DataFrame:
    """Compute the safety stock, reorder point and ``reorder`` flag for each strip with demand.

    The flag is set when stock plus open supply is below the reorder point. Weekly demand, including
    zero-demand weeks, is assumed to be independent and normally distributed, so the reorder point covers
    lead-time demand with probability ``service_level``. ``lead_weeks`` is the default for materials
    with no lead time in the material master.
    """
    # Law of total variance: the variance within active weeks, plus that between active and zero-demand weeks.
    active_share = F.count("*") / weeks
    active_mean = F.avg("qty")
    variance = active_share * (
        F.var_pop("qty") + (1 - active_share) * active_mean * active_mean
    )
    demand = (
        lines.groupBy("material_id", "week")
        .agg(F.sum("required_qty").cast("double").alias("qty"))
        .groupBy("material_id")
        .agg(
            (F.sum("qty") / weeks).alias("weekly_mean_qty"),
            F.sqrt(variance).alias("weekly_deviation_qty"),
        )
    )
    supply = aggregate_ledger(
        build_ledger(stock=exports.stock, receipts=exports.receipts)
    )
    strips = drop_known_non_strip(demand, exports.stock, master).join(
        supply, "material_id", "left"
    )

    lead_time = F.coalesce(F.col("lead_days") / 7, F.lit(float(lead_weeks)))
    safety_qty = (
        F.col("weekly_deviation_qty")
        * NormalDist().inv_cdf(service_level)
        * F.sqrt(lead_time)
    )
    reorder_point = F.col("weekly_mean_qty") * lead_time + safety_qty
    return strips.join(get_supply_terms(master), "material_id", "left").select(
        *demand.columns,
        *(or_zero(name).alias(name) for name in ("on_hand_qty", "inbound_qty")),
        lead_time.alias("lead_weeks"),
        safety_qty.alias("safety_qty"),
        reorder_point.alias("reorder_point_qty"),
        (or_zero("opening_balance") < reorder_point).alias("reorder"),
    )
