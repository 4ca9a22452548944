"""Impact analysis of corrected supply data on the standard plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.operators.demand import DEMAND_KEY, pending_demand, with_order_dates
from millplan.operators.joins import union_by_name
from millplan.operators.netting import net_requirements
from millplan.operators.supply import available_stock, open_supply
from millplan.sources.exports import Exports
from millplan.storage.scratch import materialize

FALSE_SHORTAGE = "false_shortage"
HIDDEN_SHORTAGE = "hidden_shortage"


def find_status_changes(
    exports: Exports, corrected_stock: DataFrame, corrected_receipts: DataFrame
) -> DataFrame:
    """Return the demand whose coverage status changes when the corrected stock and receipts replace the exported ones.

    Each row has a ``planned_balance`` and a ``corrected_balance``, each the minimum if the material has several stock
    rows. ``finding`` is ``false_shortage`` if the corrected supply covers the demand, otherwise ``hidden_shortage``.
    Only materials whose supply differs are planned, and both versions are netted in a single pass.
    """
    scope = exports.scope
    material_keys = [*exports.scope, "material_id"]
    supply = materialize(
        union_by_name(
            _build_tagged_supply(exports.stock, exports.receipts, scope, False),
            _build_tagged_supply(corrected_stock, corrected_receipts, scope, True),
        )
    )
    is_corrected = F.col("is_corrected")
    is_stock = F.isnotnull("on_hand_qty")
    row_count_diff = F.sum(F.when(is_corrected, 1).otherwise(-1)).alias("excess")
    changed_supply = (
        supply.groupBy(*material_keys, "on_hand_qty", "inbound_qty")
        .agg(row_count_diff)
        .filter("excess != 0")
    )
    affected_lines = exports.components.join(
        changed_supply.select(*material_keys), material_keys, "left_semi"
    )

    dated_demand = with_order_dates(
        pending_demand(affected_lines, scope), exports.schedules, scope
    )
    plans = net_requirements(
        materialize(dated_demand).withColumn(
            "is_corrected", F.explode(F.lit([False, True]))
        ),
        supply.filter(is_stock).drop("inbound_qty"),
        supply.filter(~is_stock).select(*material_keys, "is_corrected", "inbound_qty"),
        scope=[*scope, "is_corrected"],
        maybe_hot=exports.has_hot_material,
    )
    balances = plans.groupBy(*scope, *DEMAND_KEY, "sequenced_at", "pending_qty").agg(
        F.min(F.when(~is_corrected, F.col("projected_balance"))).alias(
            "planned_balance"
        ),
        F.min(F.when(is_corrected, F.col("projected_balance"))).alias(
            "corrected_balance"
        ),
    )
    was_short = F.col("planned_balance") < 0
    is_short = F.col("corrected_balance") < 0
    finding = F.when(was_short, FALSE_SHORTAGE).otherwise(HIDDEN_SHORTAGE)
    return balances.filter(was_short != is_short).withColumn("finding", finding)


def _build_tagged_supply(
    stock: DataFrame, receipts: DataFrame, scope: tuple[str, ...], is_corrected: bool
) -> DataFrame:
    supply = union_by_name(
        available_stock(stock, scope=scope), open_supply(receipts, scope)
    )
    return supply.withColumn("is_corrected", F.lit(is_corrected))
