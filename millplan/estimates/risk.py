"""Monte Carlo estimates of order shortage risk when some of the supply in production fails to arrive.

Each material's deliveries are sampled across many scenarios, and the totals are reduced to evenly spaced
quantiles. By the Dvoretzky-Kiefer-Wolfowitz inequality, the probability that any estimate for a material
is off by more than 0.03 is below one in a billion.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.functions.quantities import floor_at_zero, or_zero, to_thousandths
from millplan.operators.balance import build_ledger, aggregate_ledger
from millplan.operators.demand import ORDER_PRIORITY, order_needs
from millplan.operators.joins import join_aggregated
from millplan.operators.netting import with_cumulative_demand
from millplan.operators.supply import open_supply
from millplan.session import parallelism, register_pickle_by_value
from millplan.sources.exports import Exports
from millplan.storage.scratch import materialize

register_pickle_by_value(__name__)

NUM_SCENARIOS = 16_384
NUM_QUANTILES = 128
LOTS_PER_TASK = 5_000


def estimate_shortage_risk(exports: Exports, delivery_chance: float) -> DataFrame:
    """Return demand per order and material, with cumulative ``supply_needed_qty`` and ``short_probability``.

    Each supply order independently delivers its full open quantity with probability ``delivery_chance``, or nothing.
    The shortage probability is exactly 0 if stock covers the demand, and exactly 1 if stock plus all supply does not.
    """
    join_keys = ["material_id"]
    demand = order_needs(exports.components, exports.schedules)
    cumulative_demand = with_cumulative_demand(
        demand, order=ORDER_PRIORITY, maybe_hot=exports.has_hot_material
    )
    supply = aggregate_ledger(
        build_ledger(stock=exports.stock, receipts=exports.receipts)
    ).drop("pending_qty")
    simulated_supply = supply.join(
        simulate_delivery_quantiles(exports.receipts, delivery_chance),
        join_keys,
        "left",
    )
    shortfall = floor_at_zero(F.col("cumulative_demand") - or_zero("on_hand_qty"))
    joined = join_aggregated(cumulative_demand, simulated_supply, join_keys).withColumn(
        "supply_needed_qty", shortfall
    )

    def fraction_below(threshold: Column) -> Column:
        return (
            F.size(F.filter("delivered", lambda quantile: quantile < threshold))
            / NUM_QUANTILES
        )

    # Bind the needed quantity as a lambda argument so it is converted once rather than once per quantile.
    needed_qty = F.col("supply_needed_qty")
    estimate = F.transform(F.array(_to_whole_thousandths(needed_qty)), fraction_below)[
        0
    ]
    probability = (
        F.when(needed_qty == 0, 0.0)
        .when(needed_qty > or_zero("inbound_qty"), 1.0)
        .otherwise(estimate)
    )
    output_cols = [
        "order_id",
        "material_id",
        "pending_qty",
        "cumulative_demand",
        needed_qty,
    ]
    return joined.select(*output_cols, probability.alias("short_probability"))


def simulate_delivery_quantiles(
    receipts: DataFrame, delivery_chance: float, lots_per_task: int = LOTS_PER_TASK
) -> DataFrame:
    """Simulate quantiles of the total ``delivered`` quantity, in thousandths, for each material with open supply.

    A material with many supply orders is salted into parts, whose totals are then summed per scenario. The RNG
    is seeded by material and part, so results are deterministic for the same exports.
    """
    if not 0 <= delivery_chance <= 1:
        raise ValueError(f"A chance lies between 0 and 1, unlike {delivery_chance}.")

    def simulate_part(part: pa.Table) -> pa.Table:
        seed_key = f"{part['material_id'][0]}/{part['part'][0]}"
        rng = np.random.default_rng(list(hashlib.sha256(seed_key.encode()).digest()))
        totals = np.zeros(NUM_SCENARIOS)
        for amount in np.sort(part["amount"].to_numpy()):
            totals += amount * (rng.random(NUM_SCENARIOS, np.float32) < delivery_chance)
        return _build_simulation_result(
            part, totals, is_whole=part["parts"][0].as_py() == 1
        )

    lots = open_supply(receipts, ["order_id", "due_at"]).filter(
        F.col("inbound_qty") > 0
    )
    part_counts = lots.groupBy("material_id").agg(
        F.ceil(F.count("*") / lots_per_task).alias("parts")
    )
    salted = join_aggregated(lots, part_counts, ["material_id"]).select(
        "material_id",
        "parts",
        F.pmod(F.xxhash64("order_id", "due_at"), "parts").alias("part"),
        _to_whole_thousandths(F.col("inbound_qty")).alias("amount"),
    )
    schema = f"{lots.select('material_id').schema.toNullable().toDDL()}, is_whole boolean, delivered array<double>"
    parts = salted.repartition(
        parallelism(receipts.sparkSession), "material_id", "part"
    ).groupBy("material_id", "part")
    simulated = materialize(parts.applyInArrow(simulate_part, schema))
    merged = (
        simulated.filter("NOT is_whole")
        .groupBy("material_id")
        .applyInArrow(_merge_partial_simulations, schema)
    )
    return simulated.filter("is_whole").unionByName(merged).drop("is_whole")


def _to_whole_thousandths(quantity: Column) -> Column:
    """Convert to whole thousandths, so sums are exact and rounding error cannot cause a false shortage."""
    return to_thousandths(quantity).cast("double")


def _merge_partial_simulations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(NUM_SCENARIOS)
    for batch in batches:
        totals += (
            batch["delivered"]
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_SCENARIOS)
            .sum(axis=0)
        )
    yield from _build_simulation_result(batch, totals, is_whole=True).to_batches()


def _build_simulation_result(
    rows: pa.Table | pa.RecordBatch, totals: np.ndarray, is_whole: bool
) -> pa.Table:
    step = NUM_SCENARIOS // NUM_QUANTILES
    delivered = np.sort(totals)[step // 2 :: step] if is_whole else totals
    return pa.table(
        {
            "material_id": rows["material_id"][:1],
            "is_whole": [is_whole],
            "delivered": [delivered],
        }
    )
