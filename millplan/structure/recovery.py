"""Earliest ready dates for short materials, based on the critical path through their short inputs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.functions.quantities import or_zero
from millplan.operators.joins import join_aggregated, hint_shuffle_join
from millplan.operators.supply import get_supply_terms
from millplan.storage.scratch import IterationResults, materialize

# Quantities below half of the smallest unit are rounding errors from the usage ratios.
MIN_MISSING_QTY = 0.0005


def compute_recovery_dates(
    requirements: DataFrame,
    bom_edges: DataFrame,
    master: DataFrame,
    today: date,
    default_lead_days: int,
) -> DataFrame:
    """Return each short material's ``ready_date``, assuming unlimited capacity and that short inputs are made first.

    ``total_lead_days`` is the material's own ``lead_days`` plus the total for ``critical_input_id``, the input with
    the longest total lead time (ties go to the lowest ID). ``start_material_id`` is the start of that critical path.
    Materials in or reachable from a cycle are treated as having no inputs. All other inputs are on deeper levels,
    so one bottom-up pass per level resolves them.
    """
    short_requirements = requirements.filter(F.col("planned_qty") >= MIN_MISSING_QTY)
    with_supply_terms = short_requirements.join(
        hint_shuffle_join(get_supply_terms(master)), "material_id", "left"
    )
    lead_days = F.coalesce("lead_days", F.lit(default_lead_days)).alias("lead_days")
    shortages = materialize(
        with_supply_terms.select(
            "material_id", "planned_qty", "looped", lead_days, "chain_level"
        )
    )

    lead_times = IterationResults()
    null_id = F.when(F.lit(False), F.col("material_id"))
    no_input_defaults = {
        "input_days": F.lit(0),
        "critical_input_id": null_id,
        "start_material_id": null_id,
    }
    lead_times.add(
        _add_total_lead_days(
            shortages.filter(F.isnull("chain_level")).withColumns(no_input_defaults)
        )
    )
    for level in range(shortages.agg(or_zero(F.max("chain_level"))).first()[0], -1, -1):
        products = shortages.filter(F.col("chain_level") == level)
        critical_inputs = _find_critical_inputs(products, bom_edges, lead_times.read())
        lead_times.add(
            _add_total_lead_days(
                join_aggregated(
                    products, hint_shuffle_join(critical_inputs), ["material_id"]
                )
            )
        )
    return lead_times.read().withColumn(
        "ready_date", F.date_add(F.lit(today), "total_lead_days")
    )


def _find_critical_inputs(
    products: DataFrame, bom_edges: DataFrame, lead_times: DataFrame
) -> DataFrame:
    product_edges = bom_edges.join(
        hint_shuffle_join(products.select(F.col("material_id").alias("source"))),
        "source",
        "left_semi",
    )
    inputs = product_edges.join(
        hint_shuffle_join(lead_times.withColumnRenamed("material_id", "target")),
        "target",
    )
    longest_lead_first = F.struct(-F.col("total_lead_days"), "target")
    return inputs.groupBy(F.col("source").alias("material_id")).agg(
        F.max("total_lead_days").alias("input_days"),
        F.min_by("target", longest_lead_first).alias("critical_input_id"),
        F.min_by("start_material_id", longest_lead_first).alias("start_material_id"),
    )


def _add_total_lead_days(materials: DataFrame) -> DataFrame:
    return materials.select(
        "material_id",
        "planned_qty",
        "looped",
        "lead_days",
        (F.col("lead_days") + or_zero("input_days")).alias("total_lead_days"),
        "critical_input_id",
        F.coalesce("start_material_id", "material_id").alias("start_material_id"),
    )
