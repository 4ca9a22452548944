"""Statistical estimation and machine learning jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millplan.estimates import dies, forecast, patterns, risk, sketches
from millplan.estimates.safety_stock import compute_safety_stock
from millplan.estimates.weekly_demand import assign_lines_to_weeks
from millplan.estimates.withdrawal_rates import estimate_withdrawal_rates
from millplan.functions.times import HORIZON_START, HORIZON_WEEKS
from millplan.job import job
from millplan.sources.tables import SourceTables


@job
def approx_demand_breadth(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct orders and materials per machine and week, with totals."""
    tables = SourceTables(spark, source)
    return sketches.estimate_demand_cardinality(tables.components, tables.schedules)


@job
def approx_pending_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each material's order size quantiles, as a guide to lot sizes and safety stock."""
    return sketches.estimate_pending_quantiles(SourceTables(spark, source).components)


@job
def heavy_materials(
    spark: SparkSession, source: str, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent materials (heavy hitters) in each machine's component lines."""
    return sketches.heavy_materials(SourceTables(spark, source).components, min_share)


@job
def forecast_material_demand(
    spark: SparkSession,
    source: str,
    first_monday: date = HORIZON_START,
    history_weeks: int = 22,
) -> DataFrame:
    """Forecast each material's demand for the four weeks after the history, so strip can be cut in advance."""
    tables = SourceTables(spark, source)
    return forecast.forecast_demand(
        tables.components, tables.schedules, first_monday, history_weeks
    )


@job
def safety_stock_levels(
    spark: SparkSession,
    source: str,
    first_monday: date = HORIZON_START,
    weeks: int = HORIZON_WEEKS,
    lead_weeks: float = 2,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute each strip's safety stock and reorder point from its weekly demand variability."""
    tables = SourceTables(spark, source)
    lines = assign_lines_to_weeks(
        tables.components, tables.schedules, first_monday, weeks
    )
    return compute_safety_stock(
        lines, tables.exports(), tables.master, weeks, lead_weeks, service_level
    )


@job
def shortage_risk(
    spark: SparkSession, source: str, delivery_chance: float = 0.9
) -> DataFrame:
    """Estimate each order's shortage probability when supply orders can fail to deliver."""
    return risk.estimate_shortage_risk(
        SourceTables(spark, source).exports(), delivery_chance
    )


@job
def predict_forming_die(spark: SparkSession, source: str) -> DataFrame:
    """Predict the forming die from material descriptions, to impute values missing from the stock export."""
    tables = SourceTables(spark, source)
    return dies.predict_dies(
        dies.build_material_dataset(tables.components, tables.stock)
    )


@job
def fit_withdrawal_rates(
    spark: SparkSession, source: str, min_lines: int = 3
) -> DataFrame:
    """Fit the ratio of withdrawn to required quantity on finished lines, and scale pending demand by it."""
    return estimate_withdrawal_rates(SourceTables(spark, source).components, min_lines)


@job
def demand_pattern_clusters(
    spark: SparkSession,
    source: str,
    first_monday: date = HORIZON_START,
    weeks: int = HORIZON_WEEKS,
    clusters: int = 5,
) -> DataFrame:
    """Cluster materials by demand pattern, such as steady, rising or declining."""
    tables = SourceTables(spark, source)
    curves = patterns.build_demand_curves(
        tables.components, tables.schedules, first_monday, weeks
    )
    return patterns.cluster_curves(curves, clusters)
