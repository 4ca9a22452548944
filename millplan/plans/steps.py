"""Jobs that expose intermediate planning steps, for tracing how a value in a plan was derived.

Each job returns the output of the same operator that the planning rules use.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millplan.functions.parsing import INFER, SCALE, parse_quantity, parse_time
from millplan.functions.quantities import or_zero
from millplan.functions.times import run_id
from millplan.job import job
from millplan.operators import balance, demand, netting, supply
from millplan.operators.filters import Threshold, filter_not_null
from millplan.operators.sequence import with_row_number
from millplan.plans.rules import PLAN_COLUMNS, with_inbound
from millplan.plans.snapshots import filter_rows_by_manifest
from millplan.reports import shortages, summaries
from millplan.sinks.ordering import get_sort_columns
from millplan.sources.date_formats import with_inferred_timestamps
from millplan.sources.folders import FOLDER_KEY
from millplan.sources.manifest import EXPORT_COLUMNS
from millplan.sources.number_formats import normalize_numbers
from millplan.sources.tables import SourceTables


def _build_plan(spark: SparkSession, source: str) -> DataFrame:
    return with_inbound(SourceTables(spark, source).exports())


def _dated_pending_demand(tables: SourceTables) -> DataFrame:
    return demand.with_order_dates(
        demand.pending_demand(tables.components), tables.schedules
    )


@job
def union_sources(spark: SparkSession, source: str) -> DataFrame:
    """Union the component lines of all machines in the manifest, keeping duplicates."""
    tables = SourceTables(spark, source)
    return filter_rows_by_manifest(tables.components, tables.manifest, "components")


@job
def filter_min_quantity(
    spark: SparkSession,
    source: str,
    bound: float = demand.PRODUCTIVE_THRESHOLD.bound,
    inclusive: bool = True,
) -> DataFrame:
    """Keep component lines whose required quantity meets the threshold, which by default excludes scrap."""
    return SourceTables(spark, source).components.filter(
        demand.is_productive(Threshold(bound, inclusive))
    )


@job
def signed_pending(spark: SparkSession, source: str) -> DataFrame:
    """Add each line's pending quantity, which is negative for over-withdrawals."""
    return SourceTables(spark, source).components.withColumn(
        "pending_qty", demand.signed_pending()
    )


@job
def floor_at_zero(spark: SparkSession, source: str) -> DataFrame:
    """Add each line's pending quantity, floored at 0 for over-withdrawals."""
    return SourceTables(spark, source).components.withColumn(
        "pending_qty", demand.line_pending()
    )


@job
def sum_demand(spark: SparkSession, source: str) -> DataFrame:
    """Sum the required quantity by order, material and description."""
    return demand.gross_demand(SourceTables(spark, source).components)


@job
def filter_dated(spark: SparkSession, source: str) -> DataFrame:
    """Keep schedule slots with a non-null date."""
    return filter_not_null(SourceTables(spark, source).schedules, "sequenced_at")


@job
def sum_schedule(spark: SparkSession, source: str) -> DataFrame:
    """Sum the scheduled quantity by order and timestamp."""
    return demand.sum_scheduled_by_slot(SourceTables(spark, source).schedules)


@job
def filter_group_total(
    spark: SparkSession,
    source: str,
    bound: float = demand.ABOVE_NOMINAL_THRESHOLD.bound,
    inclusive: bool = False,
) -> DataFrame:
    """Keep order slots whose total scheduled quantity meets the threshold, by default more than one piece."""
    return demand.find_significant_slots(
        SourceTables(spark, source).schedules, threshold=Threshold(bound, inclusive)
    )


@job
def join_machine_schedule(spark: SparkSession, source: str) -> DataFrame:
    """Join each component line to every schedule slot with the same order and machine."""
    tables = SourceTables(spark, source)
    return demand.with_machine_slots(tables.components, tables.schedules)


@job
def join_order_dates(spark: SparkSession, source: str) -> DataFrame:
    """Join pending demand to the earliest date of its order."""
    return _dated_pending_demand(SourceTables(spark, source))


@job
def project_columns(spark: SparkSession, source: str) -> DataFrame:
    """Select the typed stock columns used in planning."""
    return SourceTables(spark, source).stock.select(*EXPORT_COLUMNS["stock"])


@job
def coerce_number(
    spark: SparkSession,
    source: str,
    scale: int = SCALE,
    number_format: str | None = None,
) -> DataFrame:
    """Show the number that each stock quantity text is read as, to ``scale`` decimal places.

    A ``number_format`` of ``point``, ``comma`` or ``infer`` also reads local forms, such as ``1.234,5`` or ``12-``.
    """
    raw_df = (
        SourceTables(spark, source)
        .read("stock")
        .withColumn("text", F.col("on_hand_raw"))
    )
    on_hand_qty = parse_quantity(F.col("text"), scale).alias("on_hand_qty")
    return normalize_numbers(raw_df, ["text"], number_format).select(
        "material_id", "on_hand_raw", on_hand_qty
    )


@job
def fill_zero(spark: SparkSession, source: str) -> DataFrame:
    """Return each stock quantity as used in planning, with unparseable values replaced by 0."""
    return SourceTables(spark, source).stock.select(
        "material_id", "on_hand_raw", or_zero("on_hand_qty").alias("on_hand_qty")
    )


@job
def filter_material_group(
    spark: SparkSession, source: str, group: str = supply.STRIP_GROUP
) -> DataFrame:
    """Keep the stock rows of one material group."""
    return supply.filter_by_material_group(SourceTables(spark, source).stock, group)


@job
def filter_positive_stock(spark: SparkSession, source: str) -> DataFrame:
    """Keep strip stock rows with a positive on-hand quantity."""
    return supply.positive_stock(SourceTables(spark, source).stock)


@job
def coerce_timestamp(
    spark: SparkSession, source: str, time_format: str | None = None
) -> DataFrame:
    """Parse each raw due date as a timestamp, using ``time_format`` if given or else the standard formats.

    With ``infer``, use the format that parses the most values in the table.
    """
    receipts_df = (
        SourceTables(spark, source)
        .read("receipts")
        .select("material_id", "order_id", "due_raw")
    )
    if time_format == INFER:
        return with_inferred_timestamps(receipts_df, "due_raw", "due_at")
    return receipts_df.withColumn("due_at", parse_time(F.col("due_raw"), time_format))


@job
def subtract_quantities(spark: SparkSession, source: str) -> DataFrame:
    """Add the ``open_qty`` used in planning, and the underlying raw ``difference_qty``, to each supply order."""
    quantity_columns = {
        "open_qty": supply.open_quantity(),
        "difference_qty": supply.undelivered_qty(),
    }
    return SourceTables(spark, source).receipts.withColumns(quantity_columns)


@job
def sort_by_inbound(spark: SparkSession, source: str) -> DataFrame:
    """Rank materials by inbound supply, largest first."""
    return summaries.rank_by_inbound(
        supply.open_supply(SourceTables(spark, source).receipts)
    ).orderBy("rank_no")


@job
def opening_balance(spark: SparkSession, source: str) -> DataFrame:
    """Sum each material's strip stock and inbound supply."""
    tables = SourceTables(spark, source)
    return balance.compute_opening_balances(tables.stock, tables.receipts)


@job
def join_stock(spark: SparkSession, source: str) -> DataFrame:
    """Join dated demand to every stock row of its material, adding quantity, die and thickness."""
    tables = SourceTables(spark, source)
    joined_df = netting.with_supply(
        _dated_pending_demand(tables), supply.available_stock(tables.stock)
    )
    return joined_df.drop("inbound_qty", "opening_balance")


@job
def join_inbound(spark: SparkSession, source: str) -> DataFrame:
    """Join dated demand to both the stock and the inbound supply of its material."""
    tables = SourceTables(spark, source)
    stock_df = supply.available_stock(tables.stock)
    inbound_df = supply.open_supply(tables.receipts)
    return netting.with_supply(_dated_pending_demand(tables), stock_df, inbound_df)


@job
def running_demand(spark: SparkSession, source: str) -> DataFrame:
    """Compute the running total of each material's pending demand in date order."""
    return netting.with_cumulative_demand(
        _dated_pending_demand(SourceTables(spark, source)),
        order=netting.DEMAND_PRIORITY,
    )


@job
def net_requirements(
    spark: SparkSession, source: str, group: str = supply.STRIP_GROUP
) -> DataFrame:
    """Net dated demand against inbound supply and one material group's stock, without publishing."""
    return with_inbound(SourceTables(spark, source).exports(), group)


@job
def coverage_status(spark: SparkSession, source: str) -> DataFrame:
    """Return each demand row's projected balance and resulting status."""
    return _build_plan(spark, source).select(
        *demand.DEMAND_KEY, "projected_balance", "status"
    )


@job
def sort_by_date(spark: SparkSession, source: str) -> DataFrame:
    """Number the plan rows in report order, with null dates last."""
    plan_df = _build_plan(spark, source)
    return (
        with_row_number(plan_df, "row_no", get_sort_columns(plan_df))
        .select("row_no", *PLAN_COLUMNS)
        .orderBy("row_no")
    )


@job
def filter_shortages(spark: SparkSession, source: str) -> DataFrame:
    """Keep plan rows with a shortage."""
    return shortages.short_rows(_build_plan(spark, source))


@job
def filter_has_inbound(spark: SparkSession, source: str) -> DataFrame:
    """Keep plan rows whose material has inbound supply."""
    return summaries.rows_with_inbound(_build_plan(spark, source))


@job
def keep_first(spark: SparkSession, source: str) -> DataFrame:
    """Keep each material's first plan row in allocation order."""
    return summaries.first_row_per_material(_build_plan(spark, source))


@job
def count_rows(spark: SparkSession, source: str) -> DataFrame:
    """Count total plan rows and shortage rows."""
    return summaries.shortage_summary(_build_plan(spark, source)).select(
        "plan_rows", "short_rows"
    )


@job
def count_distinct_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count the plan's distinct materials and orders."""
    return summaries.shortage_summary(_build_plan(spark, source)).select(
        "material_count", "order_count"
    )


@job
def format_run_id(spark: SparkSession, source: str) -> DataFrame:
    """Derive the run ID under which each export folder's run is stored."""
    return (
        SourceTables(spark, source)
        .files.select(*FOLDER_KEY)
        .distinct()
        .withColumn("run_id", run_id(F.col("run_at")))
    )
