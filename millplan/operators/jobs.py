"""Jobs that expose the cleaned planning inputs: demand, dates, stock, supply and material balance."""

from pyspark.sql import DataFrame, SparkSession

from millplan.job import job
from millplan.operators import balance, demand, supply
from millplan.sources.tables import SourceTables


@job
def pending_demand(spark: SparkSession, source: str) -> DataFrame:
    """Compute the quantity still to be withdrawn per order and material."""
    return demand.pending_demand(SourceTables(spark, source).components)


@job
def earliest_order_date(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's earliest scheduled date across all machines, which sets its priority."""
    return demand.order_dates(SourceTables(spark, source).schedules)


@job
def dated_demand(spark: SparkSession, source: str) -> DataFrame:
    """List each order's requirements with the earliest date that has a valid scheduled quantity."""
    tables = SourceTables(spark, source)
    return demand.dated_demand(tables.components, tables.schedules)


@job
def available_stock(
    spark: SparkSession, source: str, group: str = supply.STRIP_GROUP
) -> DataFrame:
    """Extract the available quantity, die and thickness for one material group from the stock export."""
    return supply.available_stock(SourceTables(spark, source).stock, group)


@job
def coerce_receipts(spark: SparkSession, source: str) -> DataFrame:
    """Parse the quantity and date strings of supply orders. Unparseable values become null."""
    return SourceTables(spark, source).receipts


@job
def open_supply(spark: SparkSession, source: str) -> DataFrame:
    """Sum the undelivered production order quantity per material."""
    return supply.open_supply(SourceTables(spark, source).receipts)


@job
def material_balance(spark: SparkSession, source: str) -> DataFrame:
    """Compute the shortage or surplus of each material."""
    tables = SourceTables(spark, source)
    return balance.material_balance(tables.components, tables.stock, tables.receipts)
