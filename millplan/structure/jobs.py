"""Jobs that traverse the bill of materials (BOM) and shortage dependency graphs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millplan.functions.times import EXPORT_DAY
from millplan.job import job
from millplan.plans.rules import with_inbound
from millplan.sources.tables import SourceTables
from millplan.storage.scratch import materialize
from millplan.structure import bill_of_materials, knock_on, recovery


@job
def material_levels(spark: SparkSession, source: str) -> DataFrame:
    """Compute each material's level in the bill of materials and flag cycles."""
    tables = SourceTables(spark, source)
    return bill_of_materials.material_levels(
        bill_of_materials.build_bom_edges(tables.components, tables.receipts)
    )


@job
def material_where_used(spark: SparkSession, source: str) -> DataFrame:
    """List the products that use each material directly or transitively, to show the impact of a shortage."""
    tables = SourceTables(spark, source)
    return bill_of_materials.compute_where_used(tables.components, tables.receipts)


@job
def multi_level_requirements(spark: SparkSession, source: str) -> DataFrame:
    """Propagate requirements from strip to the coils it is cut from, netting at every BOM level."""
    tables = SourceTables(spark, source)
    return bill_of_materials.compute_multi_level_requirements(
        tables.components, tables.stock, tables.receipts
    )


@job
def shortage_recovery_dates(
    spark: SparkSession,
    source: str,
    today: date = EXPORT_DAY,
    default_lead_days: int = 7,
) -> DataFrame:
    """Compute each short material's earliest ready date and critical path start, producing short inputs first."""
    tables = SourceTables(spark, source)
    bom_edges = materialize(
        bill_of_materials.compute_unit_usages(tables.components, tables.receipts)
    )
    net_requirements = bill_of_materials.compute_net_requirements(
        bom_edges, tables.components, tables.stock, tables.receipts
    )
    return recovery.compute_recovery_dates(
        net_requirements, bom_edges, tables.master, today, default_lead_days
    )


@job
def shortage_propagation(spark: SparkSession, source: str) -> DataFrame:
    """Find cascading shortages: orders that depend on supply orders that are themselves short of material."""
    exports = SourceTables(spark, source).exports()
    return knock_on.find_blocked_orders(with_inbound(exports), exports.receipts)


@job
def shortage_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster short materials that block the same orders, so that they can be produced together."""
    return knock_on.find_shortage_clusters(
        with_inbound(SourceTables(spark, source).exports())
    )
