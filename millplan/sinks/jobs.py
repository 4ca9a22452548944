"""Jobs that export the standard plan to files."""

from pyspark.sql import DataFrame, SparkSession

from millplan.functions.quantities import cast_decimals_to_double
from millplan.job import job
from millplan.plans.rules import with_inbound
from millplan.sinks.csv_report import write_csv_report
from millplan.sinks.workbooks import export_by_group, summarize_workbooks
from millplan.sources.tables import SourceTables
from millplan.storage.scratch import materialize, resolve_output_folder


@job
def write_plan(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the plan in date order as a CSV report, overwriting the previous one, and read it back."""
    return write_csv_report(
        _materialize_plan(spark, source), resolve_output_folder(spark, output)
    )


@job
def export_workbooks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rows_per_book: int = 20_000,
) -> DataFrame:
    """Export the plan as one set of workbooks per forming die, then read back and summarize each workbook."""
    folder = f"{resolve_output_folder(spark, output)}/workbooks_by_die"
    return summarize_workbooks(
        *export_by_group(
            _materialize_plan(spark, source), folder, "forming_die", rows_per_book
        )
    )


def _materialize_plan(spark: SparkSession, source: str) -> DataFrame:
    return materialize(
        cast_decimals_to_double(with_inbound(SourceTables(spark, source).exports()))
    )
