"""Publish a plan and its summaries under fixed table names."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from millplan.functions.quantities import cast_decimals_to_double
from millplan.reports.summaries import Summary, inbound_impact, get_applicable_summaries
from millplan.sinks.csv_report import write_csv_report
from millplan.sinks.ordering import sort_by_date
from millplan.sinks.workbooks import replace_workbooks
from millplan.storage.scratch import cached, run_concurrently, save_table

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 20

# Writer for each report format, run in addition to the Parquet write.
REPORT_FORMATS = {
    "parquet": lambda plan_df, folder: None,
    "csv": write_csv_report,
    "xlsx": lambda plan_df, folder: replace_workbooks(plan_df, f"{folder}/plan_xlsx"),
}


def publish(
    plan_df: DataFrame, folder: str, report_format: str = "parquet"
) -> DataFrame:
    """Overwrite the folder's ``plan`` table and its summary tables, and return the saved plan.

    The plan is computed once and written in date order. The summaries, and the ``csv`` or
    ``xlsx`` copy if requested, are derived from the saved table.
    """
    if report_format not in REPORT_FORMATS:
        raise ValueError(
            f"Unknown report format {report_format!r}; choose one of {', '.join(REPORT_FORMATS)}."
        )
    # Cache the plan because the sort samples its input first, which would otherwise compute it twice.
    with cached(cast_decimals_to_double(plan_df)) as cached_df:
        saved_df = save_table(sort_by_date(cached_df), folder, "plan")
    log.info("Wrote the plan to %s/plan", folder)

    def save_summary(summary: Summary) -> None:
        table_name = summary.__name__
        log_summary(
            summary,
            save_table(summary(saved_df, ()), folder, table_name),
            f"{folder}/{table_name}",
        )

    summary_tasks = [
        partial(save_summary, summary) for summary in get_applicable_summaries(saved_df)
    ]
    run_concurrently(
        plan_df.sparkSession,
        partial(REPORT_FORMATS[report_format], saved_df, folder),
        *summary_tasks,
    )
    return saved_df


def log_summary(summary: Summary, summary_df: DataFrame, path: str) -> None:
    """Log the first rows of a saved summary, plus the table's path if the output is truncated."""
    if log.isEnabledFor(logging.INFO):
        display_df = (
            summary_df.orderBy("rank_no") if summary is inbound_impact else summary_df
        )
        log.info(
            "%s:\n%s",
            summary.__name__,
            display_df.limit(MAX_LOGGED_ROWS).toPandas().to_string(index=False),
        )
        if (omitted_count := summary_df.count() - MAX_LOGGED_ROWS) > 0:
            log.info(
                "... and %d more rows. The whole table is in %s.", omitted_count, path
            )
