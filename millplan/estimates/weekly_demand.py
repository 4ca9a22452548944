"""Weekly demand history used as input for forecasting and demand pattern clustering."""

from datetime import date

from pyspark.sql import DataFrame

from millplan.functions.times import week_number
from millplan.operators.demand import filter_material_lines, with_order_dates


def assign_lines_to_weeks(
    components: DataFrame, schedules: DataFrame, first_monday: date, weeks: int
) -> DataFrame:
    """Return the productive lines whose order starts within the given weeks, with a zero-based ``week`` index."""
    lines = with_order_dates(filter_material_lines(components), schedules)
    week = week_number(lines["sequenced_at"], first_monday)
    return lines.filter(week.between(0, weeks - 1)).select(
        "material_id", week.alias("week"), "required_qty"
    )
