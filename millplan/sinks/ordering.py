"""Sort order for plan output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REPORT_ORDER = ("sequenced_at", "order_id", "material_id", "cumulative_demand")


def get_sort_columns(plan: DataFrame) -> list[str]:
    """Return the columns that sort a plan by date, skipping absent ones. A line-level plan has no ``order_id``."""
    return [name for name in _REPORT_ORDER if name in plan.columns]


def sort_by_date(plan: DataFrame) -> DataFrame:
    """Sort the plan by date, with nulls last."""
    return plan.orderBy(*map(F.asc_nulls_last, get_sort_columns(plan)))
