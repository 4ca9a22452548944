"""Reports on how shortages affect each machine's schedule."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millplan.operators.demand import ORDER_PRIORITY, machine_order_dates
from millplan.operators.filters import filter_not_null
from millplan.operators.joins import join_aggregated
from millplan.operators.netting import is_short
from millplan.operators.sequence import has_hot_key, lag, running_sum, scan

LOOK_AHEAD_DAYS = 7


def main_die() -> Column:
    """Return an aggregate that picks the die of an order's largest demand row, ignoring null dies."""
    return F.min_by(
        "forming_die",
        F.when(
            F.isnotnull("forming_die"), F.struct(-F.col("pending_qty"), "forming_die")
        ),
    )


def shortage_calendar(plan_df: DataFrame, schedules_df: DataFrame) -> DataFrame:
    """Count scheduled and short orders per machine and day, plus short orders in a seven-day look-ahead window."""
    short_orders_df = (
        plan_df.filter(is_short())
        .select("order_id", F.lit(True).alias("short"))
        .distinct()
    )
    scheduled_df = filter_not_null(schedules_df, "order_id", "sequenced_at").select(
        "machine", F.col("sequenced_at").cast("date").alias("work_date"), "order_id"
    )
    daily_counts_df = (
        join_aggregated(scheduled_df.distinct(), short_orders_df, ["order_id"])
        .groupBy("machine", "work_date")
        .agg(F.count("*").alias("order_count"), F.count("short").alias("short_orders"))
    )
    # Window partitions stay small: each machine has one row per day, regardless of its order count.
    look_ahead_window = (
        Window.partitionBy("machine")
        .orderBy(F.unix_date("work_date"))
        .rangeBetween(0, LOOK_AHEAD_DAYS - 1)
    )
    return daily_counts_df.withColumn(
        "short_orders_7d", F.sum("short_orders").over(look_ahead_window)
    )


def die_campaigns(plan_df: DataFrame, schedules_df: DataFrame) -> DataFrame:
    """Group each machine's consecutive orders on the same die into campaigns, and count their short orders."""
    orders_df = plan_df.groupBy("order_id").agg(
        main_die().alias("forming_die"), F.bool_or(is_short()).alias("short")
    )
    machine_orders_df = machine_order_dates(schedules_df).join(
        filter_not_null(orders_df, "forming_die"), "order_id"
    )

    is_skewed = has_hot_key(schedules_df, ["machine"])
    lagged_df = scan(
        machine_orders_df,
        ["machine"],
        ORDER_PRIORITY,
        {"die_before": lag(F.col("forming_die"))},
        is_skewed,
    )
    is_campaign_start = (~F.col("forming_die").eqNullSafe(F.col("die_before"))).cast(
        "int"
    )
    return (
        scan(
            lagged_df,
            ["machine"],
            ORDER_PRIORITY,
            {"campaign_no": running_sum(is_campaign_start)},
            is_skewed,
        )
        .groupBy("machine", "campaign_no", "forming_die")
        .agg(
            F.min("sequenced_at").alias("starts_at"),
            F.max("sequenced_at").alias("ends_at"),
            F.count("*").alias("order_count"),
            F.count_if("short").alias("short_orders"),
        )
    )
