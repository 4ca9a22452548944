"""Audits of the stock and supply exports for quantities that a plan defaults to zero, ignores or duplicates."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.functions.parsing import parse_quantity
from millplan.functions.quantities import or_zero
from millplan.operators.demand import sum_pending_by
from millplan.operators.filters import filter_not_null
from millplan.operators.joins import union_by_name
from millplan.operators.supply import STRIP_GROUP, available_stock

_NON_LETTER_PATTERN = "[^A-Za-z]"


def classify_quantity_formats(
    raw_stock: DataFrame, raw_receipts: DataFrame
) -> DataFrame:
    """Classify raw stock and supply quantities as valid or by parse failure reason, and count each class per column."""
    sources = [
        (raw_stock, "on_hand_raw"),
        (raw_receipts, "ordered_raw"),
        (raw_receipts, "delivered_raw"),
    ]
    cells = union_by_name(
        *(
            df.select(
                F.lit(name).alias("source_column"),
                "material_id",
                F.col(name).alias("raw"),
            )
            for df, name in sources
        )
    )
    raw = F.col("raw")
    text_form = (
        F.when(raw.isNull(), "missing")
        .when(parse_quantity(raw).isNotNull(), "valid")
        .when(F.trim(raw) == "", "blank")
        .when(raw.contains(","), "comma")
        .when(F.trim(raw).rlike(r"[0-9]-\z"), "trailing_minus")
        .otherwise("other")
    )
    return cells.groupBy("source_column", text_form.alias("text_form")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("material_id").alias("material_count"),
        F.min(raw).alias("example_raw"),
    )


def find_duplicate_stock(stock: DataFrame, components: DataFrame) -> DataFrame:
    """Return materials with multiple strip stock rows and the false demand those rows add to a plan."""
    duplicates = (
        filter_not_null(available_stock(stock), "material_id")
        .groupBy("material_id")
        .agg(
            F.count("*").alias("stock_rows"),
            F.count_distinct(
                F.struct("on_hand_qty", "forming_die", "thickness_mm")
            ).alias("distinct_rows"),
            F.min("on_hand_qty").alias("min_on_hand"),
            F.max("on_hand_qty").alias("max_on_hand"),
        )
        .filter(F.col("stock_rows") > 1)
    )
    pending_qty = or_zero("pending_qty")
    return duplicates.join(
        sum_pending_by(components, "material_id"), "material_id", "left"
    ).withColumns(
        {
            "pending_qty": pending_qty,
            "false_demand_qty": pending_qty * (F.col("stock_rows") - 1),
        }
    )


def unstocked_demand(components: DataFrame, stock: DataFrame) -> DataFrame:
    """Return materials that have demand but no strip stock row, with the reason and the ignored stock quantity."""
    demand_by_material = (
        sum_pending_by(components, "material_id", "order_id")
        .groupBy("material_id")
        .agg(
            F.sum("pending_qty").alias("pending_qty"), F.count("*").alias("order_count")
        )
    )
    normalized_group = F.upper(
        F.regexp_replace("material_group", _NON_LETTER_PATTERN, "")
    )
    stock_by_material = stock.groupBy("material_id").agg(
        F.count_if(F.col("material_group") == STRIP_GROUP).alias("as_strip"),
        F.count_if(
            normalized_group == re.sub(_NON_LETTER_PATTERN, "", STRIP_GROUP)
        ).alias("like_strip"),
        F.sum("on_hand_qty").alias("stock_qty"),
    )
    reason = (
        F.when(F.isnull("like_strip"), "no_stock_row")
        .when(F.col("like_strip") > 0, "misspelt_group")
        .otherwise("other_group")
    )
    unstocked = demand_by_material.join(
        stock_by_material, "material_id", "left"
    ).filter(or_zero("as_strip") == 0)
    return unstocked.select(
        "material_id",
        reason.alias("reason"),
        "pending_qty",
        "order_count",
        or_zero("stock_qty").alias("ignored_stock_qty"),
    )
