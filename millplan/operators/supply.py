"""Supply that can cover demand: available stock and open production orders."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.functions.parsing import (
    STANDARD_FORMATS,
    CellFormats,
    parse_quantity,
    parse_time,
)
from millplan.functions.quantities import floor_at_zero, nan_to_null, or_zero
from millplan.operators.filters import filter_not_null
from millplan.operators.joins import join_aggregated

# Material groups for slit strip and uncut coils in the stock export.
STRIP_GROUP = "IN - FITA SLITTER"
COIL_GROUP = "MP - BOBINA"
# Sentinel value for a missing lead time in the material master.
UNKNOWN_LEAD_DAYS = 999


@cache
def _read(parse: Callable[..., Column], name: str, *options: object) -> Column:
    return parse(F.col(name), *options)


def typed_stock(stock: DataFrame, formats: CellFormats = STANDARD_FORMATS) -> DataFrame:
    """Add ``on_hand_qty`` (null if the raw value is not numeric) and replace NaN thicknesses with null."""
    on_hand = _read(parse_quantity, "on_hand_raw", formats.scale)
    return stock.withColumns(
        {"on_hand_qty": on_hand, "thickness_mm": _read(nan_to_null, "thickness_mm")}
    )


def parse_receipts(
    receipts: DataFrame, formats: CellFormats = STANDARD_FORMATS
) -> DataFrame:
    """Parse the quantity and date strings of supply orders. Unparseable values become null."""
    return receipts.select(
        "material_id",
        "order_id",
        _read(parse_quantity, "ordered_raw", formats.scale).alias("ordered_qty"),
        _read(parse_quantity, "delivered_raw", formats.scale).alias("delivered_qty"),
        _read(parse_time, "due_raw", formats.time_format).alias("due_at"),
    )


def filter_by_material_group(stock: DataFrame, group: str = STRIP_GROUP) -> DataFrame:
    """Return the stock rows whose material group exactly matches ``group``."""
    return stock.filter(F.col("material_group") == group)


def available_stock(
    stock: DataFrame, group: str = STRIP_GROUP, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one group's typed stock rows. Unparseable quantities become 0, and materials are not deduplicated."""
    return filter_by_material_group(stock, group).select(
        *scope,
        "material_id",
        or_zero("on_hand_qty").alias("on_hand_qty"),
        "forming_die",
        "thickness_mm"
    )


def positive_stock(
    stock: DataFrame, group: str = STRIP_GROUP, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the available stock rows with a positive on-hand quantity."""
    return available_stock(stock, group, scope).filter(F.col("on_hand_qty") > 0)


def drop_known_non_strip(
    df: DataFrame, stock: DataFrame, material_master: DataFrame
) -> DataFrame:
    """Drop rows whose material is known not to be strip.

    A material is non-strip if it has a group in the stock export or the material master and none of its groups
    is strip, ignoring case, spacing and punctuation. Unknown materials are kept, as they may be out-of-stock strip.
    """
    normalized_group = F.regexp_replace(F.upper("material_group"), "[^A-Z]", "")
    groups_df = stock.select("material_id", "material_group").unionByName(
        material_master.select("material_id", "material_group")
    )
    is_strip = F.bool_or(normalized_group == "".join(filter(str.isalpha, STRIP_GROUP)))
    non_strip_df = (
        groups_df.filter(normalized_group != "")
        .groupBy("material_id")
        .agg(is_strip.alias("is_strip"))
        .filter("NOT is_strip")
    )
    return join_aggregated(df, non_strip_df, ["material_id"], "left_anti")


def get_supply_terms(material_master: DataFrame) -> DataFrame:
    """Return each material's ``lot_size`` and ``lead_days``, replacing invalid or sentinel values with null."""
    lot_size = F.col("lot_size")
    lead_days = F.col("lead_days")
    return material_master.select(
        "material_id",
        F.when(lot_size > 0, lot_size).alias("lot_size"),
        F.when((lead_days >= 0) & (lead_days < UNKNOWN_LEAD_DAYS), lead_days).alias(
            "lead_days"
        ),
    )


def get_forming_dies(stock: DataFrame) -> DataFrame:
    """Return one ``forming_die`` per strip material, taking the minimum if its stock rows list several."""
    strip_stock = filter_not_null(available_stock(stock), "material_id")
    return strip_stock.groupBy("material_id").agg(
        F.min("forming_die").alias("forming_die")
    )


def undelivered_qty() -> Column:
    """Return ordered minus delivered quantity: negative after an over-delivery, null if either is null."""
    return F.col("ordered_qty") - F.col("delivered_qty")


@cache
def open_quantity() -> Column:
    """Return a supply order's outstanding quantity. A null delivered quantity leaves the whole order open."""
    return floor_at_zero(or_zero("ordered_qty") - or_zero("delivered_qty"))


def open_supply(receipts: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Sum open quantities as ``inbound_qty``, grouped by material and any additional ``group_by`` columns."""
    valid_receipts = filter_not_null(receipts, "material_id")
    return valid_receipts.groupBy(*group_by, "material_id").agg(
        F.sum(open_quantity()).alias("inbound_qty")
    )
