"""Plan cutting layouts that slit in-stock coils to cover strip shortages.

A layout is a set of strip widths placed side by side across a coil. Each strip gets a share of the coil's
weight proportional to the width of its cuts, and the remainder is trim. Strips and coils of the same thickness
are partitioned into pools with a similar mix of widths, and the pools are planned in parallel. Leftovers are
repartitioned and planned again until no remaining coil can supply any remaining strip.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millplan.functions.parsing import parse_thickness, parse_width
from millplan.functions.quantities import is_valid_size, or_zero
from millplan.operators.demand import spellings
from millplan.operators.joins import join_aggregated, union_by_name
from millplan.operators.sequence import lag, row_number, scan
from millplan.operators.supply import COIL_GROUP, drop_known_non_strip
from millplan.session import register_pickle_by_value
from millplan.storage.scratch import IterationResults, materialize

register_pickle_by_value(__name__)

POOL_SIZE = 200
STEPS_PER_MM = 10
NEGLIGIBLE_QTY = 1e-6

_LAYOUT_SCHEMA = (
    "thickness_mm double, coil_id {id}, layout_no int, coil_width_mm double, trim_mm double, coil_qty double, "
    "material_id {id}, width_mm double, cuts int, strip_qty double, outcome string"
)
_POOL_SCHEMA = "pool bigint, pools bigint, is_coil boolean, qty double"
_PIECE_KEY = ("material_id", "is_coil", "thickness_mm", "width_mm")


def get_cutting_pieces(
    balances: DataFrame, components: DataFrame, stock: DataFrame, master: DataFrame
) -> DataFrame:
    """Return strip shortages and available coils with their ``qty``, ``thickness_mm`` and ``width_mm``.

    A coil's available quantity is its stock minus open order demand. Dimensions missing from the stock
    export and the material master are parsed from the descriptions.
    """
    thickness = F.col("thickness_mm")
    width = F.col("width_mm")
    description = F.col("usual_description")
    stock_by_material = stock.groupBy("material_id").agg(
        F.sum(
            F.when(F.col("material_group") == COIL_GROUP, F.col("on_hand_qty"))
        ).alias("coil_qty"),
        F.min(F.when(is_valid_size(thickness), thickness)).alias("thickness_mm"),
    )
    strips = drop_known_non_strip(
        balances.where(F.col("to_produce_qty") > 0), stock, master
    )
    coils = stock_by_material.where(F.isnotnull("material_id")).join(
        balances, "material_id", "left"
    )
    available_qty = F.col("coil_qty") - or_zero("pending_qty")
    pieces = union_by_name(
        strips.select(
            "material_id",
            F.lit(False).alias("is_coil"),
            F.col("to_produce_qty").alias("qty"),
        ),
        coils.where(available_qty > 0).select(
            "material_id", F.lit(True).alias("is_coil"), available_qty.alias("qty")
        ),
    )
    return (
        pieces.join(stock_by_material, "material_id", "left")
        .join(master, "material_id", "left")
        .join(spellings(components), "material_id", "left")
        .select(
            "material_id",
            "is_coil",
            F.col("qty").cast("double"),
            F.coalesce(thickness, parse_thickness(description)).alias("thickness_mm"),
            F.coalesce(
                F.when(is_valid_size(width), width), parse_width(description)
            ).alias("width_mm"),
        )
    )


def plan_cuts(
    pieces: DataFrame,
    edge_trim_mm: float,
    max_trim_share: float,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Return one row per layout and strip, plus one row for each strip's remaining shortage.

    Each strip's ``strip_qty`` sums to its shortage. ``outcome`` is ``cut`` for layout rows and ``no_coil`` or
    ``no_size`` for remaining shortages; coils with unknown dimensions also get a ``no_size`` row. A layout is
    feasible if its trim is at least ``edge_trim_mm`` and at most ``max_trim_share`` of the coil's width.
    Regardless of ``pool_size``, no feasible layout exists for the leftover coils and strips.
    """
    pieces = materialize(pieces)
    is_coil = F.col("is_coil")
    has_size = F.isnotnull("thickness_mm") & F.isnotnull("width_mm")
    layout_ddl = _LAYOUT_SCHEMA.format(
        id=pieces.schema["material_id"].dataType.simpleString()
    )
    schema = StructType.fromDDL(f"{layout_ddl}, {_POOL_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def plan_pool(pool: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_plan_pool_cuts(pool.to_pylist(), edge_trim_mm, max_trim_share)),
            arrow_schema,
        )

    pass_results = IterationResults()
    leftovers = IterationResults()
    remaining = pieces.where(has_size)
    for pass_no in count():
        split_pieces = pass_no % 2 == 1
        pools = _assign_pools(remaining, pool_size, split_pieces).groupBy(
            "thickness_mm", "pool"
        )
        planned = pass_results.add(
            pools.applyInArrow(plan_pool, schema).withColumn("pass_no", F.lit(pass_no))
        )
        remaining = (
            leftovers.add(_get_remaining_pieces(planned, not split_pieces))
            .where(~F.col("settled"))
            .drop("settled")
        )
        if remaining.isEmpty():
            break

    coil_window = Window.partitionBy("coil_id").orderBy("pass_no", "pool", "layout_no")
    cuts = (
        pass_results.read()
        .where(F.col("outcome") == "cut")
        .withColumn("layout_no", F.dense_rank().over(coil_window))
    )
    shortages = (
        leftovers.read()
        .where(F.col("settled") & ~is_coil)
        .withColumn("outcome", F.lit("no_coil"))
    )
    unsized = pieces.where(~has_size).withColumn("outcome", F.lit("no_size"))
    coil_renames = {
        "material_id": "coil_id",
        "width_mm": "coil_width_mm",
        "qty": "coil_qty",
    }
    strips = union_by_name(shortages, unsized.where(~is_coil)).withColumnRenamed(
        "qty", "strip_qty"
    )
    result = union_by_name(
        cuts, strips, unsized.where(is_coil).withColumnsRenamed(coil_renames)
    )
    return result.select(*StructType.fromDDL(layout_ddl).names)


def _assign_pools(pieces: DataFrame, pool_size: int, split_pieces: bool) -> DataFrame:
    """Assign each piece to a ``pool``, where ``pools`` is the number of pools for its thickness.

    Without ``split_pieces``, pool 0 also gets the largest piece of each width, so it finds a layout if one exists.
    With it, when coils or strips are fewer than the pools, their quantities are split so every pool gets some.
    """
    group_keys = ["thickness_mm", "is_coil"]
    row_index = F.col("turn") - 1
    num_pools = F.col("pools")
    group_sizes = pieces.groupBy(*group_keys).agg(F.count("*").alias("peers"))
    group_sizes = group_sizes.withColumn(
        "pools",
        F.ceil(F.max("peers").over(Window.partitionBy("thickness_mm")) / pool_size),
    )
    scan_exprs = {"turn": row_number(), "width_before": lag(F.col("width_mm"))}
    ranked = join_aggregated(
        scan(
            pieces, group_keys, ["width_mm", -F.col("qty"), "material_id"], scan_exprs
        ),
        group_sizes,
        group_keys,
    )
    if not split_pieces:
        return ranked.withColumn(
            "pool",
            F.when(
                F.col("width_mm") == F.col("width_before"), row_index % num_pools
            ).otherwise(0),
        )
    pool_ids = F.when(
        F.col("peers") < num_pools, F.sequence(row_index, num_pools - 1, "peers")
    ).otherwise(F.array(row_index % num_pools))
    return ranked.withColumn("qty", F.col("qty") / F.size(pool_ids)).withColumn(
        "pool", F.explode(pool_ids)
    )


def _get_remaining_pieces(planned: DataFrame, is_unsplit_pass: bool) -> DataFrame:
    """Return each piece's leftover quantity after a pass, marked ``settled`` if its thickness has no layout left."""
    is_leftover = F.isnull("outcome")
    is_coil = F.col("is_coil")
    has_coils_and_strips = F.bool_or(is_leftover & is_coil) & F.bool_or(
        is_leftover & ~is_coil
    )
    is_settled = (
        ~has_coils_and_strips
        | (F.max("pools") == 1)
        | (F.bool_and(is_leftover) & F.lit(is_unsplit_pass))
    )
    pieces = (
        planned.where(is_leftover).groupBy(*_PIECE_KEY).agg(F.sum("qty").alias("qty"))
    )
    return join_aggregated(
        pieces,
        planned.groupBy("thickness_mm").agg(is_settled.alias("settled")),
        ["thickness_mm"],
    )


def _plan_pool_cuts(
    pieces: list[dict], edge_trim_mm: float, max_trim_share: float
) -> Iterator[dict]:
    """Yield the cuts for one pool, along with its leftover pieces, which have no ``outcome``.

    Each layout runs until its coil is used up or one of its strips is covered, so nothing is overproduced.
    """
    pieces.sort(key=_qty_desc_sort_key)
    strips = [piece for piece in pieces if not piece["is_coil"]]
    for coil in (piece for piece in pieces if piece["is_coil"]):
        layout_no = 0
        while coil["qty"] > NEGLIGIBLE_QTY:
            cuts = find_best_layout(
                [strip["width_mm"] for strip in strips], coil["width_mm"] - edge_trim_mm
            )
            shares = {
                index: num_cuts * strips[index]["width_mm"] / coil["width_mm"]
                for index, num_cuts in cuts.items()
            }
            trim_share = 1 - sum(shares.values())
            if not cuts or trim_share > max_trim_share:
                break

            layout_no += 1
            run_qty = min(
                coil["qty"],
                *(strips[index]["qty"] / share for index, share in shares.items()),
            )
            coil["qty"] -= run_qty
            for index, share in shares.items():
                strips[index]["qty"] -= run_qty * share
                yield strips[index] | {
                    "coil_id": coil["material_id"],
                    "layout_no": layout_no,
                    "coil_width_mm": coil["width_mm"],
                    "trim_mm": round(trim_share * coil["width_mm"], 6),
                    "coil_qty": run_qty,
                    "cuts": cuts[index],
                    "strip_qty": run_qty * share,
                    "outcome": "cut",
                }
            strips = sorted(
                (strip for strip in strips if strip["qty"] > NEGLIGIBLE_QTY),
                key=_qty_desc_sort_key,
            )
        if coil["qty"] > NEGLIGIBLE_QTY:
            yield coil
    yield from strips


def _qty_desc_sort_key(piece: dict) -> tuple:
    return -piece["qty"], piece["material_id"]


def find_best_layout(widths: Sequence[float], usable_mm: float) -> Counter[int]:
    """Return the number of cuts per index in ``widths`` that best fills the usable width (unbounded knapsack).

    Ties are broken in favour of the layout that uses only the earliest widths in the list.
    """
    capacity = max(math.floor(round(usable_mm * STEPS_PER_MM, 6)), 0)
    scaled_widths = [
        max(math.ceil(round(width * STEPS_PER_MM, 6)), 1) for width in widths
    ]

    # Bit n of reachable[k] is set if cuts of the first k widths can sum to a scaled width of exactly n.
    reachable = [1]
    capacity_mask = (2 << capacity) - 1
    for shift in scaled_widths:
        bits = reachable[-1]
        if bits >> capacity:
            break
        while shift <= capacity:
            bits |= (bits << shift) & capacity_mask
            shift *= 2
        reachable.append(bits)

    cuts = Counter()
    remaining_width = reachable[-1].bit_length() - 1
    for index in reversed(range(len(reachable) - 1)):
        while not reachable[index] >> remaining_width & 1:
            cuts[index] += 1
            remaining_width -= scaled_widths[index]
    return cuts
