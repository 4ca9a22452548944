"""The four typed exports that serve as planning inputs."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millplan.operators.filters import filter_not_null
from millplan.operators.joins import union_by_name
from millplan.operators.sequence import has_hot_key


@dataclass(frozen=True)
class Exports:
    """Component lines, schedules, stock and supply orders, with typed quantities. IDs may be numeric or strings."""

    components: DataFrame
    schedules: DataFrame
    stock: DataFrame
    receipts: DataFrame | None = None
    """Optional for rules that ignore inbound supply."""
    scope: tuple[str, ...] = ()
    """Key columns that partition the data into independently planned sets of exports."""
    maybe_hot: bool | None = None
    """Override for :attr:`has_hot_material`, for when the result is known or expensive to compute."""

    @cached_property
    def has_hot_material(self) -> bool:
        """Whether any material is a hot key whose combined demand and supply may be too large for one task.

        Requires a scan of the material column. Without a hot key, ordered operations use plain window functions.
        """
        if self.maybe_hot is not None:
            return self.maybe_hot
        keys = [*self.scope, "material_id"]
        key_dfs = [
            table.select(*keys)
            for table in (self.components, self.receipts)
            if table is not None
        ]
        combined = union_by_name(
            *key_dfs, self.stock.select(*keys, F.lit(1).alias("stock_row"))
        )
        return has_hot_key(
            filter_not_null(combined, "material_id"),
            keys,
            "count(*) * greatest(count(stock_row), 1)",
        )

    def without(self, materials: DataFrame) -> "Exports":
        """Return a copy that excludes the demand and stock of the given materials."""
        return replace(
            self,
            components=self.components.join(materials, "material_id", "left_anti"),
            stock=self.stock.join(materials, "material_id", "left_anti"),
            maybe_hot=self.has_hot_material,
        )
