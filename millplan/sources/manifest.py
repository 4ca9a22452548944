"""The manifest of workbooks required by a planning run, and their columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.functions.constants import typed_lit

# Maps each column name to its header in the input and output workbooks.
HEADERS = {
    "order_id": "Ordem",
    "sequenced_at": "Data sequenciamento",
    "scheduled_qty": "Quantidade",
    "material_id": "Material",
    "description": "Texto breve material",
    "item_no": "Lista comp.item",
    "required_qty": "Qtd.necessária (EINHEIT)",
    "withdrawn_qty": "Qtd.retirada (EINHEIT)",
    "on_hand_qty": "Utilização livre",
    "material_group": "Denom.grupo merc.",
    "forming_die": "Matriz de Conformação",
    "thickness_mm": "Espessura Padrão (mm)",
    "ordered_qty": "Quantidade da ordem (GMEIN)",
    "delivered_qty": "Qtd.fornecida (GMEIN)",
    "pending_qty": "Qtd_pendente",
    "inbound_qty": "Qtd_Programada",
    "opening_balance": "Saldo Inicial",
    "cumulative_demand": "Demanda Acumulada",
    "projected_balance": "Saldo Projetado",
    "status": "Status",
}

EXPORT_COLUMNS = {
    "schedules": ("order_id", "sequenced_at", "scheduled_qty"),
    "components": (
        "order_id",
        "material_id",
        "description",
        "item_no",
        "required_qty",
        "withdrawn_qty",
    ),
    "stock": (
        "material_id",
        "on_hand_qty",
        "material_group",
        "forming_die",
        "thickness_mm",
    ),
    "receipts": ("material_id", "ordered_qty", "delivered_qty"),
}
OPTIONAL_COLUMNS = ("scheduled_qty", "item_no")
MACHINE_KINDS = ("schedules", "components")

# The machines of a standard plant, and the ERP system's file name pattern for each export kind.
MACHINES = (
    "ITL50-1",
    "ITL50-2",
    "ITL75-1",
    "ITL100-1",
    "ITL130-1",
    "PERF75-1",
    "PERF85-1",
)
FILE_NAMES = {
    "schedules": "CR-{machine}-EXPORT.xlsx",
    "components": "ITENS-{machine}-EXPORT.xlsx",
    "stock": "ZPP001-EXPORT.xlsx",
    "receipts": "PROG-EXPORT.xlsx",
}

_ENTRY_TYPE = "struct<file_name:string,list_no:int,export_kind:string,machine:string,headers:array<string>>"


class ManifestEntry(NamedTuple):
    """A required workbook and the headers it must contain for planning."""

    file_name: str
    list_no: int
    export_kind: str
    machine: str | None
    headers: Sequence[str]


@dataclass(frozen=True)
class Manifest:
    """The ordered list of required workbooks. This is configuration, so it is embedded in queries as literals."""

    entries: tuple[ManifestEntry, ...]

    @classmethod
    def for_machines(cls, machines: Sequence[str] = MACHINES) -> "Manifest":
        """Build a manifest with a schedule and a component workbook per machine, plus stock and supply orders."""
        entries = []
        for kind, pattern in FILE_NAMES.items():
            headers = [
                HEADERS[name]
                for name in EXPORT_COLUMNS[kind]
                if name not in OPTIONAL_COLUMNS
            ]
            for machine in machines if kind in MACHINE_KINDS else [None]:
                entries.append(
                    ManifestEntry(
                        pattern.format(machine=machine),
                        len(entries) + 1,
                        kind,
                        machine,
                        headers,
                    )
                )
        return cls(tuple(entries))

    @classmethod
    def from_table(cls, manifest_df: DataFrame) -> "Manifest":
        """Collect a manifest table to the driver. It has two rows per machine plus two, regardless of export size."""
        rows = (
            manifest_df.select(*ManifestEntry._fields)
            .coalesce(1)
            .sortWithinPartitions("list_no", "file_name")
            .collect()
        )
        return cls(tuple(ManifestEntry(*row) for row in rows))

    def of_kind(self, *kinds: str) -> "Manifest":
        """Return a manifest filtered to the given export kinds."""
        return Manifest(
            tuple(entry for entry in self.entries if entry.export_kind in kinds)
        )

    def needed_headers(self) -> set[tuple[str, str]]:
        """Return the distinct required (export kind, header) pairs."""
        return {
            (entry.export_kind, header)
            for entry in self.entries
            for header in entry.headers
        }

    @cached_property
    def lists_file(self) -> Column:
        """A predicate that is true when ``file_name`` exactly matches a manifest entry."""
        return F.col("file_name").isin([entry.file_name for entry in self.entries])

    def as_array(self) -> Column:
        """Return all entries as a literal array of structs."""
        return typed_lit(
            [entry._asdict() for entry in self.entries], f"array<{_ENTRY_TYPE}>"
        )

    @cached_property
    def file_entry(self) -> Column:
        """The manifest entry matching ``file_name`` as a struct column, or null if there is no match."""
        entries_by_name = {entry.file_name: entry._asdict() for entry in self.entries}
        return F.try_element_at(
            typed_lit(entries_by_name, f"map<string,{_ENTRY_TYPE}>"), "file_name"
        )
