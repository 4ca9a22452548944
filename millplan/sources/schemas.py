"""DDL schemas for the export tables."""

_COMPONENT_SCHEMA = (
    "machine string, order_id bigint, material_id bigint, description string, item_no string, "
    "required_qty decimal(18,3), withdrawn_qty decimal(18,3)"
)
_STOCK_SCHEMA = "material_id bigint, on_hand_raw string, material_group string, forming_die string, thickness_mm double"

SCHEMAS = {
    "components": _COMPONENT_SCHEMA,
    "schedules": "machine string, order_id bigint, sequenced_at timestamp_ntz, scheduled_qty decimal(18,3)",
    "stock": _STOCK_SCHEMA,
    "receipts": "material_id bigint, ordered_raw string, delivered_raw string, order_id bigint, due_raw string",
    "stock_updates": f"update_id bigint, {_STOCK_SCHEMA}, exported_at timestamp_ntz, arrived_at timestamp_ntz",
    "component_changes": (
        f"change_id bigint, {_COMPONENT_SCHEMA}, removed boolean, changed_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "export_files": (
        "file_id bigint, plant_id bigint, run_at timestamp_ntz, file_name string, arrived_at timestamp_ntz, "
        "file_bytes binary"
    ),
    "material_master": (
        "material_id bigint, material_group string, width_mm double, lot_size decimal(18,3), lead_days int"
    ),
    "export_manifest": "file_name string, list_no int, export_kind string, machine string, headers array<string>",
}
