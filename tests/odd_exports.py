"""Small synthetic export tables with nulls, duplicates, ties, cycles and edge-case text.

The data is skewed: one material accounts for about a third of all rows.
"""

import random
from datetime import datetime, timedelta

from millplan.operators.supply import COIL_GROUP, STRIP_GROUP
from millplan.sources.manifest import MACHINES
from tests.support import at

HOT_MATERIAL = 1

# Synthetic strings that exercise parsing, escaping and encoding edge cases.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " strip ",
    'a "b", c',
    "line\nbreak",
    "cr\r\nlf",
    "cr\ronly",
    "ação 😀",
    "\\",
    "#1",
    "a<b&c",
    "Ｚ",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "1,5",
    "12-",
    "NaN",
    "1.234,500",
    " 7 ",
    "1e2",
    "-40",
    "0",
    "+3.0005",
    ".5",
    "1e15",
]
EDGE_CASE_DATES = [
    None,
    "",
    "sem. 14",
    "2025-02-30",
    "00.00.0000",
    " 05.03.2025 ",
    "2025-03-09 02:30:00",
    "2025-3-5",
]


def generate_edge_case_tables(seed=7):
    """Return rows by table name, with values in schema column order."""
    rng = random.Random(seed)

    def maybe_edge_case(edge_cases, default, probability=0.08):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def random_material_id():
        return maybe_edge_case(
            [None], HOT_MATERIAL if rng.random() < 1 / 3 else rng.randint(2, 30), 0.03
        )

    def random_order_id():
        return maybe_edge_case([None], rng.randint(100, 190), 0.03)

    def random_machine(order_id):
        return maybe_edge_case(
            ["PERF75-2", MACHINES[0]], MACHINES[(order_id or 0) % len(MACHINES)]
        )

    def random_timestamp():
        default = at("03-03") + timedelta(
            days=rng.randint(0, 12), hours=rng.choice([0, 0, 2.5, 22])
        )
        return maybe_edge_case(
            [None, at("01-01"), datetime(9999, 12, 20), at("03-09 02:30")], default
        )

    def make_component_row():
        order_id = random_order_id()
        material_id = random_material_id()
        required = maybe_edge_case(
            [None, -3, 0, 0.5, 1, 9000],
            rng.choice([10, 20, 30, 1.1, 2.2, 47.125]),
            0.15,
        )
        withdrawn = maybe_edge_case(
            [None, -2, required, 60], rng.choice([0, 0, 5]), 0.3
        )
        description = maybe_edge_case(
            [None, *EDGE_CASE_TEXTS], f"strip {material_id}", 0.2
        )
        item_no = maybe_edge_case([None], rng.choice(["0010", "0020", "0030"]))
        return (
            random_machine(order_id),
            order_id,
            material_id,
            description,
            item_no,
            required,
            withdrawn,
        )

    def make_stock_row(material_id):
        quantity = rng.choice([0, 10, 30, 60, 150, 400]) * (
            8 if material_id == HOT_MATERIAL else 1
        )
        return (
            material_id,
            maybe_edge_case(EDGE_CASE_NUMBERS, str(quantity), 0.2),
            maybe_edge_case([None, COIL_GROUP, STRIP_GROUP.lower()], STRIP_GROUP, 0.15),
            maybe_edge_case(
                [None, "", 'CORTE 1/2" Ø'], rng.choice(["D1", "D2", "d1"]), 0.15
            ),
            maybe_edge_case(
                [None, float("nan"), 0.0], rng.choice([1.5, 1.55, 3.0, 3.45]), 0.15
            ),
        )

    def make_receipt_row():
        due_date = maybe_edge_case(
            EDGE_CASE_DATES, f"2025-03-{rng.randint(3, 18):02d}", 0.3
        )
        ordered = str(rng.choice([20, 50, 120]))
        delivered = str(rng.choice([0, 0, 10, 130]))
        supply_order = rng.choice([random_order_id(), 900 + rng.randint(0, 20)])
        return (
            random_material_id(),
            maybe_edge_case(EDGE_CASE_NUMBERS, ordered, 0.15),
            maybe_edge_case(EDGE_CASE_NUMBERS, delivered, 0.15),
            supply_order,
            due_date,
        )

    def random_event_times():
        days = rng.choice([0, 1, 6, 7, 14, 27, 28, 40])
        event_time = at("03-03") + timedelta(days=days, hours=rng.choice([0, 6]))
        return event_time, event_time + timedelta(hours=rng.choice([0, 1, 24, 25, 700]))

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    slots = [
        (
            random_machine(order_id),
            order_id,
            random_timestamp(),
            maybe_edge_case([None, -5, 0, 1], 8, 0.3),
        )
        for order_id in _generate_rows(random_order_id, 150)
    ]
    stock = [
        make_stock_row(material_id) for material_id in [None, *range(2, 28), 3, 4, 5]
    ]
    return {
        "components": add_duplicates(_generate_rows(make_component_row, 400)),
        "schedules": add_duplicates(slots),
        "stock": [
            *add_duplicates(stock),
            (HOT_MATERIAL, "900", STRIP_GROUP, "D1", 1.5),
        ],
        "receipts": add_duplicates(_generate_rows(make_receipt_row, 60)),
        "stock_updates": add_duplicates(
            [
                (event_id, *make_stock_row(random_material_id()), *random_event_times())
                for event_id in range(90)
            ]
        ),
        "component_changes": add_duplicates(
            [
                (
                    event_id,
                    *make_component_row(),
                    rng.random() < 0.2,
                    *random_event_times(),
                )
                for event_id in range(160)
            ]
        ),
        "export_files": [
            (file_id, 1, "03-03", name, "03-03", content)
            for file_id, (name, content) in enumerate(
                [("PROG-EXPORT.xlsx", b""), ("zpp001-export.xlsx", b"x")]
            )
        ],
    }


def _generate_rows(row_factory, count):
    return [row_factory() for _ in range(count)]
