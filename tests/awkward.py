"""Synthetic data for all input tables, in which nearly every value is an edge case.

Low-cardinality ids force key collisions, numbers are boundary values, and files are malformed.
Only primary keys and non-null constraints are respected, and resent rows are exact duplicates.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.rows import TODAY

PRODUCTS = ["P1", "P2", "P3", "p1", "P/", "PI", "Q/", "R/I", "RI/", "É" * 21]
LOCATIONS = ["L1", "L2", "L3", "L4", "L5", "l1", "L" * 21]
SUPPLIERS = [f"S{n}" for n in range(1, 15)]
ORDERS = [f"PO{n}" for n in range(1, 41)]

NAMES = [
    "Bolt",
    "bolt",
    "Bolt ",
    "Bölt",
    "Bölt",
    "a - b",
    "\U0001f529",
    "～",
    "n" * 101,
]
MONTHS = [
    "Jun-25",
    "06/2025",
    "2025-06",
    "Dec-24",
    "01/2025",
    "2025-02",
    "May-25",
    "Jun-99",
]
BAD_MONTHS = [
    "JUN-25",
    "13/2025",
    "2025-00",
    "6/2025",
    "2025-06 ",
    "2025-06\n",
    "Q2-25",
    "",
]
AGES_IN_DAYS = [
    -5,
    -1,
    0,
    1,
    30,
    31,
    60,
    61,
    89,
    90,
    91,
    120,
    121,
    180,
    181,
    242,
    243,
    244,
    275,
]

NUMBER_TEXTS = [
    "+7",
    " 12 ",
    "-4",
    "-0.4",
    "-0.004",
    "-0.005",
    "0.0004",
    "0.0005",
    "2.5",
    "0.95",
]
NUMBER_TEXTS += [
    "5.04",
    "5.05",
    "9.95",
    "99999.5",
    "2147483648",
    "9999999999.4",
    "9999999999.5",
]
NUMBER_TEXTS += [
    "",
    " ",
    ".5",
    "5.",
    "1e1",
    "1 2",
    "\t3",
    "n/a",
    "٣",
    "0x1",
    "NaN",
    "3.0",
]
DATE_TEXTS = [
    "2025-02-30",
    "2024-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
]
DATE_TEXTS += [
    "2025-6-1",
    " 2025-06-01",
    "2025-06-01 ",
    "2025-06-01T00",
    "01-06-2025",
    "20250601",
]
DATE_TEXTS += [
    "31-04-2025",
    "2/30/2025",
    "02/09/2025",
    "13/1/2025",
    "1/1/25",
    "",
    "to follow",
]
ID_TEXTS = ["", " ", " P1", "s1", "X" * 21, "X" * 51, '"a,b"', " ", "x\r"]


class RandomValueGenerator(Random):
    def one(self, *choices):
        return self.choice(choices)

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def product(self) -> str:
        return self.mostly("P1", PRODUCTS, 0.65)

    def units(self) -> int | None:
        return self.mostly(
            self.one(0, 10, 20, 50, 100, 110, 111, 200), [None, -10, 10**10]
        )

    def cost(self) -> str | None:
        return self.one(
            "10.00", "12.50", "0.50", "-0.50", "0.00", "0.05", "100.01", None
        )

    def day(self) -> date:
        return TODAY - timedelta(days=self.choice(AGES_IN_DAYS))

    def time(self) -> datetime:
        midnight = datetime.fromisoformat(self.day().isoformat())
        timestamp = midnight + timedelta(
            seconds=self.one(0, 0, 0.25, 3599.5, 3600, 86399.999999)
        )
        # This time falls in the North American daylight saving time (DST) gap.
        return self.mostly(timestamp, [datetime(2025, 3, 9, 2, 30)], 0.04)

    def stock_fields(self) -> dict:
        return {
            "current_stock": self.units(),
            "reorder_level": self.units(),
            "max_stock_level": self.mostly(
                self.one(100, 150, 200, 305), [None, 0, -5], 0.2
            ),
            "safety_stock": self.one(0, 10, 20, 50, None, -10),
            "last_movement": self.mostly(self.time(), [None]),
            "unit_cost": self.cost(),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomValueGenerator(seed)
    tables = {
        **_generate_master_data(rng),
        **_generate_purchasing_tables(rng),
        "inventory_transactions": _add_duplicates(rng, _generate_movements(rng)),
        "transfer_requests": _generate_transfer_requests(rng),
        "inventory_changes": _add_duplicates(rng, _generate_inventory_changes(rng)),
        "stg_supplier_delivery": _add_duplicates(rng, _generate_staged_deliveries(rng)),
        "inbound_file_lines": _generate_file_lines(rng),
    }
    for name, rows in _build_steady_product_rows().items():
        tables[name] += rows
    return tables


def _build_steady_product_rows() -> dict[str, list[dict]]:
    """Build cases that random data rarely covers: August boundary dates and an outlier quantity."""
    boundary_times = [datetime(2025, 8, 1), datetime(2025, 8, 31)] * 2
    boundary_times += [
        datetime(2025, 7, 31),
        datetime(2025, 8, 1, 0, 0, 1),
        datetime(2025, 9, 1),
    ]
    product = {"product_id": "steady"}
    return {
        "products": [product],
        "inventory_master": [
            {
                **product,
                "location_id": location,
                "current_stock": 1000,
                "last_movement": moved_at,
            }
            for location, moved_at in zip(LOCATIONS, boundary_times)
        ],
        "inventory_transactions": [
            {**product, "transaction_id": f"U{index}", "quantity": quantity}
            for index, quantity in enumerate([5] * 20 + [500])
        ],
    }


def _add_duplicates(rng: RandomValueGenerator, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_master_data(rng: RandomValueGenerator) -> dict[str, list[dict]]:
    def random_status() -> str | None:
        return rng.one("Y", "Y", "N", None, "y")

    inventory_keys = [
        (p, loc) for p in [*PRODUCTS, "P9"] for loc in [*LOCATIONS[1:], "L9"]
    ]
    return {
        "products": [
            {
                "product_id": product,
                "product_name": rng.choice(NAMES),
                "category": rng.one("A", "a", "B", "c" * 31),
                "unit_cost": rng.cost() or "1.00",
                "weight_kg": rng.one("1.5", "0"),
                "automotive_grade": rng.one("Y", "N", "y"),
                "active_status": random_status(),
            }
            for product in PRODUCTS
        ],
        "locations": [
            {
                "location_id": location,
                "location_name": rng.one("North", "north", "Süd/Ost", "a", ""),
                "location_type": rng.one("PLANT", "PLANT", "WAREHOUSE", "DEPOT"),
                "country": rng.one("X", "x", "Y"),
                "capacity": rng.units(),
                "active_status": random_status(),
            }
            for location in LOCATIONS
        ],
        "suppliers": [
            {
                "supplier_id": supplier,
                "supplier_name": rng.choice(NAMES),
                "country": rng.one("X", "X", "X", "Y"),
                "supplier_type": rng.one("OEM", "AFTERMARKET", "oem"),
                "quality_rating": rng.one("0.9", "1.0", "5.0", "5.1", None),
                "lead_time_days": rng.one(-1, 0, 14, None),
                "active_status": random_status(),
            }
            for supplier in SUPPLIERS
        ],
        "inventory_master": [
            {"product_id": product, "location_id": location, **rng.stock_fields()}
            for product, location in rng.sample(inventory_keys, 62)
        ],
    }


def _generate_purchasing_tables(rng: RandomValueGenerator) -> dict[str, list[dict]]:
    def generate_order(po_number: str) -> dict:
        order_date = rng.day()
        return {
            "po_number": po_number,
            "supplier_id": rng.choice([*SUPPLIERS, "S99"]),
            "order_date": order_date,
            "expected_date": rng.day(),
            "actual_date": rng.mostly(
                order_date + timedelta(rng.one(-60, 0, 4, 9, 16, 25)), [None]
            ),
            "total_amount": rng.cost(),
            "order_status": rng.one(
                "DELIVERED", "DELIVERED", "PENDING", "CANCELLED", "Delivered"
            ),
        }

    def generate_line_item() -> dict:
        return {
            "po_number": rng.choice([*ORDERS[:34], "PO99"]),
            "product_id": rng.choice([*PRODUCTS[:8], "P9"]),
            "quantity": rng.units(),
            "unit_price": rng.cost(),
        }

    def generate_delivery() -> dict:
        delivery_date = date(2025, 6, rng.one(1, 2, 3, 30))
        return {
            "supplier_id": rng.mostly("S1", [*SUPPLIERS[:12], "S99"], 0.7),
            "po_number": rng.mostly(rng.choice(ORDERS[:4]), [*ORDERS, "PO99"], 0.3),
            "delivery_date": delivery_date,
            "promised_date": delivery_date - timedelta(rng.one(-1, 0, 1, 2, 3, 5, 6)),
            "quality_rating": rng.one(
                "2.9", "3.0", "3.5", "4.0", "4.5", "5.0", "7.5", None
            ),
            "qty_delivered": rng.one(0, 3, 7, 100, 100, -5, None),
            "qty_rejected": rng.one(0, 0, 1, 2, 9, -1, None),
            "performance_month": rng.mostly(rng.choice(MONTHS), BAD_MONTHS, 0.25),
        }

    return {
        "purchase_orders": [generate_order(po_number) for po_number in ORDERS],
        "po_line_items": [generate_line_item() for _ in range(70)],
        "supplier_performance": [generate_delivery() for _ in range(120)],
    }


def _generate_movements(rng: RandomValueGenerator) -> list[dict]:
    return [
        {
            "transaction_id": f"T{index}",
            "product_id": rng.mostly(rng.product(), [None, "P9", "P99"]),
            "location_id": rng.mostly(rng.choice(LOCATIONS), [None, "L9"]),
            "transaction_type": rng.mostly(
                rng.one("ISSUE", "RECEIPT", "TRANSFER"),
                [None, "issue", "RECEIPT ", "ADJUST"],
            ),
            "quantity": rng.one(-100, -50, -10, -10, -1, 0, 1, 10, 50, 100, None),
            "unit_cost": rng.cost(),
            "transaction_date": rng.mostly(
                rng.time() + timedelta(rng.one(0, 0, 7)), [None]
            ),
            "reference_no": rng.one(
                f"N{rng.randrange(40)}", "N1", "PO1", "PO38", None, "r" * 31
            ),
            "created_by": rng.mostly("clerk", [None, "c" * 51]),
        }
        for index in range(900)
    ]


def _generate_transfer_requests(rng: RandomValueGenerator) -> list[dict]:
    return [
        {
            "request_seq": sequence,
            "product_id": rng.mostly(rng.product(), [None, "P9", "P99"]),
            "from_location": rng.mostly(rng.choice(LOCATIONS), [None, "L9"]),
            "to_location": rng.mostly(rng.choice(LOCATIONS), [None, "L9"]),
            "quantity": rng.mostly(rng.one(10, 10, 20, 50, 100), [None, 0, -10]),
            "approved_by": rng.one("lead", None),
            "requested_at": rng.time(),
        }
        for sequence in rng.sample(range(-50, 5000), 400)
    ]


def _generate_inventory_changes(rng: RandomValueGenerator) -> list[dict]:
    def generate_change(sequence: int) -> dict:
        row = {"product_id": rng.product(), "location_id": rng.one(*LOCATIONS, None)}
        row |= rng.stock_fields()
        return {
            "change_seq": sequence,
            "operation_type": rng.mostly(
                rng.one("INSERT", "UPDATE", "UPDATE", "DELETE"), [None, "update"]
            ),
            "inventory_id": rng.one(
                "I1", f"I{rng.randrange(50, 75)}", rng.one("I2", None)
            ),
            **rng.mostly(row, [dict.fromkeys(row)]),
            "changed_by": rng.one("planner", None),
            "changed_at": rng.time(),
        }

    return [generate_change(sequence) for sequence in rng.sample(range(-50, 5000), 330)]


def _random_number_text(rng: RandomValueGenerator, *defaults: str) -> str:
    return rng.mostly(rng.choice(defaults), NUMBER_TEXTS, 0.2)


def _random_date_text(rng: RandomValueGenerator, *defaults: str) -> str:
    return rng.mostly(rng.choice(defaults), DATE_TEXTS, 0.15)


def _random_id_text(rng: RandomValueGenerator, *defaults: str) -> str:
    return rng.mostly(rng.choice(defaults), ID_TEXTS, 0.06)


def _generate_delivery_fields(rng: RandomValueGenerator) -> list[str]:
    return [
        _random_id_text(rng, "D1", "PERF-0000000123", "", "7" * 19, "D5x"),
        _random_id_text(rng, "S1", "S1", "S2", "S14"),
        _random_id_text(rng, *ORDERS[:4]),
        _random_date_text(rng, "2025-06-01", "2025-06-02", "2025-07-01"),
        _random_date_text(rng, "2025-06-01", "2025-05-30"),
        _random_number_text(rng, "4.45", "1", ""),
        _random_number_text(rng, "100", "7"),
        _random_number_text(rng, "0", "3", ""),
        rng.mostly("06/2025", ["", "m" * 11]),
    ]


def _generate_staged_deliveries(rng: RandomValueGenerator) -> list[dict]:
    columns = ["performance_id", "supplier_id", "po_number", "delivery_date_txt"]
    columns += [
        "promised_date_txt",
        "quality_rating_txt",
        "qty_delivered_txt",
        "qty_rejected_txt",
    ]

    def generate_row() -> dict:
        fields = (
            rng.mostly(text, [None, f"{text}\n"], 0.04)
            for text in _generate_delivery_fields(rng)
        )
        batch_id = rng.one(
            "SD_20250830230000", "SD_20250831230000", "SD_20250915020000", None
        )
        return {"batch_id": batch_id, **dict(zip(columns, fields))}

    return [generate_row() for _ in range(300)]


def _generate_record_fields(rng: RandomValueGenerator, folder: str) -> list[str]:
    def rand_id(*defaults: str) -> str:
        return _random_id_text(rng, *defaults)

    def rand_number(*defaults: str) -> str:
        return _random_number_text(rng, *defaults)

    def rand_date(*defaults: str) -> str:
        return _random_date_text(rng, *defaults)

    if folder == "products":
        text_fields = [rand_id(*PRODUCTS), rand_id("Bolt"), rand_id("A", " A ", "a")]
        numeric_fields = [rand_number("1.005", "2.50", "0"), rand_number("1.0005", "2")]
        return [
            *text_fields,
            *numeric_fields,
            rand_id("Y", "N"),
            rand_id("Y"),
            rand_date("2024-01-01"),
            rand_date(""),
        ]
    if folder == "inventory":
        text_fields = [
            rand_id(f"I{rng.randrange(90)}"),
            rand_id(*PRODUCTS),
            rand_id(*LOCATIONS),
        ]
        stock_levels = [rand_number("0", "10", "110", "111", "200") for _ in range(4)]
        return [
            *text_fields,
            *stock_levels,
            rand_date("31-08-2025", ""),
            rand_number("1.50"),
        ]
    if folder == "purchase_orders":
        dates = [
            rand_date("8/1/2025", "08/01/2025"),
            rand_date("12/31/2025"),
            rand_date("8/9/2025", ""),
        ]
        status = rand_id("PENDING", "DELIVERED", "CANCELLED")
        return [
            rand_id(*ORDERS),
            rand_id(*SUPPLIERS),
            *dates,
            rand_number("10.005", ""),
            status,
            rand_id("buyer"),
        ]
    if folder == "suppliers":
        text_fields = [
            rand_id(*SUPPLIERS[:10]),
            rand_id("Forge"),
            rand_id("X"),
            rand_id("OEM"),
        ]
        return [
            *text_fields,
            rand_number("4.5"),
            rand_number("14"),
            rand_id("net 30"),
            rand_id("none"),
            rand_id("Y"),
        ]
    if folder == "locations":
        text_fields = [
            rand_id(*LOCATIONS[:5]),
            rand_id("North"),
            rand_id("PLANT"),
            rand_id("X"),
            rand_id(""),
        ]
        return [*text_fields, rand_number("500", ""), rand_id("Y")]
    return _generate_delivery_fields(rng)


def _generate_file_lines(rng: RandomValueGenerator) -> list[dict]:
    folders = ["products", "inventory", "purchase_orders", "suppliers", "locations"]
    files = [(folder, name) for folder in folders for name in ("B.csv", "a b+c%20.txt")]
    files += [("deliveries", f"Supplier_{name}.csv") for name in ("10", "9", "é", "")]
    files += [("deliveries", name) for name in ("supplier_1.csv", "Supplier_1.csv.tmp")]
    files += [("deliveries/archive", "Supplier_1.csv"), ("products/old", "B.csv")]

    def generate_line(folder: str) -> str:
        record = ",".join(_generate_record_fields(rng, folder))
        text = rng.mostly(
            record, ["", " ", f"{record},", record.partition(",")[2], "\r"], 0.08
        )
        return text + rng.one("", "\r")

    return [
        {
            "folder": folder,
            "file_name": name,
            "line_no": line_no,
            "line_text": generate_line(folder),
        }
        for folder, name in files
        for line_no in range(1, 91)
    ]
