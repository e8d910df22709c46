"""Small source tables of dirty data. All rows, including malformed text, are synthetic.

IDs are drawn from a narrow range so that duplicate keys, ties and collisions are frequent.
"""

import random

from tests.support import make_change, make_event, make_line, order, product

EDGE_CASE_NUMBERS = [
    *(None, "", " ", "n/a", "30+", "7,0", "x", "7d", "0x1p3", "1_0", "٣", "."),
    *("3.0", "01", " 1 ", "+2", "3.9", "-0.5", ".5", "5.", "1e1", "2E-1"),
    *("24", "-1.0", "45.0", "1e12", "2147483648", "NaN", "Infinity", "-inf"),
]
EDGE_CASE_IDS = [None, "", "07", " 7", "7 ", "99999999999", "é", "\uffff", "😀"]
EDGE_CASE_NAMES = [
    None,
    "",
    "milk",
    "Milk",
    "Milk ",
    'say "cheese"',
    "a,b",
    "back\\slash",
    "two\nlines",
]
BOUNDARY_ORDER_NUMBERS = [
    -(2**31),
    -2,
    -1,
    0,
    *range(4090, 4101),
    8192,
    2**31 - 2,
    2**31 - 1,
]

HEADER = "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order"
CSV_FILES = {
    "plain": [HEADER, *["1,2,prior,1,0,08,"] * 2, "", ",,,,,,", "1,2", "1,,,,,,,", " "],
    "quoted": [
        '"NOTE","Order_ID"',
        '"a,b","1"',
        '"""",""',
        '"open,1',
        'a"b,1',
        '"a"b,1',
        ' "a",1',
    ],
    "repeated column": ["user_id,USER_ID, order_id", "first,second,third"],
    "long": ["order_id,note", '1,"' + 'say ""hi"", ' * 20_000 + '"'],
    "empty header": ["", "1"],
    "damaged header": ['order_id,"user_id', "1,2"],
}


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = _FuzzRandom(seed)
    orders = _generate_orders(rng)
    train_order_ids = [row[0] for row in orders if row[2] == "train"]
    lookups = [(str(number), f"name {number % 4}") for number in range(1, 6)]
    lookups += [
        ("1", "name 1"),
        ("2", "other name"),
        ("6", None),
        (None, "lost"),
        (None, None),
    ]
    return {
        "raw_orders": orders,
        "raw_order_products_prior": _generate_lines(rng, [row[0] for row in orders])
        + _generate_large_orders(),
        "raw_order_products_train": _generate_lines(rng, train_order_ids),
        "raw_products": rng.with_copies(
            [_generate_product(rng, key) for key in [*range(1, 22), 1, 2]]
        ),
        "raw_aisles": lookups,
        "raw_departments": [*lookups, ("7", "Unknown")],
        "order_csv_lines": _generate_csv_lines(),
        "order_feed": _generate_changes(
            rng, lambda: _order(rng, rng.randint(380, 440), None, 3)
        ),
        "product_feed": _generate_changes(
            rng, lambda: _generate_product(rng, rng.randint(15, 28))
        ),
        "line_feed": _generate_events(rng),
        "kpi_sheet": [
            *[("total_orders", 400.0)] * 2,
            ("total_orders", 1.0),
            ("Total_Customers", 40.0),
            ("reorder_rate", None),
            (None, 3.0),
        ],
    }


class _FuzzRandom(random.Random):
    def mostly(self, value: object, edge_cases: list) -> object:
        return value if self.random() < 0.92 else self.choice(edge_cases)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 10)
        return self.sample(rows, len(rows))

    def moment(self) -> float:
        """Return a coarse-grained offset in seconds, so events tie and hit window boundaries."""
        return self.randint(-2, 12) * 900 + self.choice([0, 0, 0, 0.000001])


def _order(
    rng: _FuzzRandom, order_id: int, user_id: int | None, number: int, eval_set="prior"
) -> tuple:
    return order(
        rng.mostly(order_id, [*EDGE_CASE_IDS, order_id - 1]),
        rng.mostly(user_id or rng.randint(1, 45), EDGE_CASE_IDS),
        rng.mostly(number, EDGE_CASE_NUMBERS),
        rng.mostly(
            None if number == 1 else f"{rng.randint(0, 30)}.0",
            EDGE_CASE_NUMBERS + ["5000"],
        ),
        rng.mostly(rng.randint(0, 6), EDGE_CASE_NUMBERS),
        rng.mostly(f"{rng.randint(0, 23):02}", EDGE_CASE_NUMBERS),
        rng.mostly(eval_set, [None, "Prior", "prior ", "prior"]),
    )


def _generate_orders(rng: _FuzzRandom) -> list[tuple]:
    order_specs = [
        (1, number, "prior") for number in [*BOUNDARY_ORDER_NUMBERS, *range(1, 100)]
    ]
    for user_id in range(2, 40):
        prior_count = rng.choice([1, 2, 3, 5, 6, 10, 11, 21])
        order_specs += [
            (user_id, number, "prior") for number in range(1, prior_count + 1)
        ]
        order_specs.append((user_id, prior_count + 1, rng.choice(["train", "test"])))
    return rng.with_copies(
        [_order(rng, key, *spec) for key, spec in enumerate(order_specs, 1)]
    )


def _generate_line(rng: _FuzzRandom, order_id: object, position: int) -> tuple:
    return make_line(
        rng.mostly(order_id, [None, "no such order", order_id]),
        rng.mostly(min(rng.randint(1, 25), rng.randint(1, 25)), EDGE_CASE_IDS),
        rng.mostly(position, [None, 0, -1, 2**31 - 1]),
        rng.mostly(rng.randint(0, 1), [None, 2, -1]),
    )


def _generate_lines(rng: _FuzzRandom, order_ids: list[str]) -> list[tuple]:
    line_specs = [
        (key, position) for key in order_ids for position in range(1, rng.randint(1, 9))
    ]
    return rng.with_copies([_generate_line(rng, *spec) for spec in line_specs])


def _generate_large_orders() -> list[tuple]:
    return [
        make_line(order_id, key, key) for order_id in (20, 21) for key in range(1, 520)
    ]


def _generate_product(rng: _FuzzRandom, product_id: int) -> tuple:
    foreign_keys = [None, 1, 2, 3, 3, 4, 6, 7, "12.0"]
    return product(
        rng.mostly(product_id, EDGE_CASE_IDS),
        rng.choice([f"item {product_id}", rng.choice(EDGE_CASE_NAMES)]),
        rng.mostly(foreign_keys[product_id % 9], foreign_keys),
        rng.mostly(foreign_keys[product_id % 8], foreign_keys),
    )


def _generate_changes(rng: _FuzzRandom, make_row) -> list[tuple]:
    operations = ["insert", "insert", "update", "update", "delete"]
    return rng.with_copies(
        [
            make_change(key, rng.choice(operations), make_row(), rng.moment())
            for key in range(150)
        ]
    )


def _generate_events(rng: _FuzzRandom) -> list[tuple]:
    delays = [1, 3600, 3600.5, 200_000]
    lines = [_generate_line(rng, rng.randint(370, 450), 1) for _ in range(300)]
    return rng.with_copies(
        [
            make_event(key, row, rng.moment(), rng.choice(delays))
            for key, row in enumerate(lines)
        ]
    )


def _generate_csv_lines() -> list[tuple]:
    numbered_lines = [
        (name, line_no, text)
        for name, texts in CSV_FILES.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [*numbered_lines, ("no header", 2, "1,2")]
