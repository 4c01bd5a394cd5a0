"""Small shop datasets for tests. All rows are synthetic, and malformed text is intentional."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rebasket.sources.schemas import INPUT_SCHEMAS, LINES, ORDERS, PRODUCTS

ORDERS_HEADER, LINES_HEADER, PRODUCTS_HEADER = (
    ",".join(schema.names) for schema in (ORDERS, LINES, PRODUCTS)
)

# Thirteen orders whose features can be computed by hand. User 1's order ids are not in chronological order.
TINY_SHOP = {
    "shop_orders": [
        (30, 1, "prior", 1, 0, 8, None),
        (10, 1, "prior", 2, 0, 9, 7.0),
        (20, 1, "prior", 3, 0, 10, 14.0),
        (40, 1, "train", 4, 5, 11, 5.0),
        (50, 2, "prior", 1, 1, 12, None),
        (60, 2, "prior", 2, 3, 13, 30.0),
        (70, 2, "test", 3, 6, 14, 3.0),
        (80, 3, "prior", 1, 2, 15, None),
        (90, 3, "train", 2, 5, 16, 10.0),
        (100, 4, "prior", 1, 3, 17, None),
        (110, 4, "train", 2, 5, 18, 2.0),
        (120, 5, "prior", 1, 4, 19, None),
        (130, 5, "train", 2, 4, 20, 0.0),
    ],
    "prior_lines": [
        (10, 1, 1, 1),
        (10, 4, 2, 0),
        (20, 1, 1, 1),
        (20, 2, 2, 1),
        (20, 4, 3, 1),
        (30, 2, 1, 0),
        (30, 1, 2, 0),
        (50, 3, 1, 0),
        (50, 1, 2, 0),
        (60, 3, 1, 1),
        (80, 5, 1, 0),
        (100, 10, 1, 0),
        (100, 2, 2, 0),
        (120, 1, 1, 0),
    ],
    "train_lines": [
        (40, 1, 1, 1),
        (40, 4, 2, 1),
        (40, 5, 3, 0),
        (90, 6, 1, 0),
        (110, 2, 1, 1),
        (110, 10, 2, 1),
        (130, 6, 1, 0),
    ],
    "products": [
        (1, "Organic Banana", 1, 4),
        (2, "Vegan Gluten Free Bread", 2, 3),
        (3, "Gluten-Free organic Puffs", 2, 18),
        (4, "Lite Dog Food", 2, 8),
        (5, 'Lowfat Yogurt, 6" Cup', 1, 3),
        (6, "Sea Salt", 2, 3),
        (10, "Vegetarian Chili", 99, 3),
    ],
    "aisles": [(1, "fresh"), (2, "packaged")],
    "departments": [(3, "grocery"), (4, "produce"), (8, "pets"), (18, "babies")],
}

EDGE_CASE_NAMES = [
    None,
    " ",
    "None",
    "Organic\u00a0Vegan\x1fLite",
    "Organic\u200bPears",
    '  Lowfat, "New Recipe" 3\\4 lb\\',
    "Wheat\tGluten\nVegetarian 抹茶",
    "Organic, organic Gluten-Free",
    "Very " * 2000 + "Lite",
]

EDGE_CASE_BASKETS = [
    None,
    "",
    " ",
    "None",
    "none",
    " None",
    "None 5",
    "1,2",
    "7.0",
    "-3",
    "+3",
    "٣",
    "0",
    f"1 {2**63}",
]


def write_parquet(path, rows, schema) -> None:
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_shop(data_dir, tables) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def make_delivery_rows(*files, first_id=1):
    """Build raw text rows from ``(file name, export day, lines)`` tuples. None simulates a missing line."""
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [
        (name, start + timedelta(days=day), line_no, line)
        for name, day, lines in files
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, start=first_id)]


def _edge_case_orders(rng):
    """Generate skewed orders: user 7 has about half of them, many of which are target orders.

    Order numbers include ties, gaps and boundary values.
    """
    user_ids = [7] * 150 + [rng.randrange(25) for _ in range(140)] + [2**62] * 5
    order_ids = rng.sample(range(1000), len(user_ids) - 1) + [2**63 - 1]
    orders = [
        (
            order_id,
            user_id,
            rng.choice(["prior"] * 5 + ["train"] * 3 + ["test"]),
            rng.randrange(60 if user_id == 7 else 9),
            rng.choice([None, 0, 6]),
            rng.choice([None, 0, 23]),
            rng.choice([None, 0.0, 7.0, 30.0, rng.random() * 30]),
        )
        for order_id, user_id in zip(order_ids, user_ids)
    ]
    return (
        orders
        + [(2000, 50, "train", 1, 1, 1, None), (2001, 51, "test", 1, 1, 1, None)]
        + [
            (2002, 3, "prior", 2**31 - 1, 1, 1, 1.0),
            (2003, 4, "train", 2**31 - 1, 1, 1, 1.0),
        ]
    )


def _edge_case_lines(rng, order_ids, n_lines):
    product_ids = [0] * 12 + list(range(30)) + [100_001, 777]
    column_values = (order_ids, product_ids, [None, 1, 2, 2**31 - 1], [None, 0, 1])
    lines = [tuple(map(rng.choice, column_values)) for _ in range(n_lines)]
    return lines + lines[:20] + [lines[0]] * (n_lines // 3)


def _edge_case_deliveries(orders):
    existing_id = orders[0][0]
    reassigned_id = orders[200][0]
    order_records = [
        f"{existing_id},7,prior,3,,,",
        f'"{reassigned_id}",0060,"train",2,6,23,0.5',
        "2000,61,train,1,1,1,",
        "2001,51,test,1,1,1,",
        "5000,7,prior,99,1,1,3",
        f"{2**63},7,prior,1,1,1,3",
        f"5001,7,prior,{2**31},1,1,3",
        "5002,7,Prior,1,1,1,3",
        *(
            f"5002,7,prior,{rest}"
            for rest in ("1,7,1,3", "1,1,24,3", "1,1,1,3.", ",1,1,3")
        ),
        "5002,7,prior,1,1,1,3\r",
        " 5002,7,prior,1,1,1,3",
        "",
        ORDERS_HEADER,
    ]
    line_item_records = [
        f"{existing_id},3,1,1",
        f"{existing_id},3,1,1",
        '5000,"4","",',
        "6000,1,1,0",
    ]
    line_item_records += ["1,2,3,2", "1,2,3", "1,,3,1", '1,"2,3",1']
    product_records = ['1,"Renamed, ""twice""",2,8', '2,"",,', "500,Back\\slash ,1,4"]
    product_records += [f'501,"{"ab, " * 3000}",9,9', "x,Bad,1,1"]
    return {
        "orders_csv": make_delivery_rows(
            ("orders/1.csv", 5, [ORDERS_HEADER, *order_records]),
            (
                "orders/2.csv",
                1,
                [ORDERS_HEADER, f"{existing_id},8,test,1,1,1,1", "5003,62,test,1,,,"],
            ),
            ("orders/3.csv", 5, [ORDERS_HEADER, "5000,7,prior,98,1,1,3"]),
            ("orders/4.csv", 9, [ORDERS_HEADER.upper(), "5004,7,prior,1,1,1,1"]),
        ),
        "lines_csv": make_delivery_rows(
            ("prior/1.csv", 5, [LINES_HEADER, *line_item_records]),
            ("prior/2.csv", 1, [LINES_HEADER, f"{existing_id},3,9,0"]),
            ("train/1.csv", 2, [LINES_HEADER, f"{existing_id},3,,0"]),
            ("test/1.csv", 2, [LINES_HEADER, "1,1,1,1"]),
            ("prior/3.csv", 2, [None, "1,1,1,1"]),
        ),
        "catalog_csv": make_delivery_rows(
            ("products/1.csv", 5, [PRODUCTS_HEADER, *product_records]),
            ("products/2.csv", 1, [PRODUCTS_HEADER, "1,Stale,1,1"]),
            ("aisles/1.csv", 1, ["aisle_id,aisle", "9,new", "1,", "2,too,many"]),
            ("departments/1.csv", 1, ["aisle_id,aisle", "8,wrong header"]),
        ),
    }


def make_edge_case_shop():
    """Build a shop dataset with hot keys, ties, nulls, duplicates, unknown ids, boundary values and malformed text."""
    rng = random.Random(11)
    orders = _edge_case_orders(rng)
    order_ids = [order[0] for order in orders if order[0] not in (2000, 2001)]
    train_ids = [order[0] for order in orders if order[2] == "train"]
    names = EDGE_CASE_NAMES + [name for _, name, _, _ in TINY_SHOP["products"]]
    predictions = (
        EDGE_CASE_BASKETS
        + ["\t0 003\u00a0 3 "]
        + [" ".join(map(str, rng.sample(range(12), 6))) for _ in range(25)]
    )
    return {
        "shop_orders": orders,
        "prior_lines": _edge_case_lines(rng, order_ids[10:] + [5000, 9999], 900),
        "train_lines": _edge_case_lines(rng, train_ids + order_ids[:5] + [9999], 300),
        "products": [
            (
                product_id,
                names[product_id % len(names)],
                rng.choice([None, 1, 2, 3, 9]),
                rng.choice([None, 3, 8, 18, 9]),
            )
            for product_id in [*range(35), 100_001]
        ],
        "aisles": [(1, "same"), (2, "same"), (3, None)],
        "departments": TINY_SHOP["departments"],
        "submitted_baskets": [
            (
                rng.choice(train_ids + [2001, 9999]),
                rng.choice(predictions),
                rng.choice(["a", "A", "b"]),
            )
            for _ in range(400)
        ]
        + [(9999, "1", "only strays"), (2000, "x", "only invalid")],
        **_edge_case_deliveries(orders),
    }
