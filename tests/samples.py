"""Small test datasets. All rows are synthetic, including the malformed export lines."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from basketwise.sources.local import create_small_dataframe
from basketwise.sources.tables import SCHEMAS, table_path

HOUSE_CARD, WIDE_ID = 7, 2**40
FIRST_DAY = datetime(2024, 9, 2)

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}

EDGE_CASE_NAMES = [
    "(12) A (34) B (5)",
    "((12) 34) C",
    "(7) Чай 0,5г",
    "(x1) A",
    "(１２) wide digits",
    "(3) no-break",
    "(9) ",
    "",
    None,
    ' say "hi"\tand\nbye ',
    "\U0001f48a",
    "～",
    "é",
    "Z",
    "a",
]


def write_rows(path: Path | str, table_name: str, rows: Sequence[tuple]) -> str:
    """Write rows to a single Parquet file using the named table's schema from ``SCHEMAS``."""
    schema = pa.schema(
        (name, ARROW_TYPES[data_type])
        for name, data_type in map(str.split, SCHEMAS[table_name].split(", "))
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


def write_tables(data_dir: Path, tables: dict[str, Sequence[tuple]]) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        write_rows(table_path(str(data_dir), table_name), table_name, rows)
    return str(data_dir)


def read_vectors(data_dir: str, table_name: str) -> tuple[np.ndarray, np.ndarray]:
    """Read a model table and return its IDs and vectors in ascending ID order."""
    return to_ids_and_matrix(pq.read_table(table_path(data_dir, table_name)))


def to_ids_and_matrix(data: DataFrame | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the first column as IDs and the last column as a matrix, in ascending ID order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.sort_by(table.column_names[0])
    return table.column(0).to_numpy(), np.array(
        table.columns[-1].to_pylist(), dtype=np.float64
    )


def build_sales_rows(baskets: Iterable[tuple[int, Sequence[int]]]) -> list[tuple]:
    """Build sales rows from ``(customer, products)`` pairs, with a unique (day, shop) per basket."""
    lines = [
        (basket_index, customer, product)
        for basket_index, (customer, products) in enumerate(baskets)
        for product in products
    ]
    return [
        (
            line_id,
            FIRST_DAY + timedelta(days=basket_index % 100),
            customer,
            basket_index // 100,
            product,
            4,
            2,
            -1,
            1.0,
        )
        for line_id, (basket_index, customer, product) in enumerate(lines)
    ]


def create_sales_df(
    spark: SparkSession, baskets: Iterable[tuple[int, Sequence[int]]]
) -> DataFrame:
    return create_small_dataframe(
        spark, build_sales_rows(baskets), SCHEMAS["receipt_lines"]
    )


def generate_clustered_baskets() -> list[tuple[int, list[int]]]:
    """Generate baskets where customer ``c`` buys only from the ten products ``p`` with ``p // 10 == c % 4``."""
    rng = random.Random(1)
    return [
        (c, rng.sample(range(c % 4 * 10, c % 4 * 10 + 10), 4))
        for c in range(200)
        for _ in range(10)
    ]


def _generate_edge_case_sales(
    rng: random.Random, customers: list[int], products: list[int]
) -> list[tuple]:
    days = [
        datetime(2020, 12, 31),
        datetime(2023, 12, 4),
        datetime(2024, 3, 3),
        datetime(2024, 12, 30),
        None,
    ]
    days += [
        FIRST_DAY + timedelta(days=n) for n in (6, 7, 13, 14, 20, 21, 60, 100, 118)
    ]
    baskets = [
        rng.choices(products[:12] * 9 + products, k=rng.randint(1, 6))
        for _ in range(220)
    ]
    baskets += [products[:4]] * 12 + [
        products,
        products[10:] * 2,
        rng.choices(products, k=150),
    ]
    lines = []
    for basket in baskets:
        day = rng.choice(days)
        shop = rng.choice([-1, 1, 2, WIDE_ID])
        customer = HOUSE_CARD if rng.random() < 1 / 3 else rng.choice(customers)
        for product in basket:
            timestamp = day and day + timedelta(seconds=rng.choice([0, 0, 0, 86_399]))
            quantity = rng.choice([1.0, 1.0, 1.0, 0.5, 0.0, -0.0, -2.0, 2454.0, None])
            lines.append(
                (
                    timestamp,
                    customer,
                    shop,
                    product,
                    4,
                    rng.randint(1, 3),
                    rng.choice([-1, 5]),
                    quantity,
                )
            )
    lines += [*lines[:20], (datetime(2024, 12, 1), 555, 3, 777, 4, 2, -1, 1.0)]
    return [
        (line_id, *line)
        for line_id, line in zip(
            rng.sample(range(-(2**40), 2**60), len(lines)), lines, strict=True
        )
    ]


def _generate_edge_case_requests(
    rng: random.Random, customers: list[int], products: list[int]
) -> list[tuple]:
    edge_case_baskets = [
        None,
        [],
        [None],
        [404],
        [products[3]],
        products[4:5] * 2,
        products[:77],
        products,
    ]
    requests = [
        (
            WIDE_ID + index,
            datetime(2025, 1, 15) + timedelta(hours=index),
            rng.choice([None, -1, 1, 3, 404]),
            rng.choice([None, 404, HOUSE_CARD] * 6 + customers),
            rng.choice([None, 404, *products[:10], *products[66:82]]),
            rng.choice([None, -1, 0, 1, 3, 3, 3, 10, 2**31 - 1]),
            (
                edge_case_baskets[index]
                if index < len(edge_case_baskets)
                else rng.choices([None, *products], k=rng.randint(1, 5))
            ),
        )
        for index in range(80)
    ]
    return requests + requests[::3]


def _generate_edge_case_offers(
    rng: random.Random, sales: list[tuple], products: list[int]
) -> list[tuple]:
    offers = []
    for index, (_, timestamp, customer, shop, product, *_) in enumerate(
        rng.choices([s for s in sales if s[1]], k=120)
    ):
        offered_products = rng.choice(
            [
                None,
                [],
                [None],
                [product, product],
                rng.choices([None, *products[:12]], k=8),
                products[:3],
            ]
        )
        shop, customer = (
            rng.choice([value] * 8 + [None, 404]) for value in (shop, customer)
        )
        offers.append(
            (
                index,
                timestamp.replace(hour=12),
                shop,
                customer,
                rng.choice([None, product]),
                offered_products,
            )
        )
    return offers + offers[::4]
