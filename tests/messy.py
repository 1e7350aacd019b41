"""Generate synthetic marketplace test data with the data quality issues of real exports.

The data includes nulls in nullable columns, duplicate rows, skewed keys that cover a third of a
table, orphaned foreign keys, ties, negative amounts, fractional seconds, timestamps in a daylight
saving time (DST) gap, and text that differs only in case, whitespace or Unicode normalization.
"""

import csv
import datetime
import io
import random
from decimal import Decimal

from stallbook.schemas import CORE_SCHEMAS, STRING

BOM = "\N{BYTE ORDER MARK}"
STATUSES = ["delivered"] * 7 + ["canceled", "shipped", "DELIVERED", "delivered ", ""]
STATES = ["VL", "VL", "QR", "ZM", "vl", "KD", ""]
# The last two sort differently by code point than by UTF-16 code unit.
CITIES = [
    "sé",
    "se\u0301",
    "Sé",
    "sé ",
    "porto, alto",
    "",
    "all",
    "\uff21",
    "\U0001f600",
]
ENGLISH_CATEGORIES = [
    "hammocks",
    "tea_ware",
    "rain_gear",
    "desk_lamps",
    "hammocks",
    "Hammocks",
]
ENGLISH_CATEGORIES += [f"goods_{index}" for index in range(8)]
PAYMENT_TYPES = ["credit_card", "credit_card", "boleto", "voucher", "Voucher", ""]
TEXTS = [
    "",
    " ",
    " padded ",
    'said "no"',
    '"',
    "a,b",
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf\r",
]
TEXTS += ["#1", "null", f"{BOM}mark", "ótimo 📦", 'long, "text"\n' * 2000]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.01", "1", "1.01", "10", "19.99", "-5.25", "9999999.99")
]
# DST began at midnight on 2017-10-15 in the time zone that the tests run in.
DAYS = [
    "2016-12-31",
    "2017-10-14",
    "2017-10-15",
    "2018-01-31",
    "2018-02-01",
    "2018-02-17",
]
DAYS += ["2018-03-31", "2018-05-31", "2018-08-01"]
SECONDS = [0, 0, 0.000001, 1800, 43_200, 86_399.999999]
DELAYS = [
    0,
    0.5,
    -0.5,
    54_000,
    86_400,
    86_399.5,
    -86_400,
    -129_600,
    -900_000,
    200_000,
    9_000_000,
]
BAD_VALUES = [
    "x",
    "12,50",
    " 7",
    "1e3",
    "+1",
    "2018-02-30 10:00:00",
    "2018-01-01",
    "9" * 400 + "x",
]


class EdgeCaseRandom(random.Random):
    """Random value generator biased toward edge cases."""

    def or_null(self, value):
        return None if self.random() < 0.12 else value

    def pick(self, values):
        return self.or_null(self.choice(values))

    def key(self, prefix: str, count: int) -> str:
        """Return hot key 0 a third of the time, otherwise a random key that may be out of range."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(count + 3)}"

    def time(self) -> datetime.datetime:
        day = datetime.datetime.fromisoformat(self.choice(DAYS))
        return day + datetime.timedelta(seconds=self.choice(SECONDS))

    def resent(self, rows: list[dict]) -> list[dict]:
        """Duplicate a fifth of the rows, add three copies of the first, and shuffle the result."""
        rows = rows + self.sample(rows, len(rows) // 5) + rows[:1] * 3
        return self.sample(rows, len(rows))


def generate_messy_tables(seed: int, num_orders: int = 150) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = EdgeCaseRandom(seed)
    num_products = num_orders // 5
    num_sellers = num_orders // 10
    tables = {
        "market_orders": [
            _make_order(rng, f"o{n}", num_orders) for n in range(num_orders)
        ],
        "customers": [
            _make_customer(rng, n, num_orders // 2) for n in range(num_orders)
        ],
        "order_items": [
            _make_item(rng, n, num_orders, num_products, num_sellers)
            for n in range(num_orders * 3)
        ],
        "products": [_make_product(rng, n) for n in range(num_products)],
        "sellers": [_make_seller(rng, n) for n in [*range(num_sellers), 900, 901]],
        "order_payments": [
            _make_payment(rng, n, num_orders) for n in range(num_orders * 2)
        ],
        "order_reviews": [_make_review(rng, num_orders) for _ in range(num_orders * 2)],
        "geolocations": [_make_geolocation(rng) for _ in range(num_orders)],
        "order_updates": [
            _make_update(rng, n, num_orders) for n in range(num_orders // 2)
        ],
    }
    tables = {name: rng.resent(rows) for name, rows in tables.items()}
    tables["category_translation"] = [
        {
            "product_category_name": f"k{index}",
            "product_category_name_english": english_name,
        }
        for index, english_name in enumerate(ENGLISH_CATEGORIES)
    ]
    tables["csv_records"] = _make_csv_records(rng, tables)
    return tables


def format_csv_line(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Format fields as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _make_order(rng: EdgeCaseRandom, order_id: str, num_customers: int) -> dict:
    estimated_delivery = datetime.datetime.fromisoformat(rng.choice(DAYS))
    delay = datetime.timedelta(seconds=rng.choice(DELAYS))
    return {
        "order_id": order_id,
        "customer_id": rng.or_null(rng.key("c", num_customers)),
        "order_status": rng.pick(STATUSES),
        "order_purchase_timestamp": rng.or_null(rng.time()),
        "order_approved_at": rng.or_null(rng.time()),
        "order_delivered_carrier_date": rng.or_null(rng.time()),
        "order_delivered_customer_date": rng.or_null(estimated_delivery + delay),
        "order_estimated_delivery_date": rng.or_null(estimated_delivery),
    }


def _make_update(rng: EdgeCaseRandom, index: int, num_orders: int) -> dict:
    order_id = f"o{num_orders - 15 + rng.randrange(25)}"
    metadata = {
        "update_id": 2**40 + index,
        "changed_at": rng.time(),
        "received_at": rng.time(),
    }
    return metadata | _make_order(rng, order_id, num_orders)


def _make_customer(rng: EdgeCaseRandom, index: int, num_unique_customers: int) -> dict:
    return {
        "customer_id": f"c{index}",
        "customer_unique_id": rng.or_null(rng.key("u", num_unique_customers)),
        "customer_city": rng.pick(CITIES),
        "customer_state": rng.pick(STATES),
    }


def _make_item(
    rng: EdgeCaseRandom,
    index: int,
    num_orders: int,
    num_products: int,
    num_sellers: int,
) -> dict:
    return {
        "order_id": rng.key("o", num_orders),
        "order_item_id": index + 1,
        "product_id": rng.or_null(rng.key("p", num_products)),
        "seller_id": rng.or_null(rng.key("s", num_sellers)),
        "price": rng.pick(AMOUNTS),
        "freight_value": rng.pick(AMOUNTS),
    }


def _make_product(rng: EdgeCaseRandom, index: int) -> dict:
    measurements = {
        name: rng.pick([0, 7, 40, -1]) for name in CORE_SCHEMAS["products"].names[2:]
    }
    category = rng.or_null(f"k{index % (len(ENGLISH_CATEGORIES) + 2)}")
    return {
        "product_id": f"p{index}",
        "product_category_name": category,
        **measurements,
    }


def _make_seller(rng: EdgeCaseRandom, index: int) -> dict:
    location = {"seller_city": rng.pick(CITIES), "seller_state": rng.pick(STATES)}
    return {"seller_id": f"s{index}", **location}


def _make_payment(rng: EdgeCaseRandom, index: int, num_orders: int) -> dict:
    return {
        "order_id": rng.key("o", num_orders),
        "payment_sequential": index + 1,
        "payment_type": rng.pick(PAYMENT_TYPES),
        "payment_installments": rng.pick([0, 1, 1, 2, 24]),
        "payment_value": rng.pick(AMOUNTS),
    }


def _make_review(rng: EdgeCaseRandom, num_orders: int) -> dict:
    return {
        "review_id": rng.key("r", num_orders * 2),
        "order_id": rng.or_null(rng.key("o", num_orders)),
        "review_score": rng.pick([0, 1, 2, 3, 4, 5, 5, 7]),
        "review_comment_title": rng.pick(TEXTS[:-1]),
        "review_comment_message": rng.pick(TEXTS),
        "review_creation_date": rng.or_null(rng.time()),
        "review_answer_timestamp": rng.or_null(rng.time()),
    }


def _make_geolocation(rng: EdgeCaseRandom) -> dict:
    return {
        "geolocation_zip_code_prefix": rng.pick(["01000", "1000"]),
        "geolocation_lat": rng.pick([0.1 + 0.2, 0.3, 1e-7, float("nan")]),
        "geolocation_lng": rng.pick([-46.5, 0.0, -0.0]),
        "geolocation_city": rng.pick(CITIES[:4]),
        "geolocation_state": rng.pick(["VL"]),
    }


def _make_csv_records(rng: EdgeCaseRandom, tables: dict[str, list[dict]]) -> list[dict]:
    """Build raw CSV records for the nine core tables, two files each.

    Column order varies between files for order items and reviews.
    """
    records = []
    for table_name, schema in CORE_SCHEMAS.items():
        for part in range(2):
            header = schema.names + (
                ["product_brand"] if table_name == "products" else []
            )
            if table_name in ("order_items", "order_reviews"):
                header = rng.sample(header, len(header))
            lines = [BOM * part + format_csv_line(header)]
            lines += [
                _format_raw_record(rng, table_name, header, row)
                for row in tables[table_name][part::2]
            ]
            source = {"table_name": table_name, "file_name": f"{table_name}_{part}.csv"}
            records += [
                {**source, "record_no": n, "record_text": line}
                for n, line in enumerate(lines)
            ]
    rng.shuffle(records)
    return [{"record_id": index, **record} for index, record in enumerate(records)]


def _format_raw_record(
    rng: EdgeCaseRandom, table_name: str, header: list[str], row: dict
) -> str:
    """Format a row as raw CSV text, deliberately corrupting about one record in eight."""
    fields = {
        name: _format_raw_value(rng, row.get(name, rng.pick(TEXTS[:-1])))
        for name in header
    }
    non_string_columns = [
        field.name for field in CORE_SCHEMAS[table_name] if field.dataType != STRING
    ]
    if non_string_columns and rng.random() < 0.08:
        fields[rng.choice(non_string_columns)] = rng.choice(BAD_VALUES)
    values = list(fields.values())
    if rng.random() < 0.05:
        values = rng.choice([values[:-1], values + [""], values + ["0"]])
    return format_csv_line(values, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))


def _format_raw_value(rng: EdgeCaseRandom, value) -> str:
    if isinstance(value, datetime.datetime):
        return value.isoformat(" ", "seconds")
    if isinstance(value, int):
        return f"{value}{rng.choice(['', '.0'])}"
    return "" if value is None else str(value)
