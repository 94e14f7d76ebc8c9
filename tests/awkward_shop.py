"""A small shop dataset of edge cases. All data, including the corrupted text, is synthetic.

Values are sampled from small pools, so that ties, duplicate keys and boundary values are common.
"""

import csv
import io
from collections.abc import Sequence
from datetime import datetime, timedelta
from random import Random

from patronage.schemas import RAW_SCHEMAS, SHOP_TABLES

NAN, INFINITY = float("nan"), float("inf")

# IDs that sort differently under code point, UTF-16 code unit and case-insensitive comparison.
EDGE_CASE_IDS = [
    "",
    " ",
    "NA",
    "Z",
    "z",
    "é",
    "\N{FULLWIDTH LATIN SMALL LETTER A}",
    "\N{GRINNING FACE}",
]
STATES = ["AA"] * 5 + ["BB", "BB", "CC", "DD", "EE", "aa", "AA ", "", "N/A", None]
CITIES = [
    "ulm",
    "Ulm",
    " ulm",
    'são, "velho"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "",
    "null",
    None,
]
STATUSES = ["delivered"] * 14 + [
    "canceled",
    "shipped",
    "Delivered",
    "delivered ",
    "",
    None,
]
EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    -5.5,
    -900.0,
    1.005,
    2.675,
    0.004,
    0.005,
    0.1,
    99999.99,
    NAN,
    INFINITY,
    -INFINITY,
    None,
]
EDGE_CASE_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2023-11-05 01:30:00",
    "2024-01-31 23:59:59",
    "2024-02-01",
    "2024-02-29T12:00:00",
    "1500-06-15 08:00:00",
    "0001-01-01",
    "2023-02-30 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:60",
    "2024-01-01 10:00",
    "2024-01-01 10:00:00.5",
    "2024-01-01 10:00:00Z",
    " 2024-01-01",
    "2024-01-01\n",
    "2024-1-1",
    "01/02/2024 10:00",
    "0000-01-01",
    "0000-00-00 00:00:00",
    "now",
    "",
    None,
]
EDGE_CASE_FIELDS = ["NA", "12,50", "7", "1e3", "9" * 30]
CATEGORY_LOOKUP = [
    ("um", "one"),
    ("dois", "two"),
    ("duo", "two"),
    ("três", "three"),
    ("quatro", "Four"),
    ("cinco", "five"),
]
CATEGORY_LOOKUP += [("seis", "six"), ("nada", None), ("velho", "retired")]
CATEGORIES = [name for name, _ in CATEGORY_LOOKUP[:-1]] * 3 + [
    "UM",
    " dois ",
    "TRÊS",
    "sete",
    "",
    None,
]

FEED_START = datetime(2025, 1, 1)
DELAYS = [timedelta(seconds=2)] * 8 + [
    timedelta(hours=23),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
]
DELAYS += [timedelta(days=20), timedelta(hours=-7)]
OFFSETS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(hours=1),
    timedelta(hours=-1),
    timedelta(days=30),
]
OFFSETS += [timedelta(minutes=30, microseconds=1), timedelta(hours=1, microseconds=1)]


class EdgeCaseShopGenerator:
    """Generates rows for all tables from a random seed."""

    def __init__(self, seed: int = 0):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.people = [f"u{i}" for i in range(120)] + EDGE_CASE_IDS + [None] * 4
        self.accounts = [f"c{i}" for i in range(120)] + EDGE_CASE_IDS
        self.orders = [f"o{i}" for i in range(400)] + EDGE_CASE_IDS
        self.products = [f"p{i}" for i in range(40)] + EDGE_CASE_IDS

    def tables(self) -> dict[str, list[tuple]]:
        """Generate the rows of every table, keyed by table name."""
        return {
            "customers": self._exported(self._customer, self.accounts),
            "orders": self._exported(self._order, self.orders),
            "order_items": self._with_copies(
                [self._line(self._hot(self.orders, 0.05)) for _ in range(900)]
            ),
            "products": self._exported(self._product, self.products),
            "product_category": CATEGORY_LOOKUP,
            "order_changes": self._feed(self._order_change, 400),
            "order_item_changes": self._feed(self._line_change, 300),
            "account_changes": self._feed(self._account_change, 90),
            "csv_uploads": [self._upload(upload_id) for upload_id in range(70)],
            "campaign_contacts": self._with_copies(
                [self._contact(contact_id) for contact_id in range(300)]
            ),
        }

    def _sometimes(self, edge_cases: Sequence, default, probability: float = 0.12):
        return self.pick(edge_cases) if self.random.random() < probability else default

    def _hot(self, ids: Sequence, hot_key_probability: float = 0.33):
        return self._sometimes(ids[5:6], self.pick(ids), hot_key_probability)

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def _exported(self, make_row, ids: list[str]) -> list[tuple]:
        """Generate a row for each ID except the first three, plus some conflicting rows and exact duplicates."""
        return self._with_copies(
            [
                make_row(key)
                for key in ids[3:] + self.random.sample(ids[3:], len(ids) // 8)
            ]
        )

    def _moment(self) -> datetime:
        return datetime(2023, 6, 1) + timedelta(
            days=self.random.randrange(0, 420, 3), hours=self.pick([0, 9, 23])
        )

    def _time_text(self) -> str | None:
        return self._sometimes(EDGE_CASE_TIMESTAMPS, str(self._moment()))

    def _amount(self) -> float | None:
        return self._sometimes(
            EDGE_CASE_AMOUNTS, self.pick([9.9, 9.9, 10.1, 25.0, 99.0, 120.45])
        )

    def _customer(self, account_id: str) -> tuple:
        zip_prefix = self.pick(["01234", "1234", "99999-1", None])
        return (
            account_id,
            self._hot(self.people, 0.05),
            zip_prefix,
            self.pick(CITIES),
            self.pick(STATES),
        )

    def _order(self, order_id: str, statuses: Sequence = STATUSES) -> tuple:
        account_id = self._sometimes([None, "stranger"], self._hot(self.accounts), 0.04)
        return (
            order_id,
            account_id,
            self.pick(statuses),
            *(self._time_text() for _ in range(5)),
        )

    def _line(self, order_id: str) -> tuple:
        product_id = self._sometimes([None, "unlisted"], self._hot(self.products), 0.05)
        item_id = self.random.randint(1, 6)
        return (
            order_id,
            item_id,
            product_id,
            self.pick(["s1", None]),
            self._time_text(),
            self._amount(),
            self._amount(),
        )

    def _product(self, product_id: str) -> tuple:
        return product_id, self.pick(CATEGORIES), *(self._amount() for _ in range(7))

    def _feed(self, make_change, count: int) -> list[tuple]:
        changes = [
            (change_id, *make_change())
            for change_id in self.random.sample(range(10**12), count)
        ]
        return self._with_copies(
            [(*change, change[-1] + self.pick(DELAYS)) for change in changes]
        )

    def _changed_order(self) -> tuple[str, datetime]:
        """Return an existing or new order ID and a timestamp close to that order's other changes."""
        order_num = self.random.randrange(360, 460)
        return f"o{order_num}", FEED_START + timedelta(
            hours=30 * (order_num % 57), minutes=150
        ) + self.pick(OFFSETS)

    def _order_change(self) -> tuple:
        order_id, changed_at = self._changed_order()
        change_type = self._sometimes(["delete", "delete", "DELETE"], "upsert")
        values = self._order(
            order_id, ["created"] * 4 + ["delivered", "delivered", "canceled", None]
        )
        return (
            change_type,
            *((order_id, *[None] * 7) if change_type == "delete" else values),
            changed_at,
        )

    def _line_change(self) -> tuple:
        order_id, changed_at = self._changed_order()
        return (
            self.pick(["insert"] * 4 + ["update", "delete"]),
            *self._line(order_id),
            changed_at,
        )

    def _account_change(self) -> tuple:
        account_id = self._sometimes(["opened1", "opened2"], self._hot(self.accounts))
        unchanged = (account_id, "u1", None, "ulm", None)
        return (
            *self._sometimes([unchanged], self._customer(account_id), 0.4),
            self._moment(),
        )

    def _contact(self, contact_id: int) -> tuple:
        campaign = self._sometimes(
            ["NEWSLETTER", " winback_offer"], self.pick(["winback_offer", "newsletter"])
        )
        group = self._sometimes(["Contact", None, "control", "control"], "contact", 0.3)
        return (
            contact_id,
            self.pick(self.people),
            campaign,
            group,
            self._changed_order()[1] - self.pick(OFFSETS),
        )

    def _upload(self, upload_id: int) -> tuple:
        table = self.pick(SHOP_TABLES)
        received_at = FEED_START + timedelta(days=self.random.randrange(9))
        content = self._sometimes(
            [None, "", "\n\r\n", "\N{BYTE ORDER MARK}"], self._csv_text(table)
        )
        return (
            upload_id,
            f"file {self.random.randrange(90)}.csv",
            self._sometimes(["Orders"], table),
            received_at,
            content,
        )

    def _csv_text(self, table: str) -> str:
        make_row = {
            "customers": self._customer,
            "orders": self._order,
            "order_items": self._line,
        }.get(table, self._product)
        schema_columns = RAW_SCHEMAS[table].names
        columns = self.random.sample(
            schema_columns, len(schema_columns) - self.pick([0, 0, 1])
        )
        columns += self._sometimes(
            [["Remark, free"], [schema_columns[0]], [f"{schema_columns[1]} "], [""]],
            [],
            0.3,
        )
        format_header = self.pick(
            [str, str.upper, lambda name: name.replace("_", " ").title()]
        )
        records = [[format_header(name) for name in columns]]
        for _ in range(self.random.randrange(8)):
            values = dict(zip(schema_columns, make_row(self.pick(self.orders))))
            fields = [
                self._sometimes(EDGE_CASE_FIELDS, values.get(name), 0.06)
                for name in columns
            ]
            records.append(
                self._sometimes([fields[1:], [*fields, "surplus"], [], [""]], fields)
            )

        line_end = self.pick(["\n", "\r\n"])
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(records)
        prefix = self.pick(["", "", "\N{BYTE ORDER MARK}", line_end])
        return prefix + buffer.getvalue().removesuffix(self.pick(["", line_end]))
