"""Random edge-case input tables, constrained only by the schema guarantees. All data is synthetic.

Values come from small pools, so ties, key collisions and boundary values are far more common than
in production data. The data is also heavily skewed towards one product and one customer.
"""

import json
import random

from tests.support import Rows, at

PRODUCTS = ["hot"] * 5 + ["a", "A", "b", "c", "d", "é", "", "unlisted"]
NAMES = [
    "Balm",
    "balm",
    "Balm ",
    "Cr\xe8me",
    "Cre\u0300me",
    '50% "off"\\',
    "🌸",
    "\uffee",
    "None",
]
CATEGORIES = ["Skin", "skin", "Hair", ""]
STATUSES = ["completed"] * 5 + ["failed"] * 5 + ["FAILED", "failed ", "cancelled"]
PRICES = [9.5, 9.5, 20.0, 0.1, 1e-7, 1e22, 0.0, -5.0, float("nan"), float("inf")]
TIME_OFFSETS = [
    0,
    -300,
    -600,
    -3600,
    -5400,
    -86400,
    -2 * 86400,
    -4 * 86400,
    -14 * 86400,
    7200,
]
# The last two offsets are the start and end of the simulated feed outage.
CHANGE_TIME_OFFSETS = [*TIME_OFFSETS[:-2], 56 * 3600, 64 * 3600]
OFFSETS = [0, 0, 0, 1e-6, -1e-6, 1, 2, -2, 2.000001, 60, -60, 299.5, 300, 1800, -1800]
INVALID_TIMESTAMPS = [
    "",
    "soon",
    "2025",
    "2025-02-30T00:00:00",
    "2025-03-16 10:00:00",
    "10:30:00",
]


def generate_edge_case_tables(seed: int, size: int = 400) -> dict[str, Rows]:
    return _EdgeCaseGenerator(seed, size).tables()


class _EdgeCaseGenerator:
    def __init__(self, seed: int, size: int):
        self.random = random.Random(seed)
        self.size = size

    def tables(self) -> dict[str, Rows]:
        return {
            "products": [
                self.product(product_id)
                for product_id in sorted({*PRODUCTS, "idle"} - {"unlisted"})
            ],
            "order_requests": self.repeated(self.request),
            "order_changes": self.changes(self.order),
            "inventory_changes": self.changes(self.movement),
            "feed_messages": self.repeated(self.message),
            "order_events": self.landed(self.order),
            "inventory_events": self.landed(self.movement),
            "failed_events": self.repeated(self.letter),
            "delivery_log": self.repeated(self.delivery),
            "heartbeats": self.repeated(self.beat),
        }

    def pick(self, values):
        return self.random.choice(list(values))

    def maybe(self, value):
        return None if self.random.random() < 0.05 else value

    def time(self, base_offsets=TIME_OFFSETS):
        return at(self.pick(base_offsets) + self.pick(OFFSETS))

    def repeated(self, make_row) -> Rows:
        rows = [make_row(index) for index in range(self.size)]
        rows += self.random.choices(rows, k=self.size // 5) + rows[:1] * 10
        self.random.shuffle(rows)
        return rows

    def product(self, product_id: str) -> dict:
        return {
            "product_id": product_id,
            "product_name": self.pick(NAMES),
            "category": self.pick([*CATEGORIES, None]),
            "price": self.maybe(9.5),
            "opening_stock": (
                self.size // 2
                if product_id == "hot"
                else self.pick([-1, 0, 5, 30, 1000])
            ),
        }

    def request(self, index: int) -> dict:
        return {
            "id": f"r{index}",
            "order_id": f"ORD-{index % 50}",
            "product_id": self.maybe(self.pick(PRODUCTS)),
            "requested_quantity": self.maybe(
                self.pick([1, 1, 1, 2, 2, 3, 3, 0, -1, 7, 48])
            ),
            "customer_id": self.maybe("c1"),
            "channel": self.maybe("web"),
            "timestamp": self.time(),
        }

    def document(self, **fields) -> dict:
        fields |= {
            "product_id": self.pick(PRODUCTS),
            "product_name": self.pick(NAMES[:1] * 6 + NAMES),
            "category": self.pick(CATEGORIES[:1] * 4 + CATEGORIES),
            "timestamp": self.time(),
        }
        return {name: self.maybe(value) for name, value in fields.items()}

    def order(self) -> dict:
        return self.document(
            order_id=f"ORD-{self.random.randrange(self.size // 2)}",
            quantity=self.pick([1, 1, 1, 2, 2, 3, 0, 0, -2, 24]),
            price=self.pick(PRICES),
            customer_id=self.pick(["busy"] * 4 + ["", *"stuvwxyz"]),
            channel=self.pick(["web", "app", ""]),
            order_status=self.pick(STATUSES),
        )

    def movement(self) -> dict:
        quantity_after = self.pick([-1, 0, 0, 0, 1, 2, 3, 5, 6, 9, 10, 20, 21])
        return self.document(
            inventory_id=f"INV-{self.random.randrange(self.size)}",
            quantity_before=quantity_after + self.pick([1, 1, 1, 2, 2, 3, 0, -2, 19]),
            quantity_after=quantity_after,
            movement_type=self.pick(["reduction"] * 5 + ["restock", "Reduction"]),
        )

    def document_id(self) -> str:
        return self.pick(["busy"] + [f"d{self.random.randrange(self.size)}"] * 9)

    def landed(self, make_document) -> Rows:
        versions = {}

        def make_row(_: int) -> dict:
            key = {"id": self.document_id(), "landed_ts": self.time()}
            return versions.setdefault(tuple(key.values()), make_document() | key)

        return self.repeated(make_row)

    def stored(self, make_document) -> dict:
        """Build a document in the source collection's format, with a string timestamp."""
        document = make_document() | {"_id": self.document_id()}
        if document["timestamp"]:
            naive_iso = document["timestamp"].replace(tzinfo=None).isoformat()
            valid_timestamps = [
                naive_iso + zone for zone in ("", "Z", "+00:00", "+02:00", "-00:30")
            ]
            document["timestamp"] = self.pick(valid_timestamps * 8 + INVALID_TIMESTAMPS)
        return document

    def changes(self, make_document) -> Rows:
        operations = ["insert", "update", "replace"] * 3 + [
            "delete",
            "invalidate",
            "Insert",
        ]
        return [
            {
                "change_id": change_id,
                "operation_type": self.pick(operations),
                "wall_time": self.time(CHANGE_TIME_OFFSETS),
                "document_id": self.maybe(self.document_id()),
                "full_document": self.maybe(self.stored(make_document)),
                "updated_fields": self.pick([None, [], ["channel", None]]),
            }
            for change_id in self.random.sample(range(-5, 10**6), self.size)
        ]

    def payload(self, feed: str) -> bytes:
        document = self.stored(self.movement if feed == "inventory" else self.order)
        field = self.pick(document)
        corruption_type = self.random.randrange(24)
        if corruption_type == 0:
            del document[field]
        elif corruption_type == 1:
            document["id"] = document.pop("_id")
        elif corruption_type in (2, 3):
            document[field] = self.pick(
                [2.0, 2.5, "2", "-2.0", "two", True, [], {}, 10**20, None]
            )
        elif corruption_type == 4:
            document[self.pick(["note", "a.b", "", "Quantity"])] = self.pick(
                [1, "x", [1], None]
            )
        elif corruption_type == 5:
            document = self.pick([None, "text", {}, [document]])
        text = json.dumps(
            {"fullDocument": document}, ensure_ascii=self.pick([True, False])
        )
        malformed = [
            text[:-1],
            text + "x",
            text + text,
            "",
            "17",
            "{}",
            "\N{BYTE ORDER MARK}" + text,
        ]
        return self.pick(
            [text.encode()] * 60
            + [b"\xff"]
            + [variant.encode() for variant in malformed]
        )

    def message(self, index: int) -> dict:
        feed = ["orders", "inventory"][index % 2]
        return {
            "message_id": index // 2,
            "topic": self.pick([f"{feed}-events"] * 20 + [f"{feed}-other"]),
            "publish_ts": self.time(),
            "value": self.payload(feed),
        }

    def letter(self, index: int) -> dict:
        feed = self.pick(["orders", "inventory"] * 5 + ["returns"])
        return {
            "message_id": index // 2,
            "feed": feed,
            "source": self.pick(["parse", feed, f"sink.{feed}", "Parse", "sinker"]),
            "raw_message": self.payload(feed).decode(errors="replace"),
            "failure_reason": self.pick(
                ["invalid_utf8", "invalid_json", "missing_field:_id"]
            ),
            "timestamp": self.time(),
        }

    def delivery(self, index: int) -> dict:
        publish_offset = self.pick(range(-40000, 1000, 100)) + self.pick(OFFSETS)
        ack_delay = self.pick([0, 0.5, 1, 30, 60, -90, 300, 300.000001, 400, 600, 900])
        subscriptions = [
            "orders-events-sub",
            self.pick(["inventory-events-sub", "Other"]),
        ]
        return {
            "message_id": index // 2,
            "subscription": subscriptions[index % 2],
            "publish_ts": at(publish_offset),
            "ack_ts": (
                None
                if publish_offset > -1500 and ack_delay < 1
                else at(publish_offset + ack_delay)
            ),
        }

    def beat(self, _: int) -> dict:
        return {
            "watcher_id": self.pick([1, 1, 1, 2, 3]),
            "feed": self.pick(["orders", "orders", "inventory", "returns"]),
            "ts": at(30 * self.random.randrange(-200, 5) + self.pick([0, 0, 1e-6])),
        }
