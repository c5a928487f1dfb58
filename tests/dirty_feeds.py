"""Random feeds with few distinct keys and timestamps, to produce many ties, boundary cases and late arrivals.

All data is synthetic, including the deliberately corrupted text.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.support import LandingBuilder, parse_ts

TIMESTAMPS = [
    "2022-12-31 23:59:59.999999",
    "2023-01-01 00:00:00",
    "2023-01-31 22:00:00",
    "2023-02-01 00:00:00.5",
    "2023-02-01 02:00:01",
    "2023-02-28 12:00:00",
    "2023-03-01 12:00:00",
    "2023-03-12 02:30:00",
]
BOUNDARY_TIMESTAMPS = [
    "2021-12-31 23:59:59",
    "2022-01-01 00:00:00",
    "2099-12-31 00:00:00",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2023-02-30 10:00:00",
    "2023-01-05",
    "2023-01-05 10:00:00Z",
    20230105,
    "2500-01-01T00:00:00",
]
INVALID_NUMBERS = [
    None,
    "",
    "1,5",
    "5.",
    "1e2",
    -1,
    "-0.5",
    2.5,
    1e13,
    True,
    [],
    10**12,
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    '{"cut": "of',
    '{"a": 1} trailing',
    '{"a": 1}{"a": 2}',
    "{'a': 1}",
]
ADDRESSES = [
    "Лесная, 5, кв. 12",
    "лесная,5, кв.12, 3",
    " Лесная , -7 , кв. +3",
    ", 1, кв. 1",
    "Lipa 😀, 9, fl. 4",
]
INVALID_ADDRESSES = [
    None,
    "Лесная, 5а, кв. 1",
    "Лесная, 5",
    "Лесная, 40000, кв. 1",
    "x" * 256 + ", 1, кв. 1",
    7,
]


class _FeedGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values, edge_cases=(), edge_case_rate=0.06):
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else values
        )

    def key(self, prefix: str, cardinality: int) -> str:
        return prefix + self.pick(
            [str(i) for i in range(cardinality)], ["0 ", "😀", "Ａ", "'", "y" * 24]
        )

    def link(self, prefix: str, cardinality: int):
        return self.pick(
            [self.key(prefix, cardinality)], [None, "", 7, prefix.upper() + "0"], 0.04
        )

    def time(self):
        return self.pick(TIMESTAMPS, INVALID_TIMESTAMPS + BOUNDARY_TIMESTAMPS)

    def amount(self):
        return self.pick(
            [0, 100, 100.0, "100.00", " +250.505 ", 0.005, 3000, 19.9999996],
            INVALID_NUMBERS,
        )

    def listing(self, make_element, max_length=4):
        elements = [
            self.pick([make_element()], [None, 5, "text", {}], 0.03)
            for _ in range(self.random.randint(0, max_length))
        ]
        return self.pick([elements], [None, "none", 3], 0.04)

    def content(self, feed: str, key: str) -> dict:
        match feed:
            case "users":
                return {
                    "_id": key,
                    "name": self.pick(["Ann", " Ann", ""], [None], 0.2),
                    "login": self.pick("ab", [None]),
                }
            case "couriers":
                edge_case_names = [None, "Ivan", "Ivan " + "z" * 256]
                return {
                    "_id": key,
                    "name": self.pick(
                        ["Ivan Petrov", "Ivan  Petrov", "A B C"], edge_case_names, 0.2
                    ),
                }
            case "restaurants":
                menu = self.listing(
                    lambda: {
                        "_id": self.link("p", 6),
                        "name": self.pick(["Tea"], ["tea", None], 0.2),
                        "price": self.amount(),
                    }
                )
                return {
                    "_id": key,
                    "name": self.pick(["Alpha", "alpha", "B" * 51], [None]),
                    "menu": menu,
                }
            case "orders":
                return {
                    "_id": key,
                    "user": self.pick([{"id": self.link("u", 8)}], [None, "u1", []]),
                    "restaurant": {"id": self.link("r", 3)},
                    "date": self.time(),
                    "final_status": self.pick(
                        ["CLOSED"],
                        ["CANCELLED", "OPEN", "closed", "CLOSED ", None],
                        0.3,
                    ),
                    "order_items": self.listing(
                        lambda: {
                            "id": self.link("p", 7),
                            "price": self.amount(),
                            "quantity": self.pick(
                                [0, 1, 2, " 3 "], [*INVALID_NUMBERS, 2.0, 2**31]
                            ),
                        }
                    ),
                }
            case "deliveries":
                return {
                    "delivery_id": key,
                    "order_id": self.link("o", 60),
                    "courier_id": self.link("c", 5),
                    "address": self.pick(ADDRESSES, INVALID_ADDRESSES),
                    "delivery_ts": self.time(),
                    "rate": self.pick(
                        [3, 4, 5, 5, "5"], [*INVALID_NUMBERS, 0, 6, 32768], 0.1
                    ),
                    "sum": self.amount(),
                    "tip_sum": self.amount(),
                }
        payments = self.listing(
            lambda: {
                "product_id": self.link("p", 6),
                "bonus_payment": self.amount(),
                "bonus_grant": self.amount(),
            }
        )
        return {"order_id": self.link("o", 60), "product_payments": payments}

    def spelled(self, payload) -> str | None:
        json_options = {
            "sort_keys": self.pick([True, False]),
            "ensure_ascii": self.pick([True, False]),
        }
        return self.pick(
            [json.dumps(payload, indent=self.pick([None, 1]), **json_options)],
            MALFORMED_JSON,
            0.05,
        )


def generate_dirty_feeds(seed: int, num_loads: int = 12) -> LandingBuilder:
    """Generate ``num_loads`` weekly loads of every feed, covering January to March 2023 by default."""
    gen = _FeedGenerator(seed)
    landing = LandingBuilder("2023-01-04")
    payloads = {}
    feed_sizes = {
        "users": (2, 7),
        "couriers": (2, 4),
        "restaurants": (4, 3),
        "orders": (12, 55),
        "deliveries": (10, 60),
    }
    for load_index in range(num_loads):
        for feed, (rows, cardinality) in feed_sizes.items():
            for _ in range(rows):
                key = gen.key(feed[0], cardinality)
                if key not in payloads or gen.random.random() < 0.8:
                    payloads[key] = gen.content(feed, key)
                restaurant_id = gen.pick(["r0", "r1"], [None])
                landing.document(
                    feed,
                    key,
                    gen.spelled(payloads[key]),
                    gen.pick(TIMESTAMPS, BOUNDARY_TIMESTAMPS),
                    restaurant_id=restaurant_id,
                )
        for _ in range(8):
            event_type = gen.pick(
                ["bonus_transaction"], ["BONUS_TRANSACTION", "user_rank"], 0.15
            )
            event_value = gen.spelled(gen.content("events", ""))
            landing.row(
                "bonus_events",
                event_ts=parse_ts(gen.pick(TIMESTAMPS)),
                event_type=event_type,
                event_value=event_value,
            )
        landing.row(
            "bonus_users",
            id=gen.pick(range(-1, 6)),
            order_user_id=gen.pick([gen.key("u", 8)], [None], 0.2),
        )
        threshold = gen.pick(
            [Decimal(0), Decimal(100), Decimal("250.505")], [None, Decimal(-1)], 0.2
        )
        rank = {
            "rank_name": f"rank {load_index}",
            "bonus_percent": Decimal(load_index),
            "min_payment_threshold": threshold,
        }
        landing.row("bonus_ranks", id=gen.pick(range(100, 104)), **rank)
        _add_api_pages(gen, landing, feed_sizes)
        landing.loaded_at += timedelta(days=7)
    for rows in landing.tables.values():
        rows += gen.random.sample(rows, len(rows) // 10)
        gen.random.shuffle(rows)
    return landing


def _add_api_pages(
    gen: _FeedGenerator, landing: LandingBuilder, feed_sizes: dict
) -> None:
    for feed in ("orders", "orders", "users", "restaurants"):
        key = gen.key(feed[0], 4)
        update_ts = gen.pick(TIMESTAMPS, [*BOUNDARY_TIMESTAMPS, "never"], 0.2).replace(
            " ", "T"
        )
        extended_json_fields = {
            "_id": gen.pick([{"$oid": key}], [key, None], 0.2),
            "update_ts": {"$date": f"{update_ts}Z"},
        }
        landing.row(
            "order_exports",
            feed=feed,
            export_line=gen.spelled(gen.content(feed, key) | extended_json_fields),
        )
    for feed in ("deliveries", "couriers", "couriers"):
        body = gen.spelled(
            gen.listing(
                lambda: gen.content(feed, gen.key(feed[0], min(feed_sizes[feed][1], 6)))
            )
        )
        status = gen.pick([200], [500, None], 0.2)
        landing.row(
            "delivery_pages",
            feed=feed,
            page_offset=0,
            http_status=status,
            page_body=body,
        )
